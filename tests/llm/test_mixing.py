"""Test source mixing against hand-computed word budgets and a sequential reference allocation."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.builders import values
from tests.llm.corpus import make_df, generate_text, records
from tillbook.llm.mixing import cyclic_weights, mix_sources, plan_mix


def make_source_documents_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), source=pa.string(), text=pa.string())


def make_weights_df(spark, weights):
    return make_df(spark, weights.items(), source=pa.string(), weight=pa.float64())


@pytest.fixture
def corpus():
    """Build sources of 1000, 20, 100, 80, 0 and 50 words, with duplicate rows and a null ID."""
    rng = random.Random(3)
    doc_sizes = {
        "big": [10] * 70 + [300],
        "tiny": [20],
        "mid": [30, 70],
        None: [40],
        "unweighted": [50],
    }
    texts = [
        (source, generate_text(rng, size))
        for source, sizes in doc_sizes.items()
        for size in sizes
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    duplicate = (None, None, generate_text(rng, 20))
    return [
        *rows,
        duplicate,
        duplicate,
        (900, "blank", None),
        (901, "blank", " \n"),
        (902, "mid", ""),
    ]


WEIGHTS = {"big": 1, "tiny": 5, "mid": 2, None: 0.25, "blank": 9, "absent": 4}
# The total budget is 1250 words. "tiny" and then "mid" hit the three-epoch cap, so "big" and the
# null source split the remaining 890 by weight.
TARGETS = {"big": 712, "tiny": 60, "mid": 300, None: 178, "blank": 0, "unweighted": 0}


def test_plan_allocates_exact_budget_per_source(spark, corpus, as_if_large):
    docs_df = make_source_documents_df(spark, corpus).withColumn("size", lit("clash"))
    by_source = defaultdict(list)
    for row in records(plan_mix(docs_df, make_weights_df(spark, WEIGHTS))):
        by_source[row["source"]].append(row)

    assert sum(map(len, by_source.values())) == len(corpus)
    for source, rows in by_source.items():
        assert [row["target"] for row in rows] == pytest.approx(
            [TARGETS[source]] * len(rows)
        )
        assert {row["source_size"] for row in rows} == {
            sum(row["size"] for row in rows)
        }
        rows.sort(key=lambda row: (row["key"]["lot"], -row["taken"]))
        remaining = TARGETS[source]
        expected_counts = [0] * len(rows)
        for i, row in [*enumerate(rows)] * 3:
            expected_counts[i] += min(remaining, row["size"])
            remaining -= min(remaining, row["size"])
        assert [row["taken"] for row in rows] == expected_counts


def test_mix_meets_budgets_regardless_of_partitioning(spark, corpus):
    def run_mix(rows, num_partitions):
        docs_df = (
            make_source_documents_df(spark, rows)
            .repartition(num_partitions)
            .withColumn("taken", lit("kept"))
        )
        return values(mix_sources(docs_df, make_weights_df(spark, WEIGHTS)))

    result = run_mix(corpus, 1)
    originals = {row[0]: row[2] for row in corpus}
    word_counts = Counter()
    for doc_id, source, text, passthrough in result:
        assert originals[doc_id].startswith(text) and passthrough == "kept"
        word_counts[source] += len(text.split())
    assert word_counts == Counter(TARGETS)
    assert run_mix(corpus[::-1], 4) == result


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "\N{GRINNING FACE}", "B", "\N{REPLACEMENT CHARACTER}", "b"]
    weights_df = cyclic_weights(
        make_source_documents_df(spark, [(0, source, "") for source in sources]),
        (5, 2, 1),
    )
    assert dict(values(weights_df)) == dict(zip(sources, [2, 2, 5, 5, 1]))


def test_empty_input_returns_no_rows(spark):
    empty_df = make_source_documents_df(spark, [])
    assert mix_sources(empty_df, cyclic_weights(empty_df, (1,))).isEmpty()
