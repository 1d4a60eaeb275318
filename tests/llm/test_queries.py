"""Test the built-in corpus queries and the pipeline on sample data."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.comparison import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, records
from tests.llm.test_packing import WORD_BPE, reference_token_ids
from tests.llm.test_secret_scan import find_base_secrets
from tests.llm.test_simhash import reference_components, plain_fingerprint
from tillbook.llm import datasets, queries
from tillbook.sources.literal import create_local_df
from tillbook.sources.scratch import materialize


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture(scope="module")
def quality(data_dir):
    return {
        r["doc_id"]: r["quality"]
        for r in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["nearest_embeddings", "archived_pages"],
)
def test_queries_match_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir).toArrow(), sql, data_dir)


def test_secret_spans(spark, data_dir, texts):
    for row in records(queries.secret_spans(spark, data_dir)):
        secrets = find_base_secrets(texts[row["doc_id"]], whole_match=True)
        spans = ",".join("{kind}:{start}:{end}".format(**secret) for secret in secrets)
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(secrets)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake credentials for testing.
    cases = [
        ("\N{GRINNING FACE} PassWord: 'abc123'", "assign:2:19"),
        (f'token = "{"ab12" * 6}"', "assign:0:33,hex:9:33"),
        ("api_key=AKIA" + "X" * 16, "assign:0:28,access:8:28"),
        ("0" * 23 + "apikey=made-up", "hex:0:24,assign:23:37"),
        ("password = short", ""),
        ("secret:token: swallowed", ""),
        (None, ""),
    ]
    docs_df = make_documents_df(spark, enumerate(text for text, _ in cases))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    actual = records(queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id"))
    assert actual == [
        {
            "doc_id": doc_id,
            **{f"n_{kind}": spans.count(kind) for kind in ("assign", "access", "hex")},
            "base_sha256": hashlib.sha256(spans.encode()).hexdigest(),
            "spans": spans,
        }
        for doc_id, (_, spans) in enumerate(cases)
    ]


def test_source_mix(spark, data_dir, texts):
    rows = records(queries.source_mix(spark, data_dir))
    word_counts = Counter()
    for row in rows:
        assert (
            row["taken"]
            <= 3 * row["size"]
            == 3 * len(texts[row["doc_id"]].encode().split())
        )
        word_counts[row["source"], row["target"]] += row["taken"]
    assert all(abs(count - target) <= 0.5 for (_, target), count in word_counts.items())
    assert sum(target for _, target in word_counts) == pytest.approx(
        sum(row["size"] for row in rows)
    )


def test_held_out_quality_labels_are_predicted(spark, data_dir, quality):
    rows = records(queries.quality_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in quality]
    num_correct = sum(row["predicted"] == quality[row["doc_id"]] for row in eval_rows)
    assert num_correct >= 0.9 * len(eval_rows) > 0


def test_near_duplicates(spark, data_dir, texts):
    ids = list(texts)
    fingerprints = list(map(plain_fingerprint, texts.values()))
    expected = [
        {
            "doc_id": ids[i],
            "fingerprint": f"{fingerprints[i]:016x}",
            "component_id": ids[root],
        }
        for i, root in reference_components(fingerprints)
    ]
    assert (
        records(queries.near_duplicates(spark, data_dir).orderBy("doc_id")) == expected
    )


def collect_stage_results(spark, docs_df, data_dir):
    """Collect each pipeline stage's output, asserting that all but the last preserve the schema."""
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(records(docs_df.orderBy("doc_id")))
    return results


def test_pipeline_handles_edge_cases_and_column_name_collisions(
    spark, data_dir, texts, quality
):
    first, second, *_ = (texts[doc_id] for doc_id, label in quality.items() if label)
    rows = [{"doc_id": i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS, 10)]
    # This is a fake credential for testing.
    rows += [{"doc_id": 1, "text": first}] * 2 + [
        {"text": second + " token=made-up"},
        {},
    ]
    colliding_columns = [
        "score",
        "document",
        "fingerprint",
        "secrets",
        "key",
        "size",
        "range",
        "count",
    ]
    docs_df = create_local_df(
        spark, rows, datasets.read_documents(spark, data_dir).schema
    )
    docs_df = docs_df.withColumns(dict.fromkeys(colliding_columns, lit("clash")))
    filtered, deduped, masked, mixed, chunks = collect_stage_results(
        spark, docs_df, data_dir
    )

    assert [
        [row["doc_id"] for row in rows].count(1) for rows in (filtered, deduped)
    ] == [2, 1]
    assert any((row["text"] or "").endswith(" token=[REDACTED]") for row in masked)
    assert mixed == [row for row in masked if (row["text"] or "").strip()]
    assert {chunk["doc_id"] for chunk in chunks} == {row["doc_id"] for row in mixed}


def test_pipeline_handles_empty_input(spark, data_dir):
    assert (
        collect_stage_results(
            spark, datasets.read_documents(spark, data_dir).limit(0), data_dir
        )
        == [[]] * 5
    )


def test_each_pipeline_stage_produces_expected_output(spark, data_dir, quality):
    docs_df = datasets.read_documents(spark, data_dir)
    filtered, deduped, masked, mixed, chunks = collect_stage_results(
        spark, docs_df, data_dir
    )

    retained_ids = {row["doc_id"] for row in filtered}
    assert sum(
        (doc_id in retained_ids) == label for doc_id, label in quality.items()
    ) >= 0.95 * len(quality)
    components = reference_components(
        [plain_fingerprint(row["text"]) for row in filtered]
    )
    assert deduped == [filtered[i] for i, root in components if i == root]
    for before, after in zip(deduped, masked, strict=True):
        assert (before == after) == (not find_base_secrets(before["text"]))
        assert not find_base_secrets(after["text"]) and after["n_chars"] == len(
            after["text"]
        )
    word_counts = [
        sum(len(row["text"].split()) for row in rows) for rows in (masked, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], abs=20)
    assert max(Counter(row["doc_id"] for row in mixed).values()) in (2, 3)
    expected_ids = reference_token_ids(WORD_BPE, [row["text"] for row in mixed])
    assert sum(chunk["length"] for chunk in chunks) == sum(map(len, expected_ids))
