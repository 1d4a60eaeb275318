"""Test BWT merging against a naive suffix sort, and repeat removal against brute force."""

import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, records
from tillbook.llm import bwt
from tillbook.llm.repeats import remove_repeats

shard_bytes = st.lists(st.sampled_from([0, 0, 1, 255]), min_size=1, max_size=40).map(
    bytes
)
shard_bytes |= st.builds(bytes.__mul__, shard_bytes, st.integers(2, 30))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(shard_bytes, min_size=1, max_size=4), st.integers(1, 12))
def test_merged_bwts_find_all_common_prefixes_in_order(shards, depth):
    prefixes = [
        shard[pos : pos + depth] for shard in shards for pos in range(len(shard))
    ]
    is_candidate = np.array(
        [len(prefix) == depth and pos % 7 > 0 for pos, prefix in enumerate(prefixes)]
    )
    transforms = [bwt.transform(np.frombuffer(shard, np.uint8)) for shard in shards]
    for shard, transform in zip(shards, transforms):
        assert transform.starts.tolist() == sorted(
            range(len(shard) + 1), key=lambda pos: shard[pos:]
        )
    suffixes, offsets = bwt.find_repeated_intervals(transforms, is_candidate, depth)

    sorted_positions = sorted(np.flatnonzero(is_candidate), key=prefixes.__getitem__)
    prefix_groups = [
        list(group) for _, group in groupby(sorted_positions, prefixes.__getitem__)
    ]
    actual = [sorted(suffixes[start:end]) for start, end in pairwise(offsets)]
    assert actual == [group for group in prefix_groups if len(group) > 1]


def assert_equals_brute_force(actual, rows, window):
    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (key, (text or "").encode()) for key, text in rows if key is not None
    ):
        for pos in range(len(text) - window + 1):
            min_doc_id_by_window.setdefault(text[pos : pos + window], doc_id)

    assert len(actual) == len(rows)
    for row in actual:
        text = (row["text"] or "").encode()
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1 if row["doc_id"] is not None else 0):
            if min_doc_id_by_window[text[pos : pos + window]] < row["doc_id"]:
                removal_mask[pos : pos + window] = b"\1" * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        assert row["removed"] == [{"start": run[0], "end": run[-1] + 1} for run in runs]
        assert row["kept"] == bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(10)
    texts = [generate_text(rng, rng.randrange(5, 120)) for _ in range(60)]
    footer = generate_text(rng, 25)
    long_text = generate_text(rng, 6_000)

    def sample_substring():
        source = rng.choice(texts)
        return source[rng.randrange(len(source)) :][
            : rng.choice([30, 44, 47, 49, 50, 51, 200])
        ]

    for _ in range(150):
        texts.append(
            sample_substring()
            + rng.choice(["", "#", footer])
            + sample_substring()
            + generate_text(rng, 3)
        )
    texts += (
        [texts[0]] * 40
        + EDGE_CASE_TEXTS * 2
        + [long_text, long_text[9:20_000] + "!" + long_text[20_000:]]
    )
    texts += [
        "a" * 49,
        "a" * 50,
        "a" * 40_000,
        "ab" * 300,
        "b" + "ab" * 30,
        footer * 20,
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    return [
        *rows,
        rows[70],
        (rows[71][0], long_text[:900]),
        (None, footer),
        (None, None),
    ]


def test_remove_repeats_matches_brute_force(spark, corpus):
    documents_df = (
        make_documents_df(spark, corpus).repartition(3).withColumn("kept", lit("clash"))
    )
    assert_equals_brute_force(records(remove_repeats(documents_df)), corpus, 50)


def test_remove_repeats_handles_skewed_routes_and_custom_min_bytes(
    spark, corpus, as_if_large
):
    result_df = remove_repeats(
        make_documents_df(spark, corpus), min_bytes=21, max_route_bytes=400
    )
    assert_equals_brute_force(records(result_df), corpus, 21)


@pytest.mark.parametrize("rows", [[], [(1, "too short"), (2, "too short")]])
def test_removes_nothing_from_empty_corpus_or_short_documents(spark, rows):
    assert_equals_brute_force(
        records(remove_repeats(make_documents_df(spark, rows))), rows, 50
    )
