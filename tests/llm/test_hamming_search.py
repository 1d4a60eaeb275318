"""Test multi-index hashing against a brute-force nearest-neighbour search."""

import random

import pyarrow as pa
from pyspark.sql.functions import col, lit

from tests.builders import values
from tests.llm.corpus import make_df
from tillbook.llm.hamming_search import (
    _segment_bit_ranges,
    find_nearest_codes,
    sign_code,
)


def make_codes_df(spark, rows):
    return make_df(spark, rows, id=pa.int64(), code=pa.int64())


def brute_force_knn(queries, corpus, k):
    def find_nearest(query):
        return sorted(
            {
                (((query ^ code) % 2**64).bit_count(), code_id)
                for code_id, code in corpus
            }
        )[:k]

    return sorted(
        (query_id, rank, code_id, distance)
        for query_id, query in queries
        for rank, (distance, code_id) in enumerate(find_nearest(query), 1)
    )


def test_matches_brute_force_with_duplicates_near_duplicates_and_ties(
    spark, as_if_large
):
    rng = random.Random(1)
    base_code = rng.getrandbits(63)
    random_codes = [rng.getrandbits(64) - 2**63 for _ in range(1500)]
    near_codes = [
        base_code ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) for _ in range(200)
    ]
    corpus = list(
        enumerate(
            rng.sample(random_codes + near_codes + [base_code] * 800, 2500), -1000
        )
    )
    queries = [*corpus[::20], (9999, ~base_code)]
    edge_case_rows = [(None, base_code), (7777, None), *corpus[:40]]

    result_df = find_nearest_codes(
        make_codes_df(spark, queries + edge_case_rows[:3]).withColumn(
            "distance", lit("clash")
        ),
        make_codes_df(spark, corpus + edge_case_rows).withColumn("query", lit("clash")),
        k=5,
    )
    assert values(result_df) == brute_force_knn(queries, corpus, 5)


def test_returns_entire_corpus_when_smaller_than_k(spark):
    corpus_df = make_codes_df(spark, [(1, 0), (2, 0b111), (3, 0b111)])
    result_df = find_nearest_codes(make_codes_df(spark, [(9, 1)]), corpus_df, k=10)
    assert values(result_df) == [(9, 1, 1, 1), (9, 2, 2, 2), (9, 3, 3, 2)]


def test_empty_queries_or_corpus_returns_no_rows(spark):
    codes_df = make_codes_df(spark, [(1, 5)])
    empty_df = make_codes_df(spark, [])
    assert (
        find_nearest_codes(codes_df, empty_df).isEmpty()
        and find_nearest_codes(empty_df, codes_df).isEmpty()
    )


def test_segments_cover_all_bits_and_widen_with_corpus_size():
    layouts = [_segment_bit_ranges(num_rows) for num_rows in (0, 10**5, 10**8, 10**12)]
    assert [len(segments) for segments in layouts] == [11, 6, 3, 2]
    assert all(
        [bit for bits in layout for bit in bits] == list(range(64))
        for layout in layouts
    )


def test_sign_codes(spark):
    vectors = [
        None,
        [],
        [1.0, -1.0, None, float("nan"), 2.0],
        [1.0] * 64,
        [1.0] * 64 + [-2.0],
    ]
    vectors_df = make_df(
        spark, enumerate(vectors), id=pa.int64(), vector=pa.list_(pa.float32())
    )
    codes = values(vectors_df.select("id", sign_code(col("vector")).alias("code")))
    assert [code for _, code in codes] == [None, 0, 0b10001, -1, -2]
