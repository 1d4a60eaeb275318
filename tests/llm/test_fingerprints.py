"""Test MinHash sketch estimates against exact shingle sets."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_text,
    records,
)
from tillbook.llm import fingerprints


def shingles(text):
    words = (text or "").lower().encode().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def compute_estimates(spark, pairs):
    left, right = col("left"), col("right")
    sketches_df = make_df(spark, pairs, a=pa.string(), b=pa.string()).withColumns(
        {
            "left": fingerprints.minhash_sketch("a"),
            "right": fingerprints.minhash_sketch("b"),
        }
    )
    for row in sketches_df.select(
        "a",
        "b",
        fingerprints.estimate_jaccard(left, right),
        fingerprints.estimate_containment(left, right),
        fingerprints.estimate_distinct_shingles(fingerprints.merge(left, right)),
    ).collect():
        a, b = shingles(row.a), shingles(row.b)
        exact = (
            len(a & b) / len(a | b) if a | b else 1,
            len(a & b) / len(a) if a else 1,
            len(a | b),
        )
        yield row[2:], exact


def test_estimates_for_short_texts_are_exact(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d e f g", "A B C D E F x", "la " * 5_000]
    for estimated, exact in compute_estimates(
        spark, [(a, b) for a in texts for b in texts]
    ):
        assert estimated == pytest.approx(exact)


def test_estimates_for_long_texts_are_within_tolerance(spark):
    rng = random.Random(15)
    texts = [generate_text(rng, 3_000) for _ in range(10)] + [
        generate_text(rng, 60_000)
    ]
    pairs = [
        (text, text[: len(text) * n // 10] + generate_text(rng, 900))
        for n, text in enumerate(texts)
    ]
    for estimated, exact in compute_estimates(spark, pairs):
        assert estimated[:2] == pytest.approx(exact[:2], abs=0.15)
        assert estimated[2] == pytest.approx(exact[2], rel=0.3)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(
    spark, as_if_large
):
    words = generate_text(random.Random(16), 3_000).split()
    chunks = [(1, " ".join(words[i : i + 104])) for i in range(0, 3_000, 100)]
    rows = [*chunks, chunks[0], (1, None), (2, " ".join(words)), (None, "")]
    sketches_df = fingerprints.fingerprint_documents(make_documents_df(spark, rows))
    merged = dict(values(fingerprints.merge_sketches(sketches_df, ["doc_id"])))
    assert merged[1] == merged[2] and len(merged[2]) == fingerprints.SKETCH_SIZE
    assert merged[None] == []


def test_sketches_round_trip_through_hex_without_python_udfs(spark, capsys):
    docs_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).repartition(2)
    sketches_df = fingerprints.fingerprint_documents(
        docs_df.withColumn("sketch", lit("clash"))
    )
    result_df = sketches_df.withColumn(
        "again", fingerprints.sketch_from_hex(fingerprints.sketch_to_hex(col("sketch")))
    )
    assert all(row["again"] == row["sketch"] for row in records(result_df))
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert fingerprints.fingerprint_documents(make_documents_df(spark, [])).isEmpty()
