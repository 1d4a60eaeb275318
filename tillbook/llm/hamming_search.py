"""Exact nearest neighbours of 64-bit codes by multi-index hashing (Norouzi et al., 2012).

Codes are split into m segments, each with its own hash table. The search runs in steps: step
m * r + j probes all buckets that differ from the query in exactly r bits of segment j. Any code not
found in steps 0 to s differs in more than s bits, so a query is finished as soon as its k-th
verified distance is at most the last completed step.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    nanvl,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillbook.llm.columns import bit_mask
from tillbook.llm.settings import eager_shuffle_cleanup
from tillbook.skew import lookup_join
from tillbook.sources.scratch import materialize, staged

CODE_BITS = 64

# Shuffling one probe costs about as much as verifying this many codes.
_CODES_PER_BUCKET = 16
_MIN_SEGMENT_BITS = 6


def sign_code(vector: Column) -> Column:
    """Quantise a vector to a 64-bit binary code, stored as a long.

    Bit i is set if the sum of components i, i + 64, i + 128 and so on is positive. Null, NaN and
    missing components count as 0. Returns null for a null vector.
    """

    def add_bit(code: Column, bit: Column) -> Column:
        indices = sequence(bit, greatest(bit, size(vector) - 1), lit(CODE_BITS))
        total = aggregate(
            indices,
            lit(0.0),
            lambda acc, i: acc + zeroifnull(nanvl(get(vector, i), lit(0.0))),
        )
        return when(total > 0, code.bitwiseOR(_single_bit(bit))).otherwise(code)

    bits = sequence(lit(0), lit(CODE_BITS - 1))
    return when(vector.isNotNull(), aggregate(bits, bit_mask(0), add_bit))


def find_nearest_codes(queries: DataFrame, corpus: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` corpus rows with the smallest Hamming distance to each query.

    Both inputs need ``id`` and ``code`` columns; others are ignored. The result has ``query_id``,
    ``rank`` (1-based), ``neighbour_id`` and ``distance``. Ties are broken by ascending id, and
    self-matches are included. Inputs are deduplicated, and rows with a null id or code are dropped.
    If the corpus has fewer than ``k`` rows, all of them are returned for each query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, corpus = (
        df.select("id", col("code").cast("long")).dropna().distinct()
        for df in (queries, corpus)
    )
    # Among rows with the same code, only the k smallest ids can appear in any query's top k.
    row_number = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    candidates = (
        corpus.withColumn("place", row_number).filter(col("place") <= k).drop("place")
    )
    with eager_shuffle_cleanup(corpus.sparkSession), staged(candidates) as candidates:
        queries = materialize(queries.toDF("query_id", "query"))
        neighbours = _search(queries.select("query").distinct(), candidates, k)
    return (
        lookup_join(queries, neighbours, ["query"])
        .select("query_id", posexplode("nearest").alias("place", "neighbour"))
        .select(
            "query_id",
            (col("place") + 1).alias("rank"),
            col("neighbour.id").alias("neighbour_id"),
            "neighbour.distance",
        )
    )


def _search(queries: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """Return each distinct ``query`` code with its sorted ``nearest`` (distance, id) pairs."""
    row_count = corpus.count()
    segments = _segment_bit_ranges(row_count)
    index = corpus.select(
        "id",
        "code",
        posexplode(_bucket_keys(col("code"), segments)).alias("segment", "bucket"),
    )
    neighbour_type = (
        f"struct<distance:int,id:{corpus.schema['id'].dataType.simpleString()}>"
    )
    pending = queries.withColumn("nearest", array().cast(f"array<{neighbour_type}>"))
    if not row_count:
        return pending

    kth_neighbour = get("nearest", min(k, row_count) - 1)
    bound = coalesce(kth_neighbour["distance"], lit(CODE_BITS))
    completed, radius = pending.limit(0), 0
    while not pending.isEmpty():
        probes = _generate_probes(
            pending.select("query", bound.alias("bound")), segments, radius
        )
        updated = materialize(
            _merge_top_k(pending, _verify_candidates(probes, index, segments), k)
        )
        radius += 1
        is_complete = bound < len(segments) * radius
        completed = completed.unionByName(updated.filter(is_complete))
        pending = updated.filter(~is_complete)
    return completed


def _segment_bit_ranges(row_count: int) -> list[range]:
    """Return each segment's bit range. Segments widen with the corpus to limit bucket size."""
    width = max(_MIN_SEGMENT_BITS, math.log2(max(row_count, 1) / _CODES_PER_BUCKET))
    count = math.ceil(CODE_BITS / width)
    return [
        range(*bounds)
        for bounds in pairwise(CODE_BITS * i // count for i in range(count + 1))
    ]


def _single_bit(bit: Column) -> Column:
    return call_function("shiftleft", bit_mask(1), bit)


def _mask_segment(code: Column, bits: range) -> Column:
    return code.bitwiseAND(bit_mask((1 << bits.stop) - (1 << bits.start)))


def _bucket_keys(code: Column, segments: list[range]) -> Column:
    return array(*(_mask_segment(code, bits) for bits in segments))


def _generate_probes(
    queries: DataFrame, segments: list[range], radius: int
) -> DataFrame:
    """Return the buckets exactly ``radius`` bits from each query, skipping steps past its bound."""
    segment, bit = col("segment"), col("bit")
    first_bit = lit([bits[0] for bits in segments])[segment]
    last_bit = lit([bits[-1] for bits in segments])[segment]
    query_buckets = posexplode(_bucket_keys(col("query"), segments)).alias(
        "segment", "bucket"
    )
    probes = (
        queries.select("query", "bound", query_buckets)
        .withColumns({"step": len(segments) * radius + segment, "bit": first_bit - 1})
        .filter(col("step") <= col("bound"))
    )
    for _ in range(radius):
        probes = (
            probes.filter(bit < last_bit)
            .withColumn("bit", explode(sequence(bit + 1, last_bit)))
            .withColumn("bucket", col("bucket").bitwiseXOR(_single_bit(bit)))
        )
    return probes.drop("bit")


def _verify_candidates(
    probes: DataFrame, index: DataFrame, segments: list[range]
) -> DataFrame:
    """Join probes to the index and keep the codes within each query's distance bound.

    To avoid duplicates, each match is emitted only by the first step that finds it.
    """
    diff_bits = col("query").bitwiseXOR(col("code"))
    first_step = least(
        *(
            len(segments) * bit_count(_mask_segment(diff_bits, bits)) + segment_idx
            for segment_idx, bits in enumerate(segments)
        )
    )
    distance = bit_count(diff_bits)
    return (
        probes.join(index.hint("merge"), ["segment", "bucket"])
        .filter((distance <= col("bound")) & (first_step == col("step")))
        .select("query", distance.alias("distance"), "id")
    )


def _merge_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Merge new candidates into ``nearest``. Each task shuffles at most ``k`` rows per query."""
    row_number = F.row_number().over(
        Window.partitionBy("query").orderBy("distance", "id")
    )
    top_candidates = (
        candidates.withColumn("place", row_number)
        .filter(col("place") <= k)
        .groupBy("query")
        .agg(collect_list(struct("distance", "id")).alias("new"))
    )
    merged = F.slice(sort_array(concat("nearest", "new")), 1, k)
    return queries.join(top_candidates.hint("merge"), "query", "left").select(
        "query", coalesce(merged, "nearest").alias("nearest")
    )
