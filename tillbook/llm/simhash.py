"""Near-duplicate detection with SimHash (Charikar, 2002) and blocking (Manku et al., 2007).

By the pigeonhole principle, two fingerprints that differ in at most d bits match in at least b - d
of b blocks. Fingerprints are therefore bucketed by every combination of b - d blocks and compared
only within a bucket. Identical fingerprints are deduplicated first, and each bucket emits a
spanning forest instead of all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, count, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillbook.llm.batches import rebatch_by_group
from tillbook.llm.columns import bit_mask, utf8_bytes
from tillbook.llm.settings import eager_shuffle_cleanup, use_small_arrow_batches
from tillbook.operators.components import connected_components
from tillbook.skew import lookup_join
from tillbook.sources.scratch import materialize, staged

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 65_535
_MAX_EXPECTED_COLLISIONS = 4


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting the bits set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words``
    is treated as a single shingle. Null text, or text with no words, has fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprints(utf8_bytes(text))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents``.

    See ``group_fingerprints``. Texts without words form one group. Other columns are ignored.
    """
    use_small_arrow_batches(documents.sparkSession)
    fingerprints = documents.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints), max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all columns.

    Null ids sort last. Ties on id are broken by a hash of the text.
    """
    use_small_arrow_batches(documents.sparkSession)
    join_key = "_simhash_row"
    doc_id = col("doc_id")
    row_key = struct(
        doc_id.isNull().alias("no_id"),
        doc_id,
        xxhash64(utf8_bytes("text")).alias("text"),
    )
    fingerprints = materialize(
        documents.select(
            row_key.alias("doc_id"), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    # Most groups are singletons, so only the keys of duplicates are joined back to the documents.
    duplicates = materialize(
        group_fingerprints(fingerprints, max_distance)
        .groupBy(doc_id.alias(join_key), (doc_id == col("component_id")).alias("wins"))
        .count()
        .filter(~col("wins") | (col("count") > 1))
    )
    keyed_df = documents.withColumn(join_key, row_key)
    deduplicated_df = lookup_join(
        keyed_df, duplicates.select(join_key), [join_key], "left_anti"
    )
    repeated_canonical_keys = duplicates.filter("wins").select(join_key)
    if not repeated_canonical_keys.isEmpty():
        canonical_df = lookup_join(
            keyed_df, repeated_canonical_keys, [join_key], "left_semi"
        ).dropDuplicates([join_key])
        deduplicated_df = deduplicated_df.unionByName(canonical_df)
    return deduplicated_df.drop(join_key)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, strip_size: int = 2_048
) -> DataFrame:
    """Label materialized (``doc_id``, ``fingerprint``) rows with their component's smallest id.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Duplicate rows
    are kept, and ``component_id`` is null only if the fingerprint or all ids in the group are null.
    Buckets larger than ``strip_size`` are split across tasks, which does not affect the result.
    """
    distinct_df = (
        fingerprints.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
    )
    with eager_shuffle_cleanup(fingerprints.sparkSession), staged(
        distinct_df
    ) as distinct_df:
        components = connected_components(
            _build_edges(distinct_df, max_distance, strip_size)
        )
        components = components.toDF("fingerprint", "component").hint("merge")
        labelled_df = distinct_df.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
        with staged(labelled_df) as labelled_df:
            component_ids = labelled_df.groupBy("component").agg(
                F.min("first_id").alias("component_id")
            )
            with staged(component_ids) as component_ids:
                lookup_df = lookup_join(labelled_df, component_ids, ["component"])
                lookup_df = materialize(lookup_df.select("fingerprint", "component_id"))
    df = fingerprints.select("doc_id", "fingerprint")
    return lookup_join(df, lookup_df, ["fingerprint"], "left").select(
        *df.columns, "component_id"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _block_masks(fingerprint_count: int, max_distance: int) -> list[int]:
    """Return the bucketing bit masks, using enough blocks to keep random collisions rare."""
    required_bits = math.log2(max(2, fingerprint_count / _MAX_EXPECTED_COLLISIONS))
    block_count = max(
        max_distance + 1,
        math.ceil(
            max_distance * _FINGERPRINT_BITS / (_FINGERPRINT_BITS - required_bits)
        ),
    )
    boundaries = (
        _FINGERPRINT_BITS * block // block_count for block in range(block_count + 1)
    )
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    return [sum(subset) for subset in combinations(blocks, block_count - max_distance)]


def _build_edges(
    distinct_df: DataFrame, max_distance: int, strip_size: int
) -> DataFrame:
    """Build an edge list with the same connected components as all near-duplicate pairs."""
    fingerprint = col("fingerprint")
    masks = array(*map(bit_mask, _block_masks(distinct_df.count(), max_distance)))
    bucket = xxhash64("mask", fingerprint.bitwiseAND(col("mask")))
    bucketed_df = distinct_df.select(fingerprint, explode(masks).alias("mask"))
    bucketed_df = bucketed_df.select(fingerprint, bucket.alias("bucket"))
    skewed_buckets = materialize(
        bucketed_df.groupBy("bucket")
        .agg(ceil(F.count("*") / strip_size).alias("strips"))
        .filter(col("strips") > 1)
    )

    # Split skewed buckets into strips and compare each pair of strips in a separate tile.
    strip_id = pmod(xxhash64(fingerprint), "strips")
    other_strips = array_remove(
        sequence(lit(0).cast("long"), col("strips") - 1), strip_id
    )
    tiles = transform(
        other_strips,
        lambda other: xxhash64(
            "bucket", least(strip_id, other), greatest(strip_id, other)
        ),
    )
    return (
        lookup_join(bucketed_df, skewed_buckets, ["bucket"], "left")
        .select(fingerprint, explode(coalesce(tiles, array("bucket"))).alias("tile"))
        .repartition("tile")
        .sortWithinPartitions("tile", fingerprint)
        .mapInArrow(
            partial(_find_spanning_edges, max_distance=max_distance), "a long, b long"
        )
        .distinct()
    )


def _find_spanning_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each tile and emit an edge from each fingerprint to its cluster root."""
    for batch, offsets in rebatch_by_group(batches, "tile"):
        fingerprints = batch["fingerprint"].to_numpy()
        tile_end = np.repeat(offsets[1:], np.diff(offsets))
        roots = np.arange(len(batch))
        indices = np.arange(len(batch))
        for shift in count(1):
            indices = indices[indices + shift < tile_end[indices]]
            if not len(indices):
                break
            distances = np.bitwise_count(
                (fingerprints[indices] ^ fingerprints[indices + shift]).view("u8")
            )
            matches = indices[distances <= max_distance]
            roots = _union_clusters(roots, matches, matches + shift)
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        yield pa.record_batch(
            {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
        )


def _union_clusters(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the clusters of each (left, right) pair using union-find with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
