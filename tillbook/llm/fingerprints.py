"""Bottom-k MinHash sketches of word shingles (Broder, 1997), using only Spark SQL functions.

A sketch is the ascending array of the k smallest distinct shingle hashes. Sketches can be merged
to give the sketch of a union. A sketch with fewer than k hashes contains its entire set, so its
estimates are exact. Sketches must be built with the same k to be merged or compared.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillbook.llm.columns import WHITESPACE_PATTERN, null_to_empty

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_HASH_RANGE = float(2**63)
_SHINGLES_PER_PART = 1_024


def minhash_sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a text after lowercasing it and splitting on ASCII whitespace.

    A text shorter than ``shingle_size`` words forms a single shingle. Null or blank text gives an
    empty sketch. Long texts are sketched in chunks and merged to keep each sort small.
    """

    def sketch_words(words: Column) -> Column:
        last_start = greatest(size(words) - shingle_size, lit(0))

        def hash_shingle(start: Column) -> Column:
            shingle = (get(words, start + offset) for offset in range(shingle_size))
            return shiftrightunsigned(xxhash64(*shingle), 1)

        def merge_chunk(acc: Column, start: Column) -> Column:
            positions = sequence(
                start, least(start + (_SHINGLES_PER_PART - 1), last_start)
            )
            hashes = transform(positions, hash_shingle)
            threshold = _sketch_threshold(acc, k)
            return merge(acc, F.filter(hashes, lambda h: h <= threshold), k)

        chunk_starts = sequence(lit(0), last_start, lit(_SHINGLES_PER_PART))
        return when(
            size(words) > 0, aggregate(chunk_starts, _empty_sketch(), merge_chunk)
        ).otherwise(_empty_sketch())

    return _evaluate_once(
        array_remove(split(lower(null_to_empty(text)), WHITESPACE_PATTERN), ""),
        sketch_words,
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of their union, treating null as empty."""
    union = array_union(
        coalesce(left, _empty_sketch()), coalesce(right, _empty_sketch())
    )
    return F.slice(sort_array(union), 1, k)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, or return 1 if both are empty."""
    return _overlap_ratio(
        array_intersect(left, right), array_union(left, right), left, right, k
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    Returns 1 if ``query`` is empty, and null if ``reference`` is so much larger that every hash in
    ``query`` exceeds the reference sketch's threshold.
    """
    return _overlap_ratio(array_intersect(query, reference), query, query, reference, k)


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash (KMV estimator)."""
    estimate = (k - 1) * _HASH_RANGE / (get(sketch, k - 1).cast("double") + 1)
    return coalesce(estimate, array_size(sketch).cast("double"))


def sketch_to_hex(sketch: Column) -> Column:
    """Serialise a sketch as 16 lowercase hexadecimal digits per hash."""
    return lower(array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ""))


def sketch_from_hex(hex_string: Column) -> Column:
    """Parse a sketch serialised by ``sketch_to_hex``."""
    hex_hashes = regexp_extract_all(hex_string, lit(".{16}"), 0)
    return transform(hex_hashes, lambda h: conv(h, 16, 10).cast("long"))


def fingerprint_documents(
    documents: DataFrame, k: int = SKETCH_SIZE, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``sketch`` and estimated ``distinct_shingles`` columns computed from ``text``.

    All rows are preserved. Existing columns with either name are overwritten.
    """
    sketched = documents.withColumn("sketch", minhash_sketch("text", k, shingle_size))
    return sketched.withColumn(
        "distinct_shingles", estimate_distinct_shingles(col("sketch"), k)
    )


def merge_sketches(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``keys`` and merge each group into one ``sketch``, e.g. chapters into a book.

    Null is a valid grouping key. Each task shuffles at most ``k`` hashes per group.
    """
    hashes = df.select(
        struct(*keys).alias("key"), explode_outer("sketch").alias("hash")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(asc_nulls_last("hash"))
    )
    return (
        hashes.distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= k)
        .groupBy("key")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )


def _empty_sketch() -> Column:
    return array().cast("array<long>")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``; a lambda would recompute it per element."""
    return transform(array(value), func)[0]


def _sketch_threshold(sketch: Column, k: int) -> Column:
    """Return the inclusive threshold up to which the sketch contains every hash of its set."""
    return coalesce(get(sketch, k - 1), lit(2**63 - 1))


def _overlap_ratio(
    common: Column, sample: Column, left: Column, right: Column, k: int
) -> Column:
    """Return the ratio of ``common`` hashes to ``sample`` hashes within both sketch thresholds."""
    threshold = least(_sketch_threshold(left, k), _sketch_threshold(right, k))
    sample_size = array_size(F.filter(sample, lambda h: h <= threshold))
    ratio = try_divide(array_size(common), sample_size)
    return when(array_size(sample) == 0, 1.0).otherwise(ratio)
