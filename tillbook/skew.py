"""Hot key detection and skew-aware joins.

Aggregations need no skew handling because Spark partially aggregates before the shuffle. Joins do:
adaptive query execution does not split a skewed join whose other side is an aggregate, which is
true of nearly every join in this project.

Broadcast decisions use measured table sizes. The planner's estimate is based on compressed file
sizes, so it can mistake millions of order IDs for a small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tillbook.session import get_broadcast_threshold

HOT_ROWS_SETTING = "spark.tillbook.hotKeyRows"
DEFAULT_HOT_ROWS = 100_000

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 50
_WORD_BYTES = 8
_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def fits_broadcast(df: DataFrame, row_count: int | None = None) -> bool:
    """Whether ``table``, uncompressed, is within ``spark.sql.autoBroadcastJoinThreshold``.

    This reads the table, so it should be a stored one. Fixed-width columns need only the number
    of rows, which Parquet has in its footers and which a caller may pass as ``row_count``.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    fixed_row_bytes = _WORD_BYTES * (1 + len(df.columns))
    variable_lengths = [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    if variable_lengths:
        return (
            df.agg(F.sum(sum(variable_lengths, fixed_row_bytes))).first()[0] or 0
        ) <= threshold
    return (
        fixed_row_bytes * (df.count() if row_count is None else row_count) <= threshold
    )


def build_hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys in ``df``, or ``None`` if there are none.

    Hot keys are detected by sampling, which affects only how rows are processed, never the result.
    """
    hot_key_threshold = int(
        df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
    )
    sample_threshold = min(hot_key_threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    # Cast so that equal keys hash identically in a table with different key types.
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    hot_keys = (
        df.select(*keys)
        .sample(sample_threshold / hot_key_threshold, seed=0)
        .groupBy(key_hash)
        .count()
        .filter(col("count") >= sample_threshold)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return key_hash.isin([row[0] for row in hot_keys]) if hot_keys else None


def deduplicate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicate rows for hot keys only, for operations that are unaffected by duplicates.

    On mostly unique data this is far cheaper than ``distinct``, which must hash every row.
    """
    is_hot = build_hot_key_filter(df, keys)
    if is_hot is None:
        return df
    return df.filter(~is_hot).unionByName(df.filter(is_hot).distinct())


def shuffle_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` of any size with one row per key.

    ``how`` is inner, left, left_semi or left_anti; the last two allow duplicate lookup keys.
    Non-hot keys use a sort-merge join. Hot keys avoid the shuffle through a broadcast join with
    their lookup rows, of which there are at most 1,000.
    """
    keys = list(keys)
    is_hot = build_hot_key_filter(df, keys)
    if is_hot is None:
        return df.join(lookup_df.hint("merge"), keys, how)
    non_hot_df = df.filter(~is_hot).join(lookup_df.hint("merge"), keys, how)
    hot_lookup_df = broadcast(lookup_df.filter(is_hot).dropDuplicates(keys))
    return non_hot_df.unionByName(df.filter(is_hot).join(hot_lookup_df, keys, how))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a materialized ``lookup_df`` if it fits; otherwise use ``shuffle_join``."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return shuffle_join(df, lookup_df, keys, how)


def lookup_pair_values(
    pairs_df: DataFrame, lookup_df: DataFrame, key_prefix: str
) -> DataFrame:
    """Left join a materialized (key, value) lookup on each of <key_prefix>_a and <key_prefix>_b.

    The new columns are named <value>_a and <value>_b, and are null for unmatched keys.
    """
    can_broadcast = fits_broadcast(lookup_df)
    for side in ("a", "b"):
        join_keys = [f"{key_prefix}_{side}"]
        renamed_df = lookup_df.toDF(*join_keys, f"{lookup_df.columns[1]}_{side}")
        if can_broadcast:
            pairs_df = pairs_df.join(broadcast(renamed_df), join_keys, "left")
        else:
            pairs_df = shuffle_join(pairs_df, renamed_df, join_keys, "left")
    return pairs_df
