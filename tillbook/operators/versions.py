"""Version history of staged orders, with the batches that created and superseded each version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)

from tillbook.operators.quality import filter_valid_rows
from tillbook.operators.ranking import assign_range_partitions
from tillbook.schemas import ORDER_DETAILS
from tillbook.skew import build_hot_key_filter
from tillbook.sources.scratch import materialize


def build_version_history(feed: DataFrame) -> DataFrame:
    """Collapse each order's consecutive valid rows with equal values into versions, by ``row_id``.

    Most orders are processed in a single window. To avoid skew, rows with a hot ``order_id`` are
    split into ranges that are processed in parallel and then merged.
    """
    valid_rows = filter_valid_rows(feed).select(
        "order_id", "row_id", "batch_id", struct(*ORDER_DETAILS).alias("details")
    )
    is_hot_key = build_hot_key_filter(
        feed.filter(col("order_id").isNotNull()), ["order_id"]
    )
    if is_hot_key is None:
        return _format_versions(_find_version_starts(valid_rows, ["order_id"]))
    non_hot_starts = _find_version_starts(valid_rows.filter(~is_hot_key), ["order_id"])
    return _format_versions(non_hot_starts).unionByName(
        _format_versions(_find_version_starts_by_range(valid_rows.filter(is_hot_key)))
    )


def _find_version_starts(
    df: DataFrame,
    partition_cols: Sequence[str],
    preceding_details: Column | None = None,
) -> DataFrame:
    """Return rows whose details differ from the previous row, with their row number as ``place``.

    If given, ``preceding_details`` is the previous value for each window partition's first row.
    """
    window = Window.partitionBy(*partition_cols).orderBy("row_id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged_details = coalesce(lag("details").over(window), lit(preceding_details))
    return (
        df.select(
            *partition_cols,
            "row_id",
            "batch_id",
            col("details").eqNullSafe(lagged_details).alias("is_repeat"),
            row_number().over(window).cast("bigint").alias("place"),
            count("*").over(unbounded_window).alias("last_place"),
        )
        .filter(~col("is_repeat"))
        .withColumns(
            {
                "version": row_number().over(window),
                "next_place": lead("place").over(window),
                "next_batch": lead("batch_id").over(window),
            }
        )
    )


def _find_version_starts_by_range(df: DataFrame) -> DataFrame:
    """Apply ``_find_version_starts`` to each ``row_id`` range and merge the results per order."""
    range_keys = ["order_id", "range"]
    range_window = Window.partitionBy("order_id").orderBy("range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    ranged = assign_range_partitions(df, "order_id", "row_id")
    # Each range needs the preceding details and a row offset to find and number its version starts.
    boundaries = materialize(
        ranged.groupBy(*range_keys)
        .agg(
            count("*").alias("rows"), max_by("details", "row_id").alias("last_details")
        )
        .select(
            *range_keys,
            lag("last_details").over(range_window).alias("details_before"),
            coalesce(F.sum("rows").over(preceding_window), lit(0)).alias("rows_before"),
            F.sum("rows").over(Window.partitionBy("order_id")).alias("all_rows"),
        )
    )
    version_starts = materialize(
        _find_version_starts(
            ranged.join(boundaries, range_keys), range_keys, col("details_before")
        )
        .join(boundaries.drop("details_before"), range_keys)
        .withColumns(
            {
                "place": col("place") + col("rows_before"),
                "next_place": col("next_place") + col("rows_before"),
                "last_place": col("all_rows"),
            }
        )
    )
    # Version numbers continue across ranges, and a range's last version ends in a later range.
    version_offsets = (
        version_starts.groupBy(*range_keys)
        .agg(
            count("*").alias("versions"),
            F.min(struct("place", "batch_id")).alias("opening"),
        )
        .select(
            *range_keys,
            coalesce(F.sum("versions").over(preceding_window), lit(0)).alias(
                "versions_before"
            ),
            lead("opening").over(range_window).alias("following"),
        )
    )
    return version_starts.join(version_offsets, range_keys).withColumns(
        {
            "version": (col("version") + col("versions_before")).cast("int"),
            "next_place": coalesce("next_place", "following.place"),
            "next_batch": coalesce("next_batch", "following.batch_id"),
        }
    )


def _format_versions(version_starts: DataFrame) -> DataFrame:
    end_position = coalesce("next_place", col("last_place") + 1)
    return version_starts.select(
        "order_id",
        "version",
        col("row_id").alias("first_row_id"),
        col("batch_id").alias("from_batch"),
        col("next_batch").alias("to_batch"),
        (end_position - col("place")).alias("deliveries"),
    )
