"""Identify new orders for incremental loads and deduplicate rows by order id.

Orders are matched on ``order_id`` alone. An order resent with a different date is still an
existing order, so existing ids are never filtered by date.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from tillbook.operators.quality import filter_valid_rows
from tillbook.schemas import ORDER_COLUMNS
from tillbook.skew import fits_broadcast, shuffle_join, deduplicate_hot_keys

_MAX_ID_BUCKETS = 2_048
_MAX_ID_RANGES = 32


def get_distinct_order_ids(orders: DataFrame) -> DataFrame:
    """Return the distinct non-null order ids, reading only that column."""
    return orders.select("order_id").filter(col("order_id").isNotNull()).distinct()


def build_id_range_filter(batch: DataFrame) -> Column:
    """Build a range predicate covering all order ids in ``batch``, for Parquet pushdown.

    Ids are bucketed at the finest granularity that keeps the bucket count bounded. The buckets
    are then merged into a few ranges that exclude the widest gaps.
    """
    ids = batch.select("order_id").dropna()
    shifts = range(0, 64, 7)
    bucket_counts = ids.agg(
        *(approx_count_distinct(shiftright("order_id", n)) for n in shifts)
    )
    shift = next(
        n for n, count in zip(shifts, bucket_counts.first()) if count <= _MAX_ID_BUCKETS
    )
    buckets = ids.groupBy(shiftright("order_id", shift))
    bounds = sorted(
        row[1:] for row in buckets.agg(F.min("order_id"), F.max("order_id")).collect()
    )
    if not bounds:
        return lit(False)
    gap_indices = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = [0, *sorted(gap_indices[: _MAX_ID_RANGES - 1]), len(bounds)]
    ranges = ((bounds[start][0], bounds[end - 1][1]) for start, end in pairwise(splits))
    return expr(
        " OR ".join(f"order_id BETWEEN {low}L AND {high}L" for low, high in ranges)
    )


def narrowed_to(
    facts: DataFrame, batch: DataFrame, batch_rows: int | None = None
) -> DataFrame:
    """Filter ``facts`` to the order ids in ``batch``, or return it as is if the batch is large.

    A small batch's ids are broadcast, so a large table is scanned but not shuffled.
    Pass ``batch_rows`` to avoid counting a batch that is expensive to read.
    """
    batch_ids = batch.select("order_id")
    if fits_broadcast(batch_ids, batch_rows):
        return facts.join(broadcast(batch_ids), "order_id", "left_semi")
    return facts


def get_existing_ids(
    facts: DataFrame, batch: DataFrame, batch_rows: int | None = None
) -> DataFrame:
    """Return ids from ``facts``, including all those also in ``batch``, for a semi or anti join.

    The result may contain duplicates, but never enough to skew a task.
    """
    ids = facts.select("order_id")
    candidate_ids = narrowed_to(ids, batch, batch_rows)
    return (
        deduplicate_hot_keys(ids, ["order_id"])
        if candidate_ids is ids
        else candidate_ids.distinct()
    )


def exclude_order_ids(orders: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti join ``orders`` against ``ids``. Assumes ``orders`` has few rows per id."""
    return orders.join(ids.hint("merge"), "order_id", "left_anti")


def new_orders(source: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the ``source`` rows whose id is not in ``facts``, including duplicates.

    Rows with a null id cannot be matched, so they count as new only when ``facts`` is empty.
    """
    if facts.isEmpty():
        return source
    keyed_rows = source.filter(col("order_id").isNotNull())
    new_rows = shuffle_join(
        keyed_rows, get_existing_ids(facts, source), ["order_id"], "left_anti"
    )
    return new_rows.select(*source.columns)


def reconcile(
    source: DataFrame, facts: DataFrame, batch: str = "batch_id"
) -> DataFrame:
    """Count the rows ``new_orders`` would keep and skip, for each batch independently."""
    existing = get_distinct_order_ids(facts)
    id_counts = source.groupBy(batch, "order_id").count()
    has_id = col("order_id").isNotNull()
    batch_counts = (
        id_counts.join(
            existing.withColumn("is_stored", lit(True)).hint("merge"),
            "order_id",
            "left",
        )
        .groupBy(batch)
        .agg(
            F.sum("count").alias("source_records"),
            _count_rows_where(has_id & col("is_stored").isNull()).alias("unseen"),
            _count_rows_where(~has_id).alias("null_keys"),
        )
        .withColumn("existing_orders", existing.agg(F.count("*")).scalar())
    )
    new_count = when(col("existing_orders") == 0, col("source_records")).otherwise(
        col("unseen")
    )
    return batch_counts.select(
        batch,
        "existing_orders",
        "source_records",
        (col("source_records") - new_count).alias("already_loaded"),
        new_count.alias("new_records"),
        "null_keys",
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def get_first_per_order(df: DataFrame, order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each order."""
    return _select_one_per_order(df, min_by(_non_key_struct(df), order_by))


def get_last_per_order(df: DataFrame, order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each order."""
    return _select_one_per_order(df, max_by(_non_key_struct(df), order_by))


def deduplicate_orders(df: DataFrame) -> DataFrame:
    """Keep the smallest row for each order, comparing non-key columns from left to right."""
    return _select_one_per_order(df, F.min(_non_key_struct(df)))


def _non_key_struct(df: DataFrame) -> Column:
    return struct(*(name for name in df.columns if name != "order_id"))


def _select_one_per_order(df: DataFrame, agg_expr: Column) -> DataFrame:
    # Partial aggregation lets each task deduplicate its rows before the shuffle.
    deduplicated = df.groupBy("order_id").agg(agg_expr.alias("details"))
    return deduplicated.select("order_id", "details.*").select(*df.columns)


def unseen_staged_orders(
    feed: DataFrame, facts: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Return the first valid staged row of each order not in ``facts``, with its raw values.

    Only ``row_id`` and the given order ``columns`` are shuffled.
    """
    valid_rows = filter_valid_rows(feed).select("row_id", *columns)
    return exclude_order_ids(
        get_first_per_order(valid_rows, "row_id"), get_existing_ids(facts, feed)
    )


def get_latest_staged_orders(feed: DataFrame) -> DataFrame:
    """Return ``row_id`` and the raw order columns of each order's latest valid staged row."""
    return get_last_per_order(
        filter_valid_rows(feed).select("row_id", *ORDER_COLUMNS), "row_id"
    )
