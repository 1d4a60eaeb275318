"""Audit a staged feed's impact on the warehouse, beyond pass/fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    least,
    lit,
)

from tillbook.functions.dates import utc_date
from tillbook.functions.parsing import parse_date
from tillbook.functions.text import concat_matching_names
from tillbook.operators.enrich import cast_staged_orders
from tillbook.operators.incremental import get_distinct_order_ids, get_existing_ids
from tillbook.operators.quality import filter_valid_rows
from tillbook.operators.summaries import unpivot_dimensions
from tillbook.schemas import LABEL_COLUMNS, ORDER_DETAILS
from tillbook.skew import lookup_join, shuffle_join
from tillbook.sources.scratch import materialize


def late_arrivals(feed: DataFrame, grace_days: int = 1) -> DataFrame:
    """Summarize arrival lag and the number of distinct order dates for each batch."""
    arrivals = feed.select(
        "batch_id", "received_at", parse_date(col("order_date")).alias("day")
    )
    lag_days = datediff(utc_date(col("received_at")), "day")
    return arrivals.groupBy("batch_id").agg(
        count("day").alias("dated_rows"),
        count_if(col("day").isNull()).alias("undated_rows"),
        count_if(lag_days > grace_days).alias("late_rows"),
        count_if(lag_days < 0).alias("future_rows"),
        F.max(lag_days).alias("max_lag_days"),
        count_distinct("day").alias("days_touched"),
    )


def compute_distribution_drift(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare each batch's category, store and payment method distributions with historical data.

    ``distance`` is the total variation distance between the two distributions, and
    ``unseen_values`` counts the labels absent from the historical data.
    """
    batch = _count_by_dimension(feed, ["batch_id"]).withColumn(
        "share",
        col("rows") / F.sum("rows").over(Window.partitionBy("batch_id", "dimension")),
    )
    history = _count_by_dimension(facts, []).toDF(
        "past_dimension", "past_member", "past_rows"
    )
    join_condition = (col("dimension") == col("past_dimension")) & col(
        "member"
    ).eqNullSafe(col("past_member"))
    history_total = facts.count()
    history_count = coalesce("past_rows", lit(0))
    batch_label_diff = F.sum(
        F.abs(col("share") - history_count / max(history_total, 1))
    )
    # Labels missing from the batch contribute their full historical share: the unmatched remainder.
    missing_label_diff = (history_total - F.sum(history_count)) / max(history_total, 1)
    return (
        batch.join(history, join_condition, "left")
        .groupBy("batch_id", "dimension")
        .agg(
            least((batch_label_diff + missing_label_diff) / 2, lit(1.0)).alias(
                "distance"
            ),
            count_if(col("member").isNotNull() & (history_count == 0)).alias(
                "unseen_values"
            ),
        )
    )


def _count_by_dimension(orders: DataFrame, group_columns: list[str]) -> DataFrame:
    labels = unpivot_dimensions(orders, LABEL_COLUMNS, group_columns)
    return labels.groupBy(*group_columns, "dimension", "member").agg(
        count("*").alias("rows")
    )


def skipped_changes(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Find valid staged rows that resend an existing order with a value not in its stored rows.

    An insert-only load skips these updates. Both sides are unpivoted to (order, column, value)
    before comparison, which avoids join fan-out when an order has many rows on both sides.
    """
    resent_ids = materialize(
        get_distinct_order_ids(feed).join(
            get_existing_ids(facts, feed).hint("merge"), "order_id", "left_semi"
        )
    )
    existing = lookup_join(facts, resent_ids, ["order_id"], "left_semi")
    incoming = cast_staged_orders(filter_valid_rows(feed))
    resent = lookup_join(incoming, resent_ids, ["order_id"], "left_semi")

    keys = ["row_id", "batch_id", "order_id"]
    existing_values = unpivot_dimensions(
        existing, ORDER_DETAILS, ["order_id"]
    ).distinct()
    resent_values = unpivot_dimensions(materialize(resent), ORDER_DETAILS, keys)
    changes = shuffle_join(
        resent_values, existing_values, existing_values.columns, "left_anti"
    )
    change_flags = {name: bool_or(col("dimension") == name) for name in ORDER_DETAILS}
    return changes.groupBy(*keys).agg(
        concat_matching_names(change_flags).alias("changed_columns")
    )
