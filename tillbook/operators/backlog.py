"""Find orders that are still missing because every file containing them failed validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, max_by, when

from tillbook.operators.incremental import get_existing_ids, exclude_order_ids
from tillbook.operators.quality import FAIL, violates_any_rule, build_quality_report
from tillbook.skew import lookup_join
from tillbook.sources.scratch import materialize


def find_rejected_orders(orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the ids in ``orders`` that are neither in ``facts`` nor in a passing file.

    ``orders`` holds materialized, typed file records. ``reason`` is based on the last file that
    contained the order: invalid, repeated, or held_back for a valid order in a rejected file.
    """
    statuses = materialize(
        build_quality_report(orders, ["file_id"]).select("file_id", "status")
    )
    reason = (
        when(bool_or(violates_any_rule()), "invalid")
        .when(count("*") > 1, "repeated")
        .otherwise("held_back")
    )
    orders_by_file = (
        orders.filter(col("order_id").isNotNull())
        .groupBy("order_id", "file_id")
        .agg(count("*").alias("records"), reason.alias("reason"))
    )
    rejected = (
        lookup_join(orders_by_file, statuses, ["file_id"])
        .groupBy("order_id")
        .agg(
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
            F.sum("records").alias("deliveries"),
            max_by("reason", "file_id").alias("reason"),
            bool_and(col("status") == FAIL).alias("always_rejected"),
        )
        .filter("always_rejected")
        .drop("always_rejected")
    )
    return exclude_order_ids(rejected, get_existing_ids(facts, orders))
