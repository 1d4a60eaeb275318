"""Sessionize staged orders into visits per customer and store."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, when
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from tillbook.functions.dates import gap_exceeds, window_start
from tillbook.schemas import optional, required
from tillbook.skew import shuffle_join

VISITOR_KEYS = ["customer_id", "store_id"]

_VISITOR_FIELDS = required(**dict.fromkeys(VISITOR_KEYS, StringType()))
ACTIVITY_SCHEMA = StructType(
    _VISITOR_FIELDS
    + optional(order_id=LongType())
    + required(
        slot=TimestampType(),
        first=TimestampType(),
        last=TimestampType(),
        rows=LongType(),
    )
)
VISIT_SCHEMA = StructType(
    _VISITOR_FIELDS
    + required(visit_start=TimestampType(), visit_end=TimestampType())
    + required(row_count=LongType(), order_count=LongType())
)


def aggregate_visitor_activity(feed: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate by visitor, order and time slot of length ``gap``; no slot spans two visits."""
    slot = window_start(col("received_at"), gap).alias("slot")
    return (
        feed.dropna(subset=VISITOR_KEYS)
        .groupBy(*VISITOR_KEYS, "order_id", slot)
        .agg(
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
            count("*").alias("rows"),
        )
    )


def sessionize_visits(activity: DataFrame, gap: timedelta) -> DataFrame:
    """Split activity into visits at gaps longer than ``gap``, counting rows and distinct orders.

    The window runs over one row per slot, so even a hot key's partition is bounded by the number
    of time slots.
    """
    slot_keys = [*VISITOR_KEYS, "slot"]
    window = Window.partitionBy(*VISITOR_KEYS).orderBy("slot")
    is_same_visit = ~gap_exceeds(lag("last").over(window), col("first"), gap)
    slots = (
        activity.groupBy(*slot_keys)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opened", when(is_same_visit, None).otherwise(col("first")))
        .select(*slot_keys, F.max("opened").over(window).alias("visit_start"))
    )
    return (
        shuffle_join(activity, slots, slot_keys)
        .groupBy(*VISITOR_KEYS, "visit_start")
        .agg(
            F.max("last").alias("visit_end"),
            F.sum("rows").alias("row_count"),
            count_distinct("order_id").alias("order_count"),
        )
    )
