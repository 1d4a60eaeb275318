"""Load staged orders with row-level validation instead of the batch-level quality gate."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import LongType, StringType, StructType

from tillbook.operators.enrich import enrich_staged_orders
from tillbook.operators.incremental import (
    get_latest_staged_orders,
    get_existing_ids,
    unseen_staged_orders,
    exclude_order_ids,
)
from tillbook.operators.quality import failed_columns
from tillbook.schemas import FEED_SCHEMA, required
from tillbook.skew import lookup_join, shuffle_join
from tillbook.sources.fact_table import ADDRESS, FactTable, collect_distinct_days
from tillbook.sources.scratch import materialize, staged
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse

QUARANTINE_SCHEMA = StructType(
    FEED_SCHEMA.fields + required(failed_columns=StringType())
)
OVERFLOW_SCHEMA = StructType(required(row_id=LongType(), order_id=LongType()))

log = logging.getLogger(__name__)


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of invalid staged rows, stored as received with their ``failed_columns``."""
    return warehouse.table("quarantine", QUARANTINE_SCHEMA)


def overflow_table(warehouse: Warehouse) -> Table:
    """Return the table of rows selected for loading whose amounts overflow the fact schema."""
    return warehouse.table("too_large_orders", OVERFLOW_SCHEMA)


def drop_overflowing_orders(orders: DataFrame, report_table: Table) -> DataFrame:
    """Drop, log and report overflowing rows. ``orders`` must be enriched and materialized."""
    has_overflow = col("gross_sales").isNull()
    if overflow_count := orders.filter(has_overflow).count():
        log.warning(
            "%d orders are too large to store; see %s",
            overflow_count,
            report_table.location,
        )
        reported_ids = report_table.read().select("row_id").hint("merge")
        report_table.append(
            orders.filter(has_overflow).join(reported_ids, "row_id", "left_anti")
        )
    return orders.filter(~has_overflow)


def append_new_orders(feed: DataFrame, warehouse: Warehouse) -> None:
    """Append the first valid staged row of each order that is not yet in the fact table.

    If that row's amounts overflow, it is reported and no later row is loaded instead.
    """
    new_orders = unseen_staged_orders(feed, warehouse.facts.read_checked())
    with staged(enrich_staged_orders(new_orders)) as new_orders:
        warehouse.facts.append(
            drop_overflowing_orders(new_orders, overflow_table(warehouse))
        )


def load_with_quarantine(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the first valid row of each new order and quarantine invalid rows.

    Returns the feed with each row's ``failed_columns`` and ``outcome``: quarantined,
    already_loaded, repeat or loaded. Writes to both tables are idempotent.
    """
    valid_rows = feed.filter(failed_columns().isNull())
    first_rows = valid_rows.groupBy("order_id").agg(
        F.min("row_id").alias("first_row_id")
    )
    new_orders = exclude_order_ids(
        first_rows, get_existing_ids(warehouse.facts.read_checked(), feed)
    )
    outcome = (
        when(col("failed_columns").isNotNull(), "quarantined")
        .when(col("first_row_id").isNull(), "already_loaded")
        .when(col("first_row_id") < col("row_id"), "repeat")
        .otherwise("loaded")
    )
    outcomes = materialize(
        shuffle_join(feed, new_orders, ["order_id"], "left")
        .withColumn("failed_columns", failed_columns())
        .select(*feed.columns, "failed_columns", outcome.alias("outcome"))
    )

    warehouse.facts.append(
        enrich_staged_orders(outcomes.filter(col("outcome") == "loaded"))
    )
    quarantine = quarantine_table(warehouse)
    invalid_rows = outcomes.filter(col("outcome") == "quarantined")
    quarantined_ids = quarantine.read().select("row_id").hint("merge")
    quarantine.append(invalid_rows.join(quarantined_ids, "row_id", "left_anti"))
    return outcomes


def upsert_feed(feed: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the latest valid staged row of each order into the fact table by ``order_id``.

    If that row's amounts overflow, it is reported and the order is left unchanged.
    """
    with staged(enrich_staged_orders(get_latest_staged_orders(feed))) as latest_orders:
        updates = drop_overflowing_orders(latest_orders, overflow_table(warehouse))
        replace_orders(warehouse.facts, updates, updates)


def replace_orders(
    table: FactTable,
    ids_to_delete: DataFrame,
    orders: DataFrame,
    id_filter: Column | str = "true",
) -> None:
    """Delete all rows whose ``order_id`` is in ``ids_to_delete`` and insert ``orders``.

    Rows are matched by id only, and only the affected date partitions are rewritten. Both inputs
    are read several times. ``id_filter`` must match every id in ``ids_to_delete``.
    """
    existing = table.read_addressed()
    row_addresses = existing.filter(id_filter).select(
        "order_id", "order_date", *ADDRESS
    )
    matches = lookup_join(
        row_addresses, ids_to_delete.select("order_id"), ["order_id"], "left_semi"
    )
    with staged(matches) as rows_to_delete:
        days = collect_distinct_days(
            rows_to_delete.select("order_date").union(orders.select("order_date"))
        )
        table.edit_days(existing, days, rows_to_delete, orders)
