"""Migrate, backfill, deduplicate and compact the fact table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tillbook.operators.incremental import deduplicate_orders
from tillbook.operators.key_screen import apply_bloom_filter
from tillbook.operators.summaries import measures
from tillbook.schemas import CLUSTER_COLUMNS, FACT_SCHEMA, PARTITION_COLUMN
from tillbook.skew import lookup_join
from tillbook.sources.fact_table import (
    ADDRESS,
    FactTable,
    collect_distinct_days,
    build_day_filter,
)
from tillbook.sources.filesystem import Location
from tillbook.sources.scratch import materialize, staged

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Migration:
    """Migration result: whether this run created the table, its row count and expected layout."""

    created: bool
    row_count: int
    partition_column: str = PARTITION_COLUMN
    cluster_columns: tuple[str, ...] = CLUSTER_COLUMNS


def migrate_flat_table(spark: SparkSession, source: str, table: FactTable) -> Migration:
    """Copy the Parquet table ``source`` unchanged into ``table``, unless ``table`` exists."""
    source_location = Location(spark, source)
    if not source_location.exists():
        raise FileNotFoundError(f"flat table does not exist: {source}")
    created = not table.exists()
    if created:
        table.create(spark.read.schema(FACT_SCHEMA).parquet(source_location.pattern))
    migration = Migration(created, table.read().count())
    log.info("%s: %s", table.location, migration)
    return migration


def backfill_days(
    source_df: DataFrame, table: FactTable, start_date: date, end_date: date
) -> DataFrame:
    """Overwrite partitions in the inclusive date range with distinct, null-free source rows.

    Partitions with no such rows in ``source_df`` are unchanged. Returns one row per date in the
    table: whether it was ``replaced``, its row counts before and after, and its net sales.
    """
    valid_rows = source_df.filter(
        col("order_date").between(start_date, end_date)
    ).dropna()
    days = collect_distinct_days(valid_rows)
    counts_before = materialize(
        table.read_checked().groupBy("order_date").agg(count("*").alias("rows_before"))
    )
    table.replace_days(valid_rows.distinct(), days)

    totals_after = (
        table.read().groupBy("order_date").agg(*measures(["order_count", "net_sales"]))
    )
    return totals_after.join(counts_before, "order_date", "left").select(
        "order_date",
        build_day_filter(days).alias("replaced"),
        coalesce("rows_before", lit(0)).alias("rows_before"),
        col("order_count").alias("rows_after"),
        "net_sales",
    )


def dedupe_and_compact(table: FactTable) -> None:
    """Keep each order's first row in sort order and compact every partition into clustered files.

    The existing files need not be clustered. Rows with a null ``order_id`` are all kept.
    """
    existing = table.read_addressed(clustered=False)
    rows_with_id = existing.filter(col("order_id").isNotNull())
    duplicate_ids = (
        rows_with_id.groupBy("order_id")
        .count()
        .filter(col("count") > 1)
        .select("order_id")
    )
    row_address = struct(PARTITION_COLUMN, *ADDRESS)
    with staged(duplicate_ids) as staged_duplicate_ids:
        # Compare only potential duplicates to avoid shuffling the remaining rows by id.
        candidates = apply_bloom_filter(rows_with_id, staged_duplicate_ids)
        rows_to_keep = deduplicate_orders(candidates).select(
            "order_id", row_address.alias("kept")
        )
        with staged(rows_to_keep) as rows_to_keep:
            candidate_addresses = candidates.select(
                "order_id", PARTITION_COLUMN, *ADDRESS
            )
            rows_to_delete = lookup_join(
                candidate_addresses, rows_to_keep, ["order_id"]
            ).filter(row_address != col("kept"))
            table.edit_days(existing, collect_distinct_days(existing), rows_to_delete)
