"""Queries that run a load or repair on a temporary warehouse and return the stored results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.quality import ERROR_COUNTS
from tillbook.plans import feed_load, maintenance, summaries
from tillbook.plans.gate import admit_batches
from tillbook.plans.load import audit_table, load_orders
from tillbook.plans.reports import publish_reports
from tillbook.plans.retries import SUCCESS
from tillbook.plans.ungated_load import load_without_gate
from tillbook.queries import shared_sql as sql
from tillbook.queries.files import QUALITY_REPORT_SQL
from tillbook.queries.workspace import (
    create_empty_warehouse,
    create_landing_folder,
    prepare_load_workspace,
    create_seeded_warehouse,
)
from tillbook.schemas import FEED_SCHEMA
from tillbook.session import run_concurrently
from tillbook.sources.datasets import flat_orders, order_facts, order_feed


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order files through the quality gate and return the fact table."""
    source, warehouse = prepare_load_workspace(spark, data_dir)
    load_orders(spark, source, warehouse.root.path)
    return warehouse.facts.read()


INCREMENTAL_LOAD_SQL = f"WITH {sql.GATED_LOAD} SELECT * FROM loaded"


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order files through the quality gate and return each file's audit record."""
    source, warehouse = prepare_load_workspace(spark, data_dir)
    load_orders(spark, source, warehouse.root.path)
    file_runs = audit_table(warehouse).read().filter("file_id IS NOT NULL")
    return file_runs.select(
        "file_id",
        "source_records",
        "transformed_records",
        "new_records",
        "data_quality_status",
        "load_status",
        "status",
        "failed_tasks",
        "error_message",
    )


LOAD_AUDIT_SQL = f"""
WITH {sql.GATED_LOAD},
counts AS (
    SELECT *,
        (SELECT count(*) FROM priced p WHERE p.file_id = q.file_id) AS sent,
        (SELECT count(*) FROM appended a WHERE a.file_id = q.file_id) AS added,
        file_id NOT IN (SELECT file_id FROM failed) AS is_loaded
    FROM ({QUALITY_REPORT_SQL}) q)
SELECT file_id, sent AS source_records, sent AS transformed_records, added AS new_records,
    c.status AS data_quality_status,
    CASE WHEN is_loaded THEN 'SUCCESS' WHEN total_errors > 0 THEN 'NOT_RUN' ELSE 'FAILED' END
        AS load_status,
    CASE WHEN is_loaded THEN 'SUCCESS' ELSE 'FAILED' END AS status,
    CAST(NOT is_loaded AS INTEGER) AS failed_tasks,
    'file_id=' || file_id || CASE
        WHEN total_errors > 0 THEN ' failed validation: '
            || concat_ws(', ', {sql.format_each("'{0}=' || nullif({0}, 0)", ERROR_COUNTS)})
        WHEN NOT is_loaded THEN ' has a new order too large to store'
        END AS error_message
FROM counts c"""


def ungated_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order files without the quality gate and return the appended rows."""
    source, warehouse = prepare_load_workspace(spark, data_dir)
    return load_without_gate(spark, source, warehouse.root.path).appended


UNGATED_APPEND_LOAD_SQL = f"""
WITH RECURSIVE {sql.FILE_RECORDS},
{sql.sequential_load("priced", "order_facts")}
SELECT file_id, {sql.FACT_COLUMNS_SQL} FROM unstored ANTI JOIN refused USING (file_id)
QUALIFY file_id = min(file_id) OVER (PARTITION BY order_id)"""


def append_new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's valid new orders and return the fact table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    feed_load.append_new_orders(order_feed(spark, data_dir), warehouse)
    return warehouse.facts.read()


APPEND_NEW_SALES_SQL = f"""
WITH {sql.VALID_FEED}
SELECT {sql.FACT_COLUMNS_SQL} FROM order_facts UNION ALL SELECT {sql.FACT_COLUMNS_SQL} FROM {sql.drop_overflowing_rows("unseen")}"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged batch and accept or reject it as a whole."""
    admitted_table = create_empty_warehouse(spark).table("admitted_orders", FEED_SCHEMA)
    return admit_batches(order_feed(spark, data_dir), admitted_table)


QUALITY_GATE_SQL = f"""
WITH {sql.PARSED_FEED}
SELECT batch_id, count(*) AS source_rows,
    {sql.format_each("count(*) - count({0})", separator=" + ")}
        + count(*) FILTER (quantity <= 0) + count(*) FILTER (unit_price < 0)
        + count(*) FILTER (discount < 0 OR discount > 1)
        + count(*) - count(DISTINCT [order_id]) AS total_errors,
    CASE WHEN total_errors = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
    CASE WHEN total_errors = 0 THEN count(*) ELSE 0 END AS admitted_rows
FROM readable GROUP BY batch_id"""


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid staged rows, quarantine invalid ones and return each row's outcome."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    outcomes = feed_load.load_with_quarantine(order_feed(spark, data_dir), warehouse)
    return outcomes.select(
        "row_id", "batch_id", "order_id", "outcome", "failed_columns"
    )


QUARANTINE_LOAD_SQL = f"""
WITH {sql.VALID_FEED},
storable AS {sql.drop_overflowing_rows("valid")},
in_range AS (
    SELECT * REPLACE (
        CASE WHEN quantity > 0 THEN quantity END AS quantity,
        CASE WHEN unit_price >= 0 THEN unit_price END AS unit_price,
        CASE WHEN discount BETWEEN 0 AND 1 THEN discount END AS discount)
    FROM readable)
SELECT row_id, batch_id, order_id, CASE
        WHEN row_id NOT IN (SELECT row_id FROM storable) THEN 'quarantined'
        WHEN order_id IN (SELECT order_id FROM order_facts) THEN 'already_loaded'
        WHEN row_id IN (SELECT min(row_id) FROM storable GROUP BY order_id) THEN 'loaded'
        ELSE 'repeat' END AS outcome,
    coalesce(
        nullif(concat_ws(',', {sql.format_each("CASE WHEN {0} IS NULL THEN '{0}' END")}), ''),
        CASE WHEN row_id NOT IN (SELECT row_id FROM storable) THEN 'gross_sales' END)
        AS failed_columns
FROM in_range"""


def upsert_resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged orders and return the fact table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    feed_load.upsert_feed(order_feed(spark, data_dir), warehouse)
    return warehouse.facts.read()


UPSERT_RESENT_ORDERS_SQL = f"""
WITH {sql.VALID_FEED}, winners AS {sql.drop_overflowing_rows("latest")}
SELECT {sql.FACT_COLUMNS_SQL} FROM order_facts ANTI JOIN winners USING (order_id)
UNION ALL SELECT {sql.FACT_COLUMNS_SQL} FROM winners"""


def refresh_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four summary tables from the fact table and return their union."""
    warehouse = create_empty_warehouse(spark)
    summaries.refresh_summaries(order_facts(spark, data_dir), warehouse)
    return summaries.read_stacked_summaries(warehouse)


REFRESH_SUMMARIES_SQL = f"""
SELECT dimension, member, count(*) AS order_count, {sql.STACKED_SUMS}
FROM {sql.unpivot_dimensions("order_facts")}
GROUP BY dimension, member"""


def incremental_summary_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's new orders into the stored daily summary and return it."""
    daily_summary = summaries.IncrementalDailySummary(create_empty_warehouse(spark))
    daily_summary.update(order_feed(spark, data_dir), order_facts(spark, data_dir))
    return daily_summary.read()


INCREMENTAL_SUMMARY_UPDATE_SQL = f"""
WITH {sql.VALID_FEED}
SELECT order_date, count(*) AS order_count,
    {sql.null_propagating_sum("quantity", "BIGINT")} AS total_quantity,
    {sql.null_propagating_sum("gross_sales")} AS gross_sales,
    {sql.null_propagating_sum("discount_amount")} AS total_discount,
    {sql.null_propagating_sum("net_sales")} AS net_sales, count(row_id) AS added_orders
FROM (SELECT * FROM order_facts UNION ALL BY NAME {sql.enrich_for_aggregation("unseen")})
GROUP BY order_date"""


def partitioned_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the flat order table to a partitioned, clustered table and return it."""
    fact_table = create_empty_warehouse(spark).facts
    maintenance.migrate_flat_table(spark, f"{data_dir}/flat_orders.parquet", fact_table)
    return fact_table.read()


PARTITIONED_COPY_SQL = "SELECT * FROM flat_orders"


def migrate_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the flat table, load the order files, publish reports and return the summaries."""
    warehouse = create_empty_warehouse(spark)
    flat_path = f"{data_dir}/flat_orders.parquet"
    source, _ = run_concurrently(
        spark,
        lambda: create_landing_folder(spark, data_dir),
        lambda: maintenance.migrate_flat_table(spark, flat_path, warehouse.facts),
    )
    runs = load_orders(spark, source, warehouse.root.path)
    if not any(run.load_status == SUCCESS for run in runs):
        summaries.refresh_summaries(warehouse.facts.read(), warehouse)
    publish_reports(warehouse, f"{warehouse.root}/reports")
    stacked_summaries = summaries.read_stacked_summaries(warehouse)
    return stacked_summaries.select("dimension", "member", "order_count", "net_sales")


MIGRATE_LOAD_REPORT_SQL = f"""
WITH {sql.gated_load("flat_orders")}
SELECT dimension, member, count(order_id) AS order_count, {sql.NET_SALES}
FROM {sql.unpivot_dimensions("loaded")}
GROUP BY dimension, member"""


def backfill_days(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 3, 16),
    last: date = date(2026, 3, 22),
) -> DataFrame:
    """Backfill a date range from the flat table and summarize the fact table by day."""
    fact_table = create_seeded_warehouse(spark, data_dir).facts
    return maintenance.backfill_days(
        flat_orders(spark, data_dir), fact_table, first, last
    )


BACKFILL_DAYS_SQL = f"""
WITH usable AS (
    SELECT DISTINCT * FROM flat_orders
    WHERE order_date BETWEEN '2026-03-16' AND '2026-03-22' AND COLUMNS(*) IS NOT NULL),
restored AS (
    SELECT *, true AS replaced FROM usable
    UNION ALL SELECT *, false FROM order_facts ANTI JOIN usable USING (order_date))
SELECT order_date, replaced,
    (SELECT count(*) FROM order_facts f WHERE f.order_date = r.order_date) AS rows_before,
    count(*) AS rows_after, {sql.NET_SALES}
FROM restored r GROUP BY order_date, replaced"""


def sales_for_day(
    spark: SparkSession, data_dir: str, day: date = date(2026, 7, 8)
) -> DataFrame:
    """Read one day from the fact table using partition pruning."""
    return create_seeded_warehouse(spark, data_dir).facts.read_day(day)


SALES_FOR_DAY_SQL = "SELECT * FROM order_facts WHERE order_date = '2026-07-08'"
