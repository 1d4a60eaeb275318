"""Queries that land the archived order files as CSV and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import enrich, quality
from tillbook.operators.backlog import find_rejected_orders
from tillbook.operators.file_overlap import compute_file_overlap
from tillbook.operators.reports import ORDER_VIEW_COLUMNS
from tillbook.operators.schema_drift import detect_schema_drift
from tillbook.operators.summaries import build_stacked_summaries
from tillbook.queries import shared_sql as sql
from tillbook.queries.workspace import land_and_list_files, land_and_read_orders
from tillbook.sources.datasets import order_facts
from tillbook.sources.order_files import file_listing, read_fields, read_orders
from tillbook.sources.scratch import materialize


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order file records as strings by header name and flag malformed rows."""
    return land_and_read_orders(spark, data_dir)


CSV_INGEST_SQL = f"WITH {sql.FILE_RECORDS} SELECT * FROM raw"


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order file records into typed columns and list each row's unparseable fields."""
    return enrich.parse_raw_orders(
        land_and_read_orders(spark, data_dir).drop("malformed")
    )


TYPED_SALES_SQL = f"""
WITH {sql.FILE_RECORDS},
with_text AS (SELECT *, raw AS sent FROM raw)
SELECT file_id, {sql.ORDER_COLUMNS_SQL}, nullif(concat_ws(',',
    {sql.format_each("CASE WHEN sent.{0} IS NOT NULL AND {0} IS NULL THEN '{0}' END")}), '')
    AS unreadable
FROM ({sql.cast_raw_orders("with_text")})"""


def order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gross, discount and net amounts for each order file record."""
    return enrich.enrich_raw_orders(land_and_read_orders(spark, data_dir)).select(
        "file_id", *ORDER_VIEW_COLUMNS
    )


ORDER_AMOUNTS_SQL = f"""
WITH {sql.FILE_RECORDS}
SELECT file_id, order_id, order_date, category, quantity, gross_sales, discount_amount, net_sales
FROM priced"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, range violations, duplicate IDs and pass/fail status per order file."""
    files = land_and_list_files(spark, data_dir)
    orders = enrich.parse_raw_orders(read_orders(spark, files))
    report = quality.build_quality_report(orders, ["file_id"]).drop("row_count")
    return quality.with_empty_batches(
        report, file_listing(spark, files).select("file_id")
    )


QUALITY_REPORT_SQL = f"""
WITH {sql.FILE_RECORDS},
counts AS (
    SELECT f.file_id,
        {sql.format_each("count(t.file_id) - count({0}) AS null_{0}")},
        {sql.RANGE_COUNTS},
        count(t.file_id) - count(DISTINCT [order_id]) FILTER (t.file_id IS NOT NULL)
            AS duplicate_orders
    FROM landing_files f LEFT JOIN typed t ON f.file_id = t.file_id
    GROUP BY f.file_id)
SELECT *, {sql.format_each("{0}", quality.ERROR_COUNTS, " + ")} AS total_errors,
    CASE WHEN total_errors = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM counts"""


def source_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four summaries for each order file, before any validation."""
    orders = enrich.enrich_raw_orders(land_and_read_orders(spark, data_dir))
    return build_stacked_summaries(orders, ["file_id"], counted="order_id")


SOURCE_SUMMARIES_SQL = f"""
WITH {sql.FILE_RECORDS}
SELECT file_id, dimension, member, count(order_id) AS order_count, {sql.STACKED_SUMS}
FROM {sql.unpivot_dimensions("priced")}
GROUP BY file_id, dimension, member"""


def file_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order file with the declared schema, inferring types from all records."""
    files = land_and_list_files(spark, data_dir)
    return detect_schema_drift(file_listing(spark, files), read_fields(spark, files))


FILE_SCHEMA_DRIFT_SQL = f"""
WITH {sql.FILE_RECORDS},
expected AS (SELECT file_id, names, [{sql.format_each("'{0}'")}] AS declared FROM headers),
named AS (SELECT DISTINCT *, unnest(names || declared) AS name FROM expected),
placed AS (SELECT *, list_position(names, name) AS place FROM named),
cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS place, trim(unnest(fields), ' ') AS cell
    FROM records),
kinds AS (
    SELECT file_id, place, count(*) AS filled, CASE
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')
            AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, {sql.DECIMAL_PATTERN})) THEN 'decimal'
        WHEN bool_and({sql.iso_date("cell")} IS NOT NULL) THEN 'date'
        ELSE 'string' END AS inferred_type
    FROM cells WHERE cell IS NOT NULL GROUP BY file_id, place)
SELECT file_id, coalesce(name, '') AS column_name, CAST(place AS INTEGER) AS "position", CASE
        WHEN place IS NULL THEN 'missing'
        WHEN list_position(declared, name) IS NULL THEN 'extra'
        WHEN list_position(declared, name) <> place THEN 'moved'
        ELSE 'same' END AS status,
    coalesce(filled, 0) AS filled_values, inferred_type
FROM placed LEFT JOIN kinds USING (file_id, place)"""


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order files that duplicate or update earlier files and count overlapping orders."""
    return compute_file_overlap(
        enrich.parse_raw_orders(land_and_read_orders(spark, data_dir))
    )


RESENT_FILES_SQL = f"""
WITH {sql.FILE_RECORDS},
sent AS (
    SELECT file_id, order_id, list_sort(list(DISTINCT ({sql.DETAIL_COLUMNS_SQL}))) AS content,
        count(*) OVER (PARTITION BY file_id) AS file_orders
    FROM typed WHERE order_id IS NOT NULL GROUP BY file_id, order_id)
SELECT s.file_id, e.file_id AS earlier_file_id, count(*) AS shared_orders,
    count(*) FILTER (s.content IS DISTINCT FROM e.content) AS changed_orders,
    count(*) / s.file_orders AS share_of_file
FROM sent s ASOF JOIN sent e ON s.order_id = e.order_id AND s.file_id > e.file_id
GROUP BY s.file_id, e.file_id, s.file_orders"""


def rejected_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are not yet loaded because every file containing them was rejected."""
    orders = materialize(enrich.parse_raw_orders(land_and_read_orders(spark, data_dir)))
    return find_rejected_orders(orders, order_facts(spark, data_dir))


REJECTED_ORDER_BACKLOG_SQL = f"""
WITH {sql.GATED_LOAD},
missing AS (
    SELECT *, file_id = max(file_id) OVER (PARTITION BY order_id) AS is_last
    FROM priced ANTI JOIN order_facts USING (order_id) ANTI JOIN offered USING (order_id)
    WHERE order_id IS NOT NULL)
SELECT order_id, min(file_id) AS first_file_id, max(file_id) AS last_file_id,
    count(*) AS deliveries, CASE
        WHEN bool_or(is_last AND NOT ({sql.IS_VALID})) THEN 'invalid'
        WHEN count(*) FILTER (is_last) > 1 THEN 'repeated'
        ELSE 'held_back' END AS reason
FROM missing GROUP BY order_id"""
