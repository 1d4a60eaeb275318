"""Queries that examine the staged feed without loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import enrich, feed_audits, incremental, quality, versions
from tillbook.queries import shared_sql as sql
from tillbook.schemas import FACT_SCHEMA, LABEL_COLUMNS, ORDER_DETAILS
from tillbook.sources.datasets import order_facts, order_feed
from tillbook.sources.tables import enforce_schema


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged orders to the fact table's types, add amounts and flag rows with no nulls."""
    feed = order_feed(spark, data_dir).drop("batch_id", "received_at")
    return enrich.flag_conforming(enrich.enrich_staged_orders(feed))


ENRICHED_SALES_SQL = f"""
WITH {sql.PARSED_FEED}
SELECT row_id, {sql.FACT_COLUMNS_SQL},
    {sql.format_each("{0} IS NOT NULL", FACT_SCHEMA.names, " AND ")} AS conforms
FROM ({sql.enrich_feed("readable")})"""


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the fact table schema on the staged orders that have no null values."""
    return enforce_schema(
        enriched_sales(spark, data_dir).filter("conforms"), FACT_SCHEMA
    )


CONFORM_SCHEMA_SQL = (
    f"SELECT {sql.FACT_COLUMNS_SQL} FROM ({ENRICHED_SALES_SQL}) WHERE conforms"
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unparseable values per staged batch and order column."""
    return quality.count_nulls(order_feed(spark, data_dir))


_COLUMN_COUNTS = """
SELECT f.batch_id, '{0}' AS column_name, count(*) AS row_count,
    count(*) FILTER (f.{0} IS NULL) AS null_values,
    count(*) FILTER (f.{0} IS NOT NULL AND r.{0} IS NULL) AS unreadable_values
FROM order_feed f JOIN readable r USING (row_id) GROUP BY f.batch_id"""
NULL_COUNTS_SQL = (
    f"WITH {sql.PARSED_FEED} {sql.format_each(_COLUMN_COUNTS, separator=' UNION ALL')}"
)


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged orders with an out-of-range quantity, price or discount."""
    return quality.find_range_violations(order_feed(spark, data_dir))


RANGE_VIOLATIONS_SQL = f"""
WITH {sql.PARSED_FEED}
SELECT row_id, 'invalid_quantity' AS rule, batch_id, order_id, store_id,
    CAST(quantity AS DOUBLE) AS bad_value
FROM readable WHERE quantity <= 0
UNION ALL SELECT row_id, 'invalid_price', batch_id, order_id, store_id, unit_price
FROM readable WHERE unit_price < 0
UNION ALL SELECT row_id, 'invalid_discount', batch_id, order_id, store_id, discount
FROM readable WHERE discount < 0 OR discount > 1"""


def range_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range quantities, prices and discounts in each staged batch."""
    batches = quality.nullify_unparseable_values(order_feed(spark, data_dir)).groupBy(
        "batch_id"
    )
    return batches.agg(*quality.violation_counts()).select(
        "batch_id", *quality.RANGE_COUNTS
    )


RANGE_VIOLATION_COUNTS_SQL = f"""
WITH {sql.PARSED_FEED}
SELECT batch_id, {sql.RANGE_COUNTS} FROM readable GROUP BY batch_id"""


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs within each staged batch and count their distinct versions."""
    return quality.duplicate_orders(order_feed(spark, data_dir))


DUPLICATE_ORDERS_SQL = f"""
SELECT batch_id, order_id, count(*) - 1 AS surplus_rows,
    count(DISTINCT ({sql.ORDER_COLUMNS_SQL})) AS versions, min(row_id) AS first_row_id
FROM order_feed GROUP BY batch_id, order_id HAVING count(*) > 1"""


def loaded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order IDs in the fact table."""
    return incremental.get_distinct_order_ids(order_facts(spark, data_dir))


LOADED_KEYS_SQL = "SELECT DISTINCT order_id FROM order_facts"


def new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows whose order ID is not yet in the fact table."""
    feed = order_feed(spark, data_dir).drop("received_at")
    return incremental.new_orders(feed, order_facts(spark, data_dir))


NEW_SALES_SQL = f"""
SELECT row_id, batch_id, {sql.ORDER_COLUMNS_SQL} FROM order_feed
WHERE order_id NOT IN (SELECT order_id FROM order_facts)"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source, already loaded and new rows per staged batch as a dry run of the load."""
    return incremental.reconcile(
        order_feed(spark, data_dir), order_facts(spark, data_dir)
    )


LOAD_RECONCILIATION_SQL = f"""
SELECT f.batch_id, (SELECT count(DISTINCT order_id) FROM order_facts) AS existing_orders,
    count(*) AS source_records, count(*) - count(n.row_id) AS already_loaded,
    count(n.row_id) AS new_records, count(*) - count(f.order_id) AS null_keys
FROM order_feed f LEFT JOIN ({NEW_SALES_SQL}) n ON f.row_id = n.row_id
GROUP BY f.batch_id"""


def skipped_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates to existing orders that the insert-only load skips."""
    return feed_audits.skipped_changes(
        order_feed(spark, data_dir), order_facts(spark, data_dir)
    )


SKIPPED_CHANGES_SQL = f"""
WITH {sql.VALID_FEED}
SELECT row_id, batch_id, order_id, concat_ws(',', {sql.format_each(
    "CASE WHEN bool_and(s.{0} IS DISTINCT FROM f.{0}) THEN '{0}' END", ORDER_DETAILS)})
    AS changed_columns
FROM ({sql.enrich_feed("valid")}) s JOIN order_facts f USING (order_id)
GROUP BY row_id, batch_id, order_id
HAVING changed_columns <> ''"""


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each staged order's versions with the batches that introduced and superseded them."""
    return versions.build_version_history(order_feed(spark, data_dir))


ORDER_VERSION_HISTORY_SQL = f"""
WITH {sql.VALID_FEED},
marked AS (
    SELECT *, ({sql.ORDER_COLUMNS_SQL}) IS DISTINCT FROM
        lag(({sql.ORDER_COLUMNS_SQL})) OVER (PARTITION BY order_id ORDER BY row_id) AS differs
    FROM valid),
numbered AS (
    SELECT *, count(*) FILTER (differs) OVER (PARTITION BY order_id ORDER BY row_id) AS n
    FROM marked)
SELECT order_id, CAST(n AS INTEGER) AS version, min(row_id) AS first_row_id,
    arg_min(batch_id, row_id) AS from_batch,
    lead(arg_min(batch_id, row_id)) OVER (PARTITION BY order_id ORDER BY n) AS to_batch,
    count(*) AS deliveries
FROM numbered GROUP BY order_id, n"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival lag and count distinct order dates for each staged batch."""
    return feed_audits.late_arrivals(order_feed(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
WITH {sql.PARSED_FEED},
lags AS (
    SELECT *, CAST(make_timestamp(epoch_us(received_at)) AS DATE) - order_date AS days
    FROM readable)
SELECT batch_id, count(days) AS dated_rows, count(*) - count(days) AS undated_rows,
    count(*) FILTER (days > 1) AS late_rows, count(*) FILTER (days < 0) AS future_rows,
    CAST(max(days) AS INTEGER) AS max_lag_days, count(DISTINCT order_date) AS days_touched
FROM lags GROUP BY batch_id"""


def batch_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each staged batch's label distribution from historical orders."""
    return feed_audits.compute_distribution_drift(
        order_feed(spark, data_dir), order_facts(spark, data_dir)
    )


BATCH_MIX_DRIFT_SQL = f"""
WITH sent AS (
    SELECT batch_id, dimension, member,
        count(*) / sum(count(*)) OVER (PARTITION BY batch_id, dimension) AS share
    FROM {sql.unpivot_dimensions("order_feed", LABEL_COLUMNS)} GROUP BY batch_id, dimension, member),
history AS (
    SELECT dimension, member, count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share
    FROM {sql.unpivot_dimensions("order_facts", LABEL_COLUMNS)} GROUP BY dimension, member),
both_sides AS (
    SELECT * FROM sent
    UNION ALL
    SELECT batch_id, dimension, member, -share
    FROM history JOIN (SELECT DISTINCT batch_id, dimension FROM sent) USING (dimension)),
gaps AS (
    SELECT batch_id, dimension, member, abs(sum(share)) AS gap, min(share) > 0 AS unseen
    FROM both_sides GROUP BY batch_id, dimension, member)
SELECT batch_id, dimension, sum(gap) / 2 AS distance, count(member) FILTER (unseen) AS unseen_values
FROM gaps GROUP BY batch_id, dimension"""
