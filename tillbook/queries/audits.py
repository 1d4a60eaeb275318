"""Queries that audit stored orders for data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import audits, trends
from tillbook.queries import shared_sql as sql
from tillbook.schemas import LABEL_COLUMNS
from tillbook.sources.datasets import flat_orders, order_facts


def amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's stored amounts against values recomputed with exact arithmetic."""
    return audits.audit_amounts(order_facts(spark, data_dir))


AMOUNT_AUDIT_SQL = """
WITH exact AS (
    SELECT *, CAST(quantity AS DECIMAL(19, 0)) * unit_price AS gross,
        round(gross * discount, 2) AS taken_off, round(gross * (1 - discount), 2) AS net
    FROM order_facts)
SELECT order_date, count(*) AS row_count,
    count(*) FILTER ((gross_sales, discount_amount, net_sales) <> (gross, taken_off, net))
        AS mismatched_rows,
    count(*) FILTER (discount_amount + net_sales <> gross_sales) AS unbalanced_rows,
    CAST(sum(net_sales - net) AS DECIMAL(28, 2)) AS net_difference
FROM exact GROUP BY order_date"""


def flat_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the flat table with the fact table by order date."""
    return audits.detect_table_drift(
        flat_orders(spark, data_dir), order_facts(spark, data_dir)
    )


FLAT_TABLE_DRIFT_SQL = """
WITH sides AS (
    SELECT 'flat' AS side, order_date, -net_sales AS net FROM flat_orders
    UNION ALL SELECT 'fact', order_date, net_sales FROM order_facts
    UNION ALL SELECT 'only flat', order_date, 0
    FROM (SELECT * FROM flat_orders EXCEPT ALL SELECT * FROM order_facts)
    UNION ALL SELECT 'only fact', order_date, 0
    FROM (SELECT * FROM order_facts EXCEPT ALL SELECT * FROM flat_orders))
SELECT order_date,
    count(*) FILTER (side = 'flat') AS flat_rows, count(*) FILTER (side = 'fact') AS fact_rows,
    count(*) FILTER (side = 'only flat') AS only_flat,
    count(*) FILTER (side = 'only fact') AS only_fact,
    CAST(coalesce(sum(net), 0) AS DECIMAL(28, 2)) AS net_difference
FROM sides GROUP BY order_date"""


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that split summary groups by differing only in case, spacing or Unicode form."""
    return audits.label_variants(order_facts(spark, data_dir))


LABEL_VARIANTS_SQL = f"""
WITH labels AS (
    SELECT dimension, member, count(*) AS row_count, {sql.NET_SALES},
        regexp_replace(trim(lower(nfc_normalize(member)), ' '), ' +', ' ', 'g') AS folded
    FROM {sql.unpivot_dimensions("order_facts", LABEL_COLUMNS)} GROUP BY dimension, member)
SELECT dimension, member AS label,
    first_value(member) OVER (PARTITION BY dimension, folded ORDER BY row_count DESC, member)
        AS preferred_label,
    row_count, net_sales
FROM labels QUALIFY count(*) OVER (PARTITION BY dimension, folded) > 1"""


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products recorded under more than one category."""
    return audits.product_category_conflicts(order_facts(spark, data_dir))


PRODUCT_CATEGORY_CONFLICTS_SQL = """
SELECT product_id, category, count(*) AS row_count,
    min(order_date) AS first_date, max(order_date) AS last_date,
    row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) = 1 AS is_main
FROM (SELECT product_id, lower(trim(category, ' ')) AS category, order_date FROM order_facts)
GROUP BY product_id, category
QUALIFY count(*) OVER (PARTITION BY product_id) > 1"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers relative to each product's median, such as misplaced decimal points."""
    return audits.price_outliers(order_facts(spark, data_dir))


PRICE_OUTLIERS_SQL = """
WITH medians AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM order_facts GROUP BY product_id HAVING count(*) >= 5)
SELECT order_id, order_date, product_id, unit_price, median_price,
    CASE WHEN unit_price > median_price THEN 'high' ELSE 'low' END AS direction
FROM order_facts JOIN medians USING (product_id)
WHERE median_price > 0 AND (unit_price > 5 * median_price OR 5 * unit_price < median_price)"""


def double_entered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate orders with identical details but different order IDs."""
    return audits.double_entered_orders(order_facts(spark, data_dir))


DOUBLE_ENTERED_ORDERS_SQL = f"""
SELECT order_id, min(order_id) OVER (PARTITION BY {sql.DETAIL_COLUMNS_SQL}) AS original_order_id,
    order_date, customer_id, product_id, store_id
FROM (SELECT DISTINCT {sql.ORDER_COLUMNS_SQL} FROM order_facts)
QUALIFY order_id > original_order_id"""


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the fact table's order ID sequence, which suggest lost orders."""
    return audits.order_id_gaps(order_facts(spark, data_dir))


ORDER_ID_GAPS_SQL = """
SELECT order_id + 1 AS first_missing_id, lead(order_id) OVER ids - 1 AS last_missing_id,
    lead(order_id) OVER ids - order_id - 1 AS missing_orders,
    min(order_date) AS date_before, lead(min(order_date)) OVER ids AS date_after
FROM order_facts GROUP BY order_id
WINDOW ids AS (ORDER BY order_id)
QUALIFY missing_orders > 0"""


def missing_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a store has no orders."""
    return trends.missing_store_days(order_facts(spark, data_dir))


MISSING_STORE_DAYS_SQL = """
WITH gaps AS (
    SELECT store_id, order_date + 1 AS gap_start,
        lead(order_date) OVER (PARTITION BY store_id ORDER BY order_date) - 1 AS gap_end
    FROM (SELECT DISTINCT store_id, order_date FROM order_facts))
SELECT *, CAST(gap_end - gap_start + 1 AS INTEGER) AS gap_days,
    CAST(gap_end - gap_start + 1 - (
        SELECT count(*) FROM (SELECT DISTINCT order_date FROM order_facts)
        WHERE order_date BETWEEN gap_start AND gap_end) AS INTEGER) AS table_wide_days
FROM gaps WHERE gap_start <= gap_end"""


def store_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in each store's daily order volume against its same-weekday baseline."""
    return trends.detect_store_day_anomalies(order_facts(spark, data_dir))


STORE_DAY_ANOMALIES_SQL = """
WITH daily AS (SELECT store_id, order_date, count(*) AS n FROM order_facts GROUP BY ALL)
SELECT d.store_id, d.order_date, d.n AS order_count, avg(b.n) AS baseline_mean,
    (d.n - avg(b.n)) / stddev_samp(b.n) AS z_score
FROM daily d JOIN daily b ON d.store_id = b.store_id
    AND d.order_date - b.order_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY d.store_id, d.order_date, d.n
HAVING count(*) >= 4 AND min(b.n) < max(b.n) AND round(abs(z_score), 11) > 3"""
