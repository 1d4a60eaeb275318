"""Summary and standard report queries computed directly from the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import reports, summaries
from tillbook.queries import shared_sql as sql
from tillbook.schemas import (
    CATEGORY_SALES,
    DAILY_SALES,
    PAYMENT_SALES,
    STORE_SALES,
    Summary,
)
from tillbook.sources.datasets import order_facts


def _summary(spark: SparkSession, data_dir: str, summary: Summary) -> DataFrame:
    return summaries.summarize(order_facts(spark, data_dir), summary)


def _position(order_by: str) -> str:
    return f'CAST(row_number() OVER (ORDER BY {order_by}) AS INTEGER) AS "position"'


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily sales summary."""
    return _summary(spark, data_dir, DAILY_SALES).orderBy("order_date")


DAILY_SALES_SQL = f"""
SELECT order_date, count(*) AS order_count, {sql.SUMS}
FROM order_facts GROUP BY order_date ORDER BY order_date"""


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales summary by category."""
    return _summary(spark, data_dir, CATEGORY_SALES).orderBy("category")


CATEGORY_SALES_SQL = f"""
SELECT category, count(*) AS order_count, {sql.TOTAL_QUANTITY}, {sql.NET_SALES}
FROM order_facts GROUP BY category ORDER BY category"""


def store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales summary by store."""
    return _summary(spark, data_dir, STORE_SALES).orderBy("store_id")


STORE_SALES_SQL = f"""
SELECT store_id, count(*) AS order_count, {sql.TOTAL_QUANTITY}, {sql.NET_SALES}
FROM order_facts GROUP BY store_id ORDER BY store_id"""


def payment_method_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales summary by payment method."""
    return _summary(spark, data_dir, PAYMENT_SALES).orderBy("payment_method")


PAYMENT_METHOD_SALES_SQL = f"""
SELECT payment_method, count(*) AS order_count, {sql.NET_SALES}
FROM order_facts GROUP BY payment_method ORDER BY payment_method"""


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total orders, units, gross sales, discounts and net sales."""
    return reports.overall_summary(order_facts(spark, data_dir))


OVERALL_SUMMARY_SQL = f"SELECT count(*) AS total_orders, {sql.SUMS} FROM order_facts"


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts, units and sales, sorted by date."""
    return reports.daily_performance(_summary(spark, data_dir, DAILY_SALES))


DAILY_PERFORMANCE_SQL = DAILY_SALES_SQL


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by net sales."""
    return reports.rank_by_net_sales(
        _summary(spark, data_dir, CATEGORY_SALES), "category"
    )


CATEGORY_PERFORMANCE_SQL = f"""
SELECT *, {_position("net_sales DESC, category")} FROM ({CATEGORY_SALES_SQL})"""


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by net sales."""
    return reports.rank_by_net_sales(_summary(spark, data_dir, STORE_SALES), "store_id")


STORE_PERFORMANCE_SQL = f"""
SELECT *, {_position("net_sales DESC, store_id")} FROM ({STORE_SALES_SQL})"""


def payment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment methods by net sales."""
    return reports.rank_by_net_sales(
        _summary(spark, data_dir, PAYMENT_SALES), "payment_method"
    )


PAYMENT_PERFORMANCE_SQL = f"""
SELECT *, {_position("net_sales DESC, payment_method")} FROM ({PAYMENT_METHOD_SALES_SQL})"""


def top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five orders by net sales."""
    return reports.top_orders(order_facts(spark, data_dir))


TOP_ORDERS_SQL = """
SELECT CAST(row_number() OVER (
        ORDER BY net_sales DESC, order_id, order_date, category, quantity, gross_sales,
            discount_amount, store_id, payment_method) AS INTEGER) AS "position",
    order_id, order_date, category, quantity, gross_sales, discount_amount, net_sales,
    store_id, payment_method
FROM order_facts QUALIFY "position" <= 5"""


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's percentage of total net sales."""
    return reports.category_share(_summary(spark, data_dir, CATEGORY_SALES))


CATEGORY_SHARE_SQL = f"""
SELECT category, net_sales,
    {sql.percentage("net_sales", "sum(net_sales) OVER ()")} AS sales_percentage,
    {_position("net_sales DESC, category")}
FROM ({CATEGORY_SALES_SQL})"""


def discount_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's total discount, as an amount and a percentage of its gross sales."""
    return reports.discount_analysis(order_facts(spark, data_dir))


DISCOUNT_ANALYSIS_SQL = f"""
SELECT *, {sql.percentage("total_discount", "gross_sales")} AS discount_percentage,
    {_position("total_discount DESC, category")}
FROM (SELECT category, {sql.MONEY_SUMS} FROM order_facts GROUP BY category)"""


def category_total(
    spark: SparkSession, data_dir: str, category: str = "Gadgets"
) -> DataFrame:
    """Return total net sales for one category."""
    return reports.category_total(order_facts(spark, data_dir), category)


CATEGORY_TOTAL_SQL = """
SELECT category, CAST(sum(net_sales) AS DECIMAL(28, 2)) AS total_sales
FROM order_facts WHERE category = 'Gadgets' GROUP BY category"""


def net_sales_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales by day, category, store and payment method, ranked per dimension."""
    return reports.net_sales_by_dimension(
        summaries.aggregate_by_dimension(order_facts(spark, data_dir))
    )


NET_SALES_BY_DIMENSION_SQL = f"""
SELECT dimension, member, CAST(sum(net_sales) AS DECIMAL(28, 2)) AS total_net_sales,
    CAST(row_number() OVER (PARTITION BY dimension ORDER BY
        CASE WHEN dimension = 'order_date' THEN 0 ELSE -sum(net_sales) END, member) AS INTEGER)
        AS "position"
FROM {sql.unpivot_dimensions("order_facts")}
GROUP BY dimension, member"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fact table: row count, unique and duplicate order counts, and date range."""
    return reports.table_profile(order_facts(spark, data_dir))


TABLE_PROFILE_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT order_id) AS unique_orders,
    total_rows - unique_orders AS duplicate_orders,
    min(order_date) AS min_date, max(order_date) AS max_date
FROM order_facts"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subtotals for every combination of month, category, store and payment method."""
    return summaries.sales_cube(order_facts(spark, data_dir))


SALES_CUBE_SQL = f"""
SELECT order_month, category, store_id, payment_method, count(*) AS order_count, {sql.SUMS}
FROM (SELECT *, {sql.ORDER_MONTH} AS order_month FROM order_facts)
GROUP BY CUBE (order_month, category, store_id, payment_method)
HAVING count(*) > 0"""


def discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and distinct customer counts by category and discount band."""
    return reports.discount_bands(order_facts(spark, data_dir))


DISCOUNT_BANDS_SQL = f"""
SELECT category, CASE
        WHEN discount < 0 OR discount > 1 THEN 'invalid'
        WHEN discount > 0.25 THEN 'deep'
        WHEN discount > 0.10 THEN 'medium'
        WHEN discount > 0 THEN 'light'
        ELSE 'none' END AS band,
    count(DISTINCT customer_id) AS customers, count(*) AS order_count, {sql.SUMS}
FROM order_facts GROUP BY category, band"""
