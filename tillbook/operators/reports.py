"""The standard sales reports.

Reports that take a summary accept either the stored table or one computed on demand. Their window
functions process one row per day or label, regardless of order volume.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, row_number, when

from tillbook.functions.money import percentage
from tillbook.operators.summaries import measures, rollup_aggregates
from tillbook.schemas import AMOUNT_COLUMNS

ORDER_VIEW_COLUMNS = ("order_id", "order_date", "category", "quantity", *AMOUNT_COLUMNS)


def _numbered(df: DataFrame, *order_by: Column | str) -> DataFrame:
    position = row_number().over(Window.orderBy(*order_by))
    return df.withColumn("position", position).orderBy("position")


def overall_summary(facts: DataFrame) -> DataFrame:
    """Return one row with the order count, total quantity and totals of the stored amounts."""
    return facts.agg(*measures()).withColumnRenamed("order_count", "total_orders")


def daily_performance(daily_sales: DataFrame) -> DataFrame:
    """Return the daily summary sorted by date."""
    return daily_sales.orderBy("order_date")


def rank_by_net_sales(summary: DataFrame, dimension: str) -> DataFrame:
    """Sort a summary by descending net sales and add ``position``; ``dimension`` breaks ties."""
    return _numbered(summary, desc("net_sales"), dimension)


def category_share(category_sales: DataFrame) -> DataFrame:
    """Return each category's percentage of total net sales, largest first."""
    share = percentage(col("net_sales"), F.sum("net_sales").over(Window.partitionBy()))
    shares = category_sales.select(
        "category", "net_sales", share.alias("sales_percentage")
    )
    return rank_by_net_sales(shares, "category")


def discount_analysis(facts: DataFrame) -> DataFrame:
    """Return each category's total discount, as an amount and as a percentage of gross sales."""
    totals = facts.groupBy("category").agg(
        *measures(["gross_sales", "total_discount", "net_sales"])
    )
    discount_pct = percentage(col("total_discount"), col("gross_sales"))
    return _numbered(
        totals.withColumn("discount_percentage", discount_pct),
        desc("total_discount"),
        "category",
    )


def top_orders(facts: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` rows by net sales, breaking ties on the other columns in order."""
    columns = [*ORDER_VIEW_COLUMNS, "store_id", "payment_method"]
    order_by = [desc("net_sales"), *(name for name in columns if name != "net_sales")]
    top_rows = facts.select(*columns).orderBy(*order_by).limit(count)
    return _numbered(top_rows, *order_by).select("position", *columns)


def category_total(facts: DataFrame, category: str) -> DataFrame:
    """Return the net sales of a category (exact match), or no rows if it has no orders."""
    category_orders = facts.filter(col("category") == category)
    return category_orders.groupBy("category").agg(
        F.sum("net_sales").alias("total_sales")
    )


def net_sales_by_dimension(stacked: DataFrame) -> DataFrame:
    """Return net sales from stacked summaries, ranking days by date and labels by net sales."""
    sales_desc = when(col("dimension") != "order_date", col("net_sales")).desc()
    position = row_number().over(
        Window.partitionBy("dimension").orderBy(sales_desc, "member")
    )
    return stacked.select(
        "dimension",
        "member",
        col("net_sales").alias("total_net_sales"),
        position.alias("position"),
    ).orderBy("dimension", "position")


def table_profile(facts: DataFrame) -> DataFrame:
    """Profile a load in one row: row count, distinct and duplicate orders, and date range."""
    row_count = F.count("*")
    distinct_count = count_distinct("order_id")
    return facts.agg(
        row_count.alias("total_rows"),
        distinct_count.alias("unique_orders"),
        (row_count - distinct_count).alias("duplicate_orders"),
        F.min("order_date").alias("min_date"),
        F.max("order_date").alias("max_date"),
    )


def discount_bands(facts: DataFrame) -> DataFrame:
    """Aggregate sales and exact distinct customer counts by category and discount band."""
    discount = col("discount")
    band = (
        when(discount.isNull() | ~discount.between(0, 1), "invalid")
        .when(discount == 0, "none")
        .when(discount <= Decimal("0.10"), "light")
        .when(discount <= Decimal("0.25"), "medium")
        .otherwise("deep")
    )
    grouped = facts.groupBy("category", band.alias("band"))
    # Count distinct separately; a single aggregation would shuffle every sum per customer.
    customer_counts = grouped.agg(count_distinct("customer_id").alias("customers"))
    combined = customer_counts.unionByName(
        grouped.agg(*measures()), allowMissingColumns=True
    )
    return combined.groupBy("category", "band").agg(
        F.sum("customers").alias("customers"), *rollup_aggregates()
    )
