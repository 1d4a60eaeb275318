"""Product rankings and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, lit, row_number, struct, when

from tillbook.functions.money import percentage
from tillbook.operators.ranking import with_running_totals
from tillbook.operators.summaries import measures
from tillbook.schemas import MONEY_TOTAL


def top_products_per_store(facts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each store's ``top_n`` products by net sales, with their share of store sales.

    Each window partition has one row per product, regardless of the store's order volume.
    """
    measure_cols = ["total_quantity", "net_sales"]
    rank_window = Window.partitionBy("store_id").orderBy(
        desc("net_sales"), "product_id"
    )
    store_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = percentage(col("net_sales"), col("store_sales"))
    return (
        facts.groupBy("store_id", "product_id")
        .agg(*measures(measure_cols))
        .withColumns(
            {
                "position": row_number().over(rank_window),
                "store_sales": F.sum("net_sales").over(store_window),
            }
        )
        .filter(col("position") <= top_n)
        .select(
            "store_id",
            "position",
            "product_id",
            *measure_cols,
            share.alias("store_percentage"),
        )
    )


def product_abc(
    facts: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by net sales and assign ABC classes by the share of higher-ranked products."""
    products = facts.groupBy("product_id").agg(
        *measures(["net_sales"]), lit(1).alias("products")
    )
    ranked = with_running_totals(
        products, [desc("net_sales"), "product_id"], ["products", "net_sales"]
    )
    sales = col("net_sales")
    running = col("running_net_sales")
    total = col("total_net_sales")
    scaled_preceding_sales = (running - sales) * 100
    abc_class = (
        when((sales <= 0) | (total <= 0), "C")
        .when(scaled_preceding_sales < total * a_percent, "A")
        .when(scaled_preceding_sales < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        sales,
        col("running_products").alias("position"),
        running.cast(MONEY_TOTAL).alias("cumulative_net_sales"),
        abc_class.alias("abc_class"),
    )


def price_history(facts: DataFrame) -> DataFrame:
    """Build each product's list price validity periods from its most frequent price per day."""
    daily_prices = (
        facts.groupBy("product_id", "order_date", "unit_price")
        .count()
        .groupBy("product_id", "order_date")
        .agg(
            F.max(struct("count", "unit_price"))["unit_price"].alias("unit_price"),
            F.sum("count").alias("orders"),
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("order_date")
    price_changed = ~col("unit_price").eqNullSafe(
        lag("unit_price").over(product_window)
    )
    next_start = lead("valid_from").over(
        Window.partitionBy("product_id").orderBy("valid_from")
    )
    return (
        daily_prices.withColumn("changed_on", when(price_changed, col("order_date")))
        .withColumn("valid_from", F.max("changed_on").over(product_window))
        .groupBy("product_id", "valid_from", "unit_price")
        .agg(F.sum("orders").alias("order_count"))
        .select(
            "product_id",
            "valid_from",
            next_start.alias("valid_to"),
            "unit_price",
            "order_count",
        )
    )
