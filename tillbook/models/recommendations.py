"""Product recommendations based on customer category preferences and product popularity.

A score estimates the probability that the customer's next order is for that product. Each
customer's order counts per category are smoothed with a chain-wide prior, and product shares within
a category are assumed to be the same for all customers. The top recommendations are therefore among
the highest-ranked unpurchased products in a few rankings (the ``shelf`` column): one per category
the customer buys from, and one across all products. This gives the exact top N without a cross join
of customers and products.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from tillbook.operators.ranking import with_running_totals
from tillbook.session import temporary_settings
from tillbook.skew import lookup_join
from tillbook.sources.scratch import materialize, staged

TASK_ORDERS_SETTING = "spark.tillbook.recommendationTaskOrders"
DEFAULT_TASK_ORDERS = 500_000

_ALL_PRODUCTS = "all"
_RANK_KEY = ["shelf", "rank"]


def rank_products_by_category(history: DataFrame) -> DataFrame:
    """Rank each product by order count, both within its most frequent category and overall."""
    primary_category = F.max(struct("count", "category"))["category"]
    products = (
        history.groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(F.sum("count").alias("orders"), primary_category.alias("category"))
    )
    ranking_keys = array(
        lit(_ALL_PRODUCTS), concat_ws(":", lit("category"), "category")
    )
    exploded = products.select(
        explode(ranking_keys).alias("shelf"),
        "product_id",
        "orders",
        lit(1).alias("products"),
    )
    ranked = with_running_totals(
        exploded, [desc("orders"), "product_id"], ["products", "orders"], ["shelf"]
    )
    total_orders = (
        ranked.filter(col("shelf") == _ALL_PRODUCTS).agg(F.sum("orders")).scalar()
    )
    return ranked.select(
        "shelf",
        col("running_products").cast("int").alias("rank"),
        "product_id",
        (col("orders") / col("total_orders")).alias("shelf_share"),
        (col("orders") / total_orders).alias("chain_share"),
    )


def recommend_products(
    history: DataFrame, top_n: int = 5, prior_weight: float = 16
) -> DataFrame:
    """Return the ``top_n`` highest-scoring unpurchased products for each customer in ``history``.

    The chain-wide prior counts as ``prior_weight`` of the customer's own orders. The result is
    computed eagerly and materialized in the shared directory.
    """
    rankings = materialize(rank_products_by_category(history))
    with _scaled_shuffle_partitions(history), staged(
        _customer_preferences(history, rankings, top_n)
    ) as preferences:
        # Nearly all candidates are near the top of a ranking, so the filtered rankings can still
        # be broadcast when the full rankings are far too large.
        ranks = preferences.select(
            "shelf", explode("unbought").alias("rank")
        ).distinct()
        with staged(
            rankings.join(ranks.hint("merge"), _RANK_KEY, "left_semi")
        ) as top_ranked:
            return materialize(
                _select_top_candidates(preferences, top_ranked, top_n, prior_weight)
            )


def _scaled_shuffle_partitions(history: DataFrame) -> AbstractContextManager[None]:
    """Temporarily set the shuffle partition count to bound the number of orders per task.

    AQE coalescing is disabled because it relies on compressed partition size, a poor estimate of
    memory use here: a few bytes of purchases expand into a much larger hash table of candidates.
    """
    spark = history.sparkSession
    orders_per_task = int(spark.conf.get(TASK_ORDERS_SETTING, str(DEFAULT_TASK_ORDERS)))
    num_tasks = max(
        spark.sparkContext.defaultParallelism, -(-history.count() // orders_per_task)
    )
    return temporary_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(num_tasks),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


def _customer_preferences(
    history: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return the order count and first ``top_n`` unpurchased ranks per customer and ranking."""
    ranks = rankings.groupBy("product_id").agg(
        collect_list(struct(*_RANK_KEY)).alias("places")
    )
    purchases = history.groupBy("customer_id", "product_id").count()
    unpurchased_ranks = array_except(sequence(lit(1), size("bought") + top_n), "bought")
    # After aggregating by customer and product, one repartition by customer covers all later steps.
    return (
        lookup_join(purchases, ranks, ["product_id"])
        .select("customer_id", "count", inline("places"))
        .repartition("customer_id")
        .groupBy("customer_id", "shelf")
        .agg(F.sum("count").alias("shelf_orders"), collect_list("rank").alias("bought"))
        .withColumn("unbought", F.slice(unpurchased_ranks, 1, top_n))
        .drop("bought")
        .withColumn(
            "own_orders", F.max("shelf_orders").over(Window.partitionBy("customer_id"))
        )
    )


def _select_top_candidates(
    preferences: DataFrame, rankings: DataFrame, top_n: int, prior_weight: float
) -> DataFrame:
    """Score the products at each customer's unpurchased ranks and keep the best ``top_n``."""
    candidates = preferences.repartition("customer_id").withColumn(
        "rank", explode("unbought")
    )
    category_orders = when(col("shelf") == _ALL_PRODUCTS, 0).otherwise(
        col("shelf_orders")
    )
    score = (
        category_orders * col("shelf_share") + prior_weight * col("chain_share")
    ) / (col("own_orders") + prior_weight)
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    position = row_number().over(score_window)
    return (
        lookup_join(candidates, rankings, _RANK_KEY)
        .groupBy("customer_id", "product_id")
        .agg(F.max(score).alias("score"))
        .select("customer_id", position.alias("position"), "product_id", "score")
        .filter(col("position") <= top_n)
    )
