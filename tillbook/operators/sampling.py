"""Deterministic order sampling for manual audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, xxhash64


def audit_sample(facts: DataFrame, sample_size: int = 20, seed: int = 1) -> DataFrame:
    """Sample up to ``sample_size`` distinct orders per store, with their sampling weights.

    Orders with the lowest seeded hash are selected, so row order and duplicates have no effect.
    Spark applies the limit within each task before shuffling the rows by store.
    """
    orders = facts.select("store_id", "order_id").dropna().distinct()
    store_counts = orders.groupBy("store_id").agg(count("*").alias("store_orders"))
    sample_hash = xxhash64(lit(seed), "store_id", "order_id")
    rank = row_number().over(
        Window.partitionBy("store_id").orderBy(sample_hash, "order_id")
    )
    weight = col("store_orders") / least("store_orders", lit(sample_size))
    return (
        orders.withColumn("place", rank)
        .filter(col("place") <= sample_size)
        .join(store_counts, "store_id")
        .select("store_id", "order_id", "store_orders", weight.alias("weight"))
    )
