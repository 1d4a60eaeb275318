"""Approximate queries that trade a bounded error for much smaller shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import key_screen, sampling, sketches
from tillbook.queries.workspace import create_empty_warehouse
from tillbook.sources.datasets import order_facts, order_feed


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count for each row of the four summaries."""
    return sketches.distinct_customers(order_facts(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and four-week active customers per category from stored daily sketches."""
    sketch_table = create_empty_warehouse(spark).table(
        "customer_sketches", sketches.CUSTOMER_SKETCH_SCHEMA
    )
    sketch_table.replace(sketches.customer_sketches(order_facts(spark, data_dir)))
    return sketches.active_customers(sketch_table.read())


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value, per store and overall."""
    return sketches.order_value_quantiles(order_facts(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products and stores that account for an outsized share of orders."""
    return sketches.heavy_hitters(order_facts(spark, data_dir))


def loaded_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check staged order IDs against a stored Bloom filter of loaded order IDs."""
    bloom_table = create_empty_warehouse(spark).table(
        "key_filter", key_screen.BLOOM_FILTER_SCHEMA
    )
    bloom_table.replace(key_screen.build_bloom_filter(order_facts(spark, data_dir)))
    return key_screen.flag_maybe_loaded_orders(
        order_feed(spark, data_dir), bloom_table.read()
    )


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Draw a reproducible stratified sample of 20 orders per store, with sampling weights."""
    return sampling.audit_sample(order_facts(spark, data_dir), seed=seed)
