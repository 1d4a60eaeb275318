"""Approximate aggregations using small, mergeable sketches. Only sketches are shuffled.

Sketches are merged in two levels, so the merge scales to any number of input tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    floor,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DateType, StringType, StructType

from tillbook.functions.dates import trailing_days_window
from tillbook.schemas import DIMENSIONS, optional

CUSTOMER_SKETCH_SCHEMA = StructType(
    optional(category=StringType(), order_date=DateType(), customers=BinaryType())
)

# A customer sketch has 2**14 HyperLogLog registers: 16 KiB at most, and a standard error of 0.8%.
_REGISTER_BITS = 14
# KLL sketches of this size have a rank error below 0.08% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4_096
# The error in a frequent value's count is at most 3.5 * total rows / _TRACKED_VALUES.
_TRACKED_VALUES = 10_000
# The first level merges sketches from this many tasks; the second level merges those results.
_TASKS_PER_MERGE = 1_000


def _with_merge_group(facts: DataFrame) -> DataFrame:
    return facts.withColumn(
        "merge_group", floor(spark_partition_id() / _TASKS_PER_MERGE)
    )


def _customer_sketch() -> Column:
    # Hash the id because the sketch ignores empty strings.
    customer_hash = when(col("customer_id").isNotNull(), xxhash64("customer_id"))
    return hll_sketch_agg(customer_hash, _REGISTER_BITS).alias("customers")


def distinct_customers(facts: DataFrame) -> DataFrame:
    """Return exact order and approximate customer counts for every row of the four summaries."""
    dimension = coalesce(*(when(grouping(name) == 0, name) for name in DIMENSIONS))
    member = coalesce(*(col(name).cast("string") for name in DIMENSIONS))
    return (
        _with_merge_group(facts.select(*DIMENSIONS, "customer_id"))
        .groupingSets(
            [[name, "merge_group"] for name in DIMENSIONS], *DIMENSIONS, "merge_group"
        )
        .agg(
            dimension.alias("dimension"),
            count("*").alias("order_count"),
            _customer_sketch(),
        )
        .groupBy("dimension", member.alias("member"))
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers"),
        )
    )


def customer_sketches(facts: DataFrame) -> DataFrame:
    """Build one ``customers`` HyperLogLog sketch per category and day, for storage."""
    return (
        _with_merge_group(facts.select("category", "order_date", "customer_id"))
        .groupBy("category", "order_date", "merge_group")
        .agg(_customer_sketch())
        .groupBy("category", "order_date")
        .agg(hll_union_agg("customers").alias("customers"))
    )


def active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate distinct customers per category over trailing windows, using only the sketches."""
    estimates = (
        hll_sketch_estimate(
            hll_union_agg("customers").over(trailing_days_window(days, "category"))
        ).alias(f"customers_{days}d")
        for days in window_days
    )
    return sketches.select("category", "order_date", *estimates)


def order_value_quantiles(
    facts: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate net sales percentiles per store, plus an overall row with a null ``store_id``."""
    cents = (col("net_sales") * 100).cast("long")
    sketch_size = lit(_QUANTILE_SKETCH_SIZE)
    merge_exprs = (
        coalesce(F.sum("order_count"), lit(0)).alias("order_count"),
        call_function("kll_merge_agg_bigint", col("cents"), sketch_size).alias("cents"),
    )
    per_store = (
        _with_merge_group(facts.select("store_id", "net_sales"))
        .groupBy("store_id", "merge_group")
        .agg(
            count("*").alias("order_count"),
            kll_sketch_agg_bigint(cents, sketch_size).alias("cents"),
        )
        .groupBy("store_id")
        .agg(*merge_exprs)
    )

    def estimate_percentile(percent: int) -> Column:
        quantile = kll_sketch_get_quantile_bigint("cents", lit(percent / 100))
        amount = (quantile.cast("decimal(18,0)") / 100).cast(
            facts.schema["net_sales"].dataType
        )
        return when(kll_sketch_get_n_bigint("cents") > 0, amount).alias(f"p{percent}")

    sketches = per_store.unionByName(
        per_store.agg(*merge_exprs), allowMissingColumns=True
    )
    return sketches.select(
        "store_id", "order_count", *map(estimate_percentile, percents)
    )


def heavy_hitters(
    facts: DataFrame,
    columns: Sequence[str] = ("customer_id", "product_id", "store_id"),
    share: float = 0.005,
) -> DataFrame:
    """Find values occurring in at least ``share`` of the rows, with estimated counts, in one scan.

    There are no false negatives, but values with at least 80% of that share may also be returned.
    """
    top_k = math.ceil(1 / (0.8 * share))
    max_tracked = lit(max(_TRACKED_VALUES, 40 * top_k))

    def build_sketch(name: str) -> Column:
        values = col(name).cast("string")
        return call_function("approx_top_k_accumulate", values, max_tracked).alias(name)

    def estimate_top_k(name: str) -> Column:
        merged = call_function("approx_top_k_combine", col(name), max_tracked)
        return call_function("approx_top_k_estimate", merged, lit(top_k)).alias(name)

    return (
        _with_merge_group(facts.select(*columns))
        .groupBy("merge_group")
        .agg(count("*").alias("rows"), *map(build_sketch, columns))
        # Spark cannot combine zero sketches; a constant grouping key makes empty tasks a no-op.
        .groupBy(lit(True))
        .agg(F.sum("rows").alias("rows"), *map(estimate_top_k, columns))
        .unpivot("rows", list(columns), "dimension", "top")
        .select("rows", "dimension", inline("top").alias("member", "estimated_orders"))
        .filter(col("estimated_orders") >= col("rows") * 0.9 * share)
        .drop("rows")
    )
