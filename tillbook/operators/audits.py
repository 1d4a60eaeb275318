"""Audit stored orders for data quality issues that row-level validation cannot detect."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    greatest,
    lead,
    lit,
    row_number,
    struct,
    trim,
    try_subtract,
    when,
    xxhash64,
)

from tillbook.functions.money import order_amounts
from tillbook.functions.text import fold_label, lower_case
from tillbook.operators.ranking import compute_exact_quantiles, assign_range_partitions
from tillbook.operators.summaries import unpivot_dimensions, measures, rollup_aggregates
from tillbook.schemas import (
    FACT_COLUMNS,
    LABEL_COLUMNS,
    MONEY_TOTAL,
    ORDER_COLUMNS,
    ORDER_DETAILS,
)
from tillbook.skew import lookup_join, shuffle_join
from tillbook.sources.fact_table import collect_distinct_days, build_day_filter
from tillbook.sources.scratch import materialize


def audit_amounts(facts: DataFrame) -> DataFrame:
    """Count rows per day whose amounts differ from an exact recalculation or do not balance."""
    expected = order_amounts(
        facts.quantity, facts.unit_price, facts.discount, MONEY_TOTAL
    )
    recomputed = facts.withColumns(
        {f"exact_{name}": amount for name, amount in expected.items()}
    )
    mismatches = (~col(name).eqNullSafe(col(f"exact_{name}")) for name in expected)
    is_unbalanced = col("discount_amount") + col("net_sales") != col("gross_sales")
    net_error = col("net_sales") - col("exact_net_sales")
    return recomputed.groupBy("order_date").agg(
        count("*").alias("row_count"),
        count_if(reduce(operator.or_, mismatches)).alias("mismatched_rows"),
        count_if(is_unbalanced).alias("unbalanced_rows"),
        F.sum(net_error).cast(MONEY_TOTAL).alias("net_difference"),
    )


def label_variants(facts: DataFrame) -> DataFrame:
    """Find labels differing only in case, spacing or Unicode form, and their most common spelling.

    Labels are aggregated first, so normalization runs once per distinct label.
    """
    metrics = ["order_count", "net_sales"]
    totals = facts.groupBy(*LABEL_COLUMNS).agg(*measures(metrics))
    labels = unpivot_dimensions(totals, LABEL_COLUMNS, metrics).groupBy(
        "dimension", "member"
    )
    variant_window = (
        Window.partitionBy("dimension", "folded")
        .orderBy(desc("order_count"), "member")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        labels.agg(*rollup_aggregates(metrics))
        .withColumn("folded", fold_label(col("member")))
        .select(
            "dimension",
            col("member").alias("label"),
            first("member").over(variant_window).alias("preferred_label"),
            col("order_count").alias("row_count"),
            "net_sales",
            count("*").over(variant_window).alias("spellings"),
        )
        .filter(col("spellings") > 1)
        .drop("spellings")
    )


def product_category_conflicts(facts: DataFrame) -> DataFrame:
    """Find products recorded under multiple categories, ignoring case and surrounding spaces."""
    raw_category_stats = facts.groupBy("product_id", "category").agg(
        count("*").alias("row_count"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    category_stats = raw_category_stats.groupBy(
        "product_id", lower_case(trim("category")).alias("category")
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    window = Window.partitionBy("product_id")
    rank = row_number().over(window.orderBy(desc("row_count"), "category"))
    return (
        category_stats.withColumns(
            {"is_main": rank == 1, "categories": count("*").over(window)}
        )
        .filter(col("categories") > 1)
        .drop("categories")
    )


def price_outliers(facts: DataFrame, min_rows: int = 5, factor: int = 5) -> DataFrame:
    """Find orders priced more than ``factor`` times above or below their product's exact median."""
    medians = materialize(
        compute_exact_quantiles(facts, ["product_id"], "unit_price", parts=2)
        .filter((col("row_count") >= min_rows) & (col("unit_price") > 0))
        .select("product_id", col("unit_price").alias("median_price"))
    )
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    orders = facts.select("order_id", "order_date", "product_id", "unit_price")
    return (
        lookup_join(orders, medians, ["product_id"])
        .select(*orders.columns, median, direction.alias("direction"))
        .filter(col("direction").isNotNull())
    )


def double_entered_orders(facts: DataFrame) -> DataFrame:
    """Find orders that match an order with a lower id on every other field.

    The first pass shuffles only each order's hash and id. Exact comparison is then limited to the
    few rows whose hash is shared by multiple ids.
    """
    orders = facts.select(*ORDER_COLUMNS, xxhash64(*ORDER_DETAILS).alias("fingerprint"))
    duplicate_hashes = materialize(
        orders.groupBy("fingerprint")
        .agg((F.min("order_id") < F.max("order_id")).alias("has_several_ids"))
        .filter("has_several_ids")
        .select("fingerprint")
    )
    candidates = materialize(
        lookup_join(orders, duplicate_hashes, ["fingerprint"], "left_semi")
        .select("order_id", struct(*ORDER_DETAILS).alias("details"))
        .distinct()
    )
    originals = candidates.groupBy("details").agg(
        F.min("order_id").alias("original_order_id")
    )
    output_columns = ("order_date", "customer_id", "product_id", "store_id")
    return (
        shuffle_join(candidates, originals, ["details"])
        .filter(col("order_id") > col("original_order_id"))
        .select(
            "order_id",
            "original_order_id",
            *(f"details.{name}" for name in output_columns),
        )
    )


def order_id_gaps(facts: DataFrame) -> DataFrame:
    """Find gaps in the stored order id sequence, with the order dates before and after each gap.

    Tills assign order ids sequentially, so a gap suggests orders that were never loaded.
    Adjacent ids are compared within each range partition, then across partition boundaries.
    """
    orders = facts.groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    partitioned = assign_range_partitions(orders, "order_id")
    order = struct("order_id", "order_date")
    range_window = Window.partitionBy("range").orderBy("order_id")
    in_range_pairs = partitioned.select(order, lead(order).over(range_window))
    boundary_pairs = (
        partitioned.groupBy("range")
        .agg(F.min(order).alias("first"), F.max(order).alias("last"))
        .select("last", lead("first").over(Window.orderBy("range")))
    )
    first_missing_id = col("before.order_id") + 1
    next_stored_id = col("after.order_id")
    return (
        in_range_pairs.union(boundary_pairs)
        .toDF("before", "after")
        .filter(col("before.order_id") < next_stored_id - 1)
        .select(
            first_missing_id.alias("first_missing_id"),
            (next_stored_id - 1).alias("last_missing_id"),
            try_subtract(next_stored_id, first_missing_id).alias("missing_orders"),
            col("before.order_date").alias("date_before"),
            col("after.order_date").alias("date_after"),
        )
    )


def detect_table_drift(flat: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile the flat and fact tables, counting the unmatched rows on each side per day.

    Rows are matched one to one. Fact rows on days missing from the flat table cannot match, so they
    are counted without being shuffled.
    """

    def tag_source(df: DataFrame, in_flat: int) -> DataFrame:
        return df.withColumns({"flat": lit(in_flat), "fact": lit(1 - in_flat)})

    def count_unmatched(side: str, other: str) -> Column:
        return F.sum(greatest(col(side) - col(other), lit(0)))

    flat_day_filter = build_day_filter(collect_distinct_days(flat))
    row_counts = (
        tag_source(flat, 1)
        .unionByName(tag_source(facts.filter(flat_day_filter), 0))
        .groupBy(*FACT_COLUMNS)
        .agg(F.sum("flat").alias("flat"), F.sum("fact").alias("fact"))
    )
    net_difference = F.sum(col("net_sales") * (col("fact") - col("flat")))
    return (
        row_counts.unionByName(tag_source(facts.filter(~flat_day_filter), 0))
        .groupBy("order_date")
        .agg(
            F.sum("flat").alias("flat_rows"),
            F.sum("fact").alias("fact_rows"),
            count_unmatched("flat", "fact").alias("only_flat"),
            count_unmatched("fact", "flat").alias("only_fact"),
            coalesce(net_difference, lit(0)).cast(MONEY_TOTAL).alias("net_difference"),
        )
    )
