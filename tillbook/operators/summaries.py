"""Order aggregates by day, category, store and payment method."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_sum, when

from tillbook.functions.dates import order_month
from tillbook.schemas import (
    DIMENSIONS,
    LABEL_COLUMNS,
    MEASURE_TYPES,
    MEASURES,
    SUMMARIES,
    WIDE_QUANTITY,
    Summary,
)

_SUMMED_COLUMNS = {
    "total_quantity": "quantity",
    "gross_sales": "gross_sales",
    "total_discount": "discount_amount",
    "net_sales": "net_sales",
}


def measures(names: Sequence[str] = MEASURES, counted: str = "*") -> list[Column]:
    """Return order aggregates. ``order_count`` counts rows, or non-null values of ``counted``."""
    return [
        (
            count(counted) if name == "order_count" else F.sum(_SUMMED_COLUMNS[name])
        ).alias(name)
        for name in names
    ]


def rollup_aggregates(names: Sequence[str] = MEASURES) -> list[Column]:
    """Return aggregates that roll up a finer-grained summary, yielding null on type overflow."""
    return [F.sum(name).try_cast(MEASURE_TYPES[name]).alias(name) for name in names]


def order_measures() -> list[Column]:
    """Return a single order's contribution to each measure."""
    measure_exprs = (
        col(column).alias(name) for name, column in _SUMMED_COLUMNS.items()
    )
    return [lit(1).alias("order_count"), *measure_exprs]


def null_propagating_sums() -> list[Column]:
    """Like ``rollup_aggregates``, but a null (overflowed) input makes the sum null."""

    def sum_or_null(name: str) -> Column:
        return when(count(name) == count("*"), try_sum(name)).try_cast(
            MEASURE_TYPES[name]
        )

    return [sum_or_null(name).alias(name) for name in MEASURES]


def summarize(orders: DataFrame, summary: Summary) -> DataFrame:
    """Aggregate orders into one summary table. Row order is not guaranteed."""
    return orders.groupBy(summary.dimension).agg(*measures(summary.measures))


def unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``dimensions`` into ``dimension`` and a string ``member``, keeping ``id_cols``."""
    members = [col(name).cast("string").alias(name) for name in dimensions]
    return df.unpivot(list(id_cols), members, "dimension", "member")


def aggregate_by_dimension(
    orders: DataFrame, group_by: Sequence[str] = (), counted: str = "*"
) -> DataFrame:
    """Aggregate all measures by ``group_by``, ``dimension`` and ``member`` in a single scan.

    Orders are pre-aggregated by all four dimensions, so the unpivot quadruples only the
    aggregated rows rather than the orders.
    """
    orders = orders.withColumn("quantity", col("quantity").cast(WIDE_QUANTITY))
    preaggregated = orders.groupBy(*group_by, *DIMENSIONS).agg(
        *measures(counted=counted)
    )
    unpivoted = unpivot_dimensions(preaggregated, DIMENSIONS, [*group_by, *MEASURES])
    return unpivoted.groupBy(*group_by, "dimension", "member").agg(*rollup_aggregates())


def build_stacked_summaries(
    orders: DataFrame, group_by: Sequence[str] = (), counted: str = "*"
) -> DataFrame:
    """Run ``aggregate_by_dimension`` and null out measures not in a dimension's summary table."""

    def null_unless_stored(measure: str) -> Column:
        dimensions = [
            summary.dimension for summary in SUMMARIES if measure in summary.measures
        ]
        return when(col("dimension").isin(dimensions), col(measure))

    totals = aggregate_by_dimension(orders, group_by, counted)
    return totals.withColumns({name: null_unless_stored(name) for name in MEASURES})


def extract_summary(stacked: DataFrame, summary: Summary) -> DataFrame:
    """Extract one summary table from stacked summaries."""
    member = col("member").cast(summary.schema[summary.dimension].dataType)
    summary_rows = stacked.filter(col("dimension") == summary.dimension)
    return summary_rows.select(member.alias(summary.dimension), *summary.measures)


def stack_summaries(tables: Mapping[Summary, DataFrame]) -> DataFrame:
    """Union summary tables into the long format of ``build_stacked_summaries``."""
    unpivoted = (
        unpivot_dimensions(df, [summary.dimension], summary.measures)
        for summary, df in tables.items()
    )
    stacked = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), unpivoted
    )
    return stacked.select(
        "dimension", "member", *(m for m in MEASURES if m in stacked.columns)
    )


def sales_cube(orders: DataFrame) -> DataFrame:
    """Compute all subtotals by month, category, store and payment method; null means "all".

    The 16 grouping sets are rolled up from the finest grain, not from the orders. Only
    combinations present in the data are returned, so an empty table has no grand total row.
    """
    preaggregated = orders.groupBy(order_month(), *LABEL_COLUMNS).agg(*measures())
    return preaggregated.cube("order_month", *LABEL_COLUMNS).agg(*rollup_aggregates())
