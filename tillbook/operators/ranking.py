"""Running totals and exact quantiles that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from tillbook.sources.scratch import materialize


def assign_range_partitions(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Split rows into similar-sized ranges of ``order_by``, adding the partition id as ``range``.

    The result is materialized so that every consumer sees the same sampled partition boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Sequence[str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<measure>`` and ``total_<measure>`` per group; ``order_by`` must have no ties.

    Rows are range-partitioned and the partitions are summed in parallel. If a group spans several
    partitions, its running totals are offset by the sums of its preceding partitions.
    """
    partition_keys = [*group, "range"]
    partitioned = assign_range_partitions(df, *group, *order_by)

    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *partition_keys,
            count("*").over(group_window).alias("pieces"),
            *(
                F.sum(name).over(preceding_window).alias(f"running_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in measures
            ),
        )
        .filter(col("pieces") > 1)
        .drop("pieces")
    )

    local_window = Window.partitionBy(*partition_keys)
    running_window = local_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sum_exprs = {}
    for name in measures:
        running_col = f"running_{name}"
        total_col = f"total_{name}"
        sum_exprs[running_col] = coalesce(running_col, lit(0)) + F.sum(name).over(
            running_window
        )
        sum_exprs[total_col] = coalesce(total_col, F.sum(name).over(local_window))
    # At most two rows per partition to broadcast: only its first and last groups can span others.
    return (
        partitioned.join(broadcast(offsets), partition_keys, "left")
        .withColumns(sum_exprs)
        .drop("range")
    )


def compute_exact_quantiles(
    df: DataFrame, group: Sequence[str], value_col: str, parts: int
) -> DataFrame:
    """Compute the quantiles that split each group into ``parts`` equal parts; 2 gives the median.

    For a group of ``row_count`` rows, ``cut`` k is the value at rank ceil(k * row_count / parts)
    in ascending order. Values are aggregated into a histogram before sorting.
    """
    histogram = df.filter(col(value_col).isNotNull()).groupBy(*group, value_col).count()
    scaled_rank = col("cut") * col("total_count")
    scaled_count = col("running_count") * parts
    return (
        with_running_totals(histogram, [value_col], ["count"], group)
        .withColumn("cut", explode(sequence(lit(1), lit(parts - 1))))
        .filter(
            (scaled_count - col("count") * parts < scaled_rank)
            & (scaled_rank <= scaled_count)
        )
        .select(*group, "cut", value_col, col("total_count").alias("row_count"))
    )
