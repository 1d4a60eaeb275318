"""Customer RFM scoring and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    first,
    lit,
    months_between,
    unix_date,
)

from tillbook.functions.dates import order_month
from tillbook.operators.ranking import compute_exact_quantiles
from tillbook.operators.summaries import measures, rollup_aggregates
from tillbook.schemas import MONEY_TOTAL
from tillbook.sources.scratch import materialize


def customer_rfm(facts: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each customer's recency, frequency and net spend from 1 to ``num_buckets``.

    A score is 1 plus the number of exact quantile boundaries that the value exceeds, so ties get
    the same score and no global sort of customers is needed.
    """
    customers = materialize(
        facts.groupBy("customer_id").agg(
            F.max(unix_date("order_date")).alias("last_day"),
            count_distinct("order_date").alias("frequency"),
            *measures(["net_sales"]),
        )
    )
    score_inputs = {
        "r_score": "last_day",
        "f_score": "frequency",
        "m_score": "net_sales",
    }
    values = [
        col(column).cast(MONEY_TOTAL).alias(column) for column in score_inputs.values()
    ]
    long_form = customers.unpivot([], values, "column", "value")
    quantiles = compute_exact_quantiles(
        long_form, ["column"], "value", num_buckets
    ).collect()

    def compute_score(column: str) -> Column:
        conditions = (
            col(column) > row.value for row in quantiles if row.column == column
        )
        return sum((condition.cast("int") for condition in conditions), lit(1))

    latest_day = customers.agg(F.max("last_day")).scalar()
    return customers.select(
        "customer_id",
        (latest_day - col("last_day")).alias("recency_days"),
        "frequency",
        "net_sales",
        *(compute_score(column).alias(name) for name, column in score_inputs.items()),
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention and net sales for customer cohorts by first order month."""
    customer_months = facts.groupBy("customer_id", order_month()).agg(
        *measures(["net_sales"])
    )
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    months_since = months_between("order_month", "cohort_month").cast("int")
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        customer_months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), *rollup_aggregates(["net_sales"]))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            (col("active_customers") / col("cohort_size")).alias("retention"),
            "net_sales",
        )
    )
