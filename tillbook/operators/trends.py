"""Sales trends. Orders are pre-aggregated by date, so the date range bounds every window's size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    dayofweek,
    desc,
    lag,
    row_number,
    signum,
    sqrt,
    unix_date,
    when,
)

from tillbook.functions.dates import order_month, trailing_days_window
from tillbook.functions.money import percentage
from tillbook.operators.summaries import measures
from tillbook.schemas import MONEY_TOTAL


def store_rolling_sales(facts: DataFrame) -> DataFrame:
    """Compute each store's daily net sales with 7-day, 28-day and month-to-date totals."""
    windows = {
        "net_7d": trailing_days_window(7, "store_id"),
        "net_28d": trailing_days_window(28, "store_id"),
        "month_to_date": Window.partitionBy("store_id", order_month()).orderBy(
            "order_date"
        ),
    }
    daily = facts.groupBy("store_id", "order_date").agg(*measures(["net_sales"]))
    return daily.withColumns(
        {
            name: F.sum("net_sales").over(window).cast(MONEY_TOTAL)
            for name, window in windows.items()
        }
    )


def monthly_growth(facts: DataFrame) -> DataFrame:
    """Compute each category's monthly net sales, month-over-month growth and monthly rank."""
    monthly = facts.groupBy("category", order_month()).agg(*measures(["net_sales"]))
    category_window = Window.partitionBy("category").orderBy("order_month")
    is_consecutive = lag("order_month").over(category_window) == add_months(
        "order_month", -1
    )
    prev_sales = col("previous_net_sales")
    growth = when(prev_sales > 0, percentage(col("net_sales") - prev_sales, prev_sales))
    rank = F.rank().over(Window.partitionBy("order_month").orderBy(desc("net_sales")))
    return monthly.withColumn(
        "previous_net_sales",
        when(is_consecutive, lag("net_sales").over(category_window)),
    ).withColumns({"growth_percentage": growth, "month_rank": rank})


def missing_store_days(facts: DataFrame) -> DataFrame:
    """Find gaps between each store's successive order dates.

    ``table_wide_days`` counts gap days with no orders in any store, suggesting a missing partition.
    """
    store_dates = facts.select("store_id", "order_date").dropna().distinct()
    trading_dates = (
        store_dates.select("order_date")
        .distinct()
        .withColumn("chain_day", row_number().over(Window.orderBy("order_date")))
    )
    store_window = Window.partitionBy("store_id").orderBy("order_date")
    prev_date = lag("order_date").over(store_window)
    days_elapsed = datediff("order_date", prev_date)
    trading_days_elapsed = col("chain_day") - lag("chain_day").over(store_window)
    return (
        store_dates.join(trading_dates, "order_date")
        .select(
            "store_id",
            date_add(prev_date, 1).alias("gap_start"),
            date_sub("order_date", 1).alias("gap_end"),
            (days_elapsed - 1).alias("gap_days"),
            (days_elapsed - trading_days_elapsed).alias("table_wide_days"),
        )
        .filter(col("gap_days") > 0)
    )


def detect_store_day_anomalies(
    facts: DataFrame, lookback_weeks: int = 8, min_weeks: int = 4, z_threshold: int = 3
) -> DataFrame:
    """Find outliers in daily store order counts by z-score against that weekday in prior weeks."""
    daily = facts.groupBy("store_id", "order_date").agg(*measures(["order_count"]))
    baseline_window = (
        Window.partitionBy("store_id", dayofweek("order_date"))
        .orderBy(unix_date("order_date"))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    order_count = col("order_count").cast("decimal(18,0)")
    baseline_stats = daily.withColumns(
        {
            "n": count("*").over(baseline_window),
            "total": F.sum(order_count).over(baseline_window),
            "squares": F.sum(order_count * order_count).over(baseline_window),
        }
    )
    # Keep the squared z-score as a ratio of integers, so that floating-point error cannot push
    # a score that is exactly on the threshold over it.
    n, total = col("n"), col("total")
    scaled_diff = n * order_count - total
    numerator = scaled_diff * scaled_diff * (n - 1)
    denominator = n * (n * col("squares") - total * total)
    z_score = signum(scaled_diff) * sqrt(
        numerator.cast("double") / denominator.cast("double")
    )
    return baseline_stats.filter(
        (n >= min_weeks)
        & (denominator > 0)
        & (numerator > denominator * z_threshold**2)
    ).select(
        *daily.columns,
        (total.cast("double") / n).alias("baseline_mean"),
        z_score.alias("z_score"),
    )
