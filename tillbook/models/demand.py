"""Demand models: product demand per store, daily store order volume and discount response."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    dayofweek,
    desc,
    explode,
    floor,
    greatest,
    lead,
    lit,
    percentile,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    sequence,
    when,
)

from tillbook.models.holdout import cutoff_date
from tillbook.sources.scratch import materialize

# Weight of the most recent day; older days decay to a minimum weight of 1.
_FULL_WEIGHT = 1_000_000


def estimate_demand(facts: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Estimate daily demand per store and product using Croston's method for intermittent demand.

    Units per sale day and intervals between sales are each exponentially smoothed. The
    recursion is unrolled into a weighted sum, which Spark can aggregate.
    """
    group_keys = ["store_id", "product_id"]
    daily_sales = (
        facts.filter(col("quantity") > 0)
        .groupBy(*group_keys, "order_date")
        .agg(F.sum(col("quantity").cast("double")).alias("units"))
    )
    recency_window = Window.partitionBy(*group_keys).orderBy(desc("order_date"))
    previous_sale = lead("order_date").over(recency_window)
    day_before_start = facts.agg(date_sub(F.min("order_date"), 1)).scalar()
    decay = F.pow(1 - alpha, row_number().over(recency_window) - 1)
    weight = when(col("previous_sale").isNull(), 1.0).otherwise(alpha) * col("decay")
    return (
        daily_sales.withColumns({"previous_sale": previous_sale, "decay": decay})
        .withColumn(
            "interval",
            datediff("order_date", coalesce("previous_sale", day_before_start)),
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("sale_days"),
            F.sum(weight * col("units")).alias("smoothed_units"),
            F.sum(weight * col("interval")).alias("smoothed_interval"),
        )
        .withColumn("daily_demand", col("smoothed_units") / col("smoothed_interval"))
    )


def fit_discount_response(facts: DataFrame, min_orders: int = 30) -> DataFrame:
    """Fit a linear regression of quantity on discount per category, excluding out-of-range orders.

    The fit is null with fewer than ``min_orders`` orders or if either column is constant.
    """
    quantity = col("quantity")
    discount = col("discount")
    can_fit = (
        (count("*") >= min_orders)
        & (F.min(discount) < F.max(discount))
        & (F.min(quantity) < F.max(quantity))
    )
    regr_funcs = {
        "intercept": regr_intercept,
        "slope": regr_slope,
        "r_squared": regr_r2,
    }
    return (
        facts.filter((quantity > 0) & discount.between(0, 1))
        .groupBy("category")
        .agg(
            count("*").alias("order_count"),
            *(
                when(can_fit, func(quantity, discount)).alias(name)
                for name, func in regr_funcs.items()
            ),
        )
    )


def daily_store_orders(facts: DataFrame) -> DataFrame:
    """Count ``orders`` per store and day, the only training data for the volume forecast."""
    return facts.groupBy("store_id", "order_date").agg(count("*").alias("orders"))


def forecast_store_volume(
    daily_orders: DataFrame,
    origin: date,
    horizon: int = 14,
    half_life_days: int = 42,
    level_half_life_days: int = 14,
) -> DataFrame:
    """Return ``forecast_orders`` for ``horizon`` days after ``origin`` for stores seen by then.

    The forecast is the chain's expected orders on that weekday times the store's median share of
    chain orders. Medians make both estimates robust to promotions, closures and missing days.

    All days up to ``origin`` are used, and later ones are ignored. A day's weight halves every
    ``half_life_days``, or every ``level_half_life_days`` when estimating the chain's current level.
    """
    history = daily_orders.withColumns(
        {"age": datediff(lit(origin), "order_date"), "weekday": dayofweek("order_date")}
    ).filter(col("age") >= 0)
    stores = history.groupBy("store_id").agg(F.max("age").alias("oldest"))

    days_ahead = explode(sequence(lit(1), lit(horizon)))
    forecast = col("chain_orders") * col("share")
    return (
        stores.select("store_id", days_ahead.alias("ahead"))
        .withColumn("order_date", date_add(lit(origin), col("ahead")))
        .withColumn("weekday", dayofweek("order_date"))
        .join(
            _estimate_chain_orders(history, half_life_days, level_half_life_days),
            "weekday",
            "left",
        )
        .join(
            _estimate_store_shares(history, stores, half_life_days), "store_id", "left"
        )
        .select(
            "store_id",
            "order_date",
            coalesce(forecast, lit(0.0)).alias("forecast_orders"),
        )
    )


def _decay_weighted_median(value: Column, age: Column, half_life_days: int) -> Column:
    weight = greatest(ceil(_FULL_WEIGHT * F.pow(0.5, age / half_life_days)), lit(1))
    return percentile(value, 0.5, weight)


def _estimate_chain_orders(
    history: DataFrame, half_life_days: int, level_half_life_days: int
) -> DataFrame:
    """Estimate median chain-wide orders per weekday, scaled to the recent order level."""
    orders, age = col("orders"), col("age")
    weekday_median = _decay_weighted_median(orders, age, half_life_days).over(
        Window.partitionBy("weekday")
    )
    daily_totals = history.groupBy("weekday", "age").agg(F.sum(orders).alias("orders"))
    daily_totals = daily_totals.withColumn("usual", weekday_median)
    level = daily_totals.agg(
        _decay_weighted_median(orders / col("usual"), age, level_half_life_days)
    )
    expected_orders = col("usual") * level.scalar()
    return daily_totals.select(
        "weekday", expected_orders.alias("chain_orders")
    ).distinct()


def _estimate_store_shares(
    history: DataFrame, stores: DataFrame, half_life_days: int
) -> DataFrame:
    """Estimate each store's median weekly order share since opening; inactive weeks count as 0."""
    weekly_orders = history.groupBy(
        "store_id", floor(col("age") / 7).alias("week")
    ).agg(F.sum("orders").alias("orders"))
    chain_totals = weekly_orders.groupBy("week").agg(F.sum("orders").alias("chain"))
    weeks_open = explode(sequence(lit(0), floor(col("oldest") / 7)))
    share = coalesce("orders", lit(0)) / col("chain")
    return (
        stores.select("store_id", weeks_open.alias("week"))
        .join(chain_totals, "week")
        .join(weekly_orders, ["store_id", "week"], "left")
        .groupBy("store_id")
        .agg(
            _decay_weighted_median(share, col("week") * 7, half_life_days).alias(
                "share"
            )
        )
    )


def backtest_store_volume(facts: DataFrame, horizon: int = 14) -> DataFrame:
    """Hold out the last ``horizon`` days and return their forecasts alongside the actual orders.

    ``baseline_orders`` is a seasonal naive forecast that repeats the last training week; the model
    should outperform it.
    """
    daily_orders = materialize(daily_store_orders(facts))
    origin = cutoff_date(daily_orders, horizon)
    baseline_df = daily_orders.filter(
        datediff(lit(origin), "order_date").between(0, 6)
    ).select(
        "store_id",
        dayofweek("order_date").alias("weekday"),
        col("orders").alias("baseline"),
    )
    return (
        forecast_store_volume(daily_orders, origin, horizon)
        .join(daily_orders, ["store_id", "order_date"], "left")
        .withColumn("weekday", dayofweek("order_date"))
        .join(baseline_df, ["store_id", "weekday"], "left")
        .select(
            "store_id",
            "order_date",
            coalesce("orders", lit(0)).alias("actual_orders"),
            coalesce("baseline", lit(0)).alias("baseline_orders"),
            "forecast_orders",
        )
    )
