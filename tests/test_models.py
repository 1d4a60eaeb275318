"""Test models against holdout periods, simple baselines and injected faults."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count_distinct, input_file_name, lit

from tests.builders import day, fact, make_facts_df, values
from tillbook.models import demand, recommendations, repeat_purchase, segments
from tillbook.models.holdout import cutoff_date
from tillbook.session import temporary_settings
from tillbook.sources.datasets import order_facts


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.fixture
def facts(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/order_facts.parquet")


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (~labels).sum())


def replace_last_days(facts_df, days):
    """Duplicate the last ``days`` days of orders and assign them to one store and customer."""
    is_holdout = col("order_date") > cutoff_date(facts_df, days)
    modified_df = facts_df.where(is_holdout).withColumns(
        {"store_id": lit("S1"), "customer_id": lit("C1")}
    )
    return facts_df.where(~is_holdout).union(modified_df).union(modified_df)


def test_holdout_data_does_not_leak_into_forecast(spark, awkward_dir):
    def get_forecasts(facts_df):
        rows = demand.backtest_store_volume(facts_df).collect()
        return {(row.store_id, row.order_date): row.forecast_orders for row in rows}

    facts_df = order_facts(spark, awkward_dir)
    assert get_forecasts(replace_last_days(facts_df, 14)) == pytest.approx(
        get_forecasts(facts_df)
    )


def test_forecast_trains_on_history_of_any_age(spark):
    year_old_df = make_facts_df(
        spark, [fact(n, order_date=day(-364 - n % 7)) for n in range(21)]
    )
    forecast_df = demand.forecast_store_volume(
        demand.daily_store_orders(year_old_df), day(0)
    )
    assert values(forecast_df, "forecast_orders") == [3] * 14


@pytest.mark.parametrize("profiles", [1, 3, 6])
def test_each_distinct_profile_gets_own_segment_up_to_segment_limit(spark, profiles):
    rows = [fact(0, customer_id=f"usual {n}") for n in range(50)]
    for profile in range(1, profiles):
        rows += [fact(0, customer_id=f"rare {profile}")] * 3**profile
        rows += [fact(0, customer_id=f"rare {profile}", category="Other")]
    segments_df = segments.segment_customers(make_facts_df(spark, rows))
    assert set(values(segments_df, "segment")) == set(range(profiles))


def test_holdout_data_does_not_leak_into_repeat_purchase_scores(spark, data_root):
    def get_scores(facts_df):
        backtest_df = repeat_purchase.backtest_repeat_purchases(facts_df)
        return dict(values(backtest_df, "customer_id", "probability"))

    facts_df = order_facts(spark, str(data_root / "sf0.001"))
    assert get_scores(replace_last_days(facts_df, 28)) == pytest.approx(
        get_scores(facts_df)
    )


def test_recommendations_match_brute_force_scoring(spark, awkward_dir, either_size):
    facts_pdf = pd.read_parquet(f"{awkward_dir}/order_facts.parquet")
    order_counts = facts_pdf.product_id.value_counts()
    categories = facts_pdf.groupby("product_id").category.agg(
        lambda labels: labels.mode().max()
    )
    category_share = order_counts / order_counts.groupby(categories).transform("sum")

    expected = []
    for customer, purchases in facts_pdf.groupby("customer_id").product_id:
        affinity = categories.map(purchases.map(categories).value_counts()).fillna(0)
        scores = (
            (affinity * category_share + 16 * (order_counts / len(facts_pdf)))
            / (len(purchases) + 16)
        ).drop(purchases)
        top_products = sorted(
            scores.index, key=lambda product: (-scores[product], product)
        )[:5]
        expected += [
            (customer, position, product)
            for position, product in enumerate(top_products, 1)
        ]

    actual_df = recommendations.recommend_products(order_facts(spark, awkward_dir))
    assert values(actual_df, "customer_id", "position", "product_id") == expected


@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_customers_per_scoring_task_stay_bounded_as_history_grows(
    spark, tasks_per_core
):
    customer_count = 100 * tasks_per_core * spark.sparkContext.defaultParallelism
    history_df = spark.range(4 * customer_count).selectExpr(
        "concat('C', id div 4) AS customer_id",
        "concat('P', id % 37) AS product_id",
        "concat('K', id % 37 % 3) AS category",
    )
    expected = values(recommendations.recommend_products(history_df))
    original_conf = spark.conf.getAll

    with temporary_settings(spark, {"spark.tillbook.recommendationTaskOrders": "400"}):
        actual_df = recommendations.recommend_products(history_df)

    assert values(actual_df) == expected and len(expected) == 5 * customer_count
    assert spark.conf.getAll == original_conf
    # Each scoring task writes one file.
    assert len(actual_df.inputFiles()) == customer_count // 100
    by_task = actual_df.withColumn("file", input_file_name()).groupBy("file")
    assert max(values(by_task.agg(count_distinct("customer_id").alias("n")), "n")) < 200
