"""Predict repeat purchase probability with logistic regression on customer visit history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from tillbook.models.holdout import cutoff_date
from tillbook.sources.scratch import materialize

_FEATURES = ["log_recency", "log_visits", "log_pace", "missed_visits"]


def build_customer_snapshots(
    facts: DataFrame, dates: Sequence[date], horizon: int
) -> DataFrame:
    """Build point-in-time customer features and a repeat purchase label for each of ``dates``.

    ``missed_visits`` is the expected number of visits since the last one, given the customer's
    earlier visit rate. It distinguishes churned regulars from infrequent customers.
    """
    visits = facts.select("customer_id", "order_date").distinct()
    age_days = datediff("as_of", "order_date")
    visit_rate = col("visits") / (col("first_seen") - col("recency_days") + horizon)
    return (
        visits.withColumn("as_of", explode(lit(list(dates))))
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(when(age_days >= 0, age_days)).alias("recency_days"),
            F.max(age_days).alias("first_seen"),
            count_if(age_days >= 0).alias("visits"),
            bool_or(age_days.between(-horizon, -1)).alias("bought_again"),
        )
        .filter(col("visits") > 0)
        .withColumns(
            {
                "log_recency": log1p("recency_days"),
                "log_visits": log("visits"),
                "log_pace": log(visit_rate),
                "missed_visits": visit_rate * col("recency_days"),
            }
        )
    )


def score_repeat_purchases(
    facts: DataFrame, as_of: date, horizon: int = 28
) -> DataFrame:
    """Predict each existing customer's ``probability`` of buying within ``horizon`` days.

    The model is trained on a snapshot from ``horizon`` days before ``as_of``, labelled by whether
    the customer returned by ``as_of``. Later rows are only used to populate ``bought_again``.
    """
    train_date = as_of - timedelta(days=horizon)
    snapshots = materialize(
        build_customer_snapshots(facts, [train_date, as_of], horizon)
    )
    customers = snapshots.filter(col("as_of") == as_of)
    train_df = snapshots.filter(col("as_of") == train_date).select(
        *_FEATURES, col("bought_again").cast("double").alias("label")
    )

    num_examples, num_positive = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < num_positive < num_examples:
        assemble = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(
            assemble(train_df)
        )
        customers = model.transform(assemble(customers))
        probability = vector_to_array("probability")[1]
    else:
        # Training requires both classes, so fall back to a smoothed base rate with recency decay.
        probability = (
            (num_positive + 1)
            / (num_examples + 2)
            * horizon
            / (horizon + col("recency_days"))
        )
    return customers.select(
        "customer_id", "recency_days", "bought_again", probability.alias("probability")
    )


def backtest_repeat_purchases(facts: DataFrame, horizon: int = 28) -> DataFrame:
    """Return scores as of ``horizon`` days before the latest order, with the actual outcomes."""
    return score_repeat_purchases(facts, cutoff_date(facts, horizon), horizon)
