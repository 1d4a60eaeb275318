"""Time-based train/test split for evaluating models on unseen dates."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cutoff_date(orders: DataFrame, holdout_days: int) -> date:
    """Return the last training date when the most recent ``holdout_days`` days are held out."""
    latest_date = orders.agg(F.max("order_date")).first()[0] or date.today()
    return latest_date - timedelta(days=holdout_days)
