"""Incrementally sessionize the row feed into customer visits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.functions.dates import shift_timestamp
from tillbook.operators.visits import (
    ACTIVITY_SCHEMA,
    VISIT_SCHEMA,
    VISITOR_KEYS,
    sessionize_visits,
    aggregate_visitor_activity,
)
from tillbook.skew import shuffle_join
from tillbook.sources.scratch import staged
from tillbook.sources.tables import BatchLog
from tillbook.streaming.changes import change_schema, min_time_literal, get_active_rows
from tillbook.streaming.job import StreamJob


class CustomerVisits(StreamJob):
    """Maintain visits, including open ones, as a changelog of inserts (+1) and retractions (-1).

    Spark's session windows need a watermark to evict state, which would drop late rows.
    Instead, each micro-batch retracts only the visits its rows could extend or merge, and
    re-sessionizes the affected time range for each visitor.
    """

    CHANGE_SCHEMA = change_schema(VISIT_SCHEMA)

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.activity = BatchLog(self.folder / "activity", ACTIVITY_SCHEMA)
        self.changes = BatchLog(self.folder / "visit_changes", self.CHANGE_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self.activity.write(
            batch_id, aggregate_visitor_activity(batch_df, self.gap)
        )
        if not self.changes.numbers(before=batch_id):
            self.changes.write(batch_id, self._added(incoming_df))
            return
        with staged(self._reopened(incoming_df, batch_id)) as reopened_df:
            reopened_starts_df = reopened_df.select(*VISITOR_KEYS, "visit_start")
            starts_df = incoming_df.select(*VISITOR_KEYS, "first").union(
                reopened_starts_df
            )
            cutoffs_df = starts_df.groupBy(*VISITOR_KEYS).agg(
                F.min("first").alias("since")
            )
            activity_df = _filter_since_visitor_cutoff(
                self.activity.read(before=batch_id + 1), "last", cutoffs_df
            )
            retractions_df = reopened_df.withColumn("sign", lit(-1))
            self.changes.write(
                batch_id, self._added(activity_df).unionByName(retractions_df)
            )

    def read(self) -> DataFrame:
        return get_active_rows(self.changes.read())

    def _added(self, activity_df: DataFrame) -> DataFrame:
        return sessionize_visits(activity_df, self.gap).withColumn("sign", lit(1))

    def _reopened(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return unretracted visits ending no earlier than ``gap`` before the visitor's first new row."""
        cutoffs_df = incoming_df.groupBy(*VISITOR_KEYS).agg(
            shift_timestamp(F.min("first"), -self.gap).alias("since")
        )
        return get_active_rows(
            _filter_since_visitor_cutoff(
                self.changes.read(before=batch_id), "visit_end", cutoffs_df
            )
        )


def _filter_since_visitor_cutoff(
    df: DataFrame, time_col: str, cutoffs_df: DataFrame
) -> DataFrame:
    """Keep rows for visitors in ``cutoffs_df`` where ``time_col`` is at or after their cutoff."""
    recent_df = df.filter(col(time_col) >= min_time_literal(cutoffs_df, "since"))
    return (
        shuffle_join(recent_df, cutoffs_df, VISITOR_KEYS)
        .filter(col(time_col) >= col("since"))
        .drop("since")
    )
