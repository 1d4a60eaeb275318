"""Monitor the row feed for data quality violations and inactive stores.

Neither job uses a watermark, so late rows are never dropped. Each micro-batch reads stored
results only as far back as its earliest timestamp and writes only the changes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, lit, max_by, struct
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from tillbook.functions.dates import gap_exceeds, window_start
from tillbook.operators import quality
from tillbook.schemas import optional, required
from tillbook.sources.scratch import staged
from tillbook.sources.tables import BatchLog, VersionedTable
from tillbook.streaming.changes import (
    change_schema,
    compute_changes,
    min_time_literal,
    get_active_rows,
)
from tillbook.streaming.job import StreamJob


class QualityWindows(StreamJob):
    """Count missing and out-of-range values per UTC hour of ``received_at`` and set ``alert``.

    Each micro-batch writes a new ``version`` of the hourly windows it affects.
    """

    FAULTS = ("missing_values", *quality.RANGE_COUNTS)
    COUNTS = ("row_count", *FAULTS)
    SCHEMA = StructType(
        required(hour_start=TimestampType(), **dict.fromkeys(COUNTS, LongType()))
        + required(alert=BooleanType(), version=LongType())
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = BatchLog(self.folder / "hour_versions", self.SCHEMA, "hour_start")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(
            self._hourly(batch_df).withColumn("version", lit(batch_id))
        ) as batch_counts_df:
            is_affected = col("hour_start") >= min_time_literal(
                batch_counts_df, "hour_start"
            )
            hourly_df = (
                self._latest(self.hours.read(before=batch_id).filter(is_affected))
                .drop("alert")
                .unionByName(batch_counts_df)
                .groupBy("hour_start")
                .agg(
                    *(F.sum(name).alias(name) for name in self.COUNTS),
                    F.max("version").alias("version"),
                )
                .filter(col("version") == batch_id)
            )
            self.hours.write(
                batch_id,
                hourly_df.withColumn("alert", quality.sum_columns(self.FAULTS) > 0),
            )

    def read(self) -> DataFrame:
        return self._latest(self.hours.read()).drop("version")

    def _hourly(self, batch_df: DataFrame) -> DataFrame:
        hour_start = window_start(col("received_at"), timedelta(hours=1)).alias(
            "hour_start"
        )
        return (
            quality.nullify_unparseable_values(batch_df)
            .groupBy(hour_start)
            .agg(count("*").alias("row_count"), *quality.violation_counts())
            .withColumn("missing_values", quality.sum_columns(quality.NULL_COUNTS))
            .select("hour_start", *self.COUNTS)
        )

    @staticmethod
    def _latest(versions_df: DataFrame) -> DataFrame:
        latest = max_by(struct(*versions_df.columns), "version").alias("latest")
        return versions_df.groupBy("hour_start").agg(latest).select("latest.*")


class StoreSilence(StreamJob):
    """Detect per-store inactivity gaps longer than ``limit``; a null end time means ongoing.

    Only activity sessions are persisted: each store's latest session, and a changelog of closed
    sessions with the time activity ``resumed``. Late rows can extend or merge sessions.
    """

    SPELL_SCHEMA = StructType(
        optional(store_id=StringType())
        + required(first=TimestampType(), last=TimestampType())
    )
    CHANGE_SCHEMA = change_schema(
        StructType([*SPELL_SCHEMA, *required(resumed=TimestampType())])
    )

    def __init__(
        self, spark: SparkSession, folder: str, limit: timedelta = timedelta(hours=12)
    ):
        super().__init__(spark, folder)
        self.limit = limit
        self.latest = VersionedTable(self.folder / "latest_spells", self.SPELL_SCHEMA)
        self.earlier = BatchLog(
            self.folder / "spell_changes", self.CHANGE_SCHEMA, "resumed"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        resumed = col("resumed")
        with staged(self._signs_of_life(batch_df)) as activity_df:
            is_affected = resumed >= min_time_literal(activity_df, "first")
            reopened_df = get_active_rows(
                self.earlier.read(before=batch_id).filter(is_affected)
            )
            existing_df = self.latest.read(before=batch_id).unionByName(
                reopened_df.drop("resumed")
            )
            with staged(
                self._spells(existing_df.unionByName(activity_df))
            ) as sessions_df:
                closed_df = sessions_df.filter(resumed.isNotNull())
                self.earlier.write(batch_id, compute_changes(reopened_df, closed_df))
                self.latest.write(batch_id, sessions_df.filter(resumed.isNull()))

    def read(self) -> DataFrame:
        # The latest sessions are written last, so that write marks a micro-batch as committed.
        next_batch_id = 1 + max(self.latest.numbers(), default=-1)
        latest_df = self.latest.read(before=next_batch_id)
        max_received_at = latest_df.agg(F.max("last")).scalar()
        ongoing_gaps_df = latest_df.filter(
            gap_exceeds(col("last"), max_received_at, self.limit)
        )
        return (
            get_active_rows(self.earlier.read(before=next_batch_id))
            .unionByName(ongoing_gaps_df, allowMissingColumns=True)
            .filter(col("store_id").isNotNull())
            .select("store_id", "last", "resumed")
            .toDF("store_id", "silent_from", "silent_until")
        )

    def _signs_of_life(self, batch_df: DataFrame) -> DataFrame:
        """Return the first and last timestamp per store and tumbling window.

        Windows are ``limit`` long, so none can contain a reportable gap.
        """
        # Keep rows with a null store_id: they still advance the feed's latest timestamp.
        received_at = col("received_at")
        return (
            batch_df.filter(received_at.isNotNull())
            .groupBy("store_id", window_start(received_at, self.limit))
            .agg(F.min(received_at).alias("first"), F.max(received_at).alias("last"))
            .select(*self.SPELL_SCHEMA.names)
        )

    def _spells(self, intervals_df: DataFrame) -> DataFrame:
        """Merge activity intervals that overlap or are at most ``limit`` apart into sessions."""
        store_window = Window.partitionBy("store_id").orderBy("first", "last")
        max_prior_end = F.max("last").over(
            store_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = gap_exceeds(max_prior_end, col("first"), self.limit)
        return (
            intervals_df.withColumn("after_silence", is_new_session)
            .withColumn("spell", count_if("after_silence").over(store_window))
            .groupBy("store_id", "spell")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select(
                *self.SPELL_SCHEMA.names,
                lead("first").over(store_window).alias("resumed"),
            )
        )
