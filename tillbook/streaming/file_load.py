"""Continuously validate and load order files from a landing folder or a single path."""

from __future__ import annotations

from collections.abc import Collection
from threading import Lock

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_millis
from pyspark.sql.types import LongType, MapType, StringType, StructType

from tillbook.operators.incremental import build_id_range_filter
from tillbook.plans.load import FileRun, last_file_id, load_files
from tillbook.plans.retries import RetryPolicy
from tillbook.schemas import FILE_FACT_SCHEMA, optional
from tillbook.skew import lookup_join
from tillbook.sources.filesystem import Location
from tillbook.sources.literal import create_local_df, create_empty_df
from tillbook.sources.order_files import OrderFile, order_file_uri, stated_file_id
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import BatchLog
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.job import StreamJob

# Deliveries are keyed by URI, size and modification time, so an overwritten file counts as new.
_DELIVERY = optional(uri=StringType(), size=LongType(), modified=LongType())
VALIDATION_RESULT_SCHEMA = StructType(
    _DELIVERY
    + optional(
        file_id=LongType(),
        records=LongType(),
        status=StringType(),
        error_counts=MapType(StringType(), LongType()),
        refusal=StringType(),
    )
)
_ORIGIN_SCHEMA = FILE_FACT_SCHEMA[:2]


def read_file_arrival_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of every file or part file that arrives at or under ``source``.

    Contents are not read here, since the load must read each file in full with its own header.
    """
    location = Location(spark, source)
    if not location.exists():
        raise FileNotFoundError(f"order source does not exist: {source}")
    reader = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(location.stream_pattern).select(
        col("_metadata.file_path").alias("path")
    )


class FileLoad(StreamJob):
    """Validate and load each file delivered to ``source``, updating the audit log and summaries.

    Files must arrive atomically. A delivery is pending until its validation result is written,
    which is the last step. A load interrupted earlier is rerun and appends only the missing rows.
    """

    def __init__(
        self,
        folder: str,
        source: str,
        warehouse: Warehouse,
        policy: RetryPolicy | None = None,
    ):
        super().__init__(warehouse.spark, folder)
        self.source = Location(self.spark, source)
        self.warehouse = warehouse
        self.policy = policy
        self.verdicts = BatchLog(self.folder / "verdicts", VALIDATION_RESULT_SCHEMA)
        self.origins = BatchLog(self.folder / "origins", _ORIGIN_SCHEMA, "order_id")
        self._loading = Lock()

    def store(self, batch: DataFrame, batch_id: int) -> None:
        discovered_uris = batch.select(
            order_file_uri(col("path"), self._parent)
        ).distinct()
        self.load_due({row[0] for row in discovered_uris.collect()})

    def watch(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> None:
        """Load new files every ``interval``. Without an interval, load available files and stop.

        Spark discovers each path only once, so this polls for overwritten files between triggers.
        """
        query = self.start(
            read_file_arrival_stream(self.spark, self.source.path, files_per_batch),
            interval,
        )
        try:
            poll_seconds = interval and _interval_to_seconds(self.spark, interval)
            while query.isActive and not query.awaitTermination(poll_seconds):
                if interval and not query.status["isDataAvailable"]:
                    self.load_due()
            query.awaitTermination()
            self.load_due()
        finally:
            query.stop()

    def load_due(self, discovered_uris: Collection[str] | None = None) -> list[FileRun]:
        """Load all pending deliveries, or only those up to the last one in ``discovered_uris``.

        Spark discovers files by modification time, which may differ from the load order.
        """
        with self._loading:
            pending = self._due_deliveries()
            while (
                pending
                and discovered_uris is not None
                and pending[-1].uri not in discovered_uris
            ):
                pending.pop()
            if not pending:
                return []
            files = self._numbered(
                [Location.from_uri(self.spark, row.uri) for row in pending]
            )
            runs = load_files(self.warehouse, files, self.policy, self._note_origins)
            results = create_local_df(
                self.spark,
                map(_build_validation_record, pending, runs),
                VALIDATION_RESULT_SCHEMA,
            )
            self.verdicts.write(self.verdicts.next_number(), results.coalesce(1))
            return runs

    def read(self) -> DataFrame:
        """Return the fact rows loaded so far, each with the ``file_id`` of its source file."""
        if not self.warehouse.facts.exists():
            return create_empty_df(self.spark, FILE_FACT_SCHEMA)
        latest_ids = (
            self.origins.read()
            .groupBy("order_id")
            .agg(F.max("file_id").alias("file_id"))
        )
        lineage = materialize(latest_ids)
        facts = self.warehouse.facts.read().filter(build_id_range_filter(lineage))
        return lookup_join(facts, lineage, ["order_id"]).select(*FILE_FACT_SCHEMA.names)

    def rejected_files(self) -> DataFrame:
        """Return the rejected deliveries with their error counts."""
        return self.verdicts.read().filter(col("refusal").isNotNull())

    @property
    def _parent(self) -> Location:
        """The folder that directly contains the order files."""
        return self.source if self.source.is_folder() else self.source.parent

    def _note_origins(self, orders: DataFrame) -> None:
        self.origins.write(self.origins.next_number(), orders)

    def _due_deliveries(self) -> list[Row]:
        """Return pending deliveries in load order. Only these rows are collected to the driver."""
        parts = self.spark.read.load(
            self.source.pattern, "binaryFile", recursiveFileLookup=True
        )
        uri = order_file_uri(col("_metadata.file_path"), self._parent).alias("uri")
        deliveries = parts.groupBy(uri).agg(
            F.sum("length").alias("size"),
            F.max(unix_millis("modificationTime")).alias("modified"),
        )
        processed = self.verdicts.read().hint("merge")
        pending = deliveries.join(processed, deliveries.columns, "left_anti").collect()
        ids_by_uri = {
            row.uri: stated_file_id(row.uri.rpartition("/")[2]) for row in pending
        }
        if None in ids_by_uri.values():
            return sorted(pending, key=lambda row: (row.modified, row.uri))
        return sorted(pending, key=lambda row: ids_by_uri[row.uri])

    def _numbered(self, locations: list[Location]) -> list[OrderFile]:
        """Assign file IDs from ``file_id=N`` names if all are new, or else continue the sequence."""
        file_ids = [stated_file_id(location.name) for location in locations]
        last_id = self.verdicts.read().agg(F.max("file_id")).first()[0]
        if None in file_ids or (last_id is not None and file_ids[0] <= last_id):
            first_id = 1 + max(last_id or 0, last_file_id(self.warehouse))
            file_ids = range(first_id, first_id + len(locations))
        return list(map(OrderFile, file_ids, locations))


def _build_validation_record(delivery: Row, run: FileRun) -> dict[str, object]:
    return delivery.asDict() | {
        "file_id": run.file_id,
        "records": run.source_records,
        "status": run.data_quality_status,
        "error_counts": run.error_counts,
        "refusal": run.error_message,
    }


def _interval_to_seconds(spark: SparkSession, interval: str) -> float:
    after_epoch = timestamp_seconds(lit(0)) + lit(interval).cast("interval")
    return spark.range(1).select(after_epoch.cast("double")).first()[0]
