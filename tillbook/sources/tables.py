"""Plain Parquet tables, and tables with numbered commits for idempotent writes."""

from __future__ import annotations

import re
import secrets
import time
from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from tillbook.session import temporary_settings
from tillbook.sources.filesystem import Location, ManagedFolder
from tillbook.sources.literal import create_empty_df

# Archive folder for replaced data. Cleanup is left to the operator.
REPLACED = "_replaced"

_FINISHED_MARKER = "_FINISHED"
_SOURCE_VERSION = "_source_version"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def enforce_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``. A null in a non-nullable column fails the job.

    Parquet readers treat every column as nullable, so nullability is enforced here.
    """

    def build_cast_expr(field: StructField) -> str:
        expr = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
        if not field.nullable:
            expr = (
                f"coalesce({expr}, raise_error('required column {field.name} is null'))"
            )
        return f"{expr} AS `{field.name}`"

    return rows.selectExpr(*map(build_cast_expr, schema))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per subfolder."""
    return temporary_settings(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    )


def scan_parquet(schema: StructType, *folders: Location) -> DataFrame:
    """Read Parquet folders with an explicit schema."""
    spark = folders[0].spark
    with limit_listing_parallelism(spark):
        return spark.read.schema(schema).parquet(
            *(folder.pattern for folder in folders)
        )


def isolated_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that commits only its own files.

    Hadoop's committer stages task output under ``_temporary/<attempt>``. With the default
    attempt ID, a write would also commit orphaned files from a killed application.
    """
    return rows.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    )


class Table:
    """An unpartitioned Parquet table with an explicit schema, created on first write."""

    def __init__(self, location: Location, schema: StructType):
        self.location = location
        self.schema = schema

    def exists(self) -> bool:
        return self.location.exists()

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not self.exists():
            return create_empty_df(self.location.spark, self.schema)
        return scan_parquet(self.schema, self.location)

    def append(self, rows: DataFrame) -> None:
        self._write(rows, "append")

    def replace(self, rows: DataFrame) -> None:
        self._write(rows, "overwrite")

    def create_if_absent(self) -> None:
        self._write(create_empty_df(self.location.spark, self.schema), "ignore")

    def _write(self, rows: DataFrame, mode: str) -> None:
        isolated_writer(enforce_schema(rows, self.schema)).mode(mode).parquet(
            self.location.path
        )


class SwappedTable(Table):
    """A small table with crash-safe overwrites. Reading it before the first write is an error.

    New data is written to a staging folder and swapped in. The previous version moves to
    ``_replaced``, which readers fall back to if the swap is interrupted.
    """

    def exists(self) -> bool:
        return self.location.exists() or bool(self._versions())

    def read(self) -> DataFrame:
        if self.location.exists():
            return scan_parquet(self.schema, self.location)
        if not (versions := self._versions()):
            raise FileNotFoundError(f"{self.location} has not been written yet")
        return scan_parquet(self.schema, self._replaced / str(max(versions)))

    def source_version(self) -> str | None:
        """Return the version of the source data this table was built from, if recorded."""
        version_file = self.location / _SOURCE_VERSION
        return version_file.first_line() if version_file.exists() else None

    def replace(self, rows: DataFrame, source_version: str | None = None) -> None:
        with ManagedFolder(self.location.parent, "_replacing") as staging_folder:
            Table(staging_folder / "table", self.schema).append(rows)
            if source_version:
                (staging_folder / "table" / _SOURCE_VERSION).write_text(source_version)
            if self.location.exists():
                self._replaced.make_folder()
                self.location.rename(self._replaced / str(time.time_ns()))
            (staging_folder / "table").rename(self.location)

    def create_if_absent(self) -> None:
        if not self.exists():
            self.replace(create_empty_df(self.location.spark, self.schema))

    @property
    def _replaced(self) -> Location:
        return self.location.parent / REPLACED / self.location.name

    def _versions(self) -> list[int]:
        return [int(entry.name) for entry in self._replaced.entries()]


class _NumberedCommits:
    """Base class for tables where each write is a new, immutable folder, visible once committed.

    A step that reads only earlier commits and writes only its own is idempotent, so it can be
    retried without double counting. Readers use the latest successful attempt of each commit.
    """

    def __init__(self, location: Location, schema: StructType):
        self.location = location
        self.schema = schema
        self._own_folders: list[ManagedFolder] = []

    def numbers(self, before: int | None = None) -> list[int]:
        """Return completed commit IDs in ascending order, optionally only below ``before``."""
        return list(self._finished(before))

    def _tries(self) -> list[tuple[int, int, Location]]:
        folders = self.location.folders_holding(_FINISHED_MARKER)
        attempts = (
            (*map(int, folder.name.split("-")[1:3]), folder) for folder in folders
        )
        return sorted(attempts, key=lambda attempt: attempt[:2])

    def _finished(self, before: int | None = None) -> dict[int, Location]:
        return {
            n: folder for n, _, folder in self._tries() if before is None or n < before
        }

    def _store(
        self, commit_id: int, rows: DataFrame, prefix: str = "batch"
    ) -> Location:
        attempt = 1 + max(
            (prev for n, prev, _ in self._tries() if n == commit_id), default=0
        )
        folder = ManagedFolder(self.location, f"{prefix}-{commit_id}-{attempt}")
        self._own_folders.append(folder)
        Table(folder, self.schema).append(rows)
        (folder / _FINISHED_MARKER).write_text("")
        return folder

    def _discard_own_folders(self, keep: Iterable[Location]) -> None:
        retained_names = {folder.name for folder in keep}
        for folder in [
            owned for owned in self._own_folders if owned.name not in retained_names
        ]:
            folder.discard()
            self._own_folders.remove(folder)

    def _scan(self, *folders: Location) -> DataFrame:
        if not folders:
            return create_empty_df(self.location.spark, self.schema)
        return scan_parquet(self.schema, *folders)


class BatchLog(_NumberedCommits):
    """An append-only table of numbered batches with tiered compaction.

    ``MERGE_AFTER`` folders in one tier are compacted into a single folder in the next. Readers
    therefore open few folders even for a long-running stream, and each row is rewritten only once
    per tier. With ``sorted_by``, compacted files are range-partitioned on that column, so filters
    on it can skip most files.
    """

    MERGE_AFTER = 10

    def __init__(
        self, location: Location, schema: StructType, sorted_by: str | None = None
    ):
        super().__init__(location, schema)
        self.sorted_by = sorted_by

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Commit ``rows`` as ``batch_id`` and read them back. Earlier batches become final."""
        batch_folder = self._store(batch_id, self._sorted(rows))
        # Cleanup from the previous compaction was deferred so that active readers could finish.
        self._discard_own_folders(keep=[*self._needed(batch_id).values(), batch_folder])
        while self._merge_newest(before=batch_id):
            pass
        return self._scan(batch_folder)

    def next_number(self) -> int:
        return 1 + max(self.numbers(), default=-1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those preceding the current batch ID ``before``."""
        return self._scan(*self._needed(before).values())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the current batch, identified by ``batch_id``."""
        return self._scan(self._finished()[batch_id])

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(self.sorted_by) if self.sorted_by else rows

    def _needed(self, before: int | None) -> dict[int, Location]:
        """Return folders covering each batch exactly once, keyed by last batch ID, newest first."""
        active, covered_from = {}, None
        for last_id, folder in reversed(self._finished(before).items()):
            if covered_from is None or last_id < covered_from:
                active[last_id], covered_from = (
                    folder,
                    _get_tier_and_first_batch(last_id, folder)[1],
                )
        return active

    def _merge_newest(self, before: int) -> bool:
        """Compact the newest finalized folders if they fill a tier. Return True if compacted."""
        candidates = list(self._needed(before).items())[: self.MERGE_AFTER]
        tier_info = [_get_tier_and_first_batch(*candidate) for candidate in candidates]
        if len(candidates) < self.MERGE_AFTER or tier_info[0][0] < tier_info[-1][0]:
            return False
        rows = self._scan(*(folder for _, folder in candidates))
        if self.sorted_by:
            rows = self._sorted(rows.repartitionByRange(self.sorted_by))
        self._store(
            candidates[0][0], rows, f"tier{tier_info[0][0] + 1}from{tier_info[-1][1]}"
        )
        return True


def _get_tier_and_first_batch(batch_id: int, folder: Location) -> tuple[int, int]:
    """Return a folder's compaction tier and the ID of its first batch."""
    match = re.match(r"tier([0-9]+)from([0-9]+)-", folder.name)
    return (int(match[1]), int(match[2])) if match else (0, batch_id)


class VersionedTable(_NumberedCommits):
    """A small table stored as full snapshots, so readers never see a partial write."""

    KEPT_VERSIONS = 3

    def write(self, version: int, rows: DataFrame) -> None:
        """Commit ``rows`` as ``version`` and delete expired versions written by this instance."""
        self._store(version, rows)
        self._discard_own_folders(
            keep=list(self._finished().values())[-self.KEPT_VERSIONS :]
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one below ``before``."""
        return self._scan(*list(self._finished(before).values())[-1:])
