"""Parquet fact table, partitioned by day and sorted by category and store within each file."""

from __future__ import annotations

import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    log2,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillbook.schemas import CLUSTER_COLUMNS, FACT_SCHEMA, PARTITION_COLUMN
from tillbook.skew import build_hot_key_filter
from tillbook.sources import layout
from tillbook.sources.filesystem import Location, ManagedFolder
from tillbook.sources.literal import create_empty_df
from tillbook.sources.tables import (
    REPLACED,
    enforce_schema,
    isolated_writer,
    scan_parquet,
)

Days = Collection[date | None]

# These columns uniquely identify a stored row within its partition, even among exact duplicates.
ADDRESS = ("file_hash", "row_index")

_MOST_ROWS_PER_FILE = 10_000_000
_ROWS_PER_TASK = 2_000_000
_REWRITES = "_rewrites"


def build_day_filter(days: Days) -> Column:
    """Build a partition filter for ``days``, where ``None`` matches rows with a null date."""
    day_col = col(PARTITION_COLUMN)
    # Use SQL literals because Python dates before the year 1000 cannot be passed to the JVM.
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in days if day is not None)
    in_days = day_col.isNotNull() & expr(
        f"{PARTITION_COLUMN} IN ({literals})" if literals else "false"
    )
    return in_days | day_col.isNull() if None in days else in_days


def collect_distinct_days(rows: DataFrame) -> list[date | None]:
    """Collect the distinct dates in ``rows``; their low cardinality keeps the result small."""
    return [row[0] for row in rows.select(PARTITION_COLUMN).distinct().collect()]


class FactTable:
    """A day-partitioned, clustered order table. Concurrent writers are not supported.

    Writes first scan the input's dates, so materialize inputs that are expensive to compute.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = FACT_SCHEMA
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = schema

    def exists(self) -> bool:
        return self.location.exists()

    def version(self) -> str:
        """Return a digest of file names, sizes and timestamps that changes with any data change."""
        files = layout.list_files(self.location)
        digest = files.agg(count("*"), bit_xor(xxhash64(*files.columns))).first()
        return json.dumps(
            [*digest, *(rewrite_dir.name for rewrite_dir in self._pending_rewrites())]
        )

    def read(self) -> DataFrame:
        """Read all rows. Filters on ``order_date`` benefit from partition pruning."""
        return self._current(scan_parquet(self.schema, self.location))

    def read_day(self, day: date) -> DataFrame:
        """Read one day's partition without listing or opening files in other partitions."""
        partition_dir = self._day_folder(day)
        if not self.exists():
            raise layout.LayoutError(self.location, layout.MISSING)
        if partition_dir.exists():
            reader = self.spark.read.schema(self.schema).option(
                "basePath", self.location.path
            )
            scan = reader.parquet(partition_dir.pattern)
        else:
            scan = layout.scan_day_partitions(self.location, self.schema)
        return self._current(scan).filter(build_day_filter([day]))

    def read_checked(self) -> DataFrame:
        """Read all rows, raising ``LayoutError`` if the table is missing or has the wrong layout.

        Files not validated by an earlier call are checked row by row.
        """
        scan = layout.scan_day_partitions(self.location, self.schema)
        layout.require_clustered(self.location, scan)
        return self._current(scan)

    def read_addressed(self, clustered: bool = True) -> DataFrame:
        """Read like ``read_checked``, adding the ``ADDRESS`` columns for deletes in ``edit_days``.

        If ``clustered`` is false, the sort order within files is not checked.
        """
        self.finish_rewrites()
        scan = layout.scan_day_partitions(self.location, self.schema)
        if clustered:
            layout.require_clustered(self.location, scan)
        address_cols = xxhash64("_metadata.file_name"), col("_metadata.row_index")
        return scan.select(*self.schema.names, *address_cols).toDF(
            *self.schema.names, *ADDRESS
        )

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` without validation, publishing it once fully written."""
        if self.exists():
            raise FileExistsError(self.location.path)
        with ManagedFolder(self.location.parent, "_creating") as staging_dir:
            table_dir = staging_dir / "table"
            _clustered_writer(rows.select(*self.schema.names)).parquet(table_dir.path)
            layout.declare_partitions(table_dir, [PARTITION_COLUMN])
            table_dir.rename(self.location)

    def create_if_absent(self) -> None:
        if not self.exists():
            self.create(create_empty_df(self.spark, self.schema))

    def append(self, rows: DataFrame) -> None:
        """Add ``rows``. A null in a required column fails the write, which then adds nothing."""
        self.finish_rewrites()
        _clustered_writer(enforce_schema(rows, self.schema)).mode("append").parquet(
            self.location.path
        )

    def replace_days(self, rows: DataFrame, days: Days) -> None:
        """Overwrite the partitions for ``days`` with ``rows``, which may derive from this table."""
        if days:
            self._rewrite(_clustered_writer(rows.select(*self.schema.names)), days)

    def edit_days(
        self,
        existing: DataFrame,
        days: Days,
        removed: DataFrame,
        added: DataFrame | None = None,
    ) -> None:
        """Rewrite the partitions for ``days``, deleting ``removed`` and inserting ``added``.

        ``existing`` is the result of ``read_addressed``; ``removed`` needs only the partition and
        ``ADDRESS`` columns. One shuffle both matches the deletes and distributes rows for writing.
        """
        if not days:
            return
        rows = existing.filter(build_day_filter(days))
        if added is not None:
            inserts_df = added.select(
                *self.schema.names, col("order_id").alias(ADDRESS[-1])
            )
            rows = rows.unionByName(inserts_df, allowMissingColumns=True)
        tombstones_df = removed.select(
            PARTITION_COLUMN, *ADDRESS, lit(True).alias("is_removal")
        )
        # Each tombstone sorts immediately after the row it deletes.
        window = Window.partitionBy(PARTITION_COLUMN, "piece").orderBy(
            *ADDRESS, "is_removal"
        )
        retained_df = (
            rows.unionByName(tombstones_df, allowMissingColumns=True)
            .withColumn("piece", pmod(xxhash64(*ADDRESS), _tasks_per_day(rows)))
            .withColumn("goes", coalesce("is_removal", lead("is_removal").over(window)))
            .filter(col("goes").isNull())
        )
        self._rewrite(_sorted_writer(retained_df.select(*self.schema.names)), days)

    def finish_rewrites(self) -> None:
        """Complete any rewrite that was interrupted during its partition swap."""
        for rewrite_dir in self._pending_rewrites():
            self._swap(rewrite_dir)

    def _rewrite(self, writer: DataFrameWriter, days: Days) -> None:
        """Write the new partitions once to a staging folder, then swap them into the table.

        While the swap is incomplete, readers use the new partitions for those days, and the next
        writer finishes it. The old partitions are moved to ``_replaced``.
        """
        rewrite_dir = ManagedFolder(self.location / _REWRITES, "rewrite")
        try:
            writer.parquet((rewrite_dir / "rows").path)
            if not _entry_names(rewrite_dir / "rows") <= {
                self._day_folder(day).name for day in days
            }:
                raise ValueError("some rows lie outside the days to replace")
        except Exception:
            rewrite_dir.discard()
            raise
        self.finish_rewrites()
        (rewrite_dir / "days").write_text(
            json.dumps([day and day.isoformat() for day in days])
        )
        (rewrite_dir / "days").rename(rewrite_dir / "pending")
        self._swap(rewrite_dir)
        rewrite_dir.discard()

    def _swap(self, rewrite_dir: Location) -> None:
        if not (rewrite_dir / "cleared").exists():
            target_partitions = {
                self._day_folder(day).name for day in _pending_days(rewrite_dir)
            }
            old_partitions = target_partitions & _entry_names(self.location)
            self.location.move_entries(
                old_partitions, self.location / REPLACED / rewrite_dir.name
            )
            (rewrite_dir / "cleared").write_text("")
        (rewrite_dir / "rows").move_entries(
            _entry_names(rewrite_dir / "rows"), self.location
        )
        (rewrite_dir / "pending").rename(rewrite_dir / "applied")

    def _current(self, scan: DataFrame) -> DataFrame:
        rows = scan.select(*self.schema.names)
        for rewrite_dir in self._pending_rewrites():
            if not (rewrite_dir / "cleared").exists():
                rows = rows.filter(~build_day_filter(_pending_days(rewrite_dir)))
            rows = rows.unionByName(scan_parquet(self.schema, rewrite_dir / "rows"))
        return rows

    def _pending_rewrites(self) -> list[Location]:
        return (self.location / _REWRITES).folders_holding("pending")

    def _day_folder(self, day: date | None) -> Location:
        return self.location / f"{PARTITION_COLUMN}={day or layout.NULL_DAY}"


def _clustered_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that emits one file per small partition and splits large ones across tasks.

    Large day partitions are range-partitioned on the clustering columns to enable file skipping.
    """
    if build_hot_key_filter(rows, [PARTITION_COLUMN]) is None:
        return _sorted_writer(rows.hint("rebalance", PARTITION_COLUMN))
    # The last two keys spread a single store's orders, and duplicates of one order, across tasks.
    range_keys = PARTITION_COLUMN, *CLUSTER_COLUMNS, "order_id", spark_partition_id()
    return _sorted_writer(rows.repartitionByRange(*range_keys))


def _sorted_writer(rows: DataFrame) -> DataFrameWriter:
    return (
        isolated_writer(rows.sortWithinPartitions(PARTITION_COLUMN, *CLUSTER_COLUMNS))
        .option("maxRecordsPerFile", _MOST_ROWS_PER_FILE)
        .partitionBy(PARTITION_COLUMN)
    )


def _tasks_per_day(rows: DataFrame) -> Column:
    """Build an expression for each day's task count: a power of two that keeps tasks small."""
    tasks = (
        F.pow(2, ceil(log2(count("*") / _ROWS_PER_TASK))).cast("long").alias("tasks")
    )
    large_days = (
        rows.groupBy(PARTITION_COLUMN).agg(tasks).filter(col("tasks") > 1).collect()
    )
    task_count_expr = lit(1)
    for task_count in {row.tasks for row in large_days}:
        days = [row[PARTITION_COLUMN] for row in large_days if row.tasks == task_count]
        task_count_expr = when(build_day_filter(days), task_count).otherwise(
            task_count_expr
        )
    return task_count_expr


def _entry_names(folder: Location) -> set[str]:
    return {entry.name for entry in folder.entries()}


def _pending_days(rewrite_dir: Location) -> list[date | None]:
    iso_dates = json.loads((rewrite_dir / "pending").first_line())
    return [iso_date and date.fromisoformat(iso_date) for iso_date in iso_dates]
