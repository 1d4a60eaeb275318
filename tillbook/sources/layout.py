"""Validate a table's daily partitioning and clustering by inspecting its data files."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    substring_index,
    unix_millis,
    when,
)
from pyspark.sql.types import LongType, StringType, StructType

from tillbook.schemas import CLUSTER_COLUMNS, FACT_SCHEMA, PARTITION_COLUMN, required
from tillbook.sources.filesystem import Location
from tillbook.sources.tables import Table, limit_listing_parallelism, scan_parquet

OK = "ok"
MISSING = "missing"
UNPARTITIONED = "unpartitioned"
WRONG_PARTITION = "wrong_partition"
WRONG_CLUSTERING = "wrong_clustering"

NULL_DAY = "__HIVE_DEFAULT_PARTITION__"
_DAY_FOLDER = re.compile(rf"{PARTITION_COLUMN}=(\d{{4}}-\d\d-\d\d|{NULL_DAY})")
_DECLARATION = "_partition_columns"
_CHECKED_SCHEMA = StructType(
    required(file=StringType(), size=LongType(), modified=LongType())
)


class LayoutError(RuntimeError):
    """Raised when a table is missing or does not have the required fact table layout."""

    def __init__(self, table: Location, verdict: str):
        super().__init__(
            f"{table} must be partitioned by {PARTITION_COLUMN} and clustered by "
            f"{', '.join(CLUSTER_COLUMNS)}; found: {verdict}"
        )
        self.verdict = verdict


def declare_partitions(table: Location, columns: Sequence[str]) -> None:
    """Write the partition columns to a metadata file so an empty table can still be validated."""
    (table / _DECLARATION).write_text(",".join(columns))


def scan_day_partitions(table: Location, schema: StructType) -> DataFrame:
    """Scan a table, raising ``LayoutError`` unless it is partitioned by day only."""
    if not table.exists():
        raise LayoutError(table, MISSING)
    names = [entry.name for entry in table.entries()]
    metadata_file = table / _DECLARATION
    if (
        not names
        and metadata_file.exists()
        and metadata_file.first_line() != PARTITION_COLUMN
    ):
        raise LayoutError(table, WRONG_PARTITION)
    if names and not any("=" in name for name in names):
        raise LayoutError(table, UNPARTITIONED)
    if not all(map(_DAY_FOLDER.fullmatch, names)):
        raise LayoutError(table, WRONG_PARTITION)
    scan = scan_parquet(schema, table)
    # Spark moves discovered partition columns to the end of the schema, innermost last.
    if scan.columns != schema.names and scan.columns[-1] != PARTITION_COLUMN:
        raise LayoutError(table, WRONG_PARTITION)
    return scan


def _file_identity() -> list[Column]:
    """Return the columns that uniquely identify a data file, even if its name is later reused."""
    return [
        substring_index("_metadata.file_path", "/", -2).alias("file"),
        col("_metadata.file_size").alias("size"),
        unix_millis("_metadata.file_modification_time").alias("modified"),
    ]


def list_files(table: Location) -> DataFrame:
    """List the name, size and modification time of the table's files without opening them."""
    with limit_listing_parallelism(table.spark):
        listing = table.spark.read.load(
            table.pattern, "binaryFile", recursiveFileLookup=True
        )
    return listing.select(*_file_identity())


def file_clustering(scan: DataFrame) -> DataFrame:
    """Compute ``is_clustered`` and ``row_count`` for each file in a Parquet scan.

    Rows are first aggregated to a row index range per file and cluster key. A file is clustered
    if and only if those ranges are in key order and do not overlap.
    """
    row_idx = col("_metadata.row_index")
    key_ranges = scan.groupBy(*_file_identity(), *CLUSTER_COLUMNS).agg(
        F.min(row_idx).alias("first"),
        F.max(row_idx).alias("last"),
        count("*").alias("rows"),
    )
    previous_last = lag("last").over(
        Window.partitionBy("file").orderBy(*CLUSTER_COLUMNS)
    )
    return (
        key_ranges.withColumn("misplaced", col("first") < previous_last)
        .groupBy(*_CHECKED_SCHEMA.names)
        .agg(
            (count_if("misplaced") == 0).alias("is_clustered"),
            F.sum("rows").alias("row_count"),
        )
    )


def require_clustered(table: Location, scan: DataFrame) -> None:
    """Raise ``LayoutError`` unless every file in ``scan`` is sorted by the cluster columns.

    Files that pass are recorded by name, size and modification time, and are not checked again.
    """
    checked = Table(table / "_checked" / "files", _CHECKED_SCHEMA)
    if checked.exists():
        files = list_files(table)
        unchecked = files.join(
            checked.read().hint("merge"), files.columns, "left_anti"
        ).collect()
        if not unchecked:
            return
        scan = scan.filter(_file_identity()[0].isin([row.file for row in unchecked]))
    results = file_clustering(scan).toArrow()
    if not all(results["is_clustered"].to_pylist()):
        raise LayoutError(table, WRONG_CLUSTERING)
    if results.num_rows:
        checked.append(table.spark.createDataFrame(results).coalesce(1))


def audit_layouts(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Return the ``verdict`` and ``row_count`` for each named table path, without modifying it."""
    audits = (
        _audit(Location(spark, path)).select(lit(name).alias("table_name"), "*")
        for name, path in tables.items()
    )
    return reduce(DataFrame.unionByName, audits)


def _audit(table: Location) -> DataFrame:
    try:
        report = file_clustering(scan_day_partitions(table, FACT_SCHEMA)).agg(
            count_if(~col("is_clustered")).alias("misordered_files"),
            coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        )
        verdict = when(col("misordered_files") == 0, OK).otherwise(WRONG_CLUSTERING)
    except LayoutError as error:
        verdict = lit(error.verdict)
        if error.verdict == MISSING:
            report = table.spark.range(1).select(
                lit(None).cast("bigint").alias("row_count")
            )
        else:
            reader = table.spark.read.schema(FACT_SCHEMA).option(
                "recursiveFileLookup", True
            )
            report = reader.parquet(table.pattern).agg(count("*").alias("row_count"))
    return report.select(verdict.alias("verdict"), "row_count")
