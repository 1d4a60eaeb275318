"""Read CSV order files from a local path or any Hadoop URI, matching columns by header name.

An order file is a single CSV file, or a folder of part files that all start with the same header.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tillbook.schemas import ORDER_COLUMNS, optional
from tillbook.sources.filesystem import Location
from tillbook.sources.literal import create_local_df, create_empty_df

Header = tuple[str, ...]

# Disable quoting and use a rare separator so Spark's CSV reader skips headers and blank lines but
# returns all other lines unparsed. Lines containing the separator go to the corrupt record column.
_SEPARATED_LINE = "_separated_line"
_WHOLE_LINE_OPTIONS = {
    "header": True,
    "sep": "\x01",
    "quote": "",
    "recursiveFileLookup": True,
    "columnNameOfCorruptRecord": _SEPARATED_LINE,
    "columnPruning": False,
}
# A quoted field ends at its closing quote, or at the end of the line if unterminated.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'
# Larger listings use a shuffle join, where adaptive execution handles skew from large files.
_MAX_BROADCAST_FILES = 100_000
_LISTING_SCHEMA = StructType(
    optional(file_id=LongType(), uri=StringType(), header=ArrayType(StringType()))
)
_LINE_SCHEMA = StructType(optional(line=StringType(), uri=StringType()))


@dataclass(frozen=True)
class OrderFile:
    """An input order file. Files are loaded in ``file_id`` order."""

    file_id: int
    location: Location

    @property
    def name(self) -> str:
        return self.location.name

    @cached_property
    def uri(self) -> str:
        return self.location.uri

    @cached_property
    def header_line(self) -> str:
        return next(
            filter(None, (part.first_line() for part in self.location.files())), ""
        )

    @property
    def header(self) -> Header:
        """The column names in the header line, or an empty tuple if the file is empty."""
        return tuple(next(csv.reader([self.header_line])))


def stated_file_id(name: str) -> int | None:
    """Parse the ID from a name of the form ``file_id=N``, or return None if it does not match."""
    match = re.fullmatch(r"file_id=(-?[0-9]+)", name)
    return int(match[1]) if match else None


def list_order_files(
    spark: SparkSession, source: str, first_id: int = 1
) -> list[OrderFile]:
    """List the order files at ``source``, a single file or a folder, in load order.

    If all files are named ``file_id=N``, those IDs are used. Otherwise IDs are assigned by
    modification time, starting at ``first_id``. A missing source raises ``FileNotFoundError``.
    """
    root = Location(spark, source)
    if not root.exists():
        raise FileNotFoundError(f"order source does not exist: {source}")
    locations = (
        [root / entry.name for entry in root.entries()] if root.is_folder() else [root]
    )
    ids = [stated_file_id(location.name) for location in locations]
    if None in ids:
        locations.sort(key=Location.modified_at)
        ids = range(first_id, first_id + len(locations))
    return sorted(map(OrderFile, ids, locations), key=lambda file: file.file_id)


def order_file_uri(part_uri: Column, folder: Location) -> Column:
    """Map a file or part file URI to the URI of its order file directly under ``folder``."""
    return substring_index(part_uri, "/", folder.uri.rstrip("/").count("/") + 2)


def file_listing(spark: SparkSession, files: Sequence[OrderFile]) -> DataFrame:
    """Return the ``file_id``, ``uri`` and ``header`` of each file, including empty files."""
    records = (
        {"file_id": file.file_id, "uri": file.uri, "header": file.header}
        for file in files
    )
    return create_local_df(spark, records, _LISTING_SCHEMA)


def read_orders(spark: SparkSession, files: Sequence[OrderFile]) -> DataFrame:
    """Read each record as ``file_id``, the ten order columns as strings, and ``malformed``.

    Each column maps to the first matching header name, and is null if that field is empty or
    missing. ``malformed`` flags lines with more or fewer fields than their header.
    """
    indices = [
        f"int(array_position(header, '{name}')) - 1 AS {name}" for name in ORDER_COLUMNS
    ]
    return _read(spark, files, indices).selectExpr(
        "file_id",
        *(f"nullif(get(fields, {name}), '') AS {name}" for name in ORDER_COLUMNS),
        "size(fields) <> width AS malformed",
    )


def read_fields(spark: SparkSession, files: Sequence[OrderFile]) -> DataFrame:
    """Read each record as ``file_id`` and a ``fields`` array in header order."""
    return _read(spark, files).selectExpr(
        "file_id",
        "transform(slice(fields, 1, width), field -> nullif(field, '')) AS fields",
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, handling quoted commas and quotes escaped by doubling."""

    def unquote(field: Column) -> Column:
        quoted, suffix = (
            regexp_extract(field, f"(?s){_QUOTED_FIELD_PATTERN}(.*)", group)
            for group in (1, 2)
        )
        text = concat(replace(quoted, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), text).otherwise(field)

    fields = regexp_extract_all(
        concat(lit(","), line), lit(f",((?:{_QUOTED_FIELD_PATTERN})?[^,]*)")
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def _read(
    spark: SparkSession, files: Sequence[OrderFile], indices: Sequence[str] = ()
) -> DataFrame:
    """Read each line's ``fields`` with its ``file_id``, header ``width`` and column ``indices``."""
    files_by_header = defaultdict(list)
    for file in files:
        if file.header_line:
            files_by_header[file.header_line].append(file)
    lines = create_empty_df(spark, _LINE_SCHEMA)
    for header_line, file_group in files_by_header.items():
        lines = lines.unionByName(_scan_lines(spark, header_line, file_group))

    listing = file_listing(spark, files).withColumn("width", size("header"))
    listing = listing.selectExpr("uri", "file_id", "width", *indices)
    if len(files) <= _MAX_BROADCAST_FILES:
        listing = broadcast(listing)
    file_id = expr(
        "coalesce(file_id, raise_error('read from an unlisted file: ' || uri))"
    )
    # explode blocks predicate pushdown, so each line is split once rather than once per filter.
    fields = explode(array(split_fields(col("line")))).alias("fields")
    return (
        lines.select("uri", fields)
        .join(listing, "uri", "left")
        .withColumn("file_id", file_id)
    )


def _scan_lines(
    spark: SparkSession, header_line: str, files: Sequence[OrderFile]
) -> DataFrame:
    """Read each ``line`` and its file ``uri`` from files that share a folder and a header."""
    # Use the header line as the column name so Spark validates the header of every part file.
    schema = StructType(
        optional(**dict.fromkeys([header_line, _SEPARATED_LINE], StringType()))
    )
    return (
        spark.read.schema(schema)
        .options(enforceSchema=not header_line.isprintable(), **_WHOLE_LINE_OPTIONS)
        .csv([file.location.pattern for file in files])
        .select("*", "_metadata.file_path")
        .toDF("line", "separated_line", "part")
        .select(
            coalesce("separated_line", "line").alias("line"),
            order_file_uri(col("part"), files[0].location.parent).alias("uri"),
        )
    )
