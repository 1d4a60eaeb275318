"""Write archived order files, stored as header and line tables, to a landing folder as CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    row_number,
    spark_partition_id,
    trim,
    when,
)

from tillbook.skew import lookup_join
from tillbook.sources.filesystem import Location, ManagedFolder
from tillbook.sources.order_files import stated_file_id


def land_files(files: DataFrame, lines: DataFrame, folder: str) -> None:
    """Write each file to ``folder/file_id=N`` as CSV part files that all start with its header.

    Each input split containing a file's lines produces one part, so large files are written in
    parallel. Files are published atomically and in ``file_id`` order, so the folder is safe to use
    as a streaming source. Lines with an unknown ``file_id`` are dropped.
    """
    headers = files.select("file_id", _quote_if_blank("header").alias("header"))
    is_blank = trim("line") == ""
    line = when(is_blank, col("line")).otherwise(_quote_if_blank("line"))
    rows = lines.withColumns({"line": line, "part": spark_partition_id()})
    # Add a placeholder row per file so that files without data lines are still written.
    placeholders = files.select("file_id", lit(0).alias("part"))
    is_first = (
        row_number().over(Window.partitionBy("file_id", "part").orderBy("line_id")) == 1
    )
    parts = (
        lookup_join(
            rows.unionByName(placeholders, allowMissingColumns=True),
            headers,
            ["file_id"],
        )
        .withColumn("text", concat_ws("\n", when(is_first, col("header")), "line"))
        .sortWithinPartitions("file_id", "part", "line_id")
        .select("file_id", "part", "text")
    )

    target = Location(files.sparkSession, folder)
    with ManagedFolder(target, "_incoming") as staging_folder:
        staged_files = staging_folder / "files"
        # Disable file splitting, since the extra part files would have no header.
        writer = parts.write.option("maxRecordsPerFile", 0)
        writer.partitionBy("file_id", "part").text(staged_files.path)
        for name in sorted(
            (entry.name for entry in staged_files.entries()), key=stated_file_id
        ):
            (staged_files / name).rename(target / name)


def _quote_if_blank(column: str) -> Column:
    """Quote lines of only spaces and control characters so Spark's CSV reader keeps them."""
    text = col(column)
    is_blank = (F.ascii(text) <= ord(" ")) & ~text.rlike(r"[^\x00-\x20]")
    return when(is_blank, concat(lit('"'), text, lit('"'))).otherwise(text)
