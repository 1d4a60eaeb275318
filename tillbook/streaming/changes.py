"""Results stored as a changelog of insertions (``sign`` +1) and retractions (-1)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import IntegerType, StructType

from tillbook.schemas import required


def change_schema(schema: StructType) -> StructType:
    return StructType(schema.fields + required(sign=IntegerType()))


def compute_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the changelog from ``old_df`` to ``new_df``, omitting unchanged rows."""
    signed = old_df.withColumn("sign", lit(-1)).unionByName(
        new_df.withColumn("sign", lit(1))
    )
    return _net_changes(signed).filter(col("sign") != 0)


def get_active_rows(changes: DataFrame) -> DataFrame:
    """Return the rows that were inserted and have not been retracted."""
    return _net_changes(changes).filter(col("sign") > 0).drop("sign")


def min_time_literal(df: DataFrame, time_column: str) -> Column:
    """Return the minimum of ``time_column`` as a literal, so Parquet scans can skip old batches."""
    micros = df.agg(unix_micros(F.min(time_column))).first()[0]
    return timestamp_micros(lit(micros).cast("bigint"))


def _net_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*changes.drop("sign").columns).agg(
        F.sum("sign").alias("sign")
    )
