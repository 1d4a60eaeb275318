"""Detect schema drift in order files and infer their column types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    bit_or,
    col,
    count,
    explode,
    lit,
    posexplode_outer,
    trim,
    when,
)

from tillbook.functions import parsing
from tillbook.schemas import ORDER_COLUMNS

# One bit flag per type, so the types seen in a column can be combined with a bitwise OR.
_INTEGER, _DECIMAL, _DATE, _TEXT = 1, 2, 4, 8


def infer_field_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type fitting all non-null ``fields`` per ``file_id`` and ``position``."""
    value = col("value")
    numeric_flag = when(parsing.parse_integer(value).isNotNull(), _INTEGER).otherwise(
        _DECIMAL
    )
    type_flag = (
        # Fast path: the first character identifies most text without any pattern matching.
        when(F.ascii(value) > ord("9"), _TEXT)
        .when(parsing.is_plain_decimal(value), numeric_flag)
        .when(parsing.parse_date(trim(value)).isNotNull(), _DATE)
        .otherwise(_TEXT)
    )
    type_mask = bit_or(type_flag)
    inferred_type = (
        when(type_mask == _INTEGER, "integer")
        .when(type_mask.isin(_DECIMAL, _INTEGER | _DECIMAL), "decimal")
        .when(type_mask == _DATE, "date")
        .otherwise("string")
    )
    return (
        records.select("file_id", posexplode_outer("fields").alias("index", "value"))
        .filter(value.isNotNull())
        .groupBy("file_id", (col("index") + 1).alias("position"))
        .agg(count("*").alias("filled_values"), inferred_type.alias("inferred_type"))
    )


def detect_schema_drift(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Classify each file's expected and actual columns as same, moved, extra or missing."""
    expected = lit(list(ORDER_COLUMNS))
    name = col("column_name")
    actual_pos = array_position("header", name)
    expected_pos = array_position(expected, name)
    status = (
        when(actual_pos == 0, "missing")
        .when(expected_pos == 0, "extra")
        .when(actual_pos != expected_pos, "moved")
        .otherwise("same")
    )
    exploded = listing.withColumn(
        "column_name", explode(array_union("header", expected))
    )
    column_statuses = exploded.select(
        "file_id",
        name,
        when(actual_pos > 0, actual_pos).cast("int").alias("position"),
        status.alias("status"),
    )
    return (
        column_statuses.join(
            infer_field_types(records), ["file_id", "position"], "left"
        )
        .fillna({"filled_values": 0})
        .select(*column_statuses.columns, "filled_values", "inferred_type")
    )
