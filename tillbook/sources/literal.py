"""Small DataFrames built from Python values, such as file listings and audit rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).limit(0).selectExpr(*nulls)


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Convert records to a local relation, which has a known size and needs no Python worker."""
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return (
        spark.createDataFrame(table, schema)
        if table.num_rows
        else create_empty_df(spark, schema)
    )
