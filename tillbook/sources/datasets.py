"""Readers for the five input tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import (
    FACT_SCHEMA,
    FEED_SCHEMA,
    LANDING_FILES_SCHEMA,
    LANDING_LINES_SCHEMA,
)


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order fact table, including its derived amounts."""
    return spark.read.schema(FACT_SCHEMA).parquet(f"{data_dir}/order_facts.parquet")


def flat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy unpartitioned fact table, in which any column may be null."""
    return spark.read.schema(FACT_SCHEMA).parquet(f"{data_dir}/flat_orders.parquet")


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged, unvalidated orders."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/order_feed.parquet")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived order file metadata: one row per file, with its header line."""
    return spark.read.schema(LANDING_FILES_SCHEMA).parquet(
        f"{data_dir}/landing_files.parquet"
    )


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the archived order files."""
    return spark.read.schema(LANDING_LINES_SCHEMA).parquet(
        f"{data_dir}/landing_lines.parquet"
    )
