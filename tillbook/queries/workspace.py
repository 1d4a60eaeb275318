"""Scratch copies of the input tables, for queries that read files or modify tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import run_concurrently
from tillbook.sources import datasets
from tillbook.sources.landing import land_files
from tillbook.sources.order_files import OrderFile, list_order_files, read_orders
from tillbook.sources.scratch import create_scratch_folder
from tillbook.sources.warehouse import Warehouse


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a scratch warehouse with no tables."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse whose fact table is a partitioned, clustered copy of ``order_facts``."""
    warehouse = create_empty_warehouse(spark)
    warehouse.facts.create(datasets.order_facts(spark, data_dir))
    return warehouse


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the archived order files as CSV to a new landing folder and return its path."""
    landing_dir = create_scratch_folder(spark, "landing")
    files = datasets.landing_files(spark, data_dir)
    lines = datasets.landing_lines(spark, data_dir)
    land_files(files, lines, landing_dir)
    return landing_dir


def prepare_load_workspace(spark: SparkSession, data_dir: str) -> tuple[str, Warehouse]:
    """Create a landing folder and a seeded warehouse to load it into."""
    landing_dir, warehouse = run_concurrently(
        spark,
        lambda: create_landing_folder(spark, data_dir),
        lambda: create_seeded_warehouse(spark, data_dir),
    )
    return landing_dir, warehouse


def land_and_list_files(spark: SparkSession, data_dir: str) -> list[OrderFile]:
    """Create a landing folder and list its order files."""
    return list_order_files(spark, create_landing_folder(spark, data_dir))


def land_and_read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a landing folder and read its records as raw strings."""
    return read_orders(spark, land_and_list_files(spark, data_dir))
