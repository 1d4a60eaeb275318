"""The warehouse folder containing the fact table and its derived tables."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillbook.schemas import SUMMARIES, Summary
from tillbook.sources.fact_table import FactTable
from tillbook.sources.filesystem import Location
from tillbook.sources.tables import SwappedTable, Table

FACT_TABLE = "order_facts"


class Warehouse:
    """Provides access to the tables under a root path or URI. Construction performs no I/O."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.facts = FactTable(spark, (self.root / FACT_TABLE).path)

    def table(self, name: str, schema: StructType) -> Table:
        return Table(self.root / name, schema)

    def summary(self, summary: Summary) -> SwappedTable:
        return SwappedTable(self.root / summary.table, summary.schema)

    def row_counts(self) -> dict[str, int]:
        """Return the row counts of the fact table and each of the four summary tables."""
        tables = {FACT_TABLE: self.facts} | {
            spec.table: self.summary(spec) for spec in SUMMARIES
        }
        return {name: table.read().count() for name, table in tables.items()}
