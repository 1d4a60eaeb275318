"""Keep the summary tables in sync with the orders through full or incremental refreshes."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructType

from tillbook.operators.enrich import enrich_for_aggregation
from tillbook.operators.incremental import unseen_staged_orders
from tillbook.operators.summaries import (
    aggregate_by_dimension,
    order_measures,
    stack_summaries,
    summarize,
    extract_summary,
    null_propagating_sums,
)
from tillbook.schemas import (
    DAILY_SALES,
    FACT_SCHEMA,
    SUMMARIES,
    TOTALS_SCHEMA,
    required,
)
from tillbook.session import run_concurrently
from tillbook.sources.scratch import staged
from tillbook.sources.tables import BatchLog, VersionedTable, enforce_schema
from tillbook.sources.warehouse import Warehouse


def refresh_summaries(
    facts: DataFrame, warehouse: Warehouse, version: str | None = None
) -> None:
    """Rebuild the four summary tables from one scan of ``facts``, creating any that are missing.

    If ``facts`` is empty, existing tables are unchanged. Migrated rows may contain nulls: a null
    label or date forms its own group, and a null id is not counted as an order. Passing the fact
    table ``version`` of ``facts`` lets ``update_summaries`` update the result incrementally.
    """
    with staged(
        enforce_schema(aggregate_by_dimension(facts, counted="order_id"), TOTALS_SCHEMA)
    ) as totals:
        if totals.isEmpty():
            for summary in SUMMARIES:
                warehouse.summary(summary).create_if_absent()
        else:
            _replace_summaries(totals, warehouse, version)


def update_summaries(
    warehouse: Warehouse, appended: DataFrame, previous_version: str
) -> None:
    """Update the summaries after rows were ``appended`` to the fact table at ``previous_version``.

    If all four were built from that version, only the appended rows are aggregated. Falls back to a
    full refresh if they were not (e.g. after an interrupted load or a rewrite), or if a sum is null
    and cannot be incremented.
    """
    version = warehouse.facts.version()
    source_versions = {
        warehouse.summary(summary).source_version() for summary in SUMMARIES
    }
    if source_versions == {version}:
        return
    if source_versions == {previous_version}:
        partial_totals = read_stacked_summaries(warehouse).unionByName(
            aggregate_by_dimension(appended)
        )
        with staged(
            partial_totals.groupBy("dimension", "member").agg(*null_propagating_sums())
        ) as totals:
            if totals.filter(_has_null_measure()).isEmpty():
                _replace_summaries(totals, warehouse, version)
                return
    refresh_summaries(warehouse.facts.read(), warehouse, version)


def _has_null_measure() -> Column:
    """Return a predicate for stacked rows with a null in any measure of their summary table."""
    conditions = (
        (col("dimension") == summary.dimension) & col(measure).isNull()
        for summary in SUMMARIES
        for measure in summary.measures
    )
    return reduce(or_, conditions)


def _replace_summaries(
    totals: DataFrame, warehouse: Warehouse, version: str | None
) -> None:
    writes = (
        partial(warehouse.summary(s).replace, extract_summary(totals, s), version)
        for s in SUMMARIES
    )
    run_concurrently(warehouse.spark, *writes)


def read_stacked_summaries(warehouse: Warehouse) -> DataFrame:
    """Return the union of the four summary tables, keyed by ``dimension`` and ``member``."""
    return stack_summaries(
        {summary: warehouse.summary(summary).read() for summary in SUMMARIES}
    )


class IncrementalDailySummary:
    """A daily summary updated incrementally from staged orders, without reaggregating history.

    Each update writes its new orders and then a new summary version. Orders count as added only
    once their version is committed, so an update is safe to interrupt or rerun.
    Every valid order is included regardless of amount; a sum that overflows its column is null.
    """

    SCHEMA = StructType(DAILY_SALES.schema.fields + required(added_orders=LongType()))
    _NEEDED = ("order_id", "order_date", "quantity", "unit_price", "discount")
    _ADDED_SCHEMA = StructType([FACT_SCHEMA["order_id"], *DAILY_SALES.schema])

    def __init__(self, warehouse: Warehouse):
        base_dir = warehouse.root / "running_daily_sales"
        self.versions = VersionedTable(base_dir / "versions", self.SCHEMA)
        self.added = BatchLog(base_dir / "added_orders", self._ADDED_SCHEMA)

    def read(self) -> DataFrame:
        """Return the current summary; ``added_orders`` counts orders added by updates per day."""
        return self.versions.read()

    def start(self, facts: DataFrame) -> None:
        """Write the summary of ``facts`` as the initial version if no version exists."""
        if not self.versions.numbers():
            daily_summary = summarize(facts, DAILY_SALES)
            self.versions.write(0, daily_summary.withColumn("added_orders", lit(0)))

    def update(self, feed: DataFrame, facts: DataFrame) -> None:
        """Merge valid orders from ``feed`` that are not in ``facts`` or an earlier update.

        ``facts`` is the table used to initialize the summary; only its ids are read.
        """
        self.start(facts)
        version = self.versions.numbers()[-1] + 1
        existing_ids = facts.select("order_id").union(
            self.added.read(before=version).select("order_id")
        )
        new_orders = enrich_for_aggregation(
            unseen_staged_orders(feed, existing_ids, self._NEEDED)
        )
        added_orders = self.added.write(
            version, new_orders.select("order_id", "order_date", *order_measures())
        )
        increments = added_orders.drop("order_id").withColumn(
            "added_orders", col("order_count")
        )
        grouped_by_date = self.read().unionByName(increments).groupBy("order_date")
        self.versions.write(
            version,
            grouped_by_date.agg(
                *null_propagating_sums(), F.sum("added_orders").alias("added_orders")
            ),
        )
