"""Streaming jobs that ingest and aggregate the row feed.

An order may be resent months later, so deduplication state is persisted in tables rather than in
watermarked state, which would expire. Each micro-batch pushes its id ranges down into the scans
of those tables to skip unrelated history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when, zeroifnull
from pyspark.sql.types import DecimalType, LongType, StructType

from tillbook.operators.enrich import enrich_for_aggregation, enrich_staged_orders
from tillbook.operators.incremental import (
    build_id_range_filter,
    get_last_per_order,
    get_latest_staged_orders,
    narrowed_to,
    unseen_staged_orders,
)
from tillbook.operators.summaries import unpivot_dimensions
from tillbook.plans.feed_load import (
    OVERFLOW_SCHEMA,
    replace_orders,
    drop_overflowing_orders,
)
from tillbook.schemas import (
    DIMENSIONS,
    FEED_FACT_SCHEMA,
    MONEY_TOTAL,
    TOTALS_SCHEMA,
    WIDE_QUANTITY,
    optional,
    required,
)
from tillbook.skew import lookup_join
from tillbook.sources.fact_table import FactTable
from tillbook.sources.scratch import staged
from tillbook.sources.tables import BatchLog, Table, VersionedTable
from tillbook.streaming.job import StreamJob


class NewOrders(StreamJob):
    """Load the first valid row of each order not in the fact table into a day-partitioned table.

    The first row is the one with the lowest ``row_id``, regardless of arrival order. ``read_facts``
    is called for every micro-batch, so that a running stream sees orders added by other loads.
    If the first row overflows the schema, it is reported and no later row takes its place.
    """

    def __init__(
        self, spark: SparkSession, folder: str, read_facts: Callable[[], DataFrame]
    ):
        super().__init__(spark, folder)
        self.read_facts = read_facts
        self.accepted = FactTable(
            spark, (self.folder / "accepted").path, FEED_FACT_SCHEMA
        )
        self.accepted.create_if_absent()
        self._too_large = Table(self.folder / "too_large_orders", OVERFLOW_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        id_filter = build_id_range_filter(batch_df)
        new_orders = enrich_staged_orders(
            unseen_staged_orders(batch_df, self.read_facts().filter(id_filter))
        )
        existing = narrowed_to(self._first_rows().filter(id_filter), batch_df)
        existing = existing.groupBy("order_id").agg(
            F.min("row_id").alias("held_row_id")
        )
        joined = new_orders.join(existing.hint("merge"), "order_id", "left")
        is_new = col("held_row_id").isNull()
        # Rewrite rows with an equal row_id too: the previous attempt may have been a partial write.
        is_replacement = col("row_id") <= col("held_row_id")
        with staged(joined.filter(is_new | is_replacement)) as upserts:
            valid_orders = drop_overflowing_orders(upserts, self._too_large)
            if upserts.filter(is_replacement).isEmpty():
                self.accepted.append(valid_orders)
            else:
                replace_orders(
                    self.accepted,
                    upserts.filter(is_replacement),
                    valid_orders,
                    id_filter,
                )

    def read(self) -> DataFrame:
        return self.accepted.read()

    def too_large(self) -> DataFrame:
        """Return the ``row_id`` and ``order_id`` of first rows rejected due to overflow."""
        first_rows = (
            self._first_rows().groupBy("order_id").agg(F.min("row_id").alias("row_id"))
        )
        return self._too_large.read().join(
            first_rows, OVERFLOW_SCHEMA.names, "left_semi"
        )

    def _first_rows(self) -> DataFrame:
        return self._too_large.read().union(
            self.accepted.read().select(*OVERFLOW_SCHEMA.names)
        )


class LiveSummaries(StreamJob):
    """Aggregate each order's latest valid row by day, category, store and payment method.

    Totals are updated incrementally: each micro-batch adds its new or corrected orders and
    subtracts their previous versions, without reaggregating other orders. Every valid order is
    included, regardless of size. A sum is returned as null while it overflows its output type.
    """

    VERSION_SCHEMA = StructType(
        [
            FEED_FACT_SCHEMA[name]
            for name in ("order_id", "row_id", *DIMENSIONS, "quantity")
        ]
        + optional(net_sales=MONEY_TOTAL)
    )
    # Wider than the output types, so that totals recover once an overflowing order is corrected.
    _SUMS = StructType(
        required(
            order_count=LongType(),
            total_quantity=DecimalType(38, 0),
            net_sales=DecimalType(38, 2),
            unpriced_orders=LongType(),
        )
    )
    _STATE_SCHEMA = StructType(
        [TOTALS_SCHEMA["dimension"], TOTALS_SCHEMA["member"], *_SUMS]
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = BatchLog(
            self.folder / "order_versions", self.VERSION_SCHEMA, "order_id"
        )
        self.totals = VersionedTable(self.folder / "totals", self._STATE_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = self.versions.write(
            batch_id, enrich_for_aggregation(get_latest_staged_orders(batch_df))
        )
        sum_exprs = [F.sum(name).alias(name) for name in self._SUMS.names]
        deltas = _signed_changes(incoming, self.counted_versions(incoming, batch_id))
        totals = (
            unpivot_dimensions(
                deltas.groupBy(*DIMENSIONS).agg(*sum_exprs),
                DIMENSIONS,
                self._SUMS.names,
            )
            .unionByName(self.totals.read(before=batch_id))
            .groupBy("dimension", "member")
            .agg(*sum_exprs)
        )
        self.totals.write(batch_id, totals.filter(col("order_count") > 0))

    def counted_versions(self, orders: DataFrame, before: int) -> DataFrame:
        """Return the latest version of each of the ``orders`` from batch ids below ``before``."""
        history = self.versions.read(before).filter(build_id_range_filter(orders))
        matched_versions = lookup_join(
            history, orders.select("order_id"), ["order_id"], "left_semi"
        )
        return get_last_per_order(matched_versions, "row_id")

    def read(self) -> DataFrame:
        net_sales = when(
            col("unpriced_orders") == 0, col("net_sales").try_cast(MONEY_TOTAL)
        )
        return self.totals.read().select(
            "dimension",
            "member",
            "order_count",
            col("total_quantity").try_cast("long").alias("total_quantity"),
            net_sales.alias("net_sales"),
        )


def _signed_changes(incoming: DataFrame, counted: DataFrame) -> DataFrame:
    """Return deltas that add each new or newer order version and retract the one it replaces."""
    new = incoming.select("order_id", struct(lit(1).alias("sign"), "*").alias("new"))
    old = counted.select("order_id", struct(lit(-1).alias("sign"), "*").alias("old"))
    sign = col("sign")
    return (
        new.join(old.hint("merge"), "order_id", "left")
        .filter(col("old").isNull() | (col("old.row_id") < col("new.row_id")))
        .select(inline(array("new", "old")))
        .filter(sign.isNotNull())
        .select(
            *DIMENSIONS,
            sign.alias("order_count"),
            (sign * col("quantity").cast(WIDE_QUANTITY)).alias("total_quantity"),
            (sign * zeroifnull("net_sales")).alias("net_sales"),
            when(col("net_sales").isNull(), sign).otherwise(0).alias("unpriced_orders"),
        )
    )
