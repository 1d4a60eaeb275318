"""Load order files without the quality gate, allowing duplicates and out-of-range values."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.claims import (
    build_file_claims,
    resolve_claims,
    find_rejected_file_ids,
)
from tillbook.operators.enrich import enrich_raw_orders
from tillbook.plans.summaries import update_summaries
from tillbook.schemas import FILE_FACT_SCHEMA
from tillbook.skew import shuffle_join
from tillbook.sources.order_files import OrderFile, list_order_files, read_orders
from tillbook.sources.scratch import materialize, staged
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UngatedLoadResult:
    """The appended rows with their ``file_id``, the rejected files and each table's row count."""

    appended: DataFrame
    refused: list[OrderFile]
    row_counts: dict[str, int]


def load_without_gate(
    spark: SparkSession, source: str, target: str
) -> UngatedLoadResult:
    """Append rows in file order, skipping order ids already stored or loaded by an earlier file.

    Duplicates within a file and out-of-range values are loaded. A file is rejected only if one of
    its new rows has a null in a required column. The fact table must already exist.
    """
    warehouse = Warehouse(spark, target)
    existing = warehouse.facts.read_checked()
    files = list_order_files(spark, source)
    enriched = enrich_raw_orders(read_orders(spark, files)).select(
        *FILE_FACT_SCHEMA.names
    )

    with staged(enriched) as orders, staged(
        build_file_claims(orders, existing)
    ) as claims:
        rejected_ids = find_rejected_file_ids(claims)
        resolved_claims = resolve_claims(claims, rejected_ids).select(
            "order_id", "file_id"
        )
        new_orders = shuffle_join(
            orders, resolved_claims, resolved_claims.columns, "left_semi"
        )
        appended = materialize(new_orders.select(*orders.columns))

    rejected_files = [file for file in files if file.file_id in rejected_ids]
    for file in rejected_files:
        log.warning("%s was refused: a new order lacks a required value", file.name)
    previous_version = warehouse.facts.version()
    if not appended.isEmpty():
        warehouse.facts.append(appended)
    update_summaries(warehouse, appended, previous_version)
    row_counts = warehouse.row_counts()
    log.info("rows after the load: %s", row_counts)
    return UngatedLoadResult(appended, rejected_files, row_counts)
