"""Resolve each order's source file when files load sequentially and can be rejected as a whole."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, min_by

from tillbook.functions.text import all_not_null
from tillbook.operators.incremental import get_existing_ids, exclude_order_ids
from tillbook.schemas import FACT_COLUMNS


def build_file_claims(orders: DataFrame, existing: DataFrame) -> DataFrame:
    """Return one claim per new order and source file, flagging whether any row has a null."""
    claims = (
        orders.filter(col("order_id").isNotNull())
        .groupBy("order_id", "file_id")
        .agg(bool_or(~all_not_null(FACT_COLUMNS)).alias("has_null"))
    )
    return exclude_order_ids(claims, get_existing_ids(existing, orders))


def resolve_claims(claims: DataFrame, rejected_ids: Collection[int]) -> DataFrame:
    """Return each order's claim from the earliest file that was not rejected."""
    return (
        claims.filter(~col("file_id").isin(*rejected_ids))
        .groupBy("order_id")
        .agg(
            F.min("file_id").alias("file_id"),
            min_by("has_null", "file_id").alias("has_null"),
        )
    )


def find_rejected_file_ids(claims: DataFrame) -> set[int]:
    """Return the ids of files that a sequential load would reject for a null in a new row.

    Rejecting a file reassigns its orders to later files, which can cause further rejections. This
    never reverses an earlier rejection, so each iteration can reject all invalid files at once.
    """
    rejected_ids: set[int] = set()
    while True:
        invalid_files = (
            resolve_claims(claims, rejected_ids)
            .filter("has_null")
            .select("file_id")
            .distinct()
        )
        if not (rows := invalid_files.collect()):
            return rejected_ids
        rejected_ids.update(row.file_id for row in rows)
