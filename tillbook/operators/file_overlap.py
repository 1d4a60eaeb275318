"""Detect order files that duplicate or correct earlier files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    lag,
    struct,
    to_json,
    xxhash64,
)

from tillbook.schemas import ORDER_DETAILS


def compute_file_overlap(orders: DataFrame) -> DataFrame:
    """Count each file's typed orders by the earlier file in which they last appeared.

    A ``share_of_file`` near 1 indicates a re-upload: a duplicate if the file has no
    ``changed_orders``, and a correction otherwise. An order counts as changed if its set of
    distinct records differs between the two files, which is detected by comparing hashes.
    """
    # JSON includes field names, so a value shifted into an adjacent null column hashes differently.
    record_hash = xxhash64(to_json(struct(*ORDER_DETAILS)))
    order_hashes = (
        orders.filter(col("order_id").isNotNull())
        .select("file_id", "order_id", record_hash.alias("record"))
        .distinct()
        .groupBy("file_id", "order_id")
        .agg(bit_xor("record").alias("content"))
    )
    order_window = Window.partitionBy("order_id").orderBy("file_id")
    file_order_count = F.sum("shared_orders").over(Window.partitionBy("file_id"))
    return (
        order_hashes.select(
            "file_id",
            lag("file_id").over(order_window).alias("earlier_file_id"),
            (col("content") != lag("content").over(order_window)).alias("changed"),
        )
        .groupBy("file_id", "earlier_file_id")
        .agg(
            count("*").alias("shared_orders"),
            count_if("changed").alias("changed_orders"),
        )
        .withColumn("share_of_file", col("shared_orders") / file_order_count)
        .filter(col("earlier_file_id").isNotNull())
    )
