"""Queries that run a streaming job over all available input and return its output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries import shared_sql as sql
from tillbook.queries.workspace import prepare_load_workspace
from tillbook.sources.datasets import order_facts
from tillbook.sources.scratch import create_scratch_folder
from tillbook.streaming.file_load import FileLoad, read_file_arrival_stream
from tillbook.streaming.job import read_feed_stream
from tillbook.streaming.monitors import QualityWindows, StoreSilence
from tillbook.streaming.orders import LiveSummaries, NewOrders
from tillbook.streaming.visits import CustomerVisits


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_stream(spark, f"{data_dir}/order_feed.parquet")


def stream_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality-gated load on a watched folder and return the appended rows."""
    landing_dir, warehouse = prepare_load_workspace(spark, data_dir)
    job = FileLoad(create_scratch_folder(spark, "stream"), landing_dir, warehouse)
    return job.catch_up(read_file_arrival_stream(spark, landing_dir))


STREAM_FILE_LOAD_SQL = f"WITH {sql.GATED_LOAD} SELECT * FROM appended"


def stream_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated feed orders that are not already in the fact table."""
    job = NewOrders(
        spark,
        create_scratch_folder(spark, "stream"),
        lambda: order_facts(spark, data_dir),
    )
    return job.catch_up(_feed(spark, data_dir))


STREAM_NEW_ORDERS_SQL = f"""
WITH {sql.VALID_FEED} SELECT row_id, {sql.FACT_COLUMNS_SQL} FROM {sql.drop_overflowing_rows("unseen")}"""


def stream_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals for the order feed, using the latest valid version of each order."""
    return LiveSummaries(spark, create_scratch_folder(spark, "stream")).catch_up(
        _feed(spark, data_dir)
    )


STREAM_SUMMARIES_SQL = f"""
WITH {sql.VALID_FEED}, counted AS ({sql.enrich_for_aggregation("latest")})
SELECT dimension, member, count(*) AS order_count,
    {sql.null_propagating_sum("quantity", "BIGINT")} AS total_quantity,
    {sql.null_propagating_sum("net_sales")} AS net_sales
FROM {sql.unpivot_dimensions("counted")}
GROUP BY dimension, member"""


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly data quality metrics for the order feed."""
    return QualityWindows(spark, create_scratch_folder(spark, "stream")).catch_up(
        _feed(spark, data_dir)
    )


STREAM_QUALITY_WINDOWS_SQL = f"""
WITH {sql.PARSED_FEED}
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
    count(*) AS row_count,
    {sql.format_each("count(*) - count({0})", separator=" + ")} AS missing_values,
    {sql.RANGE_COUNTS},
    missing_values + invalid_quantity + invalid_price + invalid_discount > 0 AS alert
FROM readable GROUP BY hour_start"""


def stream_store_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than 12 hours in which a store sent no records."""
    return StoreSilence(spark, create_scratch_folder(spark, "stream")).catch_up(
        _feed(spark, data_dir)
    )


STREAM_STORE_SILENCE_SQL = """
WITH signs AS (
    SELECT DISTINCT store_id, make_timestamp(epoch_us(received_at)) AS seen FROM order_feed)
SELECT store_id, seen AS silent_from,
    lead(seen) OVER (PARTITION BY store_id ORDER BY seen) AS silent_until
FROM signs WHERE store_id IS NOT NULL
QUALIFY coalesce(silent_until, (SELECT max(seen) FROM signs)) > seen + INTERVAL 12 HOUR"""


def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the order feed into customer visits."""
    return CustomerVisits(spark, create_scratch_folder(spark, "stream")).catch_up(
        _feed(spark, data_dir)
    )


STREAM_CUSTOMER_VISITS_SQL = """
WITH marked AS (
    SELECT customer_id, store_id, order_id, make_timestamp(epoch_us(received_at)) AS seen,
        seen > lag(seen) OVER (PARTITION BY customer_id, store_id ORDER BY seen)
            + INTERVAL 30 MINUTE AS after_pause
    FROM order_feed WHERE customer_id IS NOT NULL AND store_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_pause)
        OVER (PARTITION BY customer_id, store_id ORDER BY seen) AS visit
    FROM marked)
SELECT customer_id, store_id, min(seen) AS visit_start, max(seen) AS visit_end,
    count(*) AS row_count, count(DISTINCT order_id) AS order_count
FROM numbered GROUP BY customer_id, store_id, visit"""
