"""Standard warehouse reports, using summary tables where possible to avoid a fact table scan."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillbook.operators import reports
from tillbook.plans.summaries import read_stacked_summaries
from tillbook.schemas import (
    CATEGORY_SALES,
    DAILY_SALES,
    PAYMENT_SALES,
    STORE_SALES,
    Summary,
)
from tillbook.session import run_concurrently
from tillbook.sources.warehouse import Warehouse

Report = Callable[[Warehouse], DataFrame]


def _fact_report(report: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda warehouse: report(warehouse.facts.read())


def _summary_report(
    summary: Summary, report: Callable[[DataFrame], DataFrame]
) -> Report:
    return lambda warehouse: report(warehouse.summary(summary).read())


def _ranking_report(summary: Summary) -> Report:
    return _summary_report(
        summary, lambda df: reports.rank_by_net_sales(df, summary.dimension)
    )


REPORTS: dict[str, Report] = {
    "overall_summary": _fact_report(reports.overall_summary),
    "daily_performance": _summary_report(DAILY_SALES, reports.daily_performance),
    "category_performance": _ranking_report(CATEGORY_SALES),
    "store_performance": _ranking_report(STORE_SALES),
    "payment_performance": _ranking_report(PAYMENT_SALES),
    "top_orders": _fact_report(reports.top_orders),
    "category_share": _summary_report(CATEGORY_SALES, reports.category_share),
    "discount_analysis": _fact_report(reports.discount_analysis),
    "net_sales_by_dimension": lambda warehouse: reports.net_sales_by_dimension(
        read_stacked_summaries(warehouse)
    ),
    "table_profile": _fact_report(reports.table_profile),
}


def publish_reports(warehouse: Warehouse, output_dir: str) -> None:
    """Write each report to a new Parquet table of the same name in ``output_dir``."""
    results = {name: report(warehouse) for name, report in REPORTS.items()}
    writes = (
        partial(df.write.parquet, f"{output_dir}/{name}")
        for name, df in results.items()
    )
    run_concurrently(warehouse.spark, *writes)
