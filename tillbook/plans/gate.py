"""Quality gate that rejects an entire file or staged batch if it has any validation error."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillbook.operators.enrich import enrich_raw_orders
from tillbook.operators.quality import (
    FAIL,
    PASS,
    nullify_unparseable_values,
    get_error_counts,
    build_quality_report,
)
from tillbook.plans.retries import NOT_RUN, RetryPolicy, StepLog
from tillbook.schemas import FILE_FACT_SCHEMA
from tillbook.skew import lookup_join
from tillbook.sources.order_files import OrderFile, read_orders
from tillbook.sources.scratch import materialize, staged
from tillbook.sources.tables import Table

log = logging.getLogger(__name__)


class QualityError(ValueError):
    """Raised when a file or staged ``batch`` fails validation. ``errors`` holds error counts."""

    def __init__(self, batch: str, errors: Mapping[str, int]):
        counts = ", ".join(f"{name}={count}" for name, count in errors.items())
        super().__init__(f"{batch} failed validation: {counts}")
        self.batch = batch
        self.errors = dict(errors)


@dataclass(frozen=True)
class FileValidationResult:
    """Result of reading and validating one order file, including the number of ``retries``."""

    file: OrderFile
    records: int = 0
    errors: Mapping[str, int] = field(default_factory=dict)
    unpriced_records: int = 0
    read_error: str | None = None
    retries: int = 0

    @property
    def status(self) -> str:
        if self.read_error:
            return NOT_RUN
        return FAIL if self.errors else PASS

    @property
    def refusal(self) -> str | None:
        """The rejection reason, or ``None`` if the file passed."""
        if self.read_error:
            return f"{self.file.name} could not be read: {self.read_error}"
        return str(QualityError(self.file.name, self.errors)) if self.errors else None


def validate_files(
    spark: SparkSession,
    files: Sequence[OrderFile],
    policy: RetryPolicy,
    exit_stack: ExitStack,
) -> tuple[DataFrame, list[FileValidationResult]]:
    """Parse all files in one scan, validate each separately, and log any rejections.

    Returns the enriched records, available until ``exit_stack`` closes, and the validation results.
    If the scan fails, unreadable files are isolated and retried individually without blocking the
    other files.
    """
    results = {file.file_id: FileValidationResult(file) for file in files}

    def stage_readable_files() -> DataFrame:
        readable_files = [
            result.file for result in results.values() if not result.read_error
        ]
        enriched = enrich_raw_orders(read_orders(spark, readable_files))
        return exit_stack.enter_context(
            staged(enriched.select(*FILE_FACT_SCHEMA.names))
        )

    try:
        orders = stage_readable_files()
    except Exception:
        log.warning("reading the order files failed; looking for the files at fault")
        results |= {
            file.file_id: _retry(file, policy)
            for file in _bisect_unreadable_files(files)
        }
        orders = stage_readable_files()

    report = build_quality_report(
        orders, ["file_id"], {"unpriced": col("gross_sales").isNull()}
    )
    for row in report.collect():
        results[row.file_id] = replace(
            results[row.file_id],
            records=row.row_count,
            errors=get_error_counts(row),
            unpriced_records=row.unpriced,
        )
    for rejection_reason in filter(
        None, (result.refusal for result in results.values())
    ):
        log.warning(rejection_reason)
    return orders, list(results.values())


def _check_readable(files: Sequence[OrderFile]) -> None:
    read_orders(files[0].location.spark, files).write.format("noop").mode(
        "append"
    ).save()


def _bisect_unreadable_files(files: Sequence[OrderFile]) -> list[OrderFile]:
    """Bisect the files of a failed scan and return those that may be unreadable."""
    if len(files) <= 1:
        return list(files)
    candidates = []
    for half in (files[: len(files) // 2], files[len(files) // 2 :]):
        try:
            _check_readable(half)
        except Exception:
            candidates += _bisect_unreadable_files(half)
    return candidates


def _retry(file: OrderFile, policy: RetryPolicy) -> FileValidationResult:
    """Retry reading a file, counting the initial failure as the first attempt."""
    steps = StepLog(replace(policy, attempts=policy.attempts - 1))
    try:
        steps.run(f"read {file.name}", lambda: _check_readable([file]))
    except Exception as error:
        reason = str(error).partition("\n\tat ")[0] or type(error).__name__
        return FileValidationResult(file, read_error=reason, retries=steps.retries + 1)
    return FileValidationResult(file, retries=steps.retries + 1)


def admit_batches(
    feed: DataFrame,
    target_table: Table,
    on_rejection: Callable[[QualityError], None] = log.warning,
) -> DataFrame:
    """Overwrite ``target_table`` with the valid staged batches and return a report on all batches.

    ``on_rejection`` is called with each failing batch's error before anything is written, so
    raising from the callback aborts the whole load.
    """
    report = materialize(
        build_quality_report(nullify_unparseable_values(feed), ["batch_id"])
    )
    is_valid = col("status") == PASS
    for row in report.filter(~is_valid).orderBy("batch_id").toLocalIterator():
        on_rejection(QualityError(f"batch_id={row.batch_id}", get_error_counts(row)))
    valid_batch_ids = report.filter(is_valid).select("batch_id")
    target_table.replace(lookup_join(feed, valid_batch_ids, ["batch_id"], "left_semi"))
    return report.select(
        "batch_id",
        col("row_count").alias("source_rows"),
        "total_errors",
        "status",
        when(is_valid, col("row_count")).otherwise(0).alias("admitted_rows"),
    )
