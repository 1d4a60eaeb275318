"""Quality-gated load: validate order files, append new orders and refresh the summaries.

The result is equivalent to loading the files sequentially, but they are processed together so the
fact table is scanned once instead of once per file. A file with a read, validation or overflow
error is excluded at the failing step and gets its own status, retry count and end time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import (
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from tillbook.operators.claims import build_file_claims, find_rejected_file_ids
from tillbook.operators.incremental import (
    get_first_per_order,
    get_existing_ids,
    exclude_order_ids,
)
from tillbook.plans.gate import FileValidationResult, validate_files
from tillbook.plans.retries import FAILED, NOT_RUN, SUCCESS, RetryPolicy, StepLog
from tillbook.plans.summaries import update_summaries
from tillbook.schemas import optional
from tillbook.sources.fact_table import FactTable
from tillbook.sources.literal import create_local_df, create_empty_df
from tillbook.sources.order_files import OrderFile, list_order_files
from tillbook.sources.scratch import staged
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse

AUDIT_SCHEMA = StructType(
    optional(
        file_id=LongType(),
        source_records=LongType(),
        transformed_records=LongType(),
        new_records=LongType(),
        data_quality_status=StringType(),
        load_status=StringType(),
        status=StringType(),
        failed_tasks=IntegerType(),
        error_message=StringType(),
        load_id=StringType(),
        source=StringType(),
        target_table=StringType(),
        started_at=TimestampType(),
        ended_at=TimestampType(),
        retries=IntegerType(),
        step_statuses=MapType(StringType(), StringType()),
        error_counts=MapType(StringType(), LongType()),
    )
)

_CHECKING_STEPS = ("list_source", "check_target", "validate")
_WRITING_STEPS = ("select_new", "append", "refresh_summaries")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileRun:
    """The audit record of one file in one load. ``file_id`` is null if no file was found."""

    load_id: str
    source: str
    target_table: str
    started_at: datetime
    ended_at: datetime | None = None
    retries: int = 0
    step_statuses: dict[str, str] = field(default_factory=dict)
    error_message: str | None = None
    file_id: int | None = None
    source_records: int = 0
    new_records: int = 0
    data_quality_status: str = NOT_RUN
    error_counts: dict[str, int] = field(default_factory=dict)

    @property
    def transformed_records(self) -> int:
        """Same as ``source_records``, since casting and enrichment never drop rows."""
        return self.source_records

    @property
    def failed_tasks(self) -> int:
        return sum(status == FAILED for status in self.step_statuses.values())

    @property
    def status(self) -> str:
        return SUCCESS if self.error_message is None else FAILED

    @property
    def load_status(self) -> str:
        statuses = {self.step_statuses[step] for step in _WRITING_STEPS}
        return statuses.pop() if len(statuses) == 1 else FAILED


def audit_table(warehouse: Warehouse) -> Table:
    """Return the audit table, which has one ``FileRun`` row per file per load."""
    return warehouse.table("load_audit", AUDIT_SCHEMA)


def last_file_id(warehouse: Warehouse) -> int:
    """Return the highest ``file_id`` in the audit table, or 0 if there is none."""
    audit = audit_table(warehouse)
    return (audit.read().agg(F.max("file_id")).first()[0] or 0) if audit.exists() else 0


def load_orders(
    spark: SparkSession,
    source: str,
    target: str,
    policy: RetryPolicy | None = None,
    on_step: Callable[[str], None] | None = None,
) -> list[FileRun]:
    """Load the order file or directory ``source`` into the warehouse at ``target``.

    A file that is unreadable, fails validation or has a new order whose amounts overflow is skipped
    without blocking the others; its run is returned as FAILED. Any other failure is raised once
    retries are exhausted. Audit rows are written in both cases. A load interrupted at any point
    can be completed by rerunning it.

    ``on_step`` is a progress callback that receives the name of each completed step.
    """
    warehouse = Warehouse(spark, target)
    runner = _LoadRunner(warehouse, source, StepLog(policy or RetryPolicy(), on_step))
    return runner.run(
        lambda: list_order_files(spark, source, last_file_id(warehouse) + 1)
    )


def load_files(
    warehouse: Warehouse,
    files: Sequence[OrderFile],
    policy: RetryPolicy | None = None,
    before_append: Callable[[DataFrame], None] | None = None,
) -> list[FileRun]:
    """Load files from one directory like ``load_orders``, passing new rows to ``before_append``."""
    steps = StepLog(policy or RetryPolicy())
    return _LoadRunner(
        warehouse, files[0].location.parent.path, steps, before_append
    ).run(lambda: files)


def append_missing_orders(table: FactTable, orders: DataFrame) -> None:
    """Resume a partial append of deduplicated ``orders``, skipping those already written."""
    with staged(
        exclude_order_ids(orders, get_existing_ids(table.read(), orders))
    ) as missing:
        table.append(missing)


class _LoadRunner:
    """Runs the steps of one load and tracks the progress of each file."""

    def __init__(
        self,
        warehouse: Warehouse,
        source: str,
        steps: StepLog,
        before_append: Callable[[DataFrame], None] | None = None,
    ):
        self.warehouse = warehouse
        self.steps = steps
        self.before_append = before_append
        self.whole = FileRun(
            uuid.uuid4().hex, source, warehouse.facts.location.path, _now()
        )
        self.open_runs: dict[int, FileRun] = {}
        self.ended_runs: list[FileRun] = []
        self.version_before: str | None = None

    def run(self, list_files: Callable[[], Sequence[OrderFile]]) -> list[FileRun]:
        """Run all steps, then write and return one audit record per file."""
        try:
            with ExitStack() as exit_stack:
                self._take_steps(list_files, exit_stack)
        except Exception as error:
            self._record(f"{type(error).__name__}: {error}")
            raise
        return self._record(None)

    def _take_steps(
        self, list_files: Callable[[], Sequence[OrderFile]], exit_stack: ExitStack
    ) -> None:
        table = self.warehouse.facts
        run_step = self.steps.run
        files = run_step("list_source", list_files)
        for file in files:
            file_fields = {"file_id": file.file_id, "source": file.location.path}
            self.open_runs[file.file_id] = replace(self.whole, **file_fields)
        existing = run_step("check_target", self._open_target)
        orders, results = run_step(
            "validate",
            lambda: validate_files(table.spark, files, self.steps.policy, exit_stack),
        )
        for result in results:
            self._take_verdict(result)
        if any(result.unpriced_records and not result.refusal for result in results):
            run_step("select_new", lambda: self._refuse_too_large(orders, existing))
        if not self.open_runs:
            return
        new_orders, counts = run_step(
            "select_new", lambda: self._select_new(orders, existing, exit_stack)
        )
        run_step("append", lambda: self._append(new_orders, sum(counts.values())))
        for file_id, count in counts.items():
            self.open_runs[file_id] = replace(
                self.open_runs[file_id], new_records=count
            )
        # Refresh even with no new rows: an earlier load may have been interrupted after its append.
        run_step(
            "refresh_summaries",
            lambda: update_summaries(self.warehouse, new_orders, self.version_before),
        )

    def _open_target(self) -> DataFrame:
        table = self.warehouse.facts
        return (
            table.read_checked()
            if table.exists()
            else create_empty_df(table.spark, table.schema)
        )

    def _take_verdict(self, result: FileValidationResult) -> None:
        run = replace(
            self.open_runs.pop(result.file.file_id),
            source_records=result.records,
            data_quality_status=result.status,
            error_counts=dict(result.errors),
            retries=result.retries,
        )
        if result.refusal:
            self._end(run, result.refusal, validate=FAILED)
        else:
            self.open_runs[run.file_id] = run

    def _admitted(self, orders: DataFrame) -> DataFrame:
        return orders.filter(
            ~col("file_id").isin([run.file_id for run in self.ended_runs])
        )

    def _refuse_too_large(self, orders: DataFrame, existing: DataFrame) -> None:
        """Reject files that would insert an order whose amounts overflowed to null."""
        with staged(build_file_claims(self._admitted(orders), existing)) as claims:
            rejected_ids = find_rejected_file_ids(claims)
        for run in map(self.open_runs.pop, rejected_ids):
            message = (
                f"{run.source.rpartition('/')[2]} has a new order too large to store"
            )
            log.warning(message)
            self._end(run, message, select_new=FAILED)

    def _select_new(
        self, orders: DataFrame, existing: DataFrame, exit_stack: ExitStack
    ) -> tuple[DataFrame, dict[int, int]]:
        """Stage each new order from the first file containing it, and count new orders per file."""
        accepted_orders = self._admitted(orders)
        record_count = sum(run.source_records for run in self.open_runs.values())
        existing_ids = get_existing_ids(existing, accepted_orders, record_count)
        new_orders = exclude_order_ids(
            get_first_per_order(accepted_orders, "file_id"), existing_ids
        )
        staged_orders = exit_stack.enter_context(staged(new_orders))
        if self.before_append:
            self.before_append(staged_orders)
        return staged_orders, dict(staged_orders.groupBy("file_id").count().collect())

    def _append(self, new_orders: DataFrame, row_count: int) -> None:
        table = self.warehouse.facts
        table.create_if_absent()
        is_retry = self.version_before is not None
        if is_retry:
            append_missing_orders(table, new_orders)
            return
        self.version_before = table.version()
        if row_count:
            table.append(new_orders)

    def _end(
        self, run: FileRun, error_message: str | None, **status_overrides: str
    ) -> None:
        default_statuses = dict.fromkeys(_CHECKING_STEPS + _WRITING_STEPS, NOT_RUN)
        ended_run = replace(
            run,
            ended_at=_now(),
            retries=run.retries + self.steps.retries,
            step_statuses=default_statuses | self.steps.statuses | status_overrides,
            error_message=error_message,
        )
        self.ended_runs.append(ended_run)

    def _record(self, error_message: str | None) -> list[FileRun]:
        for run in self.open_runs.values():
            self._end(run, error_message)
        if not self.ended_runs:
            self._end(self.whole, error_message)
        runs = sorted(self.ended_runs, key=lambda run: run.file_id)
        rows = (
            {name: getattr(run, name) for name in AUDIT_SCHEMA.names} for run in runs
        )
        audit_df = create_local_df(self.warehouse.spark, rows, AUDIT_SCHEMA)
        audit_table(self.warehouse).append(audit_df.coalesce(1))
        return runs


def _now() -> datetime:
    return datetime.now(timezone.utc)
