"""Test loading order files with and without the data quality gate."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tests.builders import (
    list_data_files,
    day,
    fact,
    make_facts_df,
    csv_line,
    values,
    write_csv,
)
from tillbook.operators.summaries import build_stacked_summaries
from tillbook.plans import load, summaries
from tillbook.plans.maintenance import migrate_flat_table
from tillbook.plans.reports import REPORTS
from tillbook.plans.retries import RetryPolicy
from tillbook.plans.summaries import read_stacked_summaries
from tillbook.plans.ungated_load import load_without_gate
from tillbook.schemas import DAILY_SALES, SUMMARIES
from tillbook.sources.fact_table import FactTable
from tillbook.sources.layout import LayoutError


@pytest.fixture
def deliver(tmp_path_factory):
    """Return a helper that writes each list of lines to a CSV file in a new landing directory."""

    def write_files(*files):
        landing_dir = tmp_path_factory.mktemp("landing")
        for file_id, lines in enumerate(files, 1):
            write_csv(landing_dir / f"file_id={file_id}", *lines)
        return str(landing_dir)

    return write_files


@pytest.fixture
def run(spark, warehouse):
    policy = RetryPolicy(delay_seconds=0)
    return lambda source: load.load_orders(spark, source, warehouse.root.path, policy)


def summary_order_counts(warehouse) -> set[int]:
    return {
        sum(values(warehouse.summary(summary).read(), "order_count"))
        for summary in SUMMARIES
    }


def read_audit_rows(warehouse, *columns):
    return values(load.audit_table(warehouse).read(), *columns)


def test_load_is_incremental_and_idempotent(warehouse, deliver, run):
    first_source = deliver([csv_line(1), csv_line(2)])
    second_source = deliver(
        [csv_line(2, order_date=day(1), unit_price=99), csv_line(3, order_date=day(2))]
    )
    assert [run(source)[0].new_records for source in (first_source, second_source)] == [
        2,
        1,
    ]
    files_before_rerun = list_data_files(warehouse.facts.location)
    assert run(second_source)[0].new_records == 0

    assert list_data_files(warehouse.facts.location) == files_before_rerun
    stored_rows = values(warehouse.facts.read(), "order_id", "order_date", "net_sales")
    assert stored_rows == [(1, day(0), 10), (2, day(0), 10), (3, day(2), 10)]
    assert summary_order_counts(warehouse) == {3}
    assert read_audit_rows(warehouse, "new_records") == [0, 1, 2]


@pytest.fixture
def full_sums():
    """Spy on ``refresh_summaries`` to count full aggregations of the fact table."""
    with mock.patch.object(
        summaries, "refresh_summaries", wraps=summaries.refresh_summaries
    ) as refresh_spy:
        yield refresh_spy


def assert_summaries_are_current(warehouse):
    expected_df = build_stacked_summaries(warehouse.facts.read(), counted="order_id")
    assert values(read_stacked_summaries(warehouse)) == values(expected_df)


def test_summaries_update_incrementally_unless_fact_table_changed(
    spark, warehouse, deliver, run, full_sums
):
    run(deliver([csv_line(1), csv_line(2, store_id="S2")]))
    run(
        deliver(
            [
                csv_line(2),
                csv_line(3, quantity=4),
                csv_line(4, order_date="0026-07-01", category="New"),
            ]
        )
    )
    assert full_sums.call_count == 1
    assert_summaries_are_current(warehouse)

    warehouse.facts.replace_days(make_facts_df(spark, [fact(1, quantity=7)]), [day(0)])
    run(deliver([csv_line(5)]))
    assert full_sums.call_count == 2
    assert_summaries_are_current(warehouse)


def test_summary_of_all_null_values_is_recomputed(spark, warehouse, deliver, run):
    warehouse.facts.create(
        make_facts_df(spark, [fact(1, store_id="S2", net_sales=None)])
    )
    summaries.refresh_summaries(
        warehouse.facts.read(), warehouse, warehouse.facts.version()
    )
    run(deliver([csv_line(2, store_id="S2")]))
    assert (
        values(read_stacked_summaries(warehouse), "order_count", "net_sales")
        == [(2, 10)] * 4
    )


def test_invalid_file_is_rejected_without_blocking_other_files(warehouse, deliver, run):
    invalid_file = [csv_line(1, unit_price=1), csv_line(2, discount=1.5)]
    results = run(
        deliver(
            invalid_file,
            [csv_line(1, unit_price=2)],
            [],
            [csv_line(1, unit_price=3), csv_line(4)],
        )
    )

    assert values(warehouse.facts.read(), "order_id", "unit_price") == [(1, 2), (4, 10)]
    assert read_audit_rows(warehouse, *load.AUDIT_SCHEMA.names[:8]) == [
        (1, 2, 2, 0, "FAIL", "NOT_RUN", "FAILED", 1),
        (2, 1, 1, 1, "PASS", "SUCCESS", "SUCCESS", 0),
        (3, 0, 0, 0, "PASS", "SUCCESS", "SUCCESS", 0),
        (4, 2, 2, 1, "PASS", "SUCCESS", "SUCCESS", 0),
    ]
    assert results[0].error_counts == {"invalid_discount": 1}
    assert (
        "invalid_discount=1" in results[0].error_message
        and results[1].error_message is None
    )
    assert results[1].started_at < results[1].ended_at


def test_writes_no_facts_or_summaries_when_all_files_fail(warehouse, deliver, run):
    results = run(deliver([csv_line(1), csv_line(1)], [csv_line(2, quantity=10**17)]))
    assert [(result.data_quality_status, result.load_status) for result in results] == [
        ("FAIL", "NOT_RUN"),
        ("PASS", "FAILED"),
    ]
    assert not warehouse.facts.exists()
    assert not warehouse.summary(DAILY_SALES).exists()


def test_amount_overflow_fails_file_only_for_new_orders(warehouse, deliver, run):
    overflow = {"quantity": 10**17}
    files = (
        [csv_line(1)],
        [csv_line(1, **overflow), csv_line(2)],
        [csv_line(3, **overflow), csv_line(4)],
        [csv_line(4, **overflow)],
    )
    statuses = [result.load_status for result in run(deliver(*files))]
    assert statuses == ["SUCCESS", "SUCCESS", "FAILED", "FAILED"]
    assert values(warehouse.facts.read(), "order_id") == [1, 2]


def test_line_truncated_after_opening_quote_fails_quality_gate(deliver, run):
    (result,) = run(deliver([csv_line(1, payment_method='"')]))
    assert result.error_counts == {"null_payment_method": 1}


def test_corrupt_file_fails_in_isolation_with_own_retries_and_end_time(
    warehouse, run, tmp_path
):
    source = tmp_path / "landing"
    write_csv(source / "a.csv", csv_line(1))
    # Simulate a corrupt file: a .gz extension with non-gzip content.
    Path(source, "b.csv.gz").write_bytes(b"not compressed at all")
    write_csv(source / "c.csv", csv_line(2))
    first_result, corrupt_result, last_result = run(str(source))

    assert values(warehouse.facts.read(), "order_id") == [1, 2]
    assert read_audit_rows(
        warehouse, "file_id", "status", "retries", "failed_tasks"
    ) == [
        (1, "SUCCESS", 0, 0),
        (2, "FAILED", 2, 1),
        (3, "SUCCESS", 0, 0),
    ]
    assert corrupt_result.error_message.startswith("b.csv.gz could not be read")
    assert corrupt_result.ended_at < first_result.ended_at <= last_result.ended_at
    assert run(str(source / "a.csv"))[0].file_id == 4


def test_migrated_table_with_nulls_supports_loads_and_reports(
    spark, warehouse, deliver, run, awkward_dir
):
    migrate_flat_table(spark, f"{awkward_dir}/flat_orders.parquet", warehouse.facts)
    assert run(deliver([csv_line(777_777)]))[0].new_records == 1

    fact_totals = (
        warehouse.facts.read().agg(count("order_id"), F.sum("net_sales")).first()
    )
    agg_exprs = (
        F.sum("order_count"),
        F.sum("net_sales"),
        count_if(col("member").isNull()),
    )
    totals_df = (
        read_stacked_summaries(warehouse)
        .groupBy("dimension")
        .agg(*agg_exprs)
        .drop("dimension")
    )
    assert values(totals_df) == [(*fact_totals, 1)] * 4
    assert None in values(REPORTS["category_share"](warehouse), "category")


def test_missing_source_fails_fast_and_is_audited(warehouse, run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(str(tmp_path / "nothing"))
    assert read_audit_rows(warehouse, "file_id", "status", "retries") == [
        (None, "FAILED", 0)
    ]


def test_rejects_target_with_incompatible_layout(spark, warehouse, deliver, run):
    make_facts_df(spark, [fact(1)]).write.parquet(warehouse.facts.location.path)
    with pytest.raises(LayoutError):
        run(deliver([csv_line(2)]))
    assert values(warehouse.facts.read(), "order_id") == [1]
    assert read_audit_rows(warehouse, "data_quality_status", "status") == [
        ("NOT_RUN", "FAILED")
    ]


def test_retried_append_creates_no_duplicates(warehouse, deliver, run):
    original_append = FactTable.append

    def fail_after_partial_append(table, df):
        patch.stop()
        original_append(table, df.filter("order_id = 1"))
        raise OSError("connection lost")

    patch = mock.patch.object(FactTable, "append", fail_after_partial_append)
    patch.start()
    (result,) = run(deliver([csv_line(1), csv_line(2)]))

    assert (result.status, result.retries, result.new_records) == ("SUCCESS", 1, 2)
    assert values(warehouse.facts.read(), "order_id") == [1, 2]


def test_step_fails_after_three_attempts_and_rerun_repairs_summaries(
    warehouse, deliver, run
):
    run(deliver([csv_line(1)]))
    source = deliver([csv_line(2)])
    with mock.patch.object(
        load, "update_summaries", side_effect=OSError("disk full")
    ) as mock_update:
        with pytest.raises(OSError):
            run(source)
    assert mock_update.call_count == 3
    failure_row = ("FAILED", 2, 1, "OSError: disk full")
    assert failure_row in read_audit_rows(
        warehouse, "load_status", "retries", "failed_tasks", "error_message"
    )
    assert summary_order_counts(warehouse) == {1}

    assert run(source)[0].new_records == 0
    assert values(warehouse.facts.read(), "order_id") == [1, 2]
    assert summary_order_counts(warehouse) == {2}


def test_ungated_load_requires_existing_target(spark, warehouse, deliver):
    with pytest.raises(LayoutError, match="missing"):
        load_without_gate(spark, deliver([csv_line(1)]), warehouse.root.path)


def test_orders_from_rejected_file_are_treated_as_new_in_later_files(
    spark, warehouse, deliver
):
    warehouse.facts.create(make_facts_df(spark, [fact(1)]))
    source = deliver(
        [csv_line(2), csv_line(3, store_id="")],
        [csv_line(2, store_id=""), csv_line(4)],
        [csv_line(4, store_id=""), csv_line(5)],
        [csv_line(5, quantity=-1), csv_line(5), csv_line(1, store_id=""), csv_line("")],
        [csv_line(5, store_id=""), csv_line(6)],
    )
    result = load_without_gate(spark, source, warehouse.root.path)

    assert [file.file_id for file in result.refused] == [1, 2, 3]
    assert values(result.appended, "file_id", "order_id") == [(4, 5), (4, 5), (5, 6)]
    assert values(warehouse.facts.read(), "order_id") == [1, 5, 5, 6]
    assert list(result.row_counts.values()) == [4, 1, 1, 1, 1]
