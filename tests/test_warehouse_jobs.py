"""Tests for feed loads, maintenance jobs and summaries: output, partition scope and idempotency."""

from collections import Counter
from datetime import date
from unittest import mock

import pytest

from tests.builders import (
    list_data_files,
    day,
    fact,
    make_facts_df,
    make_feed_df,
    staged_row,
    values,
)
from tillbook.operators import audits, reports
from tillbook.operators.summaries import aggregate_by_dimension, summarize
from tillbook.plans import feed_load, maintenance
from tillbook.plans.reports import REPORTS
from tillbook.plans.summaries import (
    IncrementalDailySummary,
    refresh_summaries,
    read_stacked_summaries,
)
from tillbook.schemas import CATEGORY_SALES, SUMMARIES
from tillbook.sources import fact_table
from tillbook.sources.filesystem import Location
from tillbook.sources.layout import audit_layouts

STORED_FACTS = [
    fact(1),
    fact(1, quantity=2),
    fact(2, order_date=day(1)),
    fact(3, order_date=day(2)),
]


@pytest.fixture
def table(spark, warehouse):
    warehouse.facts.create(make_facts_df(spark, STORED_FACTS))
    return warehouse.facts


def list_partition_files(table, day_offset):
    return {
        path
        for path in list_data_files(table.location)
        if str(day(day_offset)) in str(path)
    }


def test_feed_load_quarantines_invalid_rows_and_loads_corrections(
    spark, warehouse, table
):
    rows = [
        staged_row(1, 1),
        staged_row(2, 7, quantity=0, order_date="soon"),
        staged_row(3, 7),
        staged_row(4, 7),
    ]
    feed_df = make_feed_df(spark, [*rows, staged_row(5, 8, unit_price=1e300)])
    outcomes = values(
        feed_load.load_with_quarantine(feed_df, warehouse), "row_id", "outcome"
    )
    feed_load.load_with_quarantine(feed_df, warehouse)

    assert dict(outcomes) == {
        1: "already_loaded",
        2: "quarantined",
        3: "loaded",
        4: "repeat",
        5: "quarantined",
    }
    assert values(table.read()) == values(
        make_facts_df(spark, [*STORED_FACTS, fact(7)])
    )
    quarantined_df = feed_load.quarantine_table(warehouse).read()
    assert values(quarantined_df, "row_id", "order_date", "failed_columns") == [
        (2, "soon", "order_date,quantity"),
        (5, str(day(0)), "gross_sales"),
    ]


def test_upsert_moves_orders_across_partitions_and_skips_unaffected_partitions(
    spark, warehouse, table, either_size
):
    unaffected_files = list_partition_files(table, 2)
    date_change = {"order_date": str(day(1))}
    feed_df = make_feed_df(
        spark,
        [
            staged_row(1, 1),
            staged_row(2, 1, quantity=5, **date_change),
            staged_row(3, 1, quantity=0),
        ],
    )
    expected = values(
        make_facts_df(
            spark, [fact(1, quantity=5, order_date=day(1)), *STORED_FACTS[2:]]
        )
    )
    for _ in range(2):
        feed_load.upsert_feed(feed_df, warehouse)
        assert values(table.read_checked()) == expected
    assert list_partition_files(table, 2) == unaffected_files


def test_migration_is_idempotent_and_preserves_all_rows(spark, warehouse, tmp_path):
    source_path = str(tmp_path / "flat")
    with pytest.raises(FileNotFoundError):
        maintenance.migrate_flat_table(spark, source_path, warehouse.facts)
    flat_df = make_facts_df(
        spark, [fact(1), fact(1), fact(None, order_date=None, category=None)]
    )
    flat_df.write.parquet(source_path)

    first_run = maintenance.migrate_flat_table(spark, source_path, warehouse.facts)
    files = list_data_files(warehouse.facts.location)
    second_run = maintenance.migrate_flat_table(spark, source_path, warehouse.facts)

    assert (first_run, second_run) == (
        maintenance.Migration(True, 3),
        maintenance.Migration(False, 3),
    )
    assert list_data_files(warehouse.facts.location) == files
    assert values(warehouse.facts.read_checked()) == values(flat_df)


def test_backfill_overwrites_only_partitions_with_valid_source_rows(spark, table):
    unaffected_files = list_partition_files(table, 1) | list_partition_files(table, 2)
    incomplete = fact(8, order_date=day(1), category=None)
    out_of_range = fact(9, order_date=day(2))
    flat_df = make_facts_df(spark, [fact(7), fact(7), incomplete, out_of_range])
    for _ in range(2):
        maintenance.backfill_days(flat_df, table, day(0), day(1))
        assert values(table.read(), "order_id") == [2, 3, 7]
    assert unaffected_files <= list_data_files(table.location)


def test_compaction_deduplicates_and_writes_one_file_per_small_partition(
    spark, table, either_size
):
    table.append(
        make_facts_df(
            spark, [fact(3, order_date=day(1), quantity=9), fact(4, category="A")]
        )
    )
    null_key_df = make_facts_df(
        spark, [fact(None, category="Z"), fact(None, category="B")]
    ).coalesce(1)
    null_key_df.write.mode("append").partitionBy("order_date").parquet(
        table.location.path
    )

    maintenance.dedupe_and_compact(table)

    expected = [(None, 1), (None, 1), (1, 1), (2, 1), (3, 9), (4, 1)]
    assert values(table.read(), "order_id", "quantity") == expected
    assert set(
        Counter(path.parent for path in list_data_files(table.location)).values()
    ) == {1}
    assert audit_layouts(spark, {"facts": table.location.path}).first().verdict == "ok"


def test_empty_refresh_creates_summaries_but_does_not_overwrite_existing_data(
    spark, warehouse
):
    refresh_summaries(make_facts_df(spark, []), warehouse)
    for summary in SUMMARIES:
        summary_df = spark.read.parquet(warehouse.summary(summary).location.path)
        assert summary_df.isEmpty() and summary_df.schema == summary.schema.toNullable()

    refresh_summaries(make_facts_df(spark, STORED_FACTS), warehouse)
    stored_rows = values(read_stacked_summaries(warehouse))
    refresh_summaries(make_facts_df(spark, []), warehouse)
    assert (
        len(stored_rows) == 6
        and values(read_stacked_summaries(warehouse)) == stored_rows
    )


def test_reports_from_stored_summaries_match_reports_from_facts(
    spark, warehouse, table
):
    facts_df = table.read()
    refresh_summaries(facts_df, warehouse)
    results = {name: report(warehouse).collect() for name, report in REPORTS.items()}

    assert all(results.values())
    shares_df = reports.category_share(summarize(facts_df, CATEGORY_SALES))
    assert results["category_share"] == shares_df.collect()
    rankings_df = reports.net_sales_by_dimension(aggregate_by_dimension(facts_df))
    assert results["net_sales_by_dimension"] == rankings_df.collect()


def test_incremental_summary_does_not_double_count_after_failure_or_rerun(
    spark, warehouse
):
    facts_df = make_facts_df(spark, STORED_FACTS)
    initial_rows = [
        staged_row(1, 1, quantity=9),
        staged_row(2, 7),
        staged_row(3, 7, quantity=9),
    ]
    full_feed_df = make_feed_df(
        spark, [*initial_rows, staged_row(4, 8, order_date=str(day(5)))]
    )

    summary = IncrementalDailySummary(warehouse)
    summary.update(make_feed_df(spark, initial_rows), facts_df)
    with mock.patch.object(
        summary.versions, "write", side_effect=OSError
    ), pytest.raises(OSError):
        summary.update(full_feed_df, facts_df)
    for _ in range(2):
        IncrementalDailySummary(warehouse).update(full_feed_df, facts_df)

    assert values(
        summary.read(), "order_date", "order_count", "net_sales", "added_orders"
    ) == [
        (day(0), 3, 40, 1),
        (day(1), 1, 10, 0),
        (day(2), 1, 10, 0),
        (day(5), 1, 10, 1),
    ]


def test_overflowing_order_is_reported_without_falling_back_to_a_duplicate(
    spark, warehouse, table
):
    overflow_fields = {"quantity": 10**15, "unit_price": 100.0}
    for _ in range(2):
        feed_load.upsert_feed(
            make_feed_df(
                spark,
                [staged_row(1, 2, quantity=5), staged_row(2, 2, **overflow_fields)],
            ),
            warehouse,
        )
    feed_load.append_new_orders(
        make_feed_df(
            spark,
            [staged_row(3, 7, **overflow_fields), staged_row(4, 7), staged_row(5, 8)],
        ),
        warehouse,
    )

    assert values(table.read()) == values(
        make_facts_df(spark, [*STORED_FACTS, fact(8)])
    )
    assert values(feed_load.overflow_table(warehouse).read()) == [(2, 2), (3, 7)]


def test_incremental_summary_counts_orders_that_overflow_fact_schema(spark, warehouse):
    price_overflow_row = staged_row(3, 8, unit_price=1e300, order_date=str(day(1)))
    summary = IncrementalDailySummary(warehouse)
    feed_df = make_feed_df(
        spark,
        [
            staged_row(1, 7, quantity=10**15, unit_price=100.0),
            staged_row(2, 7),
            price_overflow_row,
        ],
    )
    summary.update(feed_df, make_facts_df(spark, [fact(1)]))
    assert values(summary.read()) == [
        (day(0), 2, 10**15 + 1, 10**17 + 10, 0, 10**17 + 10, 1),
        (day(1), 1, 1, None, 0, None, 1),
    ]


def test_upsert_and_drift_detection_handle_boundary_dates(spark, warehouse, table):
    dates = [date(1, 1, 1), date(26, 7, 1), date(9999, 12, 31)]
    for quantity in (1, 2):
        rows = [
            staged_row(n, 50 + n, order_date=str(d), quantity=quantity)
            for n, d in enumerate(dates)
        ]
        feed_load.upsert_feed(make_feed_df(spark, rows), warehouse)
    boundary_df = table.read_checked().filter("order_id >= 50")
    assert values(boundary_df, "order_date", "quantity") == [(d, 2) for d in dates]
    assert (
        values(
            audits.detect_table_drift(boundary_df, table.read()).filter(
                "only_fact = 0"
            ),
            "order_date",
        )
        == dates
    )


@pytest.mark.parametrize("job", ["upsert", "compact"])
def test_rewritten_rows_are_shuffled_once_and_written_once(
    spark, warehouse, table, as_if_large, monkeypatch, capsys, job
):
    monkeypatch.setattr(fact_table, "_ROWS_PER_TASK", 1)
    with mock.patch.object(
        fact_table, "isolated_writer", wraps=fact_table.isolated_writer
    ) as writer_spy:
        if job == "upsert":
            feed_load.upsert_feed(make_feed_df(spark, [staged_row(1, 1)]), warehouse)
        else:
            maintenance.dedupe_and_compact(table)
    assert values(table.read_checked()) == values(
        make_facts_df(spark, [STORED_FACTS[0], *STORED_FACTS[2:]])
    )

    writer_spy.assert_called_once()
    writer_spy.call_args.args[0].explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")[1:]
    assert (
        sum(") Exchange" in node and "customer_id" in node for node in plan_nodes) == 1
    )


def test_refresh_failure_during_swap_preserves_previous_summaries(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        REPORTS["category_share"](warehouse)
    refresh_summaries(make_facts_df(spark, STORED_FACTS), warehouse)
    rows_before = values(read_stacked_summaries(warehouse))
    original_rename = Location.rename

    def fail_on_new_table_rename(source, target):
        if source.name == "table":
            raise OSError("stopped by the test")
        original_rename(source, target)

    with mock.patch.object(Location, "rename", fail_on_new_table_rename):
        with pytest.raises(OSError):
            refresh_summaries(make_facts_df(spark, [fact(9)]), warehouse)
    assert values(read_stacked_summaries(warehouse)) == rows_before
    refresh_summaries(make_facts_df(spark, [fact(9)]), warehouse)
    assert values(read_stacked_summaries(warehouse), "order_count") == [1] * 4
