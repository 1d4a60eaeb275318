"""Test that streams match batch results regardless of batching, arrival order and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    fact,
    make_facts_df,
    make_feed_df,
    csv_line,
    feed_timestamp,
    staged_row,
    values,
    write_csv,
    write_parquet,
)
from tests.comparison import assert_matches_sql
from tillbook.operators.incremental import build_id_range_filter
from tillbook.plans.load import audit_table
from tillbook.plans.retries import RetryPolicy
from tillbook.queries import streams
from tillbook.schemas import DAILY_SALES, FEED_SCHEMA
from tillbook.sources.datasets import order_facts
from tillbook.streaming import orders
from tillbook.streaming.file_load import FileLoad, read_file_arrival_stream
from tillbook.streaming.job import read_feed_stream
from tillbook.streaming.monitors import QualityWindows, StoreSilence
from tillbook.streaming.orders import LiveSummaries, NewOrders
from tillbook.streaming.visits import CustomerVisits

FEED_JOBS = {
    NewOrders: streams.STREAM_NEW_ORDERS_SQL,
    LiveSummaries: streams.STREAM_SUMMARIES_SQL,
    QualityWindows: streams.STREAM_QUALITY_WINDOWS_SQL,
    StoreSilence: streams.STREAM_STORE_SILENCE_SQL,
    CustomerVisits: streams.STREAM_CUSTOMER_VISITS_SQL,
}


def run_until_stopped(job, stream_df, last_batch):
    """Fail the job after ``last_batch`` is written but before Spark commits it, forcing a replay."""
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == last_batch:
            raise RuntimeError("stopped by the test")

    job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.catch_up(stream_df)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes staged rows to a new feed file and returns the feed stream."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def add_file(*rows):
        write_parquet(
            feed_dir / f"{len(os.listdir(feed_dir))}.parquet", rows, FEED_SCHEMA
        )
        return read_feed_stream(spark, str(feed_dir), files_per_batch=1)

    return add_file


@pytest.mark.parametrize("kind", FEED_JOBS)
def test_out_of_order_stream_matches_batch_result_after_restart(
    spark, awkward_dir, tmp_path, arrive, either_size, kind
):
    def make_job():
        extra_args = (
            [lambda: order_facts(spark, awkward_dir)] if kind is NewOrders else []
        )
        return kind(spark, str(tmp_path / "job"), *extra_args)

    rows = pq.read_table(Path(awkward_dir, "order_feed.parquet")).to_pylist()
    random.Random(5).shuffle(rows)
    arrive(*rows[0::3])
    run_until_stopped(make_job(), arrive(*rows[1::3]), last_batch=1)
    result_df = make_job().catch_up(arrive(*rows[2::3]))
    assert_matches_sql(result_df.toArrow(), FEED_JOBS[kind], awkward_dir)


def test_correction_moves_order_between_store_totals(spark, tmp_path, arrive):
    def get_store_totals(totals_df):
        return values(
            totals_df.filter("dimension = 'store_id'"),
            "member",
            "order_count",
            "net_sales",
        )

    job = LiveSummaries(spark, str(tmp_path / "job"))
    assert get_store_totals(job.catch_up(arrive(staged_row(1, 7)))) == [("S1", 1, 10)]
    assert get_store_totals(
        job.catch_up(arrive(staged_row(3, 7, store_id="S2", quantity=2)))
    ) == [("S2", 1, 20)]
    assert get_store_totals(job.catch_up(arrive(staged_row(2, 7, store_id="S3")))) == [
        ("S2", 1, 20)
    ]


def test_late_row_retracts_inactivity_gap(spark, tmp_path, arrive):
    job = StoreSilence(spark, str(tmp_path / "job"))
    next_day = feed_timestamp(hours=24)
    null_store_row = staged_row(
        3, 3, store_id=None, received_at=feed_timestamp(hours=36, microseconds=1)
    )
    gaps_df = job.catch_up(
        arrive(staged_row(1, 1), staged_row(2, 2, received_at=next_day), null_store_row)
    )
    assert values(gaps_df) == [
        ("S1", feed_timestamp(), next_day),
        ("S1", next_day, None),
    ]

    gaps_df = job.catch_up(
        arrive(staged_row(4, 4, received_at=feed_timestamp(hours=12)))
    )
    assert values(gaps_df) == [("S1", next_day, None)]


def test_batch_writes_only_affected_hourly_windows(spark, tmp_path):
    job = QualityWindows(spark, str(tmp_path))
    job.store(
        make_feed_df(
            spark,
            [staged_row(n, n, received_at=feed_timestamp(hours=n)) for n in range(5)],
        ),
        0,
    )
    job.store(
        make_feed_df(
            spark, [staged_row(9, 9, quantity=0, received_at=feed_timestamp(hours=2))]
        ),
        1,
    )
    assert values(job.hours.read_batch(1), "row_count", "alert") == [(2, True)]

    job.store(make_feed_df(spark, []), 2)
    assert values(job.read(), "row_count", "alert") == [(1, False)] * 4 + [(2, True)]


def test_batch_writes_only_changed_inactivity_gaps(spark, tmp_path):
    def store_batch(batch_id, *hours):
        job.store(
            make_feed_df(
                spark,
                [staged_row(n, n, received_at=feed_timestamp(hours=n)) for n in hours],
            ),
            batch_id,
        )

    def make_gaps(*intervals):
        return [
            ("S1", feed_timestamp(hours=start), feed_timestamp(hours=end))
            for start, end in intervals
        ]

    job = StoreSilence(spark, str(tmp_path))
    assert job.read().isEmpty()
    store_batch(0, 0, 10, 20, 30, 60, 90, 120)
    store_batch(1, 5, 125)
    assert job.earlier.read_batch(1).isEmpty()
    store_batch(2)
    store_batch(3, -20, 45, 70, 80)
    assert values(job.read()) == make_gaps((-20, 0), (30, 45), (45, 60), (90, 120))
    assert values(job.latest.read()) == [
        ("S1", feed_timestamp(hours=120), feed_timestamp(hours=125))
    ]


def test_late_row_merges_two_visits_and_leaves_earlier_visits_unchanged(
    spark, tmp_path, arrive
):
    job = CustomerVisits(spark, str(tmp_path / "job"))
    first_row = staged_row(1, 1, received_at=feed_timestamp(days=-1))
    last_row = staged_row(3, 2, received_at=feed_timestamp(hours=1))
    assert job.catch_up(arrive(first_row, staged_row(2, 2), last_row)).count() == 3
    job.catch_up(arrive(staged_row(4, 4, customer_id=None)))
    visits_df = job.catch_up(
        arrive(staged_row(5, None, received_at=feed_timestamp(minutes=30)))
    )

    assert values(
        visits_df, "visit_start", "visit_end", "row_count", "order_count"
    ) == [
        (feed_timestamp(days=-1), feed_timestamp(days=-1), 1, 1),
        (feed_timestamp(), feed_timestamp(hours=1), 3, 1),
    ]
    assert values(job.changes.read_batch(2), "sign") == [-1, -1, 1]


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_whole_files_load_in_order_exactly_once(
    spark, tmp_path, warehouse, files_per_batch
):
    source = tmp_path / "in box"

    def land_file(name, landed_at, *lines):
        os.utime(write_csv(source / name, *lines), (landed_at, landed_at))

    def make_job():
        return FileLoad(str(tmp_path / "job"), str(source), warehouse)

    land_file("file_id=1/a.csv", 10, csv_line(1, unit_price=1))
    land_file("file_id=1/b.csv", 40, csv_line(1, unit_price=1))
    land_file("file_id=2", 30, csv_line(1, unit_price=2))
    land_file("file_id=3", 20, csv_line(1, unit_price=3), csv_line(2))
    run_until_stopped(
        make_job(), read_file_arrival_stream(spark, str(source), files_per_batch), 0
    )
    land_file("file_id=4", 50, csv_line(2), csv_line(3))
    appended_df = make_job().catch_up(
        read_file_arrival_stream(spark, str(source), files_per_batch)
    )

    assert values(appended_df, "file_id", "order_id") == [(2, 1), (3, 2), (4, 3)]
    assert values(warehouse.facts.read(), "order_id", "unit_price") == [
        (1, 2),
        (2, 10),
        (3, 10),
    ]
    assert values(make_job().rejected_files(), "file_id", "records") == [(1, 2)]


def test_watch_tolerates_corrupt_file_and_loads_corrected_file(tmp_path, warehouse):
    source = tmp_path / "landing"
    write_csv(source / "a.csv", csv_line(1, quantity=0))
    # Simulate a corrupt gzip file.
    (source / "b.csv.gz").write_bytes(b"not compressed at all")
    job = FileLoad(
        str(tmp_path / "job"), str(source), warehouse, RetryPolicy(delay_seconds=0)
    )
    job.watch()
    write_csv(source / "a.csv", csv_line(1, quantity=3))
    job.watch()

    assert job.load_due() == []
    runs = values(audit_table(warehouse).read(), "file_id", "status")
    assert runs == [(1, "FAILED"), (2, "FAILED"), (3, "SUCCESS")]
    assert values(warehouse.summary(DAILY_SALES).read(), "net_sales") == [30]


def test_running_watch_refreshes_summaries_when_file_is_replaced(
    spark, tmp_path, warehouse
):
    path = tmp_path / "sales.csv"
    job = FileLoad(str(tmp_path / "job"), write_csv(path, csv_line(1)), warehouse)

    def wait_for_order_counts(run_count):
        deadline = time.monotonic() + 240
        while job.verdicts.next_number() < run_count:
            assert not watch_future.done() and time.monotonic() < deadline
            time.sleep(0.5)
        return values(warehouse.summary(DAILY_SALES).read(), "order_count")

    with ThreadPoolExecutor(1) as pool:
        watch_future = pool.submit(job.watch, "1 second")
        try:
            assert wait_for_order_counts(1) == [1]
            os.replace(write_csv(tmp_path / "upload", csv_line(1), csv_line(2)), path)
            assert wait_for_order_counts(2) == [2]
        finally:
            for query in spark.streams.active:
                query.stop()
            watch_future.result()


def test_live_summaries_include_large_orders_and_recover_from_overflow(spark, tmp_path):
    job = LiveSummaries(spark, str(tmp_path))
    steps = [
        (staged_row(1, 7), (1, 10)),
        (
            staged_row(2, 7, quantity=10**15, unit_price=100.0, discount=1.0),
            (10**15, 0),
        ),
        (staged_row(3, 7, unit_price=1e300), (1, None)),
        (staged_row(4, 7, quantity=10**15, unit_price=100.0), (10**15, 10**17)),
    ]
    for batch_id, (row, expected_totals) in enumerate(steps):
        job.store(make_feed_df(spark, [row]), batch_id)
        assert (
            values(job.read(), "total_quantity", "net_sales") == [expected_totals] * 4
        )


def test_overflow_in_first_row_of_order_is_reported_regardless_of_arrival_order(
    spark, tmp_path
):
    job = NewOrders(spark, str(tmp_path), lambda: make_facts_df(spark, []))
    overflow_fields = {"quantity": 10**17}
    first_batch = [
        staged_row(10, 1, **overflow_fields),
        staged_row(21, 2, order_date="0026-07-01"),
        staged_row(31, 3, **overflow_fields),
    ]
    second_batch = [
        staged_row(11, 1),
        staged_row(20, 2, **overflow_fields),
        staged_row(30, 3, order_date="0001-01-01"),
    ]
    for batch_id, rows in ((0, first_batch), (1, second_batch), (1, second_batch)):
        job.store(make_feed_df(spark, rows), batch_id)
    assert values(job.read(), "row_id", "order_date") == [(30, date(1, 1, 1))]
    assert values(job.too_large()) == [(10, 1), (20, 2)]


def test_id_range_filter_covers_batch_and_excludes_large_gaps(spark):
    ids = [-(2**63), 5, *range(10**6, 10**6 + 9_000, 3), 2**63 - 1]
    range_filter = build_id_range_filter(
        make_feed_df(spark, [staged_row(0, order_id) for order_id in [*ids, None]])
    )
    candidates_df = make_feed_df(
        spark, [staged_row(0, order_id) for order_id in [*ids, 4, 6, 10**5, 10**7]]
    )
    assert values(candidates_df.filter(range_filter), "order_id") == ids
    assert candidates_df.filter(
        build_id_range_filter(make_feed_df(spark, []))
    ).isEmpty()


def test_order_id_filter_is_pushed_down_to_history_scans(
    spark, tmp_path, warehouse, capsys
):
    def get_pushed_filters(df):
        df.explain("formatted")
        return [
            line
            for line in capsys.readouterr().out.splitlines()
            if "PushedFilters" in line
        ]

    batch_df = make_feed_df(spark, [staged_row(2, 4711)])
    expected_filter = "GreaterThanOrEqual(order_id,4711)"
    summaries_job = LiveSummaries(spark, str(tmp_path / "totals"))
    summaries_job.store(make_feed_df(spark, [staged_row(1, 1)]), 0)
    assert (
        expected_filter
        in get_pushed_filters(summaries_job.counted_versions(batch_df, before=1))[0]
    )

    warehouse.facts.create(make_facts_df(spark, [fact(1)]))
    with (
        mock.patch.object(
            orders, "unseen_staged_orders", wraps=orders.unseen_staged_orders
        ) as unseen_orders_spy,
        mock.patch.object(
            orders, "narrowed_to", wraps=orders.narrowed_to
        ) as narrowed_to_spy,
    ):
        NewOrders(spark, str(tmp_path / "new"), warehouse.facts.read).store(batch_df, 0)
    assert expected_filter in get_pushed_filters(unseen_orders_spy.call_args.args[1])[0]
    assert expected_filter in get_pushed_filters(narrowed_to_spy.call_args.args[0])[0]
