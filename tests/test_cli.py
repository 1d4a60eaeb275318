from unittest import mock

import pytest

from tests.builders import (
    day,
    fact,
    make_facts_df,
    csv_line,
    staged_row,
    values,
    write_csv,
    write_parquet,
)
from tillbook import cli
from tillbook.schemas import FACT_SCHEMA, FEED_SCHEMA


@pytest.fixture
def tillbook(spark):
    """Return a CLI runner that uses the test SparkSession and asserts that ``stop`` is called."""

    def run_cli(*args, **options):
        argv = [*args, *(f"--{name}={value}" for name, value in options.items())]
        with mock.patch.object(cli, "build_session", return_value=spark):
            with mock.patch.object(spark, "stop") as mock_stop:
                exit_code = cli.main(argv)
        mock_stop.assert_called_once()
        return exit_code

    return run_cli


def test_exit_code_distinguishes_success_rejection_and_failure(
    tillbook, tmp_path, warehouse
):
    valid_csv = write_csv(tmp_path / "good.csv", csv_line(1))
    invalid_csv = write_csv(tmp_path / "bad.csv", csv_line(2, quantity=0))

    assert tillbook("audit-layout", target=warehouse.root) == cli.REJECTED
    assert tillbook("report", "category_share", target=warehouse.root) == cli.FAILED
    assert tillbook("validate", source=invalid_csv) == cli.REJECTED
    assert tillbook("load", source=valid_csv, target=warehouse.root) == cli.OK
    assert tillbook("load", source=invalid_csv, target=warehouse.root) == cli.REJECTED
    assert (
        tillbook("load", source=tmp_path / "absent.csv", target=warehouse.root)
        == cli.FAILED
    )
    assert values(warehouse.facts.read(), "order_id") == [1]


def test_end_to_end_from_migration_to_report(spark, tillbook, tmp_path, warehouse):
    flat_path = tmp_path / "flat.parquet"
    feed_path = tmp_path / "feed.parquet"
    output_path = tmp_path / "report"
    write_parquet(
        flat_path, [fact(1), fact(1), fact(2, order_date=day(1))], FACT_SCHEMA
    )
    write_parquet(
        feed_path,
        [staged_row(1, 2, order_date=str(day(1)), quantity=7), staged_row(2, 3)],
        FEED_SCHEMA,
    )
    write_csv(tmp_path / "landing" / "a.csv", csv_line(4))
    steps = [
        ("migrate", {"source": flat_path}),
        ("load-feed", {"source": feed_path}),
        ("upsert", {"source": feed_path}),
        ("backfill", {"source": flat_path, "first": day(1), "last": day(1)}),
        ("watch", {"source": tmp_path / "landing"}),
        (
            "load-ungated",
            {"source": write_csv(tmp_path / "twice.csv", csv_line(5), csv_line(5))},
        ),
        ("compact", {}),
        ("audit-layout", {}),
    ]
    for command, options in steps:
        assert tillbook(command, target=warehouse.root, **options) == cli.OK, command

    assert (
        tillbook(
            "report", "daily_performance", target=warehouse.root, output=output_path
        )
        == cli.OK
    )
    report = values(
        spark.read.parquet(str(output_path)), "order_date", "order_count", "net_sales"
    )
    assert report == [(day(0), 4, 40), (day(1), 1, 10)]


def test_day_and_category_total_commands_print_results(
    spark, tillbook, warehouse, capsys
):
    warehouse.facts.create(
        make_facts_df(spark, [fact(111), fact(222, 7, order_date=day(1))])
    )
    assert tillbook("day", target=warehouse.root, date=day(1)) == cli.OK
    assert (
        tillbook("category-total", target=warehouse.root, category="Gadgets") == cli.OK
    )
    stdout = capsys.readouterr().out
    assert "222" in stdout and "111" not in stdout and "80.00" in stdout


def test_query_and_stream_commands_print_results(
    tillbook, awkward_dir, warehouse, capsys
):
    feed_path = f"{awkward_dir}/order_feed.parquet"
    assert tillbook("query", "table_profile", source=awkward_dir) == cli.OK
    assert (
        tillbook("stream", "quality_windows", source=feed_path, target=warehouse.root)
        == cli.OK
    )
    stdout = capsys.readouterr().out
    assert "unique_orders" in stdout and "hour_start" in stdout
