"""Load, check, repair and report on a warehouse of orders.

The exit status is 0 on success, 1 if a job failed, 2 for a wrong command line and 3 if the job
ran but rejected some of its input.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import reports
from tillbook.plans import feed_load, maintenance
from tillbook.plans.gate import validate_files
from tillbook.plans.load import load_orders
from tillbook.plans.reports import REPORTS
from tillbook.plans.retries import SUCCESS, RetryPolicy
from tillbook.plans.summaries import refresh_summaries
from tillbook.plans.ungated_load import load_without_gate
from tillbook.queries.catalogue import catalogue
from tillbook.schemas import FACT_SCHEMA, FEED_SCHEMA
from tillbook.session import build_session
from tillbook.sources import layout
from tillbook.sources.order_files import list_order_files
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.file_load import FileLoad
from tillbook.streaming.job import read_feed_stream
from tillbook.streaming.monitors import QualityWindows, StoreSilence
from tillbook.streaming.orders import LiveSummaries, NewOrders
from tillbook.streaming.visits import CustomerVisits

OK, FAILED, REJECTED = 0, 1, 3

log = logging.getLogger(__name__)

_FEED_STREAMS = {
    "new_orders": lambda house, folder: NewOrders(
        house.spark, folder, house.facts.read
    ),
    "summaries": lambda house, folder: LiveSummaries(house.spark, folder),
    "quality_windows": lambda house, folder: QualityWindows(house.spark, folder),
    "store_silence": lambda house, folder: StoreSilence(house.spark, folder),
    "customer_visits": lambda house, folder: CustomerVisits(house.spark, folder),
}


def load(spark: SparkSession, args: Namespace) -> int:
    """Validate order files, append their unseen orders and refresh the summaries."""
    policy = RetryPolicy(args.attempts, args.retry_delay)
    runs = load_orders(spark, args.source, args.target, policy)
    for run in runs:
        print(
            f"{run.status} {run.source}: {run.new_records} new of {run.source_records} records"
        )
    return OK if all(run.status == SUCCESS for run in runs) else REJECTED


def load_ungated(spark: SparkSession, args: Namespace) -> int:
    """Append the unseen orders of order files without the quality gate."""
    outcome = load_without_gate(spark, args.source, args.target)
    for table, rows in outcome.row_counts.items():
        print(f"{table}: {rows} rows")
    return REJECTED if outcome.refused else OK


def validate(spark: SparkSession, args: Namespace) -> int:
    """Count the errors in order files without loading them."""
    with ExitStack() as scratch:
        files = list_order_files(spark, args.source)
        _, verdicts = validate_files(spark, files, RetryPolicy(), scratch)
    for verdict in verdicts:
        print(
            f"{verdict.status} {verdict.file.name}: {verdict.records} records {verdict.errors}"
        )
    return REJECTED if any(verdict.refusal for verdict in verdicts) else OK


def load_feed(spark: SparkSession, args: Namespace) -> int:
    """Append a staged feed's valid, unseen orders and quarantine its invalid rows."""
    feed = spark.read.schema(FEED_SCHEMA).parquet(args.source)
    outcomes = feed_load.load_with_quarantine(feed, Warehouse(spark, args.target))
    outcomes.groupBy("outcome").count().show()
    return refresh(spark, args)


def upsert(spark: SparkSession, args: Namespace) -> int:
    """Merge a staged feed into the fact table, so that corrections replace stored orders."""
    feed = spark.read.schema(FEED_SCHEMA).parquet(args.source)
    feed_load.upsert_feed(feed, Warehouse(spark, args.target))
    return refresh(spark, args)


def migrate(spark: SparkSession, args: Namespace) -> int:
    """Create the fact table from a flat Parquet table, unless it exists."""
    print(
        maintenance.migrate_flat_table(
            spark, args.source, Warehouse(spark, args.target).facts
        )
    )
    return OK


def backfill(spark: SparkSession, args: Namespace) -> int:
    """Restore a range of days in the fact table from a flat Parquet table."""
    flat = spark.read.schema(FACT_SCHEMA).parquet(args.source)
    table = Warehouse(spark, args.target).facts
    maintenance.backfill_days(flat, table, args.first, args.last).filter(
        "replaced"
    ).show()
    return refresh(spark, args)


def compact(spark: SparkSession, args: Namespace) -> int:
    """Keep one row per order and rewrite each day into few, clustered files."""
    maintenance.dedupe_and_compact(Warehouse(spark, args.target).facts)
    return refresh(spark, args)


def refresh(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the four summary tables from the fact table."""
    warehouse = Warehouse(spark, args.target)
    refresh_summaries(warehouse.facts.read(), warehouse, warehouse.facts.version())
    return OK


def audit_layout(spark: SparkSession, args: Namespace) -> int:
    """Check row by row that the fact table is partitioned by day and clustered."""
    path = Warehouse(spark, args.target).facts.location.path
    audit = layout.audit_layouts(spark, {path: path}).first()
    print(f"{audit.verdict} {path}: {audit.row_count or 0} rows")
    return OK if audit.verdict == layout.OK else REJECTED


def watch(spark: SparkSession, args: Namespace) -> int:
    """Run the gated load on every delivery to a folder or a single path."""
    warehouse = Warehouse(spark, args.target)
    policy = RetryPolicy(args.attempts, args.retry_delay)
    job = FileLoad(
        f"{warehouse.root}/streams/file_load", args.source, warehouse, policy
    )
    rejected_before = job.rejected_files().count()
    job.watch(args.interval, args.files_per_batch)
    return REJECTED if job.rejected_files().count() > rejected_before else OK


def stream(spark: SparkSession, args: Namespace) -> int:
    """Run a streaming job on a folder in which staged orders arrive as Parquet."""
    warehouse = Warehouse(spark, args.target)
    job = _FEED_STREAMS[args.name](warehouse, f"{warehouse.root}/streams/{args.name}")
    feed = read_feed_stream(spark, args.source, args.files_per_batch)
    job.start(feed, args.interval).awaitTermination()
    return _output_result(job.read(), args)


def report(spark: SparkSession, args: Namespace) -> int:
    """Run a standard report on the warehouse."""
    warehouse = Warehouse(spark, args.target)
    if not warehouse.facts.exists():
        raise FileNotFoundError(f"no warehouse at {args.target}")
    return _output_result(REPORTS[args.name](warehouse), args)


def day(spark: SparkSession, args: Namespace) -> int:
    """Read the orders of one day."""
    return _output_result(Warehouse(spark, args.target).facts.read_day(args.date), args)


def category_total(spark: SparkSession, args: Namespace) -> int:
    """Sum the net sales of one category."""
    facts = Warehouse(spark, args.target).facts.read()
    return _output_result(reports.category_total(facts, args.category), args)


def query(spark: SparkSession, args: Namespace) -> int:
    """Run a ready-made query on a folder with the five input tables."""
    return _output_result(catalogue()[args.name].run(spark, args.source), args)


def _output_result(result: DataFrame, args: Namespace) -> int:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)
    return OK


_DATE = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "source": {"required": True, "help": "path or URI to read"},
    "target": {"required": True, "help": "path or URI of the warehouse"},
    "attempts": {
        "type": int,
        "default": RetryPolicy.attempts,
        "help": "tries per step",
    },
    "retry-delay": {
        "type": float,
        "default": RetryPolicy.delay_seconds,
        "metavar": "SECONDS",
    },
    "first": _DATE,
    "last": _DATE,
    "date": _DATE,
    "category": {"required": True, "help": "matched exactly"},
    "interval": {
        "help": "such as '1 minute'; without it, take what has arrived and stop"
    },
    "files-per-batch": {
        "type": int,
        "help": "the most new files that one micro-batch takes",
    },
    "output": {"help": "write the whole result to this new Parquet folder"},
    "rows": {
        "type": int,
        "default": 40,
        "help": "rows to print if there is no --output",
    },
}


def parse_args(argv: Sequence[str] | None) -> Namespace:
    """Parse a command line; ``command`` is the function that carries it out."""
    parser = ArgumentParser(prog="tillbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[..., int], *options: str, names: Sequence[str] = ()
    ) -> None:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        arguments = commands.add_parser(name, help=purpose, description=purpose)
        arguments.set_defaults(command=command)
        if names:
            arguments.add_argument(
                "name", choices=names, metavar="NAME", help=", ".join(names)
            )
        for option in options:
            arguments.add_argument(f"--{option}", **_OPTIONS[option])

    add(load, "source", "target", "attempts", "retry-delay")
    add(load_ungated, "source", "target")
    add(validate, "source")
    add(load_feed, "source", "target")
    add(upsert, "source", "target")
    add(migrate, "source", "target")
    add(backfill, "source", "target", "first", "last")
    add(compact, "target")
    add(refresh, "target")
    add(audit_layout, "target")
    streaming = ("source", "target", "interval", "files-per-batch")
    add(watch, *streaming, "attempts", "retry-delay")
    add(stream, *streaming, "output", "rows", names=list(_FEED_STREAMS))
    add(report, "target", "output", "rows", names=list(REPORTS))
    add(day, "target", "date", "output", "rows")
    add(category_total, "target", "category", "output", "rows")
    add(query, "source", "output", "rows", names=list(catalogue()))
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in a session of its own, which is stopped whatever happens."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(f"tillbook-{args.command.__name__}")
    try:
        return args.command(spark, args)
    except Exception:
        log.exception("%s failed", args.command.__name__)
        return FAILED
    finally:
        spark.stop()
