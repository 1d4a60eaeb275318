"""Test the fact table's layout and its recovery from failed or interrupted writes."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructType

from tests.builders import (
    list_data_files,
    day,
    fact,
    make_facts_df,
    values,
    write_parquet,
)
from tillbook.schemas import FACT_SCHEMA, required
from tillbook.session import temporary_settings
from tillbook.sources import layout, scratch
from tillbook.sources.fact_table import FactTable
from tillbook.sources.filesystem import Location
from tillbook.sources.tables import BatchLog, VersionedTable

ROWS = [
    fact(1, category="B", store_id="S1"),
    fact(2, category="A", store_id="S2"),
    fact(3, category="B", store_id="S3"),
    fact(4, order_date=day(1)),
    fact(5, order_date=day(2)),
]
ID_SCHEMA = StructType(required(id=LongType()))


@pytest.fixture
def table(spark, warehouse):
    warehouse.facts.create(make_facts_df(spark, ROWS))
    return warehouse.facts


def verdict(table):
    return (
        layout.audit_layouts(table.spark, {"table": table.location.path})
        .first()
        .verdict
    )


def test_append_preserves_existing_rows_and_layout(spark, table):
    table.append(make_facts_df(spark, [fact(6, category="Z"), fact(7, category="A")]))
    assert values(table.read_checked(), "order_id") == [1, 2, 3, 4, 5, 6, 7]
    assert verdict(table) == layout.OK


def test_null_in_required_column_fails_entire_append(spark, table):
    files_before = list_data_files(table.location)
    with pytest.raises(Exception, match="required column store_id is null"):
        table.append(make_facts_df(spark, [fact(6), fact(7, store_id=None)]))
    table.append(make_facts_df(spark, []))
    assert list_data_files(table.location) == files_before


def test_append_does_not_commit_orphaned_task_output(spark, table):
    task_output = (
        "_temporary/0/task_202607010000_0001_m_000000/order_date=2026-07-01/x.parquet"
    )
    write_parquet(Path(table.location.path, task_output), [fact(6)], FACT_SCHEMA)
    table.append(make_facts_df(spark, [fact(6)]))
    assert values(table.read(), "order_id") == [1, 2, 3, 4, 5, 6]


def test_read_day_scans_only_requested_partition(table):
    day_df = table.read_day(day(1))
    assert values(day_df, "order_id", "order_date") == [(4, day(1))]
    assert all(f"order_date={day(1)}" in path for path in day_df.inputFiles())
    assert table.read_day(day(9)).isEmpty()


def test_date_filter_prunes_partitions(table, capsys):
    table.read().filter(col("order_date") == day(1)).explain("formatted")
    (filters,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in line
    ]
    assert str(day(1)) in filters


def test_large_partition_is_written_by_multiple_tasks(spark, warehouse):
    columns = {name: lit(value) for name, value in fact(0).items()}
    facts_df = spark.range(0, 40_000, numPartitions=8).withColumns(
        columns | {"order_id": F.hash("id")}
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        warehouse.facts.append(facts_df)
    assert len(list_data_files(warehouse.facts.location)) >= 4


def test_duplicates_of_one_order_are_written_by_multiple_tasks(
    spark, warehouse, as_if_large
):
    columns = {name: lit(value) for name, value in fact(1).items()}
    warehouse.facts.append(spark.range(0, 900, numPartitions=9).withColumns(columns))
    assert len(list_data_files(warehouse.facts.location)) >= 4
    assert warehouse.facts.read_checked().count() == 900


@pytest.mark.parametrize(
    "partitions, order, expected",
    [
        (["order_date"], ["category", "store_id"], layout.OK),
        (["order_date"], ["store_id", "category"], layout.WRONG_CLUSTERING),
        (["store_id"], ["category"], layout.WRONG_PARTITION),
        (["order_date", "category"], ["store_id"], layout.WRONG_PARTITION),
        ([], ["category", "store_id"], layout.UNPARTITIONED),
    ],
)
def test_externally_written_table_layout_is_validated_from_files(
    spark, tmp_path, partitions, order, expected
):
    table = FactTable(spark, str(tmp_path / "table"))
    assert verdict(table) == layout.MISSING
    facts_df = (
        make_facts_df(spark, ROWS).coalesce(1).sortWithinPartitions(*partitions, *order)
    )
    facts_df.write.partitionBy(*partitions).parquet(table.location.path)

    assert values(layout.audit_layouts(spark, {"t": table.location.path})) == [
        ("t", expected, 5)
    ]
    if expected == layout.OK:
        assert table.read_checked().count() == 5
    else:
        with pytest.raises(layout.LayoutError, match=expected):
            table.read_checked()


def test_replace_days_can_empty_partition_and_leaves_others_unchanged(spark, table):
    untouched_files = {
        path for path in list_data_files(table.location) if str(day(2)) in str(path)
    }
    table.replace_days(table.read().filter("order_id = 2"), [day(0), day(1)])
    assert values(table.read_checked(), "order_id") == [2, 5]
    assert untouched_files <= list_data_files(table.location)
    assert not (table.location / "_rewrites").entries()


def test_replace_days_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError):
        table.replace_days(make_facts_df(spark, [fact(9, order_date=day(1))]), [day(0)])
    assert values(table.read(), "order_id") == [1, 2, 3, 4, 5]


def test_interrupt_between_partition_drop_and_replace_loses_no_data(spark, table):
    def drop_partition_and_interrupt(*_):
        shutil.rmtree(Path(table.location.path, f"order_date={day(0)}"))
        raise KeyboardInterrupt

    with mock.patch.object(table, "_swap", drop_partition_and_interrupt), pytest.raises(
        KeyboardInterrupt
    ):
        table.replace_days(table.read().filter("order_id IN (1, 2)"), [day(0), day(1)])

    reopened_table = FactTable(spark, table.location.path)
    assert values(reopened_table.read(), "order_id") == [1, 2, 5]
    assert values(reopened_table.read_day(day(0)), "order_id") == [1, 2]
    reopened_table.append(make_facts_df(spark, [fact(6)]))
    assert values(spark.read.parquet(table.location.path), "order_id") == [1, 2, 5, 6]


def test_interrupt_after_partial_partition_swap_loses_no_data(spark, table):
    original_move_entries = Location.move_entries

    def move_one_partition_and_interrupt(folder, names, target):
        if folder.name != "rows":
            return original_move_entries(folder, names, target)
        original_move_entries(folder, sorted(names)[:1], target)
        raise KeyboardInterrupt

    with mock.patch.object(Location, "move_entries", move_one_partition_and_interrupt):
        with pytest.raises(KeyboardInterrupt):
            table.replace_days(
                table.read().filter("order_id IN (2, 4)"), [day(0), day(1)]
            )
    assert values(table.read(), "order_id", "order_date") == [
        (2, day(0)),
        (4, day(1)),
        (5, day(2)),
    ]
    table.finish_rewrites()
    assert values(spark.read.parquet(table.location.path), "order_id") == [2, 4, 5]


def test_file_is_revalidated_only_when_modified(table):
    table.read_checked()
    with mock.patch.object(layout, "file_clustering", side_effect=AssertionError):
        table.read_checked()

    validated_file = Path(table.location.path, min(list_data_files(table.location)))
    validated_file.with_name(f".{validated_file.name}.crc").unlink()
    write_parquet(validated_file, ROWS[:3], FACT_SCHEMA)
    with pytest.raises(layout.LayoutError, match=layout.WRONG_CLUSTERING):
        table.read_checked()


def test_clustering_is_validated_regardless_of_file_name(table):
    unsorted_file = Path(
        table.location.path, f"order_date={day(0)}", "clustered-0.parquet"
    )
    write_parquet(unsorted_file, ROWS[:3], FACT_SCHEMA)
    with pytest.raises(layout.LayoutError, match=layout.WRONG_CLUSTERING):
        table.read_checked()


def test_batch_log_reads_only_last_successful_attempt_of_each_batch(spark, warehouse):
    log = BatchLog(warehouse.root, ID_SCHEMA)
    log.write(0, spark.range(1))
    log.write(1, spark.range(10, 12))
    log.write(1, spark.range(20, 21))
    with pytest.raises(Exception, match="required column"):
        log.write(1, spark.range(1).selectExpr("NULL AS id"))
    assert values(log.read(), "id") == [0, 20]
    assert values(log.read(before=1), "id") == [0]


def test_batch_log_tiered_compaction_does_not_lose_or_duplicate_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(BatchLog, "MERGE_AFTER", 2)
    log = BatchLog(warehouse.root, ID_SCHEMA, sorted_by="id")
    dirs_after_batch = {}
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 6, 7, 7):
        log.write(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
        assert values(log.read(before=batch_id), "id") == list(range(batch_id))
        dirs_after_batch[batch_id] = {
            Path(path).parent for path in log.read().inputFiles()
        }
    assert values(log.read(), "id") == list(range(8))
    assert log.numbers() == [3, 5, 6, 7]
    # Compacting batches 4 and 5 must not rewrite the directory holding batches 0 to 3.
    assert len(dirs_after_batch[4] & dirs_after_batch[7]) == 1


def test_old_versions_are_removed_only_by_the_run_that_wrote_them(spark, warehouse):
    VersionedTable(warehouse.root, ID_SCHEMA).write(0, spark.range(1))
    versioned_table = VersionedTable(warehouse.root, ID_SCHEMA)
    for version in range(1, 6):
        versioned_table.write(version, spark.range(version, version + 1))
    assert versioned_table.numbers() == [0, 3, 4, 5]
    assert values(versioned_table.read(), "id") == [5]


def test_staged_data_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        path = staged_df.inputFiles()[0].removeprefix("file://")
        assert path.startswith(
            scratch.get_shared_folder(spark).path.removeprefix("file:")
        )
        assert staged_df.count() == 3
    assert not Path(path).exists()


def test_local_session_defaults_to_temp_checkpoint_dir(tmp_path):
    context = mock.Mock(
        master="local[2]", **{"getCheckpointDir.side_effect": [None, "chosen"]}
    )
    with mock.patch("tempfile.mkdtemp", return_value=str(tmp_path)):
        folder = scratch.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=context)
        )
    context.setCheckpointDir.assert_called_once_with(str(tmp_path))
    assert folder.path == "chosen"


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
