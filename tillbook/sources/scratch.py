"""Scratch tables in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage, outlives any executor and tells the planner its true size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.sources.filesystem import Location, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
        folder = context.getCheckpointDir()
    return Location(spark, folder)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = ManagedFolder(get_shared_folder(spark), f"tillbook-{purpose}")
    folder.discard_at_exit()
    return folder.path


def materialize(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Materialize ``rows`` in a scratch table that is deleted when the application exits.

    The table is read back with ``schema`` if one is given.
    """
    return _write_and_read(
        rows, create_scratch_folder(rows.sparkSession, "rows"), schema or rows.schema
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block."""
    with ManagedFolder(
        get_shared_folder(rows.sparkSession), "tillbook-staged"
    ) as folder:
        yield _write_and_read(rows, folder.path, rows.schema)


def _write_and_read(rows: DataFrame, folder: str, schema: StructType) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)
