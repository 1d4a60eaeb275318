"""Spark settings that reduce the disk and memory usage of corpus jobs without affecting results."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from tillbook.session import temporary_settings

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each write's shuffle files as soon as it finishes."""
    return temporary_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    A task holds several off-heap copies of each batch. The setting is not restored, because Spark
    reads it only when a returned DataFrame is evaluated.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, "4m")
