"""Partition a corpus into document id ranges with similar amounts of text.

Unlike Spark's sampled range partitioning, the boundaries depend only on the data.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    when,
)

from tillbook.llm.columns import byte_count
from tillbook.operators.ranking import with_running_totals
from tillbook.sources.scratch import staged

# Past this limit, ranges grow in size rather than number, which keeps the boundary list bounded.
_MAX_RANGES = 200_000
# A small corpus still gets this many ranges, unless they would be smaller than a megabyte.
_MIN_RANGES = 32
_MIN_RANGE_BYTES = 1 << 20


def compute_range_starts(documents: DataFrame, range_bytes: int) -> list[int]:
    """Return the first ``doc_id`` of each range of about ``range_bytes`` of text, ascending."""
    doc_sizes = (
        documents.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.sum(byte_count("text") + 1).alias("bytes"))
    )
    total_bytes = col("total_bytes")
    small_corpus_target = greatest(total_bytes / _MIN_RANGES, lit(_MIN_RANGE_BYTES))
    target_bytes = greatest(
        least(lit(range_bytes), small_corpus_target), total_bytes / _MAX_RANGES
    )
    range_count = greatest(F.round(total_bytes / target_bytes), lit(1))
    with staged(doc_sizes) as doc_sizes:
        starts = (
            with_running_totals(doc_sizes, ["doc_id"], ["bytes"])
            .groupBy(
                floor((col("running_bytes") - col("bytes")) / total_bytes * range_count)
            )
            .agg(F.min("doc_id").alias("start"))
        )
        return sorted(row.start for row in starts.collect())


def range_start(index: Column, starts: Sequence[int]) -> Column:
    """Return the first id of the range at ``index``, or null if the index is out of bounds."""
    return get(from_json(lit(json.dumps(list(starts))), "array<long>"), index)


def range_number(doc_id: Column, starts: Sequence[int]) -> Column:
    """Find the index of the range containing an id by binary search. Null ids map to range 0."""
    steps = [1 << power for power in reversed(range(max(1, len(starts).bit_length())))]

    def advance(index: Column, step: Column) -> Column:
        return when(
            range_start(index + step, starts) <= doc_id, index + step
        ).otherwise(index)

    return aggregate(lit(steps), lit(0), advance)
