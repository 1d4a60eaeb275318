"""Exact substring deduplication: remove long byte strings that occur in an earlier document.

``anchors`` filters the corpus to candidate passages and routes them so that tasks can run
independently. Each task shards its passages round-robin, builds each shard's Burrows-Wheeler
transform and merges the transforms. An interval of merged suffixes with a long common prefix is one
duplicate substring, which is kept only in the document with the smallest id in the interval.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    length,
    lit,
    lpad,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tillbook.llm import bwt
from tillbook.llm.anchors import find_candidate_passages
from tillbook.llm.batches import (
    slice_by_size,
    flatten_bytes,
    run_offsets,
    rebatch_by_group,
)
from tillbook.llm.columns import utf8_bytes
from tillbook.llm.settings import eager_shuffle_cleanup, use_small_arrow_batches
from tillbook.skew import lookup_join, shuffle_join
from tillbook.sources.scratch import materialize, staged

MIN_BYTES = 50

_NUM_SHARDS = 4
_MERGE_BYTES = 96 << 10
_SPANS_TYPE = "array<struct<start:long,end:long>>"
_ROW, _RESULT = "_repeats_row", "_repeats_result"


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, max_route_bytes: int = 4 << 20
) -> DataFrame:
    """Add ``removed``, the maximal duplicate spans in ``text``, and ``kept``, the remaining bytes.

    A byte is removed if it is part of a substring of ``min_bytes`` UTF-8 bytes that also occurs in
    a document with a smaller ``doc_id``. Spans are (start, end) byte offsets, and ``kept`` is
    binary because a span may end mid-character. Substrings are matched against the original input
    and never cross text boundaries.

    A null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. All rows and columns are preserved, except
    that existing ``removed`` and ``kept`` columns are overwritten. ``max_route_bytes`` bounds task
    memory and does not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    use_small_arrow_batches(documents.sparkSession)
    doc_id = col("doc_id").cast("long").alias("doc_id")
    text = utf8_bytes("text")
    version = xxhash64(text).alias("version")
    texts = documents.select(doc_id, version, text.alias("bytes")).dropna(
        subset="doc_id"
    )
    with eager_shuffle_cleanup(documents.sparkSession):
        passages = find_candidate_passages(texts, min_bytes)
        spans = _find_repeated_spans(passages, min_bytes, max_route_bytes)
    remove_spans_udf = arrow_udf(
        _remove_spans, f"struct<removed:{_SPANS_TYPE},kept:binary>"
    )
    return (
        documents.withColumn(_ROW, struct(doc_id, version))
        .join(spans.toDF(_ROW, _RESULT).hint("merge"), _ROW, "left")
        .withColumn(_RESULT, remove_spans_udf(text, _RESULT))
        .withColumns({name: col(_RESULT)[name] for name in ("removed", "kept")})
        .drop(_ROW, _RESULT)
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def _find_repeated_spans(
    passages: DataFrame, window: int, max_route_bytes: int
) -> DataFrame:
    """Materialize each text's duplicate spans, keyed by (id, version). Spans may overlap.

    Identical passages are deduplicated and indexed once, under their smallest id.
    """
    key = unhex(sha2(concat(utf8_bytes(lpad(F.hex("route"), 16, "0")), "passage"), 224))
    distinct_passages = passages.groupBy("route", "passage").agg(
        F.min("doc_id").alias("first_id")
    )
    with staged(distinct_passages.withColumn("key", key)) as distinct_passages:
        passage_repeats = _find_passage_repeats(
            distinct_passages, window, max_route_bytes
        )
        with staged(passage_repeats) as passage_repeats:
            start = col("start")
            size = length("passage").alias("size")
            occurrences = passages.select(
                "doc_id", "version", start, size, key.alias("key")
            )
            full_span = array(_span(lit(0), col("size")))
            duplicate_spans = when(
                col("doc_id") > col("first_id"), full_span
            ).otherwise(col("spans"))
            return materialize(
                lookup_join(occurrences, passage_repeats, ["key"])
                .withColumn("span", explode(duplicate_spans))
                .groupBy(struct("doc_id", "version").alias("row"))
                .agg(
                    collect_list(
                        _span(start + col("span.start"), start + col("span.end"))
                    ).alias("spans")
                )
            )


def _find_passage_repeats(
    distinct_passages: DataFrame, window: int, max_route_bytes: int
) -> DataFrame:
    """Return each passage's ``key``, ``first_id`` and the ``spans`` found in earlier documents."""
    oversized_routes = materialize(
        distinct_passages.groupBy("route")
        .agg(F.sum(length("passage")).alias("bytes"))
        .filter(col("bytes") > max_route_bytes)
        .select("route")
    )
    # Merging costs far more per byte than shuffling, so Spark must not coalesce these partitions.
    num_partitions = int(
        distinct_passages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bwt_repeats = (
        lookup_join(distinct_passages, oversized_routes, ["route"], "left_anti")
        .repartition(num_partitions, "route")
        .sortWithinPartitions("route")
        .mapInArrow(
            partial(_merge_routes, window=window),
            f"key binary, first_id long, spans {_SPANS_TYPE}",
        )
    )
    if oversized_routes.isEmpty():
        return bwt_repeats
    fallback_passages = lookup_join(
        distinct_passages, oversized_routes, ["route"], "left_semi"
    ).repartition(num_partitions, "key")
    return bwt_repeats.unionByName(_find_repeats_by_window(fallback_passages, window))


def _find_repeats_by_window(passages: DataFrame, window: int) -> DataFrame:
    """Find duplicate spans by grouping on sliding windows, for routes too large for one task."""
    offset = col("at")
    windows = passages.select(
        "key",
        "first_id",
        "passage",
        explode(sequence(lit(0), length("passage") - window)).alias("at"),
    ).select(
        "key",
        "first_id",
        offset,
        substring("passage", offset + 1, window).alias("window"),
    )
    min_doc_ids = windows.groupBy("window").agg(F.min("first_id").alias("owner"))
    duplicate_span = when(
        col("owner") < col("first_id"), _span(offset, offset + window)
    )
    return (
        shuffle_join(windows, min_doc_ids, ["window"])
        .groupBy("key", "first_id")
        .agg(collect_list(duplicate_span).alias("spans"))
    )


def _merge_routes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate spans in route-sorted passages, batching whole routes to fit the CPU cache."""
    for batch, route_offsets in rebatch_by_group(batches, "route"):
        route_bytes = np.add.reduceat(
            pc.binary_length(batch["passage"]).to_numpy(), route_offsets[:-1]
        )
        for route_slice in slice_by_size(route_bytes, _MERGE_BYTES):
            yield _merge_shards(
                batch[
                    route_offsets[route_slice.start] : route_offsets[route_slice.stop]
                ],
                window,
            )


def _merge_shards(passages: pa.RecordBatch, window: int) -> pa.RecordBatch:
    shard_ids = np.arange(len(passages)) % _NUM_SHARDS
    passages = passages.take(np.argsort(shard_ids, stable=True))
    data, offsets = flatten_bytes(passages["passage"])
    shard_offsets = offsets[run_offsets(np.sort(shard_ids))]
    transforms = [
        bwt.transform(data[start:end]) for start, end in pairwise(shard_offsets)
    ]

    byte_to_passage = np.repeat(
        np.arange(len(passages), dtype=np.int32), np.diff(offsets)
    )
    has_full_window = np.arange(len(data)) + window <= offsets[1:][byte_to_passage]
    suffixes, intervals = bwt.find_repeated_intervals(
        transforms, has_full_window, window
    )
    doc_ids = passages["first_id"].to_numpy()[byte_to_passage[suffixes]]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, intervals[:-1]), np.diff(intervals)
    )

    duplicate_positions = np.sort(suffixes[min_doc_ids < doc_ids])
    runs = run_offsets(duplicate_positions - np.arange(len(duplicate_positions)))
    starts = duplicate_positions[runs[:-1]]
    ends = duplicate_positions[runs[1:] - 1] + window
    passage_starts = offsets[byte_to_passage[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - passage_starts, ends - passage_starts], ["start", "end"]
    )
    spans = pa.ListArray.from_arrays(starts.searchsorted(offsets), spans)
    return passages.select(["key", "first_id"]).append_column("spans", spans)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans, and return them with the remaining bytes."""
    flat_spans = spans.flatten()
    span_iter = zip(
        flat_spans.field("start").to_numpy().tolist(),
        flat_spans.field("end").to_numpy().tolist(),
    )

    def remove_from_text(
        text: bytes, span_count: int
    ) -> tuple[list[tuple[int, int]], bytes]:
        merged_spans: list[tuple[int, int]] = []
        for start, end in sorted(next(span_iter) for _ in range(span_count)):
            if merged_spans and start <= merged_spans[-1][1]:
                merged_spans[-1] = merged_spans[-1][0], max(end, merged_spans[-1][1])
            else:
                merged_spans.append((start, end))
        gaps = pairwise([(0, 0), *merged_spans, (len(text), len(text))])
        return merged_spans, b"".join(text[end:start] for (_, end), (start, _) in gaps)

    span_counts = spans.value_lengths().fill_null(0).to_pylist()
    results = [
        remove_from_text(text.as_py(), count) for text, count in zip(texts, span_counts)
    ]
    return pa.array(results, pa.struct({"removed": spans.type, "kept": pa.binary()}))
