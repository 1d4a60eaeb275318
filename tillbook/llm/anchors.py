"""Find candidate duplicate passages across documents and give potential matches one routing key.

A window is a substring of the minimum match length. Its anchor is the minimum hash of its k-grams
(winnowing: Schleimer et al., 2003). Identical windows have identical anchors, so a window whose
anchor occurs in no other document cannot be a duplicate, and grouping windows by anchor loses no
matches. Adjacent windows usually share an anchor, so only one small record is shuffled per span of
consecutive windows.

A rare anchor is routed by the location of its first occurrence, which keeps a long duplicate
contiguous. A hot (frequent) anchor gets its own routing key, which avoids the skew of routing every
copy of a heavily duplicated document to one partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod

from tillbook.llm.batches import (
    to_binary_array,
    slice_by_size,
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
    expand_ranges,
    slice_texts,
)
from tillbook.sources.scratch import materialize, staged

# A span of consecutive windows sharing an anchor. A record with zero windows marks a hot anchor.
_SPAN_FIELDS = [("doc_id", "<i8"), ("start", "<u4"), ("windows", "<u2")]
_TAGGED_SPAN_DTYPE = np.dtype([("tag", "<u4"), *_SPAN_FIELDS])
_ROUTED_SPAN_DTYPE = np.dtype([("route", "<i8"), *_SPAN_FIELDS])

_HOT_ANCHOR_THRESHOLD = 16
_MAX_SPAN_WINDOWS = 1 << 14
_BUCKET_BYTES = 4 << 20
_SLICE_BYTES = 4 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_candidate_passages(texts_df: DataFrame, window: int) -> DataFrame:
    """Materialize candidate duplicate passages of ``texts_df`` (``doc_id``, ``version``, ``bytes``).

    The result has ``doc_id``, ``version``, ``start``, ``route`` and ``passage``. If two documents
    share a window, all its occurrences lie within passages with the same ``route``.
    """
    total_bytes = texts_df.agg(F.sum(length("bytes"))).first()[0] or 0
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    buckets = _next_prime(max(parallelism, total_bytes // _BUCKET_BYTES))

    def find_shared_spans(table: pa.Table) -> pa.Table:
        return _pack_by_document_bucket(_route_shared_spans(table), buckets)

    def extract_bucket_passages(
        documents: pa.Table, packed_spans: pa.Table
    ) -> pa.Table:
        return _extract_passages(documents, packed_spans, window)

    assign_span_buckets = partial(_bucket_spans, window=window, buckets=buckets)
    shared_spans_df = (
        texts_df.select("doc_id", "bytes")
        .mapInArrow(
            assign_span_buckets, "bucket long, is_routed boolean, records binary"
        )
        .groupBy("bucket", "is_routed")
        .applyInArrow(find_shared_spans, "home long, records binary")
    )
    with staged(shared_spans_df) as shared_spans_df:
        return materialize(
            texts_df.withColumn("home", pmod("doc_id", lit(buckets)))
            .groupBy("home")
            .cogroup(shared_spans_df.groupBy("home"))
            .applyInArrow(
                extract_bucket_passages,
                "doc_id long, version long, start long, route long, passage binary",
            )
        )


def _next_prime(minimum: int) -> int:
    """Return the smallest prime >= ``minimum``. A prime modulus avoids skew from patterned IDs."""
    return next(
        n
        for n in count(max(minimum, 2))
        if all(n % d for d in range(2, math.isqrt(n) + 1))
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> 32
    return values


def _compute_window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum k-gram hash for each window of ``data``, with k about half a window."""
    word_hashes = _mix_hashes(np.ndarray(len(data) - 7, "<u8", data, strides=1))
    hashes, hashed_bytes = word_hashes, 8
    while 2 * (hashed_bytes + 8) <= window:
        hashes = hashes[:-8] * _HASH_MULTIPLIER + word_hashes[hashed_bytes:]
        hashed_bytes += 8
    kgrams_covered = 1
    kgrams_per_window = window - hashed_bytes + 1
    while kgrams_covered < kgrams_per_window:
        step = min(kgrams_covered, kgrams_per_window - kgrams_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        kgrams_covered = kgrams_covered + step
    return hashes


def _extract_spans(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the span records and their anchors for a batch of texts."""
    data, offsets = flatten_bytes(batch["bytes"])
    window_count = max(0, len(data) - window + 1)
    is_span_start = np.zeros(len(data) + 1, bool)
    is_span_start[offsets] = is_span_start[np.maximum(offsets - window + 1, 0)] = True
    is_span_start[::_MAX_SPAN_WINDOWS] = True
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, window_count, _MAX_SPAN_WINDOWS):
        window_anchors = _compute_window_anchors(
            data[chunk_start : chunk_start + _MAX_SPAN_WINDOWS + window - 1], window
        )
        start_mask = is_span_start[chunk_start : chunk_start + len(window_anchors)]
        start_mask[1:] |= window_anchors[1:] != window_anchors[:-1]
        anchors.append(window_anchors.take(np.flatnonzero(start_mask)))

    starts = np.flatnonzero(is_span_start[:window_count])
    row_idx = np.repeat(np.arange(len(batch)), np.diff(starts.searchsorted(offsets)))
    in_bounds_idx = np.flatnonzero(starts + window <= offsets[row_idx + 1])
    spans = np.zeros(len(in_bounds_idx), _TAGGED_SPAN_DTYPE)
    spans["doc_id"] = batch["doc_id"].to_numpy()[row_idx[in_bounds_idx]]
    spans["start"] = (starts - offsets[row_idx])[in_bounds_idx]
    spans["windows"] = np.diff(starts, append=window_count)[in_bounds_idx]
    return spans, _mix_hashes(np.concatenate(anchors)[in_bounds_idx])


def _pack_by_key(records: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return distinct keys, each with its records as one binary value. ``keys`` must be sorted."""
    offsets = run_offsets(keys)
    return keys[offsets[:-1]].astype(np.int64), to_binary_array(records, offsets)


def _bucket_spans(
    batches: Iterable[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Assign each span to a bucket by its anchor hash.

    If an anchor is already hot within an input slice, its spans are routed map-side and emitted
    separately; only a single marker record is sent to the anchor's bucket.
    """
    for batch in batches:
        for row_slice in slice_texts(batch["bytes"], _SLICE_BYTES):
            spans, anchors = _extract_spans(batch[row_slice], window)
            keys = ((anchors >> 32) * buckets >> 32 << 32) | (anchors & 0xFFFFFFFF)
            sort_idx = np.argsort(keys)
            spans, keys = spans.take(sort_idx), keys[sort_idx]
            spans["tag"] = keys

            offsets = run_offsets(keys)
            span_counts = np.diff(offsets)
            is_hot = np.repeat(span_counts > _HOT_ANCHOR_THRESHOLD, span_counts)
            routed_spans = _with_routes(spans.compress(is_hot), keys[is_hot])
            routed_groups = _pack_by_key(
                routed_spans,
                np.full(len(routed_spans), batch["doc_id"][row_slice.start].as_py()),
            )
            marker_idx = offsets[:-1][span_counts > _HOT_ANCHOR_THRESHOLD]
            spans["windows"][marker_idx], is_hot[marker_idx] = 0, False
            tagged_groups = _pack_by_key(spans.compress(~is_hot), keys[~is_hot] >> 32)
            for is_routed, (bucket_ids, packed) in (
                (False, tagged_groups),
                (True, routed_groups),
            ):
                flags = np.full(len(bucket_ids), is_routed)
                yield pa.record_batch(
                    {"bucket": bucket_ids, "is_routed": flags, "records": packed}
                )


def _with_routes(spans: np.ndarray, routes: np.ndarray) -> np.ndarray:
    routed_spans = spans.astype(_ROUTED_SPAN_DTYPE)
    routed_spans["route"] = routes.view(np.int64)
    return routed_spans


def _route_shared_spans(bucket: pa.Table) -> np.ndarray:
    """Return a bucket's spans whose anchor is hot or shared across documents, with routing keys."""
    data, _ = flatten_bytes(bucket["records"])
    if bucket["is_routed"][0].as_py():
        return data.view(_ROUTED_SPAN_DTYPE)
    spans = data.view(_TAGGED_SPAN_DTYPE)
    sorted_keys = np.sort(
        spans["tag"].astype(np.uint64) << 32 | np.arange(len(spans), dtype="u8")
    )
    span_counts = np.diff(run_offsets(sorted_keys >> 32))
    duplicate_idx = sorted_keys[np.repeat(span_counts > 1, span_counts)].astype(
        np.uint32
    )
    spans, span_counts = spans.take(duplicate_idx), span_counts[span_counts > 1]

    def aggregate_over_anchor(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(
            reducer.reduceat(values, lengths_to_offsets(span_counts)[:-1]), span_counts
        )

    doc_ids = spans["doc_id"]
    chunk_idx = spans["start"] // _MAX_SPAN_WINDOWS
    first_doc_id = aggregate_over_anchor(np.minimum, doc_ids)
    first_chunk_idx = aggregate_over_anchor(
        np.minimum, np.where(doc_ids == first_doc_id, chunk_idx, 2**32 - 1)
    )
    first_occurrence_route = _mix_hashes(first_doc_id.view(np.uint64)) + first_chunk_idx
    anchor_route = spans["tag"].astype(np.uint64) | bucket["bucket"][0].as_py() << 32
    has_hot_marker = aggregate_over_anchor(np.minimum, spans["windows"]) == 0
    is_hot = has_hot_marker | np.repeat(
        span_counts > _HOT_ANCHOR_THRESHOLD, span_counts
    )
    is_shared = has_hot_marker | (
        aggregate_over_anchor(np.maximum, doc_ids) > first_doc_id
    )
    routed_spans = _with_routes(
        spans, np.where(is_hot, anchor_route, first_occurrence_route)
    )
    return routed_spans.compress(is_shared & (spans["windows"] > 0))


def _pack_by_document_bucket(spans: np.ndarray, buckets: int) -> pa.Table:
    bucket_ids = spans["doc_id"] % buckets
    sort_idx = np.lexsort((spans["doc_id"], bucket_ids))
    return pa.table(
        list(_pack_by_key(spans.take(sort_idx), bucket_ids[sort_idx])),
        ["home", "records"],
    )


def _extract_passages(
    documents: pa.Table, packed_spans: pa.Table, window: int
) -> pa.Table:
    """Extract the text of each routed span, merging adjacent spans with the same routing key."""
    documents = documents.sort_by([("doc_id", "ascending"), ("version", "ascending")])
    doc_ids = documents["doc_id"].to_numpy()
    versions = documents["version"].to_numpy()
    data, offsets = flatten_bytes(documents["bytes"])

    spans = flatten_bytes(packed_spans["records"])[0].view(_ROUTED_SPAN_DTYPE)
    spans = spans.take(np.lexsort((spans["start"], spans["doc_id"])))
    starts = spans["start"].astype(np.int64)
    window_offsets = lengths_to_offsets(spans["windows"])
    boundaries = run_offsets(
        spans["doc_id"],
        spans["route"],
        starts - window_offsets[:-1],
        starts // _MAX_SPAN_WINDOWS,
    )
    passages, lengths = (
        spans[boundaries[:-1]],
        np.diff(window_offsets[boundaries]) + window - 1,
    )

    # Spans have a doc_id but no version, so extract each passage from every version of that ID.
    distinct_idx = run_offsets(doc_ids, versions)[:-1]
    first_version_idx = doc_ids[distinct_idx].searchsorted(passages["doc_id"], "left")
    version_counts = (
        doc_ids[distinct_idx].searchsorted(passages["doc_id"], "right")
        - first_version_idx
    )
    row_idx, passages = distinct_idx[
        expand_ranges(first_version_idx, version_counts)
    ], np.repeat(passages, version_counts)
    byte_offsets = offsets[row_idx] + passages["start"]
    lengths = np.minimum(
        np.repeat(lengths, version_counts), offsets[row_idx + 1] - byte_offsets
    )
    row_idx, passages, byte_offsets, lengths = (
        x[lengths >= window] for x in (row_idx, passages, byte_offsets, lengths)
    )

    passage_chunks = [
        to_binary_array(
            data[expand_ranges(byte_offsets[row_slice], lengths[row_slice])],
            lengths_to_offsets(lengths[row_slice]),
        )
        for row_slice in slice_by_size(lengths, _SLICE_BYTES)
    ]
    return pa.table(
        {
            "doc_id": doc_ids[row_idx],
            "version": versions[row_idx],
            "start": passages["start"].astype(np.int64),
            "route": np.ascontiguousarray(passages["route"]),
            "passage": pa.chunked_array(passage_chunks, pa.binary()),
        }
    )
