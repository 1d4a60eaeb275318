"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets between them. Null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``items`` between two neighbouring offsets."""
    byte_offsets = ((offsets - offsets[0]) * items.itemsize).astype(np.int32)
    data = np.ascontiguousarray(items[offsets[0] : offsets[-1]]).view(np.uint8)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where stretches of these lengths begin when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, followed by the number of rows."""
    is_border = np.ones(len(keys[0]) + 1, bool)
    is_border[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_border)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all stretches ``start`` to ``start + length``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut items into runs whose sizes add up to less than ``limit`` plus their last item."""
    borders = run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return [slice(start, stop) for start, stop in pairwise(borders.tolist())]


def slice_texts(texts: pa.Array | pa.ChunkedArray, limit: int) -> list[slice]:
    """Cut texts into runs of about ``limit`` bytes, which bounds the memory of array code."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Whether each byte is anything but ASCII white space."""
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and end of each word in texts that lie end to end."""
    in_word = is_word_byte(data)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[offsets] = False
    return (
        np.flatnonzero(in_word & ~joined[:-1]),
        np.flatnonzero(in_word & ~joined[1:]) + 1,
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Re-cut batches sorted by ``key`` so that none splits a group; each with its group offsets.

    The caller must have bounded the size of the groups.
    """
    unfinished = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*unfinished, batch])
        offsets = run_offsets(batch[key].to_numpy())
        if len(offsets) > 2:
            yield batch.slice(0, offsets[-2]), offsets[:-1]
        unfinished = [batch.slice(offsets[-2])]
    for batch in unfinished:
        yield batch, np.array([0, len(batch)])
