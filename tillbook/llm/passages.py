"""Split texts into passages and extract a language-agnostic feature vector for each passage."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
    word_spans,
)

PASSAGE_BYTES = 512

# Lower edges of the byte histogram bins: control codes around tab and line feed, each printable
# ASCII character, then UTF-8 continuation bytes and the lead bytes of 2, 3 and 4-byte characters.
_BYTE_BINS = np.array([0, 9, 10, 11, *range(32, 128), 0x80, 0xC0, 0xE0, 0xF0])
_WORD_LENGTH_BINS = 6
FEATURE_COUNT = len(_BYTE_BINS) + _WORD_LENGTH_BINS + 4

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PassageBags:
    """Passage ``features``, one row per passage, grouped into documents by ``offsets``."""

    features: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, doc_indices: np.ndarray) -> PassageBags:
        sizes = self.offsets[doc_indices + 1] - self.offsets[doc_indices]
        return PassageBags(
            self.features[expand_ranges(self.offsets[doc_indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-passage values by document."""
        return np.add.reduceat(values, self.offsets[:-1])

    def each(self, values: np.ndarray) -> np.ndarray:
        """Repeat each document's value for each of its passages."""
        return np.repeat(values, np.diff(self.offsets), axis=0)


def extract_passage_features(texts: pa.Array) -> PassageBags:
    """Split each text evenly into passages of up to ``PASSAGE_BYTES`` and compute their features.

    The features are the square roots of relative frequencies: of each byte class, of each word
    length, and of words that repeat the previous word, any word in the passage or a trigram in the
    document. An empty text yields one passage.
    """
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    passage_counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    passage_to_doc = np.repeat(np.arange(len(lengths)), passage_counts)
    index_in_doc = expand_ranges(np.zeros_like(passage_counts), passage_counts)
    starts = (
        offsets[passage_to_doc]
        + index_in_doc * lengths[passage_to_doc] // passage_counts[passage_to_doc]
    )
    boundaries = np.append(starts, len(data))
    sizes = np.diff(boundaries)

    flat_indices = np.repeat(np.arange(len(sizes)) * 256, sizes) + data
    byte_counts = np.bincount(flat_indices, minlength=len(sizes) * 256).reshape(-1, 256)
    byte_freqs = (
        np.add.reduceat(byte_counts, _BYTE_BINS, axis=1) / np.maximum(sizes, 1)[:, None]
    )
    word_freqs = _word_features(data, offsets, boundaries, passage_to_doc)
    features = np.column_stack([byte_freqs, word_freqs, sizes / PASSAGE_BYTES])
    return PassageBags(
        np.sqrt(features, dtype=np.float32), lengths_to_offsets(passage_counts)
    )


def _word_features(
    data: np.ndarray,
    offsets: np.ndarray,
    boundaries: np.ndarray,
    passage_to_doc: np.ndarray,
) -> np.ndarray:
    """Return the length distribution and repetition rates of the words starting in each passage."""
    starts, ends = word_spans(data, offsets)
    word_counts = np.diff(starts.searchsorted(boundaries))
    passage_count = len(word_counts)
    word_to_passage = np.repeat(np.arange(passage_count), word_counts)

    length_bin = np.minimum(
        np.log2(ends - starts).astype(np.int64), _WORD_LENGTH_BINS - 1
    )
    length_counts = np.bincount(
        word_to_passage * _WORD_LENGTH_BINS + length_bin,
        minlength=passage_count * _WORD_LENGTH_BINS,
    )

    hashes = _word_hashes(data, starts, ends)
    word_to_doc = passage_to_doc[word_to_passage]
    trigram_hashes = (
        (hashes[:-2] * _HASH_MULTIPLIER + hashes[1:-1]) * _HASH_MULTIPLIER + hashes[2:]
    ) * _HASH_MULTIPLIER
    trigram_starts = np.flatnonzero(word_to_doc[:-2] == word_to_doc[2:])
    repeat_positions = (
        np.flatnonzero(
            (hashes[1:] == hashes[:-1]) & (word_to_doc[1:] == word_to_doc[:-1])
        ),
        _find_duplicate_positions(hashes, word_to_passage),
        trigram_starts[
            _find_duplicate_positions(
                trigram_hashes[trigram_starts], word_to_doc[trigram_starts]
            )
        ],
    )
    repeat_counts = [
        np.bincount(word_to_passage[positions], minlength=passage_count)
        for positions in repeat_positions
    ]
    counts = np.column_stack([length_counts.reshape(passage_count, -1), *repeat_counts])
    return counts / np.maximum(word_counts, 1)[:, None]


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=1)
    lengths = (ends - starts).astype(np.uint64)
    unused_bits = (8 - np.minimum(lengths, 8)) * 8
    head = uint64_windows[starts] << unused_bits >> unused_bits
    tail = uint64_windows[np.maximum(starts, ends - 8)] << unused_bits >> unused_bits
    mixed = (head * _HASH_MULTIPLIER + tail) * _HASH_MULTIPLIER + lengths
    return mixed ^ (mixed >> 32)


def _find_duplicate_positions(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the positions of hashes that already occurred in the same group."""
    keys = hashes + group_ids.astype(np.uint64) * _HASH_MULTIPLIER
    order = np.argsort(keys)
    is_first = np.ones(len(keys), bool)
    is_first[1:] = np.diff(keys[order]) != 0
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.minimum.reduceat(order, np.flatnonzero(is_first))] = False
    return np.flatnonzero(is_duplicate)
