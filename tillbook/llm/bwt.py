"""Burrows-Wheeler transforms of shards, merged by interleave refinement (Holt and McMillan, 2014).

Each shard ends in a virtual sentinel that sorts before every byte, so shards may contain any bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillbook.llm.batches import lengths_to_offsets, run_offsets

_PASSES_PER_PRUNING = 8


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """A shard's suffix array, including the empty suffix, and the byte preceding each suffix."""

    starts: np.ndarray
    symbols: np.ndarray

    def step_back(self) -> np.ndarray:
        """Return the last-to-first (LF) mapping from each row to that of the next longer suffix."""
        symbol_order = self.symbols.argsort(stable=True)
        lf_mapping = np.zeros(len(symbol_order), np.int64)
        lf_mapping[symbol_order[symbol_order != self.starts.argmin()]] = np.arange(
            1, len(lf_mapping)
        )
        return lf_mapping


def transform(shard: np.ndarray) -> BurrowsWheelerTransform:
    """Build the suffix array and BWT of a non-empty shard.

    Uses generalised prefix doubling: each round sorts the suffixes that are still tied by a key
    that packs as many consecutive prefix ranks as fit into 64 bits.
    """
    ranks = np.append(shard.astype(np.uint64) + 1, np.uint64(0))
    suffix_array = np.arange(len(ranks))
    tied = np.arange(len(ranks))
    prefix_len = 1
    while len(tied):
        rank_bits = int(ranks.max()).bit_length()
        suffixes = suffix_array[tied]
        keys = np.zeros(len(tied), np.uint64)
        for i in range(64 // rank_bits):
            keys <<= rank_bits
            keys |= ranks.take(suffixes + i * prefix_len, mode="clip")
        order = keys.argsort()
        group_offsets = run_offsets(keys[order])
        sizes = np.diff(group_offsets)
        suffix_array[tied] = suffixes = suffixes[order]
        ranks[suffixes] = np.repeat(tied[group_offsets[:-1]], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        prefix_len = prefix_len * (64 // rank_bits)
    return BurrowsWheelerTransform(suffix_array, shard[suffix_array - 1])


def find_repeated_intervals(
    bwts: Sequence[BurrowsWheelerTransform], is_candidate: np.ndarray, prefix_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partially merge the BWTs to find suffixes that share a prefix of ``prefix_len`` bytes.

    Positions index into the concatenated shards. ``is_candidate`` marks the suffixes to merge; each
    must have at least ``prefix_len`` bytes left in its shard. Returns the positions of those with
    a duplicate prefix, in merged order, and the offsets of the intervals of equal prefixes.

    No text is compared directly. The interleave starts in shard order, ``prefix_len`` bytes after
    the candidate positions. Each pass stable-sorts the rows by BWT symbol and applies the LF
    mapping, extending the sorted prefix by one byte. The common prefix of two adjacent rows grows
    by that byte if they had the same symbol and came from the same interval. Singleton intervals
    are fully resolved and can be pruned (Egidi and Manzini, 2017).
    """
    row_offsets = lengths_to_offsets([len(bwt.starts) for bwt in bwts])
    byte_offsets = row_offsets - np.arange(len(row_offsets))
    symbols = np.concatenate([bwt.symbols for bwt in bwts])
    starts = np.concatenate(
        [bwt.starts + offset for bwt, offset in zip(bwts, byte_offsets)]
    )
    lf_mapping = np.concatenate(
        [bwt.step_back() + offset for bwt, offset in zip(bwts, row_offsets)]
    )
    in_bounds = np.concatenate([bwt.starts >= prefix_len for bwt in bwts])
    rows = np.flatnonzero(
        in_bounds & is_candidate.take(starts - prefix_len, mode="clip")
    )

    intervals = np.zeros(len(rows), np.int32)
    for remaining in reversed(range(prefix_len)):
        prev_bytes = symbols.take(rows)
        order = prev_bytes.argsort(stable=True)
        rows = lf_mapping[rows[order]]
        prev_bytes = prev_bytes[order]
        intervals = intervals[order]
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = (prev_bytes[1:] != prev_bytes[:-1]) | (
            intervals[1:] != intervals[:-1]
        )
        intervals = np.cumsum(is_boundary[:-1], dtype=np.int32)
        if remaining % _PASSES_PER_PRUNING == 0:
            is_repeated = ~(is_boundary[:-1] & is_boundary[1:])
            rows = rows[is_repeated]
            intervals = intervals[is_repeated]
    return starts[rows], run_offsets(intervals)
