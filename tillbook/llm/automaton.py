"""A single DFA that finds candidate match starts for multiple regular expressions.

The DFA scans the text once in reverse, so the state after each byte identifies the patterns that
match starting at that byte. Assertions and repeat counts above ``MAX_REPEAT_COUNT`` are not
enforced, so callers must verify each candidate: false positives are possible, but false negatives
are not.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from re import _compiler, _parser

import numpy as np

# Cap counted repeats to avoid state explosion: their state counts multiply across patterns.
MAX_REPEAT_COUNT = 12

_MAX_STATES = 200_000
_LANE_BYTES = 500


@dataclass(frozen=True)
class Automaton:
    """DFA transition tables over byte equivalence classes. State 0 is the start state."""

    byte_class: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def match_starts(self, data: np.ndarray) -> list[np.ndarray]:
        """Return each pattern's candidate start positions in ``data``, in ascending order."""
        lane_count = -(-len(data) // _LANE_BYTES)
        classes = np.zeros(lane_count * _LANE_BYTES, np.uint8)
        classes[: len(data)] = self.byte_class.take(data[::-1])
        states = self._run(
            np.ascontiguousarray(classes.reshape(lane_count, _LANE_BYTES).T)
        )

        steps, lanes = np.nonzero(self.accepts.any(axis=1).take(states))
        positions = len(data) - 1 - (lanes * _LANE_BYTES + steps)
        accepted = self.accepts[states[steps, lanes]]
        return [
            np.sort(positions[is_match & (positions >= 0)]) for is_match in accepted.T
        ]

    def _run(self, classes: np.ndarray) -> np.ndarray:
        """Run the DFA over all input lanes in lockstep and return the state after each byte.

        Every lane speculatively begins in the start state. If the previous lane ends in another
        state, the lane is rescanned until it converges with its earlier run, usually within a few
        bytes.
        """
        table = self.transitions.ravel()
        class_count = self.transitions.shape[1]
        states = np.empty(classes.shape, table.dtype)
        state = np.zeros(classes.shape[1], table.dtype)
        for step, step_classes in enumerate(classes):
            state = states[step] = table.take(state * class_count + step_classes)

        entry_states = np.zeros(classes.shape[1], table.dtype)
        while len(lanes := np.flatnonzero(entry_states[1:] != states[-1, :-1]) + 1):
            state = entry_states[lanes] = states[-1, lanes - 1]
            for step, step_classes in enumerate(classes):
                state = table.take(state * class_count + step_classes[lanes])
                has_changed = state != states[step, lanes]
                lanes = lanes[has_changed]
                state = state[has_changed]
                if not len(lanes):
                    break
                states[step, lanes] = state
        return states


@cache
def compile_patterns(patterns: tuple[bytes, ...]) -> Automaton:
    """Compile Python regex patterns into a minimal DFA. Backreferences are not supported."""
    nfa = _PositionNFA(patterns)
    signatures, byte_class = np.unique(
        np.array(nfa.reads).T, axis=0, return_inverse=True
    )
    class_masks = [
        sum(1 << int(pos) for pos in np.flatnonzero(row)) for row in signatures
    ]
    subsets, transitions = _subset_construction(nfa, class_masks)
    accepts = np.array(
        [[subset >> i & 1 for i in range(len(patterns))] for subset in subsets], bool
    )
    return Automaton(byte_class.astype(np.uint8), *_minimise(transitions, accepts))


class _PositionNFA:
    """Position NFA for the reversed patterns, with position sets stored as bitsets.

    Each position consumes one byte and activates its follow set. Position i < len(patterns)
    consumes nothing and is the accepting position for pattern i.
    """

    def __init__(self, patterns: Sequence[bytes]):
        self.reads: list[list[bool]] = []
        self.followers: list[int] = []
        self.start = 0
        for pattern, accept_bit in [(pattern, self._add()) for pattern in patterns]:
            parsed = _parser.parse(pattern)
            if not parsed.getwidth()[0]:
                raise ValueError(f"the pattern {pattern!r} matches the empty text")
            self.start |= self._sequence(parsed, accept_bit, parsed.state.flags)

    def _add(self, byte_mask: list[bool] | None = None, follow: int = 0) -> int:
        self.reads.append(byte_mask or [False] * 256)
        self.followers.append(follow)
        return 1 << (len(self.reads) - 1)

    def _sequence(self, nodes: _parser.SubPattern, follow: int, flags: int) -> int:
        """Compile ``nodes`` to match in reverse, then continue at ``follow``; return the entry set."""
        for node in nodes:
            match str(node[0]), node[1]:
                case "LITERAL" | "NOT_LITERAL" | "IN" | "ANY", _:
                    regex = _compiler.compile(
                        _parser.SubPattern(_parser.State(), [node]), flags
                    )
                    follow = self._add(
                        [bool(regex.match(bytes([b]))) for b in range(256)], follow
                    )
                case "SUBPATTERN", (_, flags_on, flags_off, body):
                    follow = self._sequence(
                        body, follow, (flags | flags_on) & ~flags_off
                    )
                case "BRANCH", (_, branches):
                    follow = _union(
                        self._sequence(branch, follow, flags) for branch in branches
                    )
                case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
                    min_reps,
                    max_reps,
                    body,
                ):
                    follow = self._repeat(body, min_reps, max_reps, follow, flags)
                case "AT" | "ASSERT" | "ASSERT_NOT", _:
                    pass
                case unsupported, _:
                    raise ValueError(f"a finite automaton cannot match {unsupported}")
        return follow

    def _repeat(
        self,
        body: _parser.SubPattern,
        min_reps: int,
        max_reps: int,
        follow: int,
        flags: int,
    ) -> int:
        entry = follow
        if max_reps > MAX_REPEAT_COUNT:
            loop_bit = self._add()
            entry |= self._sequence(body, loop_bit, flags) & ~loop_bit
            self.followers = [
                f & ~loop_bit | entry if f & loop_bit else f for f in self.followers
            ]
        else:
            for _ in range(max_reps - min_reps):
                entry = follow | self._sequence(body, entry, flags)
        for _ in range(min(min_reps, MAX_REPEAT_COUNT)):
            entry = self._sequence(body, entry, flags)
        return entry


def _union(bitsets: Iterator[int]) -> int:
    result = 0
    for bitset in bitsets:
        result |= bitset
    return result


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        highest_bit = bitset.bit_length() - 1
        yield highest_bit
        bitset ^= 1 << highest_bit


def _subset_construction(
    nfa: _PositionNFA, class_masks: list[int]
) -> tuple[list[int], np.ndarray]:
    """Convert the NFA to a DFA, returning the reachable position sets and the transition table."""
    subsets, state_ids = [nfa.start], {nfa.start: 0}

    @cache
    def get_next_state(positions: int) -> int:
        subset = nfa.start | _union(nfa.followers[i] for i in _iter_set_bits(positions))
        if subset not in state_ids:
            if len(subsets) == _MAX_STATES:
                raise ValueError(
                    "the patterns need too many states; scan for them in two sets"
                )
            state_ids[subset] = len(subsets)
            subsets.append(subset)
        return state_ids[subset]

    transitions = [
        [get_next_state(subset & mask) for mask in class_masks] for subset in subsets
    ]
    return subsets, np.array(transitions, np.int32)


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent DFA states using Moore's partition refinement."""

    def factorize_rows(rows: np.ndarray) -> np.ndarray:
        row_ids: dict[bytes, int] = {}
        return np.array(
            [row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows], np.int32
        )

    blocks = factorize_rows(accepts)
    while True:
        refined = factorize_rows(np.column_stack([blocks, blocks[transitions]]))
        if refined.max() == blocks.max():
            break
        blocks = refined
    _, representatives = np.unique(blocks, return_index=True)
    return blocks[transitions[representatives]], accepts[representatives]
