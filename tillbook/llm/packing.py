"""Pack documents, ordered by id, into fixed-length token sequences.

Sequence boundaries are chosen by dynamic programming, minimising padding plus a penalty for every
cut that splits a document: a small one between sentences and a large one within a sentence.
Id ranges are packed in parallel, at the cost of one partly filled sequence per range. The texts
are shuffled once and tokenized once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, lit, rpad, when

from tillbook.llm.batches import (
    to_binary_array,
    slice_by_size,
    run_offsets,
    expand_ranges,
    slice_texts,
)
from tillbook.llm.columns import null_to_empty
from tillbook.llm.ranges import range_number, compute_range_starts
from tillbook.llm.settings import use_small_arrow_batches
from tillbook.llm.tokens import Encoder, TokenStream

_PIECES_SCHEMA = (
    "doc_id long, copy long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
_SLICE_BYTES = 1 << 20
_SLICE_TOKENS = 1 << 20
_ID_BYTES = 4


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and the penalties for splitting a document, measured in padding tokens."""

    length: int = 4096
    between_sentences: int = 16
    within_sentence: int = 128

    @property
    def longest_uncut(self) -> int:
        """Token interval at which longer sentences may be split, so any text can be packed."""
        return max(1, self.length // 32)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    rules: PackingConfig = PackingConfig(),
    range_bytes: int = 32 << 20,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece of a document in a sequence.

    A document is encoded as the token ids of its ``text`` followed by ``end_id``. Each piece has
    ``doc_id``, ``start`` within the document, ``length``, the document's ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian uint32 values.
    Sequence ids increase in packing order but are not consecutive. ``tokenizer_path`` must be
    readable from every executor.

    A null or empty text encodes to just ``end_id``. Every row is packed, and null ids sort first.
    Rows that share an id, such as the epochs of a mix, are numbered in ``copy``. Each range packs
    all first copies, then all second copies, to keep duplicates apart. Other columns are ignored.
    """
    use_small_arrow_batches(documents.sparkSession)
    range_starts = compute_range_starts(documents, range_bytes)
    range_index = range_number(col("doc_id"), range_starts)
    pack_range = partial(
        _pack_range,
        make_encoder=partial(Encoder, tokenizer_path, end_id),
        rules=rules,
        block_bytes=range_bytes * 5 // 4,
    )
    return (
        documents.select(
            range_index.alias("range"),
            col("doc_id").cast("long"),
            null_to_empty("text").alias("text"),
        )
        .repartitionById(max(1, len(range_starts)), "range")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_range, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, length: int = PackingConfig.length, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``tokens`` (before padding) and ``ids``.

    A sequence is padded to ``length`` unless its token count is a power of two.
    """
    token_count = col("tokens")
    padded_ids = rpad(
        "ids", length * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    concatenated_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)")
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("tokens"), concatenated_ids.alias("ids"))
        .withColumn(
            "ids", when(bit_count(token_count) == 1, col("ids")).otherwise(padded_ids)
        )
    )


def choose_cuts(positions: list[int], penalties: list[int], length: int) -> list[int]:
    """Return the minimum-cost cuts among ascending ``positions``, including the first and last.

    Adjacent positions must be at most ``length`` apart. The token count is fixed, so total padding
    is ``length`` per sequence minus a constant. The optimal predecessor of a position is therefore
    the lowest-cost one within ``length`` before it, which a monotonic queue keeps at its front.
    """
    costs, predecessors = [0], [0]
    queue = deque([0])
    for i in range(1, len(positions)):
        window_start = positions[i] - length
        while positions[queue[0]] < window_start:
            queue.popleft()
        best = queue[0]
        cost = costs[best] + length + penalties[i]
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(i)
        costs.append(cost)
        predecessors.append(best)

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _find_candidate_cuts(
    stream: TokenStream, rules: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the token positions where a sequence may end, and the penalty for each."""
    boundaries = np.union1d(stream.sentence_ends, stream.document_offsets)
    extra_cut_counts = (np.diff(boundaries) - 1) // rules.longest_uncut
    steps = expand_ranges(np.ones_like(extra_cut_counts), extra_cut_counts)
    mid_sentence_cuts = (
        np.repeat(boundaries[:-1], extra_cut_counts) + steps * rules.longest_uncut
    )
    positions = np.sort(np.concatenate([boundaries, mid_sentence_cuts]))
    penalties = np.full(len(positions), rules.between_sentences)
    penalties[positions.searchsorted(mid_sentence_cuts)] = rules.within_sentence
    penalties[positions.searchsorted(stream.document_offsets)] = 0
    return positions.tolist(), penalties.tolist()


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Yield a range as one table, or as several if it exceeds the task's ``block_bytes`` budget."""
    block, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in slice_texts(batch["text"], _SLICE_BYTES):
            block.append(batch[row_slice])
            buffered_bytes += block[-1].nbytes
            if buffered_bytes >= block_bytes:
                yield pa.Table.from_batches(block)
                block, buffered_bytes = [], 0
    if block:
        yield pa.Table.from_batches(block)


def _number_copies(blocks: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Add ``copy``, the row number within each id, and stably sort each block by it."""
    last_id, last_copy = None, -1
    for block in blocks:
        doc_ids = block["doc_id"]
        run_lengths = np.diff(
            run_offsets(doc_ids.is_null().to_numpy(), doc_ids.fill_null(0).to_numpy())
        )
        first_copy_numbers = np.zeros_like(run_lengths)
        if doc_ids[0].as_py() == last_id:
            first_copy_numbers[0] = last_copy + 1
        copy_numbers = expand_ranges(first_copy_numbers, run_lengths)
        last_id = doc_ids[-1].as_py()
        last_copy = copy_numbers[-1]
        block = block.append_column("copy", [copy_numbers])
        yield block.sort_by("copy") if copy_numbers.any() else block


def _pack_range(
    batches: Iterable[pa.RecordBatch],
    make_encoder: Callable[[], Encoder],
    rules: PackingConfig,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    encoder, sequence_count = make_encoder(), 0
    for block in _number_copies(_iter_blocks(batches, block_bytes)):
        stream = encoder.encode(block["text"])
        cuts = np.array(choose_cuts(*_find_candidate_cuts(stream, rules), rules.length))
        first_sequence_id = (block["range"][0].as_py() << 32) + sequence_count
        sequence_count += len(cuts) - 1
        yield from _emit_pieces(block, stream, cuts, first_sequence_id)


def _emit_pieces(
    block: pa.Table, stream: TokenStream, cuts: np.ndarray, first_sequence_id: int
) -> Iterator[pa.RecordBatch]:
    all_boundaries = np.union1d(cuts, stream.document_offsets)
    doc_tokens = np.diff(stream.document_offsets)
    for piece_slice in slice_by_size(np.diff(all_boundaries), _SLICE_TOKENS):
        boundaries = all_boundaries[piece_slice.start : piece_slice.stop + 1]
        doc_indices = stream.document_offsets.searchsorted(boundaries[:-1], "right") - 1
        sequence_indices = cuts.searchsorted(boundaries[:-1], "right") - 1
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_indices).combine_chunks(),
                "copy": block["copy"].take(doc_indices).combine_chunks(),
                "start": boundaries[:-1] - stream.document_offsets[doc_indices],
                "length": np.diff(boundaries),
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": first_sequence_id + sequence_indices,
                "offset": boundaries[:-1] - cuts[sequence_indices],
                "ids": to_binary_array(stream.ids, boundaries),
            }
        )
