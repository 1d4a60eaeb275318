"""Tokenize texts into a single stream of token ids with document and sentence boundaries."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillbook.llm.batches import (
    to_binary_array,
    flatten_bytes,
    is_word_byte,
    lengths_to_offsets,
    slice_texts,
    word_spans,
)

_SLICE_BYTES = 256 << 10
_WORDS_PER_CALL = 256
# Latin, Greek or Cyrillic letters, then optional punctuation. Omits U+0130: lowercasing splits it.
_PLAIN_WORD_PATTERN = (
    r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ωА-я]+)(?P<rest>[.,;:!?*#$%&)]*)$"
)
_PROBE_TEXT = " It's a PROBE,\tof  White\r\nspace: 12 3. Été!? (x*#$%&); "

# An encoded batch of texts: (concatenated token ids, text offsets, sentence end offsets).
_Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TokenStream:
    """Concatenated token ids with document offsets and sentence end offsets."""

    ids: np.ndarray
    document_offsets: np.ndarray
    sentence_ends: np.ndarray


class Encoder:
    """Encodes texts with a ``tokenizers`` file and appends ``eos_token_id`` to each.

    If the tokenizer uses an end-of-word suffix and ignores case and whitespace, each distinct word
    is encoded only once, which is several times faster and produces the same ids.
    """

    def __init__(self, path: str, eos_token_id: int):
        self._end_id = eos_token_id
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._reads_words = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            tokens = map(
                self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
            )
            self._ends_word = np.array(
                [(token or "").endswith(suffix) for token in tokens]
            )
            ids, _, _ = next(self._by_word([pa.array([_PROBE_TEXT])]))
            self._reads_words = [ids.tolist()] == self._ids([_PROBE_TEXT])

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> TokenStream:
        """Encode one or more texts into a token stream, treating nulls as empty strings."""
        slices = [texts[row_slice] for row_slice in slice_texts(texts, _SLICE_BYTES)]
        encoded_batches = (
            self._by_word(slices) if self._reads_words else self._by_text(slices)
        )
        streams = []
        lengths = []
        sentence_ends = []
        stream_offset = 0
        for ids, offsets, ends in encoded_batches:
            streams.append(np.insert(ids, offsets[1:], self._end_id))
            lengths.append(np.diff(offsets) + 1)
            sentence_ends.append(stream_offset + ends + offsets[1:].searchsorted(ends))
            stream_offset += len(streams[-1])
        return TokenStream(
            np.concatenate(streams),
            lengths_to_offsets(np.concatenate(lengths)),
            np.concatenate(sentence_ends),
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _by_word(self, slices: list[pa.Array]) -> Iterator[_Encoded]:
        words = []
        text_starts_by_slice = []
        sentence_ends_by_slice = []
        for texts in slices:
            data, offsets = flatten_bytes(texts)
            starts, ends = word_spans(data, offsets)
            words.append(
                to_binary_array(
                    data[is_word_byte(data)], lengths_to_offsets(ends - starts)
                )
            )
            text_starts_by_slice.append(starts.searchsorted(offsets))
            sentence_ends_by_slice.append(np.flatnonzero(_ends_sentence(data, ends)))
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        word_token_ids = self._encode_words(words.dictionary.view(pa.string()))

        word_offset = 0
        for text_starts, sentence_ends in zip(
            text_starts_by_slice, sentence_ends_by_slice
        ):
            ids = word_token_ids.take(
                words.indices[word_offset : word_offset + text_starts[-1]]
            )
            word_offset += text_starts[-1]
            token_offsets = ids.offsets.to_numpy().astype(np.int64)
            yield ids.values.to_numpy(), token_offsets[text_starts], token_offsets[
                sentence_ends + 1
            ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, reusing the stem's ids across ASCII case and punctuation variants."""
        parts = pc.extract_regex(words, _PLAIN_WORD_PATTERN)
        stems = pc.ascii_lower(pc.struct_field(parts, "stem")).dictionary_encode()
        suffixes = pc.coalesce(
            pc.struct_field(parts, "rest"), words
        ).dictionary_encode()
        stem_ids = self._encode_stems(stems.dictionary.to_numpy(zero_copy_only=False))
        suffix_bytes = suffixes.dictionary.view(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        suffix_ids = self._encode_each(
            [suffix.decode(errors="replace") for suffix in suffix_bytes]
        )

        part_ids = pa.concat_arrays(
            [stem_ids.take(stems.indices), suffix_ids.take(suffixes.indices)]
        )
        interleaved = part_ids.take(np.arange(len(part_ids)).reshape(2, -1).T.ravel())
        return pa.ListArray.from_arrays(
            interleaved.offsets.to_numpy()[::2], interleaved.values
        )

    def _encode_stems(self, stems: Sequence[str]) -> pa.ListArray:
        """Encode stems in space-joined batches, then split the ids at end-of-word tokens."""
        texts = (" ".join(batch) for batch in batched(stems, _WORDS_PER_CALL))
        ids = np.fromiter(
            chain.from_iterable(self._ids([text])[0] for text in texts), "<u4"
        )
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(stems):
            return self._encode_each(stems)
        return pa.ListArray.from_arrays(np.append(0, ends), ids)

    def _encode_each(self, texts: Sequence[str]) -> pa.ListArray:
        ids = chain.from_iterable(
            self._ids(list(batch)) for batch in batched(texts, _WORDS_PER_CALL)
        )
        return pa.array(ids, pa.list_(pa.uint32()))

    def _by_text(self, slices: list[pa.Array]) -> Iterator[_Encoded]:
        for text in (text or "" for texts in slices for text in texts.to_pylist()):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            _, ends = word_spans(code_points, np.array([0]))
            token_ends = [end for _, end in encoding.offsets]
            sentence_ends = np.searchsorted(
                token_ends, ends[_ends_sentence(code_points, ends)], "right"
            )
            yield np.array(encoding.ids, "<u4"), np.array(
                [0, len(encoding)]
            ), sentence_ends


def _ends_sentence(text: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
    """Return a mask of the words that end in ``.``, ``!`` or ``?``, or precede a line break."""
    has_terminator = np.isin(text[word_ends - 1], list(b".!?"))
    return has_terminator | np.isin(text.take(word_ends, mode="clip"), list(b"\r\n"))
