"""Test cut points against brute-force search and packed IDs against the reference tokenizer."""

import random
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tests.builders import values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, records
from tillbook.llm.packing import (
    PackingConfig,
    assemble_sequences,
    choose_cuts,
    pack_documents,
)
from tillbook.llm.ranges import range_number, compute_range_starts
from tillbook.llm.tokens import Encoder, resolve_tokenizer_path

WORD_BPE, END_ID = "word_bpe_49k.json", 2


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        for text in texts
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 1, 4, 30])),
        min_size=1,
        max_size=9,
    )
)
def test_choose_cuts_minimizes_cost(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(cuts):
        padding = [10 - (end - start) for start, end in pairwise(cuts)]
        return (
            sum(padding) + sum(map(penalties.get, cuts)) if min(padding) >= 0 else 10**9
        )

    candidates = (
        inner
        for size in range(len(positions))
        for inner in combinations(positions[1:-1], size)
    )
    min_cost = min(compute_cost([0, *inner, positions[-1]]) for inner in candidates)
    assert (
        compute_cost(choose_cuts(positions, list(penalties.values()), 10)) == min_cost
    )


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_and_marks_sentence_ends(name):
    rng = random.Random(11)
    encoder = Encoder(resolve_tokenizer_path(name), END_ID)
    fragments = [
        *"aZ9.'s \n\té́Σİ \x85\x1f",
        "<|endoftext|>",
        "'ll",
        "\N{GRINNING FACE}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
    ]
    texts += [
        f"{chr(code)} a{chr(code)}. {chr(code)}B!?" for code in range(0x20, 0x460)
    ]
    stream = encoder.encode(pa.array(texts))
    actual_ids = [
        stream.ids[start:end].tolist()
        for start, end in pairwise(stream.document_offsets)
    ]
    assert actual_ids == reference_token_ids(name, texts)

    stream = encoder.encode(pa.array(["", "a b. c 3.5 d? e", None]))
    assert stream.sentence_ends.tolist() == [4, 10]
    assert (
        encoder.encode(pa.array([" "])).ids.tolist()
        == reference_token_ids(name, [" "])[0]
    )


def test_sequences_contain_every_token_once_in_order(spark):
    rng = random.Random(12)
    texts = [
        *EDGE_CASE_TEXTS,
        "no full stop " * 900,
        *(generate_text(rng, rng.randrange(200)) for _ in range(150)),
    ]
    rows = [
        (None, "first"),
        *enumerate(texts),
        (998, "twice"),
        (999, "once"),
        (998, "twice"),
    ]
    docs_df = make_documents_df(spark, rng.sample(rows, len(rows))).withColumn(
        "range", lit("clash")
    )
    config = PackingConfig(length=512, between_sentences=2, within_sentence=16)
    packed_df = pack_documents(
        docs_df, resolve_tokenizer_path(WORD_BPE), END_ID, config, range_bytes=60_000
    )
    packed_df = spark.createDataFrame(packed_df.toArrow())
    chunks = sorted(
        records(packed_df), key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    )

    chunk_iter, sequences = iter(chunks), {}
    for (doc_id, _), expected_ids in zip(
        rows, reference_token_ids(WORD_BPE, [text for _, text in rows])
    ):
        start = 0
        while start < len(expected_ids):
            chunk = next(chunk_iter)
            token_ids = np.frombuffer(chunk["ids"], "<u4").tolist()
            sequence = sequences.setdefault(chunk["sequence_id"], [])
            assert (chunk["doc_id"], chunk["start"]) == (doc_id, start)
            assert chunk["doc_tokens"] == len(expected_ids)
            assert (
                chunk["offset"] == len(sequence)
                and token_ids == expected_ids[start : start + chunk["length"]]
            )
            sequence += token_ids
            start += len(token_ids)
    assert [chunk["copy"] for chunk in chunks] == [0] * (len(chunks) - 1) + [1]
    assert not list(chunk_iter) and max(map(len, sequences.values())) <= 512
    assert sum(map(len, sequences.values())) > 0.95 * 512 * len(sequences)

    for row in records(assemble_sequences(packed_df, length=512, pad_id=7)):
        token_ids = sequences.pop(row["sequence_id"])
        padding = (
            [] if len(token_ids).bit_count() == 1 else [7] * (512 - len(token_ids))
        )
        assert np.frombuffer(row["ids"], "<u4").tolist() == token_ids + padding
    assert not sequences


def test_doc_id_exceeding_task_size_limit_is_packed_in_blocks(spark):
    docs_df = make_documents_df(spark, [(7, "word " * 150_000)] * 5)
    packed_df = pack_documents(
        docs_df, resolve_tokenizer_path(WORD_BPE), END_ID, range_bytes=100_000
    )
    chunks = values(packed_df, "copy", "length", "sequence_id", "offset")
    assert len({chunk[2:] for chunk in chunks}) == len(chunks)
    assert [sum(c[1] for c in chunks if c[0] == copy) for copy in range(5)] == [
        150_001
    ] * 5


def test_range_partitions_are_balanced_by_text_size(spark):
    docs_df = make_documents_df(
        spark, [(n**3, "x" * 99) for n in range(-5, 5)] + [(None, "x")]
    )
    starts = compute_range_starts(docs_df, range_bytes=200)
    assert starts == [-125, -27, -1, 1, 27]
    ranges_df = docs_df.select(range_number(col("doc_id"), starts).alias("range"))
    assert values(ranges_df, "range") == [0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        make_documents_df(spark, []), resolve_tokenizer_path(WORD_BPE), END_ID
    ).isEmpty()
