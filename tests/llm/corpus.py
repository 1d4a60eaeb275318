"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ter",
    "an",
    "où",
    "sch",
    "ñe",
    "ra",
    "tion",
    "ul",
    "be",
    "is",
    "dor",
]

# Covers null, empty, blank and short texts, assorted whitespace, and 2- to 4-byte UTF-8 characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Three  short\nWORDS",
    "\N{GRINNING FACE} É\N{NO-BREAK SPACE}x\x1cy \x00 漢字 " * 9,
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random pseudo-words with sentence punctuation."""

    def generate_word() -> str:
        punctuation = rng.choices(["", ",", ".", ".\n"], [40, 3, 4, 1])[0]
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + punctuation

    return " ".join(generate_word() for _ in range(num_words))


def make_df(spark, rows, **types):
    """Create a DataFrame from tuples using the given Arrow column types."""
    columns = list(zip(*rows)) or [[]] * len(types)
    return spark.createDataFrame(pa.table(list(map(list, columns)), pa.schema(types)))


def make_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs."""
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def records(df) -> list[dict]:
    return df.toArrow().to_pylist()
