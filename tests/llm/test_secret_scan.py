"""Test the secret-scanning automaton against Python's ``re`` module. All credentials are fake."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.builders import values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, records
from tillbook.llm.automaton import compile_patterns
from tillbook.llm.secret_scan import BASE_RULES, find_secrets, redact_secrets

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    *[
        "token",
        "SECRET",
        "Api_Key",
        "apikey",
        "passwd",
        "ſecret",
        "AKIA",
        "ABCD0123",
        "0123abcd",
    ],
    *[":", "=", " ", '"', "'", "é", "\N{GRINNING FACE}", "x", "deadbeef" * 2, "\n"],
]


def find_base_secrets(text, whole_match=False):
    searches = [
        ("assign", re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A), 2, 6),
        ("access", re.finditer("AKIA[A-Z0-9]+", text), 0, 20),
        ("hex", re.finditer("[0-9a-f]+", text), 0, 24),
    ]
    secrets = [
        {
            "kind": kind,
            "start": match.start(0 if whole_match else group),
            "end": match.end(group),
        }
        for kind, matches, group, min_length in searches
        for match in matches
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret["start"])


patterns = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", "(?i:C)"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])
        ),
    ),
    max_leaves=5,
).filter(lambda pattern: not re.fullmatch(pattern, ""))


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(patterns, min_size=1, max_size=3), st.text("abc\n", max_size=10))
def test_automaton_match_starts_agree_with_python_regex(regexes, text):
    automaton = compile_patterns(tuple(regex.encode() for regex in regexes))
    starts_by_pattern = automaton.match_starts(np.frombuffer(text.encode(), np.uint8))
    for compiled, starts in zip(map(re.compile, regexes), starts_by_pattern):
        assert starts.tolist() == [
            pos for pos in range(len(text)) if compiled.match(text, pos)
        ]


def test_equivalent_patterns_minimise_to_same_state_count():
    state_counts = {
        len(compile_patterns((p,)).transitions) for p in (b"[ab]c", b"(ac)|(bc)|(acc*)")
    }
    assert state_counts == {3}


@pytest.mark.parametrize("pattern", [rb"(a)\1", b"a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns((pattern,))


def test_base_rules_match_regex_reference(spark):
    rng = random.Random(2)
    texts = [
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(90)))
            for _ in range(1500)
        ),
        *EDGE_CASE_TEXTS,
        "secret:token: swallowed",
        "a" * 23,
        "a" * 3_000_000,
        "token" + " " * 5_000 + "= far-away",
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (0, texts[0])]
    actual = records(
        find_secrets(
            make_documents_df(spark, rows).withColumn("secrets", lit(1)), BASE_RULES
        )
    )
    assert len(actual) == len(rows) and sum(len(row["secrets"]) for row in actual) > 500
    for row in actual:
        assert row["secrets"] == find_base_secrets(row["text"] or ""), row["text"][:200]


def test_redaction_masks_all_formats_and_preserves_clean_text(spark):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZS11cA==\n-----END RSA PRIVATE KEY-----"
    )
    cases = {
        f'é token = "{"ab12" * 8}" é': 'é token = "*" é',
        f"{private_key}\nrest": "*\nrest",
        "eyJhbGc.eyJzdWI.c2ln, ghp_" + "x" * 36: "*, *",
        "Bearer " + "y" * 20 + " or Bearer short": "Bearer * or Bearer short",
        "db://user:made-up@example.com": "db://user:*@example.com",
    } | {text: text for text in EDGE_CASE_TEXTS}
    redacted_df = redact_secrets(make_documents_df(spark, enumerate(cases)), mask="*")
    assert values(redacted_df) == list(enumerate(cases.values()))


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(redact_secrets(make_documents_df(spark, []))).isEmpty()
