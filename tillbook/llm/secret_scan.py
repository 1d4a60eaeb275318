"""Find and redact credentials. One automaton scans for all rules in a single pass over the bytes.

The scan needs no shuffle. A rule's regex runs only at the candidate start offsets reported by the
automaton, anchored at each one, to verify the match and extract the secret's span.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillbook.llm.automaton import Automaton, compile_patterns
from tillbook.llm.batches import flatten_bytes, slice_texts
from tillbook.llm.settings import use_small_arrow_batches


@dataclass(frozen=True)
class SecretRule:
    """A regex over UTF-8 bytes whose ``group`` captures a secret of at least ``min_length`` bytes.

    Matches are leftmost-first and non-overlapping. A match that is too short is dropped but still
    consumes its input. The reported span covers the capture group or, with ``whole_match``, the
    entire match, such as a value together with its name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to credential-like names, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials in well-known formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]+-----",
    ),
    SecretRule("web_token", r"\beyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    SecretRule("bearer", r"\bBearer ([\w.~+/-]+=*)", group=1, min_length=20),
    SecretRule(
        "prefixed_token", r"\b(?:gh[opsu]_|xox[abp]-|sk_live_)[\w-]+", min_length=24
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", group=1),
)
DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)

_SCAN_BYTES = 2 << 20
_SECRETS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Secret = tuple[str, int, int]


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add ``secrets``: the (kind, start, end) of every secret in ``text``.

    Offsets are in code points, and the end is exclusive. Secrets are sorted by start, then by rule
    order; matches from different rules may overlap. A null or empty text has no secrets. All rows
    are preserved, and an existing ``secrets`` column is overwritten.
    """
    automaton = _compile_rules(rules)

    @arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def scan_texts(texts: pa.Array) -> pa.Array:
        secrets_by_row = dict(_scan(texts, automaton, rules))
        return pa.array(
            [secrets_by_row.get(row, []) for row in range(len(texts))], _SECRETS_TYPE
        )

    use_small_arrow_batches(documents.sparkSession)
    return documents.withColumn("secrets", scan_texts("text"))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``; overlapping secrets get a single mask.

    Texts without secrets, null texts and all other columns are unchanged.
    """
    automaton = _compile_rules(rules)

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        chunks, next_row = [], 0
        for row, secrets in _scan(texts, automaton, rules):
            masked = _mask_secrets(texts[row].as_buffer().to_pybytes(), secrets, mask)
            chunks += [texts[next_row:row], pa.array([masked], texts.type)]
            next_row = row + 1
        return pa.concat_arrays([*chunks, texts[next_row:]])

    use_small_arrow_batches(documents.sparkSession)
    return documents.withColumn("text", redact_texts("text"))


def _compile_rules(rules: Sequence[SecretRule]) -> Automaton:
    return compile_patterns(tuple(rule.pattern.encode() for rule in rules))


def _scan(
    texts: pa.Array, automaton: Automaton, rules: Sequence[SecretRule]
) -> Iterator[tuple[int, list[Secret]]]:
    """Yield (row index, secrets) for each row that contains secrets, in row order."""
    for row_slice in slice_texts(texts, _SCAN_BYTES):
        data, offsets = flatten_bytes(texts[row_slice])
        spans_by_row = defaultdict(list)
        for rule_index, starts in enumerate(automaton.match_starts(data)):
            for row, start, end in _verify_matches(
                rules[rule_index], starts, data, offsets
            ):
                spans_by_row[row].append((start, rule_index, end))
        for row in sorted(spans_by_row):
            char_offsets = _code_point_offsets(data[offsets[row] : offsets[row + 1]])
            yield row_slice.start + row, [
                (
                    rules[rule_index].kind,
                    *char_offsets.searchsorted([start, end]).tolist(),
                )
                for start, rule_index, end in sorted(spans_by_row[row])
            ]


def _verify_matches(
    rule: SecretRule, starts: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield the row index and byte span of each secret matched at a candidate start offset."""
    pattern = re.compile(rule.pattern.encode())
    candidate = 0
    while candidate < len(starts):
        row = int(offsets.searchsorted(starts[candidate], "right")) - 1
        text = data[offsets[row] : offsets[row + 1]].data
        match = pattern.match(text, starts[candidate] - offsets[row])
        if match is None:
            candidate += 1
            continue
        start, end = match.span(rule.group)
        if end - start >= rule.min_length:
            yield row, *(match.span() if rule.whole_match else (start, end))
        candidate = starts.searchsorted(offsets[row] + match.end())


def _code_point_offsets(text: np.ndarray) -> np.ndarray:
    """Return the byte offset of each code point, followed by the length of the text."""
    return np.append(np.flatnonzero(text & 0xC0 != 0x80), len(text))


def _mask_secrets(text: bytes, secrets: list[Secret], mask: str) -> str:
    char_offsets = _code_point_offsets(np.frombuffer(text, np.uint8))
    unmasked_parts, cursor = [], 0
    for _, start, end in secrets:
        if char_offsets[start] >= cursor:
            unmasked_parts.append(text[cursor : char_offsets[start]])
        cursor = max(cursor, char_offsets[end])
    return mask.encode().join([*unmasked_parts, text[cursor:]]).decode(errors="replace")
