"""Detect and redact credentials using regex patterns and formats learned from examples.

The patterns match easily recognizable credentials. The matched values, or labelled examples from
the caller, train one probabilistic automaton per kind. Every long token is then scored and flagged
as a secret if it is far more likely under a learned format than as a word, number or random string.
A key seen after ``token =`` can therefore also be detected without that prefix.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline

from starledger.llm.automata import Automaton, learn_automaton
from starledger.llm.documents import (
    get_unused_column_name,
    sanitized_text,
    with_column_computed_once,
)
from starledger.llm.sampling import sample_by_hash
from starledger.llm.tasks import map_in_blocks, cache_per_worker
from starledger.scratch import materialize, working_tables

# Maps each kind to (regex, minimum length of its ``value`` group), in tie-breaking order.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
LEARNED_KIND = "learned"

# Label for negative (non-credential) examples.
PROSE_KIND = "prose"

_CANDIDATE_PATTERN = re.compile(r"(?<![\w+/-])[A-Za-z0-9+/_-]{16,}+(?!\w)={0,2}")
_KIND_ORDER = {kind: index for index, kind in enumerate([*PATTERNS, LEARNED_KIND])}
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase, "+/_=-")
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int, log_odds: double>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value_start": pa.int32(),
            "log_odds": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A finding as a half-open range of code points. The secret begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    log_odds: float | None = None


class CredentialFormats(NamedTuple):
    """One automaton per credential kind, plus a background automaton for long ordinary words."""

    credentials: dict[str, Automaton]
    prose: Automaton

    def log_odds(self, token: str) -> float:
        """Return the log odds, in nats, of ``token`` being a credential versus prose or noise."""
        log_likelihoods = (
            automaton.log_likelihood(token) for automaton in self.credentials.values()
        )
        chars = set(token)
        alphabet_size = sum(
            len(alphabet) for alphabet in _ALPHABETS if not chars.isdisjoint(alphabet)
        )
        noise_log_prob = -len(token) * math.log(max(alphabet_size, 1))
        return max(log_likelihoods, default=-math.inf) - max(
            self.prose.log_likelihood(token), noise_log_prob
        )


def label_credentials(docs: DataFrame) -> DataFrame:
    """Extract (``kind``, ``value``) training examples from pattern matches and long words."""

    def label_block(texts: pa.Array) -> pa.Array:
        labelled = []
        for text, spans in _find_pattern_spans(texts):
            examples = [
                (span.kind, text[span.value_start : span.end]) for span in spans
            ]
            words = (match[0] for match in _find_unmatched_tokens(text, spans))
            labelled.append(
                examples + [(PROSE_KIND, word) for word in words if word.isalpha()]
            )
        return pa.array(
            labelled, pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
        )

    examples = map_in_blocks(
        label_block, sanitized_text(), "array<struct<kind: string, value: string>>"
    )
    return docs.select(inline(examples))


def learn_formats(
    examples: DataFrame, samples_per_kind: int = 1000, max_length: int = 256
) -> CredentialFormats:
    """Train an automaton for each ``kind`` on its distinct values in ``value``.

    Each kind uses a deterministic sample of at most ``samples_per_kind`` values of up to
    ``max_length`` characters. The ``prose`` kind holds negative examples. Nulls are skipped.
    """
    valid_examples = examples.where(
        f"kind IS NOT NULL AND length(value) <= {max_length}"
    )
    automata = {}
    with working_tables(examples.sparkSession):
        distinct_examples = materialize(
            valid_examples.select("kind", "value").distinct()
        )
        for (kind,) in distinct_examples.select("kind").distinct().collect():
            sample = sample_by_hash(
                distinct_examples.where(col("kind") == kind), "value", samples_per_kind
            )
            automata[kind] = learn_automaton(row.value for row in sample.collect())
    prose = automata.pop(PROSE_KIND, None) or learn_automaton([])
    return CredentialFormats(automata, prose)


def scan_secrets(
    docs: DataFrame,
    formats: CredentialFormats,
    min_log_odds: float = 7.0,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Scan each full ``text`` and add or replace ``secrets`` (a ``Span`` list) and ``redacted``.

    Every pattern match is reported regardless of score. Other tokens of 16 or more characters are
    reported as kind ``learned`` if they score at least ``min_log_odds``. Spans are sorted by start
    and then kind, and spans of different kinds may overlap. ``redacted`` is the text with each
    contiguous range of secret values replaced by ``mask``.

    A null or empty text has no spans and is unchanged. Rows are scanned independently, so
    duplicates are preserved and other columns pass through.
    """
    get_formats = cache_per_worker(docs.sparkSession, lambda: formats)

    def scan_block(texts: pa.Array) -> pa.Array:
        secrets, redacted = [], []
        for text, matches in _find_pattern_spans(texts):
            spans = _score_spans(text, matches, get_formats(), min_log_odds)
            secrets.append(spans)
            redacted.append(_redact_spans(text, spans, mask) if spans else None)
        columns = [
            pa.array(secrets, _SPANS_ARROW_TYPE),
            pa.array(redacted, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["secrets", "redacted"])

    temp_column = get_unused_column_name(docs, "_found")
    findings = map_in_blocks(
        scan_block,
        sanitized_text(),
        f"struct<secrets: {_SPANS_SCHEMA}, redacted: string>",
    )
    output_columns = {
        "secrets": col(f"{temp_column}.secrets"),
        "redacted": coalesce(f"{temp_column}.redacted", "text"),
    }
    return (
        with_column_computed_once(docs, temp_column, findings)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def _find_pattern_spans(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text with its pattern matches, using Arrow's regex kernel as a prefilter."""
    matchers = [
        (
            kind,
            re.compile(pattern, re.A),
            min_length,
            pc.match_substring_regex(texts, pattern).tolist(),
        )
        for kind, (pattern, min_length) in PATTERNS.items()
    ]
    for row_index, text in enumerate(texts.to_numpy(zero_copy_only=False)):
        spans = [
            Span(kind, *match.span(), match.start("value"))
            for kind, pattern, min_length, has_match in matchers
            if has_match[row_index]
            for match in pattern.finditer(text)
            if len(match["value"]) >= min_length
        ]
        yield text, sorted(spans, key=_span_sort_key)


def _find_unmatched_tokens(text: str, spans: list[Span]) -> Iterator[re.Match]:
    """Yield candidate tokens not fully contained in any span. ``spans`` must be sorted by start."""
    starts = [span.start for span in spans]
    running_max_end = list(accumulate((span.end for span in spans), max, initial=0))
    tokens = _CANDIDATE_PATTERN.finditer(text)
    return (
        token
        for token in tokens
        if token.end() > running_max_end[bisect_right(starts, token.start())]
    )


def _score_spans(
    text: str, matches: list[Span], formats: CredentialFormats, min_log_odds: float
) -> list[Span]:
    candidates = [
        Span(LEARNED_KIND, *token.span(), token.start())
        for token in _find_unmatched_tokens(text, matches)
    ]
    scored = (
        span._replace(log_odds=formats.log_odds(text[span.value_start : span.end]))
        for span in matches + candidates
    )
    return sorted(
        (s for s in scored if s.kind != LEARNED_KIND or s.log_odds >= min_log_odds),
        key=_span_sort_key,
    )


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span.start, _KIND_ORDER[span.kind]


def _redact_spans(text: str, spans: list[Span], mask: str) -> str:
    unmasked_parts, position = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start > position or not unmasked_parts:
            unmasked_parts.append(text[position:start])
        position = max(position, end)
    return mask.join([*unmasked_parts, text[position:]])
