"""Test secret detection using patterns and learned formats. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string
from itertools import product

from starledger.llm import queries, secret_scan
from starledger.llm.automata import learn_automaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_sample_texts,
    add_conflicting_columns,
)

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(passw(or)?d|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        3,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def make_fake_secret(prefix, seed, alphabet=string.ascii_letters + string.digits):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=24))


def test_state_merging_preserves_prefix_and_generalizes_random_suffix():
    automaton = learn_automaton(make_fake_secret("zq_", seed) for seed in range(200))
    assert len(automaton.moves) <= 6
    match_score, mismatch_score = (
        automaton.log_likelihood(make_fake_secret(p, 999)) for p in ("zq_", "ab_")
    )
    assert match_score > mismatch_score + 10


def test_state_merging_recovers_simple_grammar():
    rng = random.Random(0)
    automaton = learn_automaton("ab" * int(rng.expovariate(0.7)) for _ in range(2000))
    assert len(automaton.moves) == 2
    texts = (
        "".join(letters)
        for length in range(13)
        for letters in product("ab", repeat=length)
    )
    assert 0.98 < sum(math.exp(automaton.log_likelihood(text)) for text in texts) <= 1


def test_patterns_use_code_point_offsets_and_skip_short_matches(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        '🙂é PassWord : "hunter22" and api_key=' + "0a" * 12,
        "token=short secret=token=abcdef ſecret=abcdef",
        "AKIA" + "A1" * 8 + " AKIA" + "B" * 15 + " " + "f" * 23 + " AKIA" + "7" * 30,
    ]
    docs = add_conflicting_columns(documents(spark, texts * 2, [None] * len(texts) * 2))
    formats = secret_scan.learn_formats(secret_scan.label_credentials(docs.limit(0)))
    rows = secret_scan.scan_secrets(docs, formats).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert [span[:3] for span in row.secrets] == reference_secret_spans(row.text)
        assert (row.redacted == row.text) == (not row.secrets) and row._found == "mine"
    assert '🙂é PassWord : "[REDACTED]" and api_key=[REDACTED]' in {
        row.redacted for row in rows
    }


def test_format_learned_from_assignments_detects_standalone_secret(spark):
    training_texts = [
        f"token = '{make_fake_secret('zq_live_', seed)}'" for seed in range(60)
    ]
    training_texts += [
        make_fake_secret("", seed, "0123456789abcdef") for seed in range(60)
    ]
    secret_text = f"use {make_fake_secret('zq_live_', 999)} here"
    clean_text = f"internationalization 4111111111111111 some_long_variable_name {make_fake_secret('', 5)}"
    docs = documents(spark, [secret_text, clean_text, *training_texts])
    scanned_df = secret_scan.scan_secrets(
        docs, secret_scan.learn_formats(secret_scan.label_credentials(docs))
    )
    secret_row, clean_row = scanned_df.where("doc_id < 2").orderBy("doc_id").collect()
    assert [span[:3] for span in secret_row.secrets] == [("learned", 4, 36)]
    assert (secret_row.redacted, clean_row.secrets) == ("use [REDACTED] here", [])


def test_empty_table(spark):
    docs = documents(spark, [])
    formats = secret_scan.learn_formats(secret_scan.label_credentials(docs))
    assert secret_scan.scan_secrets(docs, formats).collect() == []


def test_query_lists_all_pattern_matches(spark, samples):
    texts = load_sample_texts(samples, "sf0.01")
    rows = queries.secret_findings(spark, str(samples / "sf0.01")).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = [
            ":".join(map(str, span))
            for span in reference_secret_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
