"""Test secret scanning against a brute-force regex scan. All credentials here are fake."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peakcast.llm import frames, queries
from peakcast.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from peakcast.llm.trigram_index import (
    MATCH_ALL,
    TrigramQuery,
    find_candidates,
    build_postings,
    build_trigram_query,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    normalize_rows,
    sample_rows,
    write_corpus,
)
from tests.support import collect_sorted

BASE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
FRAGMENTS = ["token", "API_KEY", "apikey", "Passwd", "secret", "=", ": ", '"', " "]
FRAGMENTS += ["AKIA", "ZZZZ9999", "ab12" * 4, "🙂", "İ"]
TRICKY_PATTERNS = [
    "ab(cd|e)?fg",
    "(abc)+x|y{2}z",
    "a[^b]cd[xy]{0,2}",
    "(abc|)d",
    "éabc",
]
SAMPLE_SECRETS = [
    "-----BEGIN RSA PRIVATE KEY-----\nTUFERVVQ\n-----END RSA PRIVATE KEY-----",
    f"ghp_{'X' * 36} xoxb-{'0' * 12} sk_live_{'X' * 20} AIza{'X' * 35}",
    f"eyJ{'X' * 9}.eyJ{'X' * 9}.{'X' * 9} postgres://nobody:madeup@example.org/db",
]


def find_matches(text: str, rules) -> list[tuple]:
    matches = (
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [span for *_, span in sorted(matches)]


def reference_secret_scan(doc_id: int | None, text: str | None) -> tuple:
    base_spans = find_matches(text or "", BASE_RULES)
    all_spans = find_matches(
        text or "",
        [*BASE_RULES, *((rule.kind, rule.pattern, 0, 1) for rule in FORMAT_RULES)],
    )
    counts = (
        sum(span.startswith(kind) for span in base_spans) for kind, *_ in BASE_RULES
    )
    return (
        doc_id,
        *counts,
        sha256(",".join(base_spans).encode()).hexdigest(),
        ",".join(all_spans),
    )


def matches_query(query: TrigramQuery | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def test_spans_match_reference_scan(spark, sample_tables, tmp_path):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(400)]
    boundary_texts = [f"{'é' * 505}{'.' * pad}AKIA{'Z' * 12}" for pad in range(10, 16)]
    texts = [
        *random_texts,
        *boundary_texts,
        *SAMPLE_SECRETS,
        "token=secret = swallowed",
        "token=12345678 " * 3000,
    ]
    rows = [
        *sample_rows(sample_tables, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *enumerate(texts, 5000),
    ]
    actual = queries.document_secrets(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert normalize_rows(actual) == normalize_rows(
        reference_secret_scan(*row) for row in rows
    )
    assert {
        span.partition(":")[0] for row in actual for span in row.spans.split(",")
    } > {rule.kind for rule in RULES}


@pytest.mark.parametrize(
    "pattern", [*(rule.pattern for rule in RULES), *TRICKY_PATTERNS]
)
@given(data=st.data())
@settings(deadline=None, max_examples=25)
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert matches_query(build_trigram_query(pattern), text)


def test_queries_filter_only_on_required_trigrams():
    assert (
        build_trigram_query("[0-9a-f]{32,}")
        == build_trigram_query("abc|d")
        == build_trigram_query("(abc)*")
        == MATCH_ALL
    )
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    or_query = build_trigram_query("(token|api_?key)=.+")
    assert [
        matches_query(or_query, text)
        for text in ("apikey=", "TOKEN=", "token", "api key=")
    ] == [True, True, False, False]


def test_full_index_supports_ad_hoc_queries(spark):
    postings_df = build_postings(
        make_documents(
            spark, [(1, "Needle"), (2, "need a ladle"), (3, "hay"), (4, None)]
        )
    )
    candidates_df = find_candidates(
        postings_df, [build_trigram_query("needle"), build_trigram_query("hay|straw")]
    )
    assert collect_sorted(candidates_df.select("key.doc_id", "hold")) == [
        (1, [True, False]),
        (3, [False, True]),
    ]


@pytest.mark.parametrize("broadcast_rows", [frames.BROADCAST_ROWS, 0])
def test_redaction_replaces_overlapping_spans_once(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    secret_rows = [
        (1, f'🙂 token = "{"ab" * 16}-tail" and AKIA{"Z" * 16}'),
        (9101, f"{'0' * 32}, {'1' * 32}!"),
    ]
    redacted_rows = [(1, '🙂 *" and *'), (9101, "*, *!")]
    docs_df = make_documents(spark, secret_rows + EDGE_CASE_ROWS).selectExpr(
        "*", "-1L AS n_chars"
    )
    redacted_df = redact_secrets(docs_df, placeholder="*", length_column="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [(*row, len(row[1])) for row in redacted_rows] + [
        (*row, -1) for row in EDGE_CASE_ROWS
    ]
    assert normalize_rows(
        redacted_df.select("doc_id", "text", "n_chars")
    ) == normalize_rows(expected)


def test_finds_secrets_when_all_rules_require_full_scan(spark):
    (row,) = scan_secrets(
        make_documents(spark, [(1, "a 1234 b")]), [SecretRule("pin", "[0-9]{4}")]
    ).collect()
    assert [(span.kind, span.start, span.end) for span in row.spans] == [("pin", 2, 6)]
