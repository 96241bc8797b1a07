"""Tests for license scanning against a reference phrase search and on modified notices."""

import re

import pytest

from peakcast.llm import queries
from peakcast.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from peakcast.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    normalize_rows,
    generate_text,
    sample_rows,
    write_corpus,
)

LICENSE_PHRASES = {
    b"cc by": "cc-by",
    b"general public license": "gpl",
    b"all rights reserved": "reserved",
}


def reference_license_search(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if b" ".join(words[start : start + phrase.count(b" ") + 1]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrases_match_reference_search(spark, sample_tables, tmp_path):
    edge_cases = [
        "CC_BY cc-by CC\nBY cc",
        "all rights, all rights reserved",
        "general public x license",
        "cc byé",
        "cc",
    ]
    rows = (
        sample_rows(sample_tables, "documents", "doc_id", "text")
        + EDGE_CASE_ROWS
        + list(enumerate(edge_cases, 5000))
    )
    report = queries.document_licenses(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert normalize_rows(row[:6] for row in report) == normalize_rows(
        reference_license_search(*row) for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in report
    )
    assert {(row.labels, row.score) for row in report} >= {
        ("", 0.0),
        ("mit", 1.0),
        ("cc-by,cc-by-nc", 1.0),
    }


def test_matches_modified_notice_but_not_reordered_or_truncated_notices(spark):
    words = next(
        notice.text for notice in LICENSE_NOTICES if notice.label == "mit"
    ).split()
    modified = [*words[:8], "and", "forever", *words[8:18], *words[19:]]
    reordered = words[20:] + words[10:20] + words[:10]
    texts = [
        f"{generate_text(1, 50)} {' '.join(variant)} {generate_text(2, 50)}"
        for variant in (modified, reordered, words[:15])
    ]
    modified_row, *other_rows = (
        scan_licenses(make_documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    (span,) = modified_row.spans
    assert (span.label, span.first_word, span.last_word) == (
        "mit",
        50,
        49 + len(modified),
    )
    assert span.coverage == pytest.approx(1 - 1 / len(words))
    assert [row.spans for row in other_rows] == [[], []]


def test_finds_overlapping_matches_and_ignores_too_short_templates(spark):
    templates = [
        LicenseTemplate("echo", "ha ha ha"),
        LicenseTemplate("word", "ha"),
        LicenseTemplate("nothing", ""),
    ]
    (row,) = scan_licenses(
        make_documents(spark, [(1, "ha ha ha ha ha")]), templates
    ).collect()
    assert [(span.label, span.first_word) for span in row.spans] == [
        ("echo", 0),
        ("echo", 1),
        ("echo", 2),
    ]
