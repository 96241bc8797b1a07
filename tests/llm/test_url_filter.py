"""Test URL classification against a brute-force check of every rule."""

import random

import numpy as np
import pyarrow as pa

from peakcast.llm import queries
from peakcast.llm.url_filter import build_url_index, find_entries, classify_urls
from tests.llm.corpus import SCHEMAS, normalize_rows, sample_rows, write_corpus
from tests.support import create_df, collect_sorted

RULES_SCHEMA = "host string, path string, verdict string"

# These URLs are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://org",
    "http://org/",
    "HTTP://WWW.Example.ORG/es/1?a=/b#c",
    "http://example.org/ES/",
    "http://badexample.org/es/",
    "http://example.org?x=/es/",
    "http://example.org:80/es/",
    "http://example.org./es/",
    "http://..example.org/en/10\n",
    "x?://É.com/de/ü#://y.org/",
    f"http://{'a.' * 50_000}com/fr/{'b' * 50_000}",
]


def reference_url_filter(
    page_id: int | None, url: str | None, rules: list[tuple], default: str = "allow"
) -> tuple:
    host_and_path = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, 0, None, default))[2:]


def test_sample_and_edge_case_urls_match_reference(spark, sample_tables, tmp_path):
    pages = [
        *sample_rows(sample_tables, "pages", "page_id", "url"),
        *enumerate(EDGE_CASE_URLS * 2),
        (None, "a://b.org/"),
    ]
    rules = [
        (rule["host"], rule["path"], rule["verdict"]) for rule in queries.URL_RULES
    ]
    actual_df = queries.url_verdicts(spark, write_corpus(tmp_path, pages=pages))
    assert normalize_rows(actual_df) == normalize_rows(
        reference_url_filter(*page, rules) for page in pages
    )


def test_sharded_index_matches_reference(spark, tmp_path):
    rng = random.Random(0)

    def make_host():
        return ".".join(rng.choices("abcé", k=rng.randint(1, 4)))

    def make_path():
        return "".join(
            f"/{segment}" for segment in rng.choices("xyü", k=rng.randint(0, 3))
        )

    rules = [
        (f"{make_host()}.{make_host()}", make_path(), rng.choice(["allow", "block"]))
        for _ in range(1500)
    ]
    pages = [
        (page_id, f"https://{make_host()}.{make_host()}{make_path()}")
        for page_id in range(800)
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("a", "/", None),
        ("a", "/", "maybe"),
        ("a.", "a", "block"),
    ]
    index = build_url_index(
        create_df(spark, rules + invalid_rules, RULES_SCHEMA),
        str(tmp_path),
        shard_entries=1000,
    )
    assert len(index.files) == 3
    conflicting_columns_df = create_df(spark, pages, SCHEMAS["pages"]).selectExpr(
        "*", "1 AS host", "2 AS verdict"
    )
    actual_df = classify_urls(conflicting_columns_df, index, "review")
    assert normalize_rows(actual_df) == normalize_rows(
        reference_url_filter(*page, rules, "review") for page in pages
    )


def test_uses_default_verdict_without_rules(spark, tmp_path):
    index = build_url_index(create_df(spark, [], RULES_SCHEMA), str(tmp_path))
    pages_df = create_df(spark, [(1, "http://a.b/c")], SCHEMAS["pages"])
    assert collect_sorted(classify_urls(pages_df, index, "block")) == [
        (1, "a.b", "/c", None, "block")
    ]


def test_key_collisions_are_resolved_by_string_comparison():
    entries = pa.record_batch(
        {"key": [-5, 7, 7, 7], "text": ["low", "first", "second", "third"]}
    )
    positions = find_entries(
        entries,
        np.array([7, 7, 7, -5, 9]),
        pa.array(["third", "first", "other", "low", "third"]),
    )
    assert positions.tolist() == [3, 1, -1, 0, -1]
