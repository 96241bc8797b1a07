"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

import math
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from peakcast.llm import frames, queries
from peakcast.llm.components import connected_components
from peakcast.llm.frames import scratch_tables
from peakcast.llm.linking import find_spanning_links, with_group_sizes
from peakcast.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
    shingle_sets,
    compute_signatures,
    with_buckets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    normalize_rows,
    generate_text,
    sample_rows,
)
from tests.llm.graphs import find_component_roots
from tests.support import create_df, collect_sorted


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    shingled_docs = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if shingle_set and doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(valid_docs, 2)
        if 100 * min(len(a), len(b)) >= 80 * max(len(a), len(b))
        and 180 * len(a & b) >= 80 * (len(a) + len(b))
    ]
    roots = find_component_roots(edges)
    return [
        (
            doc_id,
            len(shingle_set),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingle_set in shingled_docs
    ]


def test_sample_corpus_matches_brute_force(spark, sample_tables):
    expected = brute_force_dedup(
        sample_rows(sample_tables, "documents", "doc_id", "text"), width=4
    )
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert normalize_rows(
        queries.near_duplicate_documents(spark, sample_tables)
    ) == normalize_rows(expected)


@pytest.mark.parametrize("broadcast_rows", [frames.BROADCAST_ROWS, 0])
def test_edge_cases_chains_and_split_groups_match_brute_force(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    words = generate_text(1, 400).split()
    chain = [" ".join(words[start : start + 104]) for start in range(0, 200, 10)]
    at_threshold = [
        " ".join(generate_text(2, 104).split()[:count]) for count in (104, 84)
    ]
    below_threshold = [
        " ".join(generate_text(3, 104).split()[:count]) for count in (104, 83)
    ]
    large_cluster = [
        replace_words(generate_text(4, 200), seed, seed % 8) for seed in range(120)
    ]
    shared_prefix = [
        f"{generate_text(5, 120)} {generate_text(100 + seed, 25)}" for seed in range(60)
    ]
    short_texts = ["Two  words", "two\nWORDS", "words two", "Été", "été"]
    texts = (
        chain[::2]
        + chain[1::2]
        + at_threshold
        + below_threshold
        + large_cluster[::-1]
        + shared_prefix
        + short_texts
    )
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual_df = find_near_duplicates(
        make_documents(spark, rows), MinHashSettings(block_rows=8)
    )
    assert normalize_rows(actual_df) == normalize_rows(brute_force_dedup(rows, width=5))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(6, 300)
    rows = [
        (3, text),
        (3, text),
        (5, replace_words(text, 1, 1)),
        (4, text.upper()),
        (6, None),
        (7, None),
        (None, text),
    ]
    docs_df = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df.select("doc_id", "key")) == [
        (None, "extra"),
        (3, "extra"),
        (6, "extra"),
        (7, "extra"),
    ]


@pytest.mark.parametrize(
    "settings",
    [MinHashSettings(), MinHashSettings(chunks=4, chunk_length=6, chunk_errors=2)],
)
def test_signatures_within_hamming_radius_always_share_a_bucket(spark, settings):
    rng, rows = np.random.default_rng(0), []
    for pair_id in range(200):
        left = rng.integers(
            0, 2**16, (settings.chunks, settings.chunk_length), np.uint16
        )
        # Every chunk exceeds the mismatch limit by one, except for a single chunk in even-numbered pairs.
        # Odd-numbered pairs therefore fall just outside the radius.
        mismatches = np.full(settings.chunks, settings.chunk_errors + 1)
        mismatches[rng.integers(settings.chunks)] -= pair_id % 2 == 0
        right = left ^ rng.permuted(
            np.arange(settings.chunk_length) < mismatches[:, None], axis=1
        )
        assert np.count_nonzero(left != right) == settings.radius + pair_id % 2
        rows += [(pair_id, left.tobytes()), (pair_id, right.tobytes())]
    counts_df = (
        with_buckets(create_df(spark, rows, "pair int, signature binary"), settings)
        .groupBy("pair", "bucket")
        .count()
    )
    assert {row.pair for row in counts_df.filter("count = 2").collect()} == set(
        range(0, 200, 2)
    )


def test_signature_distances_at_threshold_are_binomial():
    settings = MinHashSettings()
    texts = [
        " ".join(generate_text(seed, 104).split()[:count])
        for seed in range(2000)
        for count in (104, 84)
    ]
    signatures = compute_signatures(
        shingle_sets(pa.array(texts), settings.shingle_words), settings.length
    )
    distances = np.count_nonzero(signatures[::2] != signatures[1::2], axis=1)
    assert distances.mean() == pytest.approx(0.2 * settings.length, rel=0.03)
    assert distances.std() == pytest.approx(math.sqrt(0.16 * settings.length), rel=0.08)
    assert distances.max() <= settings.radius


def test_large_group_needs_few_comparisons_per_member(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_matcher(payloads):
        def match_all(left, right):
            comparison_count.add(len(left))
            return np.ones(len(left), bool)

        return match_all

    members_df = spark.range(20_000).select(
        "id", lit(1).cast("bigint").alias("group"), lit(1 / 256).alias("weight")
    )
    with scratch_tables(spark, "test") as materialize:
        edges_df = find_spanning_links(
            with_group_sizes(members_df, 1).withColumn("payload", lit(b"x")),
            make_matcher,
            materialize,
        )
        assert collect_sorted(
            connected_components(edges_df, materialize).groupBy("root").count()
        ) == [(0, 19_999)]
    assert comparison_count.value < 2 * 20_000


def test_connected_components_of_long_shuffled_chain(spark):
    nodes = np.random.default_rng(1).permutation(300).tolist()
    edges = [*zip(nodes, nodes[1:]), (500, 500), (601, 600), (600, 601), (None, 7)]
    with scratch_tables(spark, "test") as materialize:
        actual = collect_sorted(
            connected_components(
                create_df(spark, edges, "id bigint, root bigint"), materialize
            )
        )
    assert actual == [*((node, 0) for node in range(1, 300)), (601, 600)]
