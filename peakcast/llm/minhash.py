"""Near-duplicate document detection using a multi-index Hamming join on b-bit MinHash signatures.

A signature stores 16 bits of each MinHash value (Li and König 2010) and is split into ``chunks``. By the pigeonhole
principle, two signatures within Hamming distance ``chunks * (chunk_errors + 1) - 1`` have at least one chunk with at
most ``chunk_errors`` mismatches (Norouzi et al. 2012). Each chunk is indexed once for every way of omitting that many
positions, so all such pairs share a bucket.

Signatures that share a bucket and are within the radius are connected into candidate groups. Only texts in these groups
are read again, to verify each pair within the radius against its full shingle sets. Documents with identical shingle
sets are collapsed into one representative.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    posexplode,
    substring,
    xxhash64,
)

from peakcast.llm.batches import (
    SLICE_BYTES,
    split_batches_by_bytes,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_start_mask,
    split_words,
)
from peakcast.llm.components import connected_components, with_components
from peakcast.llm.frames import (
    Save,
    broadcast_if_small,
    document_key,
    join_on_document_key,
    join_summary,
    scratch_tables,
)
from peakcast.llm.linking import find_spanning_links, with_group_sizes
from peakcast.scratch import checkpoint_to_storage

_SIGNATURE_DTYPE = np.dtype("<u2")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and index parameters for near-duplicate detection.

    With the defaults, a pair with exactly 80% Jaccard similarity falls outside the radius with probability 3 in
    100,000, and a pair at 85% with probability below 1 in 10 million. ``block_rows`` limits the number of texts
    processed per block and doesn't affect results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    chunks: int = 16
    chunk_length: int = 5
    chunk_errors: int = 1
    block_rows: int = 128

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.chunks, self.block_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"sizes must be positive, and min_percent at most 100: {self}"
            )
        if not 0 <= self.chunk_errors < self.chunk_length:
            raise ValueError("a chunk must be longer than its allowed errors")

    @property
    def length(self) -> int:
        """The number of MinHash values in a signature."""
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which the index is guaranteed to find a pair."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def variants(self) -> list[tuple[int, ...]]:
        """All combinations of chunk positions that remain after omitting ``chunk_errors`` of them."""
        return list(
            combinations(
                range(self.chunk_length), self.chunk_length - self.chunk_errors
            )
        )


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle width has one shingle. A
    null or blank text has none and matches nothing. Shingles are compared by their 64-bit hashes.
    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. Rows with the
    same id belong to the same component. A row with a null id matches nothing, has no component and is kept.
    """
    return _cluster_documents(docs, settings).drop("key")


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates`` with all their columns, deduplicated on id and text."""
    status_counts = _cluster_documents(docs, settings).groupBy("key", "kept").count()
    duplicate_keys = checkpoint_to_storage(
        status_counts.filter(~col("kept") | (col("count") > 1))
    )
    deduplicated = join_on_document_key(
        docs, duplicate_keys.filter("kept").select("key"), "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return join_on_document_key(docs, duplicate_keys.select("key"), "left_anti").union(
        deduplicated
    )


def _cluster_documents(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    texts = docs.select(
        document_key().alias("key"), col("doc_id").cast("bigint").alias("id"), "text"
    )
    with scratch_tables(docs.sparkSession, "minhash") as save:
        sketches = save(_compute_sketches(texts, settings))
        valid_sketches = sketches.filter(
            col("id").isNotNull() & (col("n_shingles") > 0)
        )
        distinct_sets = save(
            valid_sketches.groupBy("digest", "signature").agg(
                F.min("id").alias("id"), F.count("*").alias("copies")
            )
        )
        near_duplicate_links = _verify_candidate_links(
            texts, _find_candidate_groups(distinct_sets, settings, save), settings, save
        )
        duplicate_sets = distinct_sets.filter("copies > 1").select(
            "digest", col("id").alias("root")
        )
        exact_duplicate_links = join_summary(
            valid_sketches, duplicate_sets, ["digest"], duplicate_sets.count()
        ).select("id", "root")
        clustered = with_components(
            sketches, near_duplicate_links.union(exact_duplicate_links), save
        )
        return checkpoint_to_storage(
            clustered.selectExpr(
                "key", "id AS doc_id", "n_shingles", "component_id", "kept"
            )
        )


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            sets = shingle_sets(batch["text"].fill_null(""), settings.shingle_words)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "id": batch["id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "signature": [
                        signature.tobytes()
                        for signature in compute_signatures(sets, settings.length)
                    ],
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        sketch_batches,
        f"key {key_type}, id bigint, n_shingles bigint, digest binary, signature binary",
    )


def _find_candidate_groups(
    distinct_sets: DataFrame, settings: MinHashSettings, save: Save
) -> DataFrame:
    """Return ``(group, id)`` for each set with another signature within the radius. Such pairs share a group."""
    row_weight = lit(1 / (4 * settings.block_rows))
    entries = with_buckets(distinct_sets, settings).select(
        col("bucket").alias("group"), "id", row_weight.alias("weight")
    )
    collisions = with_group_sizes(
        entries,
        most_groups=distinct_sets.count()
        * len(settings.variants)
        * settings.chunks
        // 2,
    )
    members = collisions.join(
        distinct_sets.select("id", col("signature").alias("payload")), "id"
    )
    components = connected_components(
        find_spanning_links(members, partial(_signature_predicate, settings), save),
        save,
    )
    roots = components.select("root", col("root").alias("id")).distinct()
    return save(components.unionByName(roots).withColumnRenamed("root", "group"))


def _verify_candidate_links(
    texts: DataFrame, candidate_groups: DataFrame, settings: MinHashSettings, save: Save
) -> DataFrame:
    payloads = texts.select("id", col("text").cast("binary").alias("payload")).filter(
        col("payload").isNotNull()
    )
    members = save(payloads.join(broadcast_if_small(candidate_groups), "id").distinct())
    row_weight = greatest(
        F.length("payload") / SLICE_BYTES, lit(1 / settings.block_rows)
    )
    members_with_sizes = with_group_sizes(
        members.withColumn("weight", row_weight), most_groups=members.count()
    )
    return find_spanning_links(
        members_with_sizes, partial(_jaccard_predicate, settings), save
    )


def with_buckets(df: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Explode each row into one row per ``bucket`` of its ``signature``, with a bucket for each chunk and variant."""
    chunk_bytes = settings.chunk_length * _SIGNATURE_DTYPE.itemsize
    chunks = array(
        *(
            substring("signature", i * chunk_bytes + 1, chunk_bytes)
            for i in range(settings.chunks)
        )
    )

    def hash_variant(variant: int, positions: tuple[int, ...]) -> Column:
        symbols = (
            substring(
                "chunk", pos * _SIGNATURE_DTYPE.itemsize + 1, _SIGNATURE_DTYPE.itemsize
            )
            for pos in positions
        )
        return xxhash64("chunk_number", lit(variant), *symbols)

    buckets = array(
        *(
            hash_variant(variant, positions)
            for variant, positions in enumerate(settings.variants)
        )
    )
    chunked = df.select("*", posexplode(chunks).alias("chunk_number", "chunk"))
    return chunked.select(*df.columns, explode(buckets).alias("bucket"))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts)
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that a short text's only shingle doesn't include words from the next text.
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * width, np.uint64)
    padded[
        np.arange(len(words.codes)) + lengths_to_parent_indices(words.counts) * width
    ] = word_hashes[words.codes]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = (hashes ^ padded[offset : offset + len(hashes)]) * _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    counts = np.maximum(words.counts - (width - 1), words.counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(lengths_to_offsets(words.counts + width), counts)
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]


def compute_signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """Return one row of ``length`` 16-bit MinHash values per set. Empty sets get all-zero signatures."""
    sizes = np.array([len(shingles) for shingles in sets])
    values = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    min_hashes = np.zeros((length, len(sets)), np.uint64)
    for i in range(length):
        permuted = values * np.uint32(xxhash.xxh32_intdigest(b"permutation", i) | 1)
        min_hashes[i, sizes > 0] = np.minimum.reduceat(permuted, starts)
    return np.ascontiguousarray(
        (min_hashes.T * _ODD_MULTIPLIER)
        >> np.uint64(64 - 8 * _SIGNATURE_DTYPE.itemsize),
        _SIGNATURE_DTYPE,
    )


def _within_radius(
    symbols: np.ndarray, radius: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return np.count_nonzero(symbols[left] != symbols[right], axis=1) <= radius


def _signature_predicate(settings: MinHashSettings, payloads: pa.Array) -> Callable:
    signatures = (
        flatten_bytes(payloads)[0].view(_SIGNATURE_DTYPE).reshape(-1, settings.length)
    )
    return partial(_within_radius, signatures, settings.radius)


def _jaccard_predicate(settings: MinHashSettings, payloads: pa.Array) -> Callable:
    sets = shingle_sets(
        payloads.cast(pa.large_string(), safe=False), settings.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in sets])
    signatures = compute_signatures(sets, settings.length)

    def intersection_size(i: int, j: int) -> int:
        return np.count_nonzero(
            sets[i].take(sets[i].searchsorted(sets[j]), mode="clip") == sets[j]
        )

    def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = _within_radius(signatures, settings.radius, left, right) & (
            sizes[left] > 0
        )
        left, right = left[is_match], right[is_match]
        overlap = np.fromiter(
            map(intersection_size, left.tolist(), right.tolist()), np.int64, len(left)
        )
        is_match[np.flatnonzero(is_match)] = 100 * overlap >= settings.min_percent * (
            sizes[left] + sizes[right] - overlap
        )
        return is_match

    return is_near_duplicate
