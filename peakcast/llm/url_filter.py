"""URL filtering against allowlists and blocklists of any size, using a memory-mapped array of sorted hashes.

An index is a folder of Arrow files sharded by 64-bit xxhash key. Each file stores the sorted keys along with the full
strings, which resolve hash collisions. There is one entry per rule, and one per host holding the path lengths of its
rules. A URL therefore needs one lookup per domain suffix, plus a few more for each listed host.
Each machine downloads and memory-maps the files once. The pages DataFrame is never shuffled.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    pmod,
    regexp_extract,
    xxhash64,
)

from peakcast.llm.batches import split_batches_by_bytes
from peakcast.llm.frames import ascii_lower, resolve_folder_uri

SHARD_ENTRIES = 2_000_000

_SPARK_SEED = 42
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_SHARD_FILE_SCHEMA = "shard bigint, file string"
_VERDICT_SCHEMA = (
    "page_id bigint, host string, path string, rule string, verdict string"
)


@dataclass(frozen=True)
class UrlIndex:
    """Index metadata. ``files`` maps each non-empty shard to its file name; a key's shard is ``key % shards``."""

    location: str
    shards: int
    files: dict[int, str]
    longest_host: int


def build_url_index(
    rules: DataFrame, folder: str, shard_entries: int = SHARD_ENTRIES
) -> UrlIndex:
    """Index the rules (``host``, ``path``, ``verdict``) and write the result to a folder shared by all executors.

    A null path is treated as empty and matches every URL on the host. Rules are ignored if the host is missing, a
    non-empty path doesn't start with a slash, or the verdict is neither ``allow`` nor ``block``. If a rule appears with
    both verdicts, ``block`` takes precedence.
    """
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
        & col("verdict").isin("allow", "block")
    )
    valid_rules = rules.filter(is_valid).select(
        host.alias("host"), path.alias("path"), "verdict"
    )
    rule_count, max_host_length = valid_rules.agg(
        count("*"), F.max(F.length("host"))
    ).first()
    num_shards = max(ceil(2 * rule_count / shard_entries), 1)
    rule_entries = valid_rules.select(concat("host", "path").alias("text"), "verdict")
    host_entries = valid_rules.select(
        col("host").alias("text"), F.length("path").alias("path_length")
    )
    grouped = rule_entries.unionByName(host_entries, allowMissingColumns=True).groupBy(
        "text"
    )
    entries = grouped.agg(
        F.max("verdict").alias("verdict"),
        collect_set("path_length").alias("path_lengths"),
    )
    keyed = entries.withColumn("key", xxhash64("text")).withColumn(
        "shard", pmod("key", lit(num_shards))
    )
    location = resolve_folder_uri(rules.sparkSession, folder, create=True)
    shard_files = keyed.groupBy("shard").applyInArrow(
        lambda table: _write_shard(location, table), _SHARD_FILE_SCHEMA
    )
    return UrlIndex(
        location, num_shards, dict(shard_files.collect()), max_host_length or 0
    )


def _write_shard(location: str, entries: pa.Table) -> pa.Table:
    fs, folder = FileSystem.from_uri(location)
    file_name = f"url-index-{uuid.uuid4().hex}.arrow"
    with fs.open_output_stream(f"{folder}/{file_name}") as file, pa.ipc.new_file(
        file, entries.schema
    ) as writer:
        writer.write_table(entries.sort_by("key").combine_chunks())
    return pa.table({"shard": entries["shard"][:1], "file": [file_name]})


def classify_urls(
    pages: DataFrame, index: UrlIndex, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and ``verdict`` for each (``page_id``, ``url``) row.

    The host follows the first ``://`` and is ASCII-lowercased. The path excludes the query string and fragment. Both
    are empty if the URL is null or has no ``://``. A rule matches URLs on its host and all subdomains by path prefix.
    The longest rule wins, with ties broken by the longer host. If no rule matches, the verdict is ``default``.
    """
    for file_name in index.files.values():
        pages.sparkSession.sparkContext.addFile(f"{index.location}/{file_name}")

    def url_part(group: int) -> Column:
        return regexp_extract(coalesce("url", lit("")), _URL_PATTERN, group)

    parsed = pages.select(
        col("page_id").cast("bigint"),
        ascii_lower(url_part(1)).alias("host"),
        url_part(2).alias("path"),
    )
    return parsed.mapInArrow(partial(_classify_batches, index), _VERDICT_SCHEMA).fillna(
        {"verdict": default}
    )


def _classify_batches(
    index: UrlIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    mapped_index = _MappedIndex(index)
    for batch in split_batches_by_bytes(batches, "path"):
        rules = [None] * len(batch)
        verdicts = [None] * len(batch)
        for row, rule, verdict in mapped_index.fitting_rules(
            batch["host"].to_pylist(), batch["path"].to_pylist()
        ):
            rules[row], verdicts[row] = rule, verdict
        with_rule = batch.append_column("rule", pa.array(rules, pa.string()))
        yield with_rule.append_column("verdict", pa.array(verdicts, pa.string()))


class _MappedIndex:
    """Task-side, memory-mapped view of an index. Only the file pages accessed by lookups are read."""

    def __init__(self, index: UrlIndex) -> None:
        mmaps = {
            shard: pa.memory_map(SparkFiles.get(file_name))
            for shard, file_name in index.files.items()
        }
        self._index = index
        self._entries = {
            shard: pa.ipc.open_file(mmap).get_batch(0) for shard, mmap in mmaps.items()
        }

    def fitting_rules(
        self, hosts: list[str], paths: list[str]
    ) -> list[tuple[int, str, str]]:
        """Return (row index, rule, verdict) for every matching rule. Each URL's highest-priority match comes last."""
        domains = [
            (row, suffix)
            for row, host in enumerate(hosts)
            for suffix in _domain_suffixes(host, self._index.longest_host)
        ]
        candidates = sorted(
            (len(domain) + length, len(domain), row, domain + paths[row][:length])
            for (row, domain), lengths in zip(
                domains,
                self._look_up([domain for _, domain in domains], "path_lengths"),
            )
            for length in lengths or ()
            if length <= len(paths[row])
        )
        verdicts = self._look_up([rule for *_, rule in candidates], "verdict")
        return [
            (row, rule, verdict)
            for (*_, row, rule), verdict in zip(candidates, verdicts)
            if verdict
        ]

    def _look_up(self, texts: list[str], column: str) -> list:
        """Return the value of ``column`` for each text, or None for texts that are not in the index."""
        keys = _hash_keys(texts)
        text_array = pa.array(texts, pa.string())
        values = {}
        for shard, entries in self._entries.items():
            text_indices = np.flatnonzero(keys % self._index.shards == shard)
            rows = find_entries(
                entries, keys[text_indices], text_array.take(text_indices)
            )
            values.update(
                zip(
                    text_indices[rows >= 0].tolist(),
                    entries[column].take(rows[rows >= 0]).to_pylist(),
                )
            )
        return list(map(values.get, range(len(texts))))


def _domain_suffixes(host: str, max_length: int) -> list[str]:
    """Return the host and its parent domains, excluding any longer than ``max_length``."""
    labels = host[-max_length - 1 :].split(".")
    return [
        ".".join(labels[start:]) for start in range(len(host) > max_length, len(labels))
    ]


def _hash_keys(texts: list[str]) -> np.ndarray:
    """Compute hash keys that match Spark's ``xxhash64``."""
    hashes = (xxhash.xxh64_intdigest(text.encode(), _SPARK_SEED) for text in texts)
    return np.fromiter(hashes, np.uint64, len(texts)).view(np.int64)


def find_entries(
    entries: pa.RecordBatch, keys: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Return the row index of each text in ``entries``, or -1 if it is absent.

    ``entries`` must be sorted by ``key``. Hash collisions are resolved by comparing the text of rows with the same key.
    """
    sorted_keys = entries["key"].to_numpy()
    cursors = np.searchsorted(sorted_keys, keys)
    ends = np.searchsorted(sorted_keys, keys, side="right")
    row_indices = np.full(len(keys), -1)
    while len(pending := np.flatnonzero((cursors < ends) & (row_indices < 0))):
        matched = pending[
            pc.equal(
                entries["text"].take(cursors[pending]), texts.take(pending)
            ).to_numpy(zero_copy_only=False)
        ]
        row_indices[matched] = cursors[matched]
        cursors += 1
    return row_indices
