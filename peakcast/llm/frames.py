"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    posexplode,
    struct,
    translate,
    xxhash64,
)

from peakcast.files import FileSystemClient
from peakcast.operators.joins import join_per_key
from peakcast.scratch import create_workspace, write_and_reload

BROADCAST_ROWS = 1_000_000

# Writes a DataFrame to shared storage and returns the reloaded DataFrame.
Save = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Save]:
    """Yield a function that saves intermediate tables to shared storage. The tables are deleted on exit."""
    table_ids = count()
    with create_workspace(spark, purpose) as workspace:
        yield lambda df: write_and_reload(df, f"{workspace.path}/{next(table_ids)}")


def resolve_folder_uri(spark: SparkSession, folder: str, create: bool = False) -> str:
    """Return the folder's fully qualified URI, so Arrow on executors resolves the same file system as Spark."""
    fs = FileSystemClient(spark, folder)
    if create:
        fs.make_folder(folder)
    (location,) = fs.glob(folder)
    return (
        Path(location.removeprefix("file:")).as_uri()
        if location.startswith("file:")
        else location
    )


def cache_per_worker(
    spark: SparkSession, build: Callable[[Any], Any], model: Any
) -> Callable[[], Any]:
    """Return a getter for ``build(model)``, which is computed once per Python worker and cached across tasks."""
    broadcast_state = spark.sparkContext.broadcast({"model": model})

    def get_or_build() -> Any:
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = build(broadcast_state.value["model"])
        return broadcast_state.value["built"]

    return get_or_build


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``BROADCAST_ROWS`` rows. Expects a narrow, materialised table."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow summary table that has one row per key and at most ``max_rows`` rows.

    Uses a broadcast join if that bound is small, and otherwise a shuffle join that allows skewed keys to be split.
    """
    if max_rows <= BROADCAST_ROWS:
        return df.join(broadcast(summary_df), list(keys), how)
    return join_per_key(df, summary_df, keys, how)


def document_key() -> Column:
    """Return the document join key. Its text hash distinguishes different texts with duplicate or null ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_document_key(docs: DataFrame, keyed_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialised table whose ``key`` column holds a ``document_key``.

    A small table is broadcast to avoid shuffling the document text.
    """
    key_column = unique_column_name(docs, "key")
    renamed_df = broadcast_if_small(keyed_df.withColumnRenamed("key", key_column))
    return docs.join(renamed_df, document_key() == col(key_column), how).drop(
        key_column
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def explode_word_ngrams(df: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per n-gram of ``width`` words, with ``position``, ``gram`` and ``gram_hash``."""
    num_ngrams = greatest(F.size("words") - (width - 1), lit(0))
    ngrams = arrays_zip(
        *(
            F.slice("words", offset + 1, num_ngrams).alias(f"word{offset}")
            for offset in range(width)
        )
    )
    other_columns = [name for name in df.columns if name != "words"]
    exploded_df = df.select(
        *other_columns, posexplode(ngrams).alias("position", "gram")
    )
    return exploded_df.withColumn("gram_hash", xxhash64("gram"))


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic value in [0, 1), so a retried task samples the same rows."""
    return pmod(xxhash64(*columns), lit(2**52)) / 2**52


def sum_arrays(partial_sums: DataFrame, size: int) -> np.ndarray:
    """Sum the length-``size`` arrays in the ``sums`` column element-wise, collecting only the total to the driver."""
    position_totals = (
        partial_sums.select(posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    total = np.zeros(size)
    total[position_totals["pos"].to_numpy()] = position_totals["total"].to_numpy()
    return total
