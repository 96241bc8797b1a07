"""Synthetic test documents, and edge-case rows that every operator must handle."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df, to_arrow_table

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "id",
    "root",
    "words",
    "spans",
    "ends",
    "hold",
    "score",
    "quality",
    "count",
    "kept",
    "ids",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "klmnprstvz" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` words in ``text`` with random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    "\x00",
    "123 456",
    "ÄÖ İı ΣΑΣ K 日本語 🙂 e\u0301\u00a0x",
    generate_text(99, 30_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=9000),
    *[(9100, "the same row twice")] * 2,
    (9101, "one id with a first text"),
    (9101, "and here with quite another"),
    (None, "a row without any id"),
    (None, None),
]


def make_documents(spark, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    extra_cols = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        create_df(spark, rows, SCHEMAS["documents"])
        .repartition(3)
        .select("*", *extra_cols)
    )


def write_corpus(
    output_dir: Path, schemas: dict[str, str] | None = None, **tables: list[tuple]
) -> str:
    """Write the corpus tables to ``output_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in (SCHEMAS | (schemas or {})).items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def normalize_rows(rows) -> list[str]:
    """Convert rows to sorted strings for order-independent, null-safe comparison."""
    return sorted(
        repr(tuple(row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )
