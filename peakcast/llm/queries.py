"""Report queries that run each corpus operator on a directory of tables and return one row per input row.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from peakcast.llm.decontamination import scan_contamination
from peakcast.llm.embedding_dedup import find_embedding_duplicates
from peakcast.llm.language import fit_language_model
from peakcast.llm.license_templates import BASE_PHRASES
from peakcast.llm.licenses import scan_licenses
from peakcast.llm.minhash import MinHashSettings, find_near_duplicates
from peakcast.llm.pieces import encode_pieces
from peakcast.llm.quality import QualityModel, fit_quality_model
from peakcast.llm.secret_scan import BASE_RULES, scan_secrets
from peakcast.llm.token_files import read_token_files, write_token_files
from peakcast.llm.url_filter import build_url_index, classify_urls
from peakcast.scratch import create_workspace
from peakcast.session import create_literal_df
from peakcast.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
URL_RULES = (
    {"verdict": "allow", "host": "org", "path": "/"},
    {"verdict": "block", "host": "example.org", "path": "/es/"},
    {"verdict": "block", "host": "example.org", "path": "/en/1"},
    {"verdict": "allow", "host": "com", "path": "/fr/"},
    {"verdict": "block", "host": "com", "path": "/de/"},
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model, holding out a third of the labels for testing."""
    return fit_quality_model(docs, labels.filter(~_in_fold(1, 3)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% or higher Jaccard similarity of four-word shingles, and mark one per cluster to keep."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        MinHashSettings(shingle_words=4),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base licence phrase positions, all its licence labels, and its highest coverage."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))

    def format_labels(spans_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_col}.label")), ",")

    return scanned.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
    )


def packed_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files to a workspace, and read back each document's location, length and checksum."""
    output_dir = create_workspace(spark, "tokens").path
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), output_dir, END_ID
    )
    return read_token_files(spark, output_dir, with_ids=False)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being high quality and whether its label was held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's same-label matches at cosine similarity >= 0.98, its cluster, and which vector to keep."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    prediction = fit_language_model(docs.filter(~held_out)).predict(col("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), prediction.alias("best"))
    return scored.select(
        "doc_id", "held_out", col("best.lang").alias("lang_pred"), "best.score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and where the best match starts."""
    scanned = scan_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    best_match = get(
        F.filter(
            "leaks", lambda leak: leak["similarity"] == array_max("leaks.similarity")
        ),
        0,
    )
    summary = scanned.withColumns(
        {"n_items": size("leaks").cast("bigint"), "best": best_match}
    )
    return summary.select("doc_id", "contaminated", "n_items", "best.*")


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token count, with SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_pieces(
        docs, tokenizer_path(PIECE_MODEL, tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``. Pages that match no rule are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        build_url_index(rules, create_workspace(spark, "urls").path),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret count per base rule, a digest of the base rule spans, and all its secret spans."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["rule"] < len(BASE_RULES))
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in BASE_RULES),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
