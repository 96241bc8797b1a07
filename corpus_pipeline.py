"""Pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables, and
processes the full output of the previous stage. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from peakcast.llm.decontamination import drop_contaminated
from peakcast.llm.minhash import drop_near_duplicates
from peakcast.llm.pieces import encode_pieces
from peakcast.llm.quality import filter_by_quality
from peakcast.llm.queries import (
    PIECE_MODEL,
    read_corpus_table,
    train_quality_model,
    tokenizer_path,
)
from peakcast.llm.secret_scan import redact_secrets
from peakcast.scratch import create_workspace, write_and_reload
from peakcast.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop the documents it rejects. Without labels, drop nothing."""
    return filter_by_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates that share 80% of their five-word shingles, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for modified texts. No documents are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ``ids``, round-trip ``decoded`` text and ``n_tokens``."""
    encoded = encode_pieces(docs, tokenizer_path(PIECE_MODEL), round_trip=True)
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_documents),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each stage's output in shared storage until the next is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_workspace = None
    for name, stage in STAGES:
        workspace = create_workspace(spark, name)
        docs = write_and_reload(stage(spark, docs, sf_dir), workspace.path)
        if previous_workspace:
            previous_workspace.remove()
        previous_workspace = workspace
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, redact and tokenise documents."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
