"""Licence detection by diagonal voting, using only built-in Spark functions.

Document word bigrams are joined to template bigrams on their hash. Each match votes for its *diagonal*, the document
position minus the template position. An exact copy of a template puts all its votes on one diagonal. An inserted or
deleted word shifts later votes to an adjacent one, so nearby diagonals are merged into spans. Each span is verified
against the actual words, which must meet the template's minimum coverage. Full document text is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    inline,
    lag,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from peakcast.llm.frames import ascii_lower, document_key, explode_word_ngrams
from peakcast.llm.license_templates import TEMPLATES, LicenseTemplate
from peakcast.operators.joins import join_per_key

GRAM_WORDS = 2
_WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted, verified licence ``spans`` for each input row.

    Each span holds ``first_word`` and ``last_word`` (zero-based), the ``template`` index and its ``label``, and
    ``coverage``. Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. Null or
    empty text has no words or spans, and single-word templates never match. Each row gets the spans of its own text,
    even if its id is null or duplicated.
    """
    words_df = docs.select(
        document_key().alias("key"), _words(col("text")).alias("words")
    )
    matches = explode_word_ngrams(words_df, GRAM_WORDS).join(
        broadcast(_template_grams(docs.sparkSession, templates)), "gram_hash"
    )
    span = struct(
        "first_word", "last_word", "template.template", "template.label", "coverage"
    )
    spans_df = (
        _verify_spans(_merge_diagonals(_collect_diagonal_votes(matches)))
        .groupBy("key")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    n_words = zeroifnull(regexp_count("text", lit(_WORD))).cast("bigint")
    word_counts = docs.select(document_key().alias("key"), n_words.alias("n_words"))
    joined_df = join_per_key(word_counts, spans_df, ["key"], "left")
    return joined_df.select(
        "key.doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(coalesce(text, lit(""))), lit(_WORD), 0)


def _template_grams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return one row per template bigram. Templates are embedded as query plan literals, which limits their size."""
    literals = (
        struct(
            lit(index).alias("template"),
            *(lit(value).alias(name) for name, value in asdict(template).items())
        )
        for index, template in enumerate(templates)
    )
    templates_df = spark.range(1, numPartitions=1).select(inline(array(*literals)))
    words = _words(col("text"))
    metadata = struct(
        "template", "label", "min_coverage", "drift", size(words).alias("n_words")
    )
    ngrams = explode_word_ngrams(
        templates_df.select(metadata.alias("template"), words.alias("words")),
        GRAM_WORDS,
    )
    return ngrams.withColumnsRenamed(
        {"position": "template_position", "gram": "template_gram"}
    )


def _collect_diagonal_votes(matches: DataFrame) -> DataFrame:
    """Collect the votes for each diagonal. There is at most one per template position, which bounds the set's size."""
    vote = struct(
        "template_position",
        "position",
        (col("gram") == col("template_gram")).alias("same_words"),
    )
    diagonal = (col("position") - col("template_position")).alias("diagonal")
    return matches.groupBy("key", "template", diagonal).agg(
        collect_set(vote).alias("votes")
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    starts_new_band = col("diagonal") - lag("diagonal").over(window) > col(
        "template.drift"
    )
    banded_df = diagonals.withColumn("apart", starts_new_band).withColumn(
        "band", count_if("apart").over(window)
    )
    return banded_df.groupBy("key", "template", "band").agg(
        flatten(collect_list("votes")).alias("votes")
    )


def _verify_spans(bands: DataFrame) -> DataFrame:
    verified_df = bands.withColumn(
        "votes", F.filter("votes", lambda vote: vote["same_words"])
    )
    covered_positions = transform(
        "votes.template_position",
        lambda start: sequence(start, start + (GRAM_WORDS - 1)),
    )
    spans_df = verified_df.select(
        "key",
        "template",
        array_min("votes.position").cast("bigint").alias("first_word"),
        (array_max("votes.position") + (GRAM_WORDS - 1))
        .cast("bigint")
        .alias("last_word"),
        (
            size(array_distinct(flatten(covered_positions))) / col("template.n_words")
        ).alias("coverage"),
    )
    return spans_df.filter(col("coverage") >= col("template.min_coverage"))
