"""Secret detection and redaction using only built-in Spark functions.

Each rule's regex is compiled into a Boolean query on a trigram index and runs only on the documents that match the
query. Rules with no required trigram run on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from peakcast.llm.frames import join_on_document_key, unique_column_name
from peakcast.llm.trigram_index import (
    MATCH_ALL,
    find_candidates,
    build_postings,
    build_trigram_query,
)
from peakcast.scratch import checkpoint_to_storage


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Selects the leftmost non-overlapping matches of ``pattern`` whose capture ``group`` has at least ``min_length``
    characters. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]+-----)?",
    ),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)

RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` for each input row, with spans sorted by start and then by rule.

    A span covers a full match. It holds ``start`` and exclusive ``end`` as zero-based code point offsets, plus the
    ``rule`` index and ``kind``. Spans from different rules may overlap. Null or empty text has no spans. Each row gets
    the spans of its own text, even if its id is null or duplicated.
    """
    df, spans_col = _with_spans(docs.select("doc_id", "text"), rules)
    return df.select("doc_id", col(spans_col).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each run of overlapping secret spans in ``text`` with ``placeholder``, preserving all rows and columns.

    If ``length_column`` exists, it is updated to the redacted text's length. Rows without secrets are unchanged.
    """
    df, spans_col = _with_spans(docs, rules)
    ends_col = unique_column_name(df, "ends")
    text, n_spans = col("text"), size(spans_col)

    def redact_segment(span: Column, i: Column) -> Column:
        # With starts and ends sorted independently, the text to keep lies exactly between an end and the next start.
        gap_start = coalesce(get(ends_col, i - 1), lit(0))
        gap_text = substring(text, gap_start + 1, span["start"] - gap_start)
        return when(
            (i == 0) | (span["start"] > gap_start), concat(gap_text, lit(placeholder))
        )

    redacted = concat(
        array_join(transform(spans_col, redact_segment), ""),
        substr(text, get(ends_col, n_spans - 1) + 1),
    )
    df = df.withColumn(ends_col, sort_array(col(spans_col)["end"]))
    df = df.withColumn("text", when(n_spans > 0, redacted).otherwise(text))
    if length_column in docs.columns:
        df = df.withColumn(
            length_column, when(n_spans > 0, length(text)).otherwise(col(length_column))
        )
    return df.drop(spans_col, ends_col)


def _with_spans(docs: DataFrame, rules: Sequence[SecretRule]) -> tuple[DataFrame, str]:
    """Add a column of secret spans, and return the DataFrame and the new column's name."""
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    flags_col = unique_column_name(docs, "hold")
    spans_col = unique_column_name(docs, "spans")
    candidate_flags = {rule: get(flags_col, i) for i, rule in enumerate(queries)}
    if queries:
        postings = build_postings(
            docs, set().union(*(query.trigrams() for query in queries.values()))
        )
        candidates = checkpoint_to_storage(
            find_candidates(postings, list(queries.values()))
        )
        docs = join_on_document_key(
            docs, candidates.withColumnRenamed("hold", flags_col), "left"
        )
    spans_by_rule = (
        when(
            candidate_flags.get(rule, col("text").rlike(rule.pattern)),
            _match_spans(rule_index, rule),
        ).otherwise(array())
        for rule_index, rule in enumerate(rules)
    )
    return (
        docs.withColumn(spans_col, sort_array(concat(*spans_by_rule))).drop(flags_col),
        spans_col,
    )


def _match_spans(rule_index: int, rule: SecretRule) -> Column:
    """Return the spans matched by a rule.

    Spark doesn't report match offsets, so they are derived from prefix sums of the match and gap lengths.
    """

    def get_lengths(texts: Column) -> Column:
        return transform(texts, lambda text: length(text))

    def build_spans(segments: Column) -> Column:
        ends = _prefix_sums(
            transform(segments, lambda segment: segment["gap"] + segment["whole"])
        )
        return array_compact(zip_with(segments, ends, build_span))

    def build_span(segment: Column, end: Column) -> Column:
        start = (end - segment["whole"]).alias("start")
        span = struct(
            start,
            lit(rule_index).alias("rule"),
            end.alias("end"),
            lit(rule.kind).alias("kind"),
        )
        return when(segment["tested"] >= rule.min_length, span)

    segment_lengths = arrays_zip(
        get_lengths(split("text", rule.pattern)).alias("gap"),
        get_lengths(regexp_extract_all("text", lit(rule.pattern), 0)).alias("whole"),
        get_lengths(regexp_extract_all("text", lit(rule.pattern), rule.group)).alias(
            "tested"
        ),
    )
    # Bind the value to a lambda variable via a single-element array so the regex isn't re-evaluated on each use.
    return transform(array(segment_lengths), build_spans)[0]


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums in O(log n) passes (Hillis and Steele 1986). Appending to an array would be quadratic."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - stride), lit(0)))

    return aggregate(
        sequence(lit(0), floor(log2(size(values))).cast("int")), values, scan_step
    )
