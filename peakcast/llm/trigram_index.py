"""Trigram inverted index for finding candidate documents for a regular expression (Cox 2012).

Trigrams are extracted from lowercased text, so one index supports both case-sensitive and case-insensitive patterns.
The index is built and queried using only built-in Spark functions.
"""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as nodes
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    explode,
    greatest,
    length,
    lit,
    lower,
    substring,
    transform,
)

from peakcast.llm.frames import document_key

_MAX_EXPANSIONS = 8
_PIECE_BYTES = 1024


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean query over ``terms`` (trigrams or nested queries): AND if ``needs_all`` is set, otherwise OR."""

    needs_all: bool
    terms: tuple["str | TrigramQuery", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds_for(self, trigrams: Column) -> Column:
        """Return a boolean column that evaluates the query against a document's array of ``trigrams``."""
        conditions = (
            (
                array_contains(trigrams, term)
                if isinstance(term, str)
                else term.holds_for(trigrams)
            )
            for term in self.terms
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions,
            lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that matches ``pattern``, or ``MATCH_ALL`` if no trigram is required.

    The pattern must use only regex syntax that Java and Python interpret the same way.
    """
    return _sequence_query(parser.parse(pattern))


def _all_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = tuple(dict.fromkeys(queries))
    return MATCH_ALL if MATCH_ALL in alternatives else TrigramQuery(False, alternatives)


def _contains_any(texts: set[str]) -> TrigramQuery:
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in sorted(texts)
    )


def _sequence_query(sequence: Iterable[tuple]) -> TrigramQuery:
    """Build the query for a sequence of regex nodes.

    Trigrams come from runs of nodes that expand to a few literals. Any other node ends the run and adds its own query.
    """
    clauses, literals = [], {""}
    for opcode, args in sequence:
        expansions = _expand_node(opcode, args)
        if extended := _concat_expansions(literals, expansions):
            literals = extended
        else:
            clauses += [
                _contains_any(literals),
                MATCH_ALL if expansions else _subpattern_query(opcode, args),
            ]
            literals = expansions or {""}
    return _all_of([*clauses, _contains_any(literals)])


def _subpattern_query(opcode: int, args: tuple) -> TrigramQuery:
    if opcode is nodes.BRANCH:
        return _any_of(map(_sequence_query, args[1]))
    if opcode is nodes.SUBPATTERN or (
        opcode in (nodes.MAX_REPEAT, nodes.MIN_REPEAT) and args[0] > 0
    ):
        return _sequence_query(args[-1])
    return MATCH_ALL


def _expand_node(opcode: int, args) -> set[str] | None:
    """Return all strings a regex node matches, lowercased, or None if it can't be expanded to a small ASCII set."""
    if opcode is nodes.LITERAL and args < 128:
        return {chr(args).lower()}
    if opcode is nodes.IN:
        return _union_expansions(_expand_node(*member) for member in args)
    if opcode is nodes.BRANCH:
        return _union_expansions(map(_expand_sequence, args[1]))
    if opcode is nodes.SUBPATTERN:
        return _expand_sequence(args[-1])
    if opcode in (nodes.MAX_REPEAT, nodes.MIN_REPEAT) and args[1] <= _MAX_EXPANSIONS:
        return _union_expansions(
            _expand_sequence(list(args[2]) * repeats)
            for repeats in range(args[0], args[1] + 1)
        )
    return None


def _expand_sequence(sequence: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_expansions, (_expand_node(*node) for node in sequence), {""})


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    return (
        _union_expansions({head + tail for tail in tails} for head in heads)
        if heads and tails
        else None
    )


def _union_expansions(expansions: Iterable[set[str] | None]) -> set[str] | None:
    expansions = list(expansions)
    return (
        merged
        if all(expansions)
        and len(merged := set().union(*expansions)) <= _MAX_EXPANSIONS
        else None
    )


def build_postings(docs: DataFrame, trigrams: set[str] | None = None) -> DataFrame:
    """Build the index, with one row per document ``key`` and byte ``trigram``, optionally limited to ``trigrams``."""
    lowercased = docs.select(
        document_key().alias("key"), lower("text").cast("binary").alias("bytes")
    )
    # Split texts into overlapping chunks first, so position arrays stay bounded regardless of text length.
    starts = F.sequence(lit(1), greatest(length("bytes"), lit(1)), lit(_PIECE_BYTES))
    chunk_array = transform(
        starts, lambda start: substring("bytes", start, _PIECE_BYTES + 2)
    )
    chunks = lowercased.select("key", explode(chunk_array).alias("piece")).filter(
        length("piece") >= 3
    )
    positions = chunks.withColumn(
        "place", explode(F.sequence(lit(1), length("piece") - 2))
    )
    postings = positions.select(
        "key", substring("piece", col("place"), 3).cast("string").alias("trigram")
    )
    return (
        postings
        if trigrams is None
        else postings.filter(col("trigram").isin(sorted(trigrams)))
    ).distinct()


def find_candidates(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return the ``key`` of each document that satisfies any query, with one match flag per query in ``hold``."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    doc_trigrams = (
        index.filter(col("trigram").isin(trigrams))
        .groupBy("key")
        .agg(collect_set("trigram").alias("present"))
    )
    match_flags = array(*(query.holds_for(col("present")) for query in queries))
    return doc_trigrams.select("key", match_flags.alias("hold")).filter(
        array_contains("hold", True)
    )
