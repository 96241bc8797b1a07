"""Strict, standards-compliant JSON parsing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode_outer,
    format_string,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from peakcast.functions.values import finite_or_null

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# The number grammar of RFC 8259.
_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def parse_object(text: Column, fields: str) -> Column:
    """Parse JSON into a struct with the given DDL ``fields``; null unless it is exactly one well-formed object."""
    return _parse_with_sentinels(
        text,
        f"struct<{fields}, _seal string>",
        '{"_seal":"%s"}',
        lambda value: value["_seal"],
    )


def parse_object_array(text: Column, fields: str) -> Column:
    """Parse JSON into an array of structs; null unless it is exactly one well-formed array of objects or nulls."""
    ddl_type = f"array<struct<{fields}, _seal string>>"
    return _parse_with_sentinels(
        text, ddl_type, '[{"_seal":"%s"}]', lambda value: get(value, 0)["_seal"]
    )


def evaluate_once(parsed: Column) -> Column:
    """Wrap the value in a single-row generator so that downstream filters don't repeat the parse."""
    return explode_outer(array(parsed))


def _parse_with_sentinels(
    text: Column, ddl_type: str, template: str, get_digest: Callable[[Column], Column]
) -> Column:
    """Parse the text inside a JSON envelope, between two sentinel values.

    On its own, ``from_json`` ignores trailing content, accepts a single object as an array and returns partial results
    for malformed input. The envelope detects all three cases. The sentinels hold a digest of the text, which the text
    itself can't contain, so it can't forge one to close the envelope early or open another.
    """
    digest = sha2(text, 256)
    sentinel = format_string(template, digest)
    envelope = from_json(
        concat(
            lit('{"documents":['),
            sentinel,
            lit(","),
            text,
            lit(","),
            sentinel,
            lit("]}"),
        ),
        f"documents array<{ddl_type}>, unparsed string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_document(parsed: Column) -> Column:
        first, document, last = (get(parsed["documents"], index) for index in range(3))
        sentinels_match = (get_digest(first) == digest) & (
            get_digest(last) == get_digest(first)
        )
        return when(
            sentinels_match
            & parsed["unparsed"].isNull()
            & (size(parsed["documents"]) == 3),
            document,
        )

    return transform(array(envelope), extract_document)[0]


def is_absent(value: Column) -> Column:
    """Check whether a variant field is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_number(value: Column) -> Column:
    """Check whether a variant is a JSON number."""
    return substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def parse_finite_number(text: Column) -> Column:
    """Parse a string as a double; null unless it is exactly one finite JSON number."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))
