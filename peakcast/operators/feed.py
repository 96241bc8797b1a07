"""Parse and validate live feed payloads, and convert their records to readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    exists,
    forall,
    lit,
    parse_json,
    posexplode,
    size,
    transform,
    when,
)

from peakcast.functions.strict_json import (
    is_absent,
    is_number,
    is_string,
    evaluate_once,
    parse_object_array,
)
from peakcast.functions.times import (
    parse_time_tag_unchecked,
    floor_time,
    parse_time_tag,
)
from peakcast.functions.values import finite_or_null, to_scaled

# The feed's two energy channels. The long-wave channel is the forecast target.
SHORT_CHANNEL = "0.05-0.4nm"
LONG_CHANNEL = "0.1-0.8nm"
CHANNELS = (SHORT_CHANNEL, LONG_CHANNEL)

_FIELDS = {"time_tag": "string", "flux": "double", "energy": "string"}


def with_validation_flags(records: DataFrame) -> DataFrame:
    """Add ``bad_energy``, ``bad_time`` and ``rejected`` (true if either is set). Missing flux is allowed."""
    bad_energy = ~coalesce(col("energy").isin(*CHANNELS), lit(False))
    flags = {
        "bad_energy": bad_energy,
        "bad_time": parse_time_tag(col("time_tag")).isNull(),
    }
    return records.withColumns(flags).withColumn(
        "rejected", col("bad_energy") | col("bad_time")
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that fail schema validation, with their validation flags."""
    return with_validation_flags(records).filter("rejected").drop("rejected")


def channel_time(channel: str = LONG_CHANNEL) -> Column:
    """Return the parsed timestamp for readings of ``channel``, and null for all other records."""
    return when(col("energy") == channel, parse_time_tag(col("time_tag")))


def channel_readings(records: DataFrame, channel: str = LONG_CHANNEL) -> DataFrame:
    """Convert a channel's records with valid timestamps to readings with ``time`` and scaled ``xrsb_flux``."""
    reading_columns = {
        "time": parse_time_tag_unchecked(col("time_tag")),
        "xrsb_flux": finite_or_null(to_scaled(col("flux"))),
    }
    valid_records = records.filter(
        (col("energy") == channel) & parse_time_tag(col("time_tag")).isNotNull()
    )
    return valid_records.withColumns(reading_columns).drop("time_tag", "flux", "energy")


def minute_readings(records: DataFrame, channel: str = LONG_CHANNEL) -> DataFrame:
    """Return ``channel_readings`` with times floored to the minute."""
    return channel_readings(records, channel).withColumn(
        "time", floor_time(col("time"))
    )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload once, adding its ``elements`` and a payload-level rejection ``reason`` (null if valid)."""
    reason = (
        when(_is_malformed(), "malformed")
        .when(exists("elements", _has_invalid_flux), "bad_flux")
        .when(exists("elements", _has_invalid_energy), "bad_energy")
        .when(exists("elements", _has_non_string_time_tag), "time_tag_not_text")
    )
    return _with_elements(payloads).withColumn("reason", reason)


def rejected_payloads(validated_payloads: DataFrame) -> DataFrame:
    """Return the raw payloads that failed schema validation, with the rejection reason."""
    return validated_payloads.filter(col("reason").isNotNull()).drop("elements")


def explode_payload_records(validated_payloads: DataFrame) -> DataFrame:
    """Explode valid payloads into typed feed records. ``record_no`` is the record's position in its payload."""
    element = col("element")
    metadata_columns = [
        name
        for name in validated_payloads.columns
        if name not in ("payload", "elements", "reason")
    ]
    elements = validated_payloads.filter(col("reason").isNull()).select(
        *metadata_columns, posexplode("elements").alias("record_no", "element")
    )
    return elements.withColumns(
        {name: element[name].try_cast(data_type) for name, data_type in _FIELDS.items()}
    ).drop("element")


def audit_payloads(payloads: DataFrame) -> DataFrame:
    """Return each payload's record counts and ``status``: ``ok``, or the first reason an incremental run can't use it."""
    status = (
        when(_is_malformed(), "malformed")
        .when(size("elements") == 0, "empty")
        .when(exists("elements", _has_invalid_flux), "bad_flux")
        .when(exists("elements", _has_invalid_energy), "bad_energy")
        .when(exists("elements", _has_invalid_time), "bad_time")
        .otherwise("ok")
    )
    counts = {
        "record_count": size("elements"),
        "channel_count": size(F.filter("elements", _in_long_channel)),
    }
    columns = {
        name: when(~_is_malformed(), count.cast("bigint"))
        for name, count in counts.items()
    }
    return (
        _with_elements(payloads)
        .withColumns({"status": status, **columns})
        .drop("payload", "elements")
    )


def _with_elements(payloads: DataFrame) -> DataFrame:
    """Parse ``payload`` into an ``elements`` array.

    Fields are read as variants, since a typed reader would accept "1.5" as a number and 5 as a string. Variants can't
    hold objects with duplicate keys, so payloads that fail to parse fall back to field-by-field parsing.
    """
    payload = col("payload")
    parsed = parse_object_array(
        payload, ", ".join(f"{name} variant" for name in _FIELDS)
    )
    variant_elements = transform(parsed, lambda element: element.dropFields("_seal"))
    string_elements = parse_object_array(
        payload, ", ".join(f"{name} string" for name in _FIELDS)
    )

    def to_variant(text: Column) -> Column:
        return when(text.rlike(r"^[\[{]"), parse_json(lit("{}"))).otherwise(
            text.cast("variant")
        )

    def parse_field(name: str) -> Column:
        return coalesce(
            parse_object_array(payload, f"{name} variant")[name],
            transform(string_elements[name], to_variant),
        )

    only_objects = forall(string_elements, lambda element: element.isNotNull())
    fallback_elements = when(
        only_objects, arrays_zip(*(parse_field(name).alias(name) for name in _FIELDS))
    )
    return payloads.withColumn(
        "elements", evaluate_once(coalesce(variant_elements, fallback_elements))
    )


def _is_malformed() -> Column:
    return col("elements").isNull() | exists(
        "elements", lambda element: element.isNull()
    )


def _has_invalid_flux(element: Column) -> Column:
    return ~(is_absent(element["flux"]) | is_number(element["flux"]))


def _has_invalid_energy(element: Column) -> Column:
    return ~(
        is_absent(element["energy"]) | element["energy"].cast("string").isin(*CHANNELS)
    )


def _has_non_string_time_tag(element: Column) -> Column:
    return ~(is_absent(element["time_tag"]) | is_string(element["time_tag"]))


def _in_long_channel(element: Column) -> Column:
    return element["energy"].cast("string").eqNullSafe(LONG_CHANNEL)


def _has_invalid_time(element: Column) -> Column:
    tag = element["time_tag"]
    return (
        _in_long_channel(element)
        & ~is_absent(tag)
        & parse_time_tag(tag.cast("string")).isNull()
    )
