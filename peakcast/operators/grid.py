"""Resample series to a regular time grid, split into overlapping chunks.

A window over a whole series runs in a single task, regardless of its length. To avoid this, each series is split into
chunks of ``spec.chunk_slots`` slots, padded with the preceding and following slots that their windows need. All
windows then partition by ``(keys, chunk)``, which bounds the size of each window partition.

Readings are aggregated to one value per slot before the shuffle, so duplicates don't cause skew. Short spans of slots
are packed into one row for the shuffle, because a row's keys are larger than a value. Gaps are never shuffled: their
slots are generated in the task that needs them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from peakcast.functions.times import time_to_slot, slot_to_time
from peakcast.spec import FeatureSpec

# Grid columns, in addition to the series keys.
CHUNK = "_chunk"
SLOT = "_slot"
OFFSET = "_offset"
VALUE = "_value"
PREVIOUS = "_previous"
WAS_FILLED = "was_filled"
RECORD_COUNT = "record_count"
VALID_COUNT = "valid_count"

_SLOTS_PER_SPAN = 16


def chunk_partition_clause(spec: FeatureSpec) -> str:
    """Return the ``PARTITION BY`` clause for a window over one chunk of one series."""
    return "PARTITION BY " + ", ".join(f"`{name}`" for name in (*spec.keys, CHUNK))


def with_slots(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the keys, ``SLOT`` and ``VALUE`` of readings with a non-null timestamp."""
    time = col(spec.time)
    slot = time_to_slot(time, spec.step).alias(SLOT)
    value = col(spec.value).alias(VALUE)
    return readings.filter(time.isNotNull()).select(*spec.keys, slot, value)


def aggregate_by_slot(slot_readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the maximum value, record count and non-null count for each slot that has readings."""
    counts = F.count("*").alias(RECORD_COUNT), F.count(VALUE).alias(VALID_COUNT)
    return slot_readings.groupBy(*spec.keys, SLOT).agg(
        F.max(VALUE).alias(VALUE), *counts
    )


def _aggregate_by_span(slot_readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute ``aggregate_by_slot`` as arrays starting at slot ``_span``. Empty slots are null in ``_records``."""

    def build_slot_array(agg_template: str, name: str) -> Column:
        return expr(
            f"array({', '.join(map(agg_template.format, range(_SLOTS_PER_SPAN)))}) AS {name}"
        )

    with_position = slot_readings.selectExpr(
        "*", f"{SLOT} % {_SLOTS_PER_SPAN} AS _place"
    )
    return with_position.groupBy(*spec.keys, expr(f"{SLOT} - _place AS _span")).agg(
        build_slot_array(f"max({VALUE}) FILTER (WHERE _place = {{}})", "_values"),
        build_slot_array("nullif(count(*) FILTER (WHERE _place = {}), 0)", "_records"),
        build_slot_array(f"count({VALUE}) FILTER (WHERE _place = {{}})", "_valid"),
    )


def build_chunked_grid(
    readings: DataFrame,
    spec: FeatureSpec,
    back: int = 0,
    ahead: int = 0,
    min_records: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build a chunked, forward-filled grid covering every slot from each series' first reading to its last.

    Args:
        back: Number of preceding slots that must be available to each row of a chunk.
        ahead: Number of following slots that must be available to each row of a chunk.
        min_records: Skip chunks with fewer readings than this, including their overlap. This avoids generating
            rows for long gaps that the caller would discard anyway.
        num_partitions: If set, range-partition chunks by time into this many partitions, each covering a short period.
    """
    back = back + spec.fill_limit
    chunk_size = spec.chunk_slots
    slot_readings = with_slots(readings, spec)
    chunk_ids = f"sequence((_span - {ahead}) DIV {chunk_size}, (_span + {_SLOTS_PER_SPAN - 1 + back}) DIV {chunk_size})"
    observed = _aggregate_by_span(slot_readings, spec).selectExpr(
        "*", f"explode({chunk_ids}) AS {CHUNK}"
    )
    # Two null-valued sentinel rows mark the bounds of each chunk's slot range, even if it contains no readings.
    first_slot = f"greatest(_first, {CHUNK} * {chunk_size} - {back})"
    last_slot = f"least(_last, ({CHUNK} + 1) * {chunk_size} - 1 + {ahead})"
    sentinels = (
        slot_readings.groupBy(*spec.keys)
        .agg(F.min(SLOT).alias("_first"), F.max(SLOT).alias("_last"))
        .selectExpr(
            "*",
            f"explode(sequence(_first DIV {chunk_size}, _last DIV {chunk_size})) AS {CHUNK}",
        )
        .selectExpr(
            "*",
            f"explode(array({first_slot}, {last_slot})) AS _span",
            "array(0L) AS _records",
        )
        .drop("_first", "_last")
    )
    spans = observed.unionByName(sentinels, allowMissingColumns=True)
    if num_partitions:
        spans = spans.repartitionByRange(num_partitions, CHUNK, *spec.keys)
    else:
        # Spans are small but expensive to process. An explicit partition count stops AQE from coalescing by size.
        shuffle_partitions = int(
            readings.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        spans = spans.repartition(shuffle_partitions, *spec.keys, CHUNK)
    sparse_slots = (
        spans.selectExpr("*", f"posexplode(_records) AS (_place, {RECORD_COUNT})")
        .selectExpr(
            "* EXCEPT (_span, _place, _values, _records, _valid)",
            f"_span + _place AS {SLOT}",
            f"_values[_place] AS {VALUE}",
            f"_valid[_place] AS {VALID_COUNT}",
        )
        .filter(f"{RECORD_COUNT} IS NOT NULL")
        .filter(
            f"{CHUNK} BETWEEN ({SLOT} - {ahead}) DIV {chunk_size} AND ({SLOT} + {back}) DIV {chunk_size}"
        )
    )
    return densify_and_forward_fill(sparse_slots, spec, min_records)


def densify_and_forward_fill(
    sparse_slots: DataFrame, spec: FeatureSpec, min_records: int = 0
) -> DataFrame:
    """Insert the missing slots in each chunk and forward-fill values for up to ``spec.fill_limit`` slots.

    ``OFFSET`` is the zero-based row index within a chunk, and ``PREVIOUS`` is the previous slot's filled value.
    """
    chunk_window = f"{chunk_partition_clause(spec)} ORDER BY {SLOT}, {RECORD_COUNT}"
    preceding_window = (
        f"{chunk_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    unbounded_window = (
        f"{chunk_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    has_min_records = (
        f"sum({RECORD_COUNT}) OVER ({unbounded_window}) >= {min_records}"
        if min_records
        else "true"
    )
    slot_ranges = sparse_slots.selectExpr(
        f"* EXCEPT ({SLOT})",
        f"{SLOT} AS _start",
        f"coalesce(lead({SLOT}) OVER ({chunk_window}) - 1, {SLOT}) AS _end",
        f"coalesce(min({SLOT}) OVER ({preceding_window}), {SLOT}) AS _origin",
        f"last({VALUE}) IGNORE NULLS OVER ({preceding_window}) AS _older_value",
        f"max(if({VALUE} IS NULL, NULL, {SLOT})) OVER ({preceding_window}) AS _older_slot",
        f"{has_min_records} AS _wanted",
    )
    slots = slot_ranges.filter("_wanted AND _start <= _end").selectExpr(
        "*", f"explode(sequence(_start, _end)) AS {SLOT}"
    )

    def build_fill_expr(slot: str) -> str:
        current_value_case = f"WHEN {VALUE} IS NOT NULL AND {slot} BETWEEN _start AND _start + {spec.fill_limit} THEN {VALUE}"
        return f"CASE {current_value_case} WHEN {slot} <= _older_slot + {spec.fill_limit} THEN _older_value END"

    return slots.selectExpr(
        *(f"`{name}`" for name in (*spec.keys, CHUNK, SLOT)),
        f"{SLOT} - _origin AS {OFFSET}",
        f"{build_fill_expr(SLOT)} AS {VALUE}",
        f"{build_fill_expr(f'{SLOT} - 1')} AS {PREVIOUS}",
        f"{build_fill_expr(SLOT)} IS NOT NULL AND ({SLOT} > _start OR {VALUE} IS NULL) AS {WAS_FILLED}",
        *(
            f"if({SLOT} = _start, zeroifnull({count}), 0) AS {count}"
            for count in (RECORD_COUNT, VALID_COUNT)
        ),
    )


def drop_chunk_overlap(grid: DataFrame, spec: FeatureSpec, *columns: str) -> DataFrame:
    """Drop the overlap between chunks, leaving one row per series and slot: keys, time and ``columns``.

    ``VALUE`` is renamed back to ``spec.value`` before ``columns`` are selected.
    """
    deduplicated = grid.filter(
        f"{SLOT} DIV {spec.chunk_slots} = {CHUNK}"
    ).withColumnRenamed(VALUE, spec.value)
    return deduplicated.select(
        *spec.keys, slot_to_time(col(SLOT), spec.step).alias(spec.time), *columns
    )
