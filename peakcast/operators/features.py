"""Lags, differences, rolling statistics, threshold crossings and the lookahead label.

Every operator accepts unordered readings ``(*keys, time, value)`` that may contain duplicates and gaps. Times are
floored to the grid, each slot takes its maximum reading, and short gaps are forward-filled. Unless documented
otherwise, an operator returns one row per series and slot, from the series' first reading to its last.
"""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from peakcast.functions.times import slot_to_time
from peakcast.operators import grid
from peakcast.operators.grid import (
    CHUNK,
    PREVIOUS,
    RECORD_COUNT,
    SLOT,
    VALID_COUNT,
    VALUE,
    WAS_FILLED,
)
from peakcast.operators.joins import join_per_key
from peakcast.operators.trailing import FinalWindow, TrailingWindow
from peakcast.spec import FLUX, FeatureSpec

_CROSSING = "_crossing"

# Maps output column names to SQL expressions over a window's helper columns.
_Formulas = dict[str, str]
_Window = TrailingWindow | FinalWindow


def regularize(readings: DataFrame, spec: FeatureSpec = FLUX) -> DataFrame:
    """Resample readings to the grid without filling values. Inserted slots have a ``record_count`` of 0."""
    return grid.drop_chunk_overlap(
        grid.build_chunked_grid(readings, replace(spec, fill_limit=0)),
        spec,
        spec.value,
        RECORD_COUNT,
    )


def forward_fill(readings: DataFrame, spec: FeatureSpec = FLUX) -> DataFrame:
    """Resample and forward-fill readings. ``was_filled`` flags values copied from an earlier slot."""
    return grid.drop_chunk_overlap(
        grid.build_chunked_grid(readings, spec), spec, spec.value, WAS_FILLED
    )


def detect_upcrossings(readings: DataFrame, spec: FeatureSpec = FLUX) -> DataFrame:
    """Flag upward crossings of ``spec.crossing_level`` as ``crossed``; null if missing values make it unknown."""
    slots = grid.build_chunked_grid(readings, spec, back=1).withColumn(
        "crossed", expr(_crossed(spec))
    )
    return grid.drop_chunk_overlap(slots, spec, "crossed")


def lags(readings: DataFrame, spec: FeatureSpec = FLUX) -> DataFrame:
    """Return the current value and a lagged value for each slot offset in ``spec.lags``."""
    window = TrailingWindow(spec, max(spec.lags, default=1))
    return _derive_columns(readings, spec, window, _lags(spec, window), spec.value)


def compute_differences(readings: DataFrame, spec: FeatureSpec = FLUX) -> DataFrame:
    """Compute first and second differences over ``spec.difference`` slots, without dividing by elapsed time."""
    window = TrailingWindow(spec, 2 * spec.difference)
    return _derive_columns(readings, spec, window, _differences(spec, window))


def rolling_max(readings: DataFrame, spec: FeatureSpec = FLUX) -> DataFrame:
    """Compute the trailing window's non-null ``value_count`` and, if the minimum count is met, its maximum."""
    window = TrailingWindow(spec, spec.window)
    return _derive_columns(
        readings,
        spec,
        window,
        {"value_count": window.count(VALUE), **_rolling_max(spec, window)},
    )


def rolling_mean_std(readings: DataFrame, spec: FeatureSpec = FLUX) -> DataFrame:
    """Compute the trailing window's mean and sample standard deviation, if the minimum count is met."""
    window = TrailingWindow(spec, spec.window)
    return _derive_columns(readings, spec, window, _rolling_moments(spec, window))


def rolling_crossings(readings: DataFrame, spec: FeatureSpec = FLUX) -> DataFrame:
    """Count the trailing window's non-null flags (``flag_count``) and, if the minimum count is met, its crossings."""
    window = TrailingWindow(spec, spec.window)
    return _derive_columns(
        readings,
        spec,
        window,
        {"flag_count": window.count(_CROSSING), **_rolling_crossings(spec, window)},
    )


def future_max(readings: DataFrame, spec: FeatureSpec = FLUX) -> DataFrame:
    """Compute the label: the maximum over the next ``spec.horizon`` slots.

    The label is null if the horizon has too few values or extends past the end of the series.
    """
    return grid.drop_chunk_overlap(
        _with_label(grid.build_chunked_grid(readings, spec, ahead=spec.horizon), spec),
        spec,
        spec.label,
    )


def build_features(readings: DataFrame, spec: FeatureSpec = FLUX) -> DataFrame:
    """Compute the label and all features. Each is null where there is insufficient data."""
    return grid.drop_chunk_overlap(
        _build_feature_grid(readings, spec), spec, *spec.measures
    )


def build_complete_features(
    readings: DataFrame, spec: FeatureSpec = FLUX, num_partitions: int | None = None
) -> DataFrame:
    """Return the rows of ``build_features`` that contain no nulls and can be used for training.

    If ``num_partitions`` is set, the result is range-partitioned by time, ready for a date-partitioned write.
    """
    min_values = spec.min_count(spec.window) + spec.min_count(spec.horizon)
    slots = _build_feature_grid(
        readings, spec, math.ceil(min_values / (spec.fill_limit + 1)), num_partitions
    )
    return grid.drop_chunk_overlap(slots, spec, *spec.measures).filter(
        _is_complete(spec)
    )


def build_latest_features(readings: DataFrame, spec: FeatureSpec = FLUX) -> DataFrame:
    """Return the latest ``build_features`` row per series as forecast input. The label is not yet known.

    Only readings within that row's lookback are shuffled.
    """
    cutoff_time = F.max(spec.time) - lit((spec.raw_lookback + 1) * spec.step)
    cutoffs = readings.groupBy(*spec.keys).agg(cutoff_time.alias("_limit"))
    if spec.keys:
        with_cutoff = join_per_key(readings, cutoffs, spec.keys)
    else:
        with_cutoff = readings.withColumn("_limit", cutoffs.scalar())
    return features_at_end(with_cutoff.filter(col(spec.time) > col("_limit")), spec)


def features_at_end(readings: DataFrame, spec: FeatureSpec = FLUX) -> DataFrame:
    """Compute ``build_latest_features`` for series no longer than the lookback, treating each as a single chunk."""
    sparse_slots = grid.aggregate_by_slot(
        grid.with_slots(readings, spec), spec
    ).withColumn(CHUNK, lit(0))
    window = FinalWindow(spec, spec.window)
    formulas = {
        spec.value: window.earlier(VALUE, 0),
        spec.label: "double(NULL)",
        **_all_features(spec, window),
    }
    return (
        window.attach(
            _with_crossings(grid.densify_and_forward_fill(sparse_slots, spec), spec)
        )
        .groupBy(*spec.keys, CHUNK)
        .agg(
            slot_to_time(F.max(SLOT), spec.step).alias(spec.time),
            *_formulas_to_columns(formulas),
        )
        .select(*spec.keys, spec.time, *spec.measures)
    )


def cleaning_stage_counts(readings: DataFrame, spec: FeatureSpec = FLUX) -> DataFrame:
    """Return per-series row and null counts for each cleaning stage, from raw rows to complete rows."""
    columns = (SLOT, RECORD_COUNT, VALID_COUNT, *spec.measures)
    # Chunks inside long gaps are not generated, so null counts are the series' span minus the non-null counts.
    features = grid.drop_chunk_overlap(
        _build_feature_grid(readings, spec, min_records=1), spec, *columns
    )
    span = f"max({SLOT}) - min({SLOT}) + 1"
    counts = {
        "raw_rows": f"sum({RECORD_COUNT})",
        "readings": f"sum({VALID_COUNT})",
        "grid_minutes": span,
        "null_before_fill": f"{span} - count_if({VALID_COUNT} > 0)",
        "null_after_fill": f"{span} - count(`{spec.value}`)",
        "null_labels": f"{span} - count(`{spec.label}`)",
        "complete_rows": f"count_if({_is_complete(spec)})",
    }
    return features.groupBy(*spec.keys).agg(*_formulas_to_columns(counts))


def _derive_columns(
    readings: DataFrame,
    spec: FeatureSpec,
    window: TrailingWindow,
    formulas: _Formulas,
    *extra_columns: str,
) -> DataFrame:
    slots = _with_crossings(
        grid.build_chunked_grid(readings, spec, back=window.width), spec
    )
    return grid.drop_chunk_overlap(
        window.attach(slots).select("*", *_formulas_to_columns(formulas)),
        spec,
        *extra_columns,
        *formulas,
    )


def _build_feature_grid(
    readings: DataFrame,
    spec: FeatureSpec,
    min_records: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    slots = _with_crossings(
        grid.build_chunked_grid(
            readings, spec, spec.lookback, spec.horizon, min_records, num_partitions
        ),
        spec,
    )
    window = TrailingWindow(spec, spec.window)
    formulas = _all_features(spec, window)
    if spec.horizon % spec.window:
        slots = _with_label(slots, spec)
    else:
        formulas |= _label(spec, window)
    return window.attach(slots).select("*", *_formulas_to_columns(formulas))


def _formulas_to_columns(formulas: _Formulas) -> list[Column]:
    return [expr(f"{formula} AS `{name}`") for name, formula in formulas.items()]


def _is_complete(spec: FeatureSpec) -> str:
    return " AND ".join(f"`{name}` IS NOT NULL" for name in spec.measures)


def _crossed(spec: FeatureSpec) -> str:
    return f"{VALUE} >= {spec.crossing_level}D AND {PREVIOUS} < {spec.crossing_level}D"


def _with_crossings(slots: DataFrame, spec: FeatureSpec) -> DataFrame:
    return slots.selectExpr("*", f"int({_crossed(spec)}) AS {_CROSSING}")


def _all_features(spec: FeatureSpec, window: _Window) -> _Formulas:
    rolling = (
        _rolling_max(spec, window)
        | _rolling_moments(spec, window)
        | _rolling_crossings(spec, window)
    )
    return _lags(spec, window) | _differences(spec, window) | rolling


def _lags(spec: FeatureSpec, window: _Window) -> _Formulas:
    return {
        name: window.earlier(VALUE, steps) for name, steps in spec.lag_columns.items()
    }


def _differences(spec: FeatureSpec, window: _Window) -> _Formulas:
    current, lag_1, lag_2 = (
        window.earlier(VALUE, i * spec.difference) for i in range(3)
    )
    first_diff, second_diff = spec.difference_columns
    return {
        first_diff: f"{current} - {lag_1}",
        second_diff: f"({current} - {lag_1}) - ({lag_1} - {lag_2})",
    }


def _rolling_max(spec: FeatureSpec, window: _Window) -> _Formulas:
    return _require_min_count(
        spec, window.count(VALUE), {spec.max_column: window.max(VALUE)}
    )


def _rolling_moments(spec: FeatureSpec, window: _Window) -> _Formulas:
    moments = {
        spec.mean_column: window.mean(VALUE),
        spec.std_column: window.stddev(VALUE),
    }
    return _require_min_count(spec, window.count(VALUE), moments)


def _rolling_crossings(spec: FeatureSpec, window: _Window) -> _Formulas:
    return _require_min_count(
        spec, window.count(_CROSSING), {spec.crossing_column: window.sum(_CROSSING)}
    )


def _require_min_count(spec: FeatureSpec, count: str, formulas: _Formulas) -> _Formulas:
    has_min_count = f"{count} >= {spec.min_count(spec.window)}"
    return {
        name: f"if({has_min_count}, {formula}, NULL)"
        for name, formula in formulas.items()
    }


def _label(spec: FeatureSpec, window: TrailingWindow) -> _Formulas:
    """Build the future maximum from later rows' trailing windows. The horizon must be a multiple of their width."""
    offsets = range(window.width, spec.horizon + 1, window.width)
    count = " + ".join(window.count(VALUE, ahead=offset) for offset in offsets)
    maxima = ", ".join(window.max(VALUE, ahead=offset) for offset in offsets)
    return {
        spec.label: f"if({count} >= {spec.min_count(spec.horizon)}, greatest({maxima}, NULL), NULL)"
    }


def _with_label(slots: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add the label using a separate window as wide as the horizon."""
    window = TrailingWindow(spec, spec.horizon)
    label = _formulas_to_columns(_label(spec, window))
    return window.attach(slots).select(*slots.columns, *label)
