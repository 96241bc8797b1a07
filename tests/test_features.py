"""Test time series operators against known values and a per-slot reference implementation."""

import random
import re
import statistics
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from peakcast.operators import features
from peakcast.spec import FLUX, FeatureSpec
from tests.support import (
    assert_same_rows,
    create_df,
    minute,
    get_physical_plan,
    to_arrow_table,
    collect_sorted,
)

READINGS_SCHEMA = "sensor_id bigint, time timestamp_ntz, xrsb_flux double"


def create_readings_df(spark, *values_per_sensor):
    rows = [
        (s, minute(i), v)
        for s, values in enumerate(values_per_sensor)
        for i, v in enumerate(values)
    ]
    return create_df(spark, rows, READINGS_SCHEMA)


def reference_features(readings: list[tuple], spec: FeatureSpec) -> list[tuple]:
    """Compute the expected ``build_features`` output in plain Python, assuming one-minute slots."""
    rows = []
    for sensor_id in {reading[0] for reading in readings}:
        series = [
            (time.replace(second=0, microsecond=0), value)
            for key, time, value in readings
            if key == sensor_id
        ]
        start, end = min(time for time, _ in series), max(time for time, _ in series)
        times = [
            start + index * spec.step for index in range((end - start) // spec.step + 1)
        ]
        slot_maxima = [
            max((v for t, v in series if t == time and v is not None), default=None)
            for time in times
        ]
        filled = {}
        for i in range(len(times)):
            observed = [
                value
                for value in slot_maxima[max(0, i - spec.fill_limit) : i + 1]
                if value is not None
            ]
            if observed:
                filled[i] = observed[-1]
        rows += [
            (sensor_id, time, *compute_slot_features(i, filled, len(times), spec))
            for i, time in enumerate(times)
        ]
    return rows


def compute_slot_features(
    i: int, values: dict[int, float], num_slots: int, spec: FeatureSpec
) -> tuple:
    def subtract(a, b):
        return None if a is None or b is None else a - b

    def is_upward_crossing(j):
        threshold = spec.crossing_level
        conditions = [
            values[j] >= threshold if j in values else None,
            values[j - 1] < threshold if j - 1 in values else None,
        ]
        return False if False in conditions else None if None in conditions else True

    window = range(i - spec.window + 1, i + 1)
    window_values = [values[j] for j in window if j in values]
    future_values = [
        values[j] for j in range(i + 1, i + spec.horizon + 1) if j in values
    ]
    crossing_flags = [
        is_upward_crossing(j) for j in window if is_upward_crossing(j) is not None
    ]
    min_periods = int(spec.window * spec.min_fraction)
    has_label = (
        len(future_values) >= int(spec.horizon * spec.min_fraction)
        and i + spec.horizon < num_slots
    )
    rolling_stats = (
        (
            max(window_values),
            statistics.stdev(window_values),
            statistics.fmean(window_values),
        )
        if len(window_values) >= min_periods
        else [None] * 3
    )
    slope, prev_slope = (
        subtract(values.get(j), values.get(j - spec.difference))
        for j in (i, i - spec.difference)
    )
    return (
        values.get(i),
        max(future_values) if has_label else None,
        *(values.get(i - lag) for lag in spec.lags),
        *rolling_stats,
        slope,
        subtract(slope, prev_slope),
        sum(crossing_flags) if len(crossing_flags) >= min_periods else None,
    )


def make_messy_readings(seed: int) -> list[tuple]:
    """Generate shuffled series with duplicates, nulls, outages and unaligned timestamps.

    One series crosses the Unix epoch and another crosses a daylight saving time transition.
    """
    rng = random.Random(seed)
    rows = [(9, minute(0), None)]
    for sensor_id, start in enumerate(
        (datetime(1969, 12, 31, 22), datetime(2024, 3, 10, 1), minute(7))
    ):
        offset = 0
        while offset < 300:
            value = rng.choice(
                [None, 1.0, 0.0, -0.5, *(rng.lognormvariate(0, 2) for _ in range(8))]
            )
            rows.append(
                (
                    sensor_id,
                    start + timedelta(minutes=offset, seconds=rng.random() * 59),
                    value,
                )
            )
            offset += rng.choices([0, 1, 2, 4, 60], [10, 75, 8, 6, 1])[0]
    rng.shuffle(rows)
    return rows


SMALL_SPEC = FeatureSpec(
    fill_limit=2, lags=(1, 4, 17), window=6, horizon=12, difference=2, chunk_slots=25
)


@pytest.mark.parametrize(
    "spec",
    [
        SMALL_SPEC,
        replace(SMALL_SPEC, chunk_slots=1),
        replace(SMALL_SPEC, window=7, horizon=10, chunk_slots=10_000),
        replace(
            SMALL_SPEC,
            fill_limit=0,
            lags=(2,),
            window=9,
            horizon=9,
            min_fraction=0.5,
            chunk_slots=8,
        ),
    ],
    ids=["tiled horizon", "one slot per chunk", "horizon not tiled", "no fill"],
)
def test_features_match_reference(spark, spec):
    rows = make_messy_readings(spec.chunk_slots)
    readings_df = create_df(spark, rows, READINGS_SCHEMA)
    expected = reference_features(rows, spec)
    features_df = features.build_features(readings_df, spec)
    schema = ", ".join(" ".join(column) for column in features_df.dtypes)
    complete_rows = [row for row in expected if None not in row]
    assert complete_rows
    assert_same_rows(features_df, to_arrow_table(expected, schema))
    assert_same_rows(
        features.build_complete_features(readings_df, spec),
        to_arrow_table(complete_rows, schema),
    )
    latest_by_sensor = {row[0]: row for row in expected}
    assert_same_rows(
        features.build_latest_features(readings_df, spec),
        to_arrow_table(list(latest_by_sensor.values()), schema),
    )


@pytest.mark.parametrize(
    "operator",
    [
        features.forward_fill,
        features.lags,
        features.compute_differences,
        features.rolling_max,
        features.rolling_mean_std,
        features.rolling_crossings,
        features.future_max,
    ],
)
def test_each_operator_matches_reference_across_chunk_boundaries(spark, operator):
    rows = make_messy_readings(5)
    columns = ("sensor_id", "time", *SMALL_SPEC.measures)
    dtypes = ("bigint", "timestamp_ntz", *["double"] * (len(columns) - 3), "bigint")
    expected = to_arrow_table(
        reference_features(rows, SMALL_SPEC),
        ", ".join(map(" ".join, zip(columns, dtypes, strict=True))),
    )
    actual_df = operator(create_df(spark, rows, READINGS_SCHEMA), SMALL_SPEC)
    common_columns = [name for name in actual_df.columns if name in columns]
    assert_same_rows(actual_df.select(common_columns), expected.select(common_columns))


def test_latest_features_without_key_columns(spark):
    rows = [row for row in make_messy_readings(3) if row[0] == 1]
    (latest_row,) = features.build_latest_features(
        create_df(spark, rows, READINGS_SCHEMA), replace(SMALL_SPEC, keys=())
    ).collect()
    _, time, *measures = reference_features(rows, SMALL_SPEC)[-1]
    assert (latest_row.time, list(latest_row[1:])) == (time, pytest.approx(measures))


def test_forward_fill_is_limited_to_ten_minutes(spark):
    filled = collect_sorted(
        features.forward_fill(
            create_readings_df(spark, [None] * 2 + [7.0] + [None] * 12 + [9.0])
        )
    )
    assert [row[2] for row in filled] == [None] * 2 + [7.0] * 11 + [None] * 2 + [9.0]
    assert [row[3] for row in filled] == [False] * 3 + [True] * 10 + [False] * 3


def test_regularize_merges_duplicates_and_inserts_missing_minutes(spark):
    rows = [
        (1, minute(offset), value)
        for offset, value in [(0, 1.0), (1, 2.0), (1.5, 3.0), (4, None), (3, 4.0)]
    ]
    grid = collect_sorted(features.regularize(create_df(spark, rows, READINGS_SCHEMA)))
    assert [row[2:] for row in grid] == [
        (1.0, 1),
        (3.0, 2),
        (None, 0),
        (4.0, 1),
        (None, 1),
    ]


def test_ramp_and_pulse_features_with_default_spec(spark):
    ramp, pulses = [i + 1.0 for i in range(4320)], [
        1.0 if i % 60 == 30 else 0.5 for i in range(4320)
    ]
    rows = (
        features.build_features(create_readings_df(spark, ramp, pulses))
        .orderBy("sensor_id", "time")
        .collect()
    )
    ramp, pulses = rows[:4320], rows[4320:]
    assert [i for i, row in enumerate(ramp) if None not in tuple(row)] == list(
        range(1440, 2880)
    )
    assert ramp[1440][2:] == pytest.approx(
        (1441, 2881, 1426, 1381, 1321, 1, 1441, 207.990384393, 1081.5, 5, 0, 0)
    )
    # The first crossing flag is TRUE AND NULL (null) for the ramp, but FALSE AND NULL (false) for the pulses.
    assert [row.roll_c_class_cross_720 for row in ramp[575:577]] == [None, 0]
    assert [row.roll_c_class_cross_720 for row in pulses[574:576]] == [None, 10]
    assert {row.roll_c_class_cross_720 for row in pulses[1440:2880]} == {12}


def test_outages_at_minimum_window_coverage(spark):
    ramps = (
        [None if 3000 <= i < 3000 + outage else i + 1.0 for i in range(8000)]
        for outage in (154, 155, 298, 299)
    )
    counts = (
        features.cleaning_stage_counts(create_readings_df(spark, *ramps))
        .orderBy("sensor_id")
        .collect()
    )
    assert [row.complete_rows for row in counts] == [4712, 4254, 3968, 2814]
    assert [row.null_labels - 1440 for row in counts] == [0, 0, 0, 1152]


def test_spike_outside_window_does_not_affect_rolling_std(spark):
    last_row = collect_sorted(
        features.rolling_mean_std(
            create_readings_df(spark, [0.25] * 100 + [1e12] + [0.25] * 720)
        )
    )[-1]
    assert last_row[2:] == (0.25, 0.0)


def test_very_long_gap_is_not_materialized(spark):
    readings_df = create_df(
        spark,
        [(1, datetime(1500, 1, 1), 1.0), (1, datetime(2500, 1, 1), 1.0)],
        READINGS_SCHEMA,
    )
    (counts,) = features.cleaning_stage_counts(readings_df).collect()
    assert (
        counts.grid_minutes
        == (datetime(2500, 1, 1) - datetime(1500, 1, 1)) // FLUX.step + 1
    )
    assert counts.null_after_fill == counts.grid_minutes - 12
    assert features.build_complete_features(readings_df).isEmpty()


def test_all_windows_share_one_chunked_shuffle_and_stay_in_the_jvm(spark):
    plan = get_physical_plan(
        features.build_features(create_readings_df(spark, [1.0, 2.0]))
    )
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert len(shuffles) == 3 and sum("_chunk" in line for line in shuffles) == 1
    assert "SinglePartition" not in plan and "Python" not in plan and "Join" not in plan


@pytest.mark.parametrize(
    "change",
    [
        {"window": 0},
        {"step": timedelta(seconds=0.5)},
        {"min_fraction": 0},
        {"lags": (0,)},
    ],
)
def test_rejects_invalid_specs(change):
    with pytest.raises(ValueError):
        FeatureSpec(**change)


def test_readings_are_packed_into_spans_to_reduce_shuffle_rows(spark):
    features_df = features.build_features(create_readings_df(spark, [1.0] * 8000))
    assert len(features_df.collect()) == 8000
    shuffle_row_counts = [
        float(count)
        for count in re.findall(
            r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", get_physical_plan(features_df)
        )
    ]
    assert len(shuffle_row_counts) == 3 and sum(shuffle_row_counts) < 8000 / 4
