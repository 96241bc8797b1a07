"""Tests for reports and jobs on small tables with hand-computed expected results."""

import math
from datetime import date, datetime

import pytest

from peakcast.models.params import BoostParams
from peakcast.models.trees import Node
from peakcast.queries import (
    audits,
    datasets,
    evaluation,
    forecasts,
    increments,
    ingest,
    series,
)
from tests.support import (
    feature_row,
    feed_rows,
    minute,
    time_tag,
    collect_sorted,
    write_tables,
)

DAY, NAN, LONG = 1440, math.nan, "0.1-0.8nm"

ARCHIVE_ROWS = [
    (1, 1, minute(0), 1.0, 0.0, 0.0),
    (2, 1, minute(0), NAN, 5.9, 16.0),
    (3, 1, minute(1.525), None, 2.0, NAN),
    (4, 2, minute(7), 1.0, None, 2.0**40),
    (5, 3, minute(9), 1.0, 0.5, 2.0),
]

# The production model predicts 5 for flux < 2 and 20 for flux >= 2. Its first tree alone predicts 2.5 and 10.
MODEL_TABLES = {
    "model_registry": [
        (3, "model", ["production"], minute(0), "run", None, None, 1.5, 10.0)
    ],
    "model_trees": [
        (
            0,
            3,
            0,
            [
                Node("xrsb_flux", 2.0, 1, 2, 1),
                Node(leaf=math.log(0.25)),
                Node(leaf=0.0),
            ],
        ),
        (1, 3, 1, [Node(leaf=math.log(2))]),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a query on the given tables and returns its sorted rows."""
    return lambda query, **tables: collect_sorted(
        query(spark, write_tables(tmp_path, **tables))
    )


def approx_rows(*rows: tuple) -> list[tuple]:
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def test_filters_records_by_flag(run):
    assert [
        (row[0], row[1], *row[4:])
        for row in run(ingest.filter_flags, flux_archive=ARCHIVE_ROWS)
    ] == [
        ("bad_correction", 2, 5, 16),
        ("bad_measurement", 2, 5, 16),
        ("bad_measurement", 3, 2, None),
        ("clear_or_bit_4", 1, 0, 0),
        ("clear_or_bit_4", 2, 5, 16),
        ("clear_or_bit_4", 5, 0, 2),
    ]


def test_flag_frequencies(run):
    corrections = [
        ("electron_correction_flag", *row)
        for row in ((None, 2, 2), (0, 1, 1), (2, 1, 1), (16, 1, 1))
    ]
    flags = [
        ("xrsb_flag", *row) for row in ((None, 1, 1), (0, 2, 2), (2, 1, 1), (5, 1, 1))
    ]
    assert (
        run(audits.distinct_flag_values, flux_archive=ARCHIVE_ROWS)
        == corrections + flags
    )


def test_counts_nulls_and_nans_separately(run):
    assert run(audits.missing_counts, flux_archive=ARCHIVE_ROWS[:4]) == [
        (1, "electron_correction_flag", 3, 0, 1),
        (1, "xrsb_flag", 3, 0, 0),
        (1, "xrsb_flux", 3, 1, 1),
        (2, "electron_correction_flag", 1, 0, 0),
        (2, "xrsb_flag", 1, 1, 0),
        (2, "xrsb_flux", 1, 0, 0),
    ]


def test_time_bounds_per_series(run):
    assert run(
        audits.time_bounds,
        flux_archive=ARCHIVE_ROWS[:3],
        stored_features=[feature_row(1, minute(4))] * 2,
    ) == [
        ("flux_archive", 1, minute(0), minute(1.525), 91.5, 3, 2),
        ("stored_features", 1, minute(4), minute(4), 0.0, 2, 1),
    ]


def test_negative_flux_audit_excludes_zero_and_nan(run):
    stored_rows = [
        feature_row(1, minute(0), flux, label=-3.0)
        for flux in (-0.5, -0.5, -0.0, 0.0, NAN, 1.0)
    ]
    assert (
        run(audits.negative_flux_rows, stored_features=stored_rows)
        == [(1, minute(0), -0.5, -3.0)] * 2
    )


def test_pull_health_reports_gaps_and_out_of_order_records(run):
    readings = [(0, 1.0), (1, None), (2.25, NAN), (2.25, 1.0), (1, 1.0)]
    records = [
        (n, 7, 1, minute(9), time_tag(offset), flux, LONG)
        for n, (offset, flux) in enumerate(readings)
    ]
    records += [
        (-1, 7, 1, minute(9), time_tag(50), 1.0, "0.05-0.4nm"),
        (9, 8, 1, minute(9), None, 1.0, LONG),
    ]
    assert run(audits.feed_pull_health, flux_feed=records[::-1]) == [
        (7, 1, 6, 5, 2, 1, 2, minute(0), minute(2.25)),
        (8, 1, 1, 0, 0, 0, 0, None, None),
    ]


def test_column_moments_exclude_train_test_gap(run):
    flux_by_day = {0: 1.0, 1: 3.0, 2: NAN, 7: 99.0, 10: 5.0}
    rows = run(
        datasets.column_moments,
        stored_features=[
            feature_row(1, minute(DAY * n), x) for n, x in flux_by_day.items()
        ],
    )
    assert len(rows) == 2 * 12
    assert [row for row in rows if row[1] == "xrsb_flux"] == approx_rows(
        ("test", "xrsb_flux", 1, 5.0, 0.0, None),
        ("train", "xrsb_flux", 2, 2.0, 1.0, math.sqrt(2)),
    )


def test_class_counts_are_cumulative_with_inclusive_thresholds(run):
    stored_rows = [
        feature_row(1, minute(0), label=label)
        for label in (0.99, 1.0, 10.0, 100.0, math.inf)
    ]
    rows = run(
        datasets.class_balance,
        stored_features=[*stored_rows, feature_row(2, minute(-1), label=NAN)],
    )
    assert rows == [(2023, 12, 1, 0, 0, 0, 0.0, 0.0), (2024, 1, 5, 3, 2, 1, 0.4, 0.2)]


def test_best_split_separates_low_and_high_labels(run):
    # The mean label is 1, so each row has gradient 1 - y and Hessian 0.9 + 0.1 * y.
    groups = [(1.0, 0.0, 6), (2.0, 0.0, 4), (3.0, 2.0, 5), (NAN, 2.0, 5)]
    train_rows = [
        feature_row(1, minute(0), flux, label)
        for flux, label, count in groups
        for _ in range(count)
    ]
    rows = run(
        datasets.best_feature_splits,
        stored_features=[*train_rows, feature_row(1, minute(10 * DAY))],
    )
    assert rows == approx_rows(
        ("xrsb_flux", 3.0, 10**2 / (9 + 1) + 10**2 / (11 + 1), 10, 10)
    )


def test_persistence_backtest_scores_non_empty_folds(run):
    # Training data ends on day 100, so the latest fold validates on days 90-100. The persistence forecast is always 1.
    labels = {0: 7.0, 95: 1.0, 97: -1.0, 100: 15.0, 200: 1.0}
    stored_rows = [
        feature_row(1, minute(DAY * day), label=label) for day, label in labels.items()
    ]

    def tweedie_deviance(y, mu):
        return y**0.9 / (-0.1 * 0.9) + y * mu**-0.1 / 0.1 + mu**0.9 / 0.9

    d2_score = 1 - (tweedie_deviance(1, 1) + tweedie_deviance(15, 1)) / (
        tweedie_deviance(1, 8) + tweedie_deviance(15, 8)
    )
    errors = math.log(2) * math.sqrt((0 + 3**2) / 2), math.log(2) * math.sqrt(
        (2**2 + 1) / 2
    )
    rows = run(datasets.persistence_backtest, stored_features=stored_rows)
    assert rows == approx_rows((0, 2, *errors, *[0.0] * 6, d2_score))


def test_alert_scores_per_class(run):
    pairs = [
        (10.0, 10.0),
        (200.0, 50.0),
        (9.0, 11.0),
        (1.0, 12.0),
        (30.0, 2.0),
        (0.0, 1.0),
        (-1.0, 20.0),
        (50.0, 0.0),
    ]
    rows = run(
        evaluation.threshold_scores,
        prediction_log=[(1, "test", 1, minute(0), *pair) for pair in pairs],
    )
    assert rows == approx_rows(
        (1, "test", "M", 2, 2, 1, 1, 1 / 2, 2 / 3, 4 / 7),
        (1, "test", "X", 0, 0, 1, 5, 0.0, 0.0, 0.0),
    )


def test_fold_summary_deduplicates_logged_fits(run):
    fits = [(1, 1.0, 10), (1, 1.0, 10), (2, 3.0, 20), (3, NAN, 30)]
    fold_rows = [
        (fit_id, 9, 0, fit_id, BoostParams(), error, *[None] * 17, rounds)
        for fit_id, error, rounds in fits
    ]
    summary = {
        row[2]: row[3:] for row in run(evaluation.fold_summary, fold_results=fold_rows)
    }
    assert len(summary) == 19 and summary["train_rmsle"] == (0, None, None)
    assert [summary["val_rmsle"], summary["boost_rounds"]] == approx_rows(
        (2, 2.0, math.sqrt(2)), (3, 20.0, 10.0)
    )


def test_alert_outcomes_per_day(run):
    cases = [
        (0, 2.0, 10.0),
        (1, 2.0, 9.0),
        (2, 3.0, 1.0),
        (3, 1.0, NAN),
        (DAY, 1.0, 40.0),
        (DAY, NAN, 3.0),
    ]
    stored_rows = [
        feature_row(1, minute(offset), flux, label) for offset, flux, label in cases
    ]
    assert run(
        forecasts.alert_backtest, stored_features=stored_rows, **MODEL_TABLES
    ) == approx_rows(
        (1, date(2024, 1, 1), 1, 2, 0, 0, 20.0, 10.0),
        (1, date(2024, 1, 2), 0, 0, 1, 1, 5.0, 40.0),
    )


def test_staged_loss_per_boosting_round(run):
    stored_rows = [
        feature_row(1, minute(0)),
        feature_row(1, minute(10 * DAY), flux=2.0, label=10.0),
    ]
    # With Tweedie power 1.5, the loss is 2 * y / sqrt(mu) + 2 * sqrt(mu).
    assert run(
        forecasts.staged_loss_curve, stored_features=stored_rows, **MODEL_TABLES
    ) == approx_rows(
        (0, 4 * math.sqrt(10), 0.0), (1, 3 * math.sqrt(20), math.log(21 / 11))
    )


def test_resolves_model_aliases_and_flags_reloads(run):
    entries = [
        (1, ["production", "latest"], 0),
        (2, ["latest", "latest"], 3),
        (3, ["latest", "Production"], 10),
    ]
    versions = [
        (n, "model", aliases, minute(DAY * day), None, None, None, 1.5, 1.0)
        for n, aliases, day in entries
    ]
    assert [
        (*row[:2], *row[-2:])
        for row in run(forecasts.resolve_model, model_registry=versions)
    ] == [
        ("Production", 3, None, True),
        ("latest", 3, 2, True),
        ("production", 1, 1, False),
    ]


def test_manifest_splits_batch_across_month_partitions(run):
    pull = (1, 0, dict.fromkeys(range(-DAY - 2, DAY + 3), 1.0))
    assert run(increments.append_batch_manifest, flux_feed=feed_rows([pull])) == [
        (
            1,
            2023,
            12,
            2,
            minute(-2),
            minute(-1),
            "year=2023/month=12/batch_20231231_235800",
        ),
        (
            1,
            2024,
            1,
            3,
            minute(0),
            minute(2),
            "year=2024/month=1/batch_20240101_000000",
        ),
    ]


def test_reports_duplicates_and_gaps_at_merge_boundary(run):
    stored_rows = [feature_row(1, minute(offset)) for offset in (-2000, 55, 55.5, 58)]
    pulls = [(1, 70, dict.fromkeys([57, 61, 61.5, 62], 1.0)), (2, 70, {5: None})]
    rows = run(
        increments.merge_seam_audit,
        stored_features=stored_rows,
        flux_feed=feed_rows(pulls),
    )
    assert rows == [(1, 3, 3, 2, 2, 4, 3), (2, 0, 1, 0, 0, 0, None)]


def test_store_freshness_reports_each_status(run):
    stored_rows = [feature_row(sensor, minute(10.5)) for sensor in (1, 3, 4, 5)]
    feed_ranges = {2: (0, 4), 3: (2, 9), 4: (12, 20), 5: (11, 15)}
    pulls = [
        (sensor, 30, dict.fromkeys(bounds, 1.0))
        for sensor, bounds in feed_ranges.items()
    ]
    rows = run(
        increments.store_freshness,
        stored_features=stored_rows,
        flux_feed=feed_rows(pulls),
    )
    expected = [
        (None, "no_feed"),
        (None, "no_store"),
        (0, "up_to_date"),
        (10, "data_lost"),
        (5, "behind"),
    ]
    assert [row[-2:] for row in rows] == expected and rows[-1][:4] == (
        5,
        minute(10),
        minute(11),
        minute(15),
    )


def test_hourly_features_include_only_complete_rows(run):
    events = [
        (n, minute(60 * n + offset), 1, "view", 5.0 * n - offset, None)
        for n in range(49)
        for offset in (0, 30)
    ]
    lags = (115.0, 110.0, 105.0, 0.0)
    rolling_stats = (120.0, 5 * math.sqrt(13), 92.5)
    assert run(series.event_hourly_features, events=events) == approx_rows(
        (datetime(2024, 1, 2), 120.0, 240.0, *lags, *rolling_stats, 5.0, 0.0, 1)
    )


def test_incremental_runs_append_only_newly_complete_rows(run):
    stored_rows = [feature_row(1, minute(offset)) for offset in range(-DAY, 0)]
    # Each pull revises all earlier readings, which must not change rows that are already stored.
    pull_specs = {2000: (1, 2.0), 2360: (3, 4.0), 2720: (4, 8.0)}
    pulls = [
        (1, fetched_at, dict.fromkeys(range(DAY + extra), flux))
        for fetched_at, (extra, flux) in pull_specs.items()
    ]
    rows = run(
        increments.incremental_restart,
        stored_features=stored_rows,
        flux_feed=feed_rows(pulls),
    )
    expected = [
        (minute(0), 2.0, 1),
        (minute(1), 4.0, 2),
        (minute(2), 4.0, 2),
        (minute(3), 8.0, 3),
    ]
    assert [(row[1], row[2], row[-1]) for row in rows] == expected


def test_alerts_include_sensors_with_and_without_new_readings(run):
    online_rows = [
        feature_row(1, minute(99), 1.0, None),
        feature_row(2, minute(3), 1.0, None),
    ]
    pulls = [(1, 9, {4: 1.0, 5: 3.0}), (2, 9, {3: 50.0})]
    tables = {
        "online_features": online_rows,
        "stored_features": [feature_row(2, minute(3))],
        "flux_feed": feed_rows(pulls),
    }
    assert run(forecasts.feed_to_alerts, **tables, **MODEL_TABLES) == approx_rows(
        (1, minute(5), 2e-5, True, 3, "run", "HIGH RISK"),
        (2, minute(3), 5e-6, False, 3, "run", "Nominal"),
    )


def test_forecast_verification_reports_each_outcome(run):
    # Per sensor: (flux at forecast time, flux over the next day, minutes of data received for that day).
    cases = [
        (3.0, 10.0, DAY),
        (3.0, 9.0, DAY),
        (1.0, 10.0, DAY),
        (1.0, 9.0, DAY),
        (3.0, 50.0, 1141),
    ]
    first_pulls = [
        (sensor, 0, {0: input_flux}) for sensor, (input_flux, _, _) in enumerate(cases)
    ]
    later_pulls = [
        (n, DAY, dict.fromkeys(range(DAY, DAY - count, -1), x))
        for n, (_, x, count) in enumerate(cases)
    ]
    rows = run(
        forecasts.verify_issued_forecasts,
        flux_feed=feed_rows(first_pulls + later_pulls),
        **MODEL_TABLES
    )
    expected = approx_rows(
        (1e-5, "hit"),
        (9e-6, "false_alarm"),
        (1e-5, "miss"),
        (9e-6, "quiet"),
        (None, "unverifiable"),
    )
    assert [row[-2:] for row in rows[::2]] == expected and [
        row[-2:] for row in rows[1::2]
    ] == [(None, "pending")] * 5
