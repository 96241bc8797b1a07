"""The incremental job on a store that a backfill has left."""

import json
from pathlib import Path

import pytest
from peakcast.plans.incremental import update_stores
from peakcast.queries import increments, increments_sql
from peakcast.sources.raw import export
from tests.support import (
    assert_same_rows,
    feature_row,
    feed_rows,
    minute,
    run_sql,
    collect_sorted,
    write_tables,
)


def make_ramp(minutes, outage=()):
    return {index: None if index in outage else index + 1.0 for index in minutes}


def test_a_run_needs_its_locations(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="offline"):
        update_stores(spark, str(tmp_path), f"{tmp_path}/absent", f"{tmp_path}/online")
    with pytest.raises(ValueError, match="online"):
        update_stores(spark, str(tmp_path), str(tmp_path), None)


@pytest.mark.parametrize(
    "name",
    [
        "new_feed_rows",
        "history_context",
        "merge_seam_audit",
        "store_freshness",
        "store_feed_diff",
        "refresh_online_features",
    ],
)
def test_sensors_at_the_edges_of_store_and_feed(spark, tmp_path, name):
    stored = [
        (1, 58),
        (1, 58),
        (1, 59.5),
        (2, 10),
        (3, -1441),
        (3, -1440),
        (4, -5000),
        (5, 0),
    ]
    pulls = {
        1: [57, 59, 59.75, 60, 60.5, 119, 120, 122],
        2: [9, 10],
        3: [0],
        4: [0, 2],
        6: [5],
    }
    data_dir = write_tables(
        tmp_path,
        stored_features=[feature_row(sensor, minute(at)) for sensor, at in stored],
        online_features=[
            feature_row(sensor, minute(9000), label=None) for sensor in (1, 2, 7)
        ],
        flux_feed=feed_rows(
            [
                (sensor, 200, {at: at or None for at in times})
                for sensor, times in pulls.items()
            ]
        ),
    )
    expected = run_sql(getattr(increments_sql, name.upper()), data_dir)
    assert_same_rows(getattr(increments, name)(spark, data_dir), expected)


def test_old_readings_of_a_sensor_without_a_recent_mark_meet_its_old_one(
    spark, tmp_path
):
    long_ago = -400 * 1440
    data_dir = write_tables(
        tmp_path,
        stored_features=[
            feature_row(1, minute(0)),
            feature_row(2, minute(long_ago)),
            feature_row(3, minute(long_ago)),
        ],
        flux_feed=feed_rows(
            [
                (1, 99, make_ramp(range(99))),
                (2, 99, {long_ago - 5: 2.0}),
                (3, 99, {long_ago + 15: 2.0}),
            ]
        ),
    )
    refreshed = increments.refresh_online_features(spark, data_dir).select(
        "sensor_id", "lag_15"
    )
    assert collect_sorted(refreshed) == [(1, 84.0), (3, 1.0)]
