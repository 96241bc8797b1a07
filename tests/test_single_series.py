"""Tests for in-place updates and migration of stores with nanosecond timestamps and no sensor column."""

import json
from datetime import datetime
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from peakcast.plans.adoption import migrate_stores
from peakcast.plans.incremental import update_stores
from peakcast.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA
from peakcast.sources.tables import read_features
from tests.support import (
    feature_row,
    feed_rows,
    minute,
    time_tag,
    to_arrow_table,
    collect_sorted,
    write_tables,
)


def write_store(root: Path, rows: list[tuple]) -> str:
    """Write a single-series store, adding 999 nanoseconds to each timestamp that readers must truncate."""
    for (year, month), partition_rows in groupby(
        rows, lambda row: (row[1].year, row[1].month)
    ):
        columns = dict(
            zip(
                FEATURE_COLUMNS[1:],
                to_arrow_table(list(partition_rows), FEATURE_SCHEMA).columns[1:],
            )
        )
        columns["time"] = pc.add(
            columns["time"].cast(pa.timestamp("ns")), pa.scalar(999, pa.duration("ns"))
        )
        columns["roll_c_class_cross_720"] = columns["roll_c_class_cross_720"].cast(
            pa.uint32()
        )
        partition_values = {
            "year": pa.scalar(year, pa.int32()),
            "month": pa.scalar(month, pa.int8()),
        }
        columns |= {
            name: pa.repeat(value, len(columns["time"]))
            for name, value in partition_values.items()
        }
        (root / f"year={year}/month={month}").mkdir(parents=True)
        pq.write_table(
            pa.table(columns), root / f"year={year}/month={month}/00000000.parquet"
        )
    return str(root)


def test_updates_store_in_place_from_raw_download(spark, tmp_path):
    offline_path = write_store(
        tmp_path / "offline", [feature_row(0, minute(n)) for n in range(-10, 1440)]
    )
    records = [
        {"time_tag": time_tag(n), "flux": 2e-6, "energy": "0.1-0.8nm"}
        for n in range(1000, 2883)
    ]
    (tmp_path / "week.json").write_text(json.dumps(records))
    args = spark, f"{tmp_path}/week.json", offline_path, f"{tmp_path}/online"
    appended_df = update_stores(*args, feed_format="downloads").select(
        "sensor_id", "time", "xrsb_flux", "lag_1440"
    )
    assert collect_sorted(appended_df) == [
        (0, minute(n), 2.0, 1.0) for n in (1440, 1441, 1442)
    ]
    assert update_stores(*args, feed_format="downloads").isEmpty()
    stored_df = read_features(spark, offline_path).select("sensor_id", "time")
    assert collect_sorted(stored_df) == [(0, minute(n)) for n in range(-10, 1443)]


def test_migration_preserves_rows_and_leaves_sources_unchanged(spark, tmp_path):
    edge_case_rows = [
        (*feature_row(8, datetime(1969, 12, 31, 23, 59, 59, 999999))[:-1], 2**32 - 1)
    ] * 2
    edge_case_rows.append(feature_row(8, datetime(2024, 3, 10, 2, 30)))
    active_rows = [feature_row(5, minute(n)) for n in range(1440)]
    stores = {
        write_store(tmp_path / "north a+b", edge_case_rows): 8,
        write_store(tmp_path / "south", active_rows) + "/": 5,
    }
    original_files = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    pulls = [(5, 3000, dict.fromkeys(range(2881), 2.0))]
    feed_path = f"{write_tables(tmp_path / 'tables', flux_feed=feed_rows(pulls))}/flux_feed.parquet"
    migrated_df = migrate_stores(
        spark, stores, feed_path, f"{tmp_path}/offline", f"{tmp_path}/online", "parquet"
    )
    assert (
        collect_sorted(
            migrated_df.filter("origin = 'adopted'").select(*FEATURE_COLUMNS)
        )
        == active_rows + edge_case_rows
    )
    assert collect_sorted(
        migrated_df.filter("origin = 'appended'").select("sensor_id", "time", "lag_15")
    ) == [(5, minute(1440), 1.0)]
    assert all(file.read_bytes() == content for file, content in original_files.items())
    with pytest.raises(FileNotFoundError, match="sensor 9"):
        migrate_stores(
            spark,
            {f"{tmp_path}/absent": 9},
            feed_path,
            f"{tmp_path}/other",
            f"{tmp_path}/online",
        )
