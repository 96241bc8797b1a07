"""Tests for the offline table and online snapshot, focusing on recovery from interrupted writes."""

import re
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import concat, lit, raise_error, spark_partition_id

from peakcast.files import FileSystemClient
from peakcast.models.forecaster import Forecaster
from peakcast.models.trees import Node
from peakcast.operators.calendar import DAYS
from peakcast.operators.splits import Holdout
from peakcast.plans.maintenance import compact_store, rebuild_snapshot
from peakcast.schemas import FEATURE_SCHEMA
from peakcast.sources.batch_log import BatchLog
from peakcast.sources.calendar_table import CalendarTable
from peakcast.sources.registry import ModelRegistry
from peakcast.sources.snapshot import Snapshot
from peakcast.streaming.sensor_state import SensorState
from tests.support import (
    with_row_counter,
    feature_row,
    create_df,
    minute,
    collect_sorted,
)

DECEMBER = datetime(2023, 12, 31, 23, 59)
JANUARY = datetime(2024, 1, 1)
FEBRUARY = datetime(2024, 2, 1)


def features(spark, *rows):
    return create_df(spark, [feature_row(*row) for row in rows], FEATURE_SCHEMA)


def content(df):
    return collect_sorted(df.select("sensor_id", "time", "xrsb_flux"))


def list_data_files(root) -> set[Path]:
    return set(Path(root).glob("year=*/month=*/*.parquet"))


def with_failing_column(df):
    return df.withColumn(
        "xrsb_flux",
        raise_error(concat(lit("lost "), spark_partition_id())).cast("double"),
    )


@contextmanager
def expect_failure_after_moves(monkeypatch, moves: int):
    """Fail every file move after the first `moves` and assert that the block raises InterruptedError."""
    allowed_moves = iter(range(moves))
    original_move = FileSystemClient.move

    def move_or_raise(fs, source, target):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystemClient, "move", move_or_raise)
        yield


@pytest.fixture
def store(spark, tmp_path):
    table = CalendarTable(spark, f"{tmp_path}/offline")
    table.replace(
        features(
            spark,
            (1, DECEMBER),
            (1, JANUARY),
            (1, JANUARY),
            (2, JANUARY),
            (1, FEBRUARY),
        )
    )
    return table


def test_replace_overwrites_all_partitions(spark, store):
    partitions = {
        str(file.parent.relative_to(store.root)) for file in list_data_files(store.root)
    }
    assert partitions == {
        "year=2023/month=12",
        "year=2024/month=1",
        "year=2024/month=2",
    }
    store.replace(features(spark, (3, JANUARY)))
    assert content(store.read()) == [(3, JANUARY, 1.0)]


def test_replace_publishes_staged_files_without_copying(spark, store, monkeypatch):
    with expect_failure_after_moves(monkeypatch, 0):
        store.replace(features(spark, (3, JANUARY), (3, FEBRUARY)))
    staged_inodes = {
        file.stat().st_ino
        for file in Path(store.root).glob("_staged/*/year=*/month=*/*.parquet")
    }
    store.finish_pending()
    assert (
        len(staged_inodes) == 2
        and {file.stat().st_ino for file in list_data_files(store.root)}
        == staged_inodes
    )
    assert len(list(Path(store.root).glob("_retired/*/year=*/month=*/*.parquet"))) == 3


def test_upsert_rewrites_only_files_with_matching_keys(spark, store):
    original_files = list_data_files(store.root)
    store.append(features(spark, (5, JANUARY), (6, JANUARY)), "extra")
    store.upsert(features(spark, (5, JANUARY, 7.0)), ["sensor_id", "time"])
    assert original_files < list_data_files(store.root)
    assert content(spark.read.parquet(store.root).filter("sensor_id > 2")) == [
        (5, JANUARY, 7.0),
        (6, JANUARY, 1.0),
    ]


def upsert_with_status(store, df):
    store.upsert(
        df.withColumn("status", lit("open")), ["sensor_id", "time"], kept_apart="status"
    )


def test_upsert_split_by_status_evaluates_input_once(spark, store):
    store.append(features(spark, (5, JANUARY), (6, JANUARY)), "extra")
    updates_df, row_counter = with_row_counter(
        features(spark, (5, JANUARY, 7.0), (5, FEBRUARY, 8.0))
    )
    upsert_with_status(store, updates_df)
    assert content(store.read().filter("sensor_id > 2")) == [
        (5, JANUARY, 7.0),
        (5, FEBRUARY, 8.0),
        (6, JANUARY, 1.0),
    ]
    assert (
        len([file for file in list_data_files(store.root) if "-open-" in file.name])
        == 2
    )
    assert row_counter.value == 2


def test_upsert_split_by_status_handles_empty_input_duplicates_and_null_keys(
    spark, tmp_path
):
    store = CalendarTable(spark, f"{tmp_path}/table").create()
    upsert_with_status(store, features(spark))
    upsert_with_status(store, features(spark, (1, None)))
    assert not list_data_files(store.root)
    upsert_with_status(
        store, features(spark, (None, JANUARY), (1, JANUARY), (1, JANUARY))
    )
    upsert_with_status(
        store,
        features(spark, (None, JANUARY, 7.0), (1, JANUARY, 7.0), (1, JANUARY, 7.0)),
    )
    assert content(store.read()) == [
        (None, JANUARY, 1.0),
        (None, JANUARY, 7.0),
        (1, JANUARY, 7.0),
        (1, JANUARY, 7.0),
    ]
    assert not list(Path(store.root).glob("_staged/*"))


def test_upsert_split_by_status_is_recovered_only_if_committed(
    spark, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "read_around", Mock(side_effect=InterruptedError))
        upsert_with_status(store, features(spark, (1, JANUARY, 6.0)))
    assert not list(Path(store.root).glob("_staged/*"))
    with expect_failure_after_moves(monkeypatch, 0):
        upsert_with_status(store, features(spark, (1, JANUARY, 7.0)))
    store.finish_pending()
    assert content(store.read(JANUARY, FEBRUARY)) == [
        (1, JANUARY, 7.0),
        (2, JANUARY, 1.0),
    ]


def test_rejects_mismatched_partition_layout(spark, store, tmp_path):
    CalendarTable(spark, f"{tmp_path}/daily", parts=DAYS).replace(
        features(spark, (1, JANUARY))
    )
    for root, partition_cols in ((store.root, DAYS), (f"{tmp_path}/daily", DAYS[:2])):
        with pytest.raises(ValueError, match="something other than a table"):
            CalendarTable(spark, root, parts=partition_cols)


@pytest.mark.parametrize(
    ("closed", "count"), [("left", 4), ("right", 4), ("both", 5), ("none", 3)]
)
def test_range_read_includes_only_closed_bounds(store, closed, count):
    times = [row.time for row in store.read(DECEMBER, FEBRUARY, closed).collect()]
    assert len(times) == count and (DECEMBER in times) == (closed in ("left", "both"))


def test_holdout_splits_prune_partitions(store):
    # Corrupt the January files to verify that they are not scanned.
    for file in Path(store.root).glob("year=2024/month=1/*.parquet"):
        file.write_bytes(b"not Parquet")
    holdout = Holdout(FEBRUARY, gap=FEBRUARY - JANUARY)
    assert content(holdout.train(store.read())) == [(1, DECEMBER, 1.0)]
    assert content(holdout.test(store.read())) == [(1, FEBRUARY, 1.0)]


def test_failed_replace_leaves_table_unchanged(spark, store):
    with pytest.raises(Exception, match="lost"):
        store.replace(with_failing_column(features(spark, (3, JANUARY))))
    assert store.read().count() == 5


def test_rejects_path_with_non_table_content(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ValueError, match="something other than a table"):
            CalendarTable(spark, str(path))


def test_range_read_prunes_partitions(store):
    # Corrupt the files in the other partitions to verify that they are not scanned.
    for file in list_data_files(store.root):
        if file.parent.name != "month=1":
            file.write_bytes(b"not Parquet")
    assert len(store.read(JANUARY, FEBRUARY).collect()) == 3


def test_next_writer_completes_interrupted_append(spark, store):
    original_files = list_data_files(store.root)

    def interrupt_before_last_file(remaining_files):
        if remaining_files == 1:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        store.commit_batch(
            store.stage_batch(features(spark, (5, JANUARY), (5, FEBRUARY)), "first"),
            interrupt_before_last_file,
        )
    assert store.read_batch("first").count() == 1
    store.append(features(spark, (6, JANUARY)), "second")
    assert content(store.read_batch("first")) == [(5, JANUARY, 1.0), (5, FEBRUARY, 1.0)]
    assert store.read().count() == 8 and original_files < list_data_files(store.root)


def test_failed_or_uncommitted_append_leaves_table_unchanged(spark, store):
    store.stage_batch(features(spark, (5, JANUARY)), "abandoned")
    with pytest.raises(Exception, match="lost"):
        store.append(with_failing_column(features(spark, (6, JANUARY))), "failed")
    store.finish_pending()
    assert store.read().count() == 5


@pytest.mark.parametrize("moves", [0, 1])
def test_upsert_interrupted_during_file_moves_loses_no_rows(
    spark, store, monkeypatch, moves
):
    with expect_failure_after_moves(monkeypatch, moves):
        store.upsert(features(spark, (1, JANUARY, 7.0)), ["sensor_id", "time"])
    assert (2, JANUARY, 1.0) in content(spark.read.parquet(store.root))
    store.upsert(features(spark, (3, JANUARY, 8.0)), ["sensor_id", "time"])
    store.finish_pending()
    assert content(store.read(JANUARY, FEBRUARY)) == [
        (1, JANUARY, 7.0),
        (2, JANUARY, 1.0),
        (3, JANUARY, 8.0),
    ]


def test_compaction_respects_start_date_and_is_idempotent(spark, store):
    december_files = {
        file for file in list_data_files(store.root) if file.parent.name == "month=12"
    }
    reports = [
        collect_sorted(compact_store(spark, store.root, since=JANUARY.replace(day=15)))
        for _ in range(2)
    ]
    assert [report[0][:4] for report in reports] == [(2024, 1, 3, 2), (2024, 1, 2, 2)]
    assert december_files < list_data_files(store.root)


def test_failed_write_leaves_snapshot_readable(spark, tmp_path):
    snapshot = Snapshot(spark, f"{tmp_path}/online")
    assert snapshot.read().isEmpty()
    for sensor in (1, 2, 3):
        snapshot.write(snapshot.read().union(features(spark, (sensor, JANUARY))))
    with pytest.raises(Exception, match="lost"):
        snapshot.write(with_failing_column(snapshot.read()))
    for df in (snapshot.read(), spark.read.parquet(snapshot.root)):
        assert content(df) == [(sensor, JANUARY, 1.0) for sensor in (1, 2, 3)]


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_snapshot_rolls_forward_after_interrupted_file_moves(
    spark, tmp_path, monkeypatch, moves
):
    root = f"{tmp_path}/online"
    Snapshot(spark, root).write(features(spark, (1, JANUARY)).coalesce(1))
    with expect_failure_after_moves(monkeypatch, moves):
        Snapshot(spark, root).write(features(spark, (2, JANUARY)).coalesce(1))
    snapshot = Snapshot(spark, root)
    snapshot.write(snapshot.read().union(features(spark, (3, JANUARY))))
    assert content(spark.read.parquet(root)) == [(2, JANUARY, 1.0), (3, JANUARY, 1.0)]


def test_plain_parquet_snapshot_is_readable_and_replaced_on_rebuild(
    spark, store, tmp_path
):
    features(spark, (9, JANUARY)).write.parquet(f"{tmp_path}/online")
    (tmp_path / "online" / "README.txt").write_text("not data")
    assert content(Snapshot(spark, f"{tmp_path}/online").read()) == [(9, JANUARY, 1.0)]
    assert content(rebuild_snapshot(spark, store.root, f"{tmp_path}/online")) == [
        (1, FEBRUARY, 1.0),
        (2, JANUARY, 1.0),
    ]
    assert content(spark.read.parquet(f"{tmp_path}/online/*.parquet")) == [
        (1, FEBRUARY, 1.0),
        (2, JANUARY, 1.0),
    ]
    assert (tmp_path / "online" / "README.txt").exists()


def test_batch_log_write_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, f"{tmp_path}/log", "id bigint")
    assert log.read().isEmpty()
    for batch_id in (0, 1, 1):
        log.write(spark.range(1), batch_id)
    assert collect_sorted(log.read()) == [(0, "0"), (0, "1")]
    with pytest.raises(ValueError, match="name"):
        log.write(spark.range(1), "../elsewhere")


def test_failed_retry_leaves_logged_batch_unchanged(spark, tmp_path):
    log = BatchLog(spark, f"{tmp_path}/log", "id bigint")
    log.write(spark.range(2), "nightly")
    failing_df = spark.range(1).select(
        raise_error(lit("made-up failure")).cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="made-up failure"):
        log.write(failing_df, "nightly")
    assert log.batches() == ["nightly"]
    assert collect_sorted(spark.read.parquet(log.root)) == [
        (0, "nightly"),
        (1, "nightly"),
    ]


def test_orphaned_trees_from_failed_registration_are_retired(spark, tmp_path):
    failed_model, retry_model = (
        Forecaster(1.0, 1.5, [[Node(leaf=leaf)]]) for leaf in (1.0, 2.0)
    )
    # The non-numeric metric can't be stored, so registration fails after writing the trees but before the version.
    with pytest.raises((TypeError, ValueError)):
        ModelRegistry(spark, str(tmp_path)).register(
            failed_model, [], None, {"rmsle": "text"}
        )
    (orphaned_file,) = tmp_path.glob("*/v0/*.parquet")
    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.register(retry_model, [], None, {}) == 0
    assert registry.highest().forecaster.trees == retry_model.trees
    assert [file.name for file in tmp_path.glob("*/v0/_retired/*/*.parquet")] == [
        orphaned_file.name
    ]


def test_restarted_stream_overwrites_only_its_own_state(spark, tmp_path):
    for batch_ids in ([1, 2], [3, 4, 5]):
        state = SensorState(spark, str(tmp_path), "sensor_id bigint", buckets=1)
        for batch_id in batch_ids:
            assert collect_sorted(
                state.write(
                    create_df(spark, [(batch_id,)], "sensor_id bigint"), batch_id, {0}
                )
            ) == [(batch_id,)]
    assert collect_sorted(state.read(before=5)) == [(4,)]
    assert collect_sorted(
        spark.read.parquet(*map(str, tmp_path.glob("_retired/*")))
    ) == [(1,), (2,)]


def test_compaction_limits_rows_per_file_regardless_of_compression(spark, tmp_path):
    table = CalendarTable(spark, f"{tmp_path}/offline").create()
    for batch_id in range(4):
        table.append(
            features(spark, *((sensor, JANUARY) for sensor in range(300))),
            str(batch_id),
        )
    table.compact(file_rows=400)
    row_counts = [
        count
        for _, count in table.read().groupBy("_metadata.file_path").count().collect()
    ]
    assert len(row_counts) == 3 and sum(row_counts) == 300 and max(row_counts) < 130
