"""Test that streaming results match batch SQL over the full input, regardless of micro-batch boundaries or replays."""

import json
import math
import os
from functools import partial
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from peakcast import schemas
from peakcast.models.trees import Node
from peakcast.plans.incremental import update_stores
from peakcast.plans.maintenance import compact_store
from peakcast.queries import streams_sql
from peakcast.sources import raw, registry
from peakcast.spec import FEATURES
from peakcast.streaming import features, forecasts, ingest, monitors
from peakcast.streaming.inbox import StreamSource
from tests.support import (
    assert_same_rows,
    feed_rows,
    minute,
    run_sql,
    time_tag,
    to_arrow_table,
    collect_sorted,
    write_tables,
)


def make_sine_wave(minutes) -> dict:
    return {index: 1.1 + math.sin(index / 40) for index in minutes}


PULLS = [
    (
        1,
        3000,
        make_sine_wave(
            n
            for n in range(3000)
            if n % 700 not in range(20, 24) and n not in range(2500, 2530)
        ),
    ),
    (2, 3001, {0: 1.0, 5: None}),
    (3, 3002, {100: 1.0, 1540: None, 100.5: 9.0, 101: 2.0}),
    # Minute 1559 is a day behind and is dropped as late; 1560 updates stored labels, and the others partially fill a gap.
    (1, 3100, {1559: 900.0, 1560: 70.0, 2510: 3.0, 2511: 3.0}),
    (1, 3200, make_sine_wave(range(2990, 3200))),
    (2, 9000, {9000: None}),
    (2, 9010, {7000: 1.0, 9005: 4.0}),
    (1, 9020, make_sine_wave([9020])),
]
FEED_ROWS = feed_rows(PULLS)

# Cover batch boundaries both between pulls and within a pull.
FEED_SPLIT_OFFSETS = [
    len(feed_rows(PULLS[:2])) + 2,
    len(feed_rows(PULLS[:4])) + 50,
    len(feed_rows(PULLS[:6])),
]

# Use one tree per feature so that an incorrect feature value affects the forecast.
MODEL_VERSIONS = [
    (n, "model", ["production"], minute(10 * n), f"run{n}", None, None, 1.5, 5.0 * n)
    for n in (1, 2)
]
MODEL_TREES = [
    (
        n,
        2,
        n,
        [
            Node(name, 1.0, 1, 2, 3),
            Node(leaf=-0.01 * n),
            Node(leaf=0.02 * n),
            Node(leaf=0.001),
        ],
    )
    for n, name in enumerate(FEATURES, start=1)
]


class FailOnceInbox(StreamSource):
    """A stream source whose query fails after processing a micro-batch, before Spark commits it to the checkpoint."""

    def follow(self, spark, schema, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("made-up failure")

        return super().follow(spark, schema, process_then_fail)


def deliver(tmp_path, rows, schema, split_offsets, start_query, file_format="parquet"):
    """Stream the rows in micro-batches, restarting the query after each. The second batch fails once and is replayed."""
    source_args = f"{tmp_path}/inbox", f"{tmp_path}/checkpoint", file_format
    (tmp_path / "inbox").mkdir()
    for batch_id, (start, end) in enumerate(pairwise([0, *split_offsets, len(rows)])):
        pq.write_table(
            to_arrow_table(rows[start:end], schema),
            tmp_path / "inbox" / f"{batch_id}.parquet",
        )
        if batch_id == 1:
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                start_query(FailOnceInbox(*source_args)).awaitTermination()
        start_query(StreamSource(*source_args)).awaitTermination()


def make_payload(*readings) -> str:
    return json.dumps(
        [
            {"time_tag": time_tag(offset), "flux": flux, "energy": "0.1-0.8nm"}
            for offset, flux in readings
        ],
        indent=1,
    )


def write_inbox(tmp_path, name: str, pulls: list[tuple]) -> StreamSource:
    """Write the pulls to a Parquet file in the inbox directory and return a stream source for that directory."""
    (tmp_path / "inbox").mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(feed_rows(pulls), schemas.FEED_SCHEMA),
        tmp_path / "inbox" / f"{name}.parquet",
    )
    return StreamSource(f"{tmp_path}/inbox", f"{tmp_path}/checkpoint")


def check(actual_df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 2
    assert_same_rows(actual_df.select(expected.column_names), expected)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "tables",
        flux_feed=FEED_ROWS,
        model_registry=MODEL_VERSIONS,
        model_trees=MODEL_TREES,
    )


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


def test_feature_rows_are_upserted_without_duplicates(
    spark, tmp_path, data_dir, output
):
    deliver(
        tmp_path,
        FEED_ROWS,
        schemas.FEED_SCHEMA,
        FEED_SPLIT_OFFSETS,
        lambda source: features.stream_features(spark, source, output),
    )
    check(spark.read.parquet(output), streams_sql.STREAM_FEATURES, data_dir)


def test_snapshot_retains_idle_sensors(spark, tmp_path, data_dir, output):
    deliver(
        tmp_path,
        FEED_ROWS,
        schemas.FEED_SCHEMA,
        FEED_SPLIT_OFFSETS[:2],
        lambda source: features.stream_latest(spark, source, output),
    )
    check(spark.read.parquet(output), streams_sql.STREAM_LATEST, data_dir)


def test_emits_one_alert_per_pull_that_advances_event_time(
    spark, tmp_path, data_dir, output
):
    start_query = partial(
        forecasts.stream_alerts, spark, registry=data_dir, output=output
    )
    deliver(
        tmp_path, FEED_ROWS, schemas.FEED_SCHEMA, FEED_SPLIT_OFFSETS[:2], start_query
    )
    check(spark.read.parquet(output), streams_sql.STREAM_ALERTS, data_dir)


def test_late_readings_are_logged_once(spark, tmp_path, data_dir, output):
    deliver(
        tmp_path,
        FEED_ROWS,
        schemas.FEED_SCHEMA,
        FEED_SPLIT_OFFSETS,
        lambda source: monitors.stream_late_readings(spark, source, output),
    )
    late_df = monitors.late_readings(spark, output).read()
    check(late_df, streams_sql.STREAM_LATE_RECORDS, data_dir)
    assert sorted(row.minutes_late for row in late_df.collect()) == [1440, 1440, 2000]


def test_gaps_are_closed_finalized_and_retained_after_state_eviction(
    spark, tmp_path, data_dir, output
):
    deliver(
        tmp_path,
        FEED_ROWS,
        schemas.FEED_SCHEMA,
        FEED_SPLIT_OFFSETS,
        lambda source: monitors.stream_gaps(spark, source, output),
    )
    check(
        monitors.GapTable(spark, output).read(),
        streams_sql.STREAM_GAP_MONITOR,
        data_dir,
    )


def test_payloads_are_ingested_exactly_once(spark, tmp_path, output):
    # The error page and the non-numeric flux are synthetic.
    payloads = [
        make_payload((0, 1.0), (0.5, 2.0)),
        "<html>503</html>",
        make_payload((0, None), (5000, None)),
        make_payload((1, "n/a")),
    ]
    rows = [
        (n, 1, minute(n), payload)
        for n, payload in enumerate([*payloads, make_payload((0, 0.5), (1, 3.0))])
    ]
    deliver(
        tmp_path,
        rows,
        schemas.PAYLOAD_SCHEMA,
        [2, 4],
        lambda source: ingest.stream_payloads(spark, source, output),
    )
    data_dir = write_tables(tmp_path / "tables", feed_payloads=rows)
    check(
        ingest.ingested_readings(spark, output).read(),
        streams_sql.STREAM_INGEST_PAYLOADS,
        data_dir,
    )
    quarantined = spark.read.parquet(f"{output}/quarantine").collect()
    assert sorted(row.reason for row in quarantined) == ["bad_flux", "malformed"]


def test_requests_are_deduplicated_and_scored_with_point_in_time_model(
    spark, tmp_path, output
):
    body = json.dumps(dict.fromkeys(FEATURES, 2e-6) | {FEATURES[-1]: 3})
    early = (1, 9, body)
    first = (2, 10, body)
    second = (3, 5000, body)
    invalid = (4, 20, None)
    requests = [second, first, first, invalid, second, early, first, (5, 19, body)]
    rows = [
        (request_id, None, minute(offset), payload)
        for request_id, offset, payload in requests
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        forecast_requests=rows,
        model_registry=MODEL_VERSIONS,
        model_trees=MODEL_TREES,
    )
    start_query = partial(
        forecasts.stream_requests, spark, registry=data_dir, output=output
    )
    deliver(tmp_path, rows, schemas.REQUEST_SCHEMA, [1, 5], start_query)
    check(
        forecasts.response_table(spark, output).read(),
        streams_sql.STREAM_SCORE_REQUESTS,
        data_dir,
    )


def test_historical_requests_are_scored_when_model_versions_exceed_load_limit(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(registry, "MAX_LOADED_TREES", registry.VERSIONS_PER_LOAD)
    num_versions = registry.VERSIONS_PER_LOAD + 4
    versions = [
        (n, "model", ["production"], minute(n), None, None, None, 1.5, 1.0)
        for n in range(num_versions)
    ]
    trees = [(n, n, 0, [Node(leaf=math.log(n + 1))]) for n in range(num_versions)]
    body = json.dumps(dict.fromkeys(FEATURES, 1))
    data_dir = write_tables(
        tmp_path / "tables", model_registry=versions, model_trees=trees
    )
    start_query = partial(
        forecasts.stream_requests, spark, registry=data_dir, output=output
    )
    deliver(
        tmp_path,
        [(n, None, minute(n), body) for n in range(-1, num_versions)],
        schemas.REQUEST_SCHEMA,
        [],
        start_query,
    )
    early_response, *responses = (
        spark.read.parquet(output).orderBy("request_id").collect()
    )
    assert early_response.status == "no_model" and [
        response.model_version for response in responses
    ] == list(range(num_versions))
    assert [
        1e6 * response.predicted_max_flux_24h for response in responses
    ] == pytest.approx(range(1, num_versions + 1))


def test_single_sensor_batch_rewrites_only_one_state_partition(spark, tmp_path, output):
    def list_state_files():
        return set(tmp_path.glob("checkpoint/recent_readings/**/*.parquet"))

    all_sensor_pulls = [(sensor_id, 5, {0: 1.0, 4: 1.0}) for sensor_id in range(200)]
    monitors.stream_gaps(
        spark, write_inbox(tmp_path, "fleet", all_sensor_pulls), output
    ).awaitTermination()
    files_before = list_state_files()
    monitors.stream_gaps(
        spark, write_inbox(tmp_path, "one", [(7, 6, make_sine_wave(range(5)))]), output
    ).awaitTermination()
    (rewritten_file,) = list_state_files() - files_before
    assert (
        files_before < list_state_files()
        and len(pq.read_table(rewritten_file)["sensor_id"].unique()) < 50
    )
    assert {
        gap.sensor_id for gap in monitors.GapTable(spark, output).read().collect()
    } == set(range(200)) - {7}


def test_downloads_are_processed_in_arrival_order(spark, tmp_path, output):
    # The error page is synthetic. The second reading for minute 0 arrives a day late and is dropped.
    payloads = {
        "b": make_payload((0, 1e-6), (1440, 2e-6)),
        "a": make_payload((0, 9e-6)),
        "c": "<html>",
    }
    payloads["sensor_id=4/d"] = make_payload((7, 3e-6))
    for mtime_offset, (name, payload) in enumerate(payloads.items()):
        path = tmp_path / "inbox" / f"{name}.json"
        path.parent.mkdir(exist_ok=True)
        path.write_text(payload)
        os.utime(path, (1e9 + mtime_offset, 1e9 + mtime_offset))
    source = StreamSource(f"{tmp_path}/inbox", f"{tmp_path}/checkpoint", raw.DOWNLOADS)
    features.stream_latest(spark, source, output).awaitTermination()
    latest_df = spark.read.parquet(output).select(
        "sensor_id", "time", "xrsb_flux", "lag_1440"
    )
    assert collect_sorted(latest_df) == [
        (0, minute(1440), 2.0, 1.0),
        (4, minute(7), 3.0, None),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{source.checkpoint}/quarantine").select("reason")
    ) == [("malformed",)]


def test_live_job_resumes_from_feed_history_without_a_model(spark, tmp_path, output):
    # The truncated download is synthetic. Downloads are processed after the feed despite their earlier fetch timestamps.
    payloads = [
        make_payload((3000, 5e-6), (1560, 1.0), (1561, 7e-5)),
        make_payload((3001, 1.0))[:-2],
        make_payload((3001, None)),
    ]
    downloads = [
        (payload_id, 1, minute(0), payload)
        for payload_id, payload in enumerate(payloads)
    ]
    data_dir = write_tables(
        tmp_path / "tables", flux_feed=feed_rows(PULLS[:3]), feed_payloads=downloads
    )
    paths = (
        f"{tmp_path}/offline",
        f"{tmp_path}/online",
        data_dir,
        output,
        f"{data_dir}/flux_feed.parquet",
    )

    def start_query(source):
        return features.stream_live(spark, source, *paths)

    deliver(
        tmp_path, downloads, schemas.PAYLOAD_SCHEMA, [1], start_query, raw.PAYLOAD_TABLE
    )
    check(
        spark.read.parquet(f"{output}/forecasts"),
        streams_sql.STREAM_DOWNLOADS_TO_ALERTS,
        data_dir,
    )
    offline_rows = collect_sorted(
        spark.read.parquet(paths[0]).select("time", "max_24h_la")
    )
    assert [time for time, _ in offline_rows] == [minute(n) for n in range(1440, 1562)]
    assert [label for _, label in offline_rows] == pytest.approx([70.0] * 121 + [5.0])
    assert collect_sorted(
        spark.read.parquet(f"{output}/quarantine").select("payload_id")
    ) == [(1,)]
