"""Queries that replay recorded tables through the streaming jobs in several batches, restarting after each."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from peakcast.operators.calendar import DAYS
from peakcast.queries.sandbox import Sandbox
from peakcast.schemas import FORECAST_COLUMNS
from peakcast.sources.calendar_table import CalendarTable
from peakcast.sources.raw import PAYLOAD_TABLE
from peakcast.streaming import features, forecasts, ingest, monitors
from peakcast.streaming.inbox import StreamSource, replay


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offline feature table from scratch by streaming the feed, accepting readings up to a day late."""
    sandbox = Sandbox(spark, data_dir, "stream-features")
    offline = sandbox.path("offline")
    _replay_feed(
        sandbox, lambda source: features.stream_features(spark, source, offline)
    )
    return CalendarTable(spark, offline).read()


def stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online snapshot after updating it from the feed stream, without waiting for labels."""
    sandbox = Sandbox(spark, data_dir, "stream-latest")
    snapshot = sandbox.copy_online()
    _replay_feed(
        sandbox, lambda source: features.stream_latest(spark, source, snapshot.root)
    )
    return snapshot.read()


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and alert emitted each time a feed pull advances a sensor's latest minute."""
    sandbox = Sandbox(spark, data_dir, "stream-alerts")
    output = sandbox.path("alerts")
    _replay_feed(
        sandbox, lambda source: forecasts.stream_alerts(spark, source, data_dir, output)
    )
    return forecasts.alert_log(spark, output).read().drop(*DAYS)


def stream_downloads_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job on the feed and its payloads, and return each sensor's latest features, forecast and alert."""
    sandbox = Sandbox(spark, data_dir, "stream-live")
    offline = sandbox.path("offline")
    online = sandbox.copy_online().root
    output = sandbox.path("live")

    def start_query(source: StreamSource) -> StreamingQuery:
        return features.stream_live(
            spark,
            source,
            offline,
            online,
            data_dir,
            output,
            sandbox.source("flux_feed"),
        )

    replay(
        sandbox.table("feed_payloads"),
        "fetched_at",
        sandbox.root,
        start_query,
        PAYLOAD_TABLE,
    )
    return features.current_forecasts(spark, output).read()


def stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings quarantined for arriving a day or more behind their sensor's latest event time."""
    sandbox = Sandbox(spark, data_dir, "stream-late")
    output = sandbox.path("late")
    _replay_feed(
        sandbox, lambda source: monitors.stream_late_readings(spark, source, output)
    )
    return monitors.late_readings(spark, output).read().drop("batch")


def stream_gap_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps that remain in each sensor's streamed series after late-arriving readings are applied."""
    sandbox = Sandbox(spark, data_dir, "stream-gaps")
    output = sandbox.path("gaps")
    _replay_feed(sandbox, lambda source: monitors.stream_gaps(spark, source, output))
    return monitors.GapTable(spark, output).read()


def stream_ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of raw feed payloads and return one reading per sensor and minute."""
    sandbox = Sandbox(spark, data_dir, "stream-ingest")
    payloads = sandbox.table("feed_payloads")
    output = sandbox.path("ingested")
    replay(
        payloads,
        "fetched_at",
        sandbox.root,
        lambda source: ingest.stream_payloads(spark, source, output),
    )
    return (
        ingest.ingested_readings(spark, output)
        .read()
        .select("sensor_id", "time", "xrsb_flux", "reading_count")
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed request with the model that was in production when it was received."""
    sandbox = Sandbox(spark, data_dir, "stream-requests")
    requests = sandbox.table("forecast_requests")
    output = sandbox.path("answers")
    replay(
        requests,
        "received_at",
        sandbox.root,
        lambda source: forecasts.stream_requests(spark, source, data_dir, output),
    )
    return (
        forecasts.response_table(spark, output)
        .read()
        .select("request_id", "status", *FORECAST_COLUMNS)
    )


def _replay_feed(
    sandbox: Sandbox, start_query: Callable[[StreamSource], StreamingQuery]
) -> None:
    replay(sandbox.table("flux_feed"), "fetched_at", sandbox.root, start_query)
