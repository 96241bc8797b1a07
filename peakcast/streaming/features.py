"""Streaming queries that update the feature stores from the feed."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from peakcast.files import require_locations
from peakcast.models.scoring import with_forecast_by_model_index
from peakcast.operators.arrivals import ALLOWED_LATENESS
from peakcast.operators.features import build_complete_features, features_at_end
from peakcast.operators.increments import RAW_LOOKBACK, upsert_latest
from peakcast.schemas import FEATURE_SCHEMA, FORECAST_SCHEMA
from peakcast.session import run_concurrently
from peakcast.sources.calendar_table import CalendarTable
from peakcast.sources.raw import read_feed
from peakcast.sources.registry import ModelRegistry
from peakcast.sources.snapshot import Snapshot
from peakcast.spec import FLUX, HORIZON
from peakcast.streaming.feed_state import FeedBatch, start_feed_stream, within_last
from peakcast.streaming.inbox import StreamSource

# A late-arriving reading can change labels up to one horizon before its event time. Older rows are final.
_REVISION_WINDOW = ALLOWED_LATENESS + HORIZON

# The extra columns are constant per sensor. Using them as keys preserves them in the feature output without a join.
_SPEC_WITH_PROGRESS = replace(FLUX, keys=("sensor_id", "newest_before", "newest"))


def stream_features(
    spark: SparkSession, inbox: StreamSource, offline: str
) -> StreamingQuery:
    """Upsert each feature row as soon as it is complete, and update it while late data can still change it.

    Writes to the same table as the batch jobs. Final rows go to separate files, which later batches never rewrite.
    """
    return start_feed_stream(
        spark,
        inbox,
        _filter_revision_lookback,
        partial(_upsert_features, CalendarTable(spark, offline).create()),
    )


def stream_latest(
    spark: SparkSession, inbox: StreamSource, online: str
) -> StreamingQuery:
    """Upsert each updated sensor's latest feature row after every micro-batch, unless the snapshot has a newer one."""
    return start_feed_stream(
        spark,
        inbox,
        _filter_latest_lookback,
        partial(_update_snapshot, Snapshot(spark, online)),
    )


def current_forecasts(spark: SparkSession, output: str) -> Snapshot:
    """Return the table maintained by ``stream_live``: each sensor's online snapshot row with its forecast."""
    return Snapshot(
        spark, f"{output}/forecasts", f"{FEATURE_SCHEMA}, {FORECAST_SCHEMA}"
    )


def stream_live(
    spark: SparkSession,
    inbox: StreamSource,
    offline: str,
    online: str,
    registry: str,
    output: str,
    earlier_feed: str | None = None,
) -> StreamingQuery:
    """Start the end-to-end job that updates both feature stores and each sensor's forecast and alert from the feed.

    After every micro-batch, the current production model scores the snapshot into ``<output>/forecasts``. Forecasts are
    null if there is no production model. Rejected downloads are logged to ``<output>/quarantine``. A new stream
    bootstraps from the Parquet feed records at ``earlier_feed``, so lookback history is available for its first download.
    """
    require_locations(
        spark,
        {"registry": registry},
        {"offline": offline, "online": online, "output": output},
    )
    table = CalendarTable(spark, offline).create()
    snapshot = Snapshot(spark, online)
    model_registry = ModelRegistry(spark, registry)
    forecast_table = current_forecasts(spark, output)

    def update_snapshot_and_forecasts(batch: FeedBatch) -> None:
        _update_snapshot(snapshot, batch)
        model = model_registry.production()
        scored_df = with_forecast_by_model_index(
            snapshot.read(), [model] if model else [], lit(0 if model else None)
        )
        forecast_table.write(scored_df.drop("prediction"))

    def process_batch(batch: FeedBatch) -> None:
        run_concurrently(
            spark,
            partial(_upsert_features, table, batch),
            partial(update_snapshot_and_forecasts, batch),
        )

    bootstrap_df = read_feed(spark, earlier_feed, "parquet") if earlier_feed else None
    return start_feed_stream(
        spark,
        inbox,
        _filter_revision_lookback,
        process_batch,
        f"{output}/quarantine",
        bootstrap_df,
    )


def _filter_revision_lookback(readings: DataFrame) -> DataFrame:
    return readings.filter(within_last(_REVISION_WINDOW + RAW_LOOKBACK))


def _filter_latest_lookback(readings: DataFrame) -> DataFrame:
    return readings.filter(within_last(RAW_LOOKBACK))


def _upsert_features(table: CalendarTable, batch: FeedBatch) -> None:
    was_final, is_final = (
        col("time") <= col(max_time_col) - lit(_REVISION_WINDOW)
        for max_time_col in ("newest_before", "newest")
    )
    features_df = build_complete_features(batch.updated, _SPEC_WITH_PROGRESS).filter(
        ~coalesce(was_final, lit(False))
    )
    updates_df = features_df.withColumn(
        "status", when(is_final, "final").otherwise("open")
    ).drop("newest_before", "newest")
    table.upsert(updates_df, ["sensor_id", "time"], kept_apart="status")


def _update_snapshot(snapshot: Snapshot, batch: FeedBatch) -> None:
    snapshot.write(
        upsert_latest(
            snapshot.read(), features_at_end(_filter_latest_lookback(batch.updated))
        )
    )
