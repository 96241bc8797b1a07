"""Batch inference jobs that produce forecasts and alerts with the registry's production model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from peakcast.files import require_locations, resolve_run_name
from peakcast.models.scoring import with_alert_display_columns, with_forecast
from peakcast.operators.requests import validate_requests
from peakcast.plans.incremental import update_stores
from peakcast.schemas import FORECAST_SCHEMA, FORECAST_COLUMNS, REJECTED_REQUEST_SCHEMA
from peakcast.scratch import materialized
from peakcast.session import ensure_min_partitions
from peakcast.sources.batch_log import BatchLog
from peakcast.sources.raw import read_requests
from peakcast.sources.registry import ModelRegistry
from peakcast.sources.snapshot import Snapshot

ALERT_BOARD_SCHEMA = f"sensor_id bigint, time timestamp_ntz, {FORECAST_SCHEMA}, forecast_text string, status string, caption string"


def score_latest(spark: SparkSession, online: str, registry: str) -> DataFrame:
    """Forecast each sensor's 24-hour peak from its row in the online snapshot, even if stale or incomplete."""
    require_locations(
        spark, inputs={"online": online, "registry": registry}, outputs={}
    )
    forecasts_df = with_forecast(
        Snapshot(spark, online).read(), ModelRegistry(spark, registry).production()
    )
    return forecasts_df.select("sensor_id", "time", *FORECAST_COLUMNS)


def score_requests(
    spark: SparkSession,
    requests: str,
    registry: str,
    output: str,
    request_format: str = "parquet",
    run_id: str | None = None,
) -> DataFrame:
    """Score each distinct valid request and return the written forecasts.

    Forecasts are written to ``<output>/forecasts``. Invalid requests are written to ``<output>/quarantine`` with the
    fields that failed validation.
    """
    require_locations(
        spark,
        inputs={"request": requests, "registry": registry},
        outputs={"output": output},
    )
    run_id = resolve_run_name(run_id)
    model = ModelRegistry(spark, registry).production()
    validated_df = validate_requests(
        ensure_min_partitions(read_requests(spark, requests, request_format))
    )
    # Only quarantined requests need their body, so null it out for valid ones before the deduplication shuffle.
    with materialized(
        validated_df.withColumn("body", when(~col("is_valid"), col("body"))).distinct()
    ) as deduplicated_df:
        BatchLog(spark, f"{output}/quarantine", REJECTED_REQUEST_SCHEMA).write(
            deduplicated_df.filter(~col("is_valid")), run_id
        )
        forecast_log = BatchLog(
            spark, f"{output}/forecasts", f"request_id bigint, {FORECAST_SCHEMA}"
        )
        return forecast_log.write(
            with_forecast(deduplicated_df.filter("is_valid"), model), run_id
        )


def feed_to_alerts(
    spark: SparkSession,
    feed: str,
    offline: str,
    online: str,
    registry: str,
    alerts: str,
    feed_format: str = "json",
    run_id: str | None = None,
) -> DataFrame:
    """Update both feature stores from the feed, then overwrite the alert board and return its new contents."""
    require_locations(spark, inputs={"registry": registry}, outputs={"alerts": alerts})
    update_stores(spark, feed, offline, online, feed_format=feed_format, run_id=run_id)
    alert_board = Snapshot(spark, alerts, ALERT_BOARD_SCHEMA)
    alert_board.write(with_alert_display_columns(score_latest(spark, online, registry)))
    return alert_board.read()
