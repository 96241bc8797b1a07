"""Streaming forecasts, triggered by feed fetches or by requests.

Both streams check the model registry before each batch, so a newly promoted model is picked up without a restart.
"""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from peakcast.files import require_locations
from peakcast.models.scoring import (
    with_forecast,
    with_forecast_by_version,
    with_version_at_receipt,
)
from peakcast.operators.arrivals import features_at_each_fetch
from peakcast.operators.calendar import DAYS
from peakcast.operators.increments import RAW_LOOKBACK
from peakcast.operators.requests import validate_requests
from peakcast.schemas import FORECAST_SCHEMA, FORECAST_COLUMNS, REQUEST_SCHEMA
from peakcast.scratch import materialized
from peakcast.session import run_concurrently
from peakcast.sources.calendar_table import CalendarTable
from peakcast.sources.registry import VERSIONS_PER_LOAD, ModelRegistry
from peakcast.streaming.feed_state import FeedBatch, start_feed_stream, within_last
from peakcast.streaming.inbox import StreamSource

_ALERT_SCHEMA = (
    f"sensor_id bigint, fetched_at timestamp_ntz, time timestamp_ntz, {FORECAST_SCHEMA}"
)
_RESPONSE_SCHEMA = (
    f"request_id bigint, received_at timestamp_ntz, status string, {FORECAST_SCHEMA}"
)


def alert_log(spark: SparkSession, output: str) -> CalendarTable:
    """Return the output table of ``stream_alerts``: one row per sensor and fetch, partitioned by fetch date."""
    return CalendarTable(spark, output, _ALERT_SCHEMA, DAYS, time="fetched_at")


def stream_alerts(
    spark: SparkSession, inbox: StreamSource, registry: str, output: str
) -> StreamingQuery:
    """Forecast whenever a fetch advances a sensor's latest minute, using exactly the data available as of that fetch.

    If a fetch is split across two batches, the forecast from the complete fetch replaces the earlier one.
    """
    require_locations(spark, inputs={"registry": registry}, outputs={"output": output})
    model_registry = ModelRegistry(spark, registry)
    output_table = alert_log(spark, output).create()

    def write_batch(batch: FeedBatch) -> None:
        forecasts_df = with_forecast(
            features_at_each_fetch(batch.updated), model_registry.production()
        )
        with materialized(
            forecasts_df.select("sensor_id", "fetched_at", "time", *FORECAST_COLUMNS)
        ) as alerts_df:
            output_table.upsert(alerts_df, ["sensor_id", "fetched_at"])

    return start_feed_stream(
        spark, inbox, lambda df: df.filter(within_last(RAW_LOOKBACK)), write_batch
    )


def response_table(spark: SparkSession, output: str) -> CalendarTable:
    """Return the table that ``stream_requests`` appends to, partitioned by ``received_at`` date."""
    return CalendarTable(spark, output, _RESPONSE_SCHEMA, DAYS, time="received_at")


def stream_requests(
    spark: SparkSession, inbox: StreamSource, registry: str, output: str
) -> StreamingQuery:
    """Respond to each request exactly once, even if late or duplicated, using the production model at time of receipt.

    Duplicates of a request share its timestamp, so they are deduplicated against that day's responses. This avoids
    state that grows with the total number of requests. Each batch loads only the model versions it needs, in chunks.
    """
    require_locations(spark, inputs={"registry": registry}, outputs={"output": output})
    model_registry = ModelRegistry(spark, registry)
    output_table = response_table(spark, output).create()

    def process_batch(requests_df: DataFrame, batch_id: int) -> None:
        output_table.finish_pending()
        existing_df, promotions = run_concurrently(
            spark,
            lambda: output_table.read_around(requests_df),
            lambda: model_registry.promotions(
                *requests_df.agg(F.min("received_at"), F.max("received_at")).first()
            ),
        )
        new_df = validate_requests(
            requests_df.distinct().join(existing_df, "request_id", "left_anti")
        ).drop("body")
        version_col = col("model_version")
        with materialized(with_version_at_receipt(new_df, promotions)) as pending_df:
            required_versions = sorted(
                pending_df.agg(collect_set(version_col)).first()[0]
            )
            for chunk in list(batched(required_versions, VERSIONS_PER_LOAD)) or [()]:
                in_chunk = version_col.isin(*chunk) | version_col.isNull()
                scored_df = with_forecast_by_version(
                    pending_df.filter(in_chunk),
                    model_registry.load(version_col.isin(*chunk)),
                )
                output_table.append(
                    scored_df.select(
                        "request_id", "received_at", "status", *FORECAST_COLUMNS
                    ),
                    str(batch_id),
                )
                pending_df = pending_df.filter(~in_chunk)

    return inbox.follow(spark, REQUEST_SCHEMA, process_batch)
