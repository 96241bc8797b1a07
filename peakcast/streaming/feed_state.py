"""State management shared by all feed streams: each sensor's recent readings, checked for lateness.

Files must land in the source directory in arrival order.

Spark's watermark can't express the lateness rule: it is global across sensors and only advances between micro-batches,
so results would depend on other sensors and on batch boundaries. Keyed state could, but it routes all records of a
high-volume sensor through one task. The state is therefore a Parquet table stored alongside the stream's checkpoint,
and each micro-batch is processed by the same operators as the batch jobs.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from peakcast.files import FileSystemClient, require_locations
from peakcast.operators.arrivals import (
    CHECKED_READING_SCHEMA,
    check_lateness,
    arrivals_from_downloads,
    latest_minute_per_part,
    arrivals_from_records,
)
from peakcast.operators.feed import validate_payloads, rejected_payloads
from peakcast.schemas import FEED_SCHEMA, PAYLOAD_SCHEMA, REJECTED_PAYLOAD_SCHEMA
from peakcast.scratch import materialized, persisted
from peakcast.sources.batch_log import BatchLog
from peakcast.streaming.inbox import StreamSource
from peakcast.streaming.sensor_state import SensorState


class FeedBatch:
    """The state of the sensor ``buckets`` affected by one micro-batch of the feed.

    Attributes:
        late: The batch's late readings.
        readings: On-time readings, including those retained from earlier batches, as returned by ``check_lateness``.
        updated: The ``readings`` of the sensors that received any in this batch.
    """

    def __init__(self, batch_id: int, buckets: set[int], state_df: DataFrame) -> None:
        self.number, self.buckets = batch_id, buckets
        self.late = state_df.filter("minutes_late IS NOT NULL")
        self.readings = state_df.filter("minutes_late IS NULL")
        self.updated = self.readings.filter("updated_at IS NOT NULL")


def within_last(lookback: timedelta) -> Column:
    """Return a predicate for readings at most ``lookback`` before their sensor's ``newest`` minute."""
    return col("time") >= col("newest") - lit(lookback)


def start_feed_stream(
    spark: SparkSession,
    inbox: StreamSource,
    prune_state: Callable[[DataFrame], DataFrame],
    write_batch: Callable[[FeedBatch], None],
    quarantine_path: str | None = None,
    bootstrap_df: DataFrame | None = None,
) -> StreamingQuery:
    """Start a stream over feed records or raw downloads, depending on the source format.

    Args:
        prune_state: Selects the ``readings`` to retain for the next batch, which bounds the state size. The result
            must include each sensor's latest reading.
        write_batch: Writes the outputs of a batch. Must be idempotent.
        quarantine_path: Where rejected downloads are logged. Defaults to a location in the checkpoint directory.
        bootstrap_df: Historical feed records that a new stream processes first, as batch 0.
    """
    require_locations(
        spark, inputs={"inbox": inbox.path}, outputs={"checkpoint": inbox.checkpoint}
    )
    state = SensorState(
        spark,
        f"{inbox.checkpoint}/recent_readings",
        CHECKED_READING_SCHEMA,
        inbox.state_buckets,
    )
    quarantine_log = BatchLog(
        spark,
        quarantine_path or f"{inbox.checkpoint}/quarantine",
        REJECTED_PAYLOAD_SCHEMA,
    )

    def process_arrivals(arrivals_df: DataFrame, batch_id: int) -> None:
        # Every action on the arrivals re-reads and re-parses them, so all steps but the last use this summary.
        with materialized(latest_minute_per_part(arrivals_df)) as latest_minutes_df:
            buckets = state.buckets_of(latest_minutes_df)
            retained_df = prune_state(
                FeedBatch(batch_id - 1, buckets, state.read(batch_id, buckets)).readings
            )
            checked_df = state.write(
                check_lateness(arrivals_df, retained_df, latest_minutes_df),
                batch_id,
                buckets,
            )
        write_batch(FeedBatch(batch_id, buckets, checked_df))

    def process_downloads(payloads_df: DataFrame, batch_id: int) -> None:
        with persisted(validate_payloads(payloads_df)) as validated_df:
            quarantine_log.write(rejected_payloads(validated_df), batch_id + 1)
            process_arrivals(arrivals_from_downloads(validated_df), batch_id + 1)

    fs = FileSystemClient(spark, inbox.checkpoint)
    started_marker = f"{inbox.checkpoint}/_STARTED"
    if bootstrap_df is not None and not fs.exists(started_marker):
        process_arrivals(arrivals_from_records(bootstrap_df), 0)
    fs.touch(started_marker)
    if inbox.holds_downloads:
        return inbox.follow(spark, PAYLOAD_SCHEMA, process_downloads)
    return inbox.follow(
        spark,
        FEED_SCHEMA,
        lambda df, batch_id: process_arrivals(arrivals_from_records(df), batch_id + 1),
    )
