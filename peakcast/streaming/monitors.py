"""Streams that monitor the feed for late readings and gaps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from peakcast.operators.arrivals import ALLOWED_LATENESS
from peakcast.operators.joins import join_per_key
from peakcast.operators.quality import find_missing_intervals
from peakcast.scratch import materialized
from peakcast.sources.batch_log import BatchLog
from peakcast.streaming.feed_state import FeedBatch, start_feed_stream
from peakcast.streaming.inbox import StreamSource
from peakcast.streaming.sensor_state import SensorState

_LATE_READING_SCHEMA = "feed_record_id bigint, sensor_id bigint, time timestamp_ntz, xrsb_flux double, minutes_late bigint"
_GAP_SCHEMA = "sensor_id bigint, time timestamp_ntz, previous_time timestamp_ntz, missing_minutes bigint, fillable boolean"


def late_readings(spark: SparkSession, output: str) -> BatchLog:
    """Return the side output table of ``stream_late_readings``."""
    return BatchLog(spark, output, _LATE_READING_SCHEMA)


def stream_late_readings(
    spark: SparkSession, inbox: StreamSource, output: str
) -> StreamingQuery:
    """Log the late readings that the other streams ignore, so that none is dropped silently."""
    late_log = late_readings(spark, output)

    def write_batch(batch: FeedBatch) -> None:
        late_log.write(batch.late, batch.number)

    return start_feed_stream(
        spark, inbox, lambda df: df.filter(col("time") == col("newest")), write_batch
    )


class GapTable:
    """The gaps in each sensor's time series.

    A gap is *open* while a delayed reading could still fall within it; open gaps are overwritten after every batch.
    Once *finalized*, a gap is appended to the ``settled`` log and never updated.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = StreamSource.state_buckets
    ) -> None:
        self._settled = BatchLog(spark, f"{root}/settled", _GAP_SCHEMA)
        self._open = SensorState(spark, f"{root}/open", _GAP_SCHEMA, buckets)

    def read(self) -> DataFrame:
        """Return all gaps as of the last fully written batch."""
        last_batch_id = max(map(int, self._settled.batches()), default=-1)
        finalized_df = self._settled.read().filter(
            col("batch").cast("bigint") <= last_batch_id
        )
        return finalized_df.drop("batch").unionByName(
            self._open.read(before=last_batch_id + 1)
        )

    def update(self, batch: FeedBatch) -> None:
        with materialized(
            find_missing_intervals(batch.readings, keys=("sensor_id", "newest"))
        ) as gaps_df:
            self._open.write(
                gaps_df.filter(~_is_finalized()).drop("newest"),
                batch.number,
                batch.buckets,
            )
            self._settled.write(gaps_df.filter(_is_finalized()), batch.number)


def stream_gaps(
    spark: SparkSession, inbox: StreamSource, output: str
) -> StreamingQuery:
    """Maintain a ``GapTable``, closing gaps when delayed readings arrive within the allowed lateness."""
    return start_feed_stream(
        spark,
        inbox,
        _prune_finalized_history,
        GapTable(spark, output, inbox.state_buckets).update,
    )


def _is_finalized() -> Column:
    return col("time") <= col("newest") - lit(ALLOWED_LATENESS)


def _prune_finalized_history(minutes: DataFrame) -> DataFrame:
    """Drop finalized readings except each sensor's last non-null one, where the first open gap starts.

    Dropping the earlier readings prevents a gap from being finalized twice.
    """
    finalized_df = minutes.filter(_is_finalized() & col("xrsb_flux").isNotNull())
    anchors_df = finalized_df.groupBy("sensor_id").agg(F.max("time").alias("anchor"))
    joined_df = join_per_key(minutes, anchors_df, ["sensor_id"], "left")
    return joined_df.filter(~_is_finalized() | (col("time") == col("anchor")))
