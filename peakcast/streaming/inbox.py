"""A streaming file source over a landing directory (the inbox)."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    percentile_approx,
    regexp_extract,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from peakcast.files import require_locations
from peakcast.functions.times import time_literal, time_from_epoch_micros
from peakcast.schemas import DEFAULT_SENSOR_ID
from peakcast.sources.raw import (
    DOWNLOADS,
    PAYLOAD_TABLE,
    READ_OPTIONS,
    DeliverySimulator,
)


@dataclass(frozen=True)
class StreamSource:
    """Source and checkpoint configuration for a stream.

    Attributes:
        checkpoint: A directory on shared storage, dedicated to this stream. A restarted stream resumes from it.
            Outputs record its batch IDs, so a new checkpoint requires a new output location.
        file_format: One of ``raw.FORMATS``. Feed streams also accept raw downloads, as ``raw.PAYLOAD_TABLE`` or
            ``raw.DOWNLOADS``. For the latter, a file's modification time is its fetch time, and files may be placed
            in ``sensor_id=N`` directories.
        interval: Trigger interval, such as "1 minute". If unset, the stream processes all available data and stops.
        max_batch_size: Maximum bytes per micro-batch, so that a backlog is processed incrementally.
        state_buckets: Number of hash buckets for a feed stream's sensors. A batch rewrites only the affected buckets.
    """

    path: str
    checkpoint: str
    file_format: str = "parquet"
    interval: str | None = None
    max_batch_size: int | None = 64 * 2**30
    state_buckets: int = 8

    @property
    def holds_downloads(self) -> bool:
        return self.file_format in (DOWNLOADS, PAYLOAD_TABLE)

    def follow(
        self,
        spark: SparkSession,
        schema: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start calling ``process_batch`` with each micro-batch and its ID. A failed batch is replayed on restart."""
        require_locations(
            spark, inputs={"inbox": self.path}, outputs={"checkpoint": self.checkpoint}
        )
        df = self._read(spark, schema)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{self.checkpoint}/progress"
        )
        return writer.trigger(**trigger).start()

    def _read(self, spark: SparkSession, schema: str) -> DataFrame:
        reader = spark.readStream.options(
            **{"maxBytesPerTrigger": self.max_batch_size} if self.max_batch_size else {}
        )
        if self.file_format != DOWNLOADS:
            storage_format = (
                "parquet" if self.file_format == PAYLOAD_TABLE else self.file_format
            )
            return (
                reader.schema(schema)
                .options(**READ_OPTIONS[storage_format])
                .format(storage_format)
                .load(self.path)
            )
        sensor_id = regexp_extract(
            "_metadata.file_path", "/sensor_id=(-?[0-9]+)/", 1
        ).try_cast("bigint")
        return reader.text(self.path, wholetext=True, recursiveFileLookup=True).select(
            xxhash64("_metadata.file_path").alias("payload_id"),
            coalesce(sensor_id, lit(DEFAULT_SENSOR_ID)).alias("sensor_id"),
            time_from_epoch_micros(
                unix_micros("_metadata.file_modification_time")
            ).alias("fetched_at"),
            col("value").alias("payload"),
        )


def replay(
    df: DataFrame,
    arrival_col: str,
    work_dir: str,
    start_stream: Callable[[StreamSource], StreamingQuery],
    file_format: str = "parquet",
    num_batches: int = 3,
) -> None:
    """Replay a recorded table through a stream, in order of the timestamp column ``arrival_col``.

    The table is split into batches of similar size. The stream stops after each batch and resumes from its checkpoint
    for the next, as it would under a scheduler. The inbox and checkpoint are stored in ``work_dir``.
    """
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(percentile_approx(arrival_col, quantiles, 100)).collect()[0][0] or []
    )
    batch_col = sum(
        (
            (col(arrival_col) > time_literal(bound)).cast("int")
            for bound in upper_bounds[:-1]
        ),
        lit(0),
    )
    # Files delivered together are unordered, so they must be processed in a single micro-batch.
    inbox = StreamSource(
        f"{work_dir}/inbox", f"{work_dir}/checkpoint", file_format, max_batch_size=None
    )
    simulator = DeliverySimulator(df, batch_col, inbox.path)
    for batch_id in range(num_batches):
        simulator.deliver(batch_id)
        start_stream(inbox).awaitTermination()
