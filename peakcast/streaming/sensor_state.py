"""Per-sensor state that a stream persists between micro-batches.

Sensors are hashed into buckets, and a batch reads and rewrites only the buckets containing its sensors. Each bucket is
double-buffered across two directories, and a marker file records which batch wrote each one. A replayed batch therefore
starts from the same state as its first attempt. Directories from earlier runs are moved to ``_retired`` rather than
overwritten.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, get, lit, pmod, xxhash64

from peakcast.files import (
    FileSystemClient,
    path_basename,
    parent_path,
    resolve_run_name,
)
from peakcast.session import create_literal_df

_BATCH_MARKER_PREFIX = "_batch-"


class SensorState:
    """A bucketed state store at ``root``. The number of ``buckets`` must not change during its lifetime."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, buckets: int
    ) -> None:
        self._spark = spark
        self._root = root.rstrip("/")
        self._schema = schema
        self._buckets = buckets
        self._files = FileSystemClient(spark, root)
        self._own_folders: set[str] = set()

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the bucket IDs of the sensors in ``df``."""
        return set(df.agg(collect_set(self._bucket())).first()[0])

    def read(self, before: int, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the state of ``buckets`` (all by default) as it was prior to batch ID ``before``."""
        paths = [
            path
            for bucket, path in self._latest(before).items()
            if buckets is None or bucket in buckets
        ]
        if not paths:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def write(
        self, df: DataFrame, batch_id: int, buckets: Collection[int]
    ) -> DataFrame:
        """Replace the contents of ``buckets`` with ``df`` and return the rows read back from storage."""
        self._claim_layout()
        active_sides = {
            bucket: path_basename(path)
            for bucket, path in self._latest(batch_id).items()
        }
        target_sides = [
            int(active_sides.get(bucket) == "side=0") for bucket in range(self._buckets)
        ]
        paths = {
            f"{self._root}/bucket={bucket}/side={target_sides[bucket]}"
            for bucket in buckets
        }
        self._claim_folders(paths)
        bucketed_df = df.withColumn("bucket", self._bucket()).withColumn(
            "side", get(lit(target_sides), "bucket")
        )
        writer = bucketed_df.hint("rebalance", "bucket").write.partitionBy(
            "bucket", "side"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._root
        )
        for path in paths:
            # Dynamic overwrite skips partitions that receive no rows, so those still have their old marker.
            if self._files.glob(f"{path}/{_BATCH_MARKER_PREFIX}*"):
                create_literal_df(self._spark, [], self._schema).write.mode(
                    "overwrite"
                ).parquet(path)
            self._files.touch(f"{path}/{_BATCH_MARKER_PREFIX}{batch_id}")
        return self.read(batch_id + 1, buckets)

    def _bucket(self) -> Column:
        return pmod(xxhash64("sensor_id"), lit(self._buckets)).cast("int")

    def _claim_folders(self, paths: set[str]) -> None:
        previous_run_paths = filter(self._files.exists, paths - self._own_folders)
        self._files.move_all(
            {
                path: f"{self._root}/_retired/{resolve_run_name()}"
                for path in previous_run_paths
            }
        )
        self._own_folders |= paths

    def _claim_layout(self) -> None:
        expected_marker = f"_buckets-{self._buckets}"
        if any(
            path_basename(marker) != expected_marker
            for marker in self._files.glob(f"{self._root}/_buckets-*")
        ):
            raise ValueError(
                f"the state at {self._root} was written with another number of buckets"
            )
        self._files.touch(f"{self._root}/{expected_marker}")

    def _latest(self, before: int) -> dict[int, str]:
        markers = self._files.glob(
            f"{self._root}/bucket=*/side=*/{_BATCH_MARKER_PREFIX}*"
        )
        commits = sorted(
            (
                int(path_basename(marker).removeprefix(_BATCH_MARKER_PREFIX)),
                parent_path(marker),
            )
            for marker in markers
        )
        return {
            int(parent_path(path).rpartition("=")[2]): path
            for batch_id, path in commits
            if batch_id < before
        }
