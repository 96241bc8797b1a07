"""SparkSession setup and helpers for parallelism and DataFrame creation."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_CONCURRENT_ACTIONS = 4

_STARTUP_SETTINGS = {
    # Streams and training loops reuse the same plans, whose generated classes exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_DEFAULTS = {
    # Sensor series compress to a few bytes per row, so Spark's default minimums would give small inputs too few tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Large enough for window operators to buffer an entire chunk of a series in an in-memory array.
    "spark.sql.windowExec.buffer.in.memory.threshold": "32768",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. The tuning does not affect results.

    The master, memory and checkpoint directory come from ``spark-submit`` or from ``settings``.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULTS.items():
        spark.conf.set(key, spark_conf.get(key, value))
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results. All finish before any error is raised."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a file scan to the default parallelism if it has fewer partitions. Larger inputs are unchanged."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it does not start a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), ddl_to_arrow_schema(schema)), schema
    )


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))
