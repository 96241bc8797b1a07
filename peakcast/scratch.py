"""Storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from peakcast.files import OwnFolder, parent_path


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared directory accessible to all executors.

    It must be configured except in local mode, which falls back to a temporary directory deleted on process exit.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="peakcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_workspace(spark: SparkSession, purpose: str) -> OwnFolder:
    """Return a new working directory on shared storage."""
    return OwnFolder(spark, f"{get_shared_root(spark).rstrip('/')}/peakcast", purpose)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return Spark's checkpoint directory, configuring one on shared storage if it is unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))
    return spark.sparkContext.getCheckpointDir()


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that downstream steps don't recompute it."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block.

    Intended for plans without shuffles. Lost partitions are recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame as a temporary table on shared storage, deleted when the ``with`` block exits.

    Unlike caching, this lets adaptive query execution size the final shuffle and gives downstream plans accurate
    size statistics.
    """
    with create_workspace(rows.sparkSession, "table") as workspace:
        yield write_and_reload(rows, workspace.path)


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_or_compute(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, computing it if missing. The write is staged, so partial output is never visible."""
    with OwnFolder(spark, parent_path(path), "_partial") as staging_dir:
        if not staging_dir.exists(path):
            compute().write.parquet(staging_dir.path)
            staging_dir.move(staging_dir.path, path)
    return spark.read.parquet(path)
