"""Maintenance jobs for the feature stores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from peakcast.files import require_locations
from peakcast.operators.calendar import MONTHS
from peakcast.operators.increments import get_latest_rows
from peakcast.schemas import FEATURE_COLUMNS
from peakcast.scratch import checkpoint_to_storage
from peakcast.sources.calendar_table import CalendarTable
from peakcast.sources.snapshot import Snapshot
from peakcast.sources.tables import read_features


def compact_store(
    spark: SparkSession, offline: str, since: datetime | None = None
) -> DataFrame:
    """Compact the offline table's batch files and drop exact duplicates, starting from the month of ``since``.

    Returns row and file counts per month, before and after compaction. Rows with the same sensor and time but different
    values are all kept, since there is no way to tell which is correct; ``conflicting_keys`` counts those keys.
    """
    require_locations(spark, inputs={"offline": offline}, outputs={})
    store = CalendarTable(spark, offline)
    store.finish_pending()
    month_start = since and datetime(since.year, since.month, 1)
    stats_before_df = checkpoint_to_storage(
        _partition_stats(store.read(month_start), "before")
    )
    store.compact(since)
    key_counts_df = (
        store.read(month_start).groupBy(*MONTHS, "sensor_id", "time").count()
    )
    conflicts_df = key_counts_df.groupBy(*MONTHS).agg(
        count_if(col("count") > 1).alias("conflicting_keys")
    )
    report_df = stats_before_df.join(
        _partition_stats(store.read(month_start), "after"), list(MONTHS)
    ).join(conflicts_df, list(MONTHS))
    return report_df.select(
        *MONTHS,
        "rows_before",
        "rows_after",
        "conflicting_keys",
        "files_before",
        "files_after",
    )


def rebuild_snapshot(spark: SparkSession, offline: str, online: str) -> DataFrame:
    """Overwrite the online snapshot with each sensor's latest offline rows, and return its new contents."""
    require_locations(spark, inputs={"offline": offline}, outputs={"online": online})
    snapshot = Snapshot(spark, online)
    snapshot.write(
        get_latest_rows(read_features(spark, offline)).select(*FEATURE_COLUMNS)
    )
    return snapshot.read()


def _partition_stats(scan_df: DataFrame, suffix: str) -> DataFrame:
    rows_per_file_df = scan_df.groupBy(*MONTHS, "_metadata.file_path").count()
    return rows_per_file_df.groupBy(*MONTHS).agg(
        F.sum("count").alias(f"rows_{suffix}"), count("*").alias(f"files_{suffix}")
    )
