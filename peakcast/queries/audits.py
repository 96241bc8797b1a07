"""Data quality reports on the archive, the feed and the offline table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from peakcast.operators import features, quality
from peakcast.operators.archive import FLAGS, mask_flagged, with_integer_flags
from peakcast.sources.tables import read_table
from peakcast.spec import LABEL


def distinct_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each quality flag, with their record and sensor counts."""
    return quality.flag_frequencies(
        with_integer_flags(read_table(spark, data_dir, "flux_archive")), FLAGS
    )


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs per sensor in each measurement column of the raw archive."""
    return quality.missing_counts(
        read_table(spark, data_dir, "flux_archive"), ["xrsb_flux", *FLAGS]
    )


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each backfill stage drops or imputes per sensor."""
    return features.cleaning_stage_counts(
        mask_flagged(read_table(spark, data_dir, "flux_archive"))
    )


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps longer than one minute in each sensor's archive series."""
    return quality.gap_report(read_table(spark, data_dir, "flux_archive"))


def order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive records whose timestamp is equal to or earlier than the previous record's."""
    return quality.order_violations(
        read_table(spark, data_dir, "flux_archive"), arrival="record_id"
    )


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range and row count of every series in the archive and the offline table."""
    archive_bounds_df, stored_bounds_df = (
        quality.time_bounds(read_table(spark, data_dir, name)).select(
            lit(name).alias("source_table"), "*"
        )
        for name in ("flux_archive", "stored_features")
    )
    return archive_bounds_df.unionByName(stored_bounds_df)


def negative_flux_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored feature rows with negative flux, which is physically impossible."""
    negative_flux_df = quality.filter_below_minimum(
        read_table(spark, data_dir, "stored_features")
    )
    return negative_flux_df.select("sensor_id", "time", "xrsb_flux", LABEL)


def feed_pull_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps, order violations and missing flux values for each feed pull."""
    return quality.pull_health(read_table(spark, data_dir, "flux_feed"))
