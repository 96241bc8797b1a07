"""Queries for individual and combined archive features. Each returns one row per sensor and minute."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from peakcast.functions.values import finite_or_null
from peakcast.operators import features
from peakcast.operators.archive import mask_flagged
from peakcast.sources.tables import read_table
from peakcast.spec import FeatureSpec

HOURLY_PEAKS = FeatureSpec(
    keys=(),
    value="peak",
    step=timedelta(hours=1),
    fill_limit=2,
    lags=(1, 2, 3, 24),
    window=12,
    horizon=24,
    difference=1,
    crossing_level=100.0,
    difference_template="deriv_{order}",
    crossing_template="roll_cross_{window}",
)


def regularize_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample valid readings to a gap-free one-minute grid, with the record count for each minute."""
    return features.regularize(_read_masked_archive(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the first ten minutes of each outage with the last valid flux value."""
    return features.forward_fill(_read_masked_archive(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current flux and its lags at 15, 60, 120 and 1440 minutes."""
    return features.lags(_read_masked_archive(spark, data_dir))


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum flux over a trailing 12-hour window."""
    return features.rolling_max(_read_masked_archive(spark, data_dir))


def rolling_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of flux over a trailing 12-hour window."""
    return features.rolling_mean_std(_read_masked_archive(spark, data_dir))


def flux_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first- and second-order flux differences at a five-minute lag."""
    return features.compute_differences(_read_masked_archive(spark, data_dir))


def upcrossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag upward crossings of the C-class flux threshold."""
    return features.detect_upcrossings(_read_masked_archive(spark, data_dir))


def rolling_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count C-class threshold crossings over a trailing 12-hour window."""
    return features.rolling_crossings(_read_masked_archive(spark, data_dir))


def future_max_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label: the maximum flux over the next 24 hours."""
    return features.future_max(_read_masked_archive(spark, data_dir))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label and all features, keeping incomplete rows."""
    return features.build_features(_read_masked_archive(spark, data_dir))


def event_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same features on the hourly maxima of ``events``, treated as a single unkeyed series."""
    events = read_table(spark, data_dir, "events")
    readings = events.select(
        col("ts").alias("time"), finite_or_null(col("value")).alias("peak")
    )
    return features.build_complete_features(readings, HOURLY_PEAKS)


def _read_masked_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return mask_flagged(read_table(spark, data_dir, "flux_archive"))
