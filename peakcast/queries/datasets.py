"""Training data queries on the offline table: distributions, time-based splits, folds and baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, stddev_pop, when

from peakcast.functions.times import time_literal
from peakcast.models import splitting
from peakcast.operators import metrics, splits, statistics
from peakcast.operators.calendar import MONTHS, with_calendar
from peakcast.operators.splits import Holdout
from peakcast.session import ensure_min_partitions
from peakcast.sources.tables import read_table
from peakcast.spec import FEATURES, FLUX, LABEL


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for the label and every feature."""
    return statistics.describe(_read_stored_features(spark, data_dir), FLUX.measures)


def describe_features_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quartiles of the label and every feature, to monitor very large tables cheaply."""
    return statistics.describe_approx(
        with_calendar(ensure_min_partitions(_read_stored_features(spark, data_dir))),
        FLUX.measures,
        MONTHS,
    )


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the label and every feature in the train and test sets."""
    stored = _read_stored_features(spark, data_dir)
    return statistics.moments(
        Holdout.of(stored).train_and_test(stored), FLUX.measures, ["split_name"]
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per month how often the peak of the next 24 hours reaches class C, M and X."""
    return statistics.class_balance(
        with_calendar(_read_stored_features(spark, data_dir)), MONTHS
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored row to 'train', 'test' (the last 20% of the time span) or 'gap' (the day between them)."""
    stored = _read_stored_features(spark, data_dir)
    holdout = Holdout.of(stored)
    return holdout.assign(
        stored.select(
            "sensor_id", "time", time_literal(holdout.test_start).alias("test_start")
        )
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered feature vector and label of every train and test row with a valid label."""
    stored = _read_stored_features(spark, data_dir)
    labeled = splits.filter_valid_labels(Holdout.of(stored).train_and_test(stored))
    vector = splits.feature_vector().alias("features")
    label = col(LABEL).alias("label")
    return labeled.select("sensor_id", "time", "split_name", vector, label)


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds and sizes of the train set's five walk-forward folds. No fold trains on future data."""
    train = splits.get_train_split(_read_stored_features(spark, data_dir))
    return splits.summarize_folds(train, splits.walk_forward_folds(train))


def fold_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label statistics and the error of a constant baseline fitted on train rows, per fold and role."""
    label_aggs = {
        "row_count": count("*"),
        "label_mean": avg("label"),
        "label_std": stddev_pop("label"),
    }
    return metrics.aggregate_with_baseline(
        _read_fold_rows(spark, data_dir), ["fold"], "fold_role", **label_aggs
    )


def persistence_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the persistence baseline per fold, using the peak of the last 12 hours as the prediction."""
    is_val = col("fold_role") == "val"
    scored = _read_fold_rows(spark, data_dir).withColumn(
        "prediction", when(is_val, col(FLUX.max_column))
    )
    report = metrics.metric_report(
        scored.filter(~is_val | metrics.is_scorable()), ["fold"], "fold_role"
    )
    return report.filter(is_val).drop("fold_role")


def feature_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 255 approximate cut points per feature that divide the train rows into equal-frequency bins."""
    cuts = statistics.quantile_cuts(
        ensure_min_partitions(
            splits.get_train_split(_read_stored_features(spark, data_dir))
        ),
        FEATURES,
    )
    return cuts.withColumnRenamed("column_name", "feature")


def best_feature_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's highest-gain Tweedie tree split on the train rows, for feature ranking."""
    return splitting.best_feature_splits(
        splits.filter_valid_labels(
            splits.get_train_split(_read_stored_features(spark, data_dir))
        )
    )


def _read_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_features")


def _read_fold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    train = splits.get_train_split(_read_stored_features(spark, data_dir))
    labeled = splits.filter_valid_labels(train).withColumnRenamed(LABEL, "label")
    return splits.assign_folds(labeled, splits.walk_forward_folds(train))
