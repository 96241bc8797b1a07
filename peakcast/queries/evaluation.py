"""Reports on the logged results of evaluations, hyperparameter searches and model fits."""

from pyspark.sql import DataFrame, SparkSession

from peakcast.operators import metrics, selection
from peakcast.operators.splits import FOLDS
from peakcast.sources.tables import read_table
from peakcast.spec import LABEL

_SPLIT_KEYS = ["eval_id", "split_name"]


def rmsle_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each evaluation's RMSLE with that of the best constant baseline fitted on its train labels."""
    return metrics.rmsle_vs_baseline(
        _read_predictions(spark, data_dir), ["eval_id"], "split_name"
    )


def threshold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each evaluation's precision, recall and F1 at the M-class and X-class alert thresholds."""
    return metrics.threshold_scores(
        _read_predictions(spark, data_dir).filter(metrics.is_scorable()), _SPLIT_KEYS
    )


def tweedie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each evaluation's Tweedie loss, deviance and fraction of deviance explained (D2)."""
    return metrics.tweedie_scores(
        _read_predictions(spark, data_dir).filter(metrics.is_scorable()), _SPLIT_KEYS
    )


def metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine metrics for the train and test splits of each evaluation."""
    return metrics.metric_report(
        _read_predictions(spark, data_dir).filter(metrics.is_scorable()),
        ["eval_id"],
        "split_name",
    )


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of every metric across the folds of each search trial."""
    return selection.fold_summary(
        _read_distinct_fits(spark, data_dir), ["study_id", "trial"]
    )


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's best hyperparameters and the number of boosting rounds for the refit."""
    return selection.best_trials(
        _read_distinct_fits(spark, data_dir), ["study_id"], range(FOLDS)
    )


def early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each logged loss curve's best boosting round and where early stopping would have ended the fit."""
    return selection.early_stop(
        read_table(spark, data_dir, "loss_curves"), ["curve_id"]
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log").withColumnRenamed(
        LABEL, "label"
    )


def _read_distinct_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the fold results. A fit that was logged twice has two identical rows."""
    return read_table(spark, data_dir, "fold_results").distinct()
