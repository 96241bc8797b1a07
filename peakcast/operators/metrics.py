"""Forecast evaluation metrics, with labels and predictions in scaled units.

The operators read the columns ``label`` and ``prediction``. Every metric is built from sums, counts and moments, so a
report takes one scan for any number of models, folds and splits, and is insensitive to skewed group sizes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    expm1,
    inline,
    lit,
    log1p,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from peakcast.functions.values import is_finite, ratio_or_zero
from peakcast.schemas import METRICS
from peakcast.spec import M_CLASS, X_CLASS

# Tweedie variance power used to evaluate forecasts from an unknown model.
DEFAULT_POWER = 1.1

ALERT_CLASSES = {"M": M_CLASS, "X": X_CLASS}

Power = float | Column


def is_scorable() -> Column:
    """Return whether the label is finite and non-negative and the prediction is finite and positive. Never null."""
    label = col("label")
    prediction = col("prediction")
    return coalesce(
        (label >= 0) & is_finite(label) & (prediction > 0) & is_finite(prediction),
        lit(False),
    )


def rmsle(prediction: str | Column = "prediction") -> Column:
    """Return an aggregate for the root mean squared logarithmic error (RMSLE)."""
    error = log1p("label") - log1p(prediction)
    return sqrt(avg(error * error))


def log_mean(label: str | Column = "label") -> Column:
    """Return an aggregate for the constant forecast that minimizes RMSLE, the baseline for every model."""
    return expm1(avg(log1p(label)))


def mean_tweedie_loss(power: Power) -> Column:
    """Return an aggregate for the mean negative Tweedie log-likelihood, omitting label-only terms."""
    label = col("label")
    prediction = col("prediction")
    return avg(
        F.pow(prediction, 1 - power) * (prediction / (2 - power) - label / (1 - power))
    )


def mean_tweedie_deviance(power: Power) -> Column:
    """Return an aggregate for the mean Tweedie deviance: twice the excess loss over a perfect forecast."""
    return 2 * (
        avg(F.pow("label", 2 - power)) / ((1 - power) * (2 - power))
        + mean_tweedie_loss(power)
    )


def tweedie_d2(power: Power) -> Column:
    """Return an aggregate for D^2, the fraction of null deviance explained. Null if all labels are equal."""
    jensen_gap = avg(F.pow("label", 2 - power)) - F.pow(avg("label"), 2 - power)
    null_deviance = 2 * jensen_gap / ((1 - power) * (2 - power))
    return when(
        F.min("label") < F.max("label"),
        1 - try_divide(mean_tweedie_deviance(power), null_deviance),
    )


def confusion_counts(threshold: float) -> dict[str, Column]:
    """Return aggregates for ``tp``, ``fp``, ``fn`` and ``tn``. Values at or above the threshold are positive."""
    is_event = col("label") >= threshold
    is_alert = col("prediction") >= threshold
    conditions = {
        "tp": is_event & is_alert,
        "fp": ~is_event & is_alert,
        "fn": is_event & ~is_alert,
        "tn": ~is_event & ~is_alert,
    }
    return {name: count_if(condition) for name, condition in conditions.items()}


def alert_counts() -> dict[str, Column]:
    """Return the M-class ``confusion_counts`` as ``hits``, ``false_alarms``, ``misses`` and ``quiet_rows``."""
    return dict(
        zip(
            ("hits", "false_alarms", "misses", "quiet_rows"),
            confusion_counts(M_CLASS).values(),
            strict=True,
        )
    )


def alert_scores(threshold: float) -> dict[str, Column]:
    """Return aggregates for ``precision``, ``recall`` and ``f1``. Each is 0 when its denominator is 0."""
    tp, fp, fn, _ = confusion_counts(threshold).values()
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def forecast_scores(power: Power) -> dict[str, Column]:
    """Return aggregates for all ``METRICS`` except the baseline RMSLE, keyed by name."""
    scores = {"rmsle": rmsle(), "tweedie_d2": tweedie_d2(power)}
    for flare_class, threshold in ALERT_CLASSES.items():
        scores |= {
            f"{name}_{flare_class.lower()}_class": score
            for name, score in alert_scores(threshold).items()
        }
    return scores


def metric_report(
    predictions_df: DataFrame,
    by: Sequence[str],
    side: str,
    power: Power = DEFAULT_POWER,
) -> DataFrame:
    """Compute ``row_count`` and the nine ``METRICS`` per group and split. ``side`` names the split column.

    The baseline is the log mean of the group's labels in the 'train' split. Its score is null if that split is empty.
    """
    report_df = aggregate_with_baseline(
        predictions_df, by, side, row_count=F.count("label"), **forecast_scores(power)
    )
    return report_df.select(*by, side, "row_count", *METRICS)


def aggregate_with_baseline(
    df: DataFrame, by: Sequence[str], side: str, **scores: Column
) -> DataFrame:
    """Compute the given aggregates, the ``baseline`` fitted on 'train' and ``rmsle_baseline`` per group and split.

    A constant's mean squared log error is the variance of the log labels plus its squared bias, so the baseline can
    be evaluated after the aggregation without a second scan.
    """
    log_label = log1p("label")
    mean_log_label = col("_center")
    split_stats_df = df.groupBy(*by, side).agg(
        *(score.alias(name) for name, score in scores.items()),
        avg(log_label).alias("_center"),
        var_pop(log_label).alias("_variance"),
    )
    log_baseline = F.max(when(col(side) == "train", mean_log_label)).over(
        Window.partitionBy(*by)
    )
    baseline_rmsle = sqrt(col("_variance") + (mean_log_label - log_baseline) ** 2)
    return split_stats_df.withColumns(
        {"baseline": expm1(log_baseline), "rmsle_baseline": baseline_rmsle}
    ).drop("_center", "_variance")


def rmsle_vs_baseline(
    predictions_df: DataFrame, by: Sequence[str], side: str
) -> DataFrame:
    """Compare model and baseline RMSLE per group and split, and count the rows that could not be scored."""
    masked_df = predictions_df.withColumn("label", when(is_scorable(), col("label")))
    valid_count = F.count("label")
    return aggregate_with_baseline(
        masked_df,
        by,
        side,
        row_count=valid_count,
        skipped_rows=F.count("*") - valid_count,
        rmsle=rmsle(),
    )


def threshold_scores(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute alert confusion counts, precision, recall and F1 per group and ``flare_class``."""

    def build_class_metrics(flare_class: str, threshold: float) -> Column:
        counts = (
            count.alias(name) for name, count in confusion_counts(threshold).items()
        )
        scores = (
            score.alias(f"{name}_score")
            for name, score in alert_scores(threshold).items()
        )
        return struct(lit(flare_class).alias("flare_class"), *counts, *scores)

    class_metrics = array(
        *(build_class_metrics(*item) for item in ALERT_CLASSES.items())
    )
    return (
        predictions_df.groupBy(*by)
        .agg(class_metrics.alias("outcomes"))
        .select(*by, inline("outcomes"))
    )


def tweedie_scores(
    predictions_df: DataFrame, by: Sequence[str], power: Power = DEFAULT_POWER
) -> DataFrame:
    """Compute the mean Tweedie loss, its ratio to the mean label, the mean deviance and D^2 per group."""
    loss = mean_tweedie_loss(power)
    return predictions_df.groupBy(*by).agg(
        loss.alias("mean_loss"),
        ratio_or_zero(loss, avg("label")).alias("relative_loss"),
        mean_tweedie_deviance(power).alias("mean_deviance"),
        tweedie_d2(power).alias("tweedie_d2"),
    )


def alert_outcomes(predictions_df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Compute the ``alert_counts``, maximum prediction and maximum label per group."""
    return predictions_df.groupBy(*by).agg(
        *(count.alias(name) for name, count in alert_counts().items()),
        F.max("prediction").alias("max_prediction"),
        F.max("label").alias("max_label"),
    )
