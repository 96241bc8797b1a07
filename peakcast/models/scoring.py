"""Generate forecasts and alerts with registered models, and evaluate them on labelled data."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    get,
    inline,
    lit,
    posexplode_outer,
    struct,
    when,
)

from peakcast.functions.alerts import format_forecast, model_caption, risk_status
from peakcast.functions.times import time_literal
from peakcast.functions.values import to_raw
from peakcast.models.forecaster import predict_by_model_index
from peakcast.operators.features import future_max
from peakcast.operators.joins import join_per_key
from peakcast.operators.metrics import (
    forecast_scores,
    log_mean,
    mean_tweedie_loss,
    rmsle,
)
from peakcast.operators.splits import Holdout, filter_valid_labels
from peakcast.schemas import METRICS
from peakcast.session import create_literal_df
from peakcast.sources.registry import ModelVersion
from peakcast.spec import HORIZON, LABEL, M_CLASS


def with_forecast(df: DataFrame, model: ModelVersion | None) -> DataFrame:
    """Add the scaled ``prediction`` and the ``FORECAST_COLUMNS`` to a DataFrame of scaled features.

    Return an empty DataFrame if ``model`` is None.
    """
    if model is None:
        return with_forecast_by_model_index(df.limit(0), [], lit(None))
    return with_forecast_by_model_index(df, [model], lit(0))


def with_forecast_by_model_index(
    df: DataFrame, models: Sequence[ModelVersion], model_index: Column
) -> DataFrame:
    """Like ``with_forecast``, but use the model at each row's ``model_index``. A null index gives null columns."""
    prediction = col("prediction")
    model_index = model_index.cast("int")
    return df.withColumn(
        "prediction",
        predict_by_model_index([model.forecaster for model in models], model_index),
    ).withColumns(
        {
            "predicted_max_flux_24h": to_raw(prediction),
            "m_class_alert": prediction >= M_CLASS,
            "model_version": get(
                lit([model.version for model in models]), model_index
            ).cast("bigint"),
            "run_id": get(lit([model.run_id for model in models]), model_index).cast(
                "string"
            ),
        }
    )


def with_version_at_receipt(
    requests: DataFrame, promotions: Mapping[int, datetime]
) -> DataFrame:
    """Assign each validated request the highest ``model_version`` that had been promoted when it was received.

    ``status`` is 'invalid' if validation failed, 'no_model' if no version was available, and 'scored' otherwise.
    """
    eligible = (
        when(col("received_at") >= time_literal(since), number)
        for number, since in promotions.items()
    )
    version = when(col("is_valid"), array_max(array(*eligible))).cast("bigint")
    status = (
        when(~col("is_valid"), "invalid")
        .when(version.isNull(), "no_model")
        .otherwise("scored")
    )
    return requests.withColumns({"model_version": version, "status": status})


def with_forecast_by_version(
    df: DataFrame, models: Sequence[ModelVersion]
) -> DataFrame:
    """Like ``with_forecast``, but use each row's ``model_version``, which must be null or match one of ``models``."""
    model_indices = (
        when(col("model_version") == model.version, index)
        for index, model in enumerate(models)
    )
    return with_forecast_by_model_index(df, models, coalesce(*model_indices, lit(None)))


def with_forecast_outcomes(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Add each forecast's ``outcome`` and the observed peak, in raw units, over the horizon following its ``time``.

    The outcome is 'pending' until the series reaches the end of the horizon, and 'unverifiable' if the horizon has too
    few readings; the peak is null in both cases. Otherwise the outcome is 'hit', 'false_alarm', 'miss' or 'quiet'.
    """
    series_ends = readings.groupBy("sensor_id").agg(F.max("time").alias("series_end"))
    labelled = forecasts.join(future_max(readings), ["sensor_id", "time"], "left")
    is_alert = col("m_class_alert")
    is_flare = col(LABEL) >= M_CLASS
    outcome = (
        when(col("time") + lit(HORIZON) > col("series_end"), "pending")
        .when(is_flare.isNull(), "unverifiable")
        .when(is_alert & is_flare, "hit")
        .when(is_alert, "false_alarm")
        .when(is_flare, "miss")
        .otherwise("quiet")
    )
    outcome_columns = to_raw(col(LABEL)).alias("observed_max_flux_24h"), outcome.alias(
        "outcome"
    )
    return join_per_key(labelled, series_ends, ["sensor_id"], "left").select(
        *forecasts.columns, *outcome_columns
    )


def with_alert_display_columns(forecasts: DataFrame) -> DataFrame:
    """Add the display columns for the alert board: ``forecast_text``, ``status`` and ``caption``."""
    return forecasts.withColumns(
        {
            "forecast_text": format_forecast(col("predicted_max_flux_24h")),
            "status": risk_status(col("m_class_alert")),
            "caption": model_caption(col("model_version"), col("run_id")),
        }
    )


def score_on_holdout(
    df: DataFrame, holdout: Holdout, models: Sequence[ModelVersion]
) -> DataFrame:
    """Compute the nine test metrics per ``model_version`` in a single scan, using each model's Tweedie variance power.

    ``seen_rows`` counts the test rows within the version's training period. This leakage makes its metrics optimistic.
    """
    predictions = (
        struct(
            lit(model.version),
            lit(model.forecaster.tweedie_variance_power),
            col("time") <= time_literal(model.forecaster.trained_through),
            model.forecaster.prediction(),
        )
        for model in models
    )
    schema = "array<struct<model_version bigint, power double, seen boolean, prediction double>>"
    train_df = filter_valid_labels(holdout.train(df))
    test_df = filter_valid_labels(holdout.test(df))
    baseline = train_df.agg(log_mean(LABEL)).scalar().alias("baseline")
    scored = test_df.select(
        col(LABEL).alias("label"),
        baseline,
        array(*predictions).cast(schema).alias("each"),
    )
    metric_exprs = forecast_scores(col("power")) | {"rmsle_baseline": rmsle("baseline")}
    return (
        scored.select("label", "baseline", inline("each"))
        .groupBy("model_version", "power")
        .agg(
            F.count("*").alias("test_rows"),
            F.sum(col("seen").cast("int")).alias("seen_rows"),
            *(metric_exprs[name].alias(name) for name in METRICS),
        )
        .drop("power")
    )


def staged_scores(test_df: DataFrame, model: ModelVersion | None) -> DataFrame:
    """Compute the mean Tweedie loss and RMSLE per ``round_no``, using only the trees up to and including that round."""
    if model is None or not model.round_numbers:
        return create_literal_df(
            test_df.sparkSession, [], "round_no int, mean_loss double, rmsle double"
        )
    tree_counts = {
        round_no: count for count, round_no in enumerate(model.round_numbers, start=1)
    }
    predictions = model.forecaster.staged_predictions(list(tree_counts.values()))
    scored = test_df.select(
        col(LABEL).alias("label"),
        posexplode_outer(predictions).alias("stage", "prediction"),
    )
    metrics = scored.groupBy("stage").agg(
        mean_tweedie_loss(model.forecaster.tweedie_variance_power).alias("mean_loss"),
        rmsle().alias("rmsle"),
    )
    return metrics.select(
        get(lit(list(tree_counts)), col("stage")).alias("round_no"),
        "mean_loss",
        "rmsle",
    )


def beats_champion(challenger_rmsle: float, champion_rmsle: float | None) -> bool:
    """Return whether to promote the challenger: its RMSE is strictly lower, or there is no champion."""
    return champion_rmsle is None or champion_rmsle > challenger_rmsle
