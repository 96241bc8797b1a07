"""Queries for scoring with registered models and comparing model versions."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from peakcast.functions.values import is_finite
from peakcast.models import scoring
from peakcast.operators import metrics, requests, selection
from peakcast.operators.arrivals import (
    check_lateness,
    features_at_each_fetch,
    arrivals_from_records,
)
from peakcast.operators.splits import Holdout, filter_valid_labels
from peakcast.plans import forecasting, training
from peakcast.queries.sandbox import Sandbox
from peakcast.schemas import METRICS
from peakcast.scratch import checkpoint_to_storage
from peakcast.session import run_concurrently, ensure_min_partitions
from peakcast.sources.registry import PRODUCTION, ModelRegistry, has_alias
from peakcast.sources.tables import read_table, table_path
from peakcast.spec import LABEL


def score_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the online snapshot to get each sensor's 24-hour peak forecast and M-class alert."""
    return forecasting.score_latest(
        spark, table_path(data_dir, "online_features"), data_dir
    )


def format_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each sensor's current forecast for display on the alert board."""
    alerts = scoring.with_alert_display_columns(score_latest(spark, data_dir))
    return alerts.select("sensor_id", "forecast_text", "status", "caption")


def feed_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update both feature stores from raw feed records, then return each sensor's forecast and risk status."""
    sandbox = Sandbox(spark, data_dir, "alerts")
    store_paths = [
        store.root
        for store in run_concurrently(spark, sandbox.copy_offline, sandbox.copy_online)
    ]
    feed_path = sandbox.source("flux_feed")
    alerts_path = sandbox.path("alerts")
    alerts = forecasting.feed_to_alerts(
        spark,
        feed_path,
        *store_paths,
        registry=data_dir,
        alerts=alerts_path,
        feed_format="parquet"
    )
    return alerts.drop("forecast_text", "caption")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each forecast request supplies all eleven features as numbers, and list missing or invalid ones."""
    validated = requests.validate_requests(
        ensure_min_partitions(read_table(spark, data_dir, "forecast_requests"))
    )
    return validated.select("request_id", "is_valid", "bad_fields").distinct()


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the request scoring job: return a forecast and alert for each valid request and quarantine the rest."""
    sandbox = Sandbox(spark, data_dir, "requests")
    return forecasting.score_requests(
        spark, sandbox.source("forecast_requests"), data_dir, sandbox.root
    )


def predict_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the production model's scaled prediction for every stored row."""
    scored = scoring.with_forecast(
        _read_stored_features(spark, data_dir),
        ModelRegistry(spark, data_dir).production(),
    )
    return scored.select("sensor_id", "time", LABEL, "model_version", "prediction")


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the production model's hits, false alarms and misses over stored history, per sensor and day."""
    scored = (
        predict_features(spark, data_dir)
        .withColumnRenamed(LABEL, "label")
        .filter(is_finite(col("label")))
    )
    return metrics.alert_outcomes(
        scored, ["sensor_id", col("time").cast("date").alias("alert_date")]
    )


def verify_issued_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the point-in-time forecasts for each feed pull and verify them against the observed peaks."""
    arrivals = check_lateness(
        arrivals_from_records(read_table(spark, data_dir, "flux_feed"))
    )
    on_time = checkpoint_to_storage(arrivals.filter("minutes_late IS NULL"))
    forecasts = scoring.with_forecast(
        features_at_each_fetch(on_time), ModelRegistry(spark, data_dir).production()
    )
    columns = (
        "sensor_id",
        "fetched_at",
        "time",
        "predicted_max_flux_24h",
        "m_class_alert",
        "model_version",
    )
    return scoring.with_forecast_outcomes(forecasts.select(*columns), on_time)


def staged_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's test error after each boosting round."""
    stored = _read_stored_features(spark, data_dir)
    test = ensure_min_partitions(filter_valid_labels(Holdout.of(stored).test(stored)))
    return scoring.staged_scores(test, ModelRegistry(spark, data_dir).production())


def score_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's RMSLE and alert metrics on the current test set, one row per ``metric``."""
    stored = _read_stored_features(spark, data_dir)
    champion = ModelRegistry(spark, data_dir).load(has_alias(PRODUCTION), count=1)
    metric_names = [name for name in METRICS if name != "tweedie_d2"]
    scores = scoring.score_on_holdout(stored, Holdout.of(stored), champion)
    return scores.unpivot("model_version", metric_names, "metric", "score").select(
        "metric", "score", "model_version"
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every registered version on the same test set and report each one's train/test overlap."""
    stored = _read_stored_features(spark, data_dir)
    holdout = Holdout.of(stored)
    batches = ModelRegistry(spark, data_dir).in_batches()
    scores = (
        scoring.score_on_holdout(ensure_min_partitions(stored), holdout, versions)
        for versions in batches
    )
    return reduce(DataFrame.unionByName, scores)


def promote_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether the latest registered version replaces the champion, and record the result in the registry."""
    sandbox = Sandbox(spark, data_dir, "promotion")
    return training.promote_challenger(
        spark, sandbox.source("stored_features"), sandbox.copy_registry().root
    )


def resolve_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias to a model version and report whether a scorer loaded a week ago must reload."""
    return selection.alias_holders(
        ModelRegistry(spark, data_dir).versions(), loaded_ago=timedelta(days=7)
    )


def _read_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_features")
