"""Explicit Spark DDL schemas for all inputs. No reader relies on schema inference."""

from peakcast.spec import FLUX

# Files from a single-sensor system may omit the sensor ID, in which case this default is used.
DEFAULT_SENSOR_ID = 0

ARCHIVE_SCHEMA = (
    "record_id bigint, sensor_id bigint, time timestamp_ntz, "
    "xrsb_flux float, xrsb_flag float, electron_correction_flag float"
)
FEED_RECORD_SCHEMA = "time_tag string, flux double, energy string"
FEED_SCHEMA = f"feed_record_id bigint, pull_id bigint, sensor_id bigint, fetched_at timestamp_ntz, {FEED_RECORD_SCHEMA}"
PAYLOAD_SCHEMA = (
    "payload_id bigint, sensor_id bigint, fetched_at timestamp_ntz, payload string"
)
LISTING_SCHEMA = "listing_id bigint, sensor_id bigint, fetched_at timestamp_ntz, base_url string, html string"
REQUEST_SCHEMA = (
    "request_id bigint, sensor_id bigint, received_at timestamp_ntz, body string"
)

REJECTED_RECORD_SCHEMA = f"{FEED_SCHEMA}, bad_energy boolean, bad_time boolean"
REJECTED_PAYLOAD_SCHEMA = f"{PAYLOAD_SCHEMA}, reason string"
REJECTED_REQUEST_SCHEMA = f"{REQUEST_SCHEMA}, bad_fields array<string>"

FORECAST_COLUMNS = (
    "predicted_max_flux_24h",
    "m_class_alert",
    "model_version",
    "run_id",
)
FORECAST_SCHEMA = "predicted_max_flux_24h double, m_class_alert boolean, model_version bigint, run_id string"

FEATURE_COLUMNS = ("sensor_id", "time", *FLUX.measures)
FEATURE_SCHEMA = "sensor_id bigint, time timestamp_ntz, " + ", ".join(
    f"{name} {'bigint' if name == FLUX.crossing_column else 'double'}"
    for name in FLUX.measures
)

PARAMS_SCHEMA = (
    "tweedie_variance_power double, eta double, gamma double, max_depth int, min_child_weight int, "
    "subsample double, colsample_bytree double, reg_lambda double, reg_alpha double"
)
TREE_TYPE = "array<struct<feature string, threshold double, if_less int, if_not_less int, if_missing int, leaf double>>"
SAVED_MODEL_SCHEMA = f"params struct<{PARAMS_SCHEMA}>, base_score double, trained_through timestamp_ntz, trees array<{TREE_TYPE}>"
LOGGED_METRIC_SCHEMA = "metric string, score double"
MODEL_VERSION_SCHEMA = (
    "model_version bigint, model_name string, aliases array<string>, created_at timestamp_ntz, run_id string, "
    f"metrics array<struct<{LOGGED_METRIC_SCHEMA}>>, trained_through timestamp_ntz, "
    "tweedie_variance_power double, base_score double"
)
MODEL_TREE_SCHEMA = (
    f"tree_id bigint, model_version bigint, round_no int, nodes {TREE_TYPE}"
)

METRICS = (
    "rmsle",
    "rmsle_baseline",
    "f1_m_class",
    "recall_m_class",
    "precision_m_class",
    "f1_x_class",
    "recall_x_class",
    "precision_x_class",
    "tweedie_d2",
)
FOLD_METRICS = tuple(
    f"{split}_{metric}" for split in ("val", "train") for metric in METRICS
)
FOLD_RESULT_SCHEMA = (
    f"fit_id bigint, study_id bigint, trial int, fold int, params struct<{PARAMS_SCHEMA}>, "
    + "".join(f"{name} double, " for name in FOLD_METRICS)
    + "boost_rounds int"
)
PREDICTION_LOG_SCHEMA = "eval_id bigint, split_name string, sensor_id bigint, time timestamp_ntz, max_24h_la double, prediction double"
LOSS_CURVE_SCHEMA = "curve_id bigint, round_no int, train_loss double, val_loss double"
EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"

TABLE_SCHEMAS = {
    "flux_archive": ARCHIVE_SCHEMA,
    "flux_feed": FEED_SCHEMA,
    "feed_payloads": PAYLOAD_SCHEMA,
    "listing_pages": LISTING_SCHEMA,
    "stored_features": FEATURE_SCHEMA,
    "online_features": FEATURE_SCHEMA,
    "forecast_requests": REQUEST_SCHEMA,
    "model_registry": MODEL_VERSION_SCHEMA,
    "model_trees": MODEL_TREE_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "fold_results": FOLD_RESULT_SCHEMA,
    "loss_curves": LOSS_CURVE_SCHEMA,
    "events": EVENT_SCHEMA,
}
