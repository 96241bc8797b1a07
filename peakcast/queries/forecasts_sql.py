"""DuckDB reference SQL for the queries in ``forecasts``."""

from peakcast.queries.shared_sql import (
    FORECAST,
    HOLDOUT_CTES,
    INCREMENT_CTES,
    NINE_METRICS,
    REQUEST_CTES,
    RMSLE,
    margin_ctes,
    feature_ctes,
    production_ctes,
    tweedie_loss,
)
from peakcast.queries.streams_sql import ISSUED_CTES

_STATUS = "CASE WHEN prediction >= 10 THEN 'HIGH RISK' ELSE 'Nominal' END AS status"
_NEWEST_VERSION = "(SELECT max(model_version) FROM model_registry)"

_TEST_SCORES_CTES = f"""
test_scores AS (
    SELECT model_version, count(*) AS test_rows, sum((time <= trained_through)::INTEGER)::BIGINT AS seen_rows,
        {NINE_METRICS}
    FROM (
        SELECT model_version, time, trained_through, y, prediction AS m, predicted.tweedie_variance_power AS p,
            (SELECT avg(y) FROM test_rows) AS mean_y,
            (SELECT exp(avg(ln(1 + y))) - 1 FROM usable WHERE split_name = 'train') AS baseline
        FROM predicted JOIN model_registry USING (model_version)
    )
    GROUP BY model_version
)"""

_ALL_VERSIONS_CTES = f"""{HOLDOUT_CTES},
to_score AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id
    FROM (SELECT *, unnest((SELECT list(model_version) FROM model_registry)) AS model_version FROM test_rows)
), {margin_ctes("to_score")}, {_TEST_SCORES_CTES}"""

SCORE_LATEST = f"WITH RECURSIVE {production_ctes('online_features')} SELECT sensor_id, time, {FORECAST} FROM predicted"

FORMAT_ALERTS = f"""
WITH RECURSIVE {production_ctes("online_features")}
SELECT sensor_id, printf('%.2e', prediction / 1e6) AS forecast_text, {_STATUS},
    'Served by Model Version: v' || model_version || ' | Run ID: ' || coalesce(run_id, 'Unknown') AS caption
FROM predicted"""

FEED_TO_ALERTS = f"""
WITH RECURSIVE {INCREMENT_CTES}, {production_ctes("refreshed_snapshot")}
SELECT sensor_id, time, {FORECAST}, {_STATUS} FROM predicted"""

VALIDATE_REQUESTS = f"WITH {REQUEST_CTES} SELECT request_id, len(bad_fields) = 0 AS is_valid, bad_fields FROM checked"

SCORE_REQUESTS = f"""
WITH RECURSIVE {REQUEST_CTES}, {production_ctes("valid_requests")}
SELECT request_id, {FORECAST} FROM predicted"""

PREDICT_FEATURES = f"""
WITH RECURSIVE {production_ctes("stored_features")}
SELECT sensor_id, time, max_24h_la, model_version, prediction FROM predicted"""

ALERT_BACKTEST = f"""
WITH RECURSIVE {production_ctes("stored_features")}
SELECT sensor_id, time::DATE AS alert_date,
    count(*) FILTER (prediction >= 10 AND max_24h_la >= 10) AS hits,
    count(*) FILTER (prediction >= 10 AND max_24h_la < 10) AS false_alarms,
    count(*) FILTER (prediction < 10 AND max_24h_la >= 10) AS misses,
    count(*) FILTER (prediction < 10 AND max_24h_la < 10) AS quiet_rows,
    max(prediction) AS max_prediction, max(max_24h_la) AS max_label
FROM predicted WHERE isfinite(max_24h_la) GROUP BY 1, 2"""

STAGED_LOSS_CURVE = f"""
WITH RECURSIVE {HOLDOUT_CTES}, {production_ctes("test_rows")}
SELECT round_no, avg({tweedie_loss("m")}) AS mean_loss, {RMSLE} AS rmsle
FROM (
    SELECT round_no, y, tweedie_variance_power AS p,
        base_score * exp(sum(leaf) OVER (PARTITION BY row_id ORDER BY round_no)) AS m
    FROM leaves JOIN to_score USING (row_id) JOIN model_registry USING (model_version)
)
GROUP BY round_no"""

SCORE_CHAMPION = f"""
WITH RECURSIVE {HOLDOUT_CTES}, {production_ctes("test_rows")}, {_TEST_SCORES_CTES}
SELECT metric, score, model_version
FROM test_scores UNPIVOT INCLUDE NULLS (score FOR metric IN (COLUMNS('^rmsle|_class$')))"""

COMPARE_MODEL_VERSIONS = (
    f"WITH RECURSIVE {_ALL_VERSIONS_CTES} SELECT * FROM test_scores"
)

PROMOTE_CHALLENGER = f"""
WITH RECURSIVE {_ALL_VERSIONS_CTES}
SELECT challenger.model_version AS challenger_version, challenger.rmsle AS challenger_rmsle,
    champion.model_version AS champion_version, champion.rmsle AS champion_rmsle,
    coalesce(champion.rmsle > challenger.rmsle, true) AS promoted,
    CASE WHEN promoted THEN ['latest', 'production'] ELSE ['latest'] END AS aliases
FROM test_scores challenger
LEFT JOIN test_scores champion ON champion.model_version = (
    SELECT max(model_version) FROM model_registry
    WHERE list_contains(aliases, 'production') AND model_version < {_NEWEST_VERSION}
)
WHERE challenger.model_version = {_NEWEST_VERSION}"""

RESOLVE_MODEL = """
SELECT alias_name, model_version, model_name, created_at, run_id, metrics, loaded_version,
    loaded_version IS DISTINCT FROM model_version AS needs_reload
FROM (
    SELECT alias_name, max(model_version) AS model_version,
        max(model_version) FILTER (created_at <= (SELECT max(created_at) FROM model_registry) - INTERVAL 7 DAY)
            AS loaded_version
    FROM (SELECT model_version, created_at, unnest(aliases) AS alias_name FROM model_registry)
    WHERE alias_name IS NOT NULL GROUP BY alias_name
)
JOIN model_registry USING (model_version)"""

VERIFY_ISSUED_FORECASTS = f"""
WITH RECURSIVE {ISSUED_CTES}, {feature_ctes("timely")}
SELECT issued.* EXCLUDE (run_id), max_24h_la / 1e6 AS observed_max_flux_24h,
    CASE WHEN time + INTERVAL 1440 MINUTE > series_end THEN 'pending' WHEN max_24h_la IS NULL THEN 'unverifiable'
        WHEN m_class_alert THEN if(max_24h_la >= 10, 'hit', 'false_alarm')
        ELSE if(max_24h_la >= 10, 'miss', 'quiet') END AS outcome
FROM issued JOIN timely_features USING (sensor_id, time)
JOIN (SELECT sensor_id, max(time) AS series_end FROM timely GROUP BY sensor_id) USING (sensor_id)"""
