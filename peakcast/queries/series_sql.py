"""DuckDB reference SQL for the queries in ``series``."""

from peakcast.queries.shared_sql import ARCHIVE_CTES, feature_ctes

_SELECT_PREFIX = (
    f"WITH {ARCHIVE_CTES}, {feature_ctes('masked')} SELECT sensor_id, time,"
)
_TRAILING_WINDOW = "OVER (PARTITION BY sensor_id ORDER BY time ROWS 719 PRECEDING)"

REGULARIZE_GRID = f"{_SELECT_PREFIX} peak AS xrsb_flux, record_count FROM masked_grid"
FORWARD_FILL = f"{_SELECT_PREFIX} x AS xrsb_flux, peak IS NULL AND x IS NOT NULL AS was_filled FROM masked_flagged"
LAG_FEATURES = f"{_SELECT_PREFIX} xrsb_flux, lag_15, lag_60, lag_120, lag_1440 FROM masked_features"
ROLLING_MAX = f"{_SELECT_PREFIX} count(xrsb_flux) {_TRAILING_WINDOW} AS value_count, roll_max_720 FROM masked_features"
ROLLING_MEAN_STD = f"{_SELECT_PREFIX} roll_mean_720, roll_std_720 FROM masked_features"
FLUX_DIFFERENCES = f"{_SELECT_PREFIX} deriv_1_5, deriv_2_5 FROM masked_features"
UPCROSSINGS = f"{_SELECT_PREFIX} crossed FROM masked_flagged"
FUTURE_MAX_LABEL = f"{_SELECT_PREFIX} max_24h_la FROM masked_features"
BUILD_FEATURES = f"{_SELECT_PREFIX} * EXCLUDE (sensor_id, time) FROM masked_features"

ROLLING_CROSSINGS = f"""{_SELECT_PREFIX} count(crossed) {_TRAILING_WINDOW} AS flag_count, roll_c_class_cross_720
FROM masked_flagged JOIN masked_features USING (sensor_id, time)"""

EVENT_HOURLY_FEATURES = """
WITH hours AS (
    SELECT date_trunc('hour', ts) AS time, max(value) FILTER (isfinite(value)) AS peak
    FROM events WHERE ts IS NOT NULL GROUP BY 1
),
filled AS (
    SELECT time, last_value(peak IGNORE NULLS) OVER (ORDER BY time ROWS 2 PRECEDING) AS x
    FROM (SELECT unnest(generate_series(min(time), max(time), INTERVAL 1 HOUR)) AS time FROM hours)
    LEFT JOIN hours USING (time)
),
derived AS (
    SELECT time, x AS peak,
        CASE WHEN count(x) OVER ahead >= 19 AND count(*) OVER ahead = 24 THEN max(x) OVER ahead END AS max_24h_la,
        lag(x, 1) OVER series AS lag_1, lag(x, 2) OVER series AS lag_2,
        lag(x, 3) OVER series AS lag_3, lag(x, 24) OVER series AS lag_24,
        CASE WHEN count(x) OVER behind >= 9 THEN max(x) OVER behind END AS roll_max_12,
        stddev_samp(x) OVER behind AS roll_std_12, avg(x) OVER behind AS roll_mean_12,
        x - lag_1 AS deriv_1, (x - lag_1) - (lag_1 - lag_2) AS deriv_2,
        CASE WHEN count(crossed) OVER behind >= 9 THEN (sum(crossed::INTEGER) OVER behind)::BIGINT END AS roll_cross_12
    FROM (SELECT *, x >= 100 AND lag(x) OVER (ORDER BY time) < 100 AS crossed FROM filled)
    WINDOW series AS (ORDER BY time), behind AS (ORDER BY time ROWS 11 PRECEDING),
        ahead AS (ORDER BY time ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING)
)
SELECT * FROM derived WHERE COLUMNS(*) IS NOT NULL"""
