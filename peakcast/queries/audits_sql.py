"""DuckDB reference SQL for the queries in ``audits``."""

from peakcast.queries.shared_sql import (
    ARCHIVE_CTES,
    FEED_CTES,
    render_each,
    feature_ctes,
    parse_flag,
)

_FLAG_COLUMNS = ("xrsb_flag", "electron_correction_flag")

DISTINCT_FLAG_VALUES = render_each(
    f"""SELECT '{{0}}' AS flag_name, {parse_flag("{0}")} AS flag_value, count(*) AS row_count,
        count(DISTINCT sensor_id) AS sensors
    FROM flux_archive GROUP BY flag_value""",
    _FLAG_COLUMNS,
    " UNION ALL ",
)

MISSING_COUNTS = render_each(
    """SELECT sensor_id, '{0}' AS column_name, count(*) AS row_count, count(*) - count({0}) AS null_count,
        count(*) FILTER (isnan({0})) AS nan_count
    FROM flux_archive GROUP BY sensor_id""",
    ("xrsb_flux", *_FLAG_COLUMNS),
    " UNION ALL ",
)

CLEANING_STAGE_COUNTS = f"""
WITH {ARCHIVE_CTES}, {feature_ctes("masked")}
SELECT * REPLACE (coalesce(complete_rows, 0) AS complete_rows)
FROM (SELECT sensor_id, count(*) AS raw_rows, count(xrsb_flux) AS readings FROM masked GROUP BY sensor_id)
JOIN (
    SELECT sensor_id, count(*) AS grid_minutes, count(*) - count(peak) AS null_before_fill,
        count(*) - count(x) AS null_after_fill
    FROM masked_flagged GROUP BY sensor_id
) USING (sensor_id)
JOIN (SELECT sensor_id, count(*) - count(max_24h_la) AS null_labels FROM masked_features GROUP BY 1) USING (sensor_id)
LEFT JOIN (SELECT sensor_id, count(*) AS complete_rows FROM masked_complete GROUP BY sensor_id) USING (sensor_id)"""

GAP_REPORT = """
SELECT sensor_id, time, lag(time) OVER (PARTITION BY sensor_id ORDER BY time) AS previous_time,
    date_diff('us', previous_time, time) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT sensor_id, time FROM flux_archive)
QUALIFY gap_seconds > 60"""

ORDER_VIOLATIONS = """
SELECT record_id, sensor_id, time, lag(time) OVER (PARTITION BY sensor_id ORDER BY record_id) AS previous_time,
    CASE WHEN time = previous_time THEN 'repeat' ELSE 'backwards' END AS violation
FROM flux_archive
QUALIFY time <= previous_time"""

TIME_BOUNDS = render_each(
    """SELECT '{0}' AS source_table, sensor_id, min(time) AS first_time, max(time) AS last_time,
        date_diff('us', min(time), max(time)) / 1e6 AS span_seconds, count(*) AS row_count,
        count(DISTINCT time) AS distinct_times
    FROM {0} GROUP BY sensor_id""",
    ("flux_archive", "stored_features"),
    " UNION ALL ",
)

NEGATIVE_FLUX_ROWS = "SELECT sensor_id, time, xrsb_flux, max_24h_la FROM stored_features WHERE xrsb_flux < 0"

FEED_PULL_HEALTH = f"""
WITH {FEED_CTES},
steps AS (
    SELECT feed_record_id, time,
        date_diff('second', lag(time) OVER (PARTITION BY pull_id, sensor_id ORDER BY feed_record_id), time) AS step
    FROM channel
)
SELECT pull_id, sensor_id, count(*) AS record_count, count(time) AS readings,
    count(time) FILTER (flux IS NULL OR NOT isfinite(flux)) AS missing_flux,
    count(*) FILTER (step > 60) AS gap_count, count(*) FILTER (step <= 0) AS violation_count,
    min(time) AS first_time, max(time) AS last_time
FROM flux_feed LEFT JOIN steps USING (feed_record_id)
GROUP BY pull_id, sensor_id"""
