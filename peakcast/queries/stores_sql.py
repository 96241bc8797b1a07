"""DuckDB reference SQL for the queries in ``stores``."""

from peakcast.queries.shared_sql import ARCHIVE_CTES, feature_ctes

_BACKFILL_CTES = f"{ARCHIVE_CTES}, {feature_ctes('masked')}"
_YEAR_MONTH_EXPRESSIONS = "year(time)::INTEGER AS year, month(time)::INTEGER AS month"

BACKFILL_FEATURES = f"WITH {_BACKFILL_CTES} SELECT * FROM masked_complete"

BACKFILL_MERGE = f"""
WITH {_BACKFILL_CTES}
SELECT *, 'updated' AS merge_action FROM masked_complete SEMI JOIN stored_features USING (sensor_id, time)
UNION ALL SELECT *, 'inserted' FROM masked_complete ANTI JOIN stored_features USING (sensor_id, time)
UNION ALL SELECT *, {_YEAR_MONTH_EXPRESSIONS}, 'kept' FROM stored_features ANTI JOIN masked_complete USING (sensor_id, time)"""

WRITE_FEATURE_PARTITIONS = f"""
SELECT {_YEAR_MONTH_EXPRESSIONS}, count(*) AS row_count, count(DISTINCT sensor_id) AS sensors, min(time) AS first_time,
    max(time) AS last_time, max(max_24h_la) FILTER (isfinite(max_24h_la)) AS max_label
FROM stored_features GROUP BY 1, 2"""

SCAN_FEATURE_RANGE = f"""
SELECT *, {_YEAR_MONTH_EXPRESSIONS} FROM stored_features
QUALIFY time >= max(time) OVER () - INTERVAL 90 DAY AND time < max(time) OVER () - INTERVAL 2 DAY"""

LATEST_FEATURE_ROWS = "SELECT * FROM stored_features QUALIFY time = max(time) OVER (PARTITION BY sensor_id)"
