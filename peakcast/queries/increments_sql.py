"""DuckDB reference SQL for the queries in ``increments``."""

from peakcast.queries.shared_sql import (
    ARCHIVE_CTES,
    FEED_CTES,
    INCREMENT_CTES,
    MEASURES,
    render_each,
    feature_ctes,
)

_FULL_RUN_CTES = f"""{INCREMENT_CTES}, {ARCHIVE_CTES},
pool AS (
    SELECT sensor_id, time, xrsb_flux FROM readings
    UNION ALL
    SELECT sensor_id, time, xrsb_flux FROM masked JOIN marks USING (sensor_id)
    WHERE time <= mark AND sensor_id IN (SELECT sensor_id FROM readings)
), {feature_ctes("pool")},
recomputed AS (SELECT c.* FROM pool_complete c LEFT JOIN marks USING (sensor_id) WHERE mark IS NULL OR time > mark)"""


def _run_ctes(run_no: int, hours_before_last_pull: int) -> str:
    """Build CTEs for the rows that one run appends (``run_<run_no>``) to ``store_<run_no>``, and the updated store."""
    return f"""
new_{run_no} AS MATERIALIZED (
    SELECT sensor_id, time, xrsb_flux FROM readings r
    WHERE fetched_at <= (SELECT max(fetched_at) FROM flux_feed) - INTERVAL {hours_before_last_pull} HOUR
        AND coalesce(time > (SELECT max(time) FROM store_{run_no} WHERE sensor_id = r.sensor_id), true)
),
input_{run_no} AS (
    SELECT * FROM new_{run_no}
    UNION ALL
    SELECT * FROM store_{run_no} s
    WHERE time >= (SELECT min(time) FROM new_{run_no} WHERE sensor_id = s.sensor_id) - INTERVAL 1440 MINUTE
), {feature_ctes(f"input_{run_no}")},
run_{run_no} AS MATERIALIZED (
    SELECT *, {run_no} AS run_no FROM input_{run_no}_complete c
    WHERE time >= (SELECT min(time) FROM new_{run_no} WHERE sensor_id = c.sensor_id)
),
store_{run_no + 1} AS (SELECT * FROM store_{run_no} UNION ALL SELECT sensor_id, time, xrsb_flux FROM run_{run_no})"""


INCREMENTAL_UPDATE = f"WITH {INCREMENT_CTES} SELECT * FROM appended"
INCREMENTAL_RAW_HISTORY = f"WITH {_FULL_RUN_CTES} SELECT * FROM recomputed"
REFRESH_ONLINE_FEATURES = f"WITH {INCREMENT_CTES} SELECT * FROM refreshed_snapshot"
NEW_FEED_ROWS = f"WITH {INCREMENT_CTES} SELECT feed_record_id, sensor_id, time, xrsb_flux, mark FROM new_rows"
HISTORY_CONTEXT = f"WITH {INCREMENT_CTES} SELECT * FROM history"

INCREMENTAL_RESTART = f"""
WITH {FEED_CTES},
store_1 AS (SELECT sensor_id, time, CASE WHEN isfinite(xrsb_flux) THEN xrsb_flux END AS xrsb_flux FROM stored_features),
{_run_ctes(1, 12)}, {_run_ctes(2, 6)}, {_run_ctes(3, 0)}
SELECT * FROM run_1 UNION ALL SELECT * FROM run_2 UNION ALL SELECT * FROM run_3"""

APPEND_BATCH_MANIFEST = f"""
WITH {INCREMENT_CTES}
SELECT sensor_id, year, month, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time,
    strftime(min(time), 'year=%Y/month=%-m/batch_%Y%m%d_%H%M%S') AS batch_label
FROM appended GROUP BY sensor_id, year, month"""

MERGE_SEAM_AUDIT = f"""
WITH {INCREMENT_CTES},
steps AS (
    SELECT sensor_id, copies, date_diff('minute', lag(time) OVER (PARTITION BY sensor_id ORDER BY time), time) AS step
    FROM (SELECT sensor_id, date_trunc('minute', time) AS time, count(*) AS copies FROM stacked GROUP BY 1, 2)
)
SELECT sensor_id,
    (SELECT count(*) FROM history WHERE sensor_id = starts.sensor_id) AS history_rows,
    (SELECT count(*) FROM new_rows WHERE sensor_id = starts.sensor_id) AS new_rows,
    repeated_rows, gap_count, missing_minutes, date_diff('minute', mark, first_new_time) AS seam_minutes
FROM starts LEFT JOIN marks USING (sensor_id)
JOIN (
    SELECT sensor_id, sum(copies - 1)::BIGINT AS repeated_rows, count(*) FILTER (step > 1) AS gap_count,
        coalesce(sum(step - 1), 0)::BIGINT AS missing_minutes
    FROM steps GROUP BY sensor_id
) USING (sensor_id)"""

STORE_FRESHNESS = f"""
WITH {FEED_CTES}
SELECT sensor_id, mark, feed_first, feed_last,
    CASE WHEN feed_last < mark THEN 0 ELSE date_diff('minute', mark, feed_last) END AS backlog_minutes,
    CASE WHEN feed_last IS NULL THEN 'no_feed' WHEN mark IS NULL THEN 'no_store'
        WHEN feed_last <= mark THEN 'up_to_date'
        WHEN feed_first > mark + INTERVAL 1 MINUTE THEN 'data_lost' ELSE 'behind' END AS status
FROM (SELECT sensor_id, date_trunc('minute', max(time)) AS mark FROM stored_features GROUP BY sensor_id)
FULL JOIN (
    SELECT sensor_id, min(time) AS feed_first, max(time) AS feed_last FROM readings GROUP BY sensor_id
) USING (sensor_id)"""

STORE_FEED_DIFF = f"""
WITH {FEED_CTES},
feed AS (SELECT sensor_id, time, max(xrsb_flux) AS xrsb_flux FROM readings WHERE xrsb_flux IS NOT NULL GROUP BY 1, 2),
periods AS (
    SELECT sensor_id, greatest(f.since, s.since) AS since, least(f.until, s.until) AS until
    FROM (SELECT sensor_id, min(time) AS since, max(time) AS until FROM feed GROUP BY sensor_id) f
    JOIN (SELECT sensor_id, min(time) AS since, max(time) AS until FROM stored_features GROUP BY 1) s USING (sensor_id)
),
f AS (SELECT sensor_id, time, xrsb_flux FROM feed JOIN periods USING (sensor_id) WHERE time BETWEEN since AND until),
s AS (
    SELECT sensor_id, time, xrsb_flux FROM stored_features JOIN periods USING (sensor_id)
    WHERE time BETWEEN since AND until
)
SELECT *, 'feed' AS side, count(*) AS surplus FROM (FROM f EXCEPT ALL FROM s) GROUP BY 1, 2, 3
UNION ALL SELECT *, 'store', count(*) FROM (FROM s EXCEPT ALL FROM f) GROUP BY 1, 2, 3"""

_NAME_IF_DIFFERENT = "CASE WHEN abs(a.{0} - b.{0}) > 1e-6 * greatest(1, abs(a.{0}), abs(b.{0})) THEN '{0}' END"
INCREMENTAL_VS_FULL = f"""
WITH {_FULL_RUN_CTES}
SELECT sensor_id, time,
    CASE WHEN b.time IS NULL THEN 'only_incremental' WHEN a.time IS NULL THEN 'only_full'
        ELSE 'different' END AS status,
    list_filter([{render_each(_NAME_IF_DIFFERENT, MEASURES)}], lambda name: name IS NOT NULL) AS differing_columns
FROM appended a FULL JOIN recomputed b USING (sensor_id, time)
WHERE status <> 'different' OR len(differing_columns) > 0"""
