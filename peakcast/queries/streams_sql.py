"""DuckDB reference SQL for the final results of the queries in ``streams``, computed over the full recorded tables."""

from peakcast.queries.shared_sql import (
    FEED_CTES,
    FORECAST,
    PAYLOAD_CTES,
    PRODUCTION_VERSION,
    REQUEST_CTES,
    feature_ctes,
    margin_ctes,
    production_ctes,
    parse_time_tag,
)


def _lateness_ctes(source: str, arrival_order: str) -> str:
    return f"""
arrivals AS (
    SELECT *, date_diff('minute', time, max(time) OVER (PARTITION BY sensor_id ORDER BY {arrival_order}))
        AS minutes_late
    FROM {source}
),
timely AS (SELECT * FROM arrivals WHERE minutes_late < 1440)"""


_ARRIVAL_CTES = (
    f"{FEED_CTES}, {_lateness_ctes('readings', 'fetched_at, feed_record_id')}"
)

_SNAPSHOT_CTES = f"""{feature_ctes("timely")},
snapshot AS (
    SELECT * EXCLUDE (streamed)
    FROM (SELECT *, true AS streamed FROM timely_features UNION ALL SELECT *, false FROM online_features)
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY time DESC, streamed DESC) = 1
)"""

ISSUED_CTES = f"""{_ARRIVAL_CTES},
fetches AS MATERIALIZED (
    SELECT sensor_id AS sensor, fetched_at, row_number() OVER () AS fetch_no
    FROM (SELECT sensor_id, fetched_at, max(time) AS newest FROM timely GROUP BY 1, 2) f
    WHERE NOT EXISTS (FROM timely WHERE sensor_id = f.sensor_id AND fetched_at < f.fetched_at AND time >= newest)
),
known AS (
    SELECT fetch_no AS sensor_id, time, xrsb_flux
    FROM fetches JOIN timely ON timely.sensor_id = sensor AND timely.fetched_at <= fetches.fetched_at
), {feature_ctes("known")},
newest_rows AS (SELECT * FROM known_features QUALIFY time = max(time) OVER (PARTITION BY sensor_id)),
{production_ctes("newest_rows")},
issued AS (
    SELECT sensor AS sensor_id, fetched_at, time, {FORECAST}
    FROM predicted JOIN fetches ON fetch_no = predicted.sensor_id
)"""

STREAM_FEATURES = (
    f"WITH {_ARRIVAL_CTES}, {feature_ctes('timely')} SELECT * FROM timely_complete"
)
STREAM_LATEST = f"WITH {_ARRIVAL_CTES}, {_SNAPSHOT_CTES} SELECT * FROM snapshot"
STREAM_ALERTS = f"WITH RECURSIVE {ISSUED_CTES} SELECT * FROM issued"

STREAM_DOWNLOADS_TO_ALERTS = f"""
WITH RECURSIVE {FEED_CTES}, {PAYLOAD_CTES},
continued AS (
    SELECT sensor_id, time, xrsb_flux, false AS downloaded, fetched_at, feed_record_id AS id, 0 AS place FROM readings
    UNION ALL
    SELECT sensor_id, date_trunc('minute', {parse_time_tag("time_tag")}) AS time,
        CASE WHEN isfinite(flux * 1e6) THEN flux * 1e6 END, true, fetched_at, payload_id, record_no
    FROM accepted_elements JOIN feed_payloads USING (payload_id, sensor_id)
    WHERE energy = '0.1-0.8nm' AND time IS NOT NULL
), {_lateness_ctes("continued", "downloaded, fetched_at, id, place")}, {_SNAPSHOT_CTES}, {production_ctes("snapshot")}
SELECT * FROM snapshot LEFT JOIN (SELECT sensor_id, {FORECAST} FROM predicted) USING (sensor_id)"""

STREAM_LATE_RECORDS = f"""
WITH {_ARRIVAL_CTES}
SELECT feed_record_id, sensor_id, time, xrsb_flux, minutes_late FROM arrivals WHERE minutes_late >= 1440"""

STREAM_GAP_MONITOR = f"""
WITH {_ARRIVAL_CTES}
SELECT sensor_id, time, lag(time) OVER (PARTITION BY sensor_id ORDER BY time) AS previous_time,
    date_diff('minute', previous_time, time) - 1 AS missing_minutes, missing_minutes <= 10 AS fillable
FROM (SELECT DISTINCT sensor_id, time FROM timely WHERE xrsb_flux IS NOT NULL)
QUALIFY missing_minutes > 0"""

STREAM_INGEST_PAYLOADS = f"""
WITH {PAYLOAD_CTES}
SELECT sensor_id, date_trunc('minute', {parse_time_tag("time_tag")}) AS time,
    max(flux * 1e6) FILTER (isfinite(flux * 1e6)) AS xrsb_flux, count(*) AS reading_count
FROM accepted_elements WHERE energy = '0.1-0.8nm' AND time IS NOT NULL GROUP BY 1, 2"""

STREAM_SCORE_REQUESTS = f"""
WITH RECURSIVE {REQUEST_CTES},
to_score AS MATERIALIZED (
    SELECT *, request_id AS row_id, ({PRODUCTION_VERSION} AND created_at <= received_at) AS model_version
    FROM valid_requests
), {margin_ctes("to_score")}
SELECT request_id,
    CASE WHEN len(checked.bad_fields) > 0 THEN 'invalid' WHEN prediction IS NULL THEN 'no_model' ELSE 'scored' END
        AS status,
    {FORECAST}
FROM checked LEFT JOIN predicted USING (request_id)"""
