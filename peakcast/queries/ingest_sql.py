"""DuckDB reference SQL for the queries in ``ingest``."""

from peakcast.queries.shared_sql import (
    ARCHIVE_CTES,
    FEED_CTES,
    PAYLOAD_CTES,
    parse_flag,
    parse_time_tag,
)

_FLAG_EXPRESSIONS = f"{parse_flag('xrsb_flag')} AS xrsb_flag, {parse_flag('electron_correction_flag')} AS electron_correction_flag"

DISCOVER_ARCHIVE_FILES = r"""
SELECT listing_id, sensor_id, file_names, base_url || file_names[1] AS download_url
FROM (
    SELECT *, regexp_extract_all(coalesce(html, ''), 'sci_xrsf-l2-avg1m_g[0-9]+_s[0-9]{8}_e[0-9]{8}_v[0-9-]+\.nc')
        AS file_names
    FROM listing_pages
)"""

READ_ARCHIVE_EXPORT = f"""
SELECT record_id, sensor_id, time, CASE WHEN isfinite(xrsb_flux) THEN xrsb_flux::DOUBLE END AS xrsb_flux, {_FLAG_EXPRESSIONS}
FROM flux_archive"""

MASK_FLAGGED = f"WITH {ARCHIVE_CTES} SELECT * FROM masked"

FILTER_FLAGS = f"""
WITH records AS (SELECT record_id, sensor_id, time, {_FLAG_EXPRESSIONS} FROM flux_archive)
SELECT 'clear_or_bit_4' AS selection, * FROM records WHERE xrsb_flag & 3 = 0 OR xrsb_flag & 4 <> 0
UNION ALL SELECT 'bad_measurement', * FROM records WHERE xrsb_flag & 3 <> 0
UNION ALL SELECT 'bad_correction', * FROM records WHERE electron_correction_flag & 17 <> 0"""

PARSE_FEED_PAYLOADS = f"WITH {PAYLOAD_CTES} SELECT * FROM accepted_elements"

FEED_PAYLOAD_AUDIT = f"""
WITH {PAYLOAD_CTES},
findings AS (
    SELECT payload_id, bool_or(not_object) AS not_object, bool_or(bad_flux) AS bad_flux,
        bool_or(bad_energy) AS bad_energy,
        bool_or(energy = '0.1-0.8nm' AND time_tag IS NOT NULL AND {parse_time_tag("time_tag")} IS NULL) AS bad_time,
        count(*) FILTER (energy = '0.1-0.8nm') AS in_channel
    FROM elements GROUP BY payload_id
)
SELECT payload_id, sensor_id,
    CASE WHEN items IS NULL OR not_object THEN 'malformed' WHEN len(items) = 0 THEN 'empty'
        WHEN bad_flux THEN 'bad_flux'
        WHEN bad_energy THEN 'bad_energy' WHEN bad_time THEN 'bad_time' ELSE 'ok' END AS status,
    CASE WHEN status <> 'malformed' THEN len(items) END AS record_count,
    CASE WHEN status <> 'malformed' THEN coalesce(in_channel, 0) END AS channel_count
FROM documents LEFT JOIN findings USING (payload_id)"""

SELECT_FEED_CHANNEL = (
    f"WITH {FEED_CTES} SELECT feed_record_id, sensor_id, time, xrsb_flux FROM channel"
)

FEED_QUARANTINE = f"""
SELECT feed_record_id, sensor_id, pull_id, time_tag, energy,
    coalesce(energy NOT IN ('0.05-0.4nm', '0.1-0.8nm'), true) AS bad_energy, {parse_time_tag("time_tag")} IS NULL AS bad_time
FROM flux_feed WHERE bad_energy OR bad_time"""
