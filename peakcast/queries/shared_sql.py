"""Shared fragments of the DuckDB reference SQL that the queries are tested against.

The SQL is deliberately simple, using sliding window frames over entire series and hard-coded constants. It shares
no logic with the Spark code. Constants ending in ``_CTES`` are comma-separated common table expressions.
"""

FEATURES = (
    "xrsb_flux",
    "lag_15",
    "lag_60",
    "lag_120",
    "lag_1440",
    "roll_max_720",
    "roll_std_720",
    "roll_mean_720",
    "deriv_1_5",
    "deriv_2_5",
    "roll_c_class_cross_720",
)
MEASURES = (FEATURES[0], "max_24h_la", *FEATURES[1:])


def render_each(template: str, names: tuple[str, ...], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def parse_flag(column: str) -> str:
    """Return SQL that truncates a flag to an integer, or yields null if the cast fails."""
    return f"try_cast(trunc({column}::DOUBLE) AS INTEGER)"


def parse_time_tag(tag: str) -> str:
    """Return SQL that parses a feed time tag as a timestamp, or yields null if it is malformed."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"
    parsed = f"try_strptime({tag}, '%Y-%m-%dT%H:%M:%SZ')"
    return f"CASE WHEN regexp_full_match({tag}, '{pattern}') AND {tag} >= '0001' THEN {parsed} END"


def feature_ctes(source: str) -> str:
    """Build the ``<source>_grid``, ``_flagged``, ``_features`` and ``_complete`` CTEs.

    ``source`` must have the columns ``sensor_id``, ``time`` and ``xrsb_flux``.
    """
    return f"""
{source}_grid AS (
    SELECT sensor_id, g.time, peak, coalesce(records, 0) AS record_count
    FROM (
        SELECT sensor_id, unnest(generate_series(date_trunc('minute', min(time)), max(time), INTERVAL 1 MINUTE)) AS time
        FROM {source} GROUP BY sensor_id
    ) g
    LEFT JOIN (
        SELECT sensor_id, date_trunc('minute', time) AS time, max(xrsb_flux) AS peak, count(*) AS records
        FROM {source} GROUP BY 1, 2
    ) USING (sensor_id, time)
),
{source}_flagged AS (
    SELECT *, x >= 1 AND lag(x) OVER (PARTITION BY sensor_id ORDER BY time) < 1 AS crossed
    FROM (
        SELECT *, last_value(peak IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY time ROWS 10 PRECEDING) AS x
        FROM {source}_grid
    )
),
{source}_features AS (
    SELECT sensor_id, time, x AS xrsb_flux,
        CASE WHEN count(x) OVER ahead >= 1152 AND count(*) OVER ahead = 1440 THEN max(x) OVER ahead END AS max_24h_la,
        lag(x, 15) OVER series AS lag_15,
        lag(x, 60) OVER series AS lag_60,
        lag(x, 120) OVER series AS lag_120,
        lag(x, 1440) OVER series AS lag_1440,
        CASE WHEN count(x) OVER behind >= 576 THEN max(x) OVER behind END AS roll_max_720,
        CASE WHEN count(x) OVER behind >= 576 THEN stddev_samp(x) OVER behind END AS roll_std_720,
        CASE WHEN count(x) OVER behind >= 576 THEN avg(x) OVER behind END AS roll_mean_720,
        x - lag(x, 5) OVER series AS deriv_1_5,
        (x - lag(x, 5) OVER series) - (lag(x, 5) OVER series - lag(x, 10) OVER series) AS deriv_2_5,
        CASE WHEN count(crossed) OVER behind >= 576 THEN (sum(crossed::INTEGER) OVER behind)::BIGINT END
            AS roll_c_class_cross_720
    FROM {source}_flagged
    WINDOW series AS (PARTITION BY sensor_id ORDER BY time),
        behind AS (PARTITION BY sensor_id ORDER BY time ROWS 719 PRECEDING),
        ahead AS (PARTITION BY sensor_id ORDER BY time ROWS BETWEEN 1 FOLLOWING AND 1440 FOLLOWING)
),
{source}_complete AS (
    SELECT *, year(time)::INTEGER AS year, month(time)::INTEGER AS month
    FROM {source}_features WHERE {render_each("{0} IS NOT NULL", MEASURES, " AND ")}
)"""


def margin_ctes(source: str) -> str:
    """Build the ``leaves`` and ``predicted`` CTEs, which require ``WITH RECURSIVE``.

    ``source`` must have the feature columns, ``row_id`` and ``model_version``.
    """
    feature_value = (
        "CASE node.feature "
        + render_each("WHEN '{0}' THEN s.{0}::DOUBLE", FEATURES, " ")
        + " END"
    )
    return f"""
tree_nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes) AS node FROM model_trees
),
walk(row_id, tree_id, round_no, place) AS (
    SELECT row_id, tree_id, round_no, 0 FROM {source} JOIN model_trees USING (model_version)
    UNION ALL
    SELECT row_id, tree_id, round_no,
        CASE WHEN coalesce(isnan({feature_value}), true) THEN node.if_missing
            WHEN {feature_value} < node.threshold THEN node.if_less ELSE node.if_not_less END
    FROM walk JOIN tree_nodes USING (tree_id, place) JOIN {source} s USING (row_id)
    WHERE node.feature IS NOT NULL
),
leaves AS (
    SELECT row_id, round_no, node.leaf AS leaf
    FROM walk JOIN tree_nodes USING (tree_id, place) WHERE node.feature IS NULL
),
predicted AS (
    SELECT s.*, run_id, tweedie_variance_power, base_score * exp(coalesce(margin, 0)) AS prediction
    FROM {source} s JOIN model_registry USING (model_version)
    LEFT JOIN (SELECT row_id, sum(leaf) AS margin FROM leaves GROUP BY row_id) USING (row_id)
)"""


def production_ctes(source: str) -> str:
    """Build ``margin_ctes`` to score the rows of ``source`` with the production model."""
    return f"""
to_score AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, ({PRODUCTION_VERSION}) AS model_version FROM {source}
), {margin_ctes("to_score")}"""


def tweedie_loss(prediction: str) -> str:
    """Return SQL for the per-row Tweedie loss, given label ``y`` and variance power ``p``."""
    return f"(-y * pow({prediction}, 1 - p) / (1 - p) + pow({prediction}, 2 - p) / (2 - p))"


def tweedie_deviance(prediction: str) -> str:
    """Return SQL for the per-row Tweedie deviance, given label ``y`` and variance power ``p``."""
    return f"2 * (pow(y, 2 - p) / ((1 - p) * (2 - p)) + {tweedie_loss(prediction)})"


def _class_scores(flare_class: str, threshold: int) -> str:
    true_pos, predicted_pos, actual_pos = (
        f"count_if({expr} >= {threshold})" for expr in ("least(y, m)", "m", "y")
    )
    return f"""
    coalesce(2 * {true_pos} / nullif({predicted_pos} + {actual_pos}, 0), 0) AS f1_{flare_class}_class,
    coalesce({true_pos} / nullif({actual_pos}, 0), 0) AS recall_{flare_class}_class,
    coalesce({true_pos} / nullif({predicted_pos}, 0), 0) AS precision_{flare_class}_class"""


# These aggregates expect the columns y (label), m (prediction), p (variance power), baseline and mean_y (group mean).
RMSLE = "sqrt(avg(pow(ln(1 + y) - ln(1 + m), 2)))"
RMSLE_BASELINE = "sqrt(avg(pow(ln(1 + y) - ln(1 + baseline), 2)))"
TWEEDIE_D2 = f"CASE WHEN min(y) < max(y) THEN 1 - avg({tweedie_deviance('m')}) / avg({tweedie_deviance('mean_y')}) END"
NINE_METRICS = f"""{RMSLE} AS rmsle, {RMSLE_BASELINE} AS rmsle_baseline,
    {_class_scores("m", 10)}, {_class_scores("x", 100)}, {TWEEDIE_D2} AS tweedie_d2"""

PRODUCTION_VERSION = "SELECT max(model_version) FROM model_registry WHERE list_contains(aliases, 'production')"
FORECAST = "prediction / 1e6 AS predicted_max_flux_24h, prediction >= 10 AS m_class_alert, model_version, run_id"

ARCHIVE_CTES = f"""
masked AS (
    SELECT record_id, sensor_id, time,
        CASE WHEN isfinite(xrsb_flux) AND coalesce({parse_flag("xrsb_flag")}, 0) & 3 = 0
            AND coalesce({parse_flag("electron_correction_flag")}, 0) & 17 = 0 THEN xrsb_flux::DOUBLE * 1e6 END AS xrsb_flux
    FROM flux_archive
)"""

FEED_CTES = f"""
channel AS (
    SELECT feed_record_id, pull_id, sensor_id, fetched_at, {parse_time_tag("time_tag")} AS time,
        CASE WHEN isfinite(flux * 1e6) THEN flux * 1e6 END AS xrsb_flux
    FROM flux_feed WHERE energy = '0.1-0.8nm' AND {parse_time_tag("time_tag")} IS NOT NULL
),
readings AS (SELECT * REPLACE (date_trunc('minute', time) AS time) FROM channel)"""

INCREMENT_CTES = f"""{FEED_CTES},
marks AS (SELECT sensor_id, max(time) AS mark FROM stored_features GROUP BY sensor_id),
new_rows AS (SELECT * FROM readings LEFT JOIN marks USING (sensor_id) WHERE mark IS NULL OR time > mark),
starts AS (SELECT sensor_id, min(time) AS first_new_time FROM new_rows GROUP BY sensor_id),
history AS (
    SELECT sensor_id, time, xrsb_flux, first_new_time FROM stored_features JOIN starts USING (sensor_id)
    WHERE time >= first_new_time - INTERVAL 1440 MINUTE
),
stacked AS (
    SELECT sensor_id, time, xrsb_flux FROM new_rows
    UNION ALL SELECT sensor_id, time, CASE WHEN isfinite(xrsb_flux) THEN xrsb_flux END FROM history
), {feature_ctes("stacked")},
appended AS (SELECT c.* FROM stacked_complete c JOIN starts USING (sensor_id) WHERE time >= first_new_time),
refreshed_snapshot AS (
    SELECT *, true AS refreshed FROM stacked_features QUALIFY time = max(time) OVER (PARTITION BY sensor_id)
    UNION ALL SELECT *, false FROM online_features ANTI JOIN starts USING (sensor_id)
)"""

HOLDOUT_CTES = """
split AS (
    SELECT *, CASE WHEN time >= test_start THEN 'test'
        WHEN time < test_start - INTERVAL 1440 MINUTE THEN 'train' ELSE 'gap' END AS split_name
    FROM (
        SELECT *, (
            SELECT date_trunc('minute', max(time) - to_microseconds(date_diff('us', min(time), max(time)) // 5))
            FROM stored_features
        ) AS test_start
        FROM stored_features
    )
),
usable AS (SELECT *, max_24h_la AS y FROM split WHERE split_name <> 'gap' AND isfinite(max_24h_la) AND max_24h_la >= 0),
test_rows AS (SELECT * FROM usable WHERE split_name = 'test')"""

PAYLOAD_CTES = """
documents AS (
    SELECT payload_id, sensor_id,
        CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'ARRAY', payload -> '$[*]', NULL) END AS items
    FROM feed_payloads
),
elements AS (
    SELECT payload_id, sensor_id, record_no, json_type(item) <> 'OBJECT' AS not_object,
        item ->> '$.time_tag' AS time_tag, try_cast(item ->> '$.flux' AS DOUBLE) AS flux, item ->> '$.energy' AS energy,
        json_type(item, '$.flux') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT') AS bad_flux,
        (item ->> '$.energy') NOT IN ('0.05-0.4nm', '0.1-0.8nm') AS bad_energy,
        json_type(item, '$.time_tag') NOT IN ('NULL', 'VARCHAR') AS tag_not_text
    FROM (SELECT *, (generate_subscripts(items, 1) - 1)::INTEGER AS record_no, unnest(items) AS item FROM documents)
),
accepted_elements AS (
    SELECT payload_id, record_no, sensor_id, time_tag, flux, energy FROM elements
    WHERE payload_id NOT IN (SELECT payload_id FROM elements WHERE not_object OR bad_flux OR bad_energy OR tag_not_text)
)"""

_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_REQUEST_FIELD = (
    f"CASE WHEN regexp_full_match(fields ->> '$.{{0}}', '{_NUMBER_PATTERN}') "
    "AND isfinite(try_cast(fields ->> '$.{0}' AS DOUBLE)) "
    "THEN (fields ->> '$.{0}')::DOUBLE END AS {0}"
)
REQUEST_CTES = f"""
request_numbers AS (
    SELECT request_id, received_at, {render_each(_REQUEST_FIELD, FEATURES)}
    FROM (SELECT DISTINCT request_id, received_at, if(json_valid(body), body, NULL) AS fields FROM forecast_requests)
),
checked AS (
    SELECT *, list_filter([{render_each("CASE WHEN {0} IS NULL THEN '{0}' END", FEATURES)}], lambda name: name IS NOT NULL)
        AS bad_fields
    FROM (
        SELECT request_id, received_at, {render_each("{0} * 1e6 AS {0}", FEATURES[:-1])},
            CASE WHEN roll_c_class_cross_720 % 1 = 0 THEN roll_c_class_cross_720 END AS roll_c_class_cross_720
        FROM request_numbers
    )
),
valid_requests AS (SELECT * FROM checked WHERE len(bad_fields) = 0)"""
