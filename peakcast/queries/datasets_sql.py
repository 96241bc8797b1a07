"""DuckDB reference SQL for the queries in ``datasets``. Approximate queries have no exact reference result."""

from peakcast.queries.shared_sql import (
    FEATURES,
    HOLDOUT_CTES,
    MEASURES,
    NINE_METRICS,
    RMSLE_BASELINE,
    render_each,
)

_FINITE_VALUE_TEMPLATE = "SELECT split_name, '{0}' AS column_name, CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE END AS v FROM split"
_VALUES_CTES = f"{HOLDOUT_CTES}, finite_values AS ({render_each(_FINITE_VALUE_TEMPLATE, MEASURES, ' UNION ALL ')})"

_FOLD_CTES = f"""{HOLDOUT_CTES},
folds(fold, val_end, length) AS (
    SELECT 0, max(time), to_microseconds(date_diff('us', min(time), max(time)) // 10)
    FROM split WHERE split_name = 'train' HAVING count(*) > 0
    UNION ALL
    SELECT fold + 1, date_trunc('minute', val_end - length) - INTERVAL 1 MINUTE, length FROM folds WHERE fold < 4
),
bounds AS (
    SELECT fold, date_trunc('minute', val_end - length) AS val_start, val_end,
        val_start - INTERVAL 1440 MINUTE AS train_end
    FROM folds
),
fold_rows AS (
    SELECT *, exp(avg(CASE WHEN fold_role = 'train' THEN ln(1 + y) END) OVER (PARTITION BY fold)) - 1 AS baseline
    FROM (
        SELECT fold, CASE WHEN time < train_end THEN 'train' ELSE 'val' END AS fold_role, y, roll_max_720 AS m
        FROM usable JOIN bounds ON time < train_end OR time BETWEEN val_start AND val_end
    )
)"""

_QUARTILE_TEMPLATE = (
    "list_sort(list(v))[floor((count(v) - 1) * 0.{0} + 0.5)::BIGINT + 1] AS q{0}"
)
DESCRIBE_FEATURES = render_each(
    f"""SELECT '{{0}}' AS column_name, count(v) AS value_count, count(*) - count(v) AS missing_count,
        avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
        {render_each(_QUARTILE_TEMPLATE, ("25", "50", "75"))}, max(v) AS max_value
    FROM (SELECT CASE WHEN isfinite({{0}}::DOUBLE) THEN {{0}}::DOUBLE END AS v FROM stored_features)""",
    MEASURES,
    " UNION ALL ",
)

COLUMN_MOMENTS = f"""
WITH {_VALUES_CTES}
SELECT split_name, column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_pop(v) AS std_population,
    stddev_samp(v) AS std_sample
FROM finite_values WHERE split_name <> 'gap' GROUP BY split_name, column_name"""

CLASS_BALANCE = """
SELECT year(time)::INTEGER AS year, month(time)::INTEGER AS month, count(*) AS row_count,
    count(*) FILTER (isfinite(max_24h_la) AND max_24h_la >= 1) AS c_rows,
    count(*) FILTER (isfinite(max_24h_la) AND max_24h_la >= 10) AS m_rows,
    count(*) FILTER (isfinite(max_24h_la) AND max_24h_la >= 100) AS x_rows,
    m_rows / row_count AS m_share, x_rows / row_count AS x_share
FROM stored_features GROUP BY 1, 2"""

HOLDOUT_SPLIT = (
    f"WITH {HOLDOUT_CTES} SELECT sensor_id, time, test_start, split_name FROM split"
)

TRAINING_MATRIX = f"""
WITH {HOLDOUT_CTES}
SELECT sensor_id, time, split_name, [{render_each("{0}::DOUBLE", FEATURES)}] AS features, y AS label FROM usable"""

WALK_FORWARD_FOLDS = f"""
WITH RECURSIVE {_FOLD_CTES}
SELECT *, (SELECT count(*) FROM stored_features WHERE time < train_end) AS train_rows,
    (SELECT count(*) FROM stored_features WHERE time BETWEEN val_start AND val_end) AS val_rows
FROM bounds"""

FOLD_BASELINES = f"""
WITH RECURSIVE {_FOLD_CTES}
SELECT fold, fold_role, count(*) AS row_count, avg(y) AS label_mean, stddev_pop(y) AS label_std, baseline,
    {RMSLE_BASELINE} AS rmsle_baseline
FROM fold_rows GROUP BY fold, fold_role, baseline"""

PERSISTENCE_BACKTEST = f"""
WITH RECURSIVE {_FOLD_CTES}
SELECT fold, count(*) AS row_count, {NINE_METRICS}
FROM (
    SELECT *, 1.1::DOUBLE AS p, avg(y) OVER (PARTITION BY fold) AS mean_y
    FROM fold_rows WHERE fold_role = 'val' AND isfinite(m) AND m > 0
)
GROUP BY fold"""

BEST_FEATURE_SPLITS = f"""
WITH {HOLDOUT_CTES},
slopes AS (
    SELECT *, pow(m, 0.9) - y * pow(m, -0.1) AS g, 0.9 * pow(m, 0.9) + 0.1 * y * pow(m, -0.1) AS h
    FROM (SELECT *, avg(y) OVER () AS m FROM usable WHERE split_name = 'train') WHERE m > 0
),
candidates AS (
    SELECT feature, threshold,
        sum(sum(g)) OVER below AS g_left, sum(sum(g)) OVER whole - g_left AS g_right,
        sum(sum(h)) OVER below AS h_left, sum(sum(h)) OVER whole - h_left AS h_right,
        (sum(count(*)) OVER below)::BIGINT AS left_rows, (sum(count(*)) OVER whole)::BIGINT - left_rows AS right_rows
    FROM ({render_each("SELECT '{0}' AS feature, {0}::DOUBLE AS threshold, g, h FROM slopes", FEATURES, " UNION ALL ")})
    GROUP BY feature, threshold
    WINDOW whole AS (PARTITION BY feature),
        below AS (PARTITION BY feature ORDER BY threshold ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT feature, threshold,
    g_left ** 2 / (h_left + 1) + g_right ** 2 / (h_right + 1)
        - (g_left + g_right) ** 2 / (h_left + h_right + 1) AS gain,
    left_rows, right_rows
FROM candidates WHERE isfinite(threshold) AND h_left >= 5 AND h_right >= 5
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY gain DESC, threshold) = 1"""
