"""DuckDB reference SQL for the queries in ``evaluation``."""

from peakcast.queries.shared_sql import (
    NINE_METRICS,
    RMSLE,
    RMSLE_BASELINE,
    TWEEDIE_D2,
    tweedie_deviance,
    tweedie_loss,
)

_SCORED_CTES = """
usable AS (
    SELECT eval_id, split_name, max_24h_la AS y, prediction AS m, 1.1::DOUBLE AS p FROM prediction_log
    WHERE isfinite(max_24h_la) AND max_24h_la >= 0 AND isfinite(prediction) AND prediction > 0
),
baselines AS (SELECT eval_id, exp(avg(ln(1 + y))) - 1 AS baseline FROM usable WHERE split_name = 'train' GROUP BY 1),
scored AS (
    SELECT *, avg(y) OVER (PARTITION BY eval_id, split_name) AS mean_y FROM usable LEFT JOIN baselines USING (eval_id)
)"""

RMSLE_VS_BASELINE = f"""
WITH {_SCORED_CTES}
SELECT eval_id, split_name, coalesce(used, 0) AS row_count, logged - row_count AS skipped_rows, rmsle, baseline,
    rmsle_baseline
FROM (SELECT eval_id, split_name, count(*) AS logged FROM prediction_log GROUP BY 1, 2)
LEFT JOIN baselines USING (eval_id)
LEFT JOIN (
    SELECT eval_id, split_name, count(*) AS used, {RMSLE} AS rmsle, {RMSLE_BASELINE} AS rmsle_baseline
    FROM scored GROUP BY 1, 2
) USING (eval_id, split_name)"""

THRESHOLD_SCORES = f"""
WITH {_SCORED_CTES}
SELECT eval_id, split_name, flare_class,
    count(*) FILTER (y >= level AND m >= level) AS tp, count(*) FILTER (y < level AND m >= level) AS fp,
    count(*) FILTER (y >= level AND m < level) AS fn, count(*) FILTER (y < level AND m < level) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM (SELECT *, unnest(['M', 'X']) AS flare_class, unnest([10, 100]) AS level FROM scored)
GROUP BY eval_id, split_name, flare_class"""

TWEEDIE_SCORES = f"""
WITH {_SCORED_CTES}
SELECT eval_id, split_name, avg({tweedie_loss("m")}) AS mean_loss,
    coalesce(mean_loss / nullif(avg(y), 0), 0) AS relative_loss, avg({tweedie_deviance("m")}) AS mean_deviance,
    {TWEEDIE_D2} AS tweedie_d2
FROM scored GROUP BY eval_id, split_name"""

METRIC_REPORT = f"""
WITH {_SCORED_CTES}
SELECT eval_id, split_name, count(*) AS row_count, {NINE_METRICS} FROM scored GROUP BY eval_id, split_name"""

FOLD_SUMMARY = """
WITH fits AS (SELECT DISTINCT fit_id, study_id, trial, COLUMNS('^(val_|train_|boost_)')::DOUBLE FROM fold_results),
scores AS (
    SELECT study_id, trial, metric, CASE WHEN isfinite(score) THEN score END AS v
    FROM fits UNPIVOT INCLUDE NULLS (score FOR metric IN (COLUMNS('^(val_|train_|boost_)')))
)
SELECT study_id, trial, metric, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value
FROM scores GROUP BY study_id, trial, metric"""

BEST_TRIAL = """
SELECT study_id, trial, score AS val_rmsle, unnest(chosen), trunc(rounds)::INTEGER AS boost_rounds
FROM (
    SELECT study_id, trial, avg(val_rmsle) AS score, arg_min(params, fit_id) AS chosen, avg(boost_rounds) AS rounds
    FROM (SELECT DISTINCT * FROM fold_results)
    GROUP BY study_id, trial
    HAVING list_has_all(list(fold), [0, 1, 2, 3, 4]) AND bool_and(coalesce(isfinite(val_rmsle), false))
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY round(score, 12), trial) = 1
)"""

EARLY_STOP = """
WITH RECURSIVE points AS (
    SELECT curve_id, round_no, min(val_loss) AS loss FROM loss_curves
    WHERE round_no BETWEEN 0 AND 1999 AND isfinite(val_loss) GROUP BY curve_id, round_no
),
bests(curve_id, round_no, loss) AS (
    SELECT curve_id, min(round_no), arg_min(loss, round_no) FROM points GROUP BY curve_id
    UNION ALL
    SELECT p.curve_id, min(p.round_no), arg_min(p.loss, p.round_no)
    FROM bests b JOIN points p
        ON p.curve_id = b.curve_id AND p.round_no BETWEEN b.round_no + 1 AND b.round_no + 50 AND p.loss < b.loss
    GROUP BY p.curve_id
)
SELECT curve_id, best_round, best_loss, least(best_round + 50, last_round) AS stop_round,
    stop_round = best_round + 50 AS stopped_early
FROM (SELECT curve_id, max(round_no) AS best_round, min(loss) AS best_loss FROM bests GROUP BY curve_id)
JOIN (SELECT curve_id, max(round_no) AS last_round FROM points GROUP BY curve_id) USING (curve_id)"""
