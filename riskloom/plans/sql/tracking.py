"""Reference SQL for the tracker and stored-margin jobs (DuckDB dialect)."""

from riskloom.plans.sql.evaluation import METRICS, SCORE_POINTS

CURRENT = """
cur AS (
  SELECT * FROM (
    SELECT run_id, metric_key, metric_value, logged_at,
           row_number() OVER (PARTITION BY run_id, metric_key ORDER BY step DESC, logged_at DESC, metric_value DESC) AS k,
           count(*) OVER (PARTITION BY run_id, metric_key) AS log_count
    FROM tracked_metrics
  ) WHERE k = 1
)
"""

RUN_METRICS_SQL = f"""WITH {CURRENT}
SELECT c.run_id, r.experiment, r.run_name, c.metric_key, c.metric_value, c.logged_at, c.log_count
FROM cur c JOIN tracked_runs r USING (run_id)
"""

STREAMED_RUN_METRICS_SQL = f"""WITH {CURRENT}
SELECT c.run_id, r.experiment, r.run_name, c.metric_key, c.metric_value, c.logged_at
FROM cur c JOIN tracked_runs r USING (run_id)
"""

RUN_PARAMS_SQL = """
SELECT DISTINCT p.run_id, r.experiment, r.run_name, p.param_key, p.param_value
FROM tracked_params p JOIN tracked_runs r USING (run_id)
"""

RUN_OVERVIEW_SQL = f"""WITH {CURRENT},
pc AS (SELECT run_id, count(DISTINCT param_key) AS param_count FROM tracked_params GROUP BY run_id),
mc AS (
  SELECT run_id, count(*) AS metric_count,
         coalesce(max(metric_value) FILTER (WHERE metric_key = 'roc_auc'),
                  max(metric_value) FILTER (WHERE metric_key = 'roc_auc_optimal')) AS roc_auc
  FROM cur GROUP BY run_id
)
SELECT r.run_id, r.experiment, r.model_name, r.run_status,
       (epoch_us(r.end_time) - epoch_us(r.start_time)) / 1e6 AS duration_seconds,
       CAST(coalesce(pc.param_count, 0) AS BIGINT) AS param_count,
       CAST(coalesce(mc.metric_count, 0) AS BIGINT) AS metric_count,
       mc.roc_auc
FROM tracked_runs r LEFT JOIN pc USING (run_id) LEFT JOIN mc USING (run_id)
"""

LATEST = """
latest AS (
  SELECT model_name, run_id FROM (
    SELECT model_name, run_id, row_number() OVER (PARTITION BY model_name ORDER BY end_time DESC, run_id DESC) AS k
    FROM tracked_runs WHERE run_status = 'FINISHED'
  ) WHERE k = 1
)
"""

SUMMARY_SQL = f"""WITH {CURRENT}, {LATEST},
w AS (
  SELECT run_id,
    max(metric_value) FILTER (WHERE metric_key = 'roc_auc') AS roc_auc_d,
    max(metric_value) FILTER (WHERE metric_key = 'accuracy') AS accuracy_d,
    max(metric_value) FILTER (WHERE metric_key = 'precision') AS precision_d,
    max(metric_value) FILTER (WHERE metric_key = 'recall') AS recall_d,
    max(metric_value) FILTER (WHERE metric_key = 'f1_score') AS f1_d,
    max(metric_value) FILTER (WHERE metric_key = 'optimal_threshold') AS threshold_o,
    max(metric_value) FILTER (WHERE metric_key = 'roc_auc_optimal') AS roc_auc_o,
    max(metric_value) FILTER (WHERE metric_key = 'accuracy_optimal') AS accuracy_o,
    max(metric_value) FILTER (WHERE metric_key = 'precision_optimal') AS precision_o,
    max(metric_value) FILTER (WHERE metric_key = 'recall_optimal') AS recall_o,
    max(metric_value) FILTER (WHERE metric_key = 'f1_score_optimal') AS f1_o
  FROM cur GROUP BY run_id
),
s AS (
  SELECT l.model_name, l.run_id, l.model_name IN ('LogisticRegression', 'LinearDiscriminantAnalysis') AS d, w.*
  FROM latest l LEFT JOIN w USING (run_id)
)
SELECT model_name, run_id,
       CASE WHEN d THEN 'default' ELSE 'optimal_youden' END AS threshold_method,
       CASE WHEN d THEN CAST(0.5 AS DOUBLE) ELSE threshold_o END AS threshold,
       CASE WHEN d THEN roc_auc_d ELSE roc_auc_o END AS roc_auc,
       CASE WHEN d THEN accuracy_d ELSE accuracy_o END AS accuracy,
       CASE WHEN d THEN precision_d ELSE precision_o END AS precision,
       CASE WHEN d THEN recall_d ELSE recall_o END AS recall,
       CASE WHEN d THEN f1_d ELSE f1_o END AS f1
FROM s
"""

COMPARE_MODELS_SQL = f"""
WITH summary AS ({SUMMARY_SQL})
SELECT model_name, run_id, threshold_method, roc_auc, f1,
       CAST(rank() OVER (ORDER BY roc_auc DESC NULLS LAST) AS INTEGER) AS auc_rank
FROM summary
"""

PARAM_CHANGES_SQL = """
WITH rp AS (SELECT DISTINCT p.run_id, r.experiment, p.param_key, p.param_value FROM tracked_params p JOIN tracked_runs r USING (run_id)),
v AS (SELECT experiment, param_key, param_value, count(DISTINCT run_id) AS run_count FROM rp GROUP BY ALL),
k AS (SELECT experiment, param_key FROM v GROUP BY ALL HAVING count(*) >= 2)
SELECT v.experiment, v.param_key, v.param_value, CAST(v.run_count AS BIGINT) AS run_count FROM v JOIN k USING (experiment, param_key)
"""

AUDIT_LOGGED_AUC_SQL = f"""WITH {SCORE_POINTS}, {CURRENT},
logged AS (
  SELECT run_id, coalesce(max(metric_value) FILTER (WHERE metric_key = 'roc_auc'),
                          max(metric_value) FILTER (WHERE metric_key = 'roc_auc_optimal')) AS logged_auc
  FROM cur GROUP BY run_id
)
SELECT r.run_id, r.model_name, r.run_status, l.logged_auc, a.roc_auc AS recomputed_auc, l.logged_auc - a.roc_auc AS difference
FROM tracked_runs r JOIN auc a USING (run_id) LEFT JOIN logged l USING (run_id)
"""

LATEST_RUN_EVALUATION_SQL = f"""WITH {SCORE_POINTS}, {LATEST},
opt AS (SELECT run_id, threshold, roc_auc, {METRICS} FROM conf JOIN auc USING (run_id))
SELECT l.model_name, l.run_id, threshold, roc_auc, accuracy, precision, recall, f1 FROM latest l JOIN opt USING (run_id)
"""

CURVE = """
n AS (SELECT run_id, sum(CASE WHEN y_true = 0 THEN 1 ELSE 0 END) AS n0, sum(y_true) AS n1 FROM staged_margins GROUP BY run_id),
e AS (
  SELECT s.run_id, s.y_true, r.model_name, unnest(s.margins) AS m, unnest(generate_series(1, len(s.margins))) AS round
  FROM staged_margins s LEFT JOIN tracked_runs r USING (run_id)
),
curve AS (
  SELECT e.run_id, CAST(round AS INTEGER) AS round,
         sum(w * (ln(1 + exp(-abs(md))) + greatest(md, 0) - y_true * md)) / sum(w) AS logloss
  FROM (
    SELECT e.*, CAST(e.m AS DOUBLE) AS md,
           CASE WHEN model_name = 'CatBoost_Optimal'
                THEN CASE WHEN y_true = 1 THEN greatest(n0, n1) / n1 ELSE greatest(n0, n1) / n0 END
                ELSE 1.0 END AS w
    FROM e JOIN n USING (run_id)
  ) e GROUP BY e.run_id, round
)
"""

LOGLOSS_CURVE_SQL = f"""WITH {CURVE}
SELECT run_id, round, logloss FROM curve
"""

EARLY_STOPPING_SQL = f"""WITH {CURVE},
c AS (SELECT * FROM curve WHERE run_id IN (SELECT run_id FROM tracked_runs WHERE model_name = 'CatBoost_Optimal')),
b AS (
  SELECT *, min(logloss) OVER (PARTITION BY run_id ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
  FROM c
),
i AS (
  SELECT *, max(CASE WHEN best_before IS NULL OR logloss < best_before THEN round END)
              OVER (PARTITION BY run_id ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_imp
  FROM b
),
s AS (SELECT run_id, max(round) AS avail, min(CASE WHEN round - last_imp >= 50 THEN round END) AS stop FROM i GROUP BY run_id)
SELECT s.run_id, CAST(s.avail AS INTEGER) AS rounds_available, CAST(coalesce(s.stop, s.avail) AS INTEGER) AS stopped_after,
       CAST(i.last_imp AS INTEGER) AS best_round, i2.logloss AS best_logloss
FROM s JOIN i ON i.run_id = s.run_id AND i.round = coalesce(s.stop, s.avail)
JOIN i i2 ON i2.run_id = s.run_id AND i2.round = i.last_imp
"""
