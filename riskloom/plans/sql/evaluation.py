"""Reference SQL for the evaluation jobs over stored scores (DuckDB dialect).

Plain windows over whole runs state the result; the Spark jobs compute the
same numbers without a window spanning a run.
"""

SCORE_POINTS = """
clean AS (SELECT DISTINCT run_id, loan_id, y_true, y_proba FROM model_scores WHERE y_proba IS NOT NULL),
tot AS (
  SELECT run_id, CAST(sum(y_true) AS BIGINT) AS P, CAST(count(*) - sum(y_true) AS BIGINT) AS N
  FROM clean GROUP BY run_id
),
tot2 AS (SELECT * FROM tot WHERE P > 0 AND N > 0),
cnt AS (
  SELECT c.run_id, y_proba AS score, CAST(sum(y_true) AS BIGINT) AS pos, CAST(count(*) - sum(y_true) AS BIGINT) AS neg
  FROM clean c JOIN tot2 USING (run_id) GROUP BY c.run_id, y_proba
),
pts AS (
  SELECT run_id, score, pos, neg,
         sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         lead(pos) OVER v AS npos, lead(neg) OVER v AS nneg, row_number() OVER v AS rn
  FROM cnt
  WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         v AS (PARTITION BY run_id ORDER BY score DESC)
),
curve AS (
  SELECT run_id, score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp FROM pts
  WHERE rn = 1 OR npos IS NULL OR NOT (pos = npos AND neg = nneg)
  UNION ALL SELECT run_id, CAST('inf' AS DOUBLE), 0, 0 FROM tot2
),
auc AS (
  SELECT p.run_id, t.P, t.N, CAST(sum(CAST(neg AS HUGEINT) * (2 * tp - pos)) AS DOUBLE) / (2.0 * t.P * t.N) AS roc_auc
  FROM pts p JOIN tot2 t USING (run_id) GROUP BY p.run_id, t.P, t.N
),
youden AS (
  SELECT * FROM (
    SELECT c.run_id, threshold, tp, fp, P, N,
           row_number() OVER (PARTITION BY c.run_id ORDER BY CAST(tp AS HUGEINT) * N - CAST(fp AS HUGEINT) * P DESC, threshold DESC) AS k
    FROM curve c JOIN tot2 USING (run_id)
  ) WHERE k = 1
),
conf AS (SELECT run_id, threshold, tp, fp, P - tp AS fn, N - fp AS tn FROM youden)
"""


def _div(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / ({den}) END"


METRICS = ", ".join(
    [
        _div("tp + tn", "tp + fp + fn + tn") + " AS accuracy",
        _div("tp", "tp + fp") + " AS precision",
        _div("tp", "tp + fn") + " AS recall",
        _div("2 * tp", "2 * tp + fp + fn") + " AS f1",
    ]
)

ROC_CURVE_SQL = f"""WITH {SCORE_POINTS}
SELECT c.run_id, threshold, tp, fp, CAST(tp AS DOUBLE) / P AS tpr, CAST(fp AS DOUBLE) / N AS fpr
FROM curve c JOIN tot2 USING (run_id)
"""

ROC_AUC_SQL = f"""WITH {SCORE_POINTS}
SELECT run_id, P AS positives, N AS negatives, roc_auc FROM auc
"""

YOUDEN_POINT_SQL = f"""WITH {SCORE_POINTS}
SELECT run_id, threshold, tp, fp, CAST(tp AS DOUBLE) / P - CAST(fp AS DOUBLE) / N AS j FROM youden
"""

APPLY_YOUDEN_SQL = f"""WITH {SCORE_POINTS}
SELECT c.run_id, c.loan_id, c.y_true, c.y_proba, CAST(c.y_proba >= y.threshold AS INTEGER) AS predicted
FROM clean c JOIN youden y USING (run_id)
"""

CONFUSION_AT_YOUDEN_SQL = f"""WITH {SCORE_POINTS}
SELECT run_id, threshold, tp, fp, fn, tn FROM conf
"""

EVALUATE_AT_YOUDEN_SQL = f"""WITH {SCORE_POINTS}
SELECT run_id, threshold, roc_auc, {METRICS} FROM conf JOIN auc USING (run_id)
"""

ACCURACY_AT_YOUDEN_SQL = f"""WITH {SCORE_POINTS}
SELECT run_id, threshold, {_div("tp + tn", "tp + fp + fn + tn")} AS accuracy FROM conf
"""

PRECISION_AT_YOUDEN_SQL = f"""WITH {SCORE_POINTS}
SELECT run_id, threshold, {_div("tp", "tp + fp")} AS precision FROM conf
"""

RECALL_AT_YOUDEN_SQL = f"""WITH {SCORE_POINTS}
SELECT run_id, threshold, {_div("tp", "tp + fn")} AS recall FROM conf
"""

F1_AT_YOUDEN_SQL = f"""WITH {SCORE_POINTS}
SELECT run_id, threshold, {_div("2 * tp", "2 * tp + fp + fn")} AS f1 FROM conf
"""

EVALUATE_AT_HALF_SQL = f"""WITH {SCORE_POINTS},
half AS (
  SELECT run_id,
         sum(CASE WHEN score > 0.5 THEN pos ELSE 0 END) AS tp, sum(CASE WHEN score > 0.5 THEN neg ELSE 0 END) AS fp,
         sum(CASE WHEN score > 0.5 THEN 0 ELSE pos END) AS fn, sum(CASE WHEN score > 0.5 THEN 0 ELSE neg END) AS tn
  FROM cnt GROUP BY run_id
)
SELECT run_id, CAST(0.5 AS DOUBLE) AS threshold, roc_auc, {METRICS} FROM half JOIN auc USING (run_id)
"""

REPORT = """
clean AS (SELECT DISTINCT run_id, loan_id, y_true, y_proba FROM model_scores WHERE y_proba IS NOT NULL),
c AS (
  SELECT run_id,
         count(*) FILTER (WHERE y_true = 1 AND y_proba > 0.5) AS tp, count(*) FILTER (WHERE y_true = 0 AND y_proba > 0.5) AS fp,
         count(*) FILTER (WHERE y_true = 1 AND NOT y_proba > 0.5) AS fn, count(*) FILTER (WHERE y_true = 0 AND NOT y_proba > 0.5) AS tn
  FROM clean GROUP BY run_id
),
m AS (
  SELECT run_id, tp, fp, fn, tn,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0
  FROM c
),
f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
            CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            tn + fp AS s0, tp + fn AS s1, tp + fp + fn + tn AS s
  FROM m
),
report AS (
  SELECT run_id, '0' AS class_name, p0 AS precision, r0 AS recall, f0 AS f1_score, s0 AS support FROM f
  UNION ALL SELECT run_id, '1', p1, r1, f1, s1 FROM f
  UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s FROM f
  UNION ALL SELECT run_id, 'weighted avg',
         CASE WHEN s = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / s END,
         CASE WHEN s = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / s END,
         CASE WHEN s = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / s END, s FROM f
)
"""

CLASSIFICATION_REPORT_SQL = f"""WITH {REPORT}
SELECT run_id, class_name, precision, recall, f1_score, CAST(support AS BIGINT) AS support FROM report
"""

FLAT_REPORT_SQL = f"""WITH {REPORT}
SELECT run_id, 'class_' || class_name || '_precision' AS metric_key, precision AS metric_value FROM report
UNION ALL SELECT run_id, 'class_' || class_name || '_recall', recall FROM report
UNION ALL SELECT run_id, 'class_' || class_name || '_f1-score', f1_score FROM report
UNION ALL SELECT run_id, 'class_' || class_name || '_support', CAST(support AS DOUBLE) FROM report
"""

COST_OPTIMAL_SQL = f"""WITH {SCORE_POINTS},
costed AS (
  SELECT c.run_id, threshold, tp, fp, P, N, CAST(fp AS DOUBLE) * 1.0 + CAST(P - tp AS DOUBLE) * 7.0 AS cost,
         row_number() OVER (PARTITION BY c.run_id ORDER BY CAST(fp AS DOUBLE) * 1.0 + CAST(P - tp AS DOUBLE) * 7.0, threshold DESC) AS k
  FROM curve c JOIN tot2 USING (run_id)
)
SELECT run_id, threshold, tp, fp, P - tp AS fn, N - fp AS tn, cost, cost / (P + N) AS cost_per_loan FROM costed WHERE k = 1
"""

# A month's score shift is the largest gap between its distribution function and
# that of the run's first month; its cut-off comes from all earlier months.
MONTHLY_PERFORMANCE_SQL = f"""WITH
clean AS (SELECT DISTINCT run_id, loan_id, y_true, y_proba FROM model_scores WHERE y_proba IS NOT NULL AND NOT isnan(y_proba)),
dated AS (
  SELECT run_id, CAST(date_trunc('month', applied_at) AS DATE) AS month, y_true AS y, y_proba AS p
  FROM clean JOIN loan_applications USING (loan_id) WHERE applied_at IS NOT NULL
),
months AS (
  SELECT run_id, month, count(*) AS loans, avg(y) AS default_rate, avg(p) AS mean_score, sum(y) AS pos, count(*) - sum(y) AS neg,
         min(month) OVER (PARTITION BY run_id) AS first
  FROM dated GROUP BY run_id, month
),
ranked AS (
  SELECT run_id, month, y, rank() OVER (PARTITION BY run_id, month ORDER BY p) + (count(*) OVER (PARTITION BY run_id, month, p) - 1) / 2.0 AS r
  FROM dated
),
auc AS (
  SELECT run_id, month, (sum(r) FILTER (y = 1) - pos * (pos + 1) / 2.0) / (pos * neg) AS roc_auc
  FROM ranked JOIN months USING (run_id, month) WHERE pos > 0 AND neg > 0 GROUP BY run_id, month, pos, neg
),
compared AS (
  SELECT run_id, month, p, 1 AS own, 0 AS base FROM dated
  UNION ALL SELECT m.run_id, m.month, d.p, 0, 1 FROM months m JOIN dated d ON d.run_id = m.run_id AND d.month = m.first
),
shift AS (
  SELECT run_id, month, max(gap) AS score_shift FROM (
    SELECT run_id, month, abs(sum(own) OVER upto / sum(own) OVER everything - sum(base) OVER upto / sum(base) OVER everything) AS gap
    FROM compared WINDOW upto AS (PARTITION BY run_id, month ORDER BY p), everything AS (PARTITION BY run_id, month)
  ) GROUP BY run_id, month
),
earlier AS (SELECT m.run_id, m.month, d.p, d.y FROM months m JOIN dated d ON d.run_id = m.run_id AND d.month < m.month),
points AS (
  SELECT run_id, month, p, sum(y) OVER down AS tp, sum(1 - y) OVER down AS fp, sum(y) OVER everything AS P1, sum(1 - y) OVER everything AS N1
  FROM earlier WINDOW down AS (PARTITION BY run_id, month ORDER BY p DESC), everything AS (PARTITION BY run_id, month)
  UNION ALL SELECT run_id, month, CAST('inf' AS DOUBLE), 0, 0, sum(y), sum(1 - y) FROM earlier GROUP BY run_id, month
),
cut AS (
  SELECT run_id, month, p AS threshold FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, month ORDER BY tp * N1 - fp * P1 DESC, p DESC) AS k FROM points WHERE P1 > 0 AND N1 > 0
  ) WHERE k = 1
),
judged AS (
  SELECT run_id, month, threshold, sum(y) FILTER (p >= threshold) AS tp, count(*) FILTER (p >= threshold) AS hits, sum(y) AS positives
  FROM dated JOIN cut USING (run_id, month) GROUP BY run_id, month, threshold
)
SELECT run_id, month, loans, default_rate, mean_score, roc_auc, score_shift, threshold,
       CASE WHEN threshold IS NOT NULL THEN {_div("coalesce(tp, 0)", "hits")} END AS precision,
       CASE WHEN threshold IS NOT NULL THEN {_div("coalesce(tp, 0)", "positives")} END AS recall
FROM months LEFT JOIN auc USING (run_id, month) LEFT JOIN shift USING (run_id, month) LEFT JOIN judged USING (run_id, month)"""
