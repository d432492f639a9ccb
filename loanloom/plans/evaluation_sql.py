"""DuckDB SQL for the evaluation jobs."""

from __future__ import annotations

from loanloom.plans.common_sql import finite

SCORE = finite("EXT_SOURCE_2")
OUTCOME_COUNTS = """
count(*) FILTER (TARGET = 0 AND NOT refused) AS tn, count(*) FILTER (TARGET = 0 AND refused) AS fp,
count(*) FILTER (TARGET = 1 AND NOT refused) AS fn,
count(*) FILTER (TARGET = 1 AND refused) AS tp"""

_ACCURACY = "coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy"
_PRECISION = "coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score"
_RECALL = "coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score"
_F_SCORES = """coalesce(2 * tp / nullif(2 * tp + fn + fp, 0), 0) AS f1,
    coalesce(82 * tp / nullif(82 * tp + 81 * fn + fp, 0), 0) AS f9"""
_METRIC_COLUMNS = "COLUMNS('_score$|^f[19]$')"

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT {OUTCOME_COUNTS}
    FROM (SELECT TARGET, coalesce({SCORE} < 0.5, FALSE) AS refused FROM application_train)),
classes AS (
    SELECT report_line, {_PRECISION}, {_RECALL}, {_F_SCORES}, tp + fn AS support, {_ACCURACY}
    FROM (SELECT '1' AS report_line, * FROM counts
        UNION ALL SELECT '0', tp, fn, fp, tn FROM counts))
SELECT * FROM classes
UNION ALL SELECT 'macro avg', avg({_METRIC_COLUMNS}), sum(support)::BIGINT, max(accuracy) FROM classes
UNION ALL SELECT 'weighted avg', sum({_METRIC_COLUMNS} * support) / greatest(sum(support), 1),
    sum(support)::BIGINT, max(accuracy) FROM classes"""

CONFUSION_MATRIX = f"""
SELECT actual, predicted, count(TARGET) AS row_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
LEFT JOIN application_train ON actual = TARGET AND predicted = if({SCORE} < 0.5, 1, 0)
GROUP BY ALL"""

METRICS_BY_THRESHOLD = f"""
SELECT *, {_ACCURACY}, {_RECALL}, {_PRECISION}, {_F_SCORES} FROM (
    SELECT step_no::INT AS step_no, threshold, {OUTCOME_COUNTS} FROM (
        SELECT *, step_no * (1::DOUBLE / 99) AS threshold,
            coalesce(score < threshold, FALSE) AS refused
        FROM (SELECT TARGET, {SCORE} AS score, unnest(range(100)) AS step_no FROM application_train)
    ) GROUP BY 1, 2)"""

PAYMENT_FORECAST_ERRORS = """
SELECT count(*) AS row_count, avg((miss = 0)::INT) AS accuracy, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    CASE WHEN count(*) < 2 THEN NULL WHEN var_pop(AMT_PAYMENT) = 0 THEN (mae = 0)::DOUBLE
        ELSE 1 - avg(miss * miss) / var_pop(AMT_PAYMENT) END AS r2
FROM (SELECT *, AMT_PAYMENT - AMT_INSTALMENT AS miss FROM installments_payments)
WHERE isfinite(AMT_PAYMENT) AND isfinite(AMT_INSTALMENT)"""
