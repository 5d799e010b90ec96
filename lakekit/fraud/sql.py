"""What the exact fraud queries return, stated in DuckDB's SQL. The tests compare the two."""

_FEATURES = """
    amount hour_of_day account_age_days orders_24h distance_km failed_logins merchant_risk
    new_device session_ms fee_rate
""".split()

_IMPUTED_COLUMNS = ", ".join(
    f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, 0) AS {name}" for name in _FEATURES
)

_SCALED_COLUMNS = ", ".join(
    f"""CASE WHEN (SELECT count(DISTINCT {name}) FROM train) > 1
             THEN ({name} - (SELECT avg({name}) FROM train))
                  / (SELECT stddev_pop({name}) FROM train)
             ELSE {name} - (SELECT min({name}) FROM train) END AS {name}"""
    for name in _FEATURES
)

_SCORED = """(
    SELECT run_id, is_fraud, score, (score > 0.5)::INT AS prediction
    FROM holdout_scores WHERE is_fraud IN (0, 1) AND NOT isnan(score))"""

TRAINING_ROWS = f"""
SELECT transaction_id, _valid_from, is_fraud, {_IMPUTED_COLUMNS}
FROM transactions_features
WHERE _is_current AND is_fraud IN (0, 1)
"""

SCALED_FEATURES = f"""
WITH divided AS (
    SELECT *, if(sha256(transaction_id || ':42') < '33333333', 'test', 'train') AS split
    FROM ({TRAINING_ROWS})
), train AS (FROM divided WHERE split = 'train')
SELECT transaction_id, _valid_from, is_fraud, split, {_SCALED_COLUMNS} FROM divided
"""

RUN_CLASS_REPORTS = f"""
SELECT run_id, label, count(*) FILTER (is_fraud = label) AS support,
       count(*) FILTER (prediction = label) AS predicted,
       count(*) FILTER (is_fraud = prediction) AS correct,
       correct / greatest(predicted, 1) AS precision, correct / greatest(support, 1) AS recall,
       2 * correct / (predicted + support) AS f1
FROM (SELECT *, unnest(list_distinct([is_fraud, prediction])) AS label FROM {_SCORED})
GROUP BY run_id, label
"""

RUN_METRICS = f"""
SELECT run_id, sum(support)::BIGINT AS row_count, sum(correct) / row_count AS accuracy,
       sum(precision * support) / row_count AS weighted_precision,
       sum(recall * support) / row_count AS weighted_recall,
       sum(f1 * support) / row_count AS weighted_f1
FROM ({RUN_CLASS_REPORTS})
GROUP BY run_id
"""

RUN_ROC_AUC = f"""
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM {_SCORED} WINDOW by_score AS (PARTITION BY run_id ORDER BY score)
)
SELECT run_id, count(*) FILTER (is_fraud = 1) AS positives, count(*) - positives AS negatives,
       (sum(mean_rank * is_fraud) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc
FROM ranked
GROUP BY run_id
"""
