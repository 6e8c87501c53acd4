"""DuckDB reference SQL for the holdout score queries."""

from tallyfold.plans.shared_sql import LABELLED_SCORES

_ROC_POINTS_SQL = f"""
SELECT *, fp / negatives AS fpr, tp / positives AS tpr
FROM (
    SELECT model_name, score AS threshold, hits, row_number() OVER downwards AS point_no,
        sum(hits) OVER downwards AS tp, sum(misses) OVER downwards AS fp,
        sum(hits) OVER whole AS positives, sum(misses) OVER whole AS negatives
    FROM (
        SELECT model_name, score, sum(survived) AS hits, sum(1 - survived) AS misses
        FROM ({LABELLED_SCORES}) GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY model_name),
        downwards AS (PARTITION BY model_name ORDER BY score DESC)
)
WHERE positives > 0 AND negatives > 0
"""

# Compute AUC with the rank-sum (Mann-Whitney U) formula. Tied scores share their mean rank.
ROC_AUC_BY_MODEL_SQL = f"""
SELECT model_name, positives, negatives,
    (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT model_name, count(*) FILTER (survived = 1) AS positives,
        count(*) FILTER (survived = 0) AS negatives, sum(mean_rank * survived) AS rank_sum
    FROM (
        SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
            + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mean_rank
        FROM ({LABELLED_SCORES})
    )
    GROUP BY model_name
)
"""

ROC_CURVE_POINTS_SQL = f"""
WITH points AS ({_ROC_POINTS_SQL})
SELECT model_name, point_no, threshold, fpr, tpr FROM points
UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM points
UNION ALL SELECT model_name, count(*) + 1, NULL, 1, 1 FROM points GROUP BY model_name
"""

BEST_SCORE_THRESHOLD_SQL = f"""
SELECT model_name, threshold, tpr, fpr FROM ({_ROC_POINTS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY tp * negatives - fp * positives DESC, threshold DESC
) = 1
"""

AVERAGE_PRECISION_BY_MODEL_SQL = f"""
SELECT model_name, sum(hits / positives * tp / (tp + fp)) AS average_precision,
    any_value(positives / (positives + negatives)) AS base_rate
FROM ({_ROC_POINTS_SQL}) GROUP BY model_name
"""

PROBABILITY_LOSS_BY_MODEL_SQL = f"""
SELECT model_name, -avg(ln(greatest(if(survived = 1, score, 1 - score), 1e-15))) AS log_loss,
    avg((score - survived) ** 2) AS brier_score
FROM ({LABELLED_SCORES}) GROUP BY model_name
"""

CONFUSION_METRICS_SQL = f"""
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate
FROM (
    SELECT model_name,
        count(*) FILTER (score > 0.5 AND survived = 1) AS tp,
        count(*) FILTER (score > 0.5 AND survived = 0) AS fp,
        count(*) FILTER (score <= 0.5 AND survived = 1) AS fn,
        count(*) FILTER (score <= 0.5 AND survived = 0) AS tn
    FROM ({LABELLED_SCORES}) GROUP BY model_name
)
"""

SCORE_CALIBRATION_SQL = f"""
SELECT model_name, least(floor(score * 10), 9)::INTEGER AS band, count(*) AS passenger_count,
    avg(score) AS mean_score, avg(survived) AS survival_rate
FROM ({LABELLED_SCORES}) GROUP BY ALL
"""

# A record's overall midrank minus its within-label midrank counts opposite-label records below it.
COMPARE_CLASSIFIER_PAIRS_SQL = f"""
WITH scores AS ({LABELLED_SCORES}), sides AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, passenger_id, survived,
        unnest([1, -1]) AS side, unnest([a.score, b.score]) AS score
    FROM scores a JOIN scores b USING (passenger_id, survived) WHERE a.model_name < b.model_name
), placed AS (
    SELECT *, (rank() OVER whole + count(*) OVER whole - rank() OVER own - count(*) OVER own) / 2
        AS below
    FROM sides
    WINDOW whole AS (PARTITION BY model_a, model_b, side ORDER BY score),
        own AS (PARTITION BY model_a, model_b, side, survived ORDER BY score)
), records AS (
    SELECT model_a, model_b, passenger_id, survived, sum(side * below) AS gap,
        sum(below) FILTER (side = 1) AS below_a, sum(below) FILTER (side = -1) AS below_b
    FROM placed GROUP BY ALL
)
SELECT *, (auc_a - auc_b) / nullif(std_error, 0) AS z
FROM (
    SELECT model_a, model_b,
        count(*) FILTER (survived = 1) AS positives, count(*) FILTER (survived = 0) AS negatives,
        avg(below_a) FILTER (survived = 1) / nullif(negatives, 0) AS auc_a,
        avg(below_b) FILTER (survived = 1) / nullif(negatives, 0) AS auc_b,
        sqrt(
            var_samp(gap) FILTER (survived = 1) / positives / negatives ** 2
            + var_samp(gap) FILTER (survived = 0) / negatives / positives ** 2
        ) AS std_error
    FROM records GROUP BY model_a, model_b
)
"""
