"""DuckDB reference queries for the jobs in :mod:`churnlab.plans.past_runs`."""

from churnlab.domain import MEASURES
from churnlab.plans.featurizing_sql import FITTED_USERS, SCALED_MEASURES

PREDICTION_METRICS = """
WITH counts AS (
    SELECT run_id,
        count(*) FILTER (label = 1 AND prediction = 1) AS tp,
        count(*) FILTER (label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (label = 1 AND prediction = 0) AS fn,
        count(*) FILTER (label = 0 AND prediction = 0) AS tn
    FROM run_scores WHERE label IN (0, 1) AND prediction IN (0, 1) GROUP BY run_id
),
rates AS (
    SELECT *, (tp + fn) / (tp + fp + fn + tn) AS q,
        coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
        coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0
    FROM counts
)
SELECT run_id, tp, fp, fn, tn,
    CASE q WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE (r1 + r0) / 2 END AS area_roc,
    CASE WHEN q = 0 THEN 0 WHEN tp + fp = 0 THEN q ELSE r1 * p1 + (1 - r1) * (p1 + q) / 2 END
        AS area_pr,
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    q * coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0)
        + (1 - q) * coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS weighted_f1,
    q * p1 + (1 - q) * p0 AS weighted_precision,
    q * r1 + (1 - q) * r0 AS weighted_recall
FROM rates
"""

# ``points``: confusion counts per run, using each distinct score as an inclusive threshold.
_CURVE_POINTS = """
ties AS (
    SELECT run_id, score, sum(label) AS pos, sum(1 - label) AS neg
    FROM run_scores WHERE label IN (0, 1) AND NOT isnan(score) GROUP BY run_id, score
),
points AS (
    SELECT run_id, score,
        sum(pos) OVER at_or_above::BIGINT AS tp, sum(neg) OVER at_or_above::BIGINT AS fp,
        sum(pos) OVER whole_run::BIGINT AS positives, sum(neg) OVER whole_run::BIGINT AS negatives
    FROM ties
    WINDOW whole_run AS (PARTITION BY run_id),
        at_or_above AS (PARTITION BY run_id ORDER BY score DESC)
)"""

RANKING_AREAS = f"""
WITH {_CURVE_POINTS},
trapezoids AS (
    SELECT run_id, positives, negatives,
        (fp - lag(fp, 1, 0) OVER curve) * (tp + lag(tp, 1, 0) OVER curve) / 2 AS under_roc,
        (tp - lag(tp, 1, 0) OVER curve)
            * (tp / (tp + fp) + coalesce(lag(tp / (tp + fp)) OVER curve, tp / (tp + fp))) / 2
            AS under_pr
    FROM points WINDOW curve AS (PARTITION BY run_id ORDER BY score DESC)
)
SELECT run_id, positives + negatives AS n, positives,
    CASE WHEN positives = 0 THEN 0 WHEN negatives = 0 THEN 1
         ELSE sum(under_roc) / positives / negatives END AS score_roc,
    CASE WHEN positives = 0 THEN 0 ELSE sum(under_pr) / positives END AS score_pr
FROM trapezoids GROUP BY run_id, positives, negatives
"""

BEST_F1_THRESHOLD = f"""
WITH {_CURVE_POINTS}
SELECT run_id, score AS threshold, tp, fp, positives - tp AS fn, negatives - fp AS tn,
    2 * tp / (tp + fp + positives) AS f1
FROM points QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, score DESC) = 1
"""

SCORE_GAINS = f"""
WITH {_CURVE_POINTS},
shares AS (
    SELECT *, (step * (positives + negatives) / 10 - (tp + fp - pos - neg)) / (pos + neg) AS taken
    FROM points JOIN ties USING (run_id, score), generate_series(1, 10) AS steps (step)
)
SELECT run_id, step::INT AS step, step / 10 AS share, min(score) AS threshold,
    sum(pos * least(taken, 1)) / nullif(positives, 0) AS recall, recall / share AS lift
FROM shares WHERE taken > 0 GROUP BY run_id, shares.step, positives
"""

SCORE_CALIBRATION = """
WITH usable AS (FROM run_scores WHERE label IN (0, 1) AND NOT isnan(score))
SELECT run_id, least(floor(score * 10), 9)::INT AS bin, count(*) AS n, avg(score) AS mean_score,
    avg(label) AS positive_share
FROM usable WHERE run_id NOT IN (SELECT run_id FROM usable WHERE score NOT BETWEEN 0 AND 1)
GROUP BY run_id, bin
"""

BEST_GRID_CELL = f"""
WITH cells AS (
    SELECT study, target, algorithm, max_bins, max_depth, count(*) AS runs,
        avg(score_pr) AS mean_area_pr
    FROM model_runs JOIN ({RANKING_AREAS}) USING (run_id) WHERE stage = 'fold' GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY study, target, algorithm
    ORDER BY round(mean_area_pr, 9) DESC, max_bins NULLS FIRST, max_depth NULLS FIRST
) = 1 AS best
FROM cells
"""

MODEL_LEADERBOARD = f"""
SELECT run_id, study, target, algorithm, coalesce(tp + fp + fn + tn, 0) AS n,
    (tp + fn) / (tp + fp + fn + tn) AS prevalence, area_pr, weighted_f1,
    row_number() OVER (
        PARTITION BY study, target ORDER BY round(area_pr, 9) DESC NULLS LAST, run_id
    )::INT AS rank
FROM model_runs LEFT JOIN ({PREDICTION_METRICS}) USING (run_id) WHERE stage = 'validation'
"""

IMPORTANT_FEATURES = """
SELECT run_id, feature, score, row_number() OVER largest_first::INT AS rank,
    list_reduce(list(score) OVER largest_first, lambda a, b: a + b) AS cumulative,
    cumulative <= 0.75 OR rank = 1 AS selected
FROM run_importances WHERE score >= 0.01 AND NOT isnan(score)
WINDOW largest_first AS (PARTITION BY run_id ORDER BY score DESC, feature)
"""

REDUCED_TRAINING_SET = f"""
WITH {FITTED_USERS},
latest AS (
    FROM model_runs
    WHERE stage = 'test' AND finished_at IS NOT NULL AND target IN ('churn', 'downgrade')
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY finished_at DESC, run_id DESC) = 1
),
kept AS (FROM latest JOIN ({IMPORTANT_FEATURES}) USING (run_id) WHERE selected)
SELECT target, user_id, feature, rank - 1 AS slot,
    CASE feature {" ".join(f"WHEN '{name}' THEN {name}_scaled" for name in MEASURES)}
        WHEN 'gender' THEN (gender IS NOT DISTINCT FROM 'M')::INT
        WHEN 'os=' || os_version THEN 1
        WHEN 'state=' || state THEN 1
        WHEN 'end_level' THEN if(target = 'churn', downgrade, 0)
        ELSE 0 END AS value,
    if(target = 'churn', churn, downgrade) AS label
FROM kept, (SELECT users.*, {SCALED_MEASURES} FROM users, fitted)
"""

RUN_DIFFERENCE_TESTS = """
WITH pairs AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b
    FROM model_runs a JOIN model_runs b USING (study, target, stage)
    WHERE stage IN ('validation', 'test') AND a.run_id < b.run_id
),
agreed AS (
    FROM (SELECT DISTINCT run_id, user_id, label, score FROM run_scores
        WHERE label IN (0, 1) AND NOT isnan(score))
    QUALIFY count(*) OVER (PARTITION BY run_id, user_id) = 1
),
shared AS (
    SELECT run_a, run_b, a.user_id, a.label, a.score AS score_a, b.score AS score_b
    FROM pairs JOIN agreed a ON a.run_id = run_a
    JOIN agreed b ON b.run_id = run_b AND b.user_id = a.user_id AND b.label = a.label
),
placed AS (
    SELECT own.run_a, own.run_b, own.user_id, own.label,
        avg(CASE WHEN own.score_a = other.score_a THEN 0.5
            ELSE ((own.score_a > other.score_a) = (own.label = 1))::INT END) AS in_a,
        avg(CASE WHEN own.score_b = other.score_b THEN 0.5
            ELSE ((own.score_b > other.score_b) = (own.label = 1))::INT END) AS in_b
    FROM shared own LEFT JOIN shared other
        ON own.run_a = other.run_a AND own.run_b = other.run_b AND own.label = 1 - other.label
    GROUP BY ALL
)
SELECT run_a, run_b, count(user_id) AS users, count(*) FILTER (label = 1) AS positives,
    avg(in_a) FILTER (label = 1) AS roc_a, avg(in_b) FILTER (label = 1) AS roc_b,
    sqrt(var_samp(in_a - in_b) FILTER (label = 1) / positives
        + var_samp(in_a - in_b) FILTER (label = 0) / (users - positives)) AS std_error
FROM pairs LEFT JOIN placed USING (run_a, run_b) GROUP BY run_a, run_b
"""
