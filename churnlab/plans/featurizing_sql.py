"""DuckDB reference queries for :mod:`churnlab.plans.featurizing`."""

from churnlab import domain
from churnlab.plans.shared_sql import LABELLED_LOG, MEASURES

_USER_TABLE = f"""
WITH {LABELLED_LOG}
SELECT * FROM (SELECT user_id, {MEASURES} FROM members GROUP BY user_id)
JOIN (
    SELECT user_id, churn, downgrade, gender, model_version AS os_version, model_state AS state
    FROM labelled WHERE is_first
) USING (user_id)
"""

_IQR_COLUMNS = ", ".join(
    f"quantile_disc({name}, 0.75) - quantile_disc({name}, 0.25) AS {name}_range"
    for name in domain.MEASURES
)

# CTEs: ``users`` has one row per user; ``fitted`` is a single row of their IQRs and categories.
FITTED_USERS = f"""
users AS ({_USER_TABLE}),
fitted AS (
    SELECT {_IQR_COLUMNS},
        coalesce(list_sort(list_distinct(list(os_version))), []) AS systems,
        coalesce(list_sort(list_distinct(list(state))), []) AS states
    FROM users
)"""

SCALED_MEASURES = ", ".join(
    f"coalesce({name} / nullif({name}_range, 0), 0) AS {name}_scaled"
    for name in domain.MEASURES
)

_OS_FLAGS = "[(known IS NOT DISTINCT FROM os_version)::INT FOR known IN systems]"
_STATE_FLAGS = "[(known IS NOT DISTINCT FROM state)::INT FOR known IN states]"
_FLAGS = f"[(gender IS NOT DISTINCT FROM 'M')::INT] || {_OS_FLAGS} || {_STATE_FLAGS}"

PAGE_COUNTS = f"""
WITH {LABELLED_LOG},
matrix AS (
    SELECT user_id, list(coalesce(visits, 0) ORDER BY page) AS counts
    FROM (FROM (SELECT DISTINCT user_id FROM members), (SELECT DISTINCT page FROM members))
    LEFT JOIN (SELECT user_id, page, count(*) AS visits FROM members GROUP BY ALL)
        USING (user_id, page)
    GROUP BY user_id
)
SELECT * EXCLUDE (hours, tenure_days)
FROM (SELECT user_id, {MEASURES} FROM members GROUP BY user_id) JOIN matrix USING (user_id)
"""

USER_MEASURES = (
    f"WITH {LABELLED_LOG} SELECT user_id, {MEASURES} FROM members GROUP BY user_id"
)

SCALED_USER_MEASURES = (
    f"WITH {FITTED_USERS} SELECT user_id, {SCALED_MEASURES} FROM users, fitted"
)

CATEGORICAL_FEATURES = f"""
WITH {FITTED_USERS}
SELECT user_id, CASE gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END AS gender, os_version, state,
    {_OS_FLAGS} AS os_flags, {_STATE_FLAGS} AS state_flags, downgrade AS end_level
FROM users, fitted
"""

CHURN_TRAINING_SET = f"""
WITH {FITTED_USERS}
SELECT user_id, churn AS label, {SCALED_MEASURES}, {_FLAGS} || [downgrade] AS flags FROM users, fitted
"""

DOWNGRADE_TRAINING_SET = f"""
WITH {FITTED_USERS}
SELECT user_id, downgrade AS label, {SCALED_MEASURES}, {_FLAGS} AS flags FROM users, fitted
"""

ENCODE_NEW_USERS = f"""
WITH {FITTED_USERS},
delivered AS ({_USER_TABLE.replace("activity_log", "activity_updates")})
SELECT user_id, {SCALED_MEASURES}, {_FLAGS} || [downgrade] AS flags,
    os_version IS NOT NULL AND NOT list_contains(systems, os_version) AS unseen_os,
    state IS NOT NULL AND NOT list_contains(states, state) AS unseen_state
FROM delivered, fitted WHERE user_id NOT IN (SELECT user_id FROM users)
"""

USER_HABITS = f"""
WITH {LABELLED_LOG},
spaced AS (
    SELECT *, moment::DATE - lag(moment::DATE) OVER (PARTITION BY user_id ORDER BY ts) AS step
    FROM parsed
),
totals AS (
    SELECT user_id, {MEASURES}, count(DISTINCT session_id) AS sessions,
        count(DISTINCT moment::DATE) AS active_days,
        greatest(max(step) - 1, 0) AS longest_break_days,
        count(*) FILTER (level = 'paid') / count(*) AS paid_share
    FROM spaced GROUP BY user_id
)
SELECT user_id, sessions, active_days, longest_break_days,
    coalesce(hours / nullif(sessions, 0), 0) AS hours_per_session,
    coalesce(thumbs_down / nullif(thumbs_down + thumbs_up, 0), 0) AS thumbs_down_share, paid_share
FROM totals
"""

_QUARTILE_BINS = ", ".join(f"""CASE
        WHEN round({name}, 9) <= (SELECT round(quantile_disc({name}, 0.25), 9) FROM users)
            THEN 'low'
        WHEN round({name}, 9) <= (SELECT round(quantile_disc({name}, 0.75), 9) FROM users)
            THEN 'middle'
        ELSE 'high' END AS {name}""" for name in domain.MEASURES)

# ``segments``: one row per feature and ``population`` row, binned by the quartiles of ``users``.
_SEGMENTS = f"""
banded AS (SELECT * REPLACE ({_QUARTILE_BINS}) FROM population),
segments AS (
    FROM banded UNPIVOT INCLUDE NULLS (
        segment FOR feature IN ({", ".join(domain.MEASURES)}, gender, os_version, state)
    )
)"""

SEGMENT_OUTCOME_RATES = f"""
WITH users AS ({_USER_TABLE}),
population AS (FROM users UNPIVOT (label FOR target IN (churn, downgrade))),
{_SEGMENTS},
rates AS (
    SELECT target, feature, segment, count(*) AS n, sum(label)::BIGINT AS positives,
        avg(label) AS rate, 1.96::DOUBLE ** 2 / n AS k,
        sqrt(k * rate * (1 - rate) + k * k / 4) AS reach
    FROM segments WHERE segment IS NOT NULL GROUP BY target, feature, segment
)
SELECT target, feature, segment, n AS users, positives, rate,
    (rate + k / 2 - reach) / (1 + k) AS rate_low, (rate + k / 2 + reach) / (1 + k) AS rate_high
FROM rates
"""

# DuckDB cannot reproduce the train split, so compare all earlier users with all current users.
DRIFT_OF_ALL_USERS = f"""
WITH users AS ({_USER_TABLE}),
current_log AS (
    FROM activity_log UNION FROM activity_updates ANTI JOIN activity_log USING (event_id)
),
population AS (
    SELECT *, false AS is_current FROM users
    UNION ALL
    SELECT *, true FROM ({_USER_TABLE.replace("activity_log", "current_log")})
),
{_SEGMENTS},
sizes AS (
    SELECT feature, count(*) FILTER (NOT is_current) AS earlier,
        count(*) FILTER (is_current) AS later
    FROM segments GROUP BY feature, segment
),
shares AS (
    SELECT *, (earlier + 0.5) / sum(earlier + 0.5) OVER (PARTITION BY feature) AS p,
        (later + 0.5) / sum(later + 0.5) OVER (PARTITION BY feature) AS q
    FROM sizes
)
SELECT feature, sum(earlier)::BIGINT AS earlier_users, sum(later)::BIGINT AS current_users,
    sum(if(earlier = 0, later, 0))::BIGINT AS unseen_users,
    sum((q - p) * ln(q / p)) AS stability_index, stability_index >= 0.1 AS drifted
FROM shares GROUP BY feature
"""

_SLOTS = ", ".join(f"('{name}', {name}_scaled)" for name in domain.MEASURES)

FEATURE_LABEL_CORRELATIONS = f"""
WITH {FITTED_USERS},
encoded AS (SELECT *, {SCALED_MEASURES} FROM users, fitted),
entries AS (
    SELECT churn, downgrade, feature, x FROM encoded, LATERAL (
        FROM (VALUES {_SLOTS}, ('gender', (gender IS NOT DISTINCT FROM 'M')::INT),
            ('end_level', downgrade))
        UNION ALL
        SELECT 'os=' || v, (os_version IS NOT DISTINCT FROM v)::INT FROM unnest(systems) t(v)
        UNION ALL
        SELECT 'state=' || v, (state IS NOT DISTINCT FROM v)::INT FROM unnest(states) t(v)
    ) slots(feature, x)
)
SELECT target, feature, avg(x) FILTER (label = 1) AS mean_positive,
    avg(x) FILTER (label = 0) AS mean_negative,
    CASE WHEN min(x) < max(x) AND min(label) < max(label) THEN corr(x, label) END AS correlation
FROM entries UNPIVOT (label FOR target IN (churn, downgrade)) GROUP BY target, feature
"""
