"""DuckDB reference queries for the jobs in :mod:`churnlab.plans.subscriptions`."""

from churnlab.plans.shared_sql import LABELLED_LOG, MEASURES

SUBSCRIPTION_SPAN = f"""
WITH {LABELLED_LOG}
SELECT user_id, min(registration) AS start_ms, max(ts) AS end_ms,
    (end_ms - start_ms) / 86400000 AS tenure_days
FROM members GROUP BY user_id
"""

TRANSITION_EVENTS = f"""
WITH {LABELLED_LOG}
SELECT event_id, user_id, ts, page, level,
    dense_rank() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS step,
    dense_rank() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) = 1 AS is_last
FROM members WHERE page IN ('Submit Upgrade', 'Submit Downgrade')
"""

LEVEL_PERIODS = f"""
WITH {LABELLED_LOG},
switches AS (
    SELECT *,
        level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts, event_id)
            AS switched
    FROM members WHERE level IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (switched) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS period_no
    FROM switches
)
SELECT user_id, period_no, level, min(ts) AS from_ts,
    lead(min(ts)) OVER (PARTITION BY user_id ORDER BY period_no) AS to_ts, count(*) AS events
FROM numbered GROUP BY user_id, period_no, level
"""

CHURN_AFTER_DOWNGRADE = f"""
WITH {LABELLED_LOG},
cancellations AS (
    FROM members WHERE page = 'Cancellation Confirmation'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) = 1
)
SELECT c.user_id, a.level AS start_level, c.ts AS cancel_ts, c.level AS cancel_level,
    max(d.ts) AS downgrade_ts, (c.ts - max(d.ts)) / 86400000 AS days_between
FROM cancellations c
JOIN labelled a ON a.user_id = c.user_id AND a.is_first
LEFT JOIN members d ON d.user_id = c.user_id AND d.page = 'Submit Downgrade'
    AND (d.ts, d.event_id) < (c.ts, c.event_id)
GROUP BY c.user_id, a.level, c.ts, c.level
"""

DAILY_SUBSCRIPTION_MOVES = f"""
WITH {LABELLED_LOG},
days AS (
    SELECT moment::DATE AS event_date, count(DISTINCT user_id) AS active_users,
        count(DISTINCT user_id) FILTER (page = 'Submit Upgrade') AS upgraders,
        count(DISTINCT user_id) FILTER (page = 'Submit Downgrade') AS downgraders,
        count(DISTINCT user_id) FILTER (page = 'Cancellation Confirmation') AS cancellers
    FROM parsed GROUP BY ALL
),
standings AS (
    SELECT event_date, page = 'Submit Upgrade'
        OR level = 'paid' AND page NOT IN ('Submit Downgrade', 'Cancellation Confirmation') AS pays
    FROM days JOIN parsed ON moment::DATE <= event_date
    QUALIFY row_number() OVER (PARTITION BY event_date, user_id ORDER BY ts DESC, event_id DESC) = 1
)
SELECT * FROM days
JOIN (SELECT event_date, count(*) FILTER (pays) AS paying_users FROM standings GROUP BY ALL)
    USING (event_date)
"""

WEEKLY_USER_SNAPSHOTS = f"""
WITH {LABELLED_LOG},
weeks AS (SELECT DISTINCT user_id, date_trunc('week', moment)::DATE AS week_start FROM parsed),
cancellations AS (
    SELECT user_id, min(moment) AS cancelled_at
    FROM parsed WHERE page = 'Cancellation Confirmation' GROUP BY user_id
)
SELECT user_id, week_start, {MEASURES},
    CASE WHEN cancelled_at < week_start + 21 THEN 1
         WHEN week_start + 21 > (SELECT max(moment) FROM parsed) THEN NULL
         ELSE 0 END AS cancels_soon
FROM weeks JOIN parsed USING (user_id) LEFT JOIN cancellations USING (user_id)
WHERE moment < week_start + 7 AND (cancelled_at IS NULL OR cancelled_at >= week_start + 7)
GROUP BY user_id, week_start, cancelled_at
"""

SIGNUP_RETENTION = f"""
WITH {LABELLED_LOG},
signups AS (
    SELECT user_id, date_trunc('week', make_timestamp(min(registration) * 1000))::DATE
        AS signup_week
    FROM members WHERE registration IS NOT NULL GROUP BY user_id
),
cohorts AS (SELECT *, count(*) OVER (PARTITION BY signup_week) AS cohort_users FROM signups)
SELECT signup_week, ((date_trunc('week', moment)::DATE - signup_week) // 7)::INT AS week_no,
    cohort_users, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (page = 'Cancellation Confirmation') AS cancellers,
    active_users / cohort_users AS active_share
FROM parsed JOIN cohorts USING (user_id)
WHERE week_no >= 0 GROUP BY signup_week, week_no, cohort_users
"""

DECISION_FUNNELS = f"""
WITH {LABELLED_LOG},
decisions (decision, offer, submission) AS (
    VALUES ('upgrade', 'Upgrade', 'Submit Upgrade'), ('downgrade', 'Downgrade', 'Submit Downgrade'),
        ('cancel', 'Cancel', 'Cancellation Confirmation')
),
steps AS (
    SELECT *, ts - max(ts) FILTER (page = offer)
        OVER (PARTITION BY decision, user_id ORDER BY ts, event_id) <= 86400000 AS has_looked
    FROM members JOIN decisions ON page IN (offer, submission)
)
SELECT decision, count(DISTINCT user_id) FILTER (page = offer) AS viewers,
    count(DISTINCT user_id) FILTER (page = submission AND has_looked) AS converted,
    count(DISTINCT user_id) FILTER (page = submission) - converted AS unprompted,
    converted / nullif(viewers, 0) AS conversion
FROM steps GROUP BY decision
"""

CHURN_SURVIVAL = f"""
WITH {LABELLED_LOG},
spans AS (
    SELECT min(ts) FILTER (page = 'Cancellation Confirmation') AS cancelled_at,
        floor((min(ts) - min(registration)) / 86400000) AS first_day,
        floor((coalesce(cancelled_at, max(ts)) - min(registration)) / 86400000) AS last_day
    FROM members GROUP BY user_id
),
days AS (
    SELECT last_day::BIGINT AS day, count(*) AS cancellers
    FROM spans WHERE cancelled_at IS NOT NULL AND last_day >= 0 GROUP BY ALL
)
SELECT day, count(*) AS at_risk, cancellers,
    product(1 - cancellers / count(*)) OVER (ORDER BY day) AS survival
FROM days JOIN spans ON day BETWEEN first_day AND last_day GROUP BY day, cancellers
"""
