"""DuckDB reference queries for :mod:`churnlab.plans.labelling`."""

from churnlab.plans.shared_sql import LABELLED_LOG
from churnlab.sources.schemas import EVENTS

USER_LABELS = f"""
WITH {LABELLED_LOG}
SELECT user_id, churn, downgrade, if(downgrade = 1, 'free', 'paid') AS end_level,
    coalesce(chosen_level, level) AS final_level
FROM labelled WHERE is_first
"""

LABEL_PREVALENCE = f"""
WITH {LABELLED_LOG}
SELECT 'churn' AS target, count(*) AS users, count(*) FILTER (churn = 1) AS positives,
    avg(churn) AS prevalence
FROM labels
UNION ALL
SELECT 'downgrade', count(*), count(*) FILTER (downgrade = 1), avg(downgrade) FROM labels
"""

USERS_WITH_EVENT = f"""
WITH {LABELLED_LOG}
SELECT page, user_id, min(ts) AS first_ts FROM members
WHERE page IN ('Cancellation Confirmation', 'Submit Downgrade', 'Submit Upgrade')
GROUP BY ALL
"""

USERS_BY_FINAL_DIRECTION = f"""
WITH {LABELLED_LOG},
upgraders AS (SELECT user_id FROM members WHERE page = 'Submit Upgrade'),
downgraders AS (SELECT user_id FROM members WHERE page = 'Submit Downgrade')
SELECT user_id,
    CASE WHEN user_id IN (FROM upgraders EXCEPT FROM downgraders) THEN 'upgrade_only'
         WHEN user_id IN (FROM downgraders EXCEPT FROM upgraders) THEN 'downgrade_only'
         WHEN last_change = 'Submit Upgrade' THEN 'both_upgrade_last'
         ELSE 'both_downgrade_last' END AS category,
    last_change_ts AS last_ts
FROM last_changes
"""

FIRST_AND_LAST_EVENT = f"""
WITH {LABELLED_LOG}
SELECT user_id, a.event_id AS first_event_id, a.ts AS first_ts, a.page AS first_page,
    a.level AS first_level, a.gender, a.location, a.user_agent,
    z.event_id AS last_event_id, z.ts AS last_ts, z.page AS last_page, z.level AS last_level
FROM (FROM labelled WHERE is_first) a JOIN (FROM labelled WHERE is_last) z USING (user_id)
"""

RETAINED_USER_EVENTS = f"""
WITH {LABELLED_LOG}
SELECT event_id, ts, user_id, session_id, page, level FROM labelled WHERE churn = 0
"""

PREPARED_EVENTS = f"""
WITH {LABELLED_LOG}
SELECT {", ".join(EVENTS.names)},
    moment::DATE AS event_date, strftime(moment, '%Y-%m') AS year_month,
    hour(moment)::INT AS event_hour, day(moment)::INT AS day_of_month,
    dayofweek(moment)::INT AS week_day, model_family AS os_family, model_version AS os_version,
    model_state AS state, churn, downgrade, if(downgrade = 1, 'free', 'paid') AS end_level
FROM labelled
"""

EXPLORATION_EVENTS = f"""
WITH {LABELLED_LOG}
SELECT event_id, user_id, page, level, gender, artist, song, length,
    date_trunc('second', moment) AS act_time,
    date_trunc('second', make_timestamp(registration * 1000)) AS regis_time,
    moment::DATE AS act_date, strftime(moment, '%Y-%m') AS act_year_month,
    hour(moment)::INT AS act_hour, strftime(moment, '%A') AS act_weekday,
    strftime(moment, '%a') AS act_weekday_abbr, report_family AS os_family,
    report_version AS os_version, report_state AS state, churn, downgrade,
    coalesce(chosen_level, level) AS end_level
FROM labelled
"""
