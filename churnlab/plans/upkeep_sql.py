"""DuckDB reference queries for the jobs in :mod:`churnlab.plans.upkeep`."""

from churnlab.plans.shared_sql import HOURS, VALIDATED_LINES, LABELLED_LOG, MEASURES

MERGE_LOG_DELIVERY = """
SELECT DISTINCT *, make_timestamp(ts * 1000)::DATE AS event_date, 'activity_log' AS source
FROM activity_log
UNION ALL
SELECT DISTINCT *, make_timestamp(ts * 1000)::DATE, 'activity_updates'
FROM activity_updates WHERE event_id NOT IN (SELECT event_id FROM activity_log)
"""

UPSERT_USER_TABLE = f"""
SELECT user_id, {MEASURES},
    max(page = 'Cancellation Confirmation')::INT AS churn,
    (arg_max(page, (ts, event_id)) FILTER (page IN ('Submit Upgrade', 'Submit Downgrade'))
        IS NOT DISTINCT FROM 'Submit Downgrade')::INT AS downgrade,
    CASE WHEN bool_and(source = 'activity_updates') THEN 'inserted'
         WHEN bool_or(source = 'activity_updates') THEN 'updated'
         ELSE 'unchanged' END AS status
FROM ({MERGE_LOG_DELIVERY}) WHERE first_name IS NOT NULL GROUP BY user_id
"""

STREAM_INGEST_LOG = f"""
WITH {VALIDATED_LINES}
SELECT * EXCLUDE (file_name, verdict), make_timestamp(ts * 1000)::DATE AS event_date
FROM judged_lines WHERE verdict = 'accepted' AND first_name IS NOT NULL
"""

STREAM_USER_LABELS = f"""
WITH {LABELLED_LOG}
SELECT user_id, churn, downgrade, ts AS last_ts, level AS last_level FROM labelled WHERE is_last
"""

STREAM_HOURLY_ACTIVITY = f"""
WITH {LABELLED_LOG}
SELECT date_trunc('hour', moment) AS hour_start, page, count(*) AS events, {HOURS} AS hours
FROM parsed GROUP BY ALL
"""

STREAM_SESSION_HOURS = f"""
WITH {LABELLED_LOG}
SELECT user_id, session_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
    count(*) FILTER (page = 'NextSong') AS plays, {HOURS} AS hours
FROM (SELECT DISTINCT * FROM members) WHERE session_id IS NOT NULL GROUP BY ALL
"""

# Expected output of stream_churn_scores, excluding the model score.
STREAMED_USER_MEASURES = f"""
SELECT * EXCLUDE (churn, downgrade, status), churn AS cancelled
FROM ({UPSERT_USER_TABLE})
WHERE user_id IN (
    SELECT user_id FROM ({MERGE_LOG_DELIVERY})
    WHERE first_name IS NOT NULL AND event_id IN (SELECT event_id FROM activity_updates)
)
"""

_NUMBERED_LINES = VALIDATED_LINES.replace("'eventId', ", "").replace(
    "v['eventId']", "line_id"
)

USERS_FROM_UNNUMBERED_LOG = f"""
WITH {_NUMBERED_LINES}
SELECT user_id, count(*) AS events, first(level ORDER BY event_id) AS start_level,
    last(level ORDER BY event_id) AS last_level,
    max(page = 'Cancellation Confirmation')::INT AS churn,
    coalesce(arg_max(page = 'Submit Downgrade', event_id)
        FILTER (page IN ('Submit Upgrade', 'Submit Downgrade')), false)::INT AS downgrade,
    {MEASURES}
FROM judged_lines WHERE verdict = 'accepted' AND first_name IS NOT NULL GROUP BY user_id
"""
