"""DuckDB reference queries for :mod:`churnlab.plans.exploration`."""

from churnlab.plans.shared_sql import HOURS, LABELLED_LOG


def _build_boxplot_sql(subquery: str, keys: str = "") -> str:
    """Build a query for box-plot statistics of the ``value`` column of ``subquery``."""
    return f"""
    WITH {LABELLED_LOG},
    boxed AS (
        SELECT *, quantile_cont(value, [0.25, 0.5, 0.75]) OVER (PARTITION BY {keys or "true"}) AS q
        FROM ({subquery})
    ),
    fenced AS (
        SELECT *, value BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
        FROM boxed
    )
    SELECT {keys and keys + ","} count(*) AS n, min(value) AS minimum,
        min(value) FILTER (inside) AS whisker_low,
        min(q[1]) AS q1, min(q[2]) AS median, min(q[3]) AS q3,
        max(value) FILTER (inside) AS whisker_high, max(value) AS maximum,
        count(*) FILTER (NOT inside) AS outliers
    FROM fenced GROUP BY ALL
    """


EXPLORATION_REPORT = f"""
WITH {LABELLED_LOG},
event_values AS (
    UNPIVOT (
        SELECT churn, downgrade, 'all' AS "all", strftime(moment, '%Y-%m') AS act_year_month,
            strftime(moment, '%Y-%m-%d') AS act_date, strftime(moment, '%a') AS act_weekday_abbr,
            hour(moment)::VARCHAR AS act_hour, report_family AS os_family,
            report_version AS os_version, report_state AS state, page
        FROM labelled
    ) ON COLUMNS(* EXCLUDE (churn, downgrade)) INTO NAME dimension VALUE value
),
user_values AS (
    UNPIVOT (
        SELECT a.churn, a.downgrade, 'all' AS "all", a.gender, a.level, z.level AS last_level,
            coalesce(a.chosen_level, a.level) AS end_level, a.report_family AS os_family,
            a.report_version AS os_version
        FROM (FROM labelled WHERE is_first) a JOIN (FROM labelled WHERE is_last) z USING (user_id)
    ) ON COLUMNS(* EXCLUDE (churn, downgrade)) INTO NAME dimension VALUE value
)
SELECT grain, dimension, value, count(*) AS total, sum(churn)::BIGINT AS churned,
    sum(downgrade)::BIGINT AS downgraded, sum(churn * downgrade)::BIGINT AS churned_and_downgraded
FROM (SELECT 'events' AS grain, * FROM event_values UNION ALL SELECT 'users', * FROM user_values)
GROUP BY ALL
"""

SONG_PLAYS = f"""
WITH {LABELLED_LOG}
SELECT event_id, ts, user_id, session_id, level, artist, song, length
FROM members WHERE page = 'NextSong'
"""

TOP_SONGS = f"""
WITH {LABELLED_LOG}
SELECT row_number() OVER (ORDER BY count(*) DESC, song)::INT AS rank, song, count(*) AS plays
FROM members WHERE song IS NOT NULL GROUP BY song QUALIFY rank <= 750
"""

SONG_COUNT_DISTRIBUTION = _build_boxplot_sql(
    "SELECT count(*)::DOUBLE AS value FROM members WHERE song IS NOT NULL GROUP BY song"
)

SONG_LENGTH_DISTRIBUTION = _build_boxplot_sql(
    "SELECT length AS value FROM members WHERE page = 'NextSong' AND NOT isnan(length)"
)

SESSION_HOURS = f"""
WITH {LABELLED_LOG}
SELECT user_id, session_id, count(*) AS plays, {HOURS} AS hours
FROM members WHERE page = 'NextSong' GROUP BY ALL
"""

ACTIVITY_BY_TIME = f"""
WITH {LABELLED_LOG},
placed AS (
    SELECT 'month' AS dimension, strftime(moment, '%Y-%m') AS value,
        dense_rank() OVER (ORDER BY date_trunc('month', moment)) AS sort_order
    FROM parsed
    UNION ALL
    SELECT 'date', strftime(moment, '%Y-%m-%d'), dense_rank() OVER (ORDER BY moment::DATE)
    FROM parsed
    UNION ALL
    SELECT 'weekday', strftime(moment, '%a'), isodow(moment) FROM parsed
    UNION ALL
    SELECT 'hour', hour(moment)::VARCHAR, hour(moment) FROM parsed
)
SELECT dimension, value, sort_order::INT AS sort_order, count(*) AS events FROM placed GROUP BY ALL
"""

COHORT_LISTENING_HOURS = _build_boxplot_sql(
    f"""SELECT target, label, {HOURS} AS value
        FROM cohort_rows WHERE page = 'NextSong' GROUP BY target, label, user_id""",
    keys="target, label",
)

COHORT_LIFETIME_DAYS = _build_boxplot_sql(
    """SELECT target, label, (max(floor(ts / 1000)) - floor(registration / 1000)) / 86400 AS value
       FROM cohort_rows WHERE registration IS NOT NULL
       GROUP BY target, label, user_id, floor(registration / 1000)""",
    keys="target, label",
)

COHORT_ACTIVITY_SHARES = f"""
WITH {LABELLED_LOG},
cohort_values AS (
    UNPIVOT (
        SELECT target, label, strftime(moment, '%Y-%m') AS month, strftime(moment, '%a') AS weekday,
            hour(moment)::VARCHAR AS hour, report_state AS state, page
        FROM cohort_rows
    ) ON COLUMNS(* EXCLUDE (target, label)) INTO NAME dimension VALUE value
)
SELECT target, label, dimension, value, count(*) AS events,
    count(*) / sum(count(*)) OVER (PARTITION BY target, label, dimension) AS share
FROM cohort_values GROUP BY target, label, dimension, value
"""

COHORT_ACTION_RATES = f"""
WITH {LABELLED_LOG},
cohorts AS (
    SELECT target, label, count(*) FILTER (page = 'NextSong') AS cohort_plays,
        count(DISTINCT (user_id, moment::DATE)) AS cohort_days
    FROM cohort_rows GROUP BY ALL
),
visits AS (SELECT target, label, page, count(*) AS events FROM cohort_rows GROUP BY ALL)
SELECT *, events / nullif(cohort_plays, 0) AS per_play, events / cohort_days AS per_day
FROM visits JOIN cohorts USING (target, label)
"""

COHORT_USERS_BY_OS = f"""
WITH {LABELLED_LOG}
SELECT target, dimension, value, count(*) AS users, sum(label)::BIGINT AS positives,
    avg(label) AS rate
FROM (
    SELECT target, label, report_family AS os_family, report_version AS os_version
    FROM cohort_rows WHERE is_first
) UNPIVOT (value FOR dimension IN (os_family, os_version))
GROUP BY ALL
"""

CHURN_DOWNGRADE_CROSSTAB = f"""
WITH {LABELLED_LOG}
SELECT dimension, value, downgrade, churn, count(*) AS users
FROM (SELECT churn, downgrade, gender, level AS start_level FROM labelled WHERE is_first)
    UNPIVOT (value FOR dimension IN (gender, start_level))
GROUP BY ALL
"""

CHURNER_EVENTS_BY_LEVEL = f"""
WITH {LABELLED_LOG}
SELECT level, count(*) AS events, count(DISTINCT user_id) AS users
FROM labelled WHERE churn = 1 AND level IS NOT NULL GROUP BY level
"""
