"""DuckDB reference queries for the jobs in :mod:`churnlab.plans.quality`."""

from churnlab.plans.shared_sql import VALIDATED_LINES, LABELLED_LOG
from churnlab.sources.schemas import EVENTS

VALIDATE_EVENT_LOG = f"""
WITH {VALIDATED_LINES}
SELECT file_name, count(*) AS lines,
    count(*) FILTER (verdict = 'blank') AS blank,
    count(*) FILTER (verdict = 'malformed') AS malformed,
    count(*) FILTER (verdict = 'mistyped') AS mistyped,
    count(*) FILTER (verdict = 'incomplete') AS incomplete,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict = 'accepted' AND user_id = '') AS empty_user,
    count(*) FILTER (verdict = 'accepted' AND session_id IS NULL) AS no_session,
    count(*) FILTER (verdict = 'accepted' AND first_name IS NULL) AS guests
FROM judged_lines GROUP BY file_name
"""

INFER_LOG_SCHEMA = f"""
WITH {VALIDATED_LINES}
SELECT key AS field,
    CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
         WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
         ELSE 'string' END AS data_type,
    count(*) AS present, count(kind) AS non_null
FROM entries GROUP BY key
"""


def _build_column_stats_sql(statistics: str) -> str:
    """Build SQL that computes ``statistics`` for each column, aliased as ``number`` or ``text``."""
    selects = []
    for stage, condition in {
        "raw": "true",
        "members": "first_name IS NOT NULL",
    }.items():
        for ordinal, field in enumerate(EVENTS, start=1):
            data_type = field.dataType.simpleString()
            number, text = (
                ("NULL", field.name) if data_type == "string" else (field.name, "NULL")
            )
            selects.append(f"""
                SELECT '{stage}' AS stage, '{field.name}' AS column_name,
                    {statistics.format(ordinal=ordinal, data_type=data_type)}
                FROM (SELECT nullif({number}::DOUBLE, 'NaN') AS number, {text}::VARCHAR AS text,
                          number - min(number) OVER () AS shifted
                      FROM activity_log WHERE {condition})""")
    return " UNION ALL ".join(selects)


COLUMN_PROFILE = _build_column_stats_sql(
    """
    {ordinal} AS ordinal, '{data_type}' AS data_type,
    count(number) + count(text) AS present, count(*) - count(number) - count(text) AS missing"""
)

DESCRIBE_COLUMNS = _build_column_stats_sql("""
    count(number) + count(text) AS n, avg(number) AS mean, stddev_samp(shifted) AS stddev,
    min(number) AS min_number, max(number) AS max_number,
    min(text) AS min_text, max(text) AS max_text""")

CLEANING_AUDIT = """
SELECT column_name, value, count(*) AS rows_before, count(first_name) AS rows_after,
    count(*) - count(first_name) AS rows_dropped
FROM activity_log UNPIVOT (value FOR column_name IN (auth, page))
GROUP BY ALL
"""

DISTINCT_COUNTS = f"""
WITH {LABELLED_LOG}
SELECT count(*) AS events, count(DISTINCT user_id) AS users,
    count(DISTINCT (user_id, session_id)) FILTER (session_id IS NOT NULL) AS sessions,
    count(*) FILTER (page = 'NextSong') AS plays,
    count(song) AS song_rows, count(DISTINCT song) AS songs,
    (SELECT count(*) FROM (SELECT DISTINCT song FROM members)) AS songs_with_null
FROM members
"""

# The exact counts that approx_daily_distincts estimates.
EXACT_DAILY_DISTINCTS = f"""
WITH {LABELLED_LOG}
SELECT period, count(*) AS events, count(DISTINCT user_id) AS users,
    count(DISTINCT (user_id, session_id)) FILTER (session_id IS NOT NULL) AS sessions,
    count(DISTINCT song) AS songs
FROM (
    SELECT *, unnest([strftime(moment, '%Y-%m-%d'), strftime(moment, '%Y-%m'), 'all']) AS period
    FROM parsed
) GROUP BY period
"""

VALUE_COUNTS = """
SELECT column_name, value, count(*) AS events,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM activity_log UNPIVOT (value FOR column_name IN (user_id, page, level, location, user_agent))
GROUP BY column_name, value
"""

RAREST_VALUES = f"""
WITH {LABELLED_LOG}
SELECT dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY count(*), value NULLS FIRST) AS rank,
    value, count(*) AS events
FROM (SELECT platform, location, model_state AS state, gender FROM parsed)
    UNPIVOT INCLUDE NULLS (value FOR dimension IN (platform, location, state, gender))
GROUP BY dimension, value
"""

PREVIEW_EVENTS = """
SELECT row_number() OVER (ORDER BY ts, event_id)::INT AS rank, * FROM activity_log QUALIFY rank <= 5
"""

DISTINCT_USER_ATTRIBUTES = f"""
WITH {LABELLED_LOG},
attribute_values AS (
    SELECT DISTINCT user_id, attribute, value
    FROM (SELECT * REPLACE (registration::VARCHAR AS registration) FROM members)
        UNPIVOT (value FOR attribute IN (gender, level, location, user_agent, registration))
)
SELECT *, count(*) OVER (PARTITION BY user_id, attribute) AS variants FROM attribute_values
"""

OS_BY_LOOKUP = f"""
WITH {LABELLED_LOG}
SELECT user_agent, platform, os_token, model_family AS os_family, model_version AS os_version,
    count(*) AS events
FROM labelled WHERE user_agent IS NOT NULL GROUP BY ALL
"""

OS_BY_PATTERN = f"""
WITH {LABELLED_LOG}
SELECT user_agent, platform, report_family AS os_family, report_version AS os_version,
    count(*) AS events
FROM labelled WHERE user_agent IS NOT NULL GROUP BY ALL
"""

LOCATION_STATES = f"""
WITH {LABELLED_LOG}
SELECT location, model_state AS state, report_state AS last_field,
    count(*) AS events, count(DISTINCT user_id) AS users
FROM parsed WHERE location IS NOT NULL GROUP BY ALL
"""

PROFILE_RAW_FIELDS = f"""
WITH {VALIDATED_LINES},
typed AS (
    SELECT key, kind, CASE WHEN kind = 'string' THEN text END AS string,
        CASE WHEN kind IN ('bigint', 'double') AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS number
    FROM entries
)
SELECT key AS field, (SELECT count(*) FROM objects) - count(kind) AS missing,
    count(number) AS numbers, count(string) AS texts, count(kind) - numbers - texts AS others,
    avg(number) AS mean, stddev_samp(number) AS stddev, min(number) AS min_number,
    max(number) AS max_number, min(string) AS min_text, max(string) AS max_text
FROM typed GROUP BY key
"""
