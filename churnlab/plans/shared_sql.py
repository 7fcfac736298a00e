"""Common table expressions shared by the DuckDB reference queries."""

# ``members``: the log without guest events. ``labels``: one row per user. ``labelled``: their join,
# with parsed string fields and flags for each user's first and last event.
LABELLED_LOG = r"""
members AS (SELECT * FROM activity_log WHERE first_name IS NOT NULL),
last_changes AS (
    SELECT user_id, page AS last_change, ts AS last_change_ts
    FROM members
    WHERE page IN ('Submit Upgrade', 'Submit Downgrade')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) = 1
),
labels AS (
    SELECT user_id, last_change, last_change_ts,
        max(page = 'Cancellation Confirmation')::INT AS churn,
        (last_change IS NOT DISTINCT FROM 'Submit Downgrade')::INT AS downgrade,
        CASE last_change WHEN 'Submit Downgrade' THEN 'free' WHEN 'Submit Upgrade' THEN 'paid' END
            AS chosen_level
    FROM members LEFT JOIN last_changes USING (user_id)
    GROUP BY user_id, last_change, last_change_ts
),
parsed AS (
    SELECT *,
        make_timestamp(ts * 1000) AS moment,
        regexp_extract(user_agent, '\(([^)]*)\)', 1) AS platform,
        string_split(platform, ';')[1] AS os_token,
        trim(string_split(location, ',')[2], ' ') AS model_state,
        trim(string_split(location, ',')[-1], ' ') AS report_state
    FROM members
),
labelled AS (
    SELECT *,
        CASE WHEN os_token IN ('Macintosh', 'iPhone', 'iPad') THEN 'Mac'
             WHEN os_token = 'X11' THEN 'Linux'
             WHEN regexp_full_match(os_token, 'compatible|Windows NT (5\.1|6\.[0-3])')
                THEN 'Windows'
             ELSE os_token END AS model_family,
        CASE os_token WHEN 'Macintosh' THEN 'Mac' WHEN 'X11' THEN 'Linux'
             WHEN 'Windows NT 5.1' THEN 'Windows XP' WHEN 'Windows NT 6.0' THEN 'Windows Vista'
             WHEN 'Windows NT 6.1' THEN 'Windows 7' WHEN 'compatible' THEN 'Windows 7'
             WHEN 'Windows NT 6.2' THEN 'Windows 8.0' WHEN 'Windows NT 6.3' THEN 'Windows 8.1'
             ELSE os_token END AS model_version,
        CASE WHEN regexp_matches(platform, 'Macintosh|iPhone|iPad') THEN 'Mac'
             WHEN platform LIKE '%Windows%' THEN 'Windows'
             WHEN platform LIKE '%X11%' THEN 'Linux'
             ELSE platform END AS report_family,
        CASE WHEN platform LIKE '%Macintosh%' THEN 'Mac'
             WHEN platform LIKE '%iPhone%' THEN 'iPhone'
             WHEN platform LIKE '%iPad%' THEN 'iPad'
             WHEN platform LIKE '%Windows NT 5.1%' THEN 'Windows XP'
             WHEN platform LIKE '%Windows NT 6.0%' THEN 'Windows Vista'
             WHEN platform LIKE '%Windows NT 6.1%' THEN 'Windows 7'
             WHEN platform LIKE '%Windows NT 6.2%' THEN 'Windows 8'
             WHEN platform LIKE '%Windows NT 6.3%' THEN 'Windows 8.1'
             WHEN platform LIKE '%X11%' THEN 'Linux'
             ELSE platform END AS report_version,
        row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) = 1 AS is_first,
        row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) = 1 AS is_last
    FROM parsed JOIN labels USING (user_id)
),
cohort_rows AS (
    SELECT 'churn' AS target, churn AS label, * FROM labelled
    UNION ALL
    SELECT 'downgrade', downgrade, * FROM labelled
)"""

HOURS = (
    "coalesce(sum(length) FILTER (page = 'NextSong' AND NOT isnan(length)), 0) / 3600"
)

MEASURES = f"""
    {HOURS} AS hours,
    count(*) FILTER (page = 'Add Friend') AS add_friend,
    count(*) FILTER (page = 'Add to Playlist') AS add_to_playlist,
    count(*) FILTER (page = 'Thumbs Down') AS thumbs_down,
    count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
    coalesce((max(ts) - min(registration)) / 86400000, 0) AS tenure_days"""

# ``entries``: the last value of each top-level key of each well-formed line.
# ``judged_lines``: every line with its event columns and validation status (``verdict``).
VALIDATED_LINES = r"""
objects AS MATERIALIZED (
    SELECT line_id, line FROM log_lines
    WHERE json_valid(line) AND regexp_matches(line, '^\s*\{')
        -- DuckDB tolerates trailing commas, NaN and Infinity, which are not JSON.
        AND NOT regexp_matches(
            regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'
        )
),
entries AS (
    SELECT line_id, entry.key, entry.value ->> '$' AS text,
        CASE WHEN entry.type = 'NULL' THEN NULL
             WHEN entry.type IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL
                THEN 'bigint'
             WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
             WHEN entry.type = 'BOOLEAN' THEN 'boolean'
             WHEN entry.type = 'OBJECT' THEN 'struct'
             WHEN entry.type = 'ARRAY' THEN 'array'
             ELSE 'string' END AS kind
    FROM objects, json_each(line) AS entry
    QUALIFY row_number() OVER (PARTITION BY line_id, entry.key ORDER BY entry.id DESC) = 1
),
line_values AS (
    SELECT line_id, map(list(key), list(text)) AS v,
        bool_or(key IN ('eventId', 'ts', 'sessionId', 'registration') AND kind <> 'bigint'
            OR key = 'length' AND kind NOT IN ('bigint', 'double')) AS mistyped
    FROM entries WHERE kind IS NOT NULL GROUP BY line_id
),
judged_lines AS (
    SELECT try_cast(v['eventId'] AS BIGINT) AS event_id, try_cast(v['ts'] AS BIGINT) AS ts,
        v['userId'] AS user_id, try_cast(v['sessionId'] AS BIGINT) AS session_id,
        v['page'] AS page, v['level'] AS level, v['auth'] AS auth, v['method'] AS method,
        v['firstName'] AS first_name, v['lastName'] AS last_name, v['gender'] AS gender,
        try_cast(v['registration'] AS BIGINT) AS registration, v['location'] AS location,
        v['userAgent'] AS user_agent, v['artist'] AS artist, v['song'] AS song,
        try_cast(v['length'] AS DOUBLE) AS length, file_name,
        CASE WHEN NOT regexp_matches(line, '[^\s\v\x85\p{Z}]') THEN 'blank'
             WHEN line_id NOT IN (SELECT line_id FROM objects) THEN 'malformed'
             WHEN mistyped THEN 'mistyped'
             WHEN event_id IS NULL OR ts IS NULL OR user_id IS NULL OR page IS NULL
                THEN 'incomplete'
             ELSE 'accepted' END AS verdict
    FROM log_lines LEFT JOIN line_values USING (line_id)
)"""
