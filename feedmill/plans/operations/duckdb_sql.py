"""DuckDB reference queries that give the expected output of the operations jobs in tests."""

from feedmill.functions.duckdb_sql import (
    LOG_ENTRIES,
    FINDINGS,
    CRITICAL_KEYWORDS,
    HEALTH_CHECK_RESULTS,
    union_all_feeds,
    percentage,
    severity,
    trim_whitespace,
    to_utc,
)

JOB_LOG_PARSE = f"""
    SELECT j.line_id,
           CASE WHEN e.line_id IS NOT NULL THEN 'entry' WHEN f.line_id IS NOT NULL THEN 'finding'
                ELSE 'other' END AS kind,
           coalesce(e.logged_at, f.logged_at) AS logged_at,
           date_sub('second', coalesce(e.logged_at, f.logged_at), {to_utc("written_at")})
             AS lag_seconds,
           coalesce(e.level, f.level) AS level, script, script_line::INTEGER AS script_line,
           check_type, target, coalesce(e.message, f.message, j.line) AS message
    FROM job_log j
    LEFT JOIN ({LOG_ENTRIES}) e ON e.line_id = j.line_id
    LEFT JOIN ({FINDINGS}) f ON f.line_id = j.line_id"""

# Excludes `payload`, whose format is unspecified.
ROUTED_ALERTS = rf"""
    SELECT line_id, channel, host, logged_at AS raised_at, grade AS severity, said AS message,
           CASE WHEN channel <> 'slack' THEN NULL WHEN grade = 'CRITICAL' THEN 'danger'
                WHEN grade = 'WARNING' THEN 'warning' ELSE 'good' END AS color,
           channel = 'slack' AND grade = 'CRITICAL' AS mention
    FROM (SELECT *, unnest(['slack', 'email', 'pagerduty']) AS channel,
                 coalesce(nullif(split_part(message[16:], ']', 1), ''), 'INFO') AS grade,
                 message[strpos(message, ']') + 3:] AS said
          FROM ({LOG_ENTRIES}) WHERE regexp_matches(message, '^Sending alert \[[^\]]*\]: '))
    WHERE channel = 'slack' OR grade = 'CRITICAL' OR (channel = 'email' AND grade = 'WARNING')"""

DQ_REPORT_STREAKS = f"""
    WITH counted AS (
        SELECT host, check_type, target, logged_at::DATE AS d, level FROM ({FINDINGS})
        QUALIFY row_number() OVER (
          PARTITION BY host, check_type, target, d ORDER BY logged_at DESC, line_id DESC) = 1),
    numbered AS (
        SELECT *, count(*) FILTER (level = 'PASS') OVER (PARTITION BY host, check_type, target
                    ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS streak
        FROM counted)
    SELECT host, check_type, target, min(d) AS first_day,
           max(d) FILTER (level <> 'PASS') AS last_day,
           count(*) FILTER (level <> 'PASS') AS report_count,
           count(*) FILTER (level = 'FAIL') AS fail_count,
           max(d) FILTER (level = 'PASS') AS resolved_on
    FROM numbered GROUP BY host, check_type, target, streak HAVING report_count > 0"""

ERROR_RATE_SLA = f"""
    SELECT host, script, logged_at::DATE AS log_date, count(*) AS entry_count,
           count(*) FILTER (level = 'ERROR') AS error_count,
           count(*) FILTER (level = 'WARN') AS warn_count,
           {percentage("error_count", "entry_count")} AS error_pct,
           {severity("error_count", "entry_count")} AS severity
    FROM ({LOG_ENTRIES}) GROUP BY host, script, log_date"""

ERROR_PATTERN_SAMPLES = f"""
    SELECT host, log_file, pattern,
           (row_number() OVER (w ORDER BY line_id))::INTEGER AS sample_no, line_id, line,
           count(*) OVER w AS hit_count
    FROM (SELECT *, unnest({CRITICAL_KEYWORDS}) AS pattern FROM job_log)
    WHERE ends_with(log_file, '.log') AND contains(lower(line), pattern)
    WINDOW w AS (PARTITION BY host, log_file, pattern)
    QUALIFY sample_no <= 5"""

ETL_RUN_SLA = rf"""
    WITH entries AS MATERIALIZED ({LOG_ENTRIES}),
    starts AS (
        SELECT host, message[24:] AS run_id, min(logged_at) AS started_at FROM entries
        WHERE regexp_full_match(message, 'Starting ETL Pipeline: [^ ]+') GROUP BY ALL),
    endings AS (
        SELECT s.host, run_id, outcome, logged_at AS ended_at,
               strpos(message, 'ETL ' || run_id || ' ' || words) AS found
        FROM (SELECT *, unnest(['ok', 'errors', 'failed']) AS outcome,
                     unnest(['completed successfully', 'completed with errors', 'FAILED']) AS words
              FROM starts) s
        JOIN entries e ON e.host = s.host AND logged_at >= started_at
        WHERE found > 0
        QUALIFY row_number() OVER (
          PARTITION BY s.host, run_id ORDER BY logged_at, line_id, found) = 1)
    SELECT r.host, run_id, started_at, coalesce(r.outcome, 'unfinished') AS outcome, ended_at,
           date_sub('second', started_at, ended_at) AS duration_seconds,
           CASE WHEN duration_seconds > 7200 THEN 'critical'
                WHEN duration_seconds > 3600 THEN 'warning'
                WHEN ended_at IS NOT NULL THEN 'ok' END AS sla,
           sum((level = 'ERROR')::INTEGER)::BIGINT AS error_entries,
           sum(('0' || regexp_extract(message, '^Loaded (\d{{1,15}}) rows into ', 1))::BIGINT)
             ::BIGINT AS rows_loaded
    FROM (SELECT * FROM starts LEFT JOIN endings USING (host, run_id)) r
    LEFT JOIN entries e ON e.host = r.host AND logged_at BETWEEN started_at AND ended_at
    GROUP BY r.host, run_id, started_at, r.outcome, ended_at"""

ETL_STEP_DURATIONS = rf"""
    WITH steps AS MATERIALIZED (
        SELECT *, TRY_CAST(regexp_extract(message, '^\[Step ([1-6])/6\] ', 1) AS INT) AS step_no,
               row_number() OVER w AS place,
               last_value(nullif(regexp_extract(message, '^Starting ETL Pipeline: ([^ ]+)$', 1), '')
                          IGNORE NULLS) OVER w AS run_id
        FROM ({LOG_ENTRIES}) WINDOW w AS (PARTITION BY host ORDER BY logged_at, line_id)),
    opened AS (
        SELECT host, run_id, step_no, min(logged_at) AS started_at, min(place) AS place FROM steps
        WHERE run_id IS NOT NULL AND step_no IS NOT NULL AND ends_with(message, '...') GROUP BY ALL)
    SELECT o.host, o.run_id, o.step_no, started_at, min(logged_at) AS ended_at,
           date_sub('second', started_at, ended_at) AS duration_seconds
    FROM opened o LEFT JOIN steps s ON s.host = o.host AND s.run_id = o.run_id
         AND s.step_no = o.step_no AND s.place > o.place AND ends_with(message, ' complete')
    GROUP BY o.host, o.run_id, o.step_no, started_at"""

LOAD_TOTAL_GAPS = rf"""
    SELECT line_id, host, split_part(message, ' ', 5) AS table_name, logged_at,
           TRY_CAST(split_part(message, ' ', 2) AS BIGINT) AS rows_loaded,
           TRY_CAST(rtrim(split_part(message, ' ', 7), ')') AS BIGINT) AS reported_total,
           lag(reported_total) OVER (PARTITION BY host, table_name ORDER BY logged_at, line_id)
             AS previous_total,
           reported_total - rows_loaded - previous_total AS gap
    FROM ({LOG_ENTRIES})
    WHERE regexp_full_match(message, 'Loaded \d{{1,15}} rows into [^ ]+ \(total: \d{{1,15}}\)')
    QUALIFY gap <> 0"""

HEALTH_OUTAGES = f"""
    SELECT host, check_name, min(checked_at) AS started_at,
           max(checked_at) FILTER (fails) AS last_failed_at, count(*) FILTER (fails) AS failed_runs,
           max(checked_at) FILTER (NOT fails) AS recovered_at,
           date_sub('second', started_at, recovered_at) AS outage_seconds
    FROM (SELECT *, count(*) FILTER (NOT fails) OVER (PARTITION BY host, check_name
                  ORDER BY checked_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS outage
          FROM ({HEALTH_CHECK_RESULTS}))
    GROUP BY host, check_name, outage HAVING failed_runs > 0"""

HEALTH_STATUS = f"""
    SELECT host, checked_at, count(check_name)::INTEGER AS total_checks,
           (count(*) FILTER (NOT fails))::INTEGER AS ok_count,
           (count(*) FILTER (fails))::INTEGER AS failed_count,
           coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (fails), '')
             AS failed_checks
    FROM (SELECT host, {to_utc("max(checked_at)")} AS checked_at FROM health_runs GROUP BY host)
    LEFT JOIN ({HEALTH_CHECK_RESULTS}) USING (host, checked_at)
    GROUP BY host, checked_at"""

_MONTHLY_VOLUMES = union_all_feeds(
    lambda feed: f"""SELECT 'volume' AS section, '{feed.table}' AS item, count(*) AS value
                     FROM {feed.table} WHERE strftime(_load_date, '%Y-%m') = '2025-02'"""
)

MONTHLY_REPORT = f"""
    WITH entries AS (SELECT * FROM ({LOG_ENTRIES}) WHERE strftime(logged_at, '%Y-%m') = '2025-02'),
    findings AS (SELECT * FROM ({FINDINGS}) WHERE strftime(logged_at, '%Y-%m') = '2025-02'),
    execution AS (
        SELECT count(*) FILTER (contains(message, 'Starting ETL Pipeline')) AS runs,
               count(*) FILTER (regexp_matches(message, 'ETL.*FAILED')) AS failed FROM entries)
    {_MONTHLY_VOLUMES}
    UNION ALL SELECT 'execution', unnest(['runs', 'failed', 'successful']),
                     unnest([runs, failed, runs - failed]) FROM execution
    UNION ALL SELECT 'execution', 'success_rate', (runs - failed) * 100 // runs
              FROM execution WHERE runs > 0
    UNION ALL (SELECT 'errors', {trim_whitespace("string_split(line, ']')[-1]")} AS said, count(*) AS n
               FROM entries WHERE level = 'ERROR' GROUP BY said ORDER BY n DESC, said LIMIT 20)
    UNION ALL SELECT 'quality', s, (SELECT count(*) FROM findings WHERE level = s)
              FROM (SELECT unnest(['PASS', 'WARN', 'FAIL']) AS s)
    UNION ALL SELECT 'storage', a,
                (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM stored_files WHERE area = a)
              FROM (SELECT unnest(['input', 'output', 'archive', 'logs']) AS a)"""
