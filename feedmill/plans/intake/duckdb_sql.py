"""DuckDB reference queries that compute the intake jobs' expected results for tests."""

from feedmill.functions.duckdb_sql import percentage, severity, trim_whitespace, to_utc

API_FETCH = f"""
    WITH RECURSIVE fetches AS (
        SELECT run_id, vendor, endpoint, {to_utc("min(fetched_at)")}::DATE AS fetch_date,
               CASE vendor WHEN 'vendor-a' THEN 500 WHEN 'vendor-b' THEN 1000
                           WHEN 'vendor-c' THEN 200 END AS page_size
        FROM api_pages GROUP BY run_id, vendor, endpoint),
    answers AS (
        SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_pages
        WHERE http_status = 200
        QUALIFY attempt = min(attempt) OVER (PARTITION BY run_id, vendor, endpoint, page_no)),
    sized AS (
        SELECT run_id, vendor, endpoint, page_no, attempt, coalesce(CASE
            WHEN json_type(doc, '$.data') <> 'NULL' THEN json_array_length(doc, '$.data')
            WHEN json_type(doc, '$.results') <> 'NULL' THEN json_array_length(doc, '$.results')
            ELSE json_array_length(doc, '$.records') END, 0)::BIGINT AS n
        FROM answers),
    walk AS (
        SELECT *, CASE WHEN page_size IS NULL THEN 'unknown_vendor' END AS outcome,
               0 AS pages_read, 0 AS retries, 0::BIGINT AS total
        FROM fetches
        UNION ALL
        SELECT w.run_id, w.vendor, w.endpoint, fetch_date, page_size,
               CASE WHEN n IS NULL THEN 'failed' WHEN n < page_size THEN 'complete'
                    WHEN page_no = 100 THEN 'page_limit' END,
               coalesce(page_no, pages_read), retries + if(attempt > 1, 1, 0), total + n
        FROM walk w LEFT JOIN sized s ON s.run_id = w.run_id AND s.vendor = w.vendor
             AND s.endpoint = w.endpoint AND s.page_no = w.pages_read + 1
        WHERE outcome IS NULL)
    SELECT run_id, vendor, endpoint, fetch_date, outcome, pages_read, retries,
           coalesce(total, 0) AS record_count
    FROM walk WHERE outcome IS NOT NULL"""

API_RELIABILITY = f"""
    SELECT vendor, endpoint, {to_utc("fetched_at")}::DATE AS call_date, count(*) AS calls,
           count(*) FILTER (http_status <> 200) AS failures,
           count(*) FILTER (http_status = 0) AS unanswered,
           count(*) FILTER (http_status IN (401, 403)) AS unauthorised,
           count(*) FILTER (http_status = 429) AS throttled,
           count(*) FILTER (http_status >= 500) AS server_errors,
           count(*) FILTER (attempt > 1) AS retries,
           count(*) FILTER (attempt > 1 AND http_status = 200) AS retries_ok,
           {percentage("failures", "calls")} AS failure_pct,
           {severity("failures", "calls")} AS severity
    FROM api_pages GROUP BY vendor, endpoint, call_date"""

ARCHIVE_LANDED_FILES = rf"""
    SELECT file_id,
           strftime(stamp, 'archive/%Y/%m/%d/') || regexp_replace(file_name, '\.(csv|json)$', '')
             || strftime(stamp, '_%Y%m%d_%H%M%S') || regexp_extract(file_name, '\.(csv|json)$')
             AS archive_name,
           strlen(content) AS size_bytes, md5(content) AS content_md5
    FROM (SELECT *, {to_utc("modified_at")} AS stamp FROM landed_files)
    WHERE ends_with(file_name, '.csv') OR ends_with(file_name, '.json')"""

COLLECT_FILE_DROPS = rf"""
    SELECT file_id, file_name, if(folder = 'ftp', 'ftp', 'object_store') AS channel,
           CASE WHEN folder = 'ftp' THEN if(ends_with(file_name, '.csv'), 'collected', 'ignored')
                WHEN folder_day IS NULL THEN 'ignored'
                WHEN file_day > folder_day THEN 'missed' ELSE 'collected' END AS outcome,
           CASE WHEN outcome = 'collected' THEN coalesce(folder_day, file_day) END AS pickup_date
    FROM (SELECT *, {to_utc("modified_at")}::DATE AS file_day,
                 CASE WHEN regexp_full_match(folder, 'drops/\d{{4}}/\d\d/\d\d')
                      THEN try_strptime(folder, 'drops/%Y/%m/%d')::DATE END AS folder_day
          FROM landed_files)
    WHERE folder = 'ftp' OR starts_with(folder, 'drops/')"""

REDELIVERED_FILES = f"""
    SELECT file_id, first(file_id) OVER w AS original_file_id,
           file_name = first(file_name) OVER w AS same_name,
           (epoch_us(modified_at) - epoch_us(first(modified_at) OVER w)) // 1000000
             AS delay_seconds,
           row_number() OVER w AS copy_no
    FROM landed_files WHERE {trim_whitespace("content")} <> ''
    WINDOW w AS (PARTITION BY content ORDER BY modified_at, file_id)
    QUALIFY copy_no > 1"""
