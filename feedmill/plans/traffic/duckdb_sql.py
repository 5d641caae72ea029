"""DuckDB reference queries for testing the exact and approximate traffic jobs."""

from feedmill.functions.duckdb_sql import REQUESTS, percentage

ACCESS_LOG_PARSE = f"""
    SELECT a.line_id, r.line_id IS NOT NULL AS parsed, r.* EXCLUDE (line_id)
    FROM access_log a LEFT JOIN ({REQUESTS}) r ON r.line_id = a.line_id"""

ACCESS_LOG_REPORT = f"""
    WITH requests AS (SELECT *, count(*) OVER (PARTITION BY log_date) AS total FROM ({REQUESTS}))
    SELECT log_date, section, item, count(*) AS request_count,
           count(*) FILTER (status >= 400) AS error_count, sum(bytes)::BIGINT AS bandwidth_bytes,
           round(avg(response_ms), 10) AS avg_response_ms,
           {percentage("count(*)", "max(total)")} AS percentage
    FROM (SELECT *, 'endpoint' AS section, method || ' ' || endpoint AS item FROM requests
          UNION ALL SELECT *, 'client', client_ip FROM requests
          UNION ALL SELECT *, 'status', printf('%03d', status) FROM requests)
    GROUP BY log_date, section, item"""

CLIENT_MONTHLY_USAGE = f"""
    SELECT *, rank() OVER (PARTITION BY month ORDER BY request_count DESC) AS usage_rank FROM (
        SELECT month, client_ip, count(*) AS request_count,
               count(*) FILTER (status >= 400) AS error_count,
               sum(bytes)::BIGINT AS bandwidth_bytes, count(DISTINCT d)::INTEGER AS active_days,
               first(d ORDER BY on_day DESC, d) AS peak_day, max(on_day) AS peak_day_requests,
               first(endpoint ORDER BY on_endpoint DESC, endpoint) AS top_endpoint
        FROM (SELECT *, strftime(requested_at, '%Y-%m') AS month, requested_at::DATE AS d,
                     count(*) OVER (PARTITION BY client_ip, d) AS on_day,
                     count(*) OVER (PARTITION BY client_ip, month, endpoint) AS on_endpoint
              FROM ({REQUESTS}))
        GROUP BY month, client_ip)"""

PEAK_TRAFFIC = " UNION ALL ".join(
    f"""(SELECT requested_at::DATE AS traffic_date, {seconds} AS window_seconds,
                requested_at AS peak_at, n AS peak_requests, b::BIGINT AS peak_bytes
         FROM (SELECT requested_at, count(*) OVER w AS n, sum(bytes) OVER w AS b FROM ({REQUESTS})
               WINDOW w AS (ORDER BY requested_at
                 RANGE BETWEEN INTERVAL {seconds - 1} SECONDS PRECEDING AND CURRENT ROW))
         QUALIFY row_number() OVER (PARTITION BY traffic_date ORDER BY n DESC, requested_at) = 1)"""
    for seconds in (60, 300, 3600)
)

EXACT_DISTINCT_CLIENTS = f"""
    WITH visits AS (
        SELECT unnest([endpoint, '(all endpoints)']) AS endpoint, requested_at::DATE AS d, client_ip
        FROM ({REQUESTS}))
    SELECT t.endpoint, t.d AS traffic_date, count(*) FILTER (v.d = t.d) AS request_count,
           count(DISTINCT client_ip) FILTER (v.d = t.d) AS clients_day,
           count(DISTINCT client_ip) FILTER (v.d > t.d - 7) AS clients_7d,
           count(DISTINCT client_ip) AS clients_to_date
    FROM (SELECT DISTINCT endpoint, d FROM visits) t
    JOIN visits v ON v.endpoint = t.endpoint AND v.d <= t.d
    GROUP BY ALL"""

EXACT_CLIENT_SHARES = f"""
    SELECT strftime(requested_at, '%Y-%m') AS month, client_ip, count(*) AS requests,
           (sum(count(*)) OVER (PARTITION BY month))::BIGINT AS month_requests
    FROM ({REQUESTS}) GROUP BY month, client_ip"""

SORTED_RESPONSE_TIMES = f"""
    SELECT method, endpoint, list(response_ms ORDER BY response_ms) AS times
    FROM ({REQUESTS}) WHERE response_ms IS NOT NULL GROUP BY ALL"""
