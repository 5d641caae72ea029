"""DuckDB reference queries for testing streaming job results once all input has been processed."""

from feedmill.feeds import TRANSACTIONS
from feedmill.functions.duckdb_sql import (
    CRITICAL_KEYWORDS,
    HEALTH_CHECK_RESULTS,
    REQUESTS,
    amount,
    parse_utc_timestamp,
    select_latest_records,
    percentage,
    severity,
    to_utc,
)

LOG_MONITOR = f"""
    SELECT host, log_file,
           time_bucket(INTERVAL 15 MINUTES, {to_utc("written_at")}) + INTERVAL 15 MINUTES AS scan_at,
           count(*) AS line_count, count(*) FILTER (contains(line, '[ERROR]')) AS error_count,
           count(*) FILTER (contains(line, '[WARN]')) AS warn_count,
           list_unique(flatten(list([w FOR w IN {CRITICAL_KEYWORDS} IF contains(lower(line), w)])))
             ::INTEGER AS patterns_hit,
           patterns_hit > 0 OR error_count > 10 AS alerted
    FROM job_log WHERE ends_with(log_file, '.log') GROUP BY host, log_file, scan_at"""

STREAM_ACCESS_ERROR_RATE = f"""
    SELECT time_bucket(INTERVAL 15 MINUTES, requested_at) AS window_start,
           count(*) AS request_count, count(*) FILTER (status >= 400) AS error_count,
           sum(bytes)::BIGINT AS bandwidth_bytes,
           {percentage("error_count", "request_count")} AS error_pct,
           {severity("error_count", "request_count")} AS severity
    FROM ({REQUESTS}) GROUP BY window_start"""

STREAM_ALERT_COOLDOWN = f"""
    WITH RECURSIVE triggers AS MATERIALIZED (
        SELECT line_id, host, log_file, {to_utc("written_at")} AS moment,
               row_number() OVER (PARTITION BY host, log_file ORDER BY written_at, line_id) AS place
        FROM job_log
        WHERE ends_with(log_file, '.log')
          AND len([w FOR w IN {CRITICAL_KEYWORDS} IF contains(lower(line), w)]) > 0),
    sent AS (
        SELECT *, 0::BIGINT AS suppressed_before FROM triggers WHERE place = 1
        UNION ALL
        SELECT t.*, t.place - s.place - 1
        FROM sent s JOIN triggers t ON t.host = s.host AND t.log_file = s.log_file
             AND t.moment >= s.moment + INTERVAL 900 SECONDS
        QUALIFY row_number() OVER (PARTITION BY t.host, t.log_file ORDER BY t.place) = 1)
    SELECT line_id, host, log_file, moment AS sent_at, suppressed_before FROM sent"""

HEALTH_CHANGE_ALERTS = f"""
    SELECT * FROM (
        SELECT host, checked_at,
               string_agg(check_name, ',' ORDER BY check_name) FILTER (fails) AS failed_checks,
               (count(*) FILTER (fails))::INTEGER AS failed_count,
               count(check_name)::INTEGER AS total_checks
        FROM (SELECT DISTINCT host, {to_utc("checked_at")} AS checked_at FROM health_runs)
        LEFT JOIN ({HEALTH_CHECK_RESULTS}) USING (host, checked_at)
        GROUP BY host, checked_at)
    QUALIFY failed_count > 0 AND failed_checks IS DISTINCT FROM
            lag(failed_checks) OVER (PARTITION BY host ORDER BY checked_at)"""

STREAM_QUALITY_CHECKS = f"""
    SELECT *, CASE
        WHEN floor({percentage("missing_total_amount", "row_count")}) > 5
          OR floor({percentage("missing_order_id", "row_count")}) > 0
          OR floor({percentage("missing_customer_id", "row_count")}) > 0
          OR floor({percentage("missing_order_date", "row_count")}) > 0 THEN 'FAIL'
        WHEN duplicate_keys + negative_amounts > 0 THEN 'WARN' ELSE 'PASS' END AS status
    FROM (SELECT _load_date AS load_date, count(*) AS row_count,
                 count(*) - count(nullif(order_id, '')) AS missing_order_id,
                 count(*) - count(nullif(customer_id, '')) AS missing_customer_id,
                 count(*) - count(nullif(order_date, '')) AS missing_order_date,
                 count(*) - count(nullif(total_amount, '')) AS missing_total_amount,
                 count(*) FILTER (copy_no = 2) AS duplicate_keys,
                 count(*) FILTER ({amount("total_amount")} < 0) AS negative_amounts
          FROM (SELECT *, row_number() OVER (PARTITION BY _load_date, order_id) AS copy_no
                FROM vendor_a_orders)
          GROUP BY _load_date)"""

STREAM_TRANSACTION_UPSERT = f"""
    SELECT transaction_id, account_id, transaction_type, {amount("amount")} AS amount, currency,
           {parse_utc_timestamp('"timestamp"')} AS transaction_at, status, _load_date, first_load_date
    FROM ({select_latest_records(TRANSACTIONS)})
    JOIN (SELECT transaction_id, min(_load_date) AS first_load_date
          FROM vendor_b_transactions GROUP BY ALL) USING (transaction_id)"""

DISK_USAGE_ALERTS = f"""
    WITH RECURSIVE triggers AS MATERIALIZED (
        SELECT DISTINCT host, volume, severity, {to_utc("sampled_at")} AS sent_at, used_pct
        FROM (SELECT *, least((100 * used_bytes::HUGEINT + total_bytes - 1) // total_bytes, 100)
                          ::INTEGER AS used_pct
              FROM disk_samples WHERE used_bytes >= 0 AND total_bytes >= 1)
        JOIN (VALUES ('WARNING', 80), ('CRITICAL', 95)) limits(severity, pct) ON used_pct > pct),
    sent AS (
        SELECT host, volume, severity, min(sent_at) AS sent_at FROM triggers GROUP BY ALL
        UNION ALL
        SELECT host, volume, severity, min(t.sent_at)
        FROM sent s JOIN triggers t USING (host, volume, severity)
        WHERE t.sent_at >= s.sent_at + INTERVAL 900 SECONDS GROUP BY ALL)
    SELECT * FROM triggers SEMI JOIN sent USING (host, volume, severity, sent_at)"""
