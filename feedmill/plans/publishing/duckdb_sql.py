"""DuckDB reference queries that give the expected output of the publishing jobs in tests."""

from feedmill.functions.duckdb_sql import ALL_KEYS, amount

# Excludes `file_count`, which depends on the cluster.
PUBLISHED_FOLDERS = f"""
    SELECT table_name, load_date,
           strftime(load_date, 'processed/%Y/%m/%d/') || table_name AS prefix,
           count(*) AS row_count, count(DISTINCT nullif(business_key, '')) AS distinct_keys
    FROM ({ALL_KEYS}) GROUP BY table_name, load_date"""

LAKE_SYNC = """
    SELECT s.host, direction, s.path AS source_path, target_path,
           CASE WHEN s.path LIKE '%.tmp' OR (direction = 'upload' AND (s.path LIKE '%.lock'
                     OR string_split(s.path, '/')[-1] = '.DS_Store')) THEN 'excluded'
                WHEN t.path IS NULL THEN 'new'
                WHEN s.size_bytes <> t.size_bytes OR s.modified_at > t.modified_at THEN 'changed'
                ELSE 'unchanged' END AS action,
           if(action IN ('new', 'changed'), s.size_bytes, 0) AS transfer_bytes
    FROM (SELECT *, 'upload' AS direction, 'lake' AS target_area,
                 'processed/2025/03/07/' || path AS target_path
          FROM stored_files WHERE area = 'output'
          UNION ALL SELECT *, 'download', 'input', path
          FROM stored_files WHERE area = 'lake' AND path LIKE 'reference/%') s
    LEFT JOIN stored_files t ON t.host = s.host AND t.area = target_area AND t.path = target_path"""

DAILY_CONTROL_TOTALS = f"""
    SELECT _load_date AS load_date, transaction_type, currency, count(*) AS row_count,
           count(v) AS amount_count, sum(v) AS total_amount, min(v) AS min_amount,
           max(v) AS max_amount
    FROM (SELECT *, {amount("amount")} AS v FROM vendor_b_transactions) GROUP BY ALL"""
