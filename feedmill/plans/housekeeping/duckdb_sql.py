"""DuckDB reference queries that give the expected results of the housekeeping jobs in tests."""

from feedmill.feeds import Feed
from feedmill.functions.duckdb_sql import union_all_feeds, to_utc


def table_stats_sql(feed: Feed) -> str:
    """Build the table statistics query used to verify a backup. Callers may append a `WHERE`."""
    text_columns = (
        "[" + ", ".join(f'"{name}"' for name in (*feed.columns, "_source_file")) + "]"
    )

    def sum_cells(cell_expr: str) -> str:
        return (
            f"coalesce(sum(list_sum([{cell_expr} FOR v IN {text_columns}])), 0)::BIGINT"
        )

    return f"""
        SELECT count(*) AS row_count, {sum_cells("(v IS NULL)::INTEGER")} AS null_cells,
               {sum_cells("(v = '')::INTEGER")} AS empty_cells, {sum_cells("strlen(v)")} AS text_bytes,
               min(_load_date) AS first_load_date, max(_load_date) AS last_load_date
        FROM {feed.table}"""


def _age_days_sql(timestamp_col: str) -> str:
    return f"floor((epoch(TIMESTAMP '2025-03-08') - epoch({timestamp_col})) / 86400)::INTEGER"


# Excludes `size_bytes`, which depends on compression.
FULL_BACKUP_STATS = union_all_feeds(
    lambda feed: f"""SELECT '{feed.table}' AS table_name, 'full/20250309_030000' AS backup_path, *
                     FROM ({table_stats_sql(feed)})"""
)

BACKUP_INCREMENTAL = union_all_feeds(lambda feed: f"""
    SELECT '{feed.table}' AS table_name, n AS changed_rows, n > 0 AS backed_up,
           CASE WHEN n > 0 THEN 'incremental/20250307_230000' END AS backup_path,
           if(n > 0, row_count, 0) AS row_count, if(n > 0, text_bytes, 0) AS text_bytes
    FROM (SELECT *, (SELECT count(*) FROM {feed.table} WHERE _load_date >= DATE '2025-03-07') AS n
          FROM ({table_stats_sql(feed)}))""")

_BACKUPS = f"""
    SELECT host, split_part(path, '/', 1) AS backup_type, split_part(path, '/', 2) AS backup_name,
           {to_utc("max(modified_at)")} AS finished_at, count(*) AS file_count,
           sum(size_bytes)::BIGINT AS size_bytes,
           bool_or(regexp_full_match(path, '[^/]+/[^/]+/manifest[.]txt')) AS has_manifest
    FROM stored_files WHERE area = 'backup' AND regexp_matches(path, '^(full|incremental)/[^/]+/')
    GROUP BY host, backup_type, backup_name"""

BACKUP_LISTING = f"""
    SELECT host, backup_type, backup_name,
           (row_number() OVER (PARTITION BY host, backup_type
              ORDER BY finished_at DESC, backup_name DESC))::INTEGER AS position,
           finished_at, file_count, size_bytes, has_manifest,
           backup_type = 'full' AND position = 1 AS is_restore_default
    FROM ({_BACKUPS}) QUALIFY position <= 20"""

BACKUP_RETENTION = f"""
    SELECT host, backup_type, backup_name, {_age_days_sql("finished_at")} AS age_days, file_count,
           size_bytes AS freed_bytes
    FROM ({_BACKUPS}) WHERE age_days > if(backup_type = 'full', 90, 30)"""

CLEANUP_OLD_DATA = f"""
    SELECT host, area, path,
           CASE WHEN (area = 'output' AND age_days > 7) OR (area = 'error' AND age_days > 30)
                  OR (area = 'archive' AND age_days > 60)
                  OR (area = 'staging' AND path NOT LIKE '%/%'
                      AND (path LIKE '%.csv' OR path LIKE '%.json' OR path LIKE '%.tmp'))
                  OR (area = 'logs' AND age_days > 90
                      AND (path LIKE '%.log' OR path LIKE '%.log.gz')) THEN 'delete'
                WHEN area = 'logs' AND age_days > 3 AND path LIKE '%.log' THEN 'compress'
           END AS action,
           age_days, if(action = 'delete', size_bytes, 0) AS freed_bytes
    FROM (SELECT *, {_age_days_sql("modified_at")} AS age_days FROM stored_files)
    WHERE action IS NOT NULL"""

ARCHIVE_COPY_GAPS = f"""
    WITH named AS (SELECT *, string_split(path, '/')[-1] AS name FROM stored_files)
    SELECT a.host, a.path, if(count(c.path) = 0, 'no_copy', 'size_differs') AS problem,
           count(c.path) AS copy_count, a.size_bytes, {_age_days_sql("a.modified_at")} AS age_days,
           age_days > 60 AS due_for_deletion
    FROM named a LEFT JOIN (SELECT * FROM named WHERE area = 'lake' AND path LIKE 'archive/%') c
      ON c.host = a.host AND c.name = a.name
    WHERE a.area = 'archive'
    GROUP BY a.host, a.path, a.size_bytes, a.modified_at
    HAVING count(*) FILTER (c.size_bytes = a.size_bytes) = 0"""

TABLE_RETENTION = union_all_feeds(
    lambda feed: f"""
    SELECT '{feed.table}' AS table_name,
           (count(DISTINCT _load_date) FILTER (expired))::INTEGER AS days_dropped,
           count(*) FILTER (expired) AS rows_dropped, count(*) FILTER (NOT expired) AS rows_kept,
           min(_load_date) FILTER (NOT expired) AS oldest_kept
    FROM (SELECT _load_date, _load_date < DATE '2025-03-01' AS expired FROM {feed.table})"""
)

STORAGE_USAGE = f"""
    SELECT area, left(path, cut) AS prefix,
           (length(prefix) - length(replace(prefix, '/', '')))::INTEGER AS depth,
           count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
           {to_utc("min(modified_at)")} AS oldest, {to_utc("max(modified_at)")} AS newest
    FROM (SELECT *, unnest(range(length(path) + 1)) AS cut FROM stored_files)
    WHERE cut = 0 OR path[cut] = '/'
    GROUP BY ALL"""
