"""DuckDB SQL reference implementations of the value and log parsers.

Each package's `duckdb_sql` module builds on these to express its jobs' expected output in plain
SQL. The queries are not designed to scale; tests compare the Spark jobs against them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from feedmill.feeds import FEEDS, Feed

DATE_FORMATS = {
    "yyyy-MM-dd": (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    "d-MMM-yyyy": (r"\d\d?-[A-Za-z]{3}-\d{4}", "%d-%b-%Y"),
    "M/d/yyyy": (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    "d/M/yyyy": (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    "yyyyMMdd": (r"\d{8}", "%Y%m%d"),
    "M-d-yyyy": (r"\d\d?-\d\d?-\d{4}", "%m-%d-%Y"),
}


def union_all_feeds(
    build_query: Callable[[Feed], str], feeds: Iterable[Feed] = FEEDS
) -> str:
    return " UNION ALL ".join(build_query(feed) for feed in feeds)


def trim_whitespace(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(13))"


def normalize_nulls(text: str) -> str:
    trimmed = trim_whitespace(text)
    return f"(CASE WHEN lower({trimmed}) NOT IN ('', 'null', 'n/a', 'none', 'nil') THEN {trimmed} END)"


def _parse_number(text: str, pattern: str, sql_type: str) -> str:
    cleaned = f"regexp_replace({trim_whitespace(text)}, '[$€£¥,]', '', 'g')"
    return rf"""TRY_CAST(CASE WHEN regexp_full_match({cleaned}, '-?{pattern}') THEN {cleaned}
        WHEN regexp_full_match({cleaned}, '\({pattern}\)') THEN '-' || ({cleaned})[2:-2] END AS {sql_type})"""


def amount(text: str) -> str:
    return _parse_number(text, r"\d+(\.\d+)?", "DECIMAL(18, 2)")


def parse_integer(text: str) -> str:
    return _parse_number(text, r"\d+", "INTEGER")


def parse_date_with_format(text: str, fmt: str) -> str:
    pattern, strptime_format = DATE_FORMATS[fmt]
    parsed = f"try_strptime({text}, '{strptime_format}')"
    return (
        f"(CASE WHEN regexp_full_match({text}, '{pattern}') AND year({parsed}) > 0"
        f" THEN {parsed}::DATE END)"
    )


def day(text: str) -> str:
    return f"coalesce({', '.join(parse_date_with_format(trim_whitespace(text), fmt) for fmt in DATE_FORMATS)})"


def to_utc(timestamp: str) -> str:
    """Convert a zoned timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_utc_timestamp(text: str) -> str:
    trimmed = trim_whitespace(text)
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-](0\d|1[0-8]):[0-5]\d)"
    parsed = f"try_strptime(replace({trimmed}, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')"
    return f"(CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {to_utc(parsed)} END)"


def normalize_phone(text: str) -> str:
    national_pattern = r"\(?\d{3}(\) ?|[-. ])?\d{3}[-. ]?\d{4}"
    return rf"""(CASE WHEN regexp_full_match({text}, '{national_pattern}')
        THEN '+1' || regexp_replace({text}, '\D', '', 'g') ELSE {text} END)"""


def percentage(part: str, total: str) -> str:
    basis_points = f"coalesce((20000 * {part} + {total}) // nullif(2 * {total}, 0), 0)"
    return f"({basis_points}::INTEGER * 0.01)::DECIMAL(5, 2)"


def severity(errors: str, total: str) -> str:
    return f"""CASE WHEN 100 * {errors} > 15 * {total} THEN 'CRITICAL'
        WHEN 100 * {errors} > 5 * {total} THEN 'WARNING' ELSE 'INFO' END"""


def order_by_latest(feed: Feed) -> str:
    columns = ("_load_date", "_source_file", *feed.columns)
    return ", ".join(f'"{name}" DESC NULLS LAST' for name in columns)


def select_latest_records(feed: Feed, *extra_keys: str) -> str:
    return f"""SELECT * FROM {feed.table} WHERE {feed.key} <> '' QUALIFY row_number() OVER (
        PARTITION BY {", ".join((feed.key, *extra_keys))} ORDER BY {order_by_latest(feed)}) = 1"""


def cells(columns_by_feed: dict[Feed, Iterable[str]]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{feed.table}' AS table_name, '{name}' AS column_name,
                   {feed.key} AS record_key, "{name}" AS raw_value FROM {feed.table}"""
        for feed, names in columns_by_feed.items()
        for name in names
    )


ALL_CELLS = cells({feed: feed.columns for feed in FEEDS})

ALL_KEYS = union_all_feeds(
    lambda feed: f"""SELECT '{feed.table}' AS table_name, _load_date AS load_date,
                            {feed.key} AS business_key FROM {feed.table}"""
)

CRITICAL_KEYWORDS = """['fatal', 'critical', 'oom', 'out of memory', 'disk full', 'connection refused',
    'permission denied', 'segmentation fault', 'killed', 'no space left on device']"""

_REQUEST_PATTERN = (
    r"^([^ ]+) [^ ]+ [^ ]+ \[(\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-](?:0\d|1[0-8])[0-5]\d)\] "
    r'"([A-Z]+) ([^ ]+) HTTP/[^ "]+" (\d{3}) (\d{1,15}|-) "([^"]*)" "([^"]*)"(?: (\d+(?:\.\d+)?))?$'
)

REQUESTS = f"""
    SELECT line_id, m.client AS client_ip,
           {to_utc("try_strptime(m.stamp, '%d/%b/%Y:%H:%M:%S %z')")} AS requested_at,
           try_strptime(m.stamp[1:11], '%d/%b/%Y')::DATE AS log_date, m.method, m.url,
           regexp_replace(split_part(m.url, '?', 1), '/[0-9]+', '/:id', 'g') AS endpoint,
           TRY_CAST(m.status AS INTEGER) AS status,
           coalesce(TRY_CAST(m.bytes AS BIGINT), 0) AS bytes,
           m.referer, m.agent AS user_agent, TRY_CAST(m.ms AS DOUBLE) AS response_ms
    FROM (SELECT line_id, regexp_extract(line, '{_REQUEST_PATTERN}',
            ['client', 'stamp', 'method', 'url', 'status', 'bytes', 'referer', 'agent', 'ms']) AS m
          FROM access_log)
    WHERE requested_at IS NOT NULL"""


def _parse_timestamped_lines(fields_pattern: str, group_names: str) -> str:
    pattern = rf"(?s)^\[(\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d)\] {fields_pattern} (.*)$"
    return f"""
        SELECT line_id, host, line, try_strptime(m.stamp, '%Y-%m-%d %H:%M:%S') AS logged_at, m.*
        FROM (SELECT *, regexp_extract(line, '{pattern}', ['stamp', {group_names}, 'message']) AS m
              FROM job_log)
        WHERE logged_at IS NOT NULL"""


LOG_ENTRIES = _parse_timestamped_lines(
    r"\[(DEBUG|INFO|WARN|ERROR)\] \[([^ :\[\]]+):(\d{1,9})\]",
    "'level', 'script', 'script_line'",
)
FINDINGS = _parse_timestamped_lines(
    r"\[(PASS|WARN|FAIL)\] ([^ :]+):([^ :]+):", "'level', 'check_type', 'target'"
)

HEALTH_CHECK_RESULTS = f"""
    SELECT host, {to_utc("checked_at")} AS checked_at, c.name AS check_name,
           bool_or(c.ok IS NOT TRUE) AS fails
    FROM (SELECT host, checked_at, unnest(checks) AS c FROM health_runs)
    WHERE c.name <> '' GROUP BY ALL"""
