"""Parse access logs, job logs and quality report findings into typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, split

from feedmill.functions.dates import YEAR_PATTERN
from feedmill.functions.text import sql_string, anchor_pattern
from feedmill.operators.frames import evaluate_once, repartition_if_small
from feedmill.sources.tables import read_table

_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"

# Combined Log Format, optionally followed by the response time in milliseconds.
REQUEST_LINE_PATTERN = (
    r"(?<client>[^ ]++) [^ ]++ [^ ]++ "
    rf"\[(?<stamp>\d\d/{_MONTH_PATTERN}/{YEAR_PATTERN}:\d\d:\d\d:\d\d [+-]\d{{4}})\] "
    r'"(?<method>[A-Z]++) (?<url>[^ ]++) HTTP/[^ "]++" (?<status>\d{3}) (?<bytes>\d{1,15}|-) '
    r'"(?<referer>[^"]*+)" "(?<agent>[^"]*+)"(?: (?<millis>\d++(?:\.\d++)?))?'
)

# The timestamp is followed by `[LEVEL] [script:number] ` or `[STATUS] check_type:target: `.
JOB_LOG_LINE_PATTERN = (
    rf"\[(?<stamp>{YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d)\] (?:"
    r"\[(?<level>DEBUG|INFO|WARN|ERROR)\] \[(?<script>[^ :\[\]]++):(?<number>\d{1,9})\]|"
    r"\[(?<status>PASS|WARN|FAIL)\] (?<family>[^ :]++):(?<target>[^ :]++):"
    r") (?<message>.*+)"
)


def _extract_groups(lines: DataFrame, pattern: str, groups: Sequence[str]) -> DataFrame:
    """Add a `part` struct of named capture groups, all null if `line` does not match.

    Lines contain no newlines, so a single regex match can emit all groups as a newline-delimited
    string. This is much cheaper than matching once per field.
    """
    joined = regexp_replace(
        "line", anchor_pattern(pattern), "".join(f"\n${{{name}}}" for name in groups)
    )
    fields = ", ".join(
        f"get(_groups, {n}) AS {name}" for n, name in enumerate(groups, start=1)
    )
    df = evaluate_once(lines, _groups=split(joined, "\n"))
    return df.selectExpr("* EXCEPT (_groups)", f"struct({fields}) AS part")


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Add a `parsed` flag and the request fields, which are all null for unparseable lines."""
    groups = [
        "client",
        "stamp",
        "method",
        "url",
        "status",
        "bytes",
        "referer",
        "agent",
        "millis",
    ]
    df = evaluate_once(
        _extract_groups(lines, REQUEST_LINE_PATTERN, groups),
        requested_at=F.expr("try_to_timestamp(part.stamp, 'dd/MMM/yyyy:HH:mm:ss Z')"),
    )
    fields = {
        "client_ip": "part.client",
        "log_date": "try_to_date(left(part.stamp, 11), 'dd/MMM/yyyy')",
        "method": "part.method",
        "url": "part.url",
        "endpoint": "regexp_replace(substring_index(part.url, '?', 1), '/[0-9]+', '/:id')",
        "status": "int(part.status)",
        "bytes": "bigint(replace(part.bytes, '-', '0'))",
        "referer": "part.referer",
        "user_agent": "part.agent",
        "response_ms": "double(nullif(part.millis, ''))",
    }
    return df.selectExpr(
        "* EXCEPT (part)",
        "requested_at IS NOT NULL AS parsed",
        *(
            f"if(requested_at IS NULL, NULL, {expr}) AS {name}"
            for name, expr in fields.items()
        ),
    )


def extract_requests(lines: DataFrame) -> DataFrame:
    """Parse access log lines into requests, dropping unparseable lines."""
    return parse_access_log(lines).filter("parsed")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_requests(
        repartition_if_small(read_table(spark, data_dir, "access_log").select("line"))
    )


def parse_job_log(lines: DataFrame) -> DataFrame:
    """Add each line's `kind` (`entry`, `finding` or `other`) and the fields of that kind."""
    groups = [
        "stamp",
        "level",
        "script",
        "number",
        "status",
        "family",
        "target",
        "message",
    ]
    df = evaluate_once(
        _extract_groups(lines, JOB_LOG_LINE_PATTERN, groups),
        logged_at=F.expr("try_to_timestamp(part.stamp, 'yyyy-MM-dd HH:mm:ss')"),
    )
    kind_sql = (
        "CASE WHEN logged_at IS NULL THEN 'other' WHEN part.level <> '' THEN 'entry'"
    )
    return df.withColumn("kind", F.expr(f"{kind_sql} ELSE 'finding' END")).selectExpr(
        "* EXCEPT (part)",
        "CASE kind WHEN 'entry' THEN part.level WHEN 'finding' THEN part.status END AS level",
        "if(kind = 'entry', part.script, NULL) AS script",
        "int(if(kind = 'entry', part.number, NULL)) AS script_line",
        "if(kind = 'finding', part.family, NULL) AS check_type",
        "if(kind = 'finding', part.target, NULL) AS target",
        "if(kind = 'other', line, part.message) AS message",
    )


def read_job_log_entries(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = ()
) -> DataFrame:
    """Read and parse the job log entries in `data_dir`.

    If `keywords` is given, lines that contain none of them are filtered out before parsing.
    """
    lines = read_table(spark, data_dir, "job_log")
    if keywords:
        predicates = (f"contains(line, {sql_string(keyword)})" for keyword in keywords)
        lines = lines.filter(" OR ".join(predicates))
    return parse_job_log(lines if keywords else repartition_if_small(lines)).filter(
        "kind = 'entry'"
    )


def filter_monitored_lines(job_log: DataFrame) -> DataFrame:
    """Keep lines from monitored `.log` files, excluding quality reports."""
    return job_log.filter("endswith(log_file, '.log')")
