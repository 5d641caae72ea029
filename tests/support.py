"""Test helpers for writing input tables, comparing results and collecting Spark job metrics."""

from __future__ import annotations

import itertools
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedmill.feeds import FEEDS

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us", "UTC")

ARROW_TYPES = {
    "landed_files": dict(
        file_id=_LONG, folder=_TEXT, file_name=_TEXT, modified_at=_TIME, content=_TEXT
    ),
    "api_pages": dict(
        run_id=_LONG, vendor=_TEXT, endpoint=_TEXT, page_no=_INT, attempt=_INT
    )
    | dict(http_status=_INT, fetched_at=_TIME, body=_TEXT),
    "access_log": dict(line_id=_LONG, host=_TEXT, line=_TEXT),
    "job_log": dict(
        line_id=_LONG,
        host=_TEXT,
        log_file=_TEXT,
        rotation=_INT,
        written_at=_TIME,
        line=_TEXT,
    ),
    "health_runs": dict(
        host=_TEXT,
        checked_at=_TIME,
        checks=pa.list_(pa.struct({"name": _TEXT, "ok": pa.bool_()})),
    ),
    "stored_files": dict(
        host=_TEXT, area=_TEXT, path=_TEXT, size_bytes=_LONG, modified_at=_TIME
    ),
    "disk_samples": dict(
        host=_TEXT, volume=_TEXT, sampled_at=_TIME, used_bytes=_LONG, total_bytes=_LONG
    ),
    **{
        feed.table: dict.fromkeys(feed.columns, _TEXT)
        | dict(_load_date=pa.date32(), _source_file=_TEXT)
        for feed in FEEDS
    },
}

_PART_NUMBERS = itertools.count()


def write_tables(folder: Path | str, **tables: Iterable[dict]) -> str:
    """Append rows to each named table as one Parquet part file and return the data directory."""
    for table_name, rows in tables.items():
        table_path = Path(folder, f"{table_name}.parquet")
        table_path.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            list(rows), pa.schema(ARROW_TYPES[table_name])
        )
        pq.write_table(arrow_table, table_path / f"part-{next(_PART_NUMBERS)}.parquet")
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows as dicts, with timestamps as naive UTC datetimes."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return [
        {
            k: v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
        for row in rows
    ]


def make_landed_file(
    file_id: int,
    name: str,
    content: str,
    modified_at="2025-02-03 10:00",
    folder="input",
) -> dict:
    mtime = datetime.fromisoformat(modified_at)
    return dict(
        file_id=file_id,
        folder=folder,
        file_name=name,
        modified_at=mtime,
        content=content,
    )


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect `rows_read` and `shuffle_bytes` metrics for the Spark jobs run in the block.

    The yielded counter is only populated after the block exits.
    """
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), shuffle_bytes=stage.shuffleWriteBytes()
        )


def run_sql(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _row_sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted((tuple(row) for row in actual_df.collect()), key=_row_sort_key)
    expected_rows = sorted((tuple(row) for row in expected), key=_row_sort_key)
    for row, expected_row in itertools.zip_longest(
        actual_rows, expected_rows, fillvalue=()
    ):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert (
            matches
        ), f"found {row}\nwanted {expected_row}\n({len(actual_rows)} and {len(expected_rows)} rows)"


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    if expected:
        assert actual_df.columns == list(expected[0])
    assert_rows(actual_df, (row.values() for row in expected))
