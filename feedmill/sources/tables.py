"""Read the input tables of a data folder, each stored as `<name>.parquet` or `<name>/`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from feedmill.feeds import FEEDS, Feed
from feedmill.functions.text import sql_string
from feedmill.session import configure_session
from feedmill.sources.retired import PARTITION_NAME_EXPR, list_retired_partitions
from feedmill.storage import Storage, escape_glob

SCHEMAS = {
    "landed_files": (
        "file_id bigint, folder string, file_name string, modified_at timestamp, content string"
    ),
    "api_pages": (
        "run_id bigint, vendor string, endpoint string, page_no int, attempt int,"
        " http_status int, fetched_at timestamp, body string"
    ),
    "access_log": "line_id bigint, host string, line string",
    "job_log": (
        "line_id bigint, host string, log_file string, rotation int, written_at timestamp,"
        " line string"
    ),
    "health_runs": (
        "host string, checked_at timestamp, checks array<struct<name: string, ok: boolean>>"
    ),
    "stored_files": (
        "host string, area string, path string, size_bytes bigint, modified_at timestamp"
    ),
    "disk_samples": (
        "host string, volume string, sampled_at timestamp, used_bytes bigint, total_bytes bigint"
    ),
    **{feed.table: feed.schema for feed in FEEDS},
}

MAX_BATCH_BYTES = 256 * 1024**3

# By default a file stream ignores files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"


def _resolve_table_path(storage: Storage, data_dir: str, name: str) -> str:
    path = f"{data_dir.rstrip('/')}/{name}"
    return f"{path}.parquet" if storage.exists(f"{path}.parquet") else path


def _exclude_retired_partitions(
    df: DataFrame, storage: Storage, path: str
) -> DataFrame:
    """Filter out retired partitions and drop `_batch` so workspace tables can be used as input."""
    if "_batch" not in df.columns:
        return df
    if retired := list_retired_partitions(storage, path):
        df = df.filter(
            f"{PARTITION_NAME_EXPR} NOT IN ({', '.join(map(sql_string, retired))})"
        )
    return df.drop("_batch")


def _read(spark: SparkSession, data_dir: str, names: list[str]) -> list[DataFrame]:
    configure_session(spark)
    storage = Storage(spark, data_dir)
    paths = {name: _resolve_table_path(storage, data_dir, name) for name in names}
    return [
        _exclude_retired_partitions(
            spark.read.load(path, "parquet", SCHEMAS[name]), storage, path
        )
        for name, path in paths.items()
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return _read(spark, data_dir, [name])[0]


def read_feed_tables(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    """Read the warehouse table for each of the given feeds."""
    feeds = list(dict.fromkeys(feeds))
    return dict(zip(feeds, _read(spark, data_dir, [feed.table for feed in feeds])))


def read_retired_partitions(spark: SparkSession, data_dir: str, name: str) -> set[str]:
    """Return the partitions dropped from a table, each as `_batch=.../_load_date=...`."""
    storage = Storage(spark, data_dir)
    return list_retired_partitions(
        storage, _resolve_table_path(storage, data_dir, name)
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    storage = Storage(spark, data_dir)
    return storage.exists(_resolve_table_path(storage, data_dir, name))


def list_available_feeds(spark: SparkSession, data_dir: str) -> list[Feed]:
    """List the feeds whose tables exist in `data_dir`."""
    return [feed for feed in FEEDS if has_table(spark, data_dir, feed.table)]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table's existing and newly arriving Parquet files.

    A large backlog is processed in size-limited micro-batches, with a checkpoint after each.
    """
    configure_session(spark)
    storage = Storage(spark, data_dir)
    path = _resolve_table_path(storage, data_dir, name)
    # A file stream requires a directory or glob, so express a single file's path as a glob.
    source = f"{escape_glob(path[:-1])}[{path[-1]}]" if storage.is_file(path) else path
    reader = spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=UNLIMITED_FILE_AGE
    )
    return _exclude_retired_partitions(
        reader.load(source, "parquet", SCHEMAS[name]), storage, path
    )
