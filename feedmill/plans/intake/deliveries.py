"""Archive landed files and detect duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from feedmill.functions.dates import seconds_between
from feedmill.functions.text import trim_whitespace
from feedmill.operators.frames import skew_safe_join, cached
from feedmill.operators.ordered import look_back
from feedmill.sinks.files import Archive
from feedmill.sources.feed_files import filter_feed_files
from feedmill.sources.tables import read_table
from feedmill.workspace import Workspace


def archive_landed_files(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Archive all feed files by date for use in backfills, including malformed files.

    Returns each file's size and checksum as read back from the archive.
    """
    archive = Archive(Workspace(spark, workspace_dir))
    archive.add(filter_feed_files(read_table(spark, data_dir, "landed_files")))
    return archive.read().selectExpr(
        "file_id",
        "archive_name",
        "bigint(octet_length(content)) AS size_bytes",
        "md5(content) AS content_md5",
    )


def find_redeliveries(files: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file's content, each with the original's ID."""
    file_hashes = files.filter(trim_whitespace(col("content")) != "").selectExpr(
        "file_id",
        "file_name",
        "modified_at",
        "sha2(content, 256) AS digest",
        "1L AS deliveries",
    )
    with cached(file_hashes):
        originals = (
            file_hashes.groupBy("digest")
            .agg(
                F.min(struct("modified_at", "file_id", "file_name")).alias("original"),
                count("*").alias("files"),
            )
            .filter("files > 1")
            .drop("files")
        )
        ranked_files = look_back(
            skew_safe_join(file_hashes, originals, ["digest"]),
            keys=["digest"],
            order=["modified_at", "file_id"],
            totals={"earlier": "deliveries"},
        )
    return ranked_files.filter("earlier > 0").select(
        "file_id",
        col("original.file_id").alias("original_file_id"),
        expr("file_name = original.file_name AS same_name"),
        seconds_between("original.modified_at", "modified_at").alias("delay_seconds"),
        expr("earlier + 1 AS copy_no"),
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate file deliveries so that they are not loaded twice.

    Files are compared by SHA-256 hash to avoid shuffling their contents.
    """
    return find_redeliveries(read_table(spark, data_dir, "landed_files"))
