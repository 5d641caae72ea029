"""Encoding detection (UTF-8 or Latin-1) for files with no declared encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, length, md5, octet_length, regexp_replace

from feedmill.operators.frames import evaluate_once, materialize_as_table
from feedmill.sinks.parquet import append_new
from feedmill.sources.feed_files import FILE_COLUMNS
from feedmill.workspace import Workspace


def decode_deliveries(raw_files: DataFrame) -> DataFrame:
    """Decode each file's `bytes` into `content`, adding the detected `encoding` and `bytes_in`.

    Files that fail strict UTF-8 validation fall back to Latin-1, which maps every byte to a
    character, so decoding is lossless.
    """
    validated = evaluate_once(
        raw_files, as_utf8=expr("try_validate_utf8(string(bytes))")
    )
    return validated.selectExpr(
        *FILE_COLUMNS[:-1],
        "coalesce(as_utf8, decode(bytes, 'ISO-8859-1')) AS content",
        """CASE WHEN as_utf8 IS NULL THEN 'latin-1'
                WHEN length(as_utf8) = length(bytes) THEN 'ascii'
                ELSE 'utf-8' END AS encoding""",
        "bigint(length(bytes)) AS bytes_in",
    )


def land_deliveries(raw_files: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep new files' `bytes` in `archive/originals` and their text in `tables/landed_files`.

    Returns the whole table of landed files, from which validation and loading read.
    """
    raw_files = materialize_as_table(raw_files)
    append_new(workspace, "archive/originals", raw_files, ["file_id"])
    return append_new(
        workspace, "tables/landed_files", decode_deliveries(raw_files), ["file_id"]
    ).read()


def encoding_report(landed_files: DataFrame) -> DataFrame:
    """Return each landed file's encoding, sizes and content checksum."""
    return landed_files.select(
        "file_id",
        "encoding",
        "bytes_in",
        octet_length("content").cast("bigint").alias("bytes_out"),
        length(regexp_replace("content", r"[\x00-\x7F]+", ""))
        .cast("bigint")
        .alias("non_ascii_characters"),
        md5("content").alias("content_md5"),
    )
