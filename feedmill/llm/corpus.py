"""Readers for text corpus tables, and the document column expressions shared by all operators."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from feedmill.session import configure_session
from feedmill.storage import Storage

SMALL_BYTES_PER_CORE = 4 * 1024**2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table."""
    configure_session(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a text table, repartitioning it if it is too small to give every core an input split."""
    configure_session(spark)
    df = spark.read.parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = Storage(spark, path).size(path) < n_cores * SMALL_BYTES_PER_CORE
    return df.repartition(n_cores) if is_small else df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return read_texts(spark, f"{data_dir}/documents.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def whole_text(column: str = "text") -> Column:
    """Return `column` as a string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same `doc_id`."""
    # Cast to the type the key has once stored, so the partitioning from a join on it can be reused.
    return struct("doc_id", xxhash64("text")).cast("struct<doc_id: long, text: long>")


def sample_by_hash(df: DataFrame, limit: int, *columns: str) -> DataFrame:
    """Sample up to `limit` rows deterministically, regardless of row order and partitioning."""
    return df.orderBy(xxhash64(*columns)).limit(limit)
