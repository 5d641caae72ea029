"""Utilities for controlling DataFrame materialization, caching and query execution."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.session import get_checkpoint_dir
from feedmill.storage import Storage

T = TypeVar("T")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _new_table_folder(spark: SparkSession) -> str:
    get_checkpoint_dir(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"


def materialize_as_table(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as Parquet to give the optimizer accurate size statistics.

    The checkpoint used by `materialize` retains only an estimate. This can make a tiny aggregate
    look too large to broadcast, and iterative self-joins square the estimate on each pass until
    planning alone takes minutes. Filters on `partition_by` columns benefit from partition pruning.
    """
    path = _new_table_folder(rows.sparkSession)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame like `materialize_as_table`, deleting its directory on exit."""
    spark = rows.sparkSession
    path = _new_table_folder(rows.sparkSession)
    rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        Storage(spark, path).remove_own(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores, to parallelize expensive parsing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    The optimizer inlines a regular projection into every filter and lambda that references it.
    Generators act as an optimization barrier, so a single-element `inline` prevents re-evaluation.
    """
    fields = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", inline(array(fields)))


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with few rows per key.

    The lookup is materialized first so that its actual size determines the join strategy. Within
    the broadcast threshold, `rows` is not shuffled. Above it, Spark splits skewed partitions,
    which it cannot do when the lookup is an unmaterialized aggregation.
    """
    condition = on if isinstance(on, Column) else list(on)
    return rows.join(materialize_as_table(lookup_df), condition, how)


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key_col: str, arrival_col: str
) -> DataFrame:
    """Semi-join the wide `rows` to `keys_df`, which is first materialized as a narrow projection.

    The scan of `rows` skips everything before the earliest `arrival_col` value in `keys_df`.
    """
    keys_df = materialize_as_table(
        keys_df.select(key_col, col(arrival_col).alias("_arrival"))
    )
    # Collect the timestamp as a string to avoid conversion through the local time zone.
    (min_arrival,) = keys_df.agg(F.min("_arrival").cast("string")).first()
    min_arrival = lit(min_arrival).cast(rows.schema[arrival_col].dataType)
    return rows.where(col(arrival_col) >= min_arrival).join(
        keys_df, key_col, "left_semi"
    )


def run_together(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
