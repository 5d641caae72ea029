"""Compressed blocks of int64 rows for Spark to shuffle, store and join.

One Spark row per token is many times larger than the text; a row in a block takes only a few bytes.
Within a task, a table is a NumPy array of shape (n_columns, n_rows).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from feedmill.llm.arrays import BLOCK_ROWS, map_blocks, lengths_to_offsets
from feedmill.llm.hashing import HashIndex, row_hashes
from feedmill.llm.tasks import map_batches
from feedmill.session import get_checkpoint_dir
from feedmill.storage import Storage

ROWS_PER_CHUNK = 2**20
# Values below this take three bytes before compression. All others go in an overflow buffer.
_UINT24_MAX = 2**24 - 1
_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["shard", "kind", "n_columns", "n_rows"], pa.int32())
    | {"planes": pa.list_(pa.binary())}
)
_SPARK_SCHEMA = from_arrow_schema(_ARROW_SCHEMA)


def _combine_byte_planes(
    high: np.ndarray, middle: np.ndarray, low: np.ndarray
) -> np.ndarray:
    return (high.astype(np.uint16) << 8 | middle).astype(np.uint32) << 8 | low


class ShuffleBlock(NamedTuple):
    """Compressed rows for one `shard`. `kind` distinguishes tables that share a shuffle."""

    shard: int
    kind: int
    n_columns: int
    n_rows: int
    planes: list[bytes]

    def rows(self) -> np.ndarray:
        return _unpack_blocks([self])


def _unpack_blocks(parcels: list[ShuffleBlock]) -> np.ndarray:
    """Decode blocks of one kind into rows, concatenating their byte planes before widening."""
    codec = pa.Codec("zstd")
    n_columns = parcels[0].n_columns
    offsets = lengths_to_offsets([block.n_rows for block in parcels])

    def read_plane(block: ShuffleBlock, i: int) -> np.ndarray:
        buffer = codec.decompress(block.planes[i], n_columns * block.n_rows)
        return np.frombuffer(buffer, np.uint8).reshape(n_columns, block.n_rows)

    planes = [
        _concat_chunks([read_plane(block, i) for block in parcels]).ravel()
        for i in range(3)
    ]
    values = map_blocks(_combine_byte_planes, *planes, rows=4 * BLOCK_ROWS)
    candidates = np.flatnonzero(planes[0] == _UINT24_MAX >> 16)
    overflow = candidates[values[candidates] == _UINT24_MAX]
    counts = [len(overflow)]
    if len(parcels) > 1:
        block_ids = (
            np.searchsorted(offsets, overflow % max(offsets[-1], 1), "right") - 1
        )
        overflow, counts = (
            overflow[np.argsort(block_ids, kind="stable")],
            np.bincount(block_ids).tolist(),
        )
    buffers = (
        codec.decompress(block.planes[-1], 8 * n) for block, n in zip(parcels, counts)
    )
    values[overflow] = np.frombuffer(b"".join(buffers), "<i8")
    values = values.reshape(n_columns, offsets[-1])
    for start, end in pairwise(offsets):
        np.bitwise_xor.accumulate(values[0, start:end], out=values[0, start:end])
    return values


def pack_block(shard: int, kind: int, rows: np.ndarray) -> ShuffleBlock:
    """Compress rows losslessly. Works best with small values and a slowly varying first column."""
    codec = pa.Codec("zstd")
    values = rows.astype("<i8", order="C")
    values[0, 1:] ^= rows[0, :-1]
    clamped = np.minimum(values.view("<u8"), _UINT24_MAX).astype(np.uint32).ravel()
    planes = [(clamped >> shift).astype(np.uint8) for shift in (16, 8, 0)]
    planes.append(values.ravel()[clamped == _UINT24_MAX])
    return ShuffleBlock(
        shard, kind, *rows.shape, [codec.compress(p, asbytes=True) for p in planes]
    )


def partition_by_shard(
    shard_ids: np.ndarray, kind: int, rows: np.ndarray
) -> Iterator[ShuffleBlock]:
    """Partition rows into one block per non-empty shard, preserving row order."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    positions = np.empty_like(order)
    partitioned = np.empty(rows.shape, np.int64)
    sizes = np.bincount(shard_ids)
    positions[order] = np.arange(len(order))
    # Scatter the rows instead of gathering them per shard, so that memory is read sequentially.
    for target, column in zip(partitioned, rows):
        target[positions] = column
    offsets = lengths_to_offsets(sizes)
    for shard in np.flatnonzero(sizes).tolist():
        yield pack_block(
            shard, kind, partitioned[:, offsets[shard] : offsets[shard + 1]]
        )


def _concat_chunks(chunks: list[np.ndarray]) -> np.ndarray:
    return np.hstack(chunks) if len(chunks) > 1 else chunks[0]


def iter_row_chunks(parcels: Iterable[ShuffleBlock], kind: int) -> Iterator[np.ndarray]:
    """Yield the rows of the given kind in chunks of about `ROWS_PER_CHUNK`."""
    pending, n_rows = [], 0
    for block in parcels:
        if block.kind == kind:
            pending.append(block)
            n_rows += block.n_rows
        if n_rows >= ROWS_PER_CHUNK:
            yield _unpack_blocks(pending)
            pending, n_rows = [], 0
    if pending:
        yield _unpack_blocks(pending)


def read_all_rows(
    parcels: Iterable[ShuffleBlock], kind: int, n_columns: int
) -> np.ndarray:
    """Return all rows of the given kind, or an empty array if there are none."""
    return _concat_chunks(
        list(iter_row_chunks(parcels, kind)) or [np.empty((n_columns, 0), np.int64)]
    )


def sort_for_compression(rows: np.ndarray, columns: tuple[int, int, int]) -> np.ndarray:
    """Cluster rows by three columns to improve compression.

    The sort key uses only 8, 16 and 19 bits of those columns. That leaves room for the row index
    in the same integer, and sorting integers is several times faster than sorting rows.
    """
    index_bits = rows.shape[1].bit_length()

    def pack_sort_key(
        first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> np.ndarray:
        third = np.minimum(third.view(np.uint64), 2**19 - 1).view(np.int64)
        return (
            ((first << 16 | second & 0xFFFF) << 19 | third)
            << 21
            >> index_bits
            << index_bits
        )

    sort_keys = map_blocks(pack_sort_key, *(rows[i] for i in columns)) | np.arange(
        rows.shape[1]
    )
    return rows.take(np.sort(sort_keys) & 2**index_bits - 1, axis=1)


def sum_by_key(rows: np.ndarray, n_values: int = 1) -> np.ndarray:
    """Sum the last `n_values` columns, grouping by all other columns and preserving order."""
    groups = HashIndex(row_hashes(*rows[:-n_values]))
    distinct_indices = groups.distinct()
    totals = rows.take(distinct_indices, axis=1)
    for total, values in zip(totals[-n_values:], rows[-n_values:]):
        total[:] = groups.sums(values).take(distinct_indices)
    return totals


def sum_chunks_by_key(chunks: Iterator[np.ndarray], n_values: int = 1) -> np.ndarray:
    """Apply `sum_by_key` across one or more chunks, loading only one chunk at a time."""
    totals = sum_by_key(next(chunks), n_values)
    for rows in chunks:
        totals = sum_by_key(np.hstack([totals, rows]), n_values)
    return totals


def iter_shuffle_blocks(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[ShuffleBlock]:
    """Yield the shuffle blocks in a Spark task's Arrow batches."""
    for batch in batches:
        yield from map(
            ShuffleBlock, *(batch[name].to_pylist() for name in ShuffleBlock._fields)
        )


def _to_arrow_table(parcels: Iterable[ShuffleBlock]) -> pa.Table:
    return pa.Table.from_pylist([block._asdict() for block in parcels], _ARROW_SCHEMA)


def to_parcels(
    rows: DataFrame, work: Callable[..., Iterable[Iterable[ShuffleBlock]]]
) -> DataFrame:
    """Convert rows to shuffle blocks. `work` maps each task's batches to groups of blocks."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return filter(None, (list(zip(*blocks)) for blocks in work(batches)))

    return map_batches(rows, process_partition, _SPARK_SCHEMA)


def per_shard(
    parcels: DataFrame, work: Callable[[list[ShuffleBlock]], Iterable[ShuffleBlock]]
) -> DataFrame:
    """Group blocks by shard, apply `work` to each group and return the resulting blocks."""
    return parcels.groupBy("shard").applyInArrow(
        lambda group: _to_arrow_table(work(list(iter_shuffle_blocks([group])))),
        _SPARK_SCHEMA,
    )


class ShardStore:
    """Stores blocks in a new shared directory, bucketed by shard so joins do not shuffle them."""

    def __init__(self, spark: SparkSession, n_shards: int):
        get_checkpoint_dir(spark)
        self._spark = spark
        self._n_shards = n_shards
        self._name = f"shards_{uuid.uuid4().hex}"
        self._folder = f"{spark.sparkContext.getCheckpointDir()}/{self._name}"
        self._parcels = None

    def add(self, parcels: DataFrame) -> None:
        """Append blocks. Bucketing needs a catalog entry, but only until the scan is resolved."""
        self._spark.sql(
            f"CREATE TABLE {self._name} ({_SPARK_SCHEMA.toDDL()}) USING parquet"
            " OPTIONS (compression 'none', `parquet.enable.dictionary` 'false')"
            f" CLUSTERED BY (shard) INTO {self._n_shards} BUCKETS LOCATION {{folder}}",
            folder=self._folder,
        )
        try:
            parcels.write.insertInto(self._name)
            self._parcels = self._spark.table(self._name)
        finally:
            self._spark.sql(f"DROP TABLE {self._name}")

    def read(self, kind: int) -> DataFrame:
        return self._parcels.where(f"kind = {kind}")

    def join(
        self, parcels: DataFrame, work: Callable[..., Iterable[ShuffleBlock]]
    ) -> DataFrame:
        """Cogroup by shard and apply `work(stored, incoming)` to each shard in `parcels`."""

        def join_shard(stored: pa.Table, incoming: pa.Table) -> pa.Table:
            sides = (list(iter_shuffle_blocks([side])) for side in (stored, incoming))
            return _to_arrow_table(work(*sides) if len(incoming) else [])

        cogrouped = self._parcels.groupBy("shard").cogroup(parcels.groupBy("shard"))
        return cogrouped.applyInArrow(join_shard, _SPARK_SCHEMA)

    def discard(self) -> None:
        """Delete the directory created by this store."""
        Storage(self._spark, self._folder).remove_own(self._folder)
