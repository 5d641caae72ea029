"""Run Python functions over text inside Spark tasks, in Arrow batches of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.llm.arrays import lengths_to_offsets
from feedmill.llm.corpus import whole_text
from feedmill.session import get_checkpoint_dir
from feedmill.storage import Storage

BATCH_BYTES = 4 * 1024**2
BATCH_ROWS = 2**16
PACKAGE_ARCHIVE_NAME = "feedmill-library.zip"

_distribution_lock = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    sc = spark.sparkContext
    with _distribution_lock:
        if any(name.endswith(PACKAGE_ARCHIVE_NAME) for name in sc.listFiles):
            return
        package = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        get_checkpoint_dir(spark)
        path = f"{sc.getCheckpointDir()}/{PACKAGE_ARCHIVE_NAME}"
        Storage(spark, path).write_bytes(path, buffer.getvalue())
        sc.addPyFile(path)


class _LazyValue:
    def __init__(self, factory: Callable, args: tuple):
        self.build, self.arguments = factory, args

    @cached_property
    def built(self):
        return self.build(*self.arguments)


class WorkerSingleton[T]:
    """Handle to a lazily initialised per-worker value. Call it inside a task to get the value."""

    def __init__(self, broadcast: Broadcast[_LazyValue]):
        self._shared = broadcast

    def __call__(self) -> T:
        return self._shared.value.built

    def release(self) -> None:
        """Destroy the broadcast variable. Call only when no task will need the value again."""
        self._shared.destroy()


def broadcast_singleton[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> WorkerSingleton[T]:
    """Broadcast `args` and return a handle to `factory(*args)`, built once per Python worker."""
    return WorkerSingleton(spark.sparkContext.broadcast(_LazyValue(factory, args)))


def rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, flushing at `max_bytes` of text (the last column) or at `BATCH_ROWS` rows."""
    buffer, num_bytes, num_rows = [], 0, 0
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch.columns[-1]).to_numpy())
        start = 0
        while start < len(batch):
            limit_index = int(
                np.searchsorted(offsets, offsets[start] + max_bytes - num_bytes)
            )
            stop = min(limit_index, len(batch), start + BATCH_ROWS - num_rows)
            buffer.append(batch[start:stop])
            num_bytes = num_bytes + offsets[stop] - offsets[start]
            num_rows = num_rows + stop - start
            start = stop
            if num_bytes >= max_bytes or num_rows == BATCH_ROWS:
                yield pa.concat_batches(buffer) if len(buffer) > 1 else buffer[0]
                buffer, num_bytes, num_rows = [], 0, 0
    if buffer:
        yield pa.concat_batches(buffer) if len(buffer) > 1 else buffer[0]


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `work` via `mapInArrow`; it may yield columns as lists, NumPy or Arrow arrays."""
    distribute_package(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def to_arrow_array(values, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(
                list(map(to_arrow_array, columns, arrow_schema.types)),
                schema=arrow_schema,
            )
        # Python workers are reused, and Arrow would otherwise retain the task's peak memory.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame,
    annotate: Callable[..., Sequence],
    schema: str,
    keep_cols: Sequence[str] = ("doc_id",),
    *,
    inputs: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return one row per input row: `keep_cols`, then the columns of `annotate(texts, *inputs)`.

    Null texts are passed as empty strings. An output column replaces a passthrough column of the
    same name.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name for name in keep_cols if name.lower() not in added_schema.names
    ]
    quoted_cols = ["`" + name.replace("`", "``") + "`" for name in passthrough_cols]
    rows = docs.select(*quoted_cols, *inputs, whole_text())
    rows = rows.toDF(*(f"_{position}" for position in range(len(rows.columns))))

    def annotate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in rebatch(batches, batch_bytes):
            *columns, texts = batch.columns
            yield [
                *columns[: len(passthrough_cols)],
                *annotate(texts, *columns[len(passthrough_cols) :]),
            ]

    output_schema = StructType(
        rows.schema.fields[: len(passthrough_cols)] + added_schema.fields
    )
    return map_batches(rows, annotate_partition, output_schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def write_large_rows(rows: DataFrame, path: str) -> DataFrame:
    """Write multi-megabyte rows to a new Parquet path, few per row group, and read them back."""
    options = {
        "parquet.block.size": 16 * 1024**2,
        "parquet.page.size.row.check.min": 1,
        "parquet.enable.dictionary": False,
    }
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
