"""Read filesystem folders into DataFrames that match the input table schemas.

Spark's built-in file source collects the full listing on the driver and skips empty files and
dotfiles. This module lists files on the executors and includes all of them, because empty
deliveries must be quarantined.
"""

import itertools
import os
import posixpath
import shutil
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, split

from feedmill.operators.frames import create_literal_df, materialize, union_all
from feedmill.session import pickle_module_by_value

pickle_module_by_value(__name__)

_ENTRY_DDL = "path string, is_file boolean, size_bytes bigint, modified_at timestamp"
_ENTRY_ARROW_TYPE = pa.struct(
    {
        "path": pa.string(),
        "is_file": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_ENTRIES_PER_BATCH = 10_000


class Folder:
    """Executor-side access to a folder given by path or URI. Paths are relative to that folder."""

    def __init__(self, location: str):
        location = location.removeprefix("file:")
        uri = location if "://" in location else os.path.abspath(location)
        self._files, root = fs.FileSystem.from_uri(uri)
        self._root = root.rstrip("/") + "/"

    def entries(self, subfolder: str = "") -> Iterator[tuple]:
        """Yield `(path, is_file, size, mtime)` per entry, or nothing if the folder is missing."""
        selector = fs.FileSelector(self._root + subfolder, allow_not_found=True)
        for entry in self._files.get_file_info(selector):
            if entry.type in (fs.FileType.File, fs.FileType.Directory):
                yield entry.path.removeprefix(
                    self._root
                ), entry.is_file, entry.size, entry.mtime

    def has_file(self, path: str) -> bool:
        return self._files.get_file_info(self._root + path).is_file

    def open(self, path: str) -> pa.NativeFile:
        return self._files.open_input_file(self._root + path)

    def create(self, path: str) -> pa.NativeFile:
        self._files.create_dir(posixpath.dirname(self._root + path))
        return self._files.open_output_stream(self._root + path, compression=None)


def _expand_folders(folder: Folder, batches: Iterator[pa.RecordBatch]) -> Iterator:
    """Yield the direct children of each input folder as Arrow batches."""
    for batch in batches:
        entries = (
            entry
            for path in batch["path"].to_pylist()
            for entry in folder.entries(path)
        )
        for chunk in itertools.batched(entries, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ENTRY_ARROW_TYPE))


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list the files currently under a folder.

    Subfolders are repartitioned at each level so that no single task traverses a large subtree.
    """
    list_children = partial(_expand_folders, Folder(location))
    folders = create_literal_df(spark, "path string", [("",)])
    levels = []
    while True:
        levels.append(materialize(folders.mapInArrow(list_children, _ENTRY_DDL)))
        folders = levels[-1].filter("NOT is_file").select("path")
        if folders.isEmpty():
            return union_all(levels).filter("is_file").drop("is_file")
        folders = folders.repartition(spark.sparkContext.defaultParallelism, "path")


def copy_files(listing: DataFrame, source: str, destination: str) -> int:
    """Copy the listed files byte for byte from `source` to `destination` and return the count."""
    src_folder = Folder(source)
    dst_folder = Folder(destination)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with src_folder.open(path) as src_file, dst_folder.create(
                    path
                ) as dst_file:
                    shutil.copyfileobj(src_file, dst_file)
            yield batch

    paths = listing.select("path").repartition(
        listing.sparkSession.sparkContext.defaultParallelism
    )
    return paths.mapInArrow(copy_partition, "path string").count()


def to_stored_files(listing: DataFrame) -> DataFrame:
    """Convert the listed files under `<host>/<area>/` to `stored_files` rows."""
    return (
        listing.withColumn("pieces", split("path", "/", 3))
        .filter("size(pieces) = 3")
        .selectExpr(
            "pieces[0] AS host",
            "pieces[1] AS area",
            "pieces[2] AS path",
            "size_bytes",
            "modified_at",
        )
    )


def to_deliveries(listing: DataFrame) -> DataFrame:
    """Derive each listed file's ID, folder and name. A rewritten file gets a new ID."""
    return listing.selectExpr(
        "xxhash64(path, modified_at) AS file_id",
        "regexp_extract(path, '(?s)(.*)/', 1) AS folder",
        "substring_index(path, '/', -1) AS file_name",
        "modified_at",
        "path",
    )


def with_file_bytes(deliveries: DataFrame, location: str) -> DataFrame:
    """Replace `path` with the file's `bytes`, dropping rows whose file no longer exists."""
    folder = Folder(location)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, path in enumerate(batch["path"].to_pylist()):
                if folder.has_file(path):
                    with folder.open(path) as file:
                        yield batch.slice(index, 1).append_column(
                            "bytes", [file.read()]
                        )

    schema = deliveries.withColumn("bytes", lit(b"")).schema
    return (
        deliveries.repartition(
            deliveries.sparkSession.sparkContext.defaultParallelism, "file_id"
        )
        .mapInArrow(read_partition, schema)
        .drop("path")
    )
