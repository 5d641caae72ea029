"""Tail text files incrementally.

Spark's file source detects new files but not appends to existing ones. Here each poll checkpoints
every file's size in a table and reads the lines whose newline falls between the previous and
current sizes. An incomplete last line is therefore deferred until it is complete, and a large byte
range can be split at any offset and read in parallel. A file that has shrunk is treated as rotated
and reread from the start. Listing is also distributed, so the file list never has to fit in a
single process.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index

from feedmill.session import pickle_module_by_value
from feedmill.sources.folders import Folder, list_files
from feedmill.workspace import Workspace

pickle_module_by_value(__name__)

BYTES_PER_RANGE = 32 * 1024 * 1024

_LOOKBACK_BYTES = 64 * 1024
_OFFSETS_SCHEMA = "path string, start bigint, size_bytes bigint, rotated boolean"
_LINES_SCHEMA = pa.schema(
    {"path": pa.string(), "end_offset": pa.int64(), "line": pa.string()}
)
_GLOB_TO_LIKE = str.maketrans({"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"})


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the start offset of the line containing the byte at `offset`."""
    while offset > 0:
        chunk_start = max(offset - _LOOKBACK_BYTES, 0)
        newline_index = file.read_at(offset - chunk_start, chunk_start).rfind(b"\n")
        if newline_index >= 0:
            return chunk_start + newline_index + 1
        offset = chunk_start
    return 0


def read_range(
    file: pa.NativeFile, start: int, end: int
) -> tuple[np.ndarray, list[str]]:
    """Return `(end_offsets, lines)` for the lines that end within a byte range."""
    line_start = _find_line_start(file, start)
    *lines, _partial_line = file.read_at(end - line_start, line_start).split(b"\n")
    end_offsets = line_start + np.cumsum(
        [len(line) + 1 for line in lines], dtype=np.int64
    )
    return end_offsets, [line.decode(errors="replace") for line in lines]


def _read_ranges(
    folder: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start, end, rotated in zip(*batch.to_pydict().values()):
            if rotated and start == 0:
                yield pa.record_batch([[path], [0], [None]], schema=_LINES_SCHEMA)
            if start < end and folder.has_file(path):
                with folder.open(path) as file:
                    end_offsets, lines = read_range(file, start, end)
                yield pa.record_batch(
                    [[path] * len(lines), end_offsets, lines], schema=_LINES_SCHEMA
                )


class LogTail:
    """Tails the files matching `pattern` under a folder that all executors can access."""

    def __init__(
        self, workspace: Workspace, name: str, folder: str, pattern: str = "*.log"
    ):
        self._workspace = workspace
        self._state = f"state/tails/{name}"
        self._folder = folder
        self._pattern = pattern.translate(_GLOB_TO_LIKE)

    def poll(self, handler: Callable[[DataFrame, int], None]) -> None:
        """Call `handler` with the changed files (with `start` and `size_bytes`) and the poll ID.

        An interrupted poll is replayed first on restart, so `handler` must be idempotent.
        """
        spark = self._workspace.spark
        storage = self._workspace.storage
        checkpoints = self._workspace.finished_outputs(self._state)

        def process_poll(offsets_path: str, poll_id: int) -> None:
            if not storage.exists(f"{offsets_path}/_HANDLED"):
                files = spark.read.schema(_OFFSETS_SCHEMA).parquet(offsets_path)
                handler(files.filter("rotated OR start < size_bytes"), poll_id)
                storage.write_text(f"{offsets_path}/_HANDLED", "")

        if checkpoints:
            process_poll(checkpoints[-1], len(checkpoints) - 1)
        previous = spark.read.schema(_OFFSETS_SCHEMA).parquet(*checkpoints[-1:])
        listing = list_files(spark, self._folder)
        listing = listing.filter(substring_index("path", "/", -1).like(self._pattern))
        joined = listing.join(
            previous.selectExpr("path", "size_bytes AS known"), "path", "left"
        )
        joined.selectExpr(
            "path",
            "if(known <= size_bytes, known, 0) AS start",
            "size_bytes",
            "coalesce(known > size_bytes, false) AS rotated",
        ).write.parquet(offsets_path := self._workspace.new_output(self._state))
        process_poll(offsets_path, len(checkpoints))

    def lines(
        self, changed_files: DataFrame, bytes_per_range: int = BYTES_PER_RANGE
    ) -> DataFrame:
        """Read each new `line` with its `path` and `end_offset`. A null `line` marks a rotation."""
        start_expr = f"explode(sequence(start, size_bytes, {bytes_per_range})) AS start"
        end_expr = f"least(start + {bytes_per_range}, size_bytes) AS end"
        ranges = changed_files.selectExpr("* EXCEPT (start)", start_expr)
        ranges = ranges.selectExpr("path", "start", end_expr, "rotated")
        repartitioned = ranges.repartition(
            changed_files.sparkSession.sparkContext.defaultParallelism
        )
        read_partition = partial(_read_ranges, Folder(self._folder))
        return repartitioned.mapInArrow(
            read_partition, "path string, end_offset bigint, line string"
        )
