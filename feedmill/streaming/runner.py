"""Helpers for running a streaming query until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedmill.workspace import Workspace


def get_stream_state_folder(workspace: Workspace, job_name: str) -> str:
    return workspace.path(f"state/streams/{job_name}")


def catch_up(
    stream: DataFrame,
    workspace: Workspace,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each new micro-batch in `stream`, blocking until all are processed.

    After a restart, the unfinished batch is replayed with the same batch ID and rows, so
    `process_batch` must be idempotent.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = writer.option(
        "checkpointLocation", get_stream_state_folder(workspace, job_name)
    )
    writer.trigger(availableNow=True).start().awaitTermination()
