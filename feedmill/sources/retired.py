"""Track retired (soft-deleted) partitions whose files remain in the table folder.

Dropping a partition deletes no files. It is recorded in a manifest stored with the table, so
readers that bypass the catalog can skip it and storage lifecycle rules can expire it.
"""

from __future__ import annotations

from collections.abc import Iterable

from feedmill.storage import Storage
from feedmill.workspace import generate_unique_name

# SQL expression for a row's partition path within a workspace table.
PARTITION_NAME_EXPR = "concat('_batch=', _batch, '/_load_date=', _load_date)"

_MANIFEST_FOLDER = "_retired"


def list_retired_partitions(storage: Storage, table_path: str) -> set[str]:
    """Return a table's retired partitions, each as `_batch=.../_load_date=...`."""
    retired = set()
    for manifest in storage.find(f"{table_path}/{_MANIFEST_FOLDER}", "*"):
        for entry in storage.read_text(manifest).split():
            if entry.startswith("+"):
                retired.discard(entry[1:])
            else:
                retired.add(entry)
    return retired


def retire_partitions(
    storage: Storage,
    table_path: str,
    partitions: set[str],
    replacements: Iterable[str] = (),
) -> None:
    """Retire `partitions` and activate the currently retired `replacements` in a single write."""
    newly_retired = sorted(partitions - list_retired_partitions(storage, table_path))
    if entries := [*newly_retired, *(f"+{partition}" for partition in replacements)]:
        storage.write_text(
            f"{table_path}/{_MANIFEST_FOLDER}/{generate_unique_name()}",
            "\n".join(entries),
        )
