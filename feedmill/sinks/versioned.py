"""Copy-on-write Parquet tables that stay readable during updates.

A write never modifies existing files. It writes the affected partitions (daily or monthly periods)
to a new version folder, which is committed once Spark adds the `_SUCCESS` marker. Readers load each
period from the latest committed version that contains it. Committed versions are never rewritten,
so replaying a streaming micro-batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from posixpath import dirname

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from feedmill.operators.frames import cached, create_literal_df, materialize_as_table
from feedmill.sinks.parquet import partitioned_writer
from feedmill.storage import Storage
from feedmill.workspace import Workspace, generate_unique_name


def _list_committed_versions(storage: Storage, table_path: str) -> dict[int, str]:
    """Map each committed version number to its folder, oldest first."""
    folders = (
        marker.removesuffix("/_SUCCESS")
        for marker in storage.find(table_path, "v*/_SUCCESS")
    )
    return {int(folder.rsplit("/v", 1)[1].split("-")[0]): folder for folder in folders}


def _list_period_folders(storage: Storage, table_path: str) -> list[tuple[date, str]]:
    """List `(period, folder)` pairs for all committed versions, oldest version first."""
    committed = set(_list_committed_versions(storage, table_path).values())
    return [
        (date.fromisoformat(folder.rsplit("=", 1)[1]), folder)
        for folder in storage.find(table_path, "v*/period=*")
        if dirname(folder) in committed
    ]


def read_versioned(workspace: Workspace, name: str) -> DataFrame:
    """Read the current snapshot of a versioned table, inferring its schema."""
    current_folders = dict(
        _list_period_folders(workspace.storage, workspace.path(name))
    )
    if not current_folders:
        raise FileNotFoundError(
            f"{workspace.path(name)} has no finished version with rows"
        )
    return workspace.spark.read.parquet(
        *current_folders.values(), recursiveFileLookup=True
    )


def list_superseded_folders(workspace: Workspace) -> list[str]:
    """List the version and period folders in a workspace that readers no longer need."""
    storage, superseded = workspace.storage, set()
    markers = storage.find(workspace.root, "{*,*/*}/v[0-9]*/_SUCCESS")
    for table_path in {dirname(dirname(marker)) for marker in markers}:
        periods = _list_period_folders(storage, table_path)
        current = set(dict(periods).values())
        # Keep the latest version even if it is empty, since it marks its batch as committed.
        *older, _latest = _list_committed_versions(storage, table_path).values()
        stale = set(older) - {dirname(folder) for folder in current}
        superseded |= stale | (
            {f for _, f in periods if dirname(f) not in stale} - current
        )
    return sorted(superseded)


class VersionedTable:
    """A workspace table partitioned by `period`, a SQL expression that evaluates to a date."""

    def __init__(self, workspace: Workspace, name: str, schema: str, period: str):
        self._workspace = workspace
        self._schema = schema
        self._period = period
        self.path = workspace.path(name)

    def _versions(self) -> dict[int, str]:
        return _list_committed_versions(self._workspace.storage, self.path)

    def _load(self, folders: list[str]) -> DataFrame:
        spark = self._workspace.spark
        if not folders:
            return create_literal_df(spark, self._schema)
        return spark.read.schema(self._schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def next_version(self) -> int:
        return max(self._versions(), default=-1) + 1

    def read(
        self, period_filter: Callable[[date], bool] = lambda period: True
    ) -> DataFrame:
        """Read the current rows of the periods that match `period_filter`."""
        current = dict(_list_period_folders(self._workspace.storage, self.path))
        return self._load(
            [folder for period, folder in current.items() if period_filter(period)]
        )

    def written_by(self, version: int) -> DataFrame:
        """Read the periods written by `version`, as of that version."""
        return self._load([self._versions()[version]])

    def replace_periods(self, version: int, df: DataFrame) -> None:
        """Overwrite the periods present in `df`, unless `version` is already committed."""
        if version not in self._versions():
            output_df = df.withColumn("period", expr(self._period))
            partitioned_writer(output_df, "period").parquet(
                f"{self.path}/v{version:012d}-{generate_unique_name()}"
            )

    def merge(
        self,
        version: int,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the periods in `changes` by applying `merge_fn` to their old and new rows."""
        if not self._versions():
            self.replace_periods(version, merge_fn(changes))
            return
        with cached(changes):
            self.replace_periods(
                version, merge_fn(changes.unionByName(self.beside(changes)))
            )

    def replace_rows(self, version: int, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df` by `keys` within the affected periods, preserving unmatched rows."""
        if self._versions():
            df = materialize_as_table(df)
            df = df.unionByName(self.beside(df).join(df, list(keys), "left_anti"))
        self.replace_periods(version, df)

    def beside(self, df: DataFrame) -> DataFrame:
        """Read the current rows of the periods present in `df`."""
        periods = {row[0] for row in df.selectExpr(self._period).distinct().collect()}
        return self.read(periods.__contains__)

    def periods_since(self, version: int) -> set[date]:
        """Return the periods written by `version` or any later version."""
        newer = {
            folder for number, folder in self._versions().items() if number >= version
        }
        folders = _list_period_folders(self._workspace.storage, self.path)
        return {period for period, folder in folders if dirname(folder) in newer}


class CurrentStateTable(VersionedTable):
    """A table with one row per key, partitioned by the `_load_date` of each key's first insert.

    Resent records mostly have recent keys, so an upsert scans the key column and rewrites a few
    recent daily partitions, whereas hash bucketing would rewrite the whole table every time.
    Partitions with no changed rows are not rewritten.
    """

    def __init__(self, workspace: Workspace, name: str, schema: str, key: str):
        super().__init__(workspace, name, f"{schema}, home_day date", period="home_day")
        self._key = key

    def upsert(
        self,
        version: int,
        df: DataFrame,
        deduplicate: Callable[[DataFrame, list[str]], DataFrame],
    ) -> None:
        """Upsert `df`, using `deduplicate(df, keys)` to keep one row per key."""
        changes = deduplicate(df, [self._key])
        if not self._versions():
            self.replace_periods(
                version, changes.withColumn("home_day", col("_load_date"))
            )
            return
        key = self._key
        changes = materialize_as_table(changes)
        key_periods = (
            self.read().select(key, "home_day").join(changes, key, "left_semi")
        )
        key_periods = materialize_as_table(key_periods)
        existing = materialize_as_table(
            self.beside(key_periods).join(key_periods, key, "left_semi")
        )
        incoming = changes.join(key_periods, key, "left").withColumn(
            "home_day", coalesce("home_day", "_load_date")
        )
        merged = deduplicate(incoming.unionByName(existing), [key, "home_day"]).select(
            *existing.columns
        )
        self.replace_rows(version, merged.exceptAll(existing), [key])
