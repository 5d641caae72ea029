"""Line-level deduplication across documents, using only Spark SQL expressions.

Previously seen lines are stored as levelled, sorted runs of hashes, as in a log-structured merge
(LSM) tree. Each run is a bucketed Parquet table, so a new batch is merge-joined with earlier ones
without shuffling or sorting them. Adding a batch rewrites data only to compact a full level.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    length,
    lit,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from feedmill.llm.corpus import row_key, whole_text
from feedmill.operators.frames import (
    skew_safe_join,
    evaluate_once,
    materialize_as_table,
    union_all,
)
from feedmill.workspace import Workspace, generate_unique_name

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
NUM_BATCHES = 4
RUNS_PER_LEVEL = 3

# Use two 64-bit hashes, since a single one would have collisions at a trillion lines.
HASH_COLUMNS = ["hash_high", "hash_low"]
RUN_SCHEMA = "hash_high long, hash_low long, n_documents long, owner long"


def _split_lines() -> Column:
    return split(whole_text(), "\n")


def hash_lines(docs_df: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return `row`, `line_no` and hashes for lines whose key has at least `min_length` code points.

    The key is the line with ASCII whitespace trimmed and A-Z lowercased.
    """
    lines_df = docs_df.select(row_key().alias("row"), _split_lines().alias("lines"))
    lines_df = lines_df.select("row", posexplode("lines").alias("line_no", "line"))
    lines_df = evaluate_once(lines_df, bare=btrim("line", lit(string.whitespace)))
    # `lower` is much faster than `translate`, but also changes non-ASCII letters.
    key = when(octet_length("bare") == length("bare"), F.lower("bare")).otherwise(
        translate("bare", string.ascii_uppercase, string.ascii_lowercase)
    )
    keys_df = evaluate_once(lines_df.filter(length("bare") >= min_length), key=key)
    hashes = (
        xxhash64(lit(seed), "key").alias(name) for seed, name in enumerate(HASH_COLUMNS)
    )
    return keys_df.select("row", "line_no", *hashes)


class LineHistory:
    """Persistent index of each line's document count and owner across all batches so far.

    The owner, which retains the line, is the largest `doc_id` in the first batch containing it. A
    batch is committed once its manifest is complete, so an interrupted `add` can be retried. Only
    one job may write to a folder at a time. Runs replaced by compaction are not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        runs_per_level: int = RUNS_PER_LEVEL,
    ):
        self._spark = spark
        self._runs_per_level = max(runs_per_level, 2)
        self._workspace = workspace = Workspace(spark, folder)
        latest = workspace.finished_outputs("manifests")[-1:]
        state = (
            json.loads(workspace.storage.read_text(f"{latest[0]}/runs"))
            if latest
            else {}
        )
        self._buckets = state.get(
            "buckets", int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.levels: list[list[str]] = state.get("levels", [])
        self.batches: list[str] = state.get("batches", [])

    @contextmanager
    def _table(self, run_id: str) -> Iterator[str]:
        """Temporarily register a run in the catalog, Spark's only source of bucketing metadata."""
        table_name = f"line_run_{generate_unique_name()}"
        columns = ", ".join(HASH_COLUMNS)
        location = self._workspace.path(f"runs/{run_id}").replace("'", r"\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({RUN_SCHEMA}) USING parquet CLUSTERED BY ({columns})"
            f" SORTED BY ({columns}) INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def _read(self, run_id: str) -> DataFrame:
        with self._table(run_id) as table_name:
            return self._spark.table(table_name)

    def _write(self, entries: DataFrame) -> str:
        run_id = generate_unique_name()
        with self._table(run_id) as table_name:
            entries.write.insertInto(table_name)
        return run_id

    def _runs(self) -> list[DataFrame]:
        return [
            self._read(run_id) for level in reversed(self.levels) for run_id in level
        ]

    def unseen(self, hashes_df: DataFrame) -> DataFrame:
        """Return the rows whose hash is not in any run."""
        for run_df in self._runs():
            hashes_df = hashes_df.join(run_df.hint("merge"), HASH_COLUMNS, "left_anti")
        return hashes_df

    def add(self, batch_name: str, lines_df: DataFrame) -> None:
        """Record a batch of `hash_lines` rows. No-op if `batch_name` is already recorded."""
        if batch_name in self.batches:
            return
        doc_hashes_df = lines_df.select(*HASH_COLUMNS, "row.doc_id").distinct()
        counts_df = doc_hashes_df.groupBy(*HASH_COLUMNS).agg(
            count("*").alias("n_documents"), F.max("doc_id").alias("owner")
        )
        # Update the document count for every line, but assign an owner only to unseen lines.
        owners_df = self.unseen(counts_df).withColumn("n_documents", lit(0))
        entries_df = union_all([counts_df.drop("owner"), owners_df]).repartition(
            self._buckets, *HASH_COLUMNS
        )
        run_id = self._write(_aggregate_by_hash(entries_df))
        self._save(self._compacted(self.levels, run_id), [*self.batches, batch_name])

    def _compacted(self, levels: list[list[str]], run_id: str) -> list[list[str]]:
        """Add a run to the lowest level, compacting each full level into one run of the next."""
        lowest_level, *higher_levels = levels or [[]]
        if len(lowest_level) + 1 < self._runs_per_level:
            return [[*lowest_level, run_id], *higher_levels]
        merged_run_id = self._write(
            _merge_runs(map(self._read, [*lowest_level, run_id]))
        )
        return [[], *self._compacted(higher_levels, merged_run_id)]

    def _save(self, levels: list[list[str]], batches: list[str]) -> None:
        manifest_dir = self._workspace.new_output("manifests")
        state = {"buckets": self._buckets, "levels": levels, "batches": batches}
        self._workspace.storage.write_text(f"{manifest_dir}/runs", json.dumps(state))
        self._workspace.storage.write_text(f"{manifest_dir}/_SUCCESS", "")
        self.levels, self.batches = levels, batches

    def surplus(
        self, lines_df: DataFrame, min_documents: int = MIN_DOCUMENTS
    ) -> DataFrame:
        """Return the `hash_lines` rows to drop as duplicates.

        These lines occur in at least `min_documents` documents and are owned by another document.
        """
        if not self.levels:
            return lines_df.limit(0)
        frequent_df = _merge_runs(self._runs()).filter(
            col("n_documents") >= min_documents
        )
        joined_df = skew_safe_join(
            lines_df, frequent_df.select(*HASH_COLUMNS, "owner"), HASH_COLUMNS
        )
        return joined_df.filter("row.doc_id IS DISTINCT FROM owner").drop("owner")


def _aggregate_by_hash(entries: DataFrame) -> DataFrame:
    agg_exprs = F.sum("n_documents").alias("n_documents"), F.max("owner").alias("owner")
    return entries.groupBy(*HASH_COLUMNS).agg(*agg_exprs)


def _merge_runs(run_dfs: Iterable[DataFrame]) -> DataFrame:
    """Merge several runs into one, bucket by bucket.

    Spark 4.1 concatenates the partitions in a union of plain Parquet scans, although it plans as
    if matching buckets were co-located. Aggregating each run first makes it co-locate them.
    """
    return _aggregate_by_hash(union_all(map(_aggregate_by_hash, run_dfs)))


def _drop_lines(docs_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    dropped_df = duplicates_df.groupBy("row").agg(
        collect_set("line_no").alias("dropped")
    )
    keyed_df = docs_df.select(row_key().alias("row"), struct("*").alias("document"))
    joined_df = skew_safe_join(keyed_df, dropped_df, ["row"], "left").withColumn(
        "text", col("document.text")
    )
    joined_df = evaluate_once(joined_df, lines=_split_lines())
    retained_idx = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = array_join(transform(retained_idx, lambda i: col("lines")[i]), "\n")
    return joined_df.select(
        "document",
        when(isnull("dropped"), col("text")).otherwise(deduped_text).alias("kept_text"),
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )


def dedupe_batch(
    docs_df: DataFrame,
    history: LineHistory,
    batch_name: str,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Add a batch of documents to `history` and deduplicate its lines using the updated counts.

    The output has the same format as `dedupe_lines`. Earlier batches are not reprocessed.
    """
    lines_df = materialize_as_table(hash_lines(docs_df, min_length))
    history.add(batch_name, lines_df)
    return _drop_lines(docs_df, history.surplus(lines_df, min_documents))


def dedupe_lines(
    docs_df: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Deduplicate long lines found in at least `min_documents` documents.

    Each such line is kept only in the document with the largest `doc_id`. The corpus is added to a
    new history in `batches` ID ranges, in descending order. Duplicates are identified from
    corpus-wide counts, so the result does not depend on `batches`.

    Returns `document` (the original row), `kept_text`, `n_lines` and `n_dropped` for each input
    row. A null or empty text counts as one empty line and is unchanged. Rows that share a `doc_id`
    count as one document, as do those with a null ID, which sorts lowest. Empty input returns no
    rows. Only hashes are shuffled until the line numbers to drop are joined back to their texts.
    """
    history = LineHistory(docs_df.sparkSession)
    lines_df = materialize_as_table(hash_lines(docs_df, min_length))
    doc_id = col("row.doc_id")
    quantiles = [i / batches for i in range(batches)]
    split_points = (
        lines_df.agg(percentile_approx(doc_id, quantiles, 100)).first()[0] or []
    )
    bounds = [None, *sorted(set(split_points[1:]), reverse=True), None]
    for i, (upper, lower) in enumerate(pairwise(bounds)):
        below_upper = lit(True) if upper is None else doc_id.isNull() | (doc_id < upper)
        history.add(
            str(i),
            lines_df.filter(
                below_upper if lower is None else below_upper & (doc_id >= lower)
            ),
        )
    return _drop_lines(docs_df, history.surplus(lines_df, min_documents))
