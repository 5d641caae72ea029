"""Data quality checks for the order feed, updated with each micro-batch."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, greatest, when

from feedmill.feeds import ORDERS
from feedmill.functions.numbers import percentage
from feedmill.functions.text import is_missing
from feedmill.operators.frames import create_literal_df
from feedmill.plans.quality.checks import STANDARD_SUITE
from feedmill.sinks.parquet import schema_to_ddl
from feedmill.sinks.versioned import VersionedTable
from feedmill.sources.tables import read_retired_partitions, stream_table
from feedmill.streaming.runner import catch_up
from feedmill.workspace import Workspace

_NULL_LIMITS = {
    f"missing_{n.column}": n for n in STANDARD_SUITE.null_limits if n.feed == ORDERS
}
_RULES = {rule.name: rule for rule in STANDARD_SUITE.rules if rule.feed == ORDERS}
_COUNT_COLUMNS = ["row_count", *_NULL_LIMITS, *_RULES]


def _to_check_counts(orders: DataFrame) -> DataFrame:
    """Map each row to its load date, key, source partition and a 0/1 value per count column."""
    flags = {
        name: is_missing(col(limit.column)) for name, limit in _NULL_LIMITS.items()
    }
    flags |= {
        name: rule.is_broken(rule.read(col(rule.column)))
        for name, rule in _RULES.items()
    }
    return orders.withColumns(flags).selectExpr(
        "_load_date AS load_date",
        ORDERS.key,
        r"regexp_extract(_metadata.file_path, '_batch=[^/]+/_load_date=[^/]+', 0) AS part",
        "1L AS row_count",
        *(f"if({name}, 1L, 0L) AS {name}" for name in flags),
    )


def _aggregate_by_key(check_counts: DataFrame, *extra_keys: str) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return check_counts.groupBy("load_date", ORDERS.key, *extra_keys).agg(*totals)


def _evaluate_daily_checks(key_counts: DataFrame) -> DataFrame:
    daily_counts = key_counts.groupBy("load_date").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        expr("count_if(row_count > 1) AS duplicate_keys"),
    )
    null_limit_violations = [
        floor(percentage(col(name), col("row_count"))) > limit.max_pct
        for name, limit in _NULL_LIMITS.items()
    ]
    status = (
        when(reduce(or_, null_limit_violations), "FAIL")
        .when(greatest("duplicate_keys", *_RULES) > 0, "WARN")
        .otherwise("PASS")
    )
    metric_cols = ["row_count", *_NULL_LIMITS, "duplicate_keys", *_RULES]
    return daily_counts.select("load_date", *metric_cols, status.alias("status"))


def stream_quality_checks(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Update the order feed's daily check results in `quality/live_orders` with each batch.

    Counts per day and key are stored in a table rather than in memory, so duplicates are detected
    however late they arrive, and a batch's cost depends only on the days it affects. Rows removed
    from the source table by a backfill, restore or retention are excluded from the counts.
    """
    workspace = Workspace(spark, workspace_dir)
    retired = read_retired_partitions(spark, data_dir, ORDERS.table)
    check_counts = _to_check_counts(stream_table(spark, data_dir, ORDERS.table))
    state_table = VersionedTable(
        workspace, "state/order_keys", schema_to_ddl(check_counts), "load_date"
    )
    schema = schema_to_ddl(_evaluate_daily_checks(state_table.read()))
    results_table = VersionedTable(
        workspace, "quality/live_orders", schema, "trunc(load_date, 'month')"
    )

    def refresh_results(load_dates: set[date]) -> None:
        active_counts = state_table.read(load_dates.__contains__).filter(
            ~col("part").isin(retired)
        )
        # A day with no remaining rows stays in the table with null metrics.
        results = create_literal_df(spark, "load_date date", zip(load_dates)).join(
            _evaluate_daily_checks(_aggregate_by_key(active_counts)),
            "load_date",
            "left",
        )
        results_table.replace_rows(results_table.next_version(), results, ["load_date"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.merge(batch_id, batch_df, lambda df: _aggregate_by_key(df, "part"))
        refresh_results(state_table.periods_since(batch_id))

    catch_up(check_counts, workspace, "order_quality", process_batch)
    storage = workspace.storage
    state_path = workspace.path("state/order_quality_retired")
    if newly_retired := retired - set(
        storage.read_text(state_path).split() if storage.exists(state_path) else ()
    ):
        refresh_results(
            {
                date.fromisoformat(partition.rpartition("=")[2])
                for partition in newly_retired
            }
        )
        storage.write_text(state_path, "\n".join(sorted(retired)))
    return results_table.read().filter("row_count > 0")
