import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from feedmill.operators.components import connected_components
from feedmill.operators.frames import create_literal_df
from feedmill.operators.latest import max_row_per_key
from feedmill.operators.throttle import (
    HOT_BLOCK_THRESHOLD,
    find_candidate_times,
    throttle,
)
from feedmill.session import setting
from feedmill.sinks.parquet import append_new
from feedmill.sinks.versioned import (
    CurrentStateTable,
    VersionedTable,
    read_versioned,
    list_superseded_folders,
)
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_connected_components_on_chain_star_and_cycle(spark):
    nodes = random.Random(2).sample(range(500), 500)
    chain, (hub, *spokes), cycle = nodes[:200], nodes[200:450], nodes[450:]
    edges = [
        *pairwise(chain),
        *((hub, spoke) for spoke in spokes),
        *pairwise(cycle * 2),
        (900, 900),
    ]
    expected = [
        (n, min(component))
        for component in (chain, nodes[200:450], cycle)
        for n in sorted(component)[1:]
    ]
    assert_rows(
        connected_components(create_literal_df(spark, "a int, b int", edges)), expected
    )


def test_connected_components_converges_on_long_chain(spark):
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        components_df = connected_components(
            spark.range(9000).selectExpr("id", "id + 1 AS next")
        )
    assert_rows(components_df.groupBy("component").count(), [(0, 9000)])


@pytest.mark.parametrize(
    ("cooldown", "crowded"),
    [(7, HOT_BLOCK_THRESHOLD), (900, HOT_BLOCK_THRESHOLD), (7, 12), (900, 1100)],
)
def test_throttle_matches_sequential_reference(spark, cooldown, crowded):
    rng = random.Random(3)
    start = datetime(2025, 2, 3)
    offsets_by_key = {
        "example": [0, 100, 900, 1000, 1799, 1800],
        "every second": range(20_000, 24_000),
        "dense": [ms / 1000 for ms in rng.sample(range(90_000_000), 5000)],
        "storms": [
            1000 * (ms % 3) ** 5 + ms / 1000 for ms in rng.sample(range(400_000), 9000)
        ],
        "on the limit": range(0, 100 * cooldown, cooldown),
        "sparse": rng.sample(range(900_000), 30),
    }
    expected = []
    last_sent = defaultdict(lambda: datetime.min)
    for key, offsets in offsets_by_key.items():
        for event_time in sorted(
            start + timedelta(seconds=offset) for offset in offsets
        ):
            if event_time - last_sent[key] >= timedelta(seconds=cooldown):
                last_sent[key] = event_time
            expected.append((key, event_time, last_sent[key]))
    events_df = create_literal_df(
        spark, "key string, at timestamp", [row[:2] for row in expected]
    )
    assert_rows(throttle(events_df, ["key"], "at", cooldown, crowded), expected)


def test_find_candidate_times_prunes_hot_block_before_grouping(spark):
    events_df = spark.range(1_000_000).selectExpr(
        "'a' AS key", "0L AS _block", "id * 1000 AS _at", "bigint(NULL) AS _sent"
    )
    candidates_df = find_candidate_times(
        events_df, ["key"], 900_000_000, HOT_BLOCK_THRESHOLD
    )
    assert_rows(candidates_df.select("_at"), [(0,), (900_000_000,)])


def test_append_new_ignores_uncommitted_task_files(spark, workspace):
    df = spark.range(3)
    df.write.parquet(
        workspace.path("numbers/_temporary/0/task_202502030000_0001_m_000000")
    )
    assert_rows(append_new(workspace, "numbers", df, ["id"]).read(), [(0,), (1,), (2,)])


def test_versioned_table_ignores_failed_and_duplicate_versions(spark, workspace):
    schema = "day date, n bigint"
    monday = date(2025, 2, 3)
    tuesday = date(2025, 2, 4)
    table = VersionedTable(workspace, "totals", schema, "day")

    def merge_rows(version, rows, agg_expr="sum(n)"):
        changes_df = create_literal_df(spark, schema, rows)
        table.merge(
            version,
            changes_df,
            lambda combined_df: combined_df.groupBy("day").agg(
                expr(agg_expr).alias("n")
            ),
        )

    merge_rows(0, [(monday, 1), (tuesday, 1)])
    with pytest.raises(PySparkException):
        merge_rows(1, [(tuesday, 5)], "sum(n) DIV (sum(n) - 6)")
    assert_rows(table.read(), [(monday, 1), (tuesday, 1)])
    merge_rows(1, [(tuesday, 5)])
    merge_rows(1, [(tuesday, 5)])
    for df in (table.read(), read_versioned(workspace, "totals")):
        assert_rows(df, [(monday, 1), (tuesday, 6)])
    assert [
        folder.rsplit("=")[-1] for folder in list_superseded_folders(workspace)
    ] == [str(tuesday)]


def test_upsert_rewrites_only_affected_partitions(spark, workspace):
    schema = "key string, _load_date date"
    table = CurrentStateTable(workspace, "current", schema, "key")
    batches = [("a", 1), ("b", 2), ("c", 2)], [("b", 9), ("a", 1)], [("c", 1)]
    for version, rows in enumerate(batches):
        batch_df = create_literal_df(
            spark, schema, [(key, date(2025, 2, day)) for key, day in rows]
        )
        table.upsert(
            version,
            batch_df,
            lambda df, keys: max_row_per_key(df, keys, ["_load_date"]),
        )
    assert_rows(
        table.read().selectExpr("key", "day(_load_date)"),
        [("a", 1), ("b", 9), ("c", 2)],
    )
    assert_rows(table.written_by(1).select("key"), [("b",), ("c",)])
    assert table.written_by(2).isEmpty()
