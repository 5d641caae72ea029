"""Connected components using the alternating large-star/small-star algorithm.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (2014). The number of iterations is logarithmic in path length, and the edge count never
increases. Neighbourhoods are aggregated to their minimum rather than collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from feedmill.operators.frames import materialize, materialize_as_table


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    joined_df = edges.join(
        min_neighbours.withColumnRenamed("node", "low"), "low", "left"
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = materialize(_min_neighbours(edges))
    joined_df = edges.join(min_neighbours.withColumnRenamed("node", "high"), "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _check_convergence(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return each non-centre node's minimum neighbour and whether every component is a star."""
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, lower)")
    nodes = endpoints.groupBy("node").agg(
        F.min("lower").alias("lowest"), count("*").alias("degree")
    )
    non_centres = materialize(nodes.filter("lowest IS NOT NULL"))
    return non_centres.drop("degree"), non_centres.filter("degree > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute `(node, component)` rows from a two-column edge list.

    The component id is its smallest node. That node and isolated nodes are omitted from the result.
    """
    src_col, dst_col = edges.columns
    edges = materialize(
        edges.select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .filter("high <> low")
        .distinct()
    )
    while True:
        min_neighbours, converged = _check_convergence(edges)
        if converged:
            return min_neighbours.withColumnRenamed("lowest", "component")
        edges = materialize_as_table(
            _small_star(materialize(_large_star(edges, min_neighbours)))
        )
