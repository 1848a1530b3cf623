"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

No step increases the edge count, and a chain of any length converges in a logarithmic number of
iterations. A node's neighbours are never collected in a single task: their minimum is aggregated
map-side and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from martwright.folders import iterate_until_converged
from martwright.llm.tasks import stage
from martwright.operators.joins import with_group_totals


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return `node` and `root` for every node except the smallest (the root) of each component.

    `edges` has two node columns, in either order.
    """
    oriented = edges.select(greatest(*edges.columns), least(*edges.columns)).toDF(
        "node", "root"
    )
    initial_edges = stage(oriented.filter(col("node") != col("root")).distinct())
    return iterate_until_converged(
        initial_edges,
        lambda df: None if _is_star_forest(df) else _small_star(_large_star(df)),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("via", "least")
    joined = edges.join(min_neighbours, col("root").eqNullSafe(col("via")), "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    with_min_root = with_group_totals(edges, ["node"], F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return with_min_root.select(source_node, "least").toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).count() == 0
