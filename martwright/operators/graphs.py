"""Graph algorithms on edge lists: shortest paths and parent-child hierarchy traversal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    when,
)

from martwright.folders import iterate_until_converged, materialize
from martwright.functions.numbers import whole_quotient
from martwright.operators.joins import lookup_join, salted_join
from martwright.operators.windows import with_row_number

_NODES_PER_BLOCK = 64
_TASKS_PER_NODE = 16


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the shortest `(source, target, length)` for every reachable pair of distinct nodes.

    `edges_df` has the same three columns and holds directed edges with non-negative lengths. Each
    iteration extends only the paths that just improved, until convergence, so there is no hop
    limit. While improved paths outnumber the edges, they are extended by one edge. Otherwise they
    are extended by an entire known path (path doubling), which costs no more than the worst case
    of a single-edge iteration.
    """
    non_loop_df = edges_df.filter(col("source") != col("target"))
    edges_df = materialize(
        non_loop_df.groupBy("source", "target").agg(F.min("length").alias("length"))
    )
    edge_count = edges_df.count()

    def relax_paths(paths_df: DataFrame) -> DataFrame | None:
        improved_df = paths_df.filter("improved")
        improved_count = improved_df.count()
        if improved_count == 0:
            return None
        if improved_count > edge_count:
            extended_df = salted_join(
                improved_df,
                _as_next_hops(edges_df),
                ["target"],
                "source",
                _TASKS_PER_NODE,
            )
        else:
            extended_df = salted_join(
                _as_next_hops(paths_df),
                improved_df,
                ["target"],
                "next",
                _TASKS_PER_NODE,
            )
        return _keep_shortest_paths(paths_df, extended_df)

    return iterate_until_converged(
        edges_df.withColumn("improved", lit(True)), relax_paths
    ).drop("improved")


def node_pairs(nodes_df: DataFrame) -> DataFrame:
    """Return all `(greater, lesser)` pairs of distinct nodes from a single-column DataFrame.

    Intended for reports that output a node-by-node matrix. Nodes are numbered and bucketed into
    small blocks, and each node is joined to the blocks up to its own. The work is proportional to
    the output size, is distributed across blocks, and requires no broadcast.
    """
    numbered_df = with_row_number(
        nodes_df.toDF("node").dropna().distinct(), ["node"], "turn"
    )
    block_id = whole_quotient(col("turn"), lit(_NODES_PER_BLOCK))
    greater_df = numbered_df.select("node", explode(sequence(lit(0), block_id)))
    lesser_df = numbered_df.select("node", block_id)
    pairs_df = greater_df.toDF("greater", "block").join(
        lesser_df.toDF("lesser", "block"), "block"
    )
    return pairs_df.filter(col("greater") > col("lesser")).drop("block")


def resolve_roots(nodes_df: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Resolve each node's root via `parent_col`, returning `key_col`, `root` and `depth`.

    A root is a node whose parent is null or does not exist. Nodes in a cycle and their descendants
    get a null root and depth. Pointer jumping resolves a chain of n edges in about log2 n
    iterations. Once an iteration resolves no new node, the remaining nodes cannot reach a root.
    """
    # `top` is the highest ancestor found so far, `depth` is its distance, and `above` is its parent.
    initial_df = nodes_df.select(
        key_col, key_col, lit(0).cast("bigint"), parent_col, lit(True)
    )
    state = iterate_until_converged(
        materialize(initial_df.toDF("node", "top", "depth", "above", "progress")),
        _pointer_jump,
    )
    is_unresolved = col("above").isNotNull()
    return state.select(
        col("node").alias(key_col),
        when(~is_unresolved, col("top")).alias("root"),
        when(~is_unresolved, col("depth")).alias("depth"),
    )


def _as_next_hops(paths_df: DataFrame) -> DataFrame:
    return paths_df.select("source", "target", "length").toDF("target", "next", "step")


def _keep_shortest_paths(paths_df: DataFrame, extended_df: DataFrame) -> DataFrame:
    """Keep the shortest known or extended path per node pair, flagging new or shorter ones."""
    candidates_df = (
        extended_df.filter(col("source") != col("next"))
        .select("source", "next", col("length") + col("step"))
        .toDF("source", "target", "offer")
    )
    known_length = F.min("length")
    candidate_length = F.min("offer")
    return (
        paths_df.unionByName(candidates_df, allowMissingColumns=True)
        .groupBy("source", "target")
        .agg(
            least(known_length, candidate_length).alias("length"),
            coalesce(candidate_length < known_length, known_length.isNull()).alias(
                "improved"
            ),
        )
    )


def _pointer_jump(state: DataFrame) -> DataFrame | None:
    """Extend each unresolved path with its next ancestor's path, or resolve it if none exists."""
    is_unresolved = col("above").isNotNull()
    if not state.agg(bool_or(is_unresolved) & bool_or("progress")).first()[0]:
        return None
    ancestors_df = state.drop("progress").toDF(
        "above", "upper_top", "upper_depth", "upper_above"
    )
    extended_df = lookup_join(
        state.filter(is_unresolved), ancestors_df, ["above"]
    ).select(
        "node",
        coalesce("upper_top", "top"),
        coalesce(col("depth") + 1 + col("upper_depth"), "depth"),
        "upper_above",
        col("upper_above").isNull(),
    )
    return (
        state.filter(~is_unresolved)
        .withColumn("progress", lit(False))
        .union(extended_df)
    )
