"""Shortest paths in a directed graph, given as an edge list with ``source`` and ``target`` columns.

Paths may be of any length and the graph may contain cycles. Each iteration is materialized to scratch
storage, which truncates the query plan and lets the search survive executor loss.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.sources.scratch import materialize

_NODE_PAIR_KEY = ["source", "target"]
# Materialize the accumulated paths at this interval to keep the query plan small on long paths.
_HOPS_PER_TABLE = 8


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return each ``source`` with every other reachable node as ``target`` and the shortest path length as ``depth``.

    Each iteration doubles the search depth: a new shortest path of up to 2n edges is one of exactly n
    edges followed by one of at most n. A path of a thousand edges takes ten iterations.
    """
    paths, max_depth = _init_direct_paths(edges), 1
    frontier = paths
    while not frontier.isEmpty():
        new_paths = _extend_paths(frontier, paths, paths)
        max_depth *= 2
        paths = paths.unionByName(new_paths)
        frontier = new_paths.where(F.col("depth") == max_depth)
    return paths


def shortest_paths_from(edges: DataFrame, is_start: Column) -> DataFrame:
    """Return the rows of :func:`shortest_paths` whose ``source`` satisfies ``is_start``.

    Breadth-first search takes one iteration per hop, but only computes paths from the start nodes.
    """
    direct_paths = _init_direct_paths(edges)
    paths = frontier = direct_paths.where(is_start)
    for hop in count(1):
        frontier = _extend_paths(frontier, direct_paths, paths)
        if frontier.isEmpty():
            return paths
        paths = paths.unionByName(frontier)
        if hop % _HOPS_PER_TABLE == 0:
            paths = materialize(paths)


def _init_direct_paths(edges: DataFrame) -> DataFrame:
    distinct_edges = (
        edges.select(_NODE_PAIR_KEY)
        .where(F.col("source") != F.col("target"))
        .distinct()
    )
    return materialize(distinct_edges.withColumn("depth", F.lit(1)))


def _extend_paths(
    prefixes: DataFrame, suffixes: DataFrame, known_paths: DataFrame
) -> DataFrame:
    """Join prefix paths to suffix paths and return the node pairs not in ``known_paths``, at their minimum depth."""
    prefixes = prefixes.selectExpr("source", "target AS via", "depth AS head_depth")
    suffixes = suffixes.selectExpr("source AS via", "target", "depth AS tail_depth")
    candidate_paths = (
        prefixes.join(suffixes, "via")
        .where(F.col("source") != F.col("target"))
        .groupBy(_NODE_PAIR_KEY)
        .agg(F.min(F.col("head_depth") + F.col("tail_depth")).alias("depth"))
    )
    return materialize(candidate_paths.join(known_paths, _NODE_PAIR_KEY, "left_anti"))
