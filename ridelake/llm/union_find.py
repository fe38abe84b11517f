"""Connected components by distributed union-find.

Each task runs union-find on a bounded partition of the edges. A node that appears in several partitions
connects their local roots, and those connections become the edges of the next, smaller level. Edges are
partitioned round-robin rather than by node, so even a node with a third of all edges causes no skew.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.ragged import Batches, scramble
from ridelake.llm.steps import store
from ridelake.sources.location import Location


def connected_components(
    edges: DataFrame, scratch: Location | None = None, links_per_task: int = 500_000
) -> DataFrame:
    """Return each ``node`` of the materialized ``edges`` (``left``, ``right``: non-null long) with its ``component``.

    A component's id is one of its nodes. Every level is materialized in ``scratch``.
    """
    roots_by_level = []
    while True:
        num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
        find_roots = partial(_find_local_roots, level=len(roots_by_level))
        forests = store(
            edges.repartition(num_partitions).mapInArrow(
                find_roots, "node long, component long, rank long"
            ),
            scratch,
        )
        if num_partitions == 1:
            break
        roots_by_level.append(
            store(
                forests.groupBy("node").agg(
                    F.min_by("component", "rank").alias("root")
                ),
                scratch,
            )
        )
        root_edges = forests.join(roots_by_level[-1], "node").where(
            F.col("component") != F.col("root")
        )
        edges = store(
            root_edges.selectExpr("component AS left", "root AS right").distinct(),
            scratch,
        )

    components = forests.drop("rank")
    for roots in reversed(roots_by_level):
        resolved = roots.join(
            components.withColumnRenamed("node", "root"), "root", "left"
        )
        components = store(
            resolved.select("node", F.coalesce("component", "root").alias("component")),
            scratch,
        )
    return components


def _find_local_roots(batches: Batches, level: int) -> Batches:
    """Run union-find on one partition's edges. The root is the node with the lowest ``rank``, a hash shared by all tasks.

    Reseeding the hash at every level makes long chains shrink by a constant factor each time.
    """
    endpoints = [
        np.stack([batch["left"].to_numpy(), batch["right"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes = np.concatenate(endpoints, axis=1).ravel()
    hashes = scramble(scramble(nodes.astype(np.uint64)) + np.uint64(level)).view(
        np.int64
    )
    ranks, first_indices, inverse_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    parent = np.arange(len(ranks))
    roots = inverse_indices.reshape(2, -1)
    while (roots := roots[:, roots[0] != roots[1]]).size:
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots = parent[roots]
    yield pa.record_batch(
        {
            "node": nodes[first_indices],
            "component": nodes[first_indices][parent],
            "rank": ranks,
        }
    )
