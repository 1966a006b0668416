"""Connected components via distributed union-find, labelling each node with the smallest id in its component."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from tickerloom.operators.joins import join_null_safe
from tickerloom.runtime import Workspace

EDGES_SCHEMA = "node long, root long"
LINKS_PER_TASK = 1 << 19


def union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of the given edges and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def star_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce the edges to a star forest, with one edge from each non-root node to its component's smallest node."""
    nodes, roots = union_find(left, right)
    return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})


def _local_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        edges = pa.Table.from_batches([first_batch])
        while (
            len(edges) < LINKS_PER_TASK and (batch := next(batches, None)) is not None
        ):
            edges = pa.Table.from_batches([*edges.to_batches(), batch])
        yield from star_edges(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        ).to_batches()


def _hook_and_shortcut(stars_df: DataFrame, min_roots_df: DataFrame) -> DataFrame:
    """Hook each node's other roots to its minimum root, then apply pointer jumping once. The edge count never grows."""
    hooked_df = join_null_safe(stars_df, min_roots_df, ["node"]).select(
        when(col("root") == col("lowest"), col("node"))
        .otherwise(col("root"))
        .alias("child"),
        col("lowest").alias("node"),
    )
    return join_null_safe(hooked_df, min_roots_df, ["node"]).select(
        col("child").alias("node"), col("lowest").alias("root")
    )


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another by ``links`` (``node``, ``root``).

    Each task runs union-find on bounded chunks of edges. Between iterations, joins merge results across tasks and halve
    all paths, so the iteration count is logarithmic in the longest path. No component has to fit in a single task.
    """
    stale_dfs: list[DataFrame] = []
    while True:
        links = workspace.materialize(links, "links")
        num_partitions = links.count() // LINKS_PER_TASK + 1
        stars_df = workspace.materialize(
            links.coalesce(num_partitions).mapInArrow(_local_star_edges, EDGES_SCHEMA),
            "stars",
        )
        workspace.release(links, *stale_dfs)
        endpoints_df = stars_df.select(
            explode(array("node", "root")).alias("node"), "root"
        )
        roots_df = endpoints_df.groupBy("node").agg(
            F.min("root").alias("lowest"), F.max("root").alias("highest")
        )
        roots_df = workspace.materialize(roots_df, "roots")
        if roots_df.filter("lowest < highest").isEmpty():
            return roots_df.select("node", col("lowest").alias("component"))
        links = _hook_and_shortcut(stars_df, roots_df.drop("highest"))
        stale_dfs = [stars_df, roots_df]
