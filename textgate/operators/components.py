"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each iteration shuffles the edges a few times and never increases their number. The number of iterations is logarithmic
in the size of the graph. High-degree nodes are split across tasks to avoid skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgate.operators.hot_groups import with_group_total
from textgate.storage.scratch import stored

# Maximum number of edges that a task contracts in memory at a time.
LINKS_PER_BLOCK = 2_000_000

_LINKS_SCHEMA = "node bigint, parent bigint"


def connected_components(
    edges: DataFrame, *, block_links: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return ``(node, root)`` rows for the undirected graph given by bigint ``(node, parent)`` ``edges``.

    ``root`` is the smallest node in the component. Root nodes have no row of their own.
    """
    edges = edges.select("node", "parent").filter("node != parent")
    while True:
        edges = stored(
            edges.mapInArrow(
                lambda batches: _contract_blocks(batches, block_links), _LINKS_SCHEMA
            ),
            "links",
        )
        if _is_forest_of_stars(edges):
            return edges.select("node", F.col("parent").alias("root")).distinct()
        edges = stored(
            _small_star(stored(_large_star(edges), "links"))
            .filter("node != parent")
            .distinct(),
            "links",
        )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node is either only a parent, or the child of exactly one parent."""
    with_self_loops = edges.unionByName(
        edges.select(F.col("parent").alias("node"), "parent")
    )
    return (
        with_self_loops.groupBy("node")
        .agg((F.min("parent") < F.max("parent")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_total(
        edges, "node", F.min, F.least("node", "parent"), split_by="parent", name="least"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.unionByName(
        edges.select(F.col("parent").alias("node"), F.col("node").alias("parent"))
    )
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter("parent > node")
    return larger_neighbours.select(
        F.col("parent").alias("node"), F.col("least").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    endpoints = F.explode(F.array("node", "parent"))
    return _with_min_neighbour(edges).select(
        endpoints.alias("node"), F.col("least").alias("parent")
    )


def _contract_blocks(
    batches: Iterator[pa.RecordBatch], block_links: int
) -> Iterator[pa.RecordBatch]:
    """Contract each block of a partition's edges into stars with the same connectivity, saving whole iterations."""
    block, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, block_links):
            block.append(batch.slice(start, block_links))
            buffered_rows += block[-1].num_rows
            if buffered_rows >= block_links:
                yield _contract_to_stars(pa.Table.from_batches(block))
                block, buffered_rows = [], 0
    if block:
        yield _contract_to_stars(pa.Table.from_batches(block))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})
