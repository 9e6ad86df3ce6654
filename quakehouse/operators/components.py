"""Connected components by edge contraction over range partitions of bounded size.

Each task contracts its partition to one root per component. Only nodes that appear in several partitions produce edges
for the next pass, linking their roots, and each pass uses as few tasks as its edge count requires. When edges mostly
connect nodes with nearby IDs, as with grid cells, a chain of any length converges in two or three passes. Label
propagation would need one pass per edge in the chain.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.operators.relational import skew_join
from quakehouse.session import register_pickle_by_value
from quakehouse.sources.scratch import stage

register_pickle_by_value(__name__)

EDGES_PER_TASK = 2_000_000


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and, for each, the lowest node ID in its component."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        left, right = parent[left], parent[right]
    return nodes, nodes[parent]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        nodes, roots = find_component_roots(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": roots})


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a``, ``b``, return a staged table mapping each ``node`` to ``component``, its lowest connected node.

    The edges are counted before they are used, so stage them first if they are expensive to compute.
    """
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    num_partitions = math.ceil(canonical_edges.count() / EDGES_PER_TASK)
    if num_partitions <= 1:
        return stage(
            canonical_edges.repartition(1).mapInArrow(
                _contract_edges, "node long, component long"
            )
        )
    partitioned_edges = canonical_edges.distinct().repartitionByRange(
        num_partitions, "b", "a"
    )
    per_node = partitioned_edges.mapInArrow(
        _contract_edges, "node long, component long"
    ).groupBy("node")
    # A node has one root per partition it appears in, so this set stays small regardless of the node's degree.
    roots = stage(
        per_node.agg(F.collect_set("component").alias("roots")).withColumn(
            "component", F.array_min("roots")
        )
    )
    labels = roots.select("node", "component")
    boundary_edges = roots.select(
        F.col("component").alias("a"), F.explode("roots").alias("b")
    ).where(F.col("a") != F.col("b"))
    if boundary_edges.isEmpty():
        return labels
    return stage(
        map_to_components(
            labels, "component", connected_components(stage(boundary_edges.distinct()))
        )
    )


def map_to_components(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node IDs in a column with their component IDs. Isolated nodes keep their own ID."""
    lookup = components.select(
        F.col("node").alias(column), F.col("component").alias("relabelled")
    )
    joined = skew_join(rows, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("relabelled", column)).select(
        *rows.columns
    )
