"""Connected components by alternating star operations (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.workspace import checkpoint

MAX_CONTRACTION_EDGES = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` (the minimum reachable id) for every non-root node.

    ``edges`` has two columns of 64-bit ids. The number of iterations is logarithmic in the
    component size, and no step collects all neighbours of a node.
    """
    forest = _contract_partitions(edges)
    while not _is_star_forest(forest):
        forest = _contract_partitions(_large_star(checkpoint(_small_star(forest))))
    return forest.toDF("id", "component_id")


def min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node reachable from each of the nodes ``0`` to ``num_nodes - 1``."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        left, right = root[left], root[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return root


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars in which child ids exceed the parent id."""
    rebalanced = edges.toDF("child", "parent").hint("rebalance")
    return checkpoint(
        rebalanced.mapInArrow(_contract_batches, "child long, parent long")
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.column_stack([batch[0].to_numpy(), batch[1].to_numpy()]))
        if sum(map(len, buffer)) >= MAX_CONTRACTION_EDGES:
            yield _to_star_edges(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(np.concatenate(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    ids, endpoints = np.unique(edges.ravel(), return_inverse=True)
    roots = ids[min_reachable_nodes(len(ids), endpoints[0::2], endpoints[1::2])]
    return pa.record_batch({"child": ids[ids != roots], "parent": roots[ids != roots]})


def _is_star_forest(forest: DataFrame) -> bool:
    """Check whether every child node appears in exactly one edge."""
    endpoints = forest.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return nodes.filter("is_child = 1 AND n > 1").count() == 0


def _min_parents(forest: DataFrame) -> DataFrame:
    return checkpoint(forest.groupBy("child").agg(F.min("parent").alias("least")))


def _small_star(forest: DataFrame) -> DataFrame:
    """Run the small-star step: link each node and its other parents to its minimum parent."""
    new_child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    with_min_parent = forest.join(_min_parents(forest), "child")
    return with_min_parent.select(
        new_child.alias("child"), F.col("least").alias("parent")
    )


def _large_star(forest: DataFrame) -> DataFrame:
    """Run the large-star step: link each node's children to its minimum parent."""
    with_grandparent = forest.join(
        _min_parents(forest).toDF("parent", "least"), "parent", "left"
    )
    return with_grandparent.select("child", F.coalesce("least", "parent")).distinct()
