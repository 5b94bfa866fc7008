"""Verify similarity search candidates without materializing a row per pair.

Candidates are items that share a key. A cluster of near duplicates can be very large and share many
keys, so verification is organized around these clusters:

1. Every item is assigned to a **leader**: its best-connected candidate, or itself.
2. Followers that are **close** to their leader need no comparison with each other.
3. A leader's close and remaining followers are partitioned separately into bounded-size **cells**.
4. Two cells that share a key are compared once, as a matrix. The task emits only a spanning forest
   of their links and a link count per item.

Every candidate pair is therefore resolved exactly, and a tight cluster takes linear time.
"""

from collections.abc import Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.components import connected_components, min_reachable_nodes
from sitepulse.workspace import checkpoint

MAX_CELL_ITEMS = 512
# An item with more values than this counts as multiple items toward the cell size limit.
ITEM_VALUES = 256


class SimilarityMeasure(Protocol):
    def close(self, left: Column, right: Column) -> Column:
        """Return whether a follower is close to its leader.

        Close values must be linked. For ``n_links`` to be correct, any two values that are close to
        the same third value must also be linked.
        """

    def linked(self, left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
        """Return a boolean link matrix with ``left`` values as rows and ``right`` as columns."""


def link_candidates(
    items: DataFrame,
    postings: DataFrame,
    measure: SimilarityMeasure,
    cell_items: int = MAX_CELL_ITEMS,
) -> DataFrame:
    """Return ``id``, ``n_links`` and ``component_id`` for every item that has a candidate.

    ``items`` is a checkpointed DataFrame with a unique ``id``, an array ``value`` and ``copies``,
    the number of rows the item represents in other items' link counts. ``postings`` is a
    checkpointed DataFrame with ``id``, ``key`` and ``home``: two items are candidates if they share
    a key for which at least one of them has ``home`` set.
    """
    shared_postings = _candidate_postings(postings)
    members = _assign_cells(
        items, _assign_leaders(shared_postings), measure, cell_items
    )
    cells = checkpoint(
        items.join(members.select("id", "cell"), "id")
        .groupBy("cell")
        .agg(F.collect_list(F.struct("id", "copies", "value")).alias("items"))
    ).hint("merge")
    verified_edges = checkpoint(
        _candidate_cell_pairs(shared_postings, members)
        .join(cells.toDF("left", "left_items"), "left")
        .join(cells.toDF("right", "right_items"), "right")
        .select(
            "left_items", F.when(F.col("left") != F.col("right"), F.col("right_items"))
        )
        .mapInArrow(
            partial(_compare_cells, measure), "id long, other long, n_links long"
        )
    )
    leader_or_self = F.when(F.col("cell.close"), F.col("cell.leader")).otherwise(
        F.col("id")
    )
    edges = verified_edges.union(members.select("id", leader_or_self, "close_links"))
    components = connected_components(edges.select("id", "other").filter("id != other"))
    return (
        edges.groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "id", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
    )


def _candidate_postings(postings: DataFrame) -> DataFrame:
    """Keep postings that yield candidates and add ``reach``, each item's total posting list size."""
    key_sizes = (
        postings.groupBy("key")
        .agg(F.count("*").alias("size"), F.max("home").alias("inhabited"))
        .filter("size > 1 AND inhabited")
    )
    reach = F.sum("size").over(Window.partitionBy("id")).alias("reach")
    postings_with_size = postings.join(checkpoint(key_sizes).hint("merge"), "key")
    return checkpoint(postings_with_size.select("id", "key", "home", reach))


def _assign_leaders(postings: DataFrame) -> DataFrame:
    key_leaders = (
        postings.filter("home")
        .groupBy("key")
        .agg(F.max(F.struct("reach", "id")).alias("best"))
    )
    return (
        postings.join(checkpoint(key_leaders), "key")
        .groupBy("id")
        .agg(F.max("best").id.alias("leader"))
    )


def _assign_cells(
    items: DataFrame, leaders: DataFrame, measure: SimilarityMeasure, cell_items: int
) -> DataFrame:
    """Assign each follower a ``cell`` and count its ``close_links`` within its leader's close group."""
    values = items.hint("merge")
    is_leader = F.col("id") == F.col("leader")
    followers = checkpoint(
        leaders.join(values, "id")
        .join(
            values.select(F.col("id").alias("leader"), F.col("value").alias("model")),
            "leader",
        )
        .select(
            "id",
            "copies",
            "leader",
            (is_leader | measure.close(F.col("value"), F.col("model"))).alias("close"),
            F.ceil(F.size("value") / ITEM_VALUES).alias("room"),
        )
    )
    groups = followers.groupBy("leader", "close").agg(
        F.ceil(F.sum("room") / cell_items).alias("parts"),
        F.sum("copies").alias("all_copies"),
    )
    salt = F.pmod(F.xxhash64("id"), F.col("parts")).alias("part")
    close_links = F.when(
        F.col("close"), F.col("all_copies") - F.col("copies")
    ).otherwise(0)
    return checkpoint(
        followers.join(checkpoint(groups), ["leader", "close"]).select(
            "id",
            F.struct("leader", "close", salt).alias("cell"),
            close_links.alias("close_links"),
        )
    )


def _candidate_cell_pairs(postings: DataFrame, members: DataFrame) -> DataFrame:
    """Return cell pairs (``left <= right``, including self-pairs) that still need verification."""
    cell_postings = checkpoint(
        postings.join(members, "id")
        .groupBy("key", "cell")
        .agg(F.max("home").alias("home"), F.count("*").alias("size"))
        .withColumn("circle", F.when(F.col("cell.close"), F.col("cell.leader")))
    )
    # Keep each key's largest group of close followers on one side of the join, so its cells are
    # never paired with each other.
    largest_groups = (
        cell_postings.filter("cell.close")
        .groupBy("key")
        .agg(F.max_by("circle", "size"))
    )
    other_cells = cell_postings.join(
        checkpoint(largest_groups).toDF("key", "circle"), ["key", "circle"], "anti"
    )
    same_close_group = F.coalesce(F.col("a.circle") == F.col("b.circle"), F.lit(False))
    has_item_pair = (F.col("a.cell") != F.col("b.cell")) | (F.col("a.size") > 1)
    return (
        checkpoint(other_cells)
        .alias("a")
        .join(cell_postings.alias("b"), "key")
        .filter((F.col("a.home") | F.col("b.home")) & has_item_pair & ~same_close_group)
        .select(F.least("a.cell", "b.cell"), F.greatest("a.cell", "b.cell"))
        .toDF("left", "right")
        .distinct()
    )


def _compare_cells(
    measure: SimilarityMeasure, pairs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pairs:
        results = [
            _compare_cell_pair(measure, a.values, b.values)
            for a, b in zip(*batch.columns)
        ]
        if results := [links for links in results if links is not None]:
            yield pa.record_batch(list(np.hstack(results)), ["id", "other", "n_links"])


def _compare_cell_pair(
    measure: SimilarityMeasure, left: pa.StructArray, right: pa.StructArray | None
) -> np.ndarray | None:
    """Return linked ids, their component representatives and link counts, or None without links.

    If ``right`` is None, compare the items within ``left``.
    """
    adjacency = measure.linked(
        left.field("value"), (left if right is None else right).field("value")
    )
    if right is None:
        adjacency = np.triu(adjacency, 1)
    if not adjacency.any():
        return None
    cells = [left] if right is None else [left, right]
    ids, copies = (
        np.concatenate([cell.field(name).to_numpy() for cell in cells])
        for name in ("id", "copies")
    )
    rows, columns = np.nonzero(adjacency)
    columns = columns + len(ids) - adjacency.shape[1]
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, rows, copies[columns])
    np.add.at(n_links, columns, copies[rows])
    return np.stack([ids, ids[min_reachable_nodes(len(ids), rows, columns)], n_links])[
        :, n_links > 0
    ]
