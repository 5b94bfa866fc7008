"""Exact row counts for many bounding boxes (multidimensional range queries).

A box belongs to a group, such as a site, and bounds some columns. Its *shape* is the set of columns
that it bounds. By default, a group's rows are packed into blocks, and each block is scanned against
the group's boxes. That is too expensive when a group has very many boxes of one shape, so its rows
are pre-aggregated into a hierarchical grid over just those columns: cells contained in a box are
counted in full, disjoint cells are pruned, and only partially overlapping cells are subdivided.
"""

from collections.abc import Sequence
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.numbers import all_of, sum_of
from sitepulse.operators.blocks import block_udf, find_large_groups, pack_groups
from sitepulse.workspace import checkpoint, lookup

# Maximum number of boxes per group and shape for a direct scan. Checking a row against this many
# boxes costs about as much as indexing it in the grids.
DIRECT_BOXES = 4096

# Number of rows and boxes in a single block scan.
_BLOCK_ROWS = 16_384
_BLOCK_BOXES = 2048

# Grid levels from coarse to fine, as (numeric cells per natural log unit, string prefix length).
# They only affect pruning efficiency; each cell's bounds are computed from its own rows.
_GRID_LEVELS = ((0, 0), (8, 5), (64, 7), (512, 9))


def count_in_boxes(
    rows: DataFrame,
    boxes: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_direct_boxes: int = DIRECT_BOXES,
) -> DataFrame:
    """Return ``box_id``, ``label`` and ``n_matches`` for each box and label with a matching row.

    ``rows`` has the keys, the columns, ``label`` and preferably an ID. ``boxes`` has a binary
    ``box_id``, the keys and inclusive ``min_<column>`` and ``max_<column>`` bounds, both null for
    an unbounded column. Null values never satisfy a bound. Both inputs are read several times.
    """
    keys = list(keys)
    shape_mask = sum_of(
        F.isnotnull(f"min_{name}").cast("int") * 2**bit
        for bit, name in enumerate(columns)
    )
    boxes = boxes.withColumn("shape", shape_mask)
    shape_keys = [*keys, "shape"]
    large_groups = find_large_groups(boxes, shape_keys, max_direct_boxes)
    if large_groups.empty:
        counts = _count_by_block_scan(rows, boxes, keys, columns)
    else:
        large_keys = large_groups.for_join.drop("count")
        counts = _count_by_block_scan(
            rows, boxes.join(large_keys, shape_keys, "left_anti"), keys, columns
        )
        counts = counts.unionByName(
            _count_by_grid(
                rows.join(large_keys, keys),
                boxes.join(large_keys, shape_keys),
                shape_keys,
                columns,
            )
        )
    return counts.groupBy("box_id", "label").agg(F.sum("count").alias("n_matches"))


def _bounds_condition(
    columns: Sequence[str], min_template: str, max_template: str
) -> Column:
    """Build a predicate that checks the templated columns against each non-null min and max."""
    return all_of(
        F.isnull(f"min_{name}")
        | (
            (F.col(min_template.format(name)) >= F.col(f"min_{name}"))
            & (F.col(max_template.format(name)) <= F.col(f"max_{name}"))
        )
        for name in columns
    )


def _count_by_block_scan(
    rows: DataFrame, boxes: DataFrame, keys: list[str], columns: Sequence[str]
) -> DataFrame:
    row_blocks = pack_groups(rows, keys, ["label", *columns], _BLOCK_ROWS, "rows")
    box_blocks = pack_groups(
        boxes, keys, boxes.drop(*keys).columns, _BLOCK_BOXES, "boxes"
    )
    return_type = f"array<struct<box_id binary, label {dict(rows.dtypes)['label']}, count bigint>>"
    scan_udf = block_udf(partial(_count_block_matches, columns), return_type)
    return row_blocks.join(lookup(box_blocks), keys).select(
        F.inline(scan_udf("rows", "boxes"))
    )


def _count_block_matches(
    columns: Sequence[str], rows: pa.RecordBatch, boxes: pa.RecordBatch
) -> list[tuple]:
    @cache
    def get_mask_and_values(name: str) -> tuple[np.ndarray, np.ndarray]:
        filled = rows[name].fill_null(pa.scalar(0).cast(rows[name].type))
        return np.asarray(rows[name].is_valid()), np.asarray(filled)

    encoded = rows["label"].dictionary_encode(null_encoding="encode")
    labels = encoded.dictionary.to_pylist()
    label_indices = encoded.indices.to_numpy()
    counts = []
    for box in boxes.to_pylist():
        in_box = np.ones(len(rows), bool)
        for name in columns:
            if box[f"min_{name}"] is not None:
                not_null, values = get_mask_and_values(name)
                in_box &= (
                    not_null
                    & (values >= box[f"min_{name}"])
                    & (values <= box[f"max_{name}"])
                )
        label_counts = np.bincount(label_indices[in_box])
        counts += [
            (box["box_id"], labels[i], label_counts[i])
            for i in np.flatnonzero(label_counts)
        ]
    return counts


def _count_by_grid(
    rows: DataFrame, boxes: DataFrame, shape_keys: list[str], columns: Sequence[str]
) -> DataFrame:
    is_bounded = {
        name: F.bit_get("shape", F.lit(bit)) == 1 for bit, name in enumerate(columns)
    }
    points = checkpoint(
        rows.filter(all_of(~is_bounded[name] | F.isnotnull(name) for name in columns))
        .withColumns({name: F.when(is_bounded[name], F.col(name)) for name in columns})
        .groupBy(*shape_keys, "label", *columns)
        .count()
    )
    # Boxes are small but expensive to process, so fix the partition count to avoid AQE coalescing.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parent = F.to_json(F.struct(*shape_keys))
    pending_boxes = boxes.withColumn("parent", parent)
    partial_counts = []
    for level in _GRID_LEVELS:
        cell = F.concat(parent, _grid_cell(points, columns, *level))
        cells = points.groupBy(parent.alias("parent"), cell.alias("cell"), "label").agg(
            F.sum("count").alias("count"),
            *(F.min(name).alias(f"low_{name}") for name in columns),
            *(F.max(name).alias(f"high_{name}") for name in columns),
        )
        is_contained = _bounds_condition(columns, "low_{}", "high_{}").alias("inside")
        overlaps = checkpoint(
            pending_boxes.repartition(n_partitions, "box_id")
            .join(lookup(cells), "parent")
            .filter(_bounds_condition(columns, "high_{}", "low_{}"))
            .select(*boxes.columns, "cell", "label", "count", is_contained)
        )
        partial_counts.append(overlaps.filter("inside"))
        pending_boxes = overlaps.filter("not inside").selectExpr(
            *boxes.columns, "cell AS parent"
        )
        parent = cell
    boundary_points = points.withColumn("parent", parent).join(
        lookup(pending_boxes.drop(*shape_keys)), "parent"
    )
    partial_counts.append(
        boundary_points.filter(_bounds_condition(columns, "{}", "{}"))
    )
    return reduce(
        DataFrame.union,
        (df.select("box_id", "label", "count") for df in partial_counts),
    )


def _grid_cell(
    points: DataFrame,
    columns: Sequence[str],
    cells_per_log_unit: int,
    prefix_length: int,
) -> Column:
    """Build a grid cell key. Numbers use a log scale, which suits any unit (degrees, ppm, etc.)."""
    if not cells_per_log_unit:
        return F.to_json(F.struct("label"))
    dtypes = dict(points.dtypes)
    coordinates = (
        (
            F.hex(F.substring(name, 1, prefix_length))
            if dtypes[name] == "string"
            else F.floor(F.log(F.abs(name)) * cells_per_log_unit).cast("string")
        )
        for name in columns
    )
    return F.concat(F.lit("/"), F.array_join(F.array(*coordinates), ",", ""))
