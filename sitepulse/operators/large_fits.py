"""Distributed K-Means for groups that span multiple partitions.

Points are packed into blocks within their input partitions, without a shuffle, and cached. A single
scan of the blocks serves the next aggregation request of every fit: each block emits a few partial
results, Spark merges them, and only the merged rows are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitepulse.operators.blocks import block_udf
from sitepulse.operators.fitting import FitCoroutine, AggregationRequest
from sitepulse.operators.lloyd import COST, MODEL_SCHEMA, to_point_matrix
from sitepulse.schema import MEASURES

GROUP, DRAW = "_group", "_draw"

# Cluster totals are the widest aggregation result.
_RESULT_WIDTH = COST + 1
_PARTIAL_RESULTS_SCHEMA = (
    "array<struct<fit int, row int, greatest boolean, cells array<double>>>"
)
_SUM_EXPRS = ", ".join(f"sum(get(cells, {column}))" for column in range(_RESULT_WIDTH))
_MERGE_EXPR = f"if(greatest, max(cells), array_compact(array({_SUM_EXPRS})))"


@dataclass(frozen=True)
class DistributedPoints:
    """Cached point blocks, with the IDs of fittable groups and of groups with infinite measures."""

    blocks: DataFrame
    groups: list[int]
    infinite: list[int]

    def models(self, fits: Sequence[tuple[int, FitCoroutine]]) -> DataFrame:
        """Run each fit on its group and return ``GROUP`` with the model columns.

        The model columns are null for groups with an infinite measure.
        """
        rows = [{GROUP: group} for group in self.infinite]
        results = dict.fromkeys(range(len(fits)))
        while results:
            requests = defaultdict(dict)
            for fit_id, result in results.items():
                group, fit = fits[fit_id]
                try:
                    requests[group][fit_id] = fit.send(result)
                except StopIteration as stop:
                    rows.append({GROUP: group, **stop.value})
            results = self._answer(requests) if requests else {}
        return _create_arrow_dataframe(
            self.blocks.sparkSession, rows, f"{GROUP} bigint, {MODEL_SCHEMA}"
        )

    def _answer(
        self, requests: dict[int, dict[int, AggregationRequest]]
    ) -> dict[int, np.ndarray]:
        """Evaluate each group's requests and return the merged results, keyed by fit index."""

        def aggregate_block(group: int, packed: bytes) -> list[tuple]:
            block = np.frombuffer(packed).reshape(1 + len(MEASURES), -1)
            return [
                (fit_id, row, request.greatest, cells)
                for fit_id, request in requests[group].items()
                for row, cells in enumerate(
                    request.answer(block[1:], block[0]).tolist()
                )
            ]

        merged_df = (
            self.blocks.where(f"{GROUP} IN ({', '.join(map(str, requests))})")
            .select(
                F.inline(
                    block_udf(aggregate_block, _PARTIAL_RESULTS_SCHEMA)(GROUP, "packed")
                )
            )
            .groupBy("fit", "row", "greatest")
            .agg(F.expr(_MERGE_EXPR))
        )
        results = {
            fit_id: np.zeros((request.n_rows, _RESULT_WIDTH))
            for group_requests in requests.values()
            for fit_id, request in group_requests.items()
        }
        for fit_id, row, _, cells in merged_df.collect():
            results[fit_id][row, : len(cells)] = cells
        return results


@contextmanager
def spread_points(points: DataFrame) -> Iterator[DistributedPoints]:
    """Cache ``points`` as packed blocks until the context exits.

    The input must contain ``GROUP``, ``DRAW`` and the measures. Blocks lost to an executor failure
    are recomputed from ``points``.
    """
    blocks = points.select(GROUP, DRAW, *MEASURES).mapInArrow(
        _pack_blocks, f"{GROUP} bigint, finite boolean, packed binary"
    )
    try:
        groups = blocks.persist().groupBy(GROUP).agg(F.bool_and("finite")).collect()
        finite_groups = [group for group, finite in groups if finite]
        yield DistributedPoints(
            blocks, finite_groups, [group for group, finite in groups if not finite]
        )
    finally:
        blocks.unpersist()


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack consecutive rows of the same group into one block: random draws, then measures."""
    for batch in batches:
        groups, blocks = batch[GROUP].to_numpy(), []
        values = np.vstack([batch[DRAW].to_numpy(), to_point_matrix(batch)])
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(groups)) + 1, len(groups)]
        ):
            block = values[:, start:end]
            blocks.append(
                (int(groups[start]), np.isfinite(block).all(), block.tobytes())
            )
        yield pa.record_batch([*map(list, zip(*blocks))], [GROUP, "finite", "packed"])


def _create_arrow_dataframe(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow to avoid running a Python job each time it is used."""
    table = pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
    return spark.createDataFrame(table)
