"""Group ordered rows into batches by row count or elapsed time.

Each row is added to the open batch. It closes the batch if the batch is now full, or if the row is
at least ``seconds`` after the timer start. The timer resets at every closing row, so each boundary
depends on the previous one and cannot be computed with a SQL window function.

Processing is parallel even within a single key. The state after a closing row depends only on that
row, and the first closing row of a slice (range partition) is among its first ``size`` rows. Each
slice therefore independently computes its end state for every candidate first closing row. Chaining
these summaries gives the open batch at the start of each slice, and a second parallel pass assigns
batch numbers to the rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.times import MICROS_PER_SECOND
from sitepulse.operators.ordered import SLICE, range_slices
from sitepulse.workspace import partition_count

_KEY = "_key"
_TIME = "_time"
_FIRST_NO = "_first_no"
_FIRST_CLOCK = "_first_clock"


@dataclass(frozen=True)
class BatchRule:
    """A batch closes at ``size`` rows or after ``seconds``, whichever comes first."""

    size: int = 1000
    seconds: float = 300

    def __post_init__(self) -> None:
        if self.size < 1 or self.seconds <= 0:
            raise ValueError("Both batch limits must be positive")

    @property
    def micros(self) -> int:
        return round(self.seconds * MICROS_PER_SECOND)


def count_or_time_batches(
    df: DataFrame,
    key: str | None,
    order_by: Sequence[str],
    time_micros: Column,
    rule: BatchRule = BatchRule(),
    first_batch_no: Column | None = None,
    first_clock: Column | None = None,
) -> DataFrame:
    """Add ``batch_no``, ``pos`` (1-based position in the batch) and ``close_reason`` to every row.

    Batches are numbered separately for each value of ``key``, which must not be null. Without a
    key, all rows share one sequence. ``time_micros`` is the row's timestamp and need not be
    monotonic. ``close_reason`` is ``count`` or ``time`` on a closing row, ``final`` on a key's last
    row if it does not close a batch, and null otherwise.

    By default, a sequence starts with batch 1 at the timestamp of its first row. To resume an
    earlier sequence, pass ``first_batch_no`` and ``first_clock``, which are evaluated on that row.
    """
    helper_columns = {
        _KEY: F.col(key) if key else F.lit(0),
        _TIME: time_micros,
        _FIRST_NO: F.lit(1) if first_batch_no is None else first_batch_no,
        _FIRST_CLOCK: time_micros if first_clock is None else first_clock,
    }
    sliced_df = range_slices(df, [key] if key else [], order_by).withColumns(
        helper_columns
    )
    boundaries = (
        _find_slice_boundaries(sliced_df, rule)
        if partition_count(sliced_df) > 1
        else _SliceBoundaries({}, set())
    )
    numbered_df = sliced_df.mapInArrow(
        partial(_number_slice, columns=df.columns, rule=rule, seams=boundaries),
        f"{df.schema.toDDL()}, batch_no bigint, pos int, closes boolean, ends_key boolean",
    )
    close_reason = (
        F.when(F.col("pos") == rule.size, "count")
        .when(F.col("closes"), "time")
        .when(F.col("ends_key"), "final")
    )
    return numbered_df.withColumn("close_reason", close_reason).drop(
        "closes", "ends_key"
    )


class _OpenBatch(NamedTuple):
    batch_no: int
    n_rows: int
    clock: int


class _SliceBoundaries(NamedTuple):
    """Carry-over state for keys that span adjacent slices."""

    open_at_start: dict[int, _OpenBatch]
    continued: set[int]


def _find_slice_boundaries(sliced_df: DataFrame, rule: BatchRule) -> _SliceBoundaries:
    """Summarize the slices, chain the summaries by key, and collect one small row per slice."""
    key_type = sliced_df.schema[_KEY].dataType.simpleString()
    key_range_schema = f"slice bigint, first_key {key_type}, last_key {key_type}"
    end_states = (
        sliced_df.select(SLICE, _KEY, _TIME, _FIRST_NO, _FIRST_CLOCK)
        .mapInArrow(
            partial(_summarize_slice, rule=rule),
            f"{key_range_schema}, opening array<bigint>, n_rows bigint, head array<bigint>, "
            "endings array<array<bigint>>",
        )
        .repartition("last_key")
        .sortWithinPartitions("slice")
        .mapInArrow(
            partial(_chain_summaries, rule=rule),
            f"{key_range_schema}, left_open array<bigint>",
        )
        .collect()
    )
    boundaries = _SliceBoundaries({}, set())
    for previous, current in pairwise(sorted(end_states, key=lambda row: row.slice)):
        if previous.last_key == current.first_key:
            boundaries.open_at_start[current.slice] = _OpenBatch(*previous.left_open)
            boundaries.continued.add(previous.slice)
    return boundaries


def _key_starts(keys: pa.Array) -> list[int]:
    changes = pc.indices_nonzero(pc.not_equal(keys[1:], keys[:-1]))
    return [0, *(index + 1 for index in changes.to_pylist())]


def _initial_batch(block: pa.RecordBatch, row_index: int) -> _OpenBatch:
    return _OpenBatch(
        block[_FIRST_NO][row_index].as_py(), 0, block[_FIRST_CLOCK][row_index].as_py()
    )


def _first_close_index(times: np.ndarray, n_rows, timer_start, rule: BatchRule):
    """Return the closing index of one or more open batches, past the end if a batch stays open."""
    running_max = np.maximum.accumulate(times[: rule.size])
    return np.minimum(
        rule.size - n_rows - 1, running_max.searchsorted(timer_start + rule.micros)
    )


def _next_close_indices(times: np.ndarray, rule: BatchRule) -> np.ndarray:
    """Return the next closing index for each row, assuming that row closes a batch.

    Timestamps need not be monotonic, so the search uses a sparse table of range maxima, skipping
    ranges of halving length whose maximum timestamp is before the deadline.
    """
    end = len(times)
    range_max = {1: np.append(times, np.iinfo(np.int64).max)}
    for length in (2**power for power in range(min(rule.size, end).bit_length() - 1)):
        shifted_indices = np.minimum(np.arange(end + 1) + length, end)
        range_max[2 * length] = np.maximum(
            range_max[length], range_max[length][shifted_indices]
        )
    deadlines = times + rule.micros
    close_indices = np.arange(1, end + 1)
    for length in reversed(range_max):
        close_indices += length * (range_max[length][close_indices] < deadlines)
    return np.minimum(close_indices, np.arange(end) + rule.size)


def _advance_open_batches(
    states: np.ndarray, starts: np.ndarray, times: np.ndarray, rule: BatchRule
) -> None:
    """Advance candidate batch states (one per column) in place from ``starts`` through ``times``."""
    batch_no, n_rows, timer_start = states
    next_closes = _next_close_indices(times, rule)
    close_indices = np.where(
        starts > 0,
        next_closes[starts - 1],
        _first_close_index(times, n_rows, timer_start, rule),
    )
    n_rows += len(times) - starts
    while (active := np.flatnonzero(close_indices < len(times))).size:
        row_indices = close_indices[active]
        batch_no[active] += 1
        n_rows[active] = len(times) - 1 - row_indices
        timer_start[active] = times[row_indices]
        close_indices[active] = next_closes[row_indices]


def _summarize_slice(
    blocks: Iterator[pa.RecordBatch], rule: BatchRule
) -> Iterator[pa.RecordBatch]:
    """Compute the end state of the slice's last key for each candidate first closing row."""
    first_key = last_key = None
    for block, next_block in pairwise(chain(blocks, [None])):
        if first_key is None:
            first_key = block[_KEY][0]
        if next_block is not None and next_block[_KEY][-1] != block[_KEY][-1]:
            continue
        start = _key_starts(block[_KEY])[-1]
        if block[_KEY][start] != last_key:
            last_key = block[_KEY][start]
            initial_state = _initial_batch(block, start)
            n_rows = 0
            head_times = []
            end_states = np.empty((3, 0), np.int64)
        times = block[_TIME].to_numpy()[start:]
        timer_starts = times[: rule.size - len(head_times)]
        starts = np.concatenate(
            [np.zeros(len(head_times), np.int64), np.arange(len(timer_starts)) + 1]
        )
        end_states = np.hstack(
            [
                end_states,
                [np.ones_like(timer_starts), np.zeros_like(timer_starts), timer_starts],
            ]
        )
        _advance_open_batches(end_states, starts, times, rule)
        head_times += timer_starts.tolist()
        n_rows += len(times)
    if first_key is not None:
        summary = {
            "slice": block[SLICE][0].as_py(),
            "first_key": first_key,
            "last_key": last_key,
            "opening": list(initial_state),
            "n_rows": n_rows,
            "head": head_times,
            "endings": list(end_states),
        }
        yield pa.RecordBatch.from_pylist([summary])


def _chain_summaries(
    blocks: Iterator[pa.RecordBatch], rule: BatchRule
) -> Iterator[pa.RecordBatch]:
    """Propagate each key's open batch across slices, selecting the matching end state in each."""
    key = open_batch = None
    for block in blocks:
        end_states = []
        for summary in block.to_struct_array():
            if summary["last_key"] != key:
                key = summary["last_key"]
                open_batch = _OpenBatch(*summary["opening"].as_py())
            head_times = summary["head"].values.to_numpy()
            close_index = int(
                _first_close_index(
                    head_times, open_batch.n_rows, open_batch.clock, rule
                )
            )
            if close_index < len(head_times):
                n_closed, n_rows, timer_start = (
                    field[close_index].as_py() for field in summary["endings"]
                )
                open_batch = _OpenBatch(
                    open_batch.batch_no + n_closed, n_rows, timer_start
                )
            else:
                open_batch = open_batch._replace(
                    n_rows=open_batch.n_rows + summary["n_rows"].as_py()
                )
            end_states.append(list(open_batch))
        key_ranges = block.select(["slice", "first_key", "last_key"])
        yield key_ranges.append_column("left_open", pa.array(end_states))


def _number_slice(
    blocks: Iterator[pa.RecordBatch],
    columns: list[str],
    rule: BatchRule,
    seams: _SliceBoundaries,
) -> Iterator[pa.RecordBatch]:
    """Assign batch numbers within a slice, carrying the open batch over when a key spans blocks."""
    for index, (block, next_block) in enumerate(pairwise(chain(blocks, [None]))):
        slice_id = block[SLICE][0].as_py()
        if index == 0:
            open_batch = seams.open_at_start.get(slice_id)
        if next_block is None:
            key_continues = slice_id in seams.continued
        else:
            key_continues = next_block[_KEY][0] == block[_KEY][-1]
        batch_columns, open_batch = _number_block(block, open_batch, rule)
        if key_continues:
            batch_columns["ends_key"][-1] = False
        else:
            open_batch = None
        yield pa.RecordBatch.from_pydict(
            {**{name: block[name] for name in columns}, **batch_columns}
        )


def _number_block(
    block: pa.RecordBatch, open_batch: _OpenBatch | None, rule: BatchRule
) -> tuple[dict[str, np.ndarray], _OpenBatch]:
    """Iterate over a block's closing rows, then assign each batch's number to its rows."""
    times = block[_TIME].to_numpy()
    next_closes = _next_close_indices(times, rule).tolist()
    closes, ends_key = np.zeros((2, len(times)), bool)
    segments = []
    for start, end in pairwise([*_key_starts(block[_KEY]), len(times)]):
        batch_no, n_rows, timer_start = (
            open_batch if start == 0 and open_batch else _initial_batch(block, start)
        )
        close_index = start + int(
            _first_close_index(times[start:end], n_rows, timer_start, rule)
        )
        while close_index < end:
            closes[close_index] = True
            segments.append((close_index + 1 - start, batch_no, start - n_rows))
            batch_no = batch_no + 1
            n_rows = 0
            timer_start = times[close_index]
            start = close_index + 1
            close_index = next_closes[close_index]
        segments.append((end - start, batch_no, start - n_rows))
        ends_key[end - 1] = True
        open_batch = _OpenBatch(batch_no, n_rows + end - start, timer_start)
    lengths, batch_numbers, batch_starts = np.array(segments, np.int64).T
    batch_columns = {
        "batch_no": batch_numbers.repeat(lengths),
        "pos": (np.arange(len(times)) - batch_starts.repeat(lengths) + 1).astype(
            np.int32
        ),
        "closes": closes,
        "ends_key": ends_key,
    }
    return batch_columns, open_batch
