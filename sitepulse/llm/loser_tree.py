"""K-way merge of sorted string runs using LCP-aware loser trees.

Each node stores the loser of its last comparison and the length of its longest common prefix (LCP)
with the winner. Two strings that both sort after the last output can then be ordered by LCP alone.
On a tie, byte comparison resumes from that offset (Bingmann, Eberle and Sanders, 2017). The key
range is split into many partitions, whose trees are advanced in lockstep with numpy.

Strings are stored as rows of a byte matrix with ``PADDING`` trailing columns of zeros.
"""

import numpy as np

from sitepulse.llm.arrays import segment_offsets, change_mask, sliding_uint64_view

PADDING = 8
MERGE_FAN_IN = 16
STRINGS_PER_TREE = 64

_EXHAUSTED = -1


def as_strings(rows: np.ndarray) -> np.ndarray:
    return rows.view(f"S{rows.shape[1]}").ravel()


def common_prefix_lengths(
    rows: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    known_lcp: np.ndarray | int = 0,
) -> np.ndarray:
    """Return the LCP length of each pair of rows, skipping the first ``known_lcp`` bytes."""
    width = rows.shape[1]
    words = sliding_uint64_view(rows)
    lcp = known_lcp + np.zeros(len(left), np.int64)
    pending, offset = np.arange(len(left)), lcp.copy()
    left, right = left * width, right * width
    while len(pending):
        diff_bits = words[left + offset] ^ words[right + offset]
        offset += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        lcp[pending] = offset
        equal = np.flatnonzero((diff_bits == 0) & (offset < width - PADDING))
        pending = pending[equal]
        left = left[equal]
        right = right[equal]
        offset = offset[equal]
    return np.minimum(lcp, width - PADDING)


def merge_runs(
    rows: np.ndarray, lcp: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs and return the indices that sort all rows, with the merged LCP array.

    Runs are contiguous and numbered from 0 in ``run_ids``. ``lcp`` holds each row's LCP length
    with the previous row in its run.
    """
    order = np.arange(len(rows))
    if not run_ids.any():
        return order, lcp
    strings = as_strings(rows)
    splitters = np.sort(strings[:: STRINGS_PER_TREE // 8])[8::8]
    n_partitions = len(splitters) + 1
    partition_ids = np.searchsorted(splitters, strings)
    while run_ids.any():
        merged_ids = run_ids // MERGE_FAN_IN
        trees_per_run = max(1, n_partitions // (merged_ids[-1] + 1))
        tree_ids = (
            merged_ids * trees_per_run
            + partition_ids[order] * trees_per_run // n_partitions
        )
        order, lcp = _LoserTrees(
            rows, order, lcp, tree_ids, run_ids % MERGE_FAN_IN
        ).drain()
        run_ids = merged_ids
    return order, lcp


class _LoserTrees:
    """Independent loser trees. Candidates index into ``order``; ``len(order)`` is the sentinel."""

    def __init__(
        self,
        rows: np.ndarray,
        order: np.ndarray,
        lcp: np.ndarray,
        tree_ids: np.ndarray,
        leaf_ids: np.ndarray,
    ) -> None:
        sentinel = len(order)
        is_head = change_mask(tree_ids, leaf_ids)
        has_next = ~np.roll(is_head, -1)
        self.rows = rows
        self.order = order
        self.leaf = leaf_ids
        self.successor = np.where(has_next, np.arange(1, sentinel + 1), sentinel)
        self.successor_shared = np.where(has_next, np.roll(lcp, -1), _EXHAUSTED)
        self.sizes = np.bincount(tree_ids)
        self.heads = np.full((len(self.sizes), MERGE_FAN_IN), sentinel)
        self.heads[tree_ids[is_head], leaf_ids[is_head]] = np.flatnonzero(is_head)
        self.loser = np.zeros(self.heads.size, np.int64)
        self.loser_shared = np.zeros(self.heads.size, np.int64)

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        order, lcp = np.zeros((2, len(self.order)), np.int64)
        largest_first = np.argsort(-self.sizes, kind="stable")
        output_offsets = segment_offsets(self.sizes)[largest_first]
        winner, winner_lcp = (values[largest_first] for values in self._first_winners())
        for step in range(self.sizes.max()):
            n_active = np.count_nonzero(self.sizes > step)
            order[output_offsets[:n_active] + step] = self.order[winner[:n_active]]
            lcp[output_offsets[:n_active] + step] = winner_lcp[:n_active]
            winner, winner_lcp = self._replay(
                largest_first[:n_active], winner[:n_active]
            )
        boundaries = np.setdiff1d(output_offsets, [0, len(order)])
        lcp[boundaries] = common_prefix_lengths(
            self.rows, order[boundaries - 1], order[boundaries]
        )
        return order, lcp

    def _first_winners(self) -> tuple[np.ndarray, np.ndarray]:
        candidates = self.heads.ravel()
        lcp = np.where(candidates < len(self.order), 0, _EXHAUSTED)
        level_width = MERGE_FAN_IN // 2
        while level_width:
            tree_offsets = np.arange(len(self.sizes)) * MERGE_FAN_IN
            nodes = np.add.outer(
                tree_offsets, np.arange(level_width, 2 * level_width)
            ).ravel()
            self.loser[nodes], self.loser_shared[nodes] = candidates[1::2], lcp[1::2]
            candidates, lcp = self._play(nodes, candidates[0::2], lcp[0::2])
            level_width //= 2
        return candidates, lcp

    def _replay(
        self, tree_ids: np.ndarray, winner: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each winner with its successor and replay the comparisons from leaf to root."""
        candidate = self.successor[winner]
        lcp = self.successor_shared[winner]
        tree_offsets = tree_ids * MERGE_FAN_IN
        leaf_node = MERGE_FAN_IN + self.leaf[winner]
        for level in range(1, MERGE_FAN_IN.bit_length()):
            candidate, lcp = self._play(
                tree_offsets + (leaf_node >> level), candidate, lcp
            )
        return candidate, lcp

    def _play(
        self, nodes: np.ndarray, candidate: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Store each node's loser and return its winner. A longer LCP with the last output wins."""
        stored = self.loser[nodes]
        stored_lcp = self.loser_shared[nodes]
        stored_wins = stored_lcp > lcp
        pair_lcp = np.minimum(lcp, stored_lcp)
        tied = np.flatnonzero((stored_lcp == lcp) & (lcp != _EXHAUSTED))
        left = self.order[candidate[tied]]
        right = self.order[stored[tied]]
        pair_lcp[tied] = offset = common_prefix_lengths(
            self.rows, left, right, lcp[tied]
        )
        stored_wins[tied] = self.rows[right, offset] < self.rows[left, offset]
        self.loser[nodes], self.loser_shared[nodes] = (
            np.where(stored_wins, candidate, stored),
            pair_lcp,
        )
        return np.where(stored_wins, stored, candidate), np.maximum(lcp, stored_lcp)
