"""Quality rules that measure repetition within a text.

The metrics and their default thresholds are the repetition filters of Rae et al. (2021).
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.arrays import (
    GOLDEN_GAMMA,
    segment_offsets,
    change_mask,
    mix64,
    segment_ids,
    segment_sums,
)
from sitepulse.llm.text_blocks import Spans, TextBlock, text_blocks

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition thresholds. A share is a fraction of a text's word characters or non-blank lines.

    Both n-gram mappings are keyed by n. ``top_ngram`` caps the share covered by the most frequent
    repeated n-gram, and ``dup_ngram`` caps the share covered by all repeated n-grams.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    dup_lines: float = 0.30
    dup_line_chars: float = 0.20
    top_ngram: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    dup_ngram: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    def limits(self) -> dict[str, float]:
        return {
            "dup_line_share": self.dup_lines,
            "dup_line_char_share": self.dup_line_chars,
            **{f"top_{n}gram_share": limit for n, limit in self.top_ngram.items()},
            **{f"dup_{n}gram_share": limit for n, limit in self.dup_ngram.items()},
        }


def evaluate_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the rules.

    Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words in windows of ``window_words`` that occur more than once;
    - ``base_failed``: the text has too few words, or too many of them in repeated windows;
    - ``kept``: ``base_failed`` is false and no share exceeds its limit;
    - one column per share, and ``failed_rules``, the names of those that exceed their limit.

    Each input row is evaluated independently and produces one output row, even if its id is null
    or duplicated. Null and empty texts score zero on every metric and fail. Texts are never
    truncated, other columns are ignored, and empty input produces an empty result.
    """
    limits = rules.limits()
    schema_fields = [f"{name} long" for name in ("doc_id", *COUNT_COLUMNS)] + [
        f"{name} double" for name in limits
    ]
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    metrics = texts.mapInArrow(
        partial(_measure_batches, rules), ", ".join(schema_fields)
    )

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    violations = [
        F.when(F.col(name) > limit, F.lit(name)) for name, limit in limits.items()
    ]
    return metrics.select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & F.coalesce(*violations).isNull()).alias("kept"),
        *limits,
        F.array_compact(F.array(*violations)).alias("failed_rules"),
    )


def _measure_batches(
    rules: RepetitionRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = ["doc_id", *COUNT_COLUMNS, *rules.limits()]
    for batch in batches:
        for rows, block in text_blocks(batch["text"]):
            words = block.words()
            symbol_positions = np.flatnonzero(_IS_SYMBOL.take(block.data))
            metrics = {
                "doc_id": batch["doc_id"][rows],
                "n_words": words.counts,
                "n_symbols": np.diff(np.searchsorted(symbol_positions, block.bounds)),
                **_line_metrics(block, words),
                **_ngram_metrics(block, words, rules),
            }
            yield pa.record_batch(
                [metrics[name] for name in column_names], column_names
            )


def _line_metrics(block: TextBlock, words: Spans) -> dict[str, np.ndarray]:
    lines = block.lines()
    has_word = np.diff(np.searchsorted(words.starts, lines.ends), prepend=0) > 0
    lengths = block.code_points(lines) * has_word
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(_hash_spans_per_text(block, lines), return_index=True)[1]
    ] = False
    sum_per_text = partial(segment_sums, bounds=lines.bounds)
    return {
        "n_dup_lines": sum_per_text(is_duplicate),
        "dup_line_share": sum_per_text(is_duplicate)
        / np.maximum(sum_per_text(has_word), 1),
        "dup_line_char_share": sum_per_text(lengths * is_duplicate)
        / np.maximum(sum_per_text(lengths), 1),
    }


def _ngram_metrics(
    block: TextBlock, words: Spans, rules: RepetitionRules
) -> dict[str, np.ndarray]:
    """Compute n-gram metrics by extending rolling hashes one word at a time.

    Unique n-grams are pruned, since they cannot be the prefix of a longer repeated n-gram.
    """
    word_hashes = _hash_spans_per_text(block, words)
    text_ids = segment_ids(words.counts)
    char_offsets = segment_offsets(block.code_points(words))
    word_chars = np.diff(char_offsets[words.bounds])
    metrics = {"word_chars": word_chars}

    def count_covered(starts: np.ndarray, n: int, offsets: np.ndarray) -> np.ndarray:
        ends = np.minimum(starts + n, np.append(starts[1:], len(word_hashes)))
        return segment_sums(
            offsets[ends] - offsets[starts], np.searchsorted(starts, words.bounds)
        )

    def compute_char_share(starts: np.ndarray, n: int) -> np.ndarray:
        return count_covered(starts, n, char_offsets) / np.maximum(word_chars, 1)

    starts, ngram_hashes = np.arange(len(word_hashes)), np.zeros(
        len(word_hashes), np.uint64
    )
    ngram_sizes = {rules.window_words, *rules.top_ngram, *rules.dup_ngram}
    for n in range(1, max(ngram_sizes) + 1):
        in_bounds = starts + n <= words.bounds[1:][text_ids[starts]]
        starts = starts[in_bounds]
        ngram_hashes = (
            ngram_hashes[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + n - 1]
        )
        if n not in ngram_sizes:
            continue
        _, ngram_ids, ngram_counts = np.unique(
            ngram_hashes, return_inverse=True, return_counts=True
        )
        is_repeated = ngram_counts[ngram_ids] > 1
        starts, ngram_hashes, ngram_ids = (
            starts[is_repeated],
            ngram_hashes[is_repeated],
            ngram_ids[is_repeated],
        )
        if n == rules.window_words:
            metrics["n_repeat_words"] = count_covered(
                starts, n, np.arange(len(word_hashes) + 1)
            )
        if n in rules.dup_ngram:
            metrics[f"dup_{n}gram_share"] = compute_char_share(starts, n)
        if n in rules.top_ngram:
            frequency_order = np.lexsort([-ngram_counts[ngram_ids], text_ids[starts]])
            top_ngram_ids = ngram_ids[frequency_order[change_mask(text_ids[starts])]]
            metrics[f"top_{n}gram_share"] = compute_char_share(
                starts[np.isin(ngram_ids, top_ngram_ids)], n
            )
    return metrics


def _hash_spans_per_text(block: TextBlock, spans: Spans) -> np.ndarray:
    """Hash spans, salted by text index so that identical spans match only within the same text."""
    return mix64(block.hashes(spans) + segment_ids(spans.counts).view(np.uint64))
