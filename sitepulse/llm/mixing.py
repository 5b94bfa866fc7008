"""Temperature-based source mixing using only built-in Spark functions.

A source's weight is its share of all tokens raised to an exponent, then normalised. Exponent 1
preserves the corpus distribution, and 0 weights all sources equally by oversampling the small ones.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.corpus import WORD_PATTERN, deduplicate_by_id
from sitepulse.llm.permutations import with_shuffled_offset
from sitepulse.workspace import checkpoint, lookup

_BISECTIONS_PER_PASS = 8
_PASSES = 4


@dataclass(frozen=True)
class Mixture:
    """Token budget and source rebalancing settings.

    ``budget`` is the number of tokens to sample, as a multiple of the corpus size. The exponent is
    lowered until the weights reach an entropy of ``target_bits``, or a source would be read more
    than ``max_epochs`` times. If ``target_bits`` is unset, ``flattening`` interpolates the target
    between the entropy of the corpus distribution and that of uniform weights.
    """

    budget: float = 1.0
    target_bits: float | None = None
    flattening: float = 0.75
    max_epochs: float = 4.0
    block_documents: int = 64
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("The budget must be above 0, and cannot exceed max_epochs")


def mix_sources(
    documents: DataFrame, mixture: Mixture = Mixture(), tokens: Column | None = None
) -> DataFrame:
    """Sample documents so that each ``source`` contributes its weighted share of the budget.

    Each source's documents are hashed into blocks, which are reshuffled every epoch and read until
    the source's quota is met, to within half a document. ``tokens`` is the token count per
    document and defaults to the word count.

    Returns one row per sample: ``doc_id``, ``source``, zero-based ``epoch``, ``n_tokens``, the
    source's ``weight``, the ``exponent`` and a ``mix_position`` between 0 and 1. When sorted by
    ``mix_position``, any contiguous range of samples follows the target weights.

    A null source is treated as a separate source. Documents with no tokens, such as null or empty
    texts, are never sampled, and long ones are not truncated. Rows with a null id are dropped,
    duplicate ids are deduplicated to the maximum row, and other columns are ignored. Empty input
    produces an empty result.
    """
    tokens = F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    doc_sizes = documents.select(
        "doc_id", source_key, tokens.cast("long").alias("n_tokens")
    )
    doc_sizes = deduplicate_by_id(checkpoint(doc_sizes)).filter("n_tokens > 0")
    quotas = lookup(_compute_quotas(doc_sizes, mixture))

    n_blocks = F.ceil(F.col("documents") / mixture.block_documents)
    block_id = F.pmod(F.xxhash64(F.lit(mixture.seed), "doc_id"), n_blocks).alias(
        "block"
    )
    doc_blocks = doc_sizes.join(quotas, "origin").select(*doc_sizes.columns, block_id)
    last_epoch = F.floor(F.col("quota") / F.col("tokens")).cast("int")
    block_epochs = checkpoint(
        doc_blocks.groupBy("origin", "block")
        .agg(F.sum("n_tokens").alias("size"))
        .join(quotas, "origin")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
    )
    shuffled = with_shuffled_offset(
        block_epochs, ["origin", "epoch"], ["block"], F.col("size"), mixture.seed, "at"
    )
    sampled_blocks = shuffled.withColumn("at", F.expr("epoch * tokens + at")).filter(
        "at < quota"
    )

    block_window = Window.partitionBy("origin", "block").orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )
    doc_midpoint = F.sum("n_tokens").over(block_window) - F.col("n_tokens") / 2
    position = ((F.col("at") + F.col("middle")) / F.col("quota")).alias("mix_position")
    return (
        doc_blocks.withColumn("middle", doc_midpoint)
        .join(sampled_blocks, ["origin", "block"])
        .select(
            "doc_id",
            "origin.source",
            "epoch",
            "n_tokens",
            "weight",
            "exponent",
            position,
        )
        .filter("mix_position <= 1")
    )


def _compute_quotas(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``documents``, ``tokens``, ``weight`` and ``quota`` per source, and ``exponent``."""
    source_stats = checkpoint(
        doc_sizes.groupBy("origin").agg(
            F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        )
    )
    total_tokens = source_stats.agg(F.sum("tokens")).first()[0] or 1
    share = F.col("tokens") / total_tokens
    best_trial = _bisect_exponent(source_stats.select(share.alias("share")), mixture)
    weight = F.round(F.pow(share, best_trial.exponent) / best_trial.norm, 15)
    return source_stats.select(
        "*",
        weight.alias("weight"),
        F.greatest(F.round(weight * mixture.budget * total_tokens), F.lit(1)).alias(
            "quota"
        ),
        F.lit(best_trial.exponent).alias("exponent"),
    )


@dataclass(frozen=True)
class _ExponentTrial:
    """Metrics for a candidate exponent. ``boost`` is the maximum weight-to-share ratio."""

    exponent: float
    norm: float
    bits: float
    boost: float


def _bisect_exponent(shares: DataFrame, mixture: Mixture) -> _ExponentTrial:
    """Binary search for the smallest exponent that satisfies the entropy and epoch limits.

    Entropy and oversampling both decrease monotonically as the exponent grows. There may be too
    many sources to collect, so each pass evaluates every midpoint the next few steps could need.
    """
    trials = _evaluate_exponents(shares, 0.0, 1.0)
    if not trials:
        return _ExponentTrial(exponent=1.0, norm=1.0, bits=0.0, boost=1.0)
    target = mixture.target_bits
    if target is None:
        target = trials[-1].bits + mixture.flattening * (
            trials[0].bits - trials[-1].bits
        )

    def is_feasible(trial: _ExponentTrial) -> bool:
        return (
            trial.bits <= target + 1e-12
            and trial.boost * mixture.budget <= mixture.max_epochs
        )

    for passes_left in reversed(range(_PASSES)):
        low, high = 0, len(trials) - 1
        if is_feasible(trials[low]):
            return trials[low]
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (low, mid) if is_feasible(trials[mid]) else (mid, high)
        if passes_left:
            trials = _evaluate_exponents(
                shares, trials[low].exponent, trials[high].exponent
            )
    return trials[high]


def _evaluate_exponents(
    shares: DataFrame, low: float, high: float
) -> list[_ExponentTrial]:
    steps = 2**_BISECTIONS_PER_PASS
    raw_weight = F.pow("share", "exponent")
    norm = F.sum(raw_weight)
    trials = (
        shares.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        .withColumn("exponent", low + F.col("step") / steps * (high - low))
        .groupBy("exponent")
        .agg(
            norm.alias("norm"),
            (F.log2(norm) - F.sum(raw_weight * F.log2(raw_weight)) / norm).alias(
                "bits"
            ),
            (F.max(raw_weight / F.col("share")) / norm).alias("boost"),
        )
    )
    return [_ExponentTrial(*row) for row in sorted(trials.collect())]
