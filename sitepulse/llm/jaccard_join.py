"""An exact self-join of documents on the Jaccard similarity of their word shingles."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.arrays import segment_offsets
from sitepulse.llm.corpus import (
    checkpoint_and_release,
    get_texts_by_id,
    set_default_arrow_batch_size,
)
from sitepulse.llm.linking import MAX_CELL_ITEMS, link_candidates
from sitepulse.llm.partenum import PartEnum
from sitepulse.llm.shards import ShardingConfig
from sitepulse.llm.shingles import JaccardSimilarity, shingle_sets
from sitepulse.llm.signature_census import profile_sets
from sitepulse.llm.text_blocks import slice_by_size
from sitepulse.workspace import checkpoint, apply_join_hint

_SHINGLES_PER_BATCH = 1 << 17


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = True,
    sharding: ShardingConfig = ShardingConfig(),
    cell_items: int = MAX_CELL_ITEMS,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    its connected component) and ``n_links`` (the number of directly linked documents).

    Candidates are sets that share a PartEnum signature. All are verified, so there are no false
    negatives; shingles are compared by 64-bit hashes. Identical sets are processed once. If
    ``count_links`` is false, ``n_links`` is omitted and near duplicates linked to the same leader
    are not compared with each other.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is one shingle.
    Null texts and texts without words have no shingles and are never linked. Texts are not
    truncated. Rows with a null id are dropped, duplicate ids keep the greatest text, and other
    columns are ignored. Empty input produces an empty result.
    """
    set_default_arrow_batch_size(documents.sparkSession)
    texts = get_texts_by_id(documents)
    scheme = PartEnum(threshold)
    profiles = checkpoint_and_release(
        profile_sets(texts, shingle_words, scheme, sharding)
    )
    representatives = checkpoint(
        profiles.filter("may_link")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    )
    sets = checkpoint(
        texts.toDF("id", "text")
        .join(apply_join_hint(representatives.drop("digest")), "id")
        .mapInArrow(
            partial(_shingle_batches, shingle_words),
            "id long, copies long, value array<long>",
        )
    )
    # Jaccard distance is a metric, so sets within half the maximum distance of a third are linked.
    measure = JaccardSimilarity(
        threshold, (1 + threshold) / 2 if count_links else threshold
    )
    linked = link_candidates(
        sets, checkpoint(_build_postings(sets, scheme)), measure, cell_items
    )

    components_by_digest = representatives.join(linked, "id", "left").select(
        "digest",
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    joined = profiles.join(checkpoint(components_by_digest), "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return joined if count_links else joined.drop("n_links")


def _build_postings(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Build prefix-filtered postings in which similar sets are guaranteed to share a join key.

    A set that shares at least ``overlap`` signatures with every match can drop ``overlap - 1``
    signatures. All sets drop their most frequent ones (boilerplate), so both sets of a matching
    pair retain their rarest shared signature. Signatures that occur in the same sets share one key.
    """
    schema = "id long, home boolean, overlap long, signature long"
    signatures = sets.mapInArrow(partial(_compute_signatures, scheme), schema)
    shared_signatures = (
        signatures.groupBy("signature")
        .agg(F.count("*").alias("holders"), F.bit_xor(F.xxhash64("id")).alias("key"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("id", "home").orderBy(
        F.desc("holders"), "key"
    )
    return (
        signatures.join(checkpoint(shared_signatures).hint("merge"), "signature")
        .groupBy("id", "home", "overlap", "holders", "key")
        .count()
        .withColumn("passed", F.sum("count").over(frequency_window))
        .filter("passed >= overlap")
        .select("id", "key", "home")
    )


def _shingle_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, shingles, sizes in shingle_sets(batch["text"], width):
            sets = pa.ListArray.from_arrays(
                segment_offsets(sizes), shingles.view(np.int64)
            )
            yield batch[row_slice].select(["id", "copies"]).append_column("value", sets)


def _compute_signatures(
    scheme: PartEnum, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["value"].value_lengths().to_numpy().astype(np.int64)
        for row_slice in slice_by_size(sizes, _SHINGLES_PER_BATCH):
            shingles = batch["value"][row_slice].flatten().to_numpy().view(np.uint64)
            signatures = scheme.sign(shingles, sizes[row_slice])
            yield pa.record_batch(
                {
                    "id": batch["id"][row_slice].to_numpy()[
                        signatures.set_no[signatures.entry]
                    ],
                    "home": signatures.home[signatures.entry],
                    "overlap": signatures.overlap[signatures.entry],
                    "signature": signatures.value.view(np.int64),
                }
            )
