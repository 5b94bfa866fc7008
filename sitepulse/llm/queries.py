"""Queries that run each operator on a full table with default parameters.

Each query takes (spark, data_dir). Text and token id outputs are reported as digests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.corpus import read_corpus_table
from sitepulse.llm.embedding_dedup import dedup_embeddings
from sitepulse.llm.jaccard_join import jaccard_join
from sitepulse.llm.line_dedup import drop_repeated_lines
from sitepulse.llm.mixing import mix_sources
from sitepulse.llm.packing import bucket_chunks, tokenize_and_chunk
from sitepulse.llm.quality_classifier import fit_neighbours, score_quality
from sitepulse.llm.repetition import evaluate_repetition
from sitepulse.llm.sanitise import BASE_KINDS as PERSONAL_KINDS
from sitepulse.llm.sanitise import sanitise
from sitepulse.llm.secret_scan import BASE_KINDS as SECRET_KINDS
from sitepulse.llm.secret_scan import scan_secrets
from sitepulse.llm.suffix_dedup import remove_repeated_passages


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document."""
    return _span_report(
        scan_secrets(read_corpus_table(spark, data_dir, "documents")), SECRET_KINDS
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data in each document, and any terms that could disclose it."""
    return _span_report(
        sanitise(read_corpus_table(spark, data_dir, "documents")), PERSONAL_KINDS
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with a more balanced source distribution."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates passages from earlier documents."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return evaluate_repetition(read_corpus_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of boilerplate lines removed from each document."""
    cleaned = drop_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate cluster and whether it is the one to keep."""
    return dedup_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and batch assignment of every token chunk in the corpus."""
    chunks = tokenize_and_chunk(read_corpus_table(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return bucket_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        documents, fit_neighbours(documents, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two thirds of the labels for training. The rest are held out to measure accuracy."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", strings)

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
