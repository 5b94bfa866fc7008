"""Five-stage pipeline that turns raw documents into training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
corpus tables. All but the last return only the columns of ``documents``. See each stage's operator
for how it handles nulls, empty and long texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.corpus import DOCUMENT_COLUMNS, deduplicate_by_id, read_corpus_table
from sitepulse.llm.jaccard_join import jaccard_join
from sitepulse.llm.line_dedup import drop_repeated_lines
from sitepulse.llm.mixing import Mixture, mix_sources
from sitepulse.llm.packing import pack_documents
from sitepulse.llm.quality_classifier import fit_neighbours, score_quality
from sitepulse.llm.queries import training_labels
from sitepulse.sources.tables import write_table
from sitepulse.workspace import lookup, new_temp_path

# The corpus has just been deduplicated, so balance sources by downsampling, not upsampling.
MIXTURE = Mixture(budget=0.8, max_epochs=1.0)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the nearest-neighbour classifier rejects or that have no words."""
    model = fit_neighbours(docs, training_labels(spark, sf_dir))
    return score_quality(docs, model).filter("predicted = 1").select(*DOCUMENT_COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents. Documents that end up empty are kept."""
    cleaned = drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates."""
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    duplicates = jaccard_join(docs, count_links=False).filter("doc_id != component_id")
    return docs.join(lookup(duplicates.select("doc_id")), "doc_id", "left_anti")


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to ``MIXTURE``, returning one row per draw."""
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return docs.join(lookup(mix_sources(docs, MIXTURE).select("doc_id")), "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of token ids, each with a checksum."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", even_out_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = new_temp_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
