"""Redact personal data and the terms that disclose it (Sanchez and Batet, 2016).

An **entity** is a piece of personal data or a protected name, and a **term** is a run of letters
and digits; both are case-insensitive. An entity mentioned in a fraction ``p`` of all documents has
an information content of ``-log p``. A term's **disclosure** is its pointwise mutual information
with an entity, divided by that information content: 0 if the two are independent, and 1 if the
term only occurs with the entity. Only built-in Spark functions are used.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.corpus import get_texts_by_id
from sitepulse.llm.personal_data import (
    PREFILTER_PATTERN,
    PATTERNS,
    is_valid_match,
    find_matches,
)
from sitepulse.workspace import checkpoint, lookup

BASE_KINDS = tuple(PATTERNS)
KINDS = (*BASE_KINDS, "name", "term")
REMOVED = "[removed]"

_TERM_CHAR = r"[\p{L}\p{M}\p{N}]"
_WHOLE_TERM_TEMPLATE = f"(?<!{_TERM_CHAR})(?iu:%s)(?!{_TERM_CHAR})"


@dataclass(frozen=True)
class RedactionPolicy:
    """Protected names and thresholds for redaction.

    A term co-occurs with an entity if it is within ``context_words`` of it. A term is revealing if
    its disclosure exceeds ``max_disclosure`` and it co-occurs in at least ``min_evidence`` documents
    and distinct contexts, so that duplicates add no evidence. It is then generalised to its first
    ``stem_chars`` characters and an asterisk. It is removed instead if the stem is no shorter than
    the term, or if the combined disclosure of all terms with that stem also exceeds the threshold.
    """

    protected_names: Sequence[str] = ()
    max_disclosure: float = 0.9
    min_evidence: int = 3
    context_words: int = 10
    stem_chars: int = 3


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each document's ``doc_id``, sensitive ``spans`` and redacted ``text``.

    Spans use end-exclusive code point offsets and are sorted by start, then by kind: ``email``,
    ``ip``, ``card``, ``phone``, a protected ``name``, or a revealing ``term`` outside of those.
    Revealing terms are replaced everywhere, even in documents that do not mention the entity.

    Null texts are treated as empty, and texts are never truncated. Rows with a null id are dropped,
    rows with the same id are deduplicated by keeping the maximum text, and other columns are
    ignored. Empty input produces an empty result.
    """
    texts = get_texts_by_id(documents).withColumn("text", F.make_valid_utf8("text"))
    mentions = checkpoint(find_entities(texts, policy))
    spans = mentions.withColumn("replacement", F.format_string("[%s]", "kind")).drop(
        "context"
    )
    revealing_terms = lookup(
        find_revealing_terms(texts, mentions, policy).select("term", "replacement")
    )
    spans = spans.unionByName(_find_term_spans(texts, revealing_terms))
    edits = lookup(_build_edits(spans))
    empty_spans = F.array().cast(edits.schema["spans"].dataType)
    return texts.join(edits, "doc_id", "left").select(
        "doc_id",
        F.coalesce("spans", empty_spans).alias("spans"),
        F.when(F.col("edits").isNull(), F.col("text"))
        .otherwise(_apply_edits())
        .alias("text"),
    )


def find_entities(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per entity mention, with the same columns as ``find_matches``."""
    patterns = dict(PATTERNS)
    prefilter = PREFILTER_PATTERN
    if names := sorted(filter(None, policy.protected_names), key=len, reverse=True):
        patterns["name"] = _WHOLE_TERM_TEMPLATE % "|".join(map(re.escape, names))
        prefilter = f"{prefilter}|{patterns['name']}"
    matches = find_matches(
        texts.filter(F.col("text").rlike(prefilter)), patterns, policy.context_words
    )
    return matches.filter(is_valid_match(F.col("kind"), F.col("value")))


def find_revealing_terms(
    texts: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each revealing ``term`` with its maximum ``disclosure`` and its ``replacement``."""
    stem = F.substring("term", 1, policy.stem_chars).alias("stem")
    entity = F.xxhash64("kind", F.lower("value")).alias("entity")
    entity_counts = mentions.groupBy(entity).agg(
        F.count_distinct("doc_id").alias("with_entity")
    )
    term_counts = checkpoint(
        texts.select(_explode_terms("text"))
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    entity_term_counts = checkpoint(
        mentions.select(
            "doc_id",
            entity,
            F.xxhash64("context").alias("setting"),
            _explode_terms("context"),
        )
        .groupBy("entity", "term")
        .agg(
            F.count_distinct("doc_id").alias("both"),
            F.count_distinct("setting").alias("ways"),
        )
    )
    stem_counts = term_counts.groupBy(stem).agg(F.sum("with_term").alias("with_stem"))
    entity_stem_counts = entity_term_counts.groupBy("entity", stem).agg(
        F.sum("both").alias("stem_and_entity")
    )
    candidate_pairs = (
        entity_term_counts.filter(F.least("both", "ways") >= policy.min_evidence)
        .select("*", stem)
        .join(term_counts, "term")
        .join(checkpoint(entity_counts), "entity")
        .join(checkpoint(stem_counts), "stem")
        .join(entity_stem_counts, ["entity", "stem"])
    )

    # Add one to the corpus size so that an entity in every document has nonzero information content.
    information_content = F.log((texts.count() + 1) / F.col("with_entity"))
    term_disclosure = (
        1 + F.log(F.col("both") / F.col("with_term")) / information_content
    )
    stem_disclosure = (
        1 + F.log(F.col("stem_and_entity") / F.col("with_stem")) / information_content
    )
    is_safe_stem = (F.length("term") > policy.stem_chars) & (
        F.max(stem_disclosure) <= policy.max_disclosure
    )
    replacement = F.when(is_safe_stem, F.concat(stem, F.lit("*"))).otherwise(REMOVED)
    return (
        candidate_pairs.groupBy("term")
        .agg(
            F.max(term_disclosure).alias("disclosure"), replacement.alias("replacement")
        )
        .filter(F.col("disclosure") > policy.max_disclosure)
    )


def _explode_terms(text_col: str) -> Column:
    terms = F.regexp_extract_all(F.lower(text_col), F.lit(f"{_TERM_CHAR}+"), 0)
    return F.explode(F.array_distinct(terms)).alias("term")


def _find_term_spans(texts: DataFrame, revealing_terms: DataFrame) -> DataFrame:
    """Find revealing term spans, searching each document only for the terms it contains."""
    doc_patterns = (
        texts.select("doc_id", _explode_terms("text"))
        .join(revealing_terms, "term", "left_semi")
        .groupBy("doc_id")
        .agg(
            F.format_string(
                _WHOLE_TERM_TEMPLATE, F.array_join(F.collect_list("term"), "|")
            ).alias("pattern")
        )
    )
    matches = find_matches(
        texts.join(lookup(doc_patterns), "doc_id"), {"term": F.col("pattern")}
    ).drop("context")
    return (
        matches.withColumn("term", F.lower("value"))
        .join(revealing_terms, "term")
        .drop("term")
    )


def _build_edits(spans: DataFrame) -> DataFrame:
    """Return each document's ``spans``, ``edits`` and the byte offset of its ``untouched`` suffix.

    An edit copies ``length`` bytes starting at ``kept_from``, then appends a replacement. A span
    that starts inside an earlier one extends the replaced range instead of adding an edit.
    """
    kind_rank = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("rank")
    byte_end = F.col("byte_start") + F.octet_length("value")
    doc_window = Window.partitionBy("doc_id").orderBy("start", kind_rank)
    max_previous_end = F.max(byte_end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_edit = F.col("byte_start") >= F.col("kept_from")
    end = (F.col("start") + F.length("value")).alias("end")
    span = F.struct("kind", "start", end).alias("span")
    length = (F.col("byte_start") - F.col("kept_from")).alias("length")
    edit = F.struct("kept_from", length, "replacement")
    return (
        spans.withColumn("kept_from", F.coalesce(max_previous_end, F.lit(0)))
        .filter(starts_new_edit | (F.col("kind") != "term"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", kind_rank, span))).span.alias(
                "spans"
            ),
            F.sort_array(F.collect_list(F.when(starts_new_edit, edit))).alias("edits"),
            F.max(byte_end).alias("untouched"),
        )
    )


def _apply_edits() -> Column:
    def rebuild_text(raw_bytes: Column) -> Column:
        def decode_slice(start: Column, length: Column) -> Column:
            return F.substring(
                raw_bytes, (start + 1).cast("int"), length.cast("int")
            ).cast("string")

        parts = F.transform(
            "edits",
            lambda e: F.concat(decode_slice(e.kept_from, e.length), e.replacement),
        )
        return F.concat(
            F.concat_ws("", parts),
            decode_slice(F.col("untouched"), F.length(raw_bytes)),
        )

    # Bind the text to a lambda variable so that it is cast to binary once, not once per edit.
    return F.transform(F.array(F.col("text").cast("binary")), rebuild_text)[0]
