"""Predefined queries over the corpus tables. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from basketry.llm import warc
from basketry.llm.context_mixing import score_with_mixing_model, train_mixing_model
from basketry.llm.decontamination import flag_contamination
from basketry.llm.exact_dedup import find_duplicate_groups
from basketry.llm.html_extraction import extract_main_text
from basketry.llm.packing import pack_documents
from basketry.llm.pii import find_personal_data
from basketry.llm.quality import compute_quality_scores
from basketry.llm.rows import select_deduplicated_texts
from basketry.llm.simhash import find_near_duplicate_groups
from basketry.llm.substring_dedup import remove_repeated_passages
from basketry.llm.tables import (
    LANGUAGE_MODEL_FOLDS,
    QUALITY_FOLDS,
    held_out,
    read_corpus_table,
    read_training_labels,
)
from basketry.llm.unigram import compute_unigram_scores
from basketry.scaling.checkpoints import create_scratch_path


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    extracted = extract_main_text(read_corpus_table(spark, sf_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_main_blocks"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash (3-word shingles) and group (Hamming distance <= 2)."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    groups = find_near_duplicate_groups(documents, shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with how many items match and how closely."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return flag_contamination(documents, read_corpus_table(spark, sf_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end`` and a summary of rule-based matches."""

    def format_spans(spans_col: str) -> Column:
        span_strings = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    def count_rule_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    detections = find_personal_data(read_corpus_table(spark, sf_dir, "documents"))
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.by_rule)
    ).select(
        "doc_id",
        *(
            count_rule_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of over 50 words that also appear in an earlier document."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, sf_dir, "documents"), 50
    )
    zero = lit(0).cast("long")
    n_removed_chars = aggregate(
        "removed", zero, lambda acc, span: acc + span.end - span.start
    )
    return cleaned.select(
        "doc_id",
        (size("removed") > 0).alias("has_repeats"),
        size("removed").cast("long").alias("removed_spans"),
        n_removed_chars.alias("removed_chars"),
        "text",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out one third of the labels from training."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return compute_quality_scores(
        documents, read_training_labels(spark, sf_dir)
    ).select(
        "doc_id",
        held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read them back and summarise them."""
    archive_dir = create_scratch_path(spark)
    pages = read_corpus_table(spark, sf_dir, "pages")
    warc.write_archives(warc.build_page_chunks(pages, min_revisit_bytes=0), archive_dir)
    return warc.summarize_archived_pages(warc.read_chunks(spark, archive_dir))


def packing_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the placement of each document chunk in packed 2,048-token training sequences."""
    return pack_documents(read_corpus_table(spark, sf_dir, "documents"), capacity=2048)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each text's log10 probability under a context-mixing model and a unigram baseline.

    Both models are trained on all documents except the held-out fifth.
    """
    documents = select_deduplicated_texts(read_corpus_table(spark, sf_dir, "documents"))
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    train_docs = documents.where(~is_held_out)
    baseline = compute_unigram_scores(documents, train_docs).withColumnRenamed(
        "log10_probability", "base_score"
    )
    return baseline.join(
        score_with_mixing_model(documents, train_mixing_model(train_docs)), "doc_id"
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep per group."""
    groups = find_duplicate_groups(read_corpus_table(spark, sf_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


# DuckDB reference query for ``exact_duplicates``.
EQUAL_TEXT_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM texts
"""
