"""Exact deduplication, ignoring whitespace, using a cuckoo filter index.

All digests are inserted into the index. A document whose digest occurs only once is unique, so its
text is not examined again. The remaining candidates are bucketed by digest and compared by content.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_replace,
    struct,
)

from basketry.llm.digest_index import DigestIndex
from basketry.llm.rows import (
    cast_text_to_binary,
    join_by_id,
    map_texts,
    deduplicate_by_key,
    select_texts,
    exclude_ids,
)
from basketry.scaling.checkpoints import materialize, stage
from basketry.scaling.joins import lookup_join

_WHITESPACE = b" \t\n\x0b\x0c\r"


def compute_text_digests(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, digest)`` with the SHA-256 of each text after removing ASCII whitespace."""

    def hash_text(text: bytes) -> tuple[bytes]:
        return (hashlib.sha256(text.translate(None, _WHITESPACE)).digest(),)

    return map_texts(
        cast_text_to_binary(select_texts(documents)), hash_text, "digest binary"
    )


def find_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest)`` for each document.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and
    blank texts form one group. Each group keeps its longest original text, with ties broken by the
    smallest id. Rows with the same id count as one document, and empty input returns no rows.
    """
    texts = deduplicate_by_key(select_texts(documents))
    digests = materialize(compute_text_digests(texts))
    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(_verify_index_hits(texts, digests), "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    documents: DataFrame, known: DigestIndex | None = None
) -> DataFrame:
    """Keep one document per group from ``find_duplicate_groups``, preserving all columns.

    For incremental loads, pass an index of the digests (from ``compute_text_digests``) of
    previously kept documents as ``known``. Documents whose digest is in it are also dropped.
    """
    documents = deduplicate_by_key(documents)
    digests = materialize(compute_text_digests(documents))
    duplicate_groups = _verify_index_hits(select_texts(documents), digests)
    duplicate_ids = duplicate_groups.where(col("doc_id") != col("keep_id")).select(
        "doc_id"
    )
    if known is not None:
        already_indexed = lookup_join(
            digests, known.probe(digests), "digest", "left_semi"
        )
        duplicate_ids = duplicate_ids.union(already_indexed.select("doc_id"))
    return exclude_ids(documents, duplicate_ids)


def _verify_index_hits(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size)`` for documents whose digest occurs more than once."""
    duplicate_digests = (
        DigestIndex.empty(texts.sparkSession).insert(digests).live(min_copies=2)
    )
    candidates = lookup_join(
        digests, duplicate_digests, "digest", n_facts="n_copies"
    ).select("doc_id", "digest")
    return group_by_content(join_by_id(texts, candidates, "doc_id"))


def group_by_content(candidates: DataFrame) -> DataFrame:
    """Group ``(doc_id, digest, text)`` rows by digest and by text with whitespace removed.

    Returns ``(doc_id, keep_id, group_size)``. Duplicates are partially aggregated before the
    shuffle, and the comparison of a large group with its representative is spread across tasks.
    """
    normalized = stage(
        candidates.select(
            "doc_id",
            "digest",
            length("text").alias("n_chars"),
            regexp_replace("text", f"[{_WHITESPACE.decode()}]+", "").alias("content"),
        )
    )
    groups = normalized.groupBy("digest", col("content").alias("group_content")).agg(
        F.min(struct(-col("n_chars"), "doc_id"))["doc_id"].alias("keep_id"),
        count("*").alias("group_size"),
    )
    joined = lookup_join(normalized, groups, "digest")
    matches = joined.where(col("content") == col("group_content"))
    return matches.select("doc_id", "keep_id", "group_size")
