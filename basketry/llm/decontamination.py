"""Detect benchmark contamination in documents using approximate string matching.

Each task filters its documents against the benchmark items' q-grams using the q-gram lemma, then
verifies the candidates with banded alignment, so the corpus is not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, pmod, xxhash64, zeroifnull

from basketry.llm.batches import slice_batches
from basketry.llm.qgram_task import TextNormalizer, PassageIndex
from basketry.llm.rows import cast_text_to_binary, select_texts, exclude_ids
from basketry.scaling.checkpoints import materialize, materialize_with_metrics

_MATCHES_SCHEMA = "doc_id long, item_id long, edits long"
_MATCHES_ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "item_id", "edits")]
)
_PARTS_ARROW_SCHEMA = pa.schema([("item_id", pa.int64()), ("part", pa.string())])
_SLICE_BYTES = 1 << 20
# A very long item is indexed in parts, so that it can be spread over several blocks.
_STARTS_PER_PART = 2048


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for matching a benchmark item. Case, punctuation and whitespace are always ignored.

    A passage is any window of ``passage_chars`` consecutive characters in an item (about fifteen
    words by default); a shorter item is a single passage. A document matches the item if it
    contains any passage with at most ``edit_rate`` edits per character. Items shorter than
    ``min_chars`` characters, such as "yes", are not evidence of leakage and never match.
    """

    passage_chars: int = 96
    min_chars: int = 24
    edit_rate: float = 0.1
    q: int = 8

    def __post_init__(self) -> None:
        if (
            not 1 <= self.q <= self.min_chars <= self.passage_chars
            or self.edit_rate < 0
        ):
            raise ValueError(
                "need 1 <= q <= min_chars <= passage_chars and edit_rate >= 0"
            )

    def parts(self, normalized_text: str) -> set[str]:
        """Split a normalized item into overlapping parts so every passage fits within one part."""
        if len(normalized_text) < self.min_chars:
            return set()
        starts = range(
            0, max(1, len(normalized_text) - self.passage_chars + 1), _STARTS_PER_PART
        )
        return {
            normalized_text[start : start + _STARTS_PER_PART + self.passage_chars - 1]
            for start in starts
        }


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return ``(doc_id, item_id, edits)`` for each item ``(item_id, text)`` a document matches.

    ``edits`` is the edit distance of the best-matching passage. Items are broadcast in blocks of
    about ``block_chars`` characters, and each block requires one scan of the corpus. Null and empty
    texts never match on either side. Items without an id still match, with a null ``item_id``.
    """

    def split_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalizer = TextNormalizer()
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            rows = [
                {"item_id": item["item_id"], "part": part}
                for item in batch.to_pylist()
                for part in rule.parts(normalizer.text(item["text"]))
            ]
            yield pa.RecordBatch.from_pylist(rows, _PARTS_ARROW_SCHEMA)

    items = benchmark.select(col("item_id").cast("long"), "text").dropna(subset="text")
    parts, metrics = materialize_with_metrics(
        items.mapInArrow(split_items, "item_id long, part string").distinct(),
        n_chars=F.sum(length("part")),
    )
    n_blocks = -(-metrics["n_chars"] // block_chars)
    block_id = pmod(xxhash64("item_id", "part"), lit(n_blocks))
    texts = cast_text_to_binary(select_texts(documents))
    block_matches = [
        _search_item_block(texts, parts.where(block_id == i), rule)
        for i in range(n_blocks)
    ]
    empty_matches = documents.sparkSession.createDataFrame([], _MATCHES_SCHEMA).limit(0)
    matches = reduce(DataFrame.union, block_matches, empty_matches)
    return matches.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def _search_item_block(
    texts: DataFrame, parts: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the matches for one block of items, checkpointed so the broadcast can be released."""
    broadcast_parts = texts.sparkSession.sparkContext.broadcast(
        parts.toArrow().to_pydict()
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = broadcast_parts.value["item_id"]
        if not item_ids:
            return
        normalizer = TextNormalizer()
        index = PassageIndex(
            broadcast_parts.value["part"], rule.q, rule.edit_rate, rule.passage_chars
        )
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            doc_ids = batch["doc_id"].to_pylist()
            min_edits = {}
            decoded = (
                text.decode(errors="replace") for text in batch["text"].to_pylist()
            )
            for text_index, part_index, edits in index.search(
                [normalizer.codes(text) for text in decoded]
            ):
                pair = doc_ids[text_index], item_ids[part_index]
                min_edits[pair] = min(edits, min_edits.get(pair, edits))
            if min_edits:
                yield pa.record_batch(
                    [*zip(*min_edits), list(min_edits.values())],
                    schema=_MATCHES_ARROW_SCHEMA,
                )

    matches = materialize(texts.mapInArrow(search_partition, _MATCHES_SCHEMA))
    broadcast_parts.unpersist()
    return matches


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, edits)`` for each document.

    ``edits`` is null for clean documents. Rows with the same id count as one document, which is
    contaminated if any of its rows is. An empty benchmark leaves every document clean, and empty
    input returns no rows.
    """
    match_stats = (
        find_benchmark_matches(documents, benchmark, rule)
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), F.min("edits").alias("edits"))
    )
    doc_ids = select_texts(documents).select("doc_id").distinct()
    return doc_ids.join(match_stats, "doc_id", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "edits",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all columns."""
    return exclude_ids(documents, find_benchmark_matches(documents, benchmark, rule))
