"""Near-duplicate detection with SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance ``r`` share a variant that is at most ``ceil(r / 2)`` bits
from each. Every fingerprint is exploded into the variants in that Hamming ball, so shuffling by
variant co-locates every near-duplicate pair.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
)

from basketry.llm.rows import (
    cast_text_to_binary,
    map_texts,
    deduplicate_by_key,
    select_texts,
    exclude_ids,
)
from basketry.operators.graphs import find_connected_components
from basketry.scaling.checkpoints import materialize
from basketry.scaling.joins import lookup_join

_BITS = 64
_SEED = 42
_HASHES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is 1 if it is set in over half of the XXH64 hashes of the ASCII-lowercased word shingles;
    a tie gives 0. A text shorter than a shingle is one shingle, and a text with no words gives 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for every row."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    simhash = partial(fingerprint, shingle_words=shingle_words)
    texts = cast_text_to_binary(select_texts(documents))
    return map_texts(texts, lambda text: (simhash(text),), "fingerprint long")


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``(item_a, item_b)`` edges between the ``first_id`` values of similar fingerprints.

    Input rows must be unique by ``fingerprint``. Every edge is within ``max_distance`` bits, and
    any two fingerprints within that distance are connected by at most two edges. Fingerprints that
    share a variant are paired only with the one closest to it, which preserves connectivity (by the
    triangle inequality) and keeps the number of pairs linear. No variant becomes a hot key, since
    only the distinct fingerprints in its Hamming ball can produce it.
    """
    flip_mask = col("flip")
    variants = distinct_fingerprints.withColumn(
        "flip", explode(lit(_hamming_ball_masks((max_distance + 1) // 2)))
    ).select(
        col("fingerprint").bitwiseXOR(flip_mask).alias("variant"), "flip", "first_id"
    )
    variant_window = (
        Window.partitionBy("variant")
        .orderBy(bit_count(flip_mask), "first_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    candidate_pairs = variants.select(
        first("first_id").over(variant_window).alias("hub"),
        "first_id",
        first(flip_mask).over(variant_window).bitwiseXOR(flip_mask).alias("difference"),
    ).where(col("hub") != col("first_id"))
    verified_pairs = candidate_pairs.where(bit_count("difference") <= max_distance)
    return verified_pairs.select(
        least("hub", "first_id").alias("item_a"),
        greatest("hub", "first_id").alias("item_b"),
    ).distinct()


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``radius`` bits set."""
    subsets = (
        bits for size in range(radius + 1) for bits in combinations(range(_BITS), size)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in subsets], np.uint64
    ).view(np.int64)


def assign_fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Add ``component_id``, the connected component's smallest id, to ``(doc_id, fingerprint)``.

    Fingerprints are deduplicated first, so a large group of duplicates is exploded only once.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    fingerprints = materialize(fingerprints)
    # An explicit partition count stops AQE from coalescing small partitions before the explode.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("n_documents"))
        .repartition(n_partitions, "first_id")
    )
    components = find_connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    )
    duplicate_groups = (
        distinct_fingerprints.join(components, col("first_id") == col("item"), "left")
        .where((col("n_documents") > 1) | col("group_id").isNotNull())
        .select(
            "fingerprint",
            "n_documents",
            coalesce("group_id", "first_id").alias("smallest"),
        )
    )
    return lookup_join(
        fingerprints, duplicate_groups, "fingerprint", "left", n_facts="n_documents"
    ).select(
        "doc_id", "fingerprint", coalesce("smallest", "doc_id").alias("component_id")
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every document.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Rows are
    deduplicated by id, and empty input returns no rows. Each distinct fingerprint generates 65
    variants for a distance of 1 or 2, and 2,081 for 3 or 4.
    """
    fingerprints = compute_fingerprints(
        deduplicate_by_key(select_texts(documents)), shingle_words
    )
    return assign_fingerprint_components(fingerprints, max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    documents = deduplicate_by_key(documents)
    components = assign_fingerprint_components(
        compute_fingerprints(documents, shingle_words), max_distance
    )
    return exclude_ids(
        documents, components.where(col("doc_id") != col("component_id"))
    )
