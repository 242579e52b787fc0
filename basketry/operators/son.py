"""The two-pass SON algorithm (Savasere, Omiecinski and Navathe, VLDB 1995).

The first pass mines each chunk of baskets with a proportionally scaled support threshold. An
itemset that is infrequent in every chunk is infrequent globally, so the union of the local results,
the *candidates*, contains every frequent itemset. The second pass counts their global support.

A chunk is a hash bucket of basket ids, used only as a grouping key. It is independent of the
physical partitioning and does not have to fit in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    conv,
    count_if,
    explode,
    get,
    lit,
    md5,
    substring,
)

from basketry.functions.evaluation import evaluate_once
from basketry.functions.thresholds import validate_min_support
from basketry.operators.baskets import basket_members, basket_rows, item_column
from basketry.operators.containment import count_matches
from basketry.operators.growth import encode_frequent, frequent_itemsets, mine_encoded
from basketry.scaling.checkpoints import materialize, materialize_with_metrics

# Below this local support, every subset of a few similar baskets becomes a candidate.
_MIN_CHUNK_SUPPORT = 7
# More chunks add false positives but no parallelism, since each chunk is mined by all executors.
_MAX_DEFAULT_CHUNKS = 4


@dataclass(frozen=True)
class Chunking:
    """The basket count of each non-empty chunk and the global minimum support."""

    sizes: dict[int, int]
    min_support: int

    @property
    def thresholds(self) -> dict[int, int]:
        """The minimum support per chunk, proportional to its size and rounded up.

        Uses integer arithmetic: floating-point error can add one to a threshold and lose itemsets.
        """
        total = sum(self.sizes.values())
        return {
            chunk: -(-size * self.min_support // total)
            for chunk, size in self.sizes.items()
        }


def default_chunk_count(min_support: int) -> int:
    """Return the largest chunk count that avoids excessive first-pass candidates at this support."""
    return max(1, min(_MAX_DEFAULT_CHUNKS, min_support // _MIN_CHUNK_SUPPORT))


def with_chunk(df: DataFrame, n_chunks: int) -> DataFrame:
    """Add ``chunk``: the first eight hex digits of the basket id's MD5, modulo ``n_chunks``."""
    if n_chunks < 1:
        raise ValueError(f"there must be at least one chunk, not {n_chunks}")
    if n_chunks == 1:
        return df.withColumn("chunk", lit(0).cast("long"))
    hash_prefix = substring(md5(col("basket_id").cast("string")), 1, 8)
    return df.withColumn(
        "chunk", evaluate_once(conv(hash_prefix, 16, 10).cast("long") % n_chunks)
    )


def build_chunked_members(
    edges: DataFrame,
    by: str,
    more_than: int,
    min_support: int,
    n_chunks: int | None = None,
) -> DataFrame:
    """Convert edges to the ``(chunk, basket_id, item)`` rows that :func:`son` expects."""
    validate_min_support(min_support)
    n_chunks = default_chunk_count(min_support) if n_chunks is None else n_chunks
    return basket_members(
        with_chunk(basket_rows(edges, by), n_chunks), more_than, per=["chunk"]
    )


def compute_chunk_thresholds(members: DataFrame, min_support: int) -> Chunking:
    """Count baskets per ``chunk`` to derive local thresholds. Empty lists count as baskets too."""
    validate_min_support(min_support)
    baskets = members.select("chunk", "basket_id")
    if item_column(members) == "item":
        baskets = baskets.distinct()
    return Chunking(dict(baskets.groupBy("chunk").count().collect()), min_support)


def mine_local_itemsets(members: DataFrame, chunking: Chunking) -> DataFrame:
    """Mine each chunk, returning ``(chunk, itemset, k, local_support, chunk_baskets, threshold)``."""
    threshold = _lookup_by_chunk(chunking.thresholds)
    return (
        frequent_itemsets(members, threshold, per=["chunk"])
        .withColumnRenamed("support", "local_support")
        .withColumns(
            {"chunk_baskets": _lookup_by_chunk(chunking.sizes), "threshold": threshold}
        )
    )


def generate_son_candidates(members: DataFrame, chunking: Chunking) -> DataFrame:
    """Run only the first pass, returning ``(itemset, k)`` for itemsets frequent in any chunk."""
    return mine_local_itemsets(members, chunking).select("itemset", "k").distinct()


def son(members: DataFrame, min_support: int) -> DataFrame:
    """Run both passes, returning checkpointed ``(itemset, k, n_chunks, support, frequent)`` candidates.

    ``members`` must have a ``chunk`` column. Both passes reuse the same encoded baskets, and the
    second counts a candidate only in the chunks where the first did not.
    """
    chunking = compute_chunk_thresholds(members, min_support)
    threshold = _lookup_by_chunk(chunking.thresholds)
    encoded = encode_frequent(
        members, threshold, ["chunk"], in_any_group=len(chunking.sizes) > 1
    )

    all_chunks = lit(sorted(chunking.sizes)).cast("array<bigint>")
    candidates, metrics = materialize_with_metrics(
        mine_encoded(encoded)
        .groupBy("itemset", "k")
        .agg(
            count_if(col("support") >= threshold).alias("n_chunks"),
            F.sum("support").alias("support"),
            array_except(all_chunks, collect_list("chunk")).alias("uncounted"),
        ),
        n_uncounted=F.sum(F.size("uncounted")),
    )
    verified = candidates.drop("uncounted")
    if metrics["n_uncounted"]:
        uncounted = candidates.select(
            "itemset", "k", "n_chunks", explode("uncounted").alias("chunk")
        )
        remaining_counts = count_matches(
            encoded, encoded.encode_itemsets(uncounted)
        ).select(*verified.columns)
        verified = materialize(
            verified.unionByName(remaining_counts)
            .groupBy("itemset", "k", "n_chunks")
            .agg(F.sum("support").alias("support"))
        )
    return verified.withColumn("frequent", col("support") >= min_support)


def filter_frequent_candidates(candidates: DataFrame) -> DataFrame:
    """Return ``(itemset, k, support)`` for the candidates that :func:`son` marked as frequent."""
    return candidates.where("frequent").select("itemset", "k", "support")


def son_frequent_itemsets(
    edges: DataFrame, by: str, min_support: int, n_chunks: int | None = None
) -> DataFrame:
    """Mine frequent itemsets from user or business baskets. Chunking does not affect the result."""
    return filter_frequent_candidates(
        son(build_chunked_members(edges, by, 0, min_support, n_chunks), min_support)
    )


def son_active_baskets(
    edges: DataFrame, more_than: int, min_support: int, n_chunks: int | None = None
) -> DataFrame:
    """Mine frequent itemsets from the baskets of users with more than ``more_than`` edges."""
    members = build_chunked_members(edges, "user", more_than, min_support, n_chunks)
    return filter_frequent_candidates(son(members, min_support))


def _lookup_by_chunk(values: dict[int, int]) -> Column:
    """Build an expression that looks up each row's ``chunk`` in ``values``."""
    ordered_values = [
        values.get(chunk, 0) for chunk in range(max(values, default=0) + 1)
    ]
    return get(lit(ordered_values), col("chunk").cast("int")).cast("long")
