"""Exact handling of wide baskets, whose item pairs are too many to enumerate in one task or at all."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from basketry import settings
from basketry.functions.thresholds import log_scale_bucket
from basketry.operators.encoding import EncodedBaskets, find_oversized_baskets
from basketry.scaling.checkpoints import (
    SizedTable,
    materialize,
    materialize_with_size,
    measure_size,
)
from basketry.scaling.joins import lookup_join

_PAIR_KEYS = ["code_a", "code_b"]


def generate_co_occurrences(
    members: DataFrame, keys: Sequence[str], item_col: str, at_most: float = math.inf
) -> DataFrame:
    """Return one row per basket and item pair, for computations that need every pair.

    Columns other than ``keys`` appear twice, suffixed ``_a`` for the smaller item and ``_b`` for
    the larger. Wide baskets are split into blocks and self-joined by block pair, which bounds the
    number of rows per join key. ``at_most`` is a known upper bound on basket size; if it fits in
    one block, the scan for wide baskets is skipped.
    """
    block_size = settings.PACKED_ITEMS.of(members.sparkSession)
    oversized = (
        find_oversized_baskets(members, keys, block_size)
        if at_most > block_size
        else None
    )
    value_cols = [name for name in members.columns if name not in keys]
    left = right = members
    block_keys = []
    if oversized and oversized.n_rows:
        block_keys = ["_block_a", "_block_b"]
        n_blocks = coalesce(ceil(col("width") / block_size), lit(1))
        item_block = pmod(xxhash64(item_col), n_blocks)
        all_blocks = explode(sequence(lit(0), n_blocks - 1))
        sized_members = lookup_join(members, oversized, keys, "left", n_facts="width")
        left = sized_members.select(
            *members.columns, item_block.alias("_block_a"), all_blocks.alias("_block_b")
        )
        right = sized_members.select(
            *members.columns, all_blocks.alias("_block_a"), item_block.alias("_block_b")
        )
    left = left.withColumnsRenamed({name: f"{name}_a" for name in value_cols})
    right = right.withColumnsRenamed({name: f"{name}_b" for name in value_cols})
    pairs = left.join(right, [*keys, *block_keys]).drop(*block_keys)
    return pairs.where(col(f"{item_col}_a") < col(f"{item_col}_b"))


def build_wide_tails(baskets: EncodedBaskets) -> DataFrame:
    """Build the equivalent of :meth:`EncodedBaskets.tails` for wide baskets.

    A tail keeps only codes that may form a frequent pair with its head, so its length scales with
    the result rather than the basket. The baskets' keys must include ``weight`` and ``min_support``.
    """
    return (
        _match_pairs_in_wide_baskets(
            baskets, materialize_with_size(generate_candidate_pairs(baskets))
        )
        .groupBy(*baskets.keys, col("code_a").alias("head"))
        .agg(sort_array(collect_list("code_b")).alias("tail"))
    )


def find_frequent_pairs_with_wide(baskets: EncodedBaskets) -> DataFrame:
    """Return frequent pairs as ``(head, partner, support)``, expanding narrow baskets only once."""
    candidates = materialize_with_size(generate_candidate_pairs(baskets))
    narrow_supports = candidates.rows.select(
        *_PAIR_KEYS, "min_support", col("narrow").alias("weight")
    )
    return (
        narrow_supports.union(
            _match_pairs_in_wide_baskets(baskets, candidates).select(
                *narrow_supports.columns
            )
        )
        .groupBy(
            col("code_a").alias("head"), col("code_b").alias("partner"), "min_support"
        )
        .agg(F.sum("weight").alias("support"))
        .where(col("support") >= col("min_support"))
        .drop("min_support")
    )


def generate_candidate_pairs(baskets: EncodedBaskets) -> DataFrame:
    """Return ``(code_a, code_b, min_support, narrow)`` for the pairs that may be frequent.

    Uses prefix filtering (Bayardo, Ma and Srikant, WWW 2007). Each item's prefix excludes its widest
    baskets, as long as their total weight stays below the minimum support. A frequent pair must
    then co-occur in a basket that is in both prefixes. Only pairs found there that can still reach
    the minimum support need to be looked up in the wide baskets. ``narrow`` is a pair's support
    in the narrow (regular-sized) baskets.
    """
    bounds = _compute_wide_support_bounds(baskets.wide)
    prefix_members = materialize_with_size(
        lookup_join(baskets.wide, bounds.select("code", "widest_searched"), "code")
        .where(log_scale_bucket("width") <= col("widest_searched"))
        .select(*baskets.keys, "code")
    )
    co_occurrences = baskets.merged.tails().select(
        col("head").alias("code_a"),
        explode("tail").alias("code_b"),
        "min_support",
        "weight",
        col("weight").alias("narrow"),
    )
    if prefix_members.n_rows:
        wide_pairs = generate_co_occurrences(
            prefix_members.rows, baskets.keys, "code"
        ).withColumn("narrow", lit(0))
        co_occurrences = co_occurrences.union(
            wide_pairs.select(*co_occurrences.columns)
        )
    pairs = co_occurrences.groupBy(*_PAIR_KEYS, "min_support").agg(
        F.sum("weight").alias("seen"), F.sum("narrow").alias("narrow")
    )
    if not bounds.fits_broadcast:
        pairs = _prune_single_co_occurrences(pairs, bounds)
    for side in "ab":
        bound_cols = (
            col(name).alias(f"{name}_{side}") for name in ("code", "reach", "set_aside")
        )
        # The shuffle join reads its input twice, so materialize to avoid regenerating the pairs.
        pairs = pairs if bounds.fits_broadcast else materialize(pairs)
        pairs = lookup_join(
            pairs, bounds.select(*bound_cols), f"code_{side}", "left"
        ).fillna(0)
        pairs = pairs.where(col("narrow") + col(f"reach_{side}") >= col("min_support"))
    max_unseen_support = greatest("set_aside_a", "set_aside_b")
    candidates = pairs.where(col("seen") + max_unseen_support >= col("min_support"))
    return candidates.select(*_PAIR_KEYS, "min_support", "narrow")


def _prune_single_co_occurrences(pairs: DataFrame, bounds: SizedTable) -> DataFrame:
    """Drop pairs with ``narrow <= 1`` that wide baskets cannot make frequent.

    Most pairs co-occur only once, and few codes are in enough wide baskets to compensate. Pruning
    is skipped if there are too many such codes to broadcast.
    """
    eligible_codes = materialize_with_size(
        bounds.rows.where(col("reach") + 1 >= col("min_support")).select("code")
    )
    if not eligible_codes.fits_broadcast:
        return pairs
    for code_col in _PAIR_KEYS:
        flagged_codes = eligible_codes.select(
            col("code").alias(code_col), lit(True).alias("far")
        )
        pairs = lookup_join(pairs, flagged_codes, code_col, "left").where(
            col("far") | (col("narrow") > 1)
        )
        pairs = pairs.drop("far")
    return pairs


def _match_pairs_in_wide_baskets(
    baskets: EncodedBaskets, pairs: SizedTable
) -> DataFrame:
    """Return the basket keys, ``code_a`` and ``code_b`` for each wide basket and pair it contains."""
    wide = measure_size(baskets.wide)
    members_a, members_b = (
        wide.select(*baskets.keys, col("code").alias(code_col))
        for code_col in _PAIR_KEYS
    )
    partial_matches = lookup_join(members_a.rows, pairs.select(*_PAIR_KEYS), "code_a")
    return lookup_join(
        partial_matches, members_b, [*baskets.keys, "code_b"], "left_semi"
    )


def _compute_wide_support_bounds(wide: DataFrame) -> SizedTable:
    """Compute each code's wide-basket support, excluded support and largest prefix size bucket."""
    bucket_weights = wide.groupBy(
        "code", "min_support", log_scale_bucket("width").alias("size_class")
    ).agg(F.sum("weight").alias("weight"))
    # Window partitions stay small: at most one row per size bucket, regardless of code frequency.
    widest_first = Window.partitionBy("code").orderBy(desc("size_class"))
    in_prefix = F.sum("weight").over(widest_first) >= col("min_support")
    return materialize_with_size(
        bucket_weights.withColumn("searched", in_prefix)
        .groupBy("code", "min_support")
        .agg(
            F.sum("weight").alias("reach"),
            F.sum(when(col("searched"), 0).otherwise(col("weight"))).alias("set_aside"),
            F.max(when(col("searched"), col("size_class"))).alias("widest_searched"),
        )
    )
