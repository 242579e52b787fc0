"""Jaccard similarity between items (by shared baskets) and between baskets (by shared items)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    stack,
)

from basketry import settings
from basketry.functions.thresholds import meets_min_fraction, min_count_for_fraction
from basketry.operators.baskets import basket_members, count_items_per_basket
from basketry.operators.counting import count_item_supports
from basketry.operators.encoding import EncodedBaskets, encode_baskets
from basketry.operators.growth import frequent_pairs
from basketry.operators.numbering import with_ids, with_numbers
from basketry.scaling.checkpoints import (
    materialize,
    materialize_with_size,
    measure_size,
)
from basketry.scaling.joins import lookup_join
from basketry.scaling.ranking import top_n_per_group

# Number of prefix (rarest) items two baskets must share before their full overlap is computed.
_PREFIX_MATCHES = 2


def compute_item_similarities(
    members: DataFrame, min_support: int, min_jaccard: float = 0
) -> DataFrame:
    """Return ``(item_a, item_b, support, jaccard)`` for item pairs that meet both thresholds."""
    union_size = col("support_a") + col("support_b") - col("support")
    return (
        frequent_pairs(members, min_support)
        .where(meets_min_fraction(col("support"), union_size, min_jaccard))
        .select(
            "item_a",
            "item_b",
            "support",
            (col("support") / union_size).alias("jaccard"),
        )
    )


def find_related_items(members: DataFrame, min_support: int, limit: int) -> DataFrame:
    """Return ``(item, position, related, support, jaccard)`` for each item's top ``limit`` neighbors."""
    symmetric_pairs = compute_item_similarities(members, min_support).select(
        stack(lit(2), "item_a", "item_b", "item_b", "item_a").alias("item", "related"),
        "support",
        "jaccard",
    )
    order_by = [desc("jaccard"), desc("support"), "related"]
    return top_n_per_group(symmetric_pairs, "item", order_by, limit).select(
        "item", "position", "related", "support", "jaccard"
    )


def find_similar_baskets(
    members: DataFrame, min_jaccard: float, more_than: int = 0
) -> DataFrame:
    """Return ``(basket_a, basket_b, n_common, jaccard)`` for all pairs that meet ``min_jaccard``.

    This is an exact similarity join over baskets with more than ``more_than`` items. It uses prefix
    filtering (Xiao et al., WWW 2008): similar baskets must share some of their rarest items, so
    only those are join keys and popular items generate no candidate pairs. Numeric surrogate keys
    replace the basket ids until the final pairs are known.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, not {min_jaccard}"
        )
    sizes = (
        count_items_per_basket(members)
        .toDF("id", "count")
        .where(col("count") > more_than)
    )
    id_mapping = materialize_with_size(
        sizes.withColumn("number", monotonically_increasing_id())
    )
    eligible_members = basket_members(with_numbers(members, {"basket_id": id_mapping}))
    baskets = encode_baskets(eligible_members, count_item_supports(eligible_members))

    # The overlap must cover min_jaccard of the larger basket and a higher fraction of the smaller.
    large_prefixes = _select_prefix_items(baskets, min_jaccard).toDF(
        "large", "n_large", "code"
    )
    small_prefixes = _select_prefix_items(baskets, 2 * min_jaccard / (1 + min_jaccard))
    n_small = col("n_small")
    n_large = col("n_large")
    min_overlap = min_count_for_fraction(
        n_small + n_large, min_jaccard / (1 + min_jaccard)
    )
    candidates = materialize(
        lookup_join(
            large_prefixes, small_prefixes.toDF("small", "n_small", "code"), "code"
        )
        .where(
            (n_small < n_large) | ((n_small == n_large) & (col("small") < col("large")))
        )
        .where(n_small >= min_overlap)
        .groupBy("small", "n_small", "large", "n_large")
        .agg(count("*").alias("n_matches"))
        .where(col("n_matches") >= least(min_overlap, lit(_PREFIX_MATCHES)))
        .drop("n_matches")
    )

    n_common = col("n_common")
    similar_pairs = materialize(
        _with_overlap(candidates, baskets).where(n_common >= min_overlap)
    )
    return with_ids(similar_pairs, id_mapping, "small", "large").select(
        least("small", "large").alias("basket_a"),
        greatest("small", "large").alias("basket_b"),
        n_common,
        (n_common / (n_small + n_large - n_common)).alias("jaccard"),
    )


def _with_overlap(pairs: DataFrame, baskets: EncodedBaskets) -> DataFrame:
    """Add ``n_common``, exploding a pair only if its larger basket is too wide for an array."""
    is_wide = col("n_large") > settings.PACKED_ITEMS.of(pairs.sparkSession)
    packed = materialize_with_size(baskets.packed)
    small, large = (
        packed.select(col("basket_id").alias(side), col("codes").alias(f"{side}_codes"))
        for side in ("small", "large")
    )
    joined = lookup_join(
        lookup_join(pairs.where(~is_wide), small, "small"), large, "large"
    )
    n_common = size(array_intersect("small_codes", "large_codes")).cast("long")
    packed_overlaps = joined.select(*pairs.columns, n_common.alias("n_common"))
    if baskets.wide is None:
        return packed_overlaps

    wide = measure_size(baskets.wide.select("basket_id", "code"))
    basket_items = small.rows.select(
        "small", explode("small_codes").alias("code")
    ).union(wide.rows)
    small_items = lookup_join(basket_items, pairs.where(is_wide), "small")
    large_items = wide.select(col("basket_id").alias("large"), "code")
    common_items = lookup_join(small_items, large_items, ["large", "code"], "left_semi")
    return packed_overlaps.union(common_items.groupBy(*pairs.columns).count())


def _select_prefix_items(baskets: EncodedBaskets, overlap_fraction: float) -> DataFrame:
    """Return ``(basket_id, width, code)`` for the prefix filter at ``overlap_fraction``."""
    width: Column = size("codes").cast("long")
    prefix_length = (
        width - min_count_for_fraction(width, overlap_fraction) + _PREFIX_MATCHES
    ).cast("int")
    prefix_items = baskets.packed.select(
        "basket_id",
        width.alias("width"),
        explode(F.slice("codes", 1, prefix_length)).alias("code"),
    )
    return (
        prefix_items if baskets.wide is None else prefix_items.unionByName(baskets.wide)
    )
