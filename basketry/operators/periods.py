"""Mine itemsets across time periods from baskets in array form, ``(basket_id, members)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, try_divide

from basketry.functions.thresholds import (
    min_count_for_fraction,
    min_support_from_fraction,
)
from basketry.operators.containment import candidate_support
from basketry.operators.counting import filter_support
from basketry.operators.growth import frequent_itemsets
from basketry.scaling.checkpoints import materialize
from basketry.scaling.concurrency import run_concurrently
from basketry.scaling.joins import lookup_join


def mine_itemsets_per_period(
    baskets: DataFrame, period_column: str, min_share: float, min_support: int = 1
) -> DataFrame:
    """Return ``(period, n_baskets, itemset, k, support)`` for each value of ``period_column``.

    An itemset is frequent in a period if it meets both ``min_share``, a fraction of that period's
    baskets, and ``min_support``, an absolute basket count.
    """
    basket_counts = baskets.groupBy(period_column).agg(count("*").alias("n_baskets"))
    threshold = greatest(
        min_count_for_fraction(col("n_baskets"), min_share), lit(min_support)
    )
    baskets_with_counts = lookup_join(
        baskets, basket_counts, period_column, n_facts="n_baskets"
    )
    return frequent_itemsets(
        baskets_with_counts, threshold, per=[period_column, "n_baskets"]
    )


def mine_stable_itemsets(
    baskets: DataFrame, period: Column, min_share: float
) -> DataFrame:
    """Return ``(itemset, k, support, min_share, max_share)`` for itemsets frequent in every period.

    Baskets with a null period are excluded.
    """
    baskets_with_period = baskets.withColumn("period", period).where(
        col("period").isNotNull()
    )
    n_periods = baskets_with_period.select("period").distinct().count()
    share = col("support") / col("n_baskets")
    return (
        mine_itemsets_per_period(baskets_with_period, "period", min_share)
        .groupBy("itemset", "k")
        .agg(
            count("*").alias("n_periods"),
            F.sum("support").alias("support"),
            F.min(share).alias("min_share"),
            F.max(share).alias("max_share"),
        )
        .where(col("n_periods") == n_periods)
        .drop("n_periods")
    )


def mine_emerging_itemsets(
    before: DataFrame, after: DataFrame, min_share: float, min_growth: int
) -> DataFrame:
    """Find itemsets frequent in ``after`` whose relative support grew at least ``min_growth``-fold.

    The result includes ``support_before``, ``support_after`` and ``growth``, which is null for
    itemsets that do not occur in ``before``.
    """
    n_before, n_after = run_concurrently(before.sparkSession, before.count, after.count)
    frequent = frequent_itemsets(after, min_support_from_fraction(n_after, min_share))
    supports_after = materialize(frequent.withColumnRenamed("support", "support_after"))
    supports_before = candidate_support(before, supports_after.select("itemset"))
    joined = supports_after.join(supports_before, "itemset", "left").select(
        "itemset",
        "k",
        coalesce("support", lit(0)).alias("support_before"),
        "support_after",
    )
    # Cast to decimal to avoid overflow: the product of two basket counts can exceed 2**63.
    scaled_after = col("support_after").cast("decimal(38,0)") * n_before
    scaled_before = col("support_before").cast("decimal(38,0)") * n_after
    growth = try_divide(scaled_after.cast("double"), scaled_before.cast("double"))
    return joined.where(scaled_after >= scaled_before * min_growth).withColumn(
        "growth", growth
    )


def update_itemsets_incrementally(
    old_itemsets: DataFrame,
    old_baskets: DataFrame,
    added_baskets: DataFrame,
    min_share: float,
) -> DataFrame:
    """Update ``old_itemsets``, mined from ``old_baskets`` at ``min_share``, with ``added_baskets``.

    A globally frequent itemset must be frequent in the old or the added baskets (Cheung et al.,
    ICDE 1996), so only the added baskets are mined. The old baskets are scanned only to count new
    candidates. Returns ``(itemset, k, old_support, added_support, support)``.
    """
    n_old, n_added = run_concurrently(
        old_baskets.sparkSession, old_baskets.count, added_baskets.count
    )
    added_itemsets = frequent_itemsets(
        added_baskets, min_support_from_fraction(n_added, min_share)
    )
    candidates = materialize(
        old_itemsets.withColumnRenamed("support", "old_support").join(
            added_itemsets.withColumnRenamed("support", "added_support"),
            ["itemset", "k"],
            "full",
        )
    )
    supports = candidates
    for baskets, support_column in (
        (old_baskets, "old_support"),
        (added_baskets, "added_support"),
    ):
        uncounted = candidates.where(col(support_column).isNull()).select("itemset")
        if not uncounted.isEmpty():
            supports = supports.join(
                candidate_support(baskets, uncounted), "itemset", "left"
            )
            filled_support = coalesce(support_column, "support", lit(0))
            supports = supports.withColumn(support_column, filled_support).drop(
                "support"
            )
    total_supports = supports.withColumn(
        "support", col("old_support") + col("added_support")
    )
    return filter_support(
        total_supports, min_support_from_fraction(n_old + n_added, min_share)
    )
