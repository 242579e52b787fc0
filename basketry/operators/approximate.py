"""Approximations with error bounds, for exploring data before running a costly exact job."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from basketry.functions.thresholds import min_support_from_fraction
from basketry.operators.counting import count_item_supports
from basketry.operators.growth import frequent_itemsets
from basketry.scaling.checkpoints import materialize_with_metrics, materialize_with_size
from basketry.scaling.joins import lookup_join

_MEMBER_COLUMNS = ["basket_id", "item"]


def mine_sampled_itemsets(
    baskets: DataFrame,
    min_fraction: float,
    error: float = 0.2,
    failure_rate: float = 1e-7,
) -> DataFrame:
    """Mine ``(itemset, k, est_support)`` from a sample of ``(basket_id, members)`` rows.

    Each of these guarantees fails with probability at most ``failure_rate``: an itemset above
    ``min_fraction`` by more than the relative ``error`` is returned, one equally far below is not,
    and an estimate is within that relative error. The required sample size is independent of the
    table size, and smaller tables are used in full. Baskets are sampled by a hash of their id, so
    runs are deterministic.
    """
    n_baskets = baskets.count()
    # Chernoff bound for the likeliest failure: an itemset overestimated just up to the threshold.
    sample_size = -math.log(failure_rate) / (
        min_fraction * (math.log1p(error) - error / (1 + error))
    )
    sampled_baskets = baskets.where(
        _hash_to_unit_interval("basket_id") * n_baskets < sample_size
    )
    sample, metrics = materialize_with_metrics(sampled_baskets, n_sampled=count("*"))
    n_sampled = metrics["n_sampled"]
    itemsets = frequent_itemsets(
        sample, min_support_from_fraction(n_sampled, min_fraction)
    )
    estimate = F.round(col("support") * (n_baskets / max(n_sampled, 1))).cast("long")
    return itemsets.select("itemset", "k", estimate.alias("est_support"))


def estimate_item_supports(
    rows: DataFrame, period: Column, overall_label: str, lg_config_k: int = 13
) -> DataFrame:
    """Return ``(item, period, n_rows, est_support)``, counting distinct baskets with HyperLogLog.

    Each item also gets a rollup period named ``overall_label``, merged from its sketches; rows with
    a null period count only there. The standard error is about ``2 ** (-lg_config_k / 2)``, and
    small counts are exact. Only sketches are shuffled, never the basket ids.
    """
    # Ids are hashed first because the sketch would skip an empty string.
    sketches = rows.groupBy("item", period.alias("own_period")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("basket_id"), lg_config_k).alias("seen"),
    )
    return (
        sketches.select(
            "*", explode(array("own_period", lit(overall_label))).alias("period")
        )
        .where(col("period").isNotNull())
        .groupBy("item", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("est_support"),
        )
        .withColumn("est_support", least("est_support", "n_rows"))
    )


def estimate_itemset_supports(
    members: DataFrame,
    itemsets: DataFrame,
    error: float = 0.05,
    failure_rate: float = 1e-4,
) -> DataFrame:
    """Add ``upper_bound`` and ``est_support`` to distinct ``(itemset, k)`` rows, even if unmatched.

    The upper bound is the support of the itemset's rarest item. The other items are looked up in a
    sample of that item's baskets, drawn during the scan, so rows are never collected into baskets.
    By Hoeffding's bound, an estimate is within ``error`` times the upper bound with probability at
    least ``1 - failure_rate``.
    """
    sample_size = math.log(2 / failure_rate) / (2 * error**2)
    exploded = itemsets.select("itemset", "k", explode("itemset").alias("item"))
    required_items = exploded.select("item").distinct()
    supports = count_item_supports(members).join(required_items, "item", "left_semi")
    rarest = F.min(struct(zeroifnull("support").alias("support"), "item"))
    with_bounds = materialize_with_size(
        lookup_join(exploded, supports, "item", "left")
        .groupBy("itemset", "k")
        .agg(rarest["support"].alias("upper_bound"), rarest["item"].alias("item"))
        .withColumn("set_id", monotonically_increasing_id())
    )
    k, upper_bound = col("k"), col("upper_bound")
    candidates = with_bounds.where((k > 1) & (upper_bound > 0))
    rarest_items = replace(
        candidates, rows=candidates.rows.select("item", "upper_bound").distinct()
    )
    sample = lookup_join(members, rarest_items, "item", n_facts="upper_bound")
    sample = sample.where(
        _hash_to_unit_interval("basket_id") * upper_bound < sample_size
    ).drop("upper_bound")
    other_items = explode(array_remove("itemset", col("item"))).alias("item")
    lookups = materialize_with_size(
        lookup_join(sample, candidates, "item").select(
            "set_id", "k", "basket_id", other_items
        )
    )
    hits = (
        members.join(
            broadcast(lookups.rows) if lookups.fits_broadcast else lookups.rows,
            _MEMBER_COLUMNS,
        )
        .groupBy("set_id", "k", "basket_id")
        .count()
        .groupBy("set_id")
        .agg(count_if(col("count") == k - 1).alias("n_hits"))
    )
    hit_rates = (
        lookups.rows.groupBy("set_id", "k")
        .count()
        .join(hits, "set_id", "left")
        .select(
            "set_id", (zeroifnull("n_hits") * (k - 1) / col("count")).alias("hit_rate")
        )
    )
    estimate = F.round(coalesce("hit_rate", lit(1)) * upper_bound).cast("long")
    return with_bounds.rows.join(hit_rates, "set_id", "left").select(
        "itemset", "k", "upper_bound", estimate.alias("est_support")
    )


def estimate_size_quantiles(
    sizes: DataFrame, permilles: Sequence[int], accuracy: int = 20_000
) -> DataFrame:
    """Return ``(basket_by, permille, n_baskets, est_size)`` with rank error <= ``1 / accuracy``."""
    fractions = [permille / 1000 for permille in permilles]
    return (
        sizes.groupBy("basket_by")
        .agg(
            count("*").alias("n_baskets"),
            percentile_approx("n_rows", fractions, accuracy).alias("estimates"),
        )
        .select("*", posexplode("estimates").alias("index", "est_size"))
        .withColumn("permille", lit(list(permilles))[col("index")].cast("long"))
        .select("basket_by", "permille", "n_baskets", "est_size")
    )


def _hash_to_unit_interval(key: str) -> Column:
    """Hash the key to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(key), 11) / float(1 << 53)
