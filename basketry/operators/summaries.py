"""Basket summaries based on frequent itemsets: outlier scores and greedy maximum coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    when,
)

from basketry.functions.thresholds import min_support_from_fraction
from basketry.operators.containment import match_itemsets
from basketry.operators.growth import encode_frequent, mine_encoded
from basketry.scaling.checkpoints import SizedTable, materialize, materialize_with_size
from basketry.scaling.joins import lookup_join


def compute_pattern_scores(
    records: DataFrame, min_support_fraction: float
) -> DataFrame:
    """Return ``(basket_id, n_itemsets, max_k, score)`` for each ``(basket_id, members)`` row.

    The score is the frequent-pattern outlier factor (He et al., 2005): the summed relative support
    of the frequent itemsets in the basket, divided by the total number of frequent itemsets. Low
    scores indicate outliers.
    """
    n_baskets = records.count()
    baskets = encode_frequent(
        records, min_support_from_fraction(n_baskets, min_support_fraction)
    )
    frequent = materialize_with_size(mine_encoded(baskets).drop("itemset"))
    match_stats = (
        match_itemsets(baskets.merged, frequent, ["k", "support"])
        .groupBy("basket_id")
        .agg(
            count("*").alias("n_itemsets"),
            F.max("k").alias("max_k"),
            (F.sum("support") / float(n_baskets * frequent.n_rows)).alias("score"),
        )
    )
    scored = records.select("basket_id").join(
        baskets.for_all_copies(match_stats), "basket_id", "left"
    )
    return scored.fillna(0, ["n_itemsets", "max_k", "score"])


def greedy_cover(members: DataFrame, min_support: int, limit: int) -> DataFrame:
    """Greedily select up to ``limit`` frequent itemsets as ``(position, itemset, k, new_cells)``.

    A cell is a basket-item pair. An itemset of two or more items covers its cells in every basket
    that contains the whole itemset. Each step selects the itemset covering the most uncovered
    cells, breaking ties by smaller size, then by item ids. Intended for a relative support
    threshold, where the number of frequent itemsets does not grow with the basket count.
    """
    baskets = encode_frequent(members, min_support)
    itemsets = mine_encoded(baskets).where(col("k") > 1)
    candidates = materialize_with_size(
        itemsets.withColumn("itemset_id", monotonically_increasing_id())
    )
    # Baskets containing the same candidates are equivalent, so merge them into weighted profiles.
    profiles = materialize(
        match_itemsets(baskets.merged, candidates, ["itemset_id"])
        .groupBy("basket_id", "weight")
        .agg(sort_array(collect_list("itemset_id")).alias("held"))
        .groupBy("held")
        .agg(F.sum("weight").alias("n_baskets"))
    )

    selected: list[Row] = []
    while len(selected) < limit:
        ranked = _compute_marginal_gains(profiles, candidates, selected).orderBy(
            desc("new_cells"), "k", "itemset"
        )
        batch = _take_while_disjoint(ranked.take(limit - len(selected)))
        if not batch:
            break
        selected += batch

    position = array_position(
        _bigint_array([row.itemset_id for row in selected]), col("itemset_id")
    )
    new_cells = get(
        _bigint_array([row.new_cells for row in selected]), (position - 1).cast("int")
    )
    return candidates.rows.where(position > 0).select(
        position.alias("position"), "itemset", "k", new_cells.alias("new_cells")
    )


def _compute_marginal_gains(
    profiles: DataFrame, candidates: SizedTable, selected: list[Row]
) -> DataFrame:
    """Return the candidates that add coverage, with their marginal gain in ``new_cells``."""
    if not selected:
        return candidates.rows.withColumn("new_cells", col("k") * col("support"))
    covered_codes = [
        when(
            array_contains("held", row.itemset_id), _bigint_array(row.codes)
        ).otherwise(_bigint_array([]))
        for row in selected
    ]
    matches = profiles.withColumn("covered", concat(*covered_codes)).select(
        "n_baskets", "covered", explode("held").alias("itemset_id")
    )
    n_uncovered = size(array_except("codes", "covered"))
    gains = (
        lookup_join(matches, candidates.select("itemset_id", "codes"), "itemset_id")
        .groupBy("itemset_id")
        .agg(F.sum(n_uncovered * col("n_baskets")).alias("new_cells"))
    )
    return lookup_join(gains.where(col("new_cells") > 0), candidates, "itemset_id")


def _take_while_disjoint(ranked: list[Row]) -> list[Row]:
    """Return the longest prefix of disjoint itemsets, whose marginal gains are independent."""
    disjoint_rows, seen_codes = [], set()
    for row in ranked:
        if seen_codes.intersection(row.codes):
            break
        disjoint_rows.append(row)
        seen_codes.update(row.codes)
    return disjoint_rows


def _bigint_array(values: list[int]) -> Column:
    return lit(values).cast("array<bigint>")
