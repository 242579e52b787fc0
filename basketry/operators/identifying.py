"""Find the smallest itemset that uniquely identifies each basket, to measure re-identification risk."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    nullif,
    sort_array,
)

from basketry.functions.itemsets import itemset_size
from basketry.operators.containment import match_itemsets
from basketry.operators.counting import count_item_supports
from basketry.operators.encoding import EncodedBaskets, encode_baskets
from basketry.scaling.checkpoints import (
    SizedTable,
    materialize,
    materialize_with_size,
    measure_size,
    stage,
)
from basketry.scaling.joins import lookup_join


def find_identifying_itemsets(members: DataFrame) -> DataFrame:
    """Return ``(basket_id, n_items, min_k, itemset)`` with a smallest itemset unique to each basket.

    ``min_k`` and ``itemset`` are null if the basket is a subset of another. Nearly all baskets are
    resolved by a unique item, a unique pair containing their rarest item, or the subset check.
    Only the remaining baskets need the exact search, which has no itemset size limit.
    """
    baskets, profiles = _index_baskets(
        encode_baskets(members, count_item_supports(members))
    )
    unique_items = baskets.dictionary.rows.where(col("support") == 1)
    # Codes are ordered by ascending support, so items with support 1 have the lowest codes.
    has_unique_item = (
        col("rarest") <= unique_items.agg(coalesce(F.max("code"), lit(-1))).first()[0]
    )
    singletons = profiles.where(has_unique_item).select(
        "basket_id", array("rarest").alias("codes")
    )

    unresolved = profiles.where(~has_unique_item & (col("n_items") > 1))
    basket_items = unresolved.select(
        "basket_id", "rarest", explode("codes").alias("code")
    )
    if baskets.wide is not None:
        wide_profiles = unresolved.where(col("codes").isNull()).select(
            "basket_id", "rarest", "n_items"
        )
        wide = lookup_join(
            baskets.wide, wide_profiles, "basket_id", n_facts="n_items"
        ).select(*basket_items.columns)
        basket_items = basket_items.union(wide)
    candidate_pairs = basket_items.where(col("code") != col("rarest"))
    unique_pairs = _find_unique_subsets(
        baskets, candidate_pairs.select(array("rarest", "code").alias("codes"))
    )

    resolved_ids = unique_pairs.select("basket_id")
    narrow = unresolved.where(col("codes").isNotNull())
    full_itemsets = lookup_join(
        narrow.select("basket_id", "codes"), resolved_ids, "basket_id", "left_anti"
    )
    if baskets.wide is not None:
        remaining_wide = lookup_join(
            wide, resolved_ids, "basket_id", "left_anti"
        ).groupBy("basket_id")
        full_itemsets = full_itemsets.union(
            remaining_wide.agg(sort_array(collect_list("code")))
        )
    search_results = _search_minimal_subsets(
        baskets, _find_unique_subsets(baskets, full_itemsets)
    )
    itemsets = baskets.decode_itemsets(
        reduce(DataFrame.union, [singletons, unique_pairs.rows, *search_results])
    )
    return profiles.join(itemsets.drop("codes"), "basket_id", "left").select(
        col("id").alias("basket_id"),
        "n_items",
        itemset_size("itemset").alias("min_k"),
        "itemset",
    )


def _index_baskets(baskets: EncodedBaskets) -> tuple[EncodedBaskets, DataFrame]:
    """Replace ``basket_id`` with a numeric surrogate key and return the baskets and their profiles.

    Each profile has the surrogate key, the original ``id``, ``n_items``, the ``rarest`` code and
    the full ``codes`` array, which is null for wide baskets.
    """
    original_id = col("basket_id").alias("id")
    profiles = baskets.packed.select(
        original_id,
        itemset_size("codes").alias("n_items"),
        col("codes")[0].alias("rarest"),
        "codes",
    )
    wide = baskets.wide
    if wide is not None:
        agg_exprs = count("*").alias("n_items"), F.min("code").alias("rarest")
        profiles = profiles.unionByName(
            wide.groupBy(original_id).agg(*agg_exprs), allowMissingColumns=True
        )
    profiles = materialize(
        profiles.withColumn("basket_id", monotonically_increasing_id())
    )
    if wide is not None:
        id_mapping = profiles.where(col("codes").isNull()).select(
            "id", "basket_id", "n_items"
        )
        renamed = wide.withColumnRenamed("basket_id", "id")
        wide = materialize(
            lookup_join(renamed, id_mapping, "id", n_facts="n_items").select(
                *wide.columns
            )
        )
    packed = profiles.where(col("codes").isNotNull()).select("basket_id", "codes")
    return replace(baskets, packed=packed, wide=wide), profiles


def _find_unique_subsets(baskets: EncodedBaskets, subsets: DataFrame) -> SizedTable:
    """Return ``(basket_id, codes)`` with one subset per basket that occurs in no other basket."""
    unique_subsets = (
        match_itemsets(
            baskets.merged,
            materialize_with_size(subsets.select("codes").distinct()),
            ["codes"],
        )
        .groupBy("codes")
        .agg(F.sum("weight").alias("support"), F.min("basket_id").alias("basket_id"))
        .where(col("support") == 1)
    )
    return materialize_with_size(
        unique_subsets.groupBy("basket_id").agg(F.min("codes").alias("codes"))
    )


def _search_minimal_subsets(
    baskets: EncodedBaskets, full_itemsets: SizedTable
) -> list[DataFrame]:
    """Find a smallest identifying subset of each ``(basket_id, codes)`` row by breadth-first search.

    If a candidate also occurs in another basket, every identifying superset must include an item
    missing from that conflicting basket. Only those items are tried next, and for similar baskets
    there are few of them.
    """
    basket_codes = full_itemsets.select("basket_id", col("codes").alias("whole"))
    conflict_id = col("basket_id").alias("rival")
    conflict_codes = measure_size(
        baskets.packed.select(conflict_id, col("codes").alias("held"))
    )
    basket_items = baskets.packed.select("basket_id", explode("codes").alias("code"))
    if baskets.wide is not None:
        basket_items = basket_items.union(baskets.wide.select(*basket_items.columns))
        wide_conflict_codes = measure_size(baskets.wide.select(conflict_id, "code"))
    item_bounds = _find_basket_id_bounds(basket_items, "code").select(
        array("code").alias("codes"), "first", "last"
    )
    id_bounds = materialize_with_size(item_bounds)
    # Every basket contains the empty set, but one sharing the rarest item is the closest conflict.
    rarest_items = full_itemsets.rows.withColumn("codes", F.slice("codes", 1, 1))
    frontier = stage(
        _with_conflicting_basket(rarest_items, id_bounds).withColumn(
            "codes", F.slice("codes", 1, 0)
        )
    )
    results, n_unresolved = [], full_itemsets.n_rows
    while n_unresolved:
        joined = lookup_join(
            lookup_join(frontier, basket_codes, "basket_id"),
            conflict_codes,
            "rival",
            "left",
        )
        code = explode(coalesce(array_except("whole", "held"), "whole")).alias("code")
        extensions = joined.select("basket_id", "codes", "rival", code)
        if baskets.wide is not None:
            extensions = lookup_join(
                extensions, wide_conflict_codes, ["rival", "code"], "left_anti"
            )
        codes = sort_array(concat("codes", array("code"))).alias("codes")
        candidates = stage(extensions.select("basket_id", codes).distinct())
        if results:
            itemsets = materialize_with_size(candidates.select("codes").distinct())
            id_bounds = materialize_with_size(
                _find_basket_id_bounds(
                    match_itemsets(baskets, itemsets, ["codes"]), "codes"
                )
            )
        evaluated = stage(_with_conflicting_basket(candidates, id_bounds))
        unique_subsets = evaluated.where(col("rival").isNull())
        resolved = materialize_with_size(
            unique_subsets.groupBy("basket_id").agg(F.min("codes").alias("codes"))
        )
        results.append(resolved.rows)
        frontier = lookup_join(evaluated, resolved, "basket_id", "left_anti")
        n_unresolved = n_unresolved - resolved.n_rows
    return results


def _find_basket_id_bounds(matches: DataFrame, group_column: str) -> DataFrame:
    """Return the minimum and maximum basket id per ``group_column`` as ``first`` and ``last``."""
    return matches.groupBy(group_column).agg(
        F.min("basket_id").alias("first"), F.max("basket_id").alias("last")
    )


def _with_conflicting_basket(subsets: DataFrame, id_bounds: SizedTable) -> DataFrame:
    """Add ``rival`` to ``(basket_id, codes)``: another basket containing the itemset, or null."""
    conflict_id = coalesce(nullif("first", "basket_id"), nullif("last", "basket_id"))
    return lookup_join(subsets, id_bounds, "codes").select(
        "basket_id", "codes", conflict_id.alias("rival")
    )
