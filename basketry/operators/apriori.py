"""Apriori (Agrawal and Srikant, VLDB 1994): level-wise frequent itemset mining.

It takes one pass over the baskets per itemset size, more than pattern growth needs, but each level
is a complete result that can be published and used to resume mining later.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, element_at, explode, size

from basketry.functions.itemsets import contains_all, items_after, itemset_size
from basketry.operators.counting import filter_support
from basketry.operators.growth import build_all_tails, encode_frequent
from basketry.scaling.checkpoints import SizedTable, materialize, materialize_with_size
from basketry.scaling.joins import lookup_join


def apriori(
    members: DataFrame,
    min_support: int | Column,
    *,
    per: Sequence[str] = (),
    max_size: int | None = None,
) -> DataFrame:
    """Mine with Apriori. The arguments and result match :func:`basketry.frequent_itemsets`."""
    if max_size is not None and max_size < 1:
        raise ValueError(f"max_size must be at least 1, not {max_size}")
    levels = islice(apriori_levels(members, min_support, per=per), max_size)
    return reduce(DataFrame.unionByName, (level.rows for level in levels))


def apriori_levels(
    members: DataFrame,
    min_support: int | Column,
    *,
    per: Sequence[str] = (),
    previous: DataFrame | None = None,
) -> Iterator[SizedTable]:
    """Yield the frequent itemsets of each size, up to and including the first empty level.

    To resume an earlier run, pass the itemsets of its last level as ``previous``.
    """
    output_cols = [*per, "itemset", itemset_size("itemset").alias("k"), "support"]
    baskets = encode_frequent(members, min_support, per)
    if previous is None:
        level = baskets.single_items()
        yield level.select(*output_cols)
    else:
        level = materialize_with_size(baskets.encode_itemsets(previous))

    # Every level rescans the tails, so merge duplicates once up front.
    tails, _ = build_all_tails(baskets)
    tails = materialize(
        tails.groupBy("head", "tail", "min_support").agg(
            F.sum("weight").alias("weight")
        )
    )
    while level.n_rows:
        level = materialize_with_size(
            baskets.decode_itemsets(_mine_next_level(tails, level))
        )
        yield level.select(*output_cols)


def _mine_next_level(tails: DataFrame, level: SizedTable) -> DataFrame:
    """Return ``(codes, support)`` for frequent itemsets that extend ``level`` by one higher code.

    Candidates are generated from the baskets, because far fewer occur in the data than could be
    formed by combining itemsets.
    """
    codes = col("codes")
    by_head = level.select(
        codes, codes[0].alias("head"), items_after(codes, 0).alias("rest")
    )
    supports = (
        lookup_join(tails, by_head, "head")
        .where((size("tail") > size("rest")) & contains_all("tail", "rest"))
        .withColumn("added", explode("tail"))
        .where(col("added") > element_at(codes, -1))
        .groupBy(concat(codes, array("added")).alias("codes"), "min_support")
        .agg(F.sum("weight").alias("support"))
    )
    return filter_support(supports, col("min_support")).drop("min_support")
