"""Exact frequent itemset mining by distributed pattern growth, the library's general-purpose miner.

Itemsets are partitioned by their rarest item, the *head*. For each of its items, a basket emits a
*tail* of the more frequent items it contains. A head's tails are sufficient to count all itemsets
with that head (Han, Pei and Yin, SIGMOD 2000; Li et al., RecSys 2008).

* Heads whose tails fit in one task are hash-partitioned into shards and mined locally.
* The tails of skewed heads are treated as baskets, deduplicated and mined recursively, which
  splits each head's work by its second item, then its third, and so on.
* Wide baskets are never expanded into all possible pairs; see :mod:`basketry.operators.wide`.

Neither the items nor the result have to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from basketry import settings
from basketry.functions.itemsets import itemset_size
from basketry.functions.thresholds import validate_min_support
from basketry.operators import growth_task
from basketry.operators.baskets import item_column, to_long_form
from basketry.operators.encoding import EncodedBaskets, encode_baskets
from basketry.operators.wide import find_frequent_pairs_with_wide, build_wide_tails
from basketry.scaling.checkpoints import (
    materialize,
    materialize_with_metrics,
    materialize_with_size,
    stage,
)
from basketry.scaling.joins import lookup_join

# Pickle the task module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(growth_task)

# The average shard is this many times smaller than the per-task limit, to allow for uneven hashing.
_SHARDS_PER_LIMIT = 64


def frequent_itemsets(
    members: DataFrame,
    min_support: int | Column,
    *,
    per: Sequence[str] = (),
    max_size: int | None = None,
) -> DataFrame:
    """Return ``(*per, itemset, k, support)`` for every itemset in at least ``min_support`` baskets.

    Args:
        members: the baskets, as distinct rows in long form or as arrays. Scanned multiple times.
        min_support: a count, or a column that is constant within each group.
        per: non-null grouping columns. Groups are mined separately in a single run.
        max_size: the maximum itemset size to return. Input baskets are not truncated.
    """
    if max_size is not None and max_size < 1:
        raise ValueError(f"max_size must be at least 1, not {max_size}")
    baskets = encode_frequent(members, min_support, per)
    return mine_encoded(baskets, max_size=max_size).drop("codes")


def frequent_pairs(members: DataFrame, min_support: int) -> DataFrame:
    """Return the frequent item pairs, with ``item_a`` sorting before ``item_b``.

    ``support`` counts baskets containing both items; ``support_a`` and ``support_b`` are per-item counts.
    """
    baskets = encode_frequent(members, min_support)
    pairs = find_frequent_code_pairs(baskets)
    for code_col in ("head", "partner"):
        item_struct = struct("item", "support").alias(f"{code_col}_item")
        if not baskets.dictionary.fits_broadcast:
            pairs = materialize(pairs)
        pairs = lookup_join(
            pairs,
            baskets.dictionary.select(col("code").alias(code_col), item_struct),
            code_col,
        )
    first = least("head_item", "partner_item")
    second = greatest("head_item", "partner_item")
    return pairs.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        "support",
        first["support"].alias("support_a"),
        second["support"].alias("support_b"),
    )


def encode_frequent(
    members: DataFrame,
    min_support: int | Column,
    per: Sequence[str] = (),
    *,
    weight: int | Column = 1,
    value: str | None = None,
    in_any_group: bool = False,
) -> EncodedBaskets:
    """Filter baskets to their frequent items and encode them for :func:`mine_encoded`.

    Reuse the result to match itemsets against the same baskets later without another shuffle.

    Args:
        weight: the number of baskets that each input basket represents.
        value: an item-level column to retain.
        in_any_group: keep an item in all groups if it is frequent in at least one. Mining then
            returns it as a 1-itemset in every group that contains it, regardless of its support there.
    """
    if not isinstance(min_support, Column):
        validate_min_support(min_support)
    weighted = members.select(
        *per,
        "basket_id",
        item_column(members),
        lit(weight).cast("long").alias("weight"),
        lit(min_support).cast("long").alias("min_support"),
        *([col(value).alias("value")] if value else []),
    )
    is_frequent = col("support") >= col("min_support")
    if in_any_group:
        is_frequent = bool_or(is_frequent).over(Window.partitionBy("item"))
    supports = (
        to_long_form(weighted)
        .groupBy(*per, "item", "min_support")
        .agg(F.sum("weight").alias("support"))
        .withColumn("kept", is_frequent)
    )
    return encode_baskets(weighted, supports.where("kept"), per)


def mine_encoded(
    baskets: EncodedBaskets,
    *,
    max_size: int | None = None,
    merge_inseparable: bool = False,
) -> DataFrame:
    """Return ``(*per, itemset, k, support, codes)`` for the frequent itemsets of encoded baskets.

    With ``merge_inseparable``, items that always co-occur are merged, so 40 such items produce
    dozens of rows rather than 2**40. Every closed itemset is still returned.
    """
    itemsets = baskets.single_items().rows
    if baskets.dictionary.n_rows > 1 and max_size != 1:
        larger_itemsets = _grow(baskets, max_size, merge_inseparable)
        itemsets = itemsets.unionByName(baskets.decode_itemsets(larger_itemsets))
    return itemsets.select(
        *baskets.per,
        "itemset",
        itemset_size("itemset").alias("k"),
        "support",
        sort_array("codes").alias("codes"),
    )


def find_frequent_code_pairs(baskets: EncodedBaskets) -> DataFrame:
    """Return ``(head, partner, support)`` for the frequent pairs of encoded baskets."""
    if baskets.wide is not None:
        return find_frequent_pairs_with_wide(baskets)
    return _find_frequent_extensions(baskets.merged.tails())


def build_all_tails(baskets: EncodedBaskets) -> tuple[DataFrame, int]:
    """Return the non-empty tails of all baskets and the total length of the wide baskets' tails."""
    tails = baskets.merged.tails().drop("values").where(size("tail") > 0)
    if baskets.wide is None:
        return tails, 0
    wide_tails, metrics = materialize_with_metrics(
        build_wide_tails(baskets), n_cells=F.sum(size("tail"))
    )
    return tails.unionByName(wide_tails), metrics["n_cells"]


def _find_frequent_extensions(tails: DataFrame) -> DataFrame:
    return (
        tails.select("head", explode("tail").alias("partner"), "weight", "min_support")
        .groupBy("head", "partner", "min_support")
        .agg(F.sum("weight").alias("support"))
        .where(col("support") >= col("min_support"))
        .drop("min_support")
    )


def _grow(
    baskets: EncodedBaskets, max_size: int | None, merge_inseparable: bool
) -> DataFrame:
    """Return ``(codes, support)`` for the frequent itemsets with two or more items."""
    if max_size == 2:
        pairs = find_frequent_code_pairs(baskets)
        return pairs.select(array("head", "partner").alias("codes"), "support")

    tails, n_wide_cells = build_all_tails(baskets)
    max_cells = settings.TASK_CELLS.of(tails.sparkSession)
    n_cells = baskets.merged.n_pairs + n_wide_cells
    # A head has at most one tail per basket, so skip the skew check if all baskets fit in one task.
    if baskets.merged.n_cells + n_wide_cells > max_cells:
        head_sizes = tails.groupBy("head").agg(F.sum(size("tail")).alias("n_cells"))
        skewed_heads = materialize_with_size(
            head_sizes.where(col("n_cells") > max_cells).select("head")
        )
        if skewed_heads.n_rows:
            regular_tails = lookup_join(tails, skewed_heads, "head", "left_anti")
            skewed_tails = lookup_join(tails, skewed_heads, "head", "left_semi")
            return _grow_in_tasks(
                regular_tails, n_cells, max_size, merge_inseparable
            ).unionByName(_grow_skewed_heads(skewed_tails, max_size, merge_inseparable))
    return _grow_in_tasks(tails, n_cells, max_size, merge_inseparable)


def _grow_in_tasks(
    tails: DataFrame, n_cells: int, max_size: int | None, merge_inseparable: bool
) -> DataFrame:
    """Mine heads that each fit in one task, deriving the shard count from ``n_cells``."""
    spark = tails.sparkSession
    max_cells = settings.TASK_CELLS.of(spark)
    n_shards = (
        spark.sparkContext.defaultParallelism + n_cells * _SHARDS_PER_LIMIT // max_cells
    )

    def mine_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches)
        yield from growth_task.grow_shard(shard, max_size, merge_inseparable, max_cells)

    shard_id = pmod(xxhash64("head"), lit(n_shards))
    return (
        tails.select(shard_id.alias("shard"), "head", "tail", "weight", "min_support")
        .groupBy("shard")
        .applyInArrow(mine_shard, "codes array<bigint>, support bigint")
    )


def _grow_skewed_heads(
    tails: DataFrame, max_size: int | None, merge_inseparable: bool
) -> DataFrame:
    """Recursively mine the tails of skewed heads as baskets, with one group per head."""
    deduplicated_tails = stage(
        _prune_tails(tails)
        .groupBy("head", "tail", "min_support")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("basket_id", monotonically_increasing_id())
    )
    members = deduplicated_tails.select(
        col("head").alias("prefix"),
        "basket_id",
        explode("tail").alias("item"),
        "weight",
        "min_support",
    )
    suffixes = mine_encoded(
        encode_frequent(members, col("min_support"), ["prefix"], weight=col("weight")),
        max_size=max_size and max_size - 1,
        merge_inseparable=merge_inseparable,
    )
    return suffixes.select(concat(array("prefix"), "itemset").alias("codes"), "support")


def _prune_tails(tails: DataFrame) -> DataFrame:
    """Drop tail items that are not frequent with their head, if the frequent pairs can be broadcast.

    On dense data few distinct tails remain, so deduplication greatly reduces the shuffle size.
    """
    pairs = materialize_with_size(_find_frequent_extensions(tails))
    if not pairs.fits_broadcast:
        return tails
    partners = pairs.rows.groupBy("head").agg(collect_list("partner").alias("partners"))
    within_size_limit = size("partners") <= settings.PACKED_ITEMS.of(tails.sparkSession)
    tail = when(within_size_limit, array_intersect("tail", "partners")).otherwise(
        col("tail")
    )
    pruned = tails.join(broadcast(partners), "head").withColumn("tail", tail)
    return pruned.where(size("tail") > 0)
