"""FP-Growth (Han, Pei and Yin, SIGMOD 2000), used to cross-check the general-purpose miner.

To keep the comparison independent, it shares no mining code with the other miners: it works on
unencoded IDs, builds each item's conditional pattern base and mines it as an FP-tree. A base that
is too large for one task is conditioned on an additional item. Long baskets are never held in
memory in full, so there is no limit on basket length or on the number of frequent items.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from basketry import settings
from basketry.functions.itemsets import itemset_size
from basketry.functions.thresholds import validate_min_support
from basketry.operators import fptree_task
from basketry.operators.baskets import to_long_form
from basketry.scaling.checkpoints import (
    SizedTable,
    materialize,
    materialize_with_size,
    materialize_with_subset_size,
    stage,
)
from basketry.scaling.joins import lookup_join
from basketry.scaling.ranking import top_n_per_group

# Pickle the task module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(fptree_task)

# A tree node takes about as much memory as this many array cells.
_CELLS_PER_NODE = 8
_ROWS_PER_BATCH = 10_000
_BASKET_KEYS = ["suffix", "basket_id"]
_PAIR_KEYS = ["extended", "other"]


def fpgrowth_itemsets(
    members: DataFrame, min_support: int, num_partitions: int | None = None
) -> DataFrame:
    """Return ``(itemset, k, support)`` for every itemset in at least ``min_support`` baskets.

    The trees are mined in ``num_partitions`` tasks, estimated from their size by default.
    """
    validate_min_support(min_support)
    empty_suffix = F.slice(array("item"), 1, 0).alias("suffix")
    basket_items = to_long_form(members).select(empty_suffix, "basket_id", "item")
    frequent_items = _find_frequent_items(basket_items, min_support)
    results = [
        frequent_items.rows.select(_extended_suffix().alias("itemset"), "support")
    ]
    while frequent_items.n_rows:
        paths = _build_conditional_bases(basket_items, frequent_items, min_support)
        unmerged_paths = paths.select(
            "suffix", "path", lit(1).cast("long").alias("support")
        )
        itemsets, large_bases = _mine_small_bases(
            unmerged_paths, min_support, num_partitions
        )
        results.append(itemsets)
        if large_bases.n_rows == 0:
            break

        # A large base may still fit in one task after pruning infrequent items and deduplicating paths.
        paths = lookup_join(paths, large_bases, "suffix", "left_semi", "n_nodes")
        basket_items = stage(paths.select(*_BASKET_KEYS, explode("path").alias("item")))
        frequent_items = _find_frequent_items(basket_items, min_support)
        basket_items = lookup_join(
            basket_items, frequent_items, ["suffix", "item"], "left_semi", "support"
        )
        paths = (
            _collect_paths(basket_items)
            .groupBy("suffix", "path")
            .agg(count("*").alias("support"))
        )
        itemsets, large_bases = _mine_small_bases(
            materialize(paths), min_support, num_partitions
        )
        results.append(itemsets)
        if large_bases.n_rows == 0:
            break

        frequent_items = materialize_with_size(
            lookup_join(frequent_items.rows, large_bases, "suffix", "left_semi")
        )
        results.append(
            frequent_items.rows.select(_extended_suffix().alias("itemset"), "support")
        )
        if frequent_items.n_rows:
            basket_items = stage(
                lookup_join(basket_items, large_bases, "suffix", "left_semi", "n_nodes")
            )
    return reduce(DataFrame.union, results).select(
        sort_array("itemset").alias("itemset"),
        itemset_size("itemset").alias("k"),
        "support",
    )


def _extended_suffix() -> Column:
    return concat("suffix", array("item"))


def _find_frequent_items(basket_items: DataFrame, min_support: int) -> SizedTable:
    supports = basket_items.groupBy("suffix", "item").agg(count("*").alias("support"))
    return materialize_with_size(supports.where(col("support") >= min_support))


def _collect_paths(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy(*_BASKET_KEYS).agg(
        sort_array(collect_list("item")).alias("path")
    )


def _build_conditional_bases(
    basket_items: DataFrame, frequent_items: SizedTable, min_support: int
) -> DataFrame:
    """Append each frequent item to the suffix, with the basket's more frequent items as its ``path``.

    Each path is a single row, so baskets within the size limit are never shuffled pair by pair.
    """
    with_support = lookup_join(
        basket_items, frequent_items, ["suffix", "item"], n_facts="support"
    )
    with_support = materialize(with_support.where(col("basket_id").isNotNull()))
    widths = with_support.groupBy(*_BASKET_KEYS).agg(count("*").alias("width"))
    oversized = materialize_with_size(
        widths.where(col("width") > settings.PACKED_ITEMS.of(basket_items.sparkSession))
    )
    regular = (
        lookup_join(with_support, oversized, _BASKET_KEYS, "left_anti", "width")
        if oversized.n_rows
        else with_support
    )
    rarest_first = sort_array(collect_set(struct("support", "item")))["item"]
    remaining_items = F.slice("items", col("index") + 2, size("items"))
    paths = (
        materialize(regular.groupBy(*_BASKET_KEYS).agg(rarest_first.alias("items")))
        .select("*", posexplode("items").alias("index", "item"))
        .select(
            _extended_suffix().alias("suffix"),
            "basket_id",
            remaining_items.alias("path"),
        )
        .where(size("path") > 0)
    )
    if oversized.n_rows == 0:
        return paths
    long_basket_items = materialize_with_size(
        lookup_join(with_support, oversized, _BASKET_KEYS, n_facts="width")
    )
    return paths.union(_build_long_basket_paths(long_basket_items, paths, min_support))


def _build_long_basket_paths(
    long_basket_items: SizedTable, regular_paths: DataFrame, min_support: int
) -> DataFrame:
    """Build paths for long baskets, keeping only the items that are frequent with their suffix.

    Pair generation skips each item's ``min_support - 1`` longest baskets, which cannot make a pair
    frequent on their own. Candidate pairs from the other baskets are looked up in them instead.
    """
    heads = long_basket_items.rows.withColumn("extended", _extended_suffix())
    partners = long_basket_items.select(
        *_BASKET_KEYS, col("item").alias("other"), col("support").alias("n")
    )
    partner_sort_key = struct(col("n").alias("support"), col("other").alias("item"))
    longest_first = [desc("width"), "basket_id"]
    skipped = materialize_with_size(
        top_n_per_group(heads, "extended", longest_first, min_support - 1)
    )
    pairs = (
        lookup_join(
            lookup_join(heads, skipped, [*_BASKET_KEYS, "item"], "left_anti"),
            partners,
            _BASKET_KEYS,
        )
        .where(partner_sort_key > struct("support", "item"))
        .select(*_PAIR_KEYS, "basket_id")
    )

    suffixes = heads.select(col("extended").alias("suffix"), "support").distinct()
    matching_paths = lookup_join(
        regular_paths, suffixes, "suffix", "left_semi", "support"
    )
    observed_pairs = pairs.select(*_PAIR_KEYS).union(
        matching_paths.select("suffix", explode("path"))
    )
    skipped_counts = skipped.rows.groupBy("extended").agg(count("*").alias("n_skipped"))
    candidate_pairs = materialize(
        observed_pairs.groupBy(*_PAIR_KEYS)
        .agg(count("*").alias("n_met"))
        .join(skipped_counts, "extended", "left")
        .where(col("n_met") + zeroifnull("n_skipped") >= min_support)
        .select(*_PAIR_KEYS, "n_met")
    )
    probes = candidate_pairs.join(skipped.rows, "extended")
    matched_pairs = probes.join(partners.rows, [*_BASKET_KEYS, "other"], "left_semi")
    matched_pairs = materialize(matched_pairs.select(*pairs.columns))
    frequent_pairs = (
        candidate_pairs.union(matched_pairs.select(*_PAIR_KEYS, lit(1)))
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("n_met").alias("support"))
        .where(col("support") >= min_support)
    )
    filtered_pairs = lookup_join(
        pairs.union(matched_pairs), frequent_pairs, _PAIR_KEYS, "left_semi", "support"
    )
    return _collect_paths(
        filtered_pairs.select("extended", "basket_id", "other").toDF(
            *_BASKET_KEYS, "item"
        )
    )


def _mine_small_bases(
    paths: DataFrame, min_support: int, n_tasks: int | None
) -> tuple[DataFrame, SizedTable]:
    """Return the itemsets mined from bases that fit in one task, and ``(suffix, n_nodes)`` for the rest."""
    spark = paths.sparkSession
    is_large = col("n_nodes") > settings.TASK_CELLS.of(spark) // _CELLS_PER_NODE
    base_sizes = paths.groupBy("suffix").agg(F.sum(size("path")).alias("n_nodes"))
    n_small_base_nodes = F.sum(when(~is_large, col("n_nodes")))
    _, large_bases, metrics = materialize_with_subset_size(
        base_sizes, is_large, in_small=n_small_base_nodes
    )
    if large_bases.n_rows:
        paths = lookup_join(paths, large_bases, "suffix", "left_anti", "n_nodes")
    n_tasks = n_tasks or settings.estimate_task_count(
        spark, metrics["in_small"] * _CELLS_PER_NODE
    )
    return _mine_trees(paths, min_support, n_tasks), large_bases


def _mine_trees(paths: DataFrame, min_support: int, n_tasks: int) -> DataFrame:
    """Mine each suffix's paths and return ``(itemset, support)`` for its frequent extensions."""
    schema = paths.select(col("suffix").alias("itemset"), "support").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def mine_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        get_weighted_path = itemgetter("path", "support")
        itemsets = (
            {"itemset": suffix + items, "support": support}
            for suffix, group in groupby(rows, itemgetter("suffix"))
            for items, support in fptree_task.mine_paths(
                list(map(get_weighted_path, group)), min_support
            )
        )
        for chunk in batched(itemsets, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    partitioned_paths = paths.repartition(n_tasks, "suffix").sortWithinPartitions(
        "suffix"
    )
    return partitioned_paths.mapInArrow(mine_partition, schema)
