"""Mine high-revenue itemsets, also known as high-utility itemsets.

Revenue is not anti-monotone, so the search is pruned with two upper bounds instead (Zida et al.,
EFIM, 2017). Both sum over the baskets containing an itemset: the revenue of all unpruned items,
and the revenue of the itemset plus its suffix. Itemsets are extended from their rarest item, as in
pattern growth.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from basketry import settings
from basketry.functions.itemsets import items_after, itemset_size
from basketry.functions.thresholds import (
    validate_min_support,
    min_support_from_fraction,
)
from basketry.operators import revenue_task
from basketry.scaling.checkpoints import (
    SizedTable,
    materialize_with_metrics,
    materialize_with_size,
    stage,
)
from basketry.scaling.joins import lookup_join

# Pickle the task module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(revenue_task)


def mine_high_revenue_itemsets(
    baskets: DataFrame, min_share: float, min_support: int
) -> DataFrame:
    """Mine ``(itemset, k, support, revenue, revenue_share)`` from ``(basket_id, members)``.

    ``members`` is an array of ``(code, amount)``. Only entries with a non-null code and a positive
    amount are used, and amounts for duplicate codes are summed. An itemset's revenue is the total
    amount for its codes across the baskets containing it. An itemset qualifies if it accounts for
    at least ``min_share`` of total revenue and occurs in at least ``min_support`` baskets.
    """
    validate_min_support(min_support)
    max_cells = settings.TASK_CELLS.of(baskets.sparkSession)
    valid_members = F.filter(
        "members", lambda member: member.code.isNotNull() & (member.amount > 0)
    )
    projected_baskets, metrics = materialize_with_metrics(
        baskets.withColumn("members", valid_members).select(
            array().cast("array<string>").alias("prefix"),
            "basket_id",
            lit(0).cast("long").alias("paid"),
            col("members.code").alias("items"),
            col("members.amount").alias("amounts"),
        ),
        revenue=F.sum(_revenue_upper_bound()),
    )
    min_revenue = min_support_from_fraction(metrics["revenue"], min_share)

    def mine_prefix_group(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        suffixes = pa.Table.from_batches(batches)
        yield from revenue_task.grow_prefix(suffixes, min_support, min_revenue)

    results = []
    while projected_baskets is not None:
        extensions, suffixes = _extend_prefixes(
            projected_baskets, min_support, min_revenue
        )
        qualifying = extensions.rows.where(col("revenue") >= min_revenue)
        results.append(
            qualifying.select(concat("prefix", array("item")), "support", "revenue")
        )
        prefix_stats = suffixes.groupBy("prefix").agg(
            count("*").alias("n_tails"),
            F.sum(size("items")).alias("n_cells"),
            F.sum(_revenue_upper_bound()).alias("at_most"),
        )
        is_candidate = (col("n_tails") >= min_support) & (col("at_most") >= min_revenue)
        prefix_stats = materialize_with_size(prefix_stats.where(is_candidate))
        is_large = col("n_cells") > max_cells
        small_groups = lookup_join(
            suffixes, prefix_stats.where(~is_large), "prefix", "left_semi", "n_tails"
        )
        schema = "itemset array<string>, support bigint, revenue bigint"
        results.append(
            small_groups.drop("basket_id")
            .groupBy("prefix")
            .applyInArrow(mine_prefix_group, schema)
        )
        large_prefixes = prefix_stats.where(is_large)
        projected_baskets = None
        if not large_prefixes.rows.isEmpty():
            projected_baskets = lookup_join(
                suffixes, large_prefixes, "prefix", "left_semi", "n_tails"
            )
    return (
        reduce(DataFrame.union, results)
        .toDF("itemset", "support", "revenue")
        .select(
            sort_array("itemset").alias("itemset"),
            itemset_size("itemset").alias("k"),
            "support",
            "revenue",
            (col("revenue") / max(metrics["revenue"], 1)).alias("revenue_share"),
        )
    )


def _revenue_upper_bound() -> Column:
    """Return a basket's prefix revenue plus the amounts of all its remaining items."""
    return aggregate("amounts", col("paid"), lambda total, amount: total + amount)


def _extend_prefixes(
    projected_baskets: DataFrame, min_support: int, min_revenue: int
) -> tuple[SizedTable, DataFrame]:
    """Return the one-item prefix extensions that survive pruning, and their basket suffixes."""
    basket_columns = ["prefix", "basket_id", "paid"]
    basket_items = stage(
        projected_baskets.withColumn("total", _revenue_upper_bound())
        .select(*basket_columns, "total", inline(arrays_zip("items", "amounts")))
        .groupBy(*basket_columns, "total", col("items").alias("item"))
        .agg(F.sum("amounts").alias("amount"))
    )
    extensions = materialize_with_size(
        basket_items.groupBy("prefix", "item")
        .agg(
            count("*").alias("support"),
            F.sum(col("paid") + col("amount")).alias("revenue"),
            F.sum("total").alias("at_most"),
        )
        .where((col("support") >= min_support) & (col("at_most") >= min_revenue))
    )
    sorted_by_support = sort_array(collect_list(struct("support", "item", "amount")))
    packed = stage(
        lookup_join(basket_items, extensions, ["prefix", "item"], n_facts="support")
        .groupBy(*basket_columns)
        .agg(
            sorted_by_support["item"].alias("items"),
            sorted_by_support["amount"].alias("amounts"),
        )
        .where(size("items") > 1)
    )
    index = col("index")
    suffixes = packed.select("*", posexplode("items").alias("index", "item")).select(
        concat("prefix", array("item")).alias("prefix"),
        "basket_id",
        (col("paid") + col("amounts")[index]).alias("paid"),
        items_after("items", index).alias("items"),
        items_after("amounts", index).alias("amounts"),
    )
    return extensions, suffixes.where(size("items") > 0)
