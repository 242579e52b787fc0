"""Encoded basket representation shared by the miners and the containment join.

Items are dictionary-encoded as 64-bit codes that increase with frequency, and each basket becomes
a sorted array of codes. Work is partitioned by each itemset's *rarest* item to limit skew: the
most frequent item, the worst possible shuffle key, gets the least work. Baskets too large for an
array stay in long form.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from basketry import settings
from basketry.functions.evaluation import evaluate_once
from basketry.functions.itemsets import canonical_itemset, items_after
from basketry.functions.thresholds import log_scale_bucket
from basketry.operators.baskets import item_column, to_long_form
from basketry.scaling.checkpoints import (
    SizedTable,
    materialize,
    materialize_with_metrics,
    materialize_with_size,
)
from basketry.scaling.joins import lookup_join

# A code's low bits are a unique row ID (enough for 2**22 partitions), its high bits a support bucket.
_ROW_ID_BITS = 55
# Above this many pairs per item, partitions are sized by pair count instead of bytes.
_PAIRS_PER_CELL = 6
# Deduplicate baskets when the fraction of distinct baskets is below this threshold.
_DISTINCT_SHARE = 0.75


@dataclass(frozen=True)
class EncodedBaskets:
    """Dictionary-encoded baskets, filtered to the items in the dictionary.

    Attributes:
        dictionary: ``item``, ``support`` and ``code`` of every retained item.
        per: grouping columns; items are counted and encoded separately within each group.
        keys: the columns that identify or describe a basket.
        packed: one row per basket within the size limit: ``keys`` and its sorted ``codes``.
        wide: one row per item of an oversized basket: ``keys``, ``code`` and the basket's
            ``width``. None if there are no such baskets.
        n_cells: the number of codes in ``packed``.
        n_pairs: the number of code pairs that co-occur in a row of ``packed``.
        many_copies: whether ``packed`` has enough duplicates to make deduplication worthwhile.
    """

    dictionary: SizedTable
    per: list[str]
    keys: list[str]
    packed: DataFrame
    wide: DataFrame | None
    n_cells: int
    n_pairs: int
    many_copies: bool = False

    @cached_property
    def merged(self) -> EncodedBaskets:
        """The baskets with a ``weight``; if ``many_copies``, duplicates are merged and their weights summed."""
        weighted = (
            self
            if "weight" in self.keys
            else self.with_key("weight", lit(1).cast("long"))
        )
        if not self.many_copies:
            return weighted
        group_cols = [name for name in self.keys if name not in ("basket_id", "weight")]
        packed = weighted.packed.groupBy(*group_cols, "codes").agg(
            F.min("basket_id").alias("basket_id"), F.sum("weight").alias("weight")
        )
        return replace(
            weighted, **_checkpoint_packed_baskets(packed) | {"many_copies": False}
        )

    @property
    def has_values(self) -> bool:
        """Whether ``packed`` has ``values`` aligned with its codes, and ``wide`` has a ``value``."""
        return "values" in self.packed.columns

    def single_items(self) -> SizedTable:
        """Return the dictionary as 1-itemsets: ``(*per, itemset, support, codes)``."""
        return self.dictionary.select(
            *self.per,
            array("item").alias("itemset"),
            "support",
            array("code").alias("codes"),
        )

    def tails(self) -> DataFrame:
        """Explode packed baskets into one row per code (``head``) with the codes after it (``tail``).

        If present, ``values`` covers both the head and the tail.
        """
        exploded = self.packed.select("*", posexplode("codes").alias("_index", "head"))
        tail_cols = [items_after("codes", col("_index")).alias("tail")]
        if self.has_values:
            tail_cols.append(items_after("values", col("_index") - 1).alias("values"))
        return exploded.select(*self.keys, "head", *tail_cols)

    def with_key(self, name: str, value: Column) -> EncodedBaskets:
        """Return a copy with a key column added or replaced."""
        return replace(
            self,
            keys=list(dict.fromkeys([*self.keys, name])),
            packed=self.packed.withColumn(name, value),
            wide=None if self.wide is None else self.wide.withColumn(name, value),
        )

    def for_all_copies(self, results: DataFrame) -> DataFrame:
        """Join results keyed by the ``basket_id`` of :attr:`merged` back to all original baskets."""
        if not self.many_copies:
            return results
        canonical_ids = self.merged.packed.select(
            "codes", col("basket_id").alias("_stand_in")
        )
        id_mapping = lookup_join(
            self.packed.select("basket_id", "codes"), canonical_ids, "codes"
        ).drop("codes")
        if self.wide is not None:
            id_mapping = id_mapping.union(
                self.wide.select("basket_id", "basket_id").distinct()
            )
        canonical_results = results.withColumnRenamed("basket_id", "_stand_in")
        return lookup_join(id_mapping, canonical_results, "_stand_in").select(
            *results.columns
        )

    def encode_itemsets(self, itemsets: DataFrame) -> DataFrame:
        """Add ``codes`` to distinct rows with an ``itemset``; drop those with an unknown item."""
        exploded = itemsets.select("*", explode("itemset").alias("item"))
        return (
            self._look_up(exploded, [*self.per, "item"])
            .groupBy(*itemsets.columns)
            .agg(sort_array(collect_list("code")).alias("codes"))
            .where(F.size("codes") == F.size("itemset"))
        )

    def decode_itemsets(self, coded: DataFrame) -> DataFrame:
        """Add ``itemset`` and the ``per`` columns to distinct rows with ``codes``."""
        return (
            self._look_up(coded.select("*", explode("codes").alias("code")), ["code"])
            .groupBy(*self.per, *coded.columns)
            .agg(sort_array(collect_list("item")).alias("itemset"))
        )

    def decode_sequences(self, coded: DataFrame) -> DataFrame:
        """Like :meth:`decode_itemsets`, but add a ``sequence`` that preserves the order of the codes."""
        exploded = coded.select("*", posexplode("codes").alias("_index", "code"))
        ordered_items = sort_array(collect_list(struct("_index", "item")))
        return (
            self._look_up(exploded, ["code"])
            .groupBy(*self.per, *coded.columns)
            .agg(ordered_items["item"].alias("sequence"))
        )

    def _look_up(self, rows: DataFrame, join_keys: list[str]) -> DataFrame:
        # A shuffle join reads its input twice, so materialize it to avoid recomputing a whole mining run.
        if not self.dictionary.fits_broadcast:
            rows = materialize(rows)
        return lookup_join(
            rows, self.dictionary.select(*self.per, "item", "code"), join_keys
        )


def encode_baskets(
    members: DataFrame,
    supports: DataFrame,
    per: Sequence[str] = (),
    broadcast_once: bool = False,
) -> EncodedBaskets:
    """Filter ``members`` to the items in ``supports``, then encode and pack them into arrays.

    ``supports`` has the columns ``(*per, item, support)``. In ``members``, a column named ``value``
    is item-level; all other non-item columns are basket-level. Each Spark job rebroadcasts the
    dictionary; ``broadcast_once`` limits the broadcast to the first job.
    """
    spark = members.sparkSession
    code = (
        shiftleft(log_scale_bucket("support"), _ROW_ID_BITS)
        + monotonically_increasing_id()
    )
    dictionary = materialize_with_size(
        supports.select(*per, "item", "support", code.alias("code"))
    )
    keys = [
        name for name in members.columns if name not in (item_column(members), "value")
    ]

    max_items = settings.PACKED_ITEMS.of(spark)
    is_small_dictionary = dictionary.n_rows <= max_items
    wide = None
    if (
        is_small_dictionary
        and dictionary.fits_broadcast
        and item_column(members) == "members"
    ):
        packed = _encode_lists(members, dictionary.rows, per).select(*keys, "codes")
    else:
        coded = lookup_join(
            to_long_form(members), dictionary, [*per, "item"], n_facts="support"
        )
        coded = coded.drop("item", "support")
        if broadcast_once:
            dictionary = dictionary.shuffled_unless_tiny()
        if not is_small_dictionary:
            coded = coded if dictionary.fits_broadcast else materialize(coded)
            coded, wide = split_wide_baskets(coded, keys, max_items)
        packed = _pack(coded, keys)
    return EncodedBaskets(
        dictionary, list(per), keys, wide=wide, **_checkpoint_packed_baskets(packed)
    )


def _checkpoint_packed_baskets(packed: DataFrame) -> dict[str, Any]:
    """Checkpoint packed baskets and return them with their statistics as :class:`EncodedBaskets` fields."""
    size = F.size("codes").cast("long")
    has_pairs = size > 1
    packed, metrics = materialize_with_metrics(
        packed,
        n_cells=F.sum(size),
        n_pairs=F.sum(shiftright(size * (size - 1), 1)),
        n_baskets=count_if(has_pairs),
        n_distinct=approx_count_distinct(when(has_pairs, xxhash64("codes"))),
    )
    if metrics["n_pairs"] > _PAIRS_PER_CELL * metrics["n_cells"]:
        n_tasks = settings.estimate_task_count(packed.sparkSession, metrics["n_pairs"])
        packed = packed.repartition(n_tasks, "basket_id")
    should_deduplicate = metrics.pop("n_distinct") < _DISTINCT_SHARE * metrics.pop(
        "n_baskets"
    )
    return {"packed": packed, "many_copies": should_deduplicate, **metrics}


def _encode_lists(
    baskets: DataFrame, dictionary: DataFrame, per: Sequence[str]
) -> DataFrame:
    """Encode item arrays without a shuffle. The dictionary must be small enough to collect."""
    group_key = to_json(struct(*per)) if per else lit("")
    entries = dictionary.select("code", group_key, col("item").cast("string")).collect()
    codes_by_group: dict[str, dict[str, int]] = {}
    # Spark map lookups are linear scans, so put the most frequent items first.
    for code, group, item in sorted(entries, reverse=True):
        codes_by_group.setdefault(group, {})[item] = code
    code_maps = from_json(
        lit(json.dumps(codes_by_group)), "map<string, map<string, bigint>>"
    )

    def encode_members(code_map: Column) -> Column:
        return transform("members", lambda item: code_map[item.cast("string")])

    # The outer transform looks up the group's map once per basket, without copying it into the row.
    codes = transform(array(code_maps[group_key]), encode_members)[0]
    coded = baskets.withColumn("codes", evaluate_once(canonical_itemset(codes)))
    return coded.where(F.size("codes") > 0)


def _pack(coded: DataFrame, keys: Sequence[str]) -> DataFrame:
    baskets = coded.groupBy(*keys)
    if "value" not in coded.columns:
        return baskets.agg(sort_array(collect_list("code")).alias("codes"))
    entries = sort_array(collect_list(struct("code", "value")))
    return baskets.agg(entries["code"].alias("codes"), entries["value"].alias("values"))


def find_oversized_baskets(
    members: DataFrame, keys: Sequence[str], max_items: int
) -> SizedTable:
    """Return the ``keys`` and ``width`` of baskets with more than ``max_items`` rows."""
    widths = members.groupBy(*keys).agg(count("*").alias("width"))
    return materialize_with_size(widths.where(col("width") > max_items))


def split_wide_baskets(
    members: DataFrame, keys: Sequence[str], max_items: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``members`` into rows of baskets within ``max_items`` and rows of oversized baskets.

    The second DataFrame includes each basket's ``width``, or is None if no basket is oversized.
    """
    oversized = find_oversized_baskets(members, keys, max_items)
    if oversized.n_rows == 0:
        return members, None
    narrow_members = lookup_join(members, oversized, keys, "left_anti", n_facts="width")
    return narrow_members, materialize(
        lookup_join(members, oversized, keys, n_facts="width")
    )
