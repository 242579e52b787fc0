"""Set containment joins that match itemsets to baskets without a cross join.

Each itemset is joined to the baskets that contain its rarest item, and only those are checked for
the rest. The cost thus scales with the rarest item's support, even if another item is a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
)

from basketry.functions.itemsets import contains_all, items_after
from basketry.operators.baskets import item_column
from basketry.operators.counting import count_item_supports
from basketry.operators.encoding import EncodedBaskets, encode_baskets
from basketry.scaling.checkpoints import SizedTable, materialize_with_size, measure_size
from basketry.scaling.joins import lookup_join


def containment_join(
    members: DataFrame, itemsets: DataFrame, recurring: bool = False
) -> DataFrame:
    """Join each basket to the rows of ``itemsets`` whose non-empty ``itemset`` it contains.

    The result has the columns of both sides except ``item``. If members have a ``value``, such as
    a timestamp, each match includes its items' ``values``. Rows of ``itemsets`` must be distinct.

    Set ``recurring`` to reduce driver load when the join runs repeatedly, as in every micro-batch
    of a stream: unless they are tiny, items are broadcast at most once and itemsets not at all.
    """
    baskets = encode_for_itemsets(members, itemsets, broadcast_once=recurring)
    encoded_itemsets = materialize_with_size(baskets.encode_itemsets(itemsets))
    if recurring:
        encoded_itemsets = encoded_itemsets.shuffled_unless_tiny()
    return match_itemsets(baskets, encoded_itemsets, itemsets.columns)


def candidate_support(
    members: DataFrame, candidates: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Add the exact ``support`` to distinct candidates, dropping those with zero support.

    If ``per`` names columns of ``members``, support is counted separately for each group.
    """
    baskets = encode_for_itemsets(
        members.select(*per, "basket_id", item_column(members)), candidates
    )
    return count_matches(baskets, baskets.encode_itemsets(candidates), per).drop(
        "codes"
    )


def encode_for_itemsets(
    members: DataFrame, itemsets: DataFrame, broadcast_once: bool = False
) -> EncodedBaskets:
    """Encode the baskets, keeping only the items that appear in ``itemsets``."""
    required_items = itemsets.select(explode("itemset").alias("item")).distinct()
    supports = count_item_supports(members).join(required_items, "item", "left_semi")
    return encode_baskets(members, supports, broadcast_once=broadcast_once)


def match_itemsets(
    baskets: EncodedBaskets, itemsets: SizedTable, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return the basket keys and ``passthrough_cols`` for each itemset that a basket contains.

    ``itemsets`` must have sorted ``codes``. If the baskets have values, each match includes them
    in the order of those codes.
    """
    by_head = itemsets.select(
        *passthrough_cols,
        col("codes").alias("_all"),
        col("codes")[0].alias("head"),
        items_after("codes", 0).alias("_rest"),
    )
    output_cols = [*baskets.keys, *passthrough_cols]
    candidates = lookup_join(baskets.tails(), by_head, "head")
    matches = candidates.where(contains_all("tail", "_rest"))
    if baskets.has_values:
        # The head is not in its tail, so array_position returns 0, the index of the head's value.
        values = transform(
            "_all", lambda code: col("values")[array_position("tail", code)]
        )
        matches = matches.select(*output_cols, values.alias("values"))
    else:
        matches = matches.select(*output_cols)
    if baskets.wide is None:
        return matches
    return matches.unionByName(
        _match_wide_baskets(baskets, by_head, output_cols).select(*matches.columns)
    )


def _match_wide_baskets(
    baskets: EncodedBaskets, by_head: SizedTable, output_cols: Sequence[str]
) -> DataFrame:
    """Match itemsets to long-form baskets by joining on each item and counting the matches."""
    heads = baskets.wide.select(*baskets.keys, col("code").alias("head"))
    candidates = lookup_join(heads, by_head, "head")
    required_codes = candidates.select(
        *output_cols, "_all", explode("_all").alias("code")
    )
    aggregations = [count("*").alias("_n_held")]
    if baskets.has_values:
        sorted_entries = sort_array(collect_list(struct("code", "value")))
        aggregations.append(sorted_entries["value"].alias("values"))
    return (
        lookup_join(required_codes, measure_size(baskets.wide), [*baskets.keys, "code"])
        .groupBy(*output_cols, "_all")
        .agg(*aggregations)
        .where(col("_n_held") == size("_all"))
    )


def count_matches(
    baskets: EncodedBaskets, encoded_itemsets: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Add ``per`` and ``support`` to the itemsets whose ``codes`` occur in at least one basket."""
    with_ids = materialize_with_size(
        encoded_itemsets.withColumn("_itemset_id", monotonically_increasing_id())
    )
    counts = (
        match_itemsets(baskets.merged, with_ids, ["_itemset_id"])
        .groupBy("_itemset_id", *per)
        .agg(F.sum("weight").alias("support"))
    )
    itemset_lookup = (
        broadcast(with_ids.rows) if with_ids.fits_broadcast else with_ids.rows
    )
    return counts.join(itemset_lookup, "_itemset_id").select(
        *encoded_itemsets.columns, *per, "support"
    )
