"""Mine sequential patterns based on each item's first occurrence in a basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    count,
    size,
    sort_array,
)

from basketry.functions.itemsets import itemset_size
from basketry.operators.containment import match_itemsets
from basketry.operators.counting import filter_support
from basketry.operators.growth import encode_frequent, mine_encoded
from basketry.scaling.checkpoints import materialize, materialize_with_size


def mine_first_visit_sequences(
    events: DataFrame, time_column: str, min_support: int
) -> DataFrame:
    """Return ``(sequence, k, support)`` for each frequent sequence of two or more items.

    A basket supports a sequence if the items' earliest ``time_column`` values are strictly
    increasing; other items may occur in between. The items of a frequent sequence form a frequent
    itemset, so it is enough to sort each occurrence of a frequent itemset by first visit time.
    """
    first_visits = materialize(
        events.where(col(time_column).isNotNull())
        .groupBy("basket_id", "item")
        .agg(F.min(time_column).alias("first_at"))
    )
    baskets = encode_frequent(first_visits, min_support, value="first_at")
    itemsets = materialize_with_size(
        mine_encoded(baskets).where(col("k") > 1).select("codes")
    )
    sequence_supports = (
        match_itemsets(baskets, itemsets, ["codes"])
        .where(size(array_distinct("values")) == size("codes"))
        .groupBy(sort_array(arrays_zip("values", "codes"))["codes"].alias("codes"))
        .agg(count("*").alias("support"))
    )
    return baskets.decode_sequences(
        filter_support(sequence_supports, min_support)
    ).select("sequence", itemset_size("sequence").alias("k"), "support")
