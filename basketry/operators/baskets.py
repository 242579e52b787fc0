"""Building, filtering and profiling baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from basketry import settings
from basketry.functions.itemsets import distinct_items
from basketry.operators.preparation import drop_null_ids
from basketry.scaling.checkpoints import (
    materialize,
    materialize_with_metrics,
    materialize_with_size,
)
from basketry.scaling.joins import lookup_join
from basketry.scaling.ranking import add_global_row_number

# Maps each basket orientation to its (basket id column, item column).
ORIENTATIONS = {
    "user": ("user_id", "business_id"),
    "business": ("business_id", "user_id"),
}


def basket_rows(edges: DataFrame, by: str, keep: Sequence[str] = ()) -> DataFrame:
    """Convert edges to ``(basket_id, item, *keep)``, dropping null ids but keeping duplicates."""
    if by not in ORIENTATIONS:
        raise ValueError(
            f"baskets are formed by 'user' or by 'business', not by {by!r}"
        )
    basket_col, item_col = ORIENTATIONS[by]
    return drop_null_ids(edges).select(
        col(basket_col).alias("basket_id"), col(item_col).alias("item"), *keep
    )


def basket_members(
    rows: DataFrame, more_than: int = 0, per: Sequence[str] = ()
) -> DataFrame:
    """Return distinct ``(*per, basket_id, item)`` rows for baskets with over ``more_than`` rows.

    The result is backed by a checkpoint, so reusing it never repeats a shuffle.
    """
    keys = [*per, "basket_id"]
    if more_than <= 0:
        return materialize(rows.select(*keys, "item").distinct())
    item_counts = materialize(
        rows.groupBy(*keys, "item").agg(count("*").alias("times"))
    )
    sizes = item_counts.groupBy(*keys).agg(F.sum("times").alias("n_rows"))
    eligible_baskets = materialize_with_size(filter_baskets(sizes, more_than))
    members = lookup_join(
        item_counts.drop("times"), eligible_baskets, keys, "left_semi", "n_rows"
    )
    return members if eligible_baskets.fits_broadcast else materialize(members)


def build_and_count_baskets(rows: DataFrame, n_items: int) -> tuple[DataFrame, int]:
    """Return checkpointed baskets built from ``(basket_id, item)`` rows, and the basket count.

    ``n_items`` is an upper bound on the number of distinct items. If it is small, no basket can be
    wide, so a single shuffle collects them into arrays. Otherwise they are returned in long form.
    """
    if n_items > settings.PACKED_ITEMS.of(rows.sparkSession):
        members = basket_members(rows)
        return members, basket_count(members)
    baskets = rows.groupBy("basket_id").agg(collect_set("item").alias("members"))
    baskets, metrics = materialize_with_metrics(baskets, n_baskets=count("*"))
    return baskets, metrics["n_baskets"]


def item_column(members: DataFrame) -> str:
    """Return the item column name: ``item`` in long form, ``members`` in array form."""
    return "item" if "item" in members.columns else "members"


def to_long_form(members: DataFrame) -> DataFrame:
    """Convert either basket form to one ``item`` per row, dropping array nulls and duplicates."""
    if item_column(members) == "item":
        return members
    return members.withColumn("item", explode(distinct_items("members"))).drop(
        "members"
    )


def filter_baskets(baskets: DataFrame, more_than: int) -> DataFrame:
    """Keep baskets whose ``n_rows``, counted before deduplication, exceeds ``more_than``."""
    return baskets.where(col("n_rows") > more_than)


def basket_count(members: DataFrame) -> int:
    """Return the number of distinct baskets."""
    return members.select("basket_id").distinct().count()


def count_items_per_basket(members: DataFrame) -> DataFrame:
    """Return ``(basket_id, n_items)`` for each basket."""
    return members.groupBy("basket_id").agg(count("*").alias("n_items"))


def prune_baskets(members: DataFrame, items: DataFrame) -> DataFrame:
    """Keep only the members whose ``item`` is listed in ``items``."""
    return lookup_join(members, items.select("item").distinct(), "item", "left_semi")


def summarize_pruning(members: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``(basket_id, items, n_removed)`` for each basket that contains any of ``items``."""
    retained_items = items.select("item").distinct().withColumn("kept", lit(True))
    return (
        lookup_join(members, retained_items, "item", "left")
        .groupBy("basket_id")
        .agg(
            sort_array(collect_list(when(col("kept"), col("item")))).alias("items"),
            count_if(col("kept").isNull()).alias("n_removed"),
        )
        .where(size("items") > 0)
    )


def build_user_baskets(edges: DataFrame) -> DataFrame:
    """Return ``(basket_id, items, n_rows)``: each user's sorted businesses and raw row count."""
    return (
        basket_rows(edges, "user")
        .groupBy("basket_id")
        .agg(sort_array(collect_set("item")).alias("items"), count("*").alias("n_rows"))
    )


def build_business_baskets(edges: DataFrame) -> DataFrame:
    """Return each business's users in long form, as a popular business has too many for an array.

    Besides ``basket_id`` and ``item``, each row has the pair's count (``times``), the user's
    ``position`` in id order, and the basket's ``n_items`` and ``n_rows``.
    """
    pairs = basket_rows(edges, "business").groupBy("basket_id", "item")
    numbered = add_global_row_number(
        pairs.agg(count("*").alias("times")), "basket_id", "item"
    )
    basket_stats = numbered.groupBy("basket_id").agg(
        (F.min("position") - 1).alias("rows_before"),
        count("*").alias("n_items"),
        F.sum("times").alias("n_rows"),
    )
    position = (col("position") - col("rows_before")).alias("position")
    return lookup_join(numbered, basket_stats, "basket_id", n_facts="n_items").select(
        "basket_id", "item", "times", position, "n_items", "n_rows"
    )


def compute_basket_sizes(edges: DataFrame) -> DataFrame:
    """Return ``(basket_by, n_rows)`` for every user basket and every business basket."""
    by_user, by_business = (
        basket_rows(edges, by)
        .groupBy("basket_id")
        .agg(count("*").alias("n_rows"))
        .select(lit(by).alias("basket_by"), "n_rows")
        for by in ORIENTATIONS
    )
    return by_user.unionByName(by_business)


def profile_basket_filter(sizes: DataFrame) -> DataFrame:
    """Count the baskets and rows retained when each observed size is the filter threshold."""
    histogram = sizes.groupBy("basket_by", "n_rows").agg(count("*").alias("n_baskets"))
    # n rows yield fewer than sqrt(2n) distinct sizes, so these window partitions stay small.
    full_window = Window.partitionBy("basket_by")
    larger_sizes_window = full_window.orderBy(desc("n_rows")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_count = col("n_rows") * col("n_baskets")
    return histogram.withColumns(
        {
            "baskets_kept": coalesce(
                F.sum("n_baskets").over(larger_sizes_window), lit(0)
            ),
            "rows_kept": coalesce(F.sum(row_count).over(larger_sizes_window), lit(0)),
            "total_baskets": F.sum("n_baskets").over(full_window),
        }
    )
