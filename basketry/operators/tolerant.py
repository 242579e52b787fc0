"""Error-tolerant mining of large itemsets that a group of baskets approximately shares.

Five baskets that each lack two of the same twenty items share no large itemset exactly, and at
such a low support exact mining would return millions of small subsets instead.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from basketry import settings
from basketry.functions.itemsets import itemset_size
from basketry.functions.thresholds import (
    log_scale_bucket,
    meets_min_fraction,
    min_count_for_fraction,
    min_support_from_fraction,
)
from basketry.operators.growth import frequent_pairs
from basketry.operators.numbering import id_numbers, with_ids, with_numbers
from basketry.scaling.checkpoints import (
    SizedTable,
    materialize,
    materialize_with_size,
    stage,
)
from basketry.scaling.joins import apply_per_key, lookup_join, collect_chunked_lists

_OTHER_SIDE = {"item": "basket_id", "basket_id": "item"}


def mine_tolerant_itemsets(
    members: DataFrame,
    min_size: int,
    min_baskets: int,
    basket_share: float = 0.75,
    item_share: float = 0.65,
    n_refinements: int = 2,
) -> DataFrame:
    """Return one row per group of baskets, with the large itemset they approximately share.

    The tolerance follows approximate frequent itemsets (Liu et al., SDM 2006): each basket in the
    group contains at least ``basket_share`` of the itemset, and each item appears in at least
    ``item_share`` of the group's baskets. Every row is guaranteed to meet both thresholds. A basket's
    other items are ignored, and it may belong to several groups.

    The search is heuristic. Any two baskets in a group have a minimum overlap, so every intersection
    of at least that size is a seed. Each refinement selects the baskets containing most of a seed's
    items, then the items in most of those baskets. Groups mostly covered by a larger one are dropped.

    Columns: ``group_id`` (the group's smallest basket id), ``itemset``, ``k``, ``n_baskets``,
    ``n_complete`` (baskets containing the whole itemset, the only ones exact mining counts),
    ``n_missing`` (missing basket-item cells) and ``density``.
    """
    if not 0.5 < basket_share <= 1:
        raise ValueError(
            f"basket_share must be above 0.5 and at most 1, not {basket_share}"
        )
    id_mappings = id_numbers(members)
    matrix = materialize_with_size(with_numbers(members, id_mappings))
    degrees = {
        side: id_mappings[side].select(col("number").alias(side), "count")
        for side in id_mappings
    }
    adjacency = {
        side: materialize_with_size(
            collect_chunked_lists(matrix.rows, side, other_side, degrees[side].rows)
        )
        for side, other_side in _OTHER_SIDE.items()
    }

    def find_neighbours(groups: DataFrame, side: str, min_share: float) -> DataFrame:
        return _find_group_neighbours(
            groups, side, min_share, matrix, degrees[side], adjacency[side]
        )

    min_overlap = min(
        2 * min_support_from_fraction(k, basket_share) - k
        for k in range(min_size, 2 * min_size)
    )
    items = _deduplicate_groups(
        _generate_seed_groups(matrix, min_overlap, id_mappings["basket_id"]),
        "item",
        min_overlap,
    )
    for _ in range(n_refinements):
        baskets = _deduplicate_groups(
            find_neighbours(items, "item", basket_share), "basket_id", min_baskets
        )
        items = _deduplicate_groups(
            find_neighbours(baskets, "basket_id", item_share), "item", min_size
        )
    baskets = find_neighbours(items, "item", basket_share)
    cells = stage(
        _filter_present_cells(lookup_join(materialize(baskets), items, "group"), matrix)
    )
    cells = _prune_until_stable(cells, {"item": item_share, "basket_id": basket_share})
    groups = _summarize_groups(cells, id_mappings["item"])
    groups = groups.where((col("k") >= min_size) & (col("n_baskets") >= min_baskets))
    result = materialize(_drop_overlapping_groups(materialize_with_size(groups), cells))
    return with_ids(result, id_mappings["basket_id"], "group_id").select(
        "group_id", "itemset", "k", "n_baskets", "n_complete", "n_missing", "density"
    )


def _generate_seed_groups(
    matrix: SizedTable, min_overlap: int, basket_ids: SizedTable
) -> DataFrame:
    """Return ``(group, item)`` for each pairwise basket intersection of at least ``min_overlap`` items.

    Two copies of a duplicated basket produce all its intersections, so further copies are skipped.
    """
    fingerprints = matrix.rows.groupBy("basket_id").agg(
        count("*").alias("width"), bit_xor(xxhash64("item")).alias("content")
    )
    representatives = (
        fingerprints.where(col("width") >= min_overlap)
        .groupBy("width", "content")
        .agg(array_distinct(array(F.min("basket_id"), F.max("basket_id"))).alias("ids"))
        .select(explode("ids").alias("basket_id"), "width")
    )
    seed_matrix = materialize_with_size(
        lookup_join(matrix.rows, representatives, "basket_id", "left_semi", "width")
    )
    transposed = seed_matrix.rows.select("item", "basket_id").toDF("basket_id", "item")
    a, b = (
        struct(f"support_{suffix}", f"item_{suffix}").cast(_node_type(matrix))
        for suffix in "ab"
    )
    pairs = frequent_pairs(transposed, min_overlap).select(
        "item_a",
        "item_b",
        least(a, b)["id"].alias("narrower"),
        greatest(a, b)["id"].alias("basket_id"),
    )
    # This hash breaks ties between groups. Use the original ids so unrelated baskets cannot affect it.
    pairs = with_ids(materialize(pairs), basket_ids, "item_a", "item_b").select(
        xxhash64("item_a", "item_b").alias("group"), "narrower", "basket_id"
    )
    candidate_cells = lookup_join(
        seed_matrix.rows.withColumnRenamed("basket_id", "narrower"), pairs, "narrower"
    )
    return _filter_present_cells(candidate_cells, seed_matrix).select("group", "item")


def _node_type(matrix: SizedTable) -> str:
    return f"struct<width: bigint, id: {dict(matrix.rows.dtypes)['basket_id']}>"


def _filter_present_cells(cells: DataFrame, matrix: SizedTable) -> DataFrame:
    return lookup_join(cells, matrix, ["basket_id", "item"], "left_semi")


def _deduplicate_groups(groups: DataFrame, side: str, min_size: int) -> DataFrame:
    """Deduplicate ``(group, side)`` groups by content, keeping those with at least ``min_size`` rows."""
    groups = materialize(groups)
    representatives = (
        groups.groupBy("group")
        .agg(count("*").alias("size"), bit_xor(xxhash64(side)).alias("content"))
        .where(col("size") >= min_size)
        .groupBy("size", "content")
        .agg(F.min("group").alias("group"))
    )
    return stage(lookup_join(groups, representatives, "group", "left_semi", "size"))


def _find_group_neighbours(
    groups: DataFrame,
    side: str,
    min_share: float,
    matrix: SizedTable,
    degrees: SizedTable,
    adjacency: SizedTable,
) -> DataFrame:
    """Find opposite-side nodes adjacent to at least ``min_share`` of each ``(group, side)`` group.

    Any such node is adjacent to one of the group's lowest-degree members. Candidates are generated
    and counted by expanding those members and any others with a short adjacency list. High-degree
    items or baskets generate no candidates and are only checked against candidates that can still
    reach the threshold.
    """
    other_side = _OTHER_SIDE[side]
    bucketed = materialize(lookup_join(groups, degrees, side))
    bucketed = bucketed.withColumn("size_class", log_scale_bucket("count"))
    # Window partitions stay small: at most one row per size bucket, regardless of group size.
    group_window = Window.partitionBy("group")
    min_matches = min_count_for_fraction(
        F.sum("n_members").over(group_window), min_share
    )
    cumulative_members = F.sum("n_members").over(
        group_window.orderBy(desc("size_class"))
    )
    is_low_degree = col("size_class") < log_scale_bucket(
        lit(settings.PACKED_ITEMS.of(groups.sparkSession))
    )
    is_expanded = col("followed")
    plans = materialize_with_size(
        bucketed.groupBy("group", "size_class")
        .agg(count("*").alias("n_members"), F.sum("count").alias("n_meetings"))
        .withColumns(
            {
                "needed": min_matches,
                "followed": is_low_degree | (cumulative_members >= min_matches),
            }
        )
        .groupBy("group", "needed")
        .agg(
            F.sum("n_members").alias("size"),
            F.sum(when(is_expanded, 0).otherwise(col("n_members"))).alias("n_skipped"),
            F.sum(when(is_expanded, col("n_meetings"))).alias("load"),
            F.max(when(is_expanded, col("size_class"))).alias("last_class"),
        )
    )
    plan_cols = ["group", "needed", "n_skipped"]
    flagged_members = materialize(
        lookup_join(bucketed, plans, "group", n_facts="size").select(
            *plan_cols, side, (col("size_class") <= col("last_class")).alias("followed")
        )
    )

    def count_candidates(df: DataFrame) -> DataFrame:
        counts = (
            df.select(*plan_cols, explode("values").alias(other_side))
            .groupBy(*plan_cols, other_side)
            .count()
        )
        return counts.where(col("count") + col("n_skipped") >= col("needed"))

    neighbour_lists = lookup_join(flagged_members.where(is_expanded), adjacency, side)
    candidates = materialize(
        apply_per_key(
            neighbour_lists,
            "group",
            count_candidates,
            plans.rows.select("group", "load"),
        )
    )
    is_confirmed = col("count") >= col("needed")
    skipped = flagged_members.where(~is_expanded).select("group", side)
    return (
        _filter_present_cells(
            materialize(candidates.where(~is_confirmed).join(skipped, "group")), matrix
        )
        .groupBy("group", other_side, "needed", "count")
        .agg(count("*").alias("n_more"))
        .where(col("count") + col("n_more") >= col("needed"))
        .select("group", other_side)
        .union(candidates.where(is_confirmed).select("group", other_side))
    )


def _prune_until_stable(cells: DataFrame, min_shares: dict[str, float]) -> DataFrame:
    """Alternately drop items and baskets below their minimum share of the group until convergence."""
    side_cycle = cycle(_OTHER_SIDE.items())
    n_stable_sides = 0
    while n_stable_sides < 2:
        side, other_side = next(side_cycle)
        cell_counts = cells.groupBy("group", side).agg(count("*").alias("n_held"))
        group_sizes = cells.groupBy("group").agg(
            count_distinct(other_side).alias("n_possible")
        )
        meets_threshold = meets_min_fraction(
            col("n_held"), col("n_possible"), min_shares[side]
        )
        to_prune = materialize_with_size(
            lookup_join(cell_counts, group_sizes, "group")
            .where(~meets_threshold)
            .select("group", side)
        )
        if to_prune.n_rows:
            cells = stage(lookup_join(cells, to_prune, ["group", side], "left_anti"))
            n_stable_sides = 0
        n_stable_sides += 1
    return cells


def _summarize_groups(cells: DataFrame, item_ids: SizedTable) -> DataFrame:
    items = with_ids(cells.select("group", "item").distinct(), item_ids, "item")
    itemsets = items.groupBy("group").agg(
        sort_array(collect_list("item")).alias("itemset")
    )
    match_histogram = (
        cells.groupBy("group", "basket_id")
        .agg(count("*").alias("n_held"))
        .groupBy("group", "n_held")
        .agg(count("*").alias("times"), F.min("basket_id").alias("first"))
    )
    k = col("k")
    frequency = col("times")
    n_matched = col("n_held")
    return (
        match_histogram.join(itemsets.withColumn("k", itemset_size("itemset")), "group")
        .groupBy("group", "itemset", "k")
        .agg(
            F.min("first").alias("group_id"),
            F.sum(frequency).alias("n_baskets"),
            F.sum(when(n_matched == k, frequency).otherwise(0)).alias("n_complete"),
            F.sum(frequency * (k - n_matched)).alias("n_missing"),
            F.sum(frequency * n_matched).alias("n_cells"),
        )
        .withColumn("density", col("n_cells") / (k * col("n_baskets")))
    )


def _drop_overlapping_groups(groups: SizedTable, cells: DataFrame) -> DataFrame:
    """Assign each cell to its largest group and drop groups that retain under half their cells."""
    sized_cells = lookup_join(
        cells, groups.select("group", "n_cells"), "group", n_facts="n_cells"
    )
    assigned_counts = (
        sized_cells.groupBy("basket_id", "item")
        .agg(F.max(struct("n_cells", "group"))["group"].alias("group"))
        .groupBy("group")
        .count()
    )
    return groups.rows.join(assigned_counts, "group").where(
        2 * col("count") >= col("n_cells")
    )
