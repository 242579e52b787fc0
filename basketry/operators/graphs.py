"""Iterative graph algorithms on basket-item and item-item graphs. None has an iteration limit."""

from __future__ import annotations

from itertools import count, cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    stack,
    struct,
    xxhash64,
)

from basketry import settings
from basketry.scaling.checkpoints import (
    materialize,
    materialize_with_size,
    materialize_with_subset_size,
    measure_size,
    stage,
)
from basketry.scaling.joins import lookup_join

_CELLS_PER_EDGE = 8


def find_dense_core(
    members: DataFrame, min_items: int, min_baskets: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(basket_id, degree)`` and ``(item, degree)`` for the basket-item graph's dense core.

    The core is the largest subgraph in which every basket has at least ``min_items`` items and
    every item is in at least ``min_baskets`` baskets. Baskets and items below their minimum degree
    are pruned alternately. Each iteration scans ``members`` to decrement their neighbours' degrees.
    Whenever half of the rows have been pruned, the rest are rewritten, so that a long tail of
    small iterations scans little data.
    """
    min_degrees = {"basket_id": min_items, "item": min_baskets}
    degree = col("degree")
    nodes, to_prune, n_members = {}, {}, {}

    def update_degrees(side: str, deltas: DataFrame) -> None:
        # Previously pruned nodes get a negative degree, and nodes at 0 have no neighbours left to update.
        degrees = (
            deltas.groupBy(side).agg(F.sum(degree).alias("degree")).where(degree > 0)
        )
        nodes[side], to_prune[side], metrics = materialize_with_subset_size(
            degrees, degree < min_degrees[side], n_members=F.sum(degree)
        )
        n_members[side] = metrics["n_members"]

    for side in min_degrees:
        update_degrees(side, members.select(side, lit(1).alias("degree")))
    side_pairs = cycle([("basket_id", "item"), ("item", "basket_id")])
    n_stored = n_members["item"]
    while any(table.n_rows for table in to_prune.values()):
        if 2 * min(n_members.values()) <= n_stored:
            for side in min_degrees:
                members = lookup_join(
                    members, measure_size(nodes[side]), side, "left_semi", "degree"
                )
            members = stage(members)
            n_stored = min(n_members.values())
        side, other_side = next(side_pairs)
        pruned_nodes = to_prune.pop(side)
        nodes[side] = nodes[side].where(degree >= min_degrees[side])
        pruned_edges = lookup_join(
            members, pruned_nodes.select(side), side, "left_semi"
        )
        update_degrees(
            other_side,
            nodes[other_side].unionByName(
                pruned_edges.select(other_side, lit(-1).alias("degree"))
            ),
        )
    return nodes["basket_id"], nodes["item"]


def symmetrize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each edge in both directions as ``(node, neighbour)``."""
    return edges.select(
        stack(lit(2), src_col, dst_col, dst_col, src_col).alias("node", "neighbour")
    )


def find_connected_components(item_edges: DataFrame) -> DataFrame:
    """Return ``(item, group_id, group_size, n_links)`` given distinct edges ``(item_a, item_b)``.

    ``group_id`` is the component's smallest item. Components are found by randomised contraction
    (Boegeholz, Brand and Todor, ICDE 2020): each node is relabelled with the lowest-hash node among
    itself and its neighbours. The graph shrinks by a constant factor per iteration, even if it is
    one long chain.
    """
    edges = initial_edges = stage(symmetrize_edges(item_edges, "item_a", "item_b"))
    label_mappings = []
    for iteration in count():
        n_edges = edges.count()
        if n_edges == 0:
            break
        # Coalesce so the tiny final iterations don't write one file per shuffle partition.
        n_tasks = settings.estimate_task_count(
            item_edges.sparkSession, n_edges * _CELLS_PER_EDGE
        )
        candidates = edges.select(
            "node", explode(array("node", "neighbour")).alias("name")
        )
        min_hash_label = F.min(struct(xxhash64("name", lit(iteration)), "name"))["name"]
        mapping = materialize_with_size(
            candidates.groupBy("node")
            .agg(min_hash_label.alias("name"))
            .coalesce(n_tasks)
        )
        label_mappings.append(mapping)
        for _ in range(2):
            edges = lookup_join(edges, mapping, "node").select(
                col("neighbour").alias("node"), col("name").alias("neighbour")
            )
        edges = stage(
            edges.where(col("node") != col("neighbour")).distinct().coalesce(n_tasks)
        )

    item_labels = initial_edges.groupBy(col("node").alias("item")).agg(
        F.count("*").alias("n_links")
    )
    item_labels = item_labels.withColumn("node", col("item"))
    for mapping in label_mappings:
        if not mapping.fits_broadcast:
            item_labels = materialize(item_labels)
        item_labels = lookup_join(item_labels, mapping, "node", "left")
        item_labels = item_labels.select(
            "item", "n_links", coalesce("name", "node").alias("node")
        )
    item_labels = materialize(item_labels)
    components = item_labels.groupBy("node").agg(
        F.min("item").alias("group_id"), F.count("*").alias("group_size")
    )
    item_components = lookup_join(item_labels, components, "node", n_facts="group_size")
    return item_components.select("item", "group_id", "group_size", "n_links")
