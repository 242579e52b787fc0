"""Resumable level-wise mining jobs that commit each level (itemset size) as it completes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.thresholds import validate_min_support
from basketry.jobs.mining import get_basket_orientation
from basketry.operators.apriori import apriori_levels
from basketry.operators.baskets import basket_members, basket_rows, to_long_form
from basketry.sources.edge_csv import EdgeReader, read_edges_csv
from basketry.sources.itemset_files import ITEMSET_SCHEMA
from basketry.sources.lines import fingerprint_rows
from basketry.sources.stored import Commit, CommitLog


def mine_by_level(
    members: DataFrame, min_support: int, path: str, stop_after: int | None = None
) -> DataFrame:
    """Write ``(itemset, k, support)`` to ``path`` level by level; return all committed levels.

    Levels committed by an earlier run are reused, and a partially written level is recomputed. The
    run ends at the first empty level, or pauses once level ``stop_after`` is committed. Resuming
    with different baskets or a different support raises ``InputChangedError``.
    """
    validate_min_support(min_support)
    spark = members.sparkSession
    commit_log = CommitLog(spark, path)
    fingerprint = fingerprint_rows(to_long_form(members).select("basket_id", "item"))
    commit_log.pin({"baskets": fingerprint, "support": min_support})
    history = commit_log.history()

    def read_levels(commits: list[Commit]) -> DataFrame:
        return spark.read.schema(ITEMSET_SCHEMA).parquet(
            *map(commit_log.location, commits)
        )

    previous_level = read_levels(history[-1:]) if history else None
    levels = apriori_levels(members, min_support, previous=previous_level)
    while all(entry["n_itemsets"] for entry in history) and len(history) < (
        stop_after or math.inf
    ):
        level, size = next(levels), len(history) + 1
        metadata = {"size": size, "n_itemsets": level.n_rows}
        history.append(
            commit_log.commit(level.rows.write.parquet, f"size{size}-", **metadata)
        )
    return read_levels(history)


def mine_file_by_level(
    spark: SparkSession,
    case: int,
    support: int,
    input_path: str,
    output_path: str,
    *,
    read: EdgeReader = read_edges_csv,
) -> DataFrame:
    """Run :func:`mine_by_level` on user or business baskets built from a CSV of pairs."""
    rows = basket_rows(read(spark, input_path), get_basket_orientation(case))
    return mine_by_level(basket_members(rows), support, output_path)
