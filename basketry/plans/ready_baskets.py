"""Queries over the dense, prebuilt baskets. Minimum support is 1% unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketry.functions.thresholds import min_support_from_fraction
from basketry.functions.times import utc_date, utc_midnight
from basketry.jobs.maintenance import ItemsetTable
from basketry.operators import condensed, periods, rules, son, summaries
from basketry.operators.growth import frequent_itemsets
from basketry.operators.itemsets import flatten_itemsets, format_itemsets_by_size
from basketry.plans.inputs import (
    MIN_SHARE,
    load_ready_baskets,
    count_ready_baskets,
    compute_ready_min_support,
)
from basketry.scaling.checkpoints import materialize, new_output_path
from basketry.sources.reports import FREQUENT_HEADING, write_sections

_N_CHUNKS = 3


def ready_basket_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine frequent itemsets and add their relative support as ``share``."""
    baskets = load_ready_baskets(spark, folder)
    n_baskets = count_ready_baskets(spark, folder)
    frequent = frequent_itemsets(
        baskets, min_support_from_fraction(n_baskets, MIN_SHARE)
    )
    return flatten_itemsets(frequent.withColumn("share", col("support") / n_baskets))


def chunk_local_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine each of three deterministic chunks with a proportional support threshold."""
    baskets = son.with_chunk(load_ready_baskets(spark, folder), _N_CHUNKS)
    chunk_thresholds = son.compute_chunk_thresholds(
        baskets, compute_ready_min_support(spark, folder)
    )
    return flatten_itemsets(son.mine_local_itemsets(baskets, chunk_thresholds))


def chunk_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Verify SON candidates against all baskets, keeping false positives in the result."""
    baskets = son.with_chunk(load_ready_baskets(spark, folder), _N_CHUNKS)
    return flatten_itemsets(son.son(baskets, compute_ready_min_support(spark, folder)))


def itemset_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the frequent itemsets as a report, and return its lines."""
    baskets = load_ready_baskets(spark, folder)
    min_support = compute_ready_min_support(spark, folder)
    frequent = materialize(frequent_itemsets(baskets, min_support))
    write_sections({FREQUENT_HEADING: frequent}, new_output_path(spark, "report"))
    return format_itemsets_by_size(frequent)


def emerging_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets whose relative support has at least doubled since July 2023."""
    baskets = load_ready_baskets(spark, folder)
    before_cutoff = col("made_at") < utc_midnight("2023-07-01")
    emerging = periods.mine_emerging_itemsets(
        baskets.where(before_cutoff), baskets.where(~before_cutoff), MIN_SHARE, 2
    )
    return flatten_itemsets(emerging)


def stable_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Find itemsets that are frequent in every calendar year, with their relative support range."""
    year = F.year(utc_date("made_at"))
    return flatten_itemsets(
        periods.mine_stable_itemsets(load_ready_baskets(spark, folder), year, MIN_SHARE)
    )


def appended_basket_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Store itemsets mined from pre-2024 baskets, then update them incrementally with the rest."""
    before_cutoff = (col("made_at") < utc_midnight("2024-01-01")).eqNullSafe(True)
    baskets = load_ready_baskets(spark, folder)
    old_baskets = baskets.where(before_cutoff)
    new_baskets = baskets.where(~before_cutoff)
    table = ItemsetTable(spark, new_output_path(spark, "itemsets"))
    table.replace(
        frequent_itemsets(
            old_baskets, min_support_from_fraction(old_baskets.count(), MIN_SHARE)
        )
    )
    updated = materialize(
        periods.update_itemsets_incrementally(
            table.read(), old_baskets, new_baskets, MIN_SHARE
        )
    )
    table.replace(updated)
    return flatten_itemsets(updated)


def negative_border(spark: SparkSession, folder: str) -> DataFrame:
    """Find the minimal infrequent itemsets, which are the first that could become frequent."""
    baskets = load_ready_baskets(spark, folder)
    min_support = compute_ready_min_support(spark, folder)
    return flatten_itemsets(condensed.find_negative_border(baskets, min_support))


def pair_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lift and the phi coefficient for each pair of frequent items."""
    baskets = load_ready_baskets(spark, folder)
    n_baskets = count_ready_baskets(spark, folder)
    return rules.compute_pair_correlations(
        baskets, n_baskets, min_support_from_fraction(n_baskets, MIN_SHARE)
    )


def basket_pattern_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how typical each basket is based on the frequent itemsets it contains."""
    return summaries.compute_pattern_scores(
        load_ready_baskets(spark, folder), MIN_SHARE
    )


def itemset_cover_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select ten itemsets to maximize coverage of the baskets."""
    baskets = load_ready_baskets(spark, folder)
    min_support = compute_ready_min_support(spark, folder)
    return flatten_itemsets(summaries.greedy_cover(baskets, min_support, 10))
