"""Subgroup discovery: find minimal attribute combinations with an unusually high outcome rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    explode,
    explode_outer,
    lit,
    nullif,
    size,
)

from basketry.functions.itemsets import (
    canonical_itemset,
    item_combinations,
    itemset_size,
)
from basketry.functions.thresholds import meets_min_fraction
from basketry.scaling.checkpoints import materialize_with_metrics, materialize_with_size
from basketry.scaling.joins import lookup_join


def format_attribute(name: str, value: Column) -> Column:
    """Format an attribute as ``name=value``, or return null if the value is null or empty."""
    return concat(lit(f"{name}="), nullif(value.cast("string"), lit("")))


def mine_high_lift_patterns(
    cases: DataFrame, attribute_cols: Sequence[str], min_support: int, min_lift: float
) -> DataFrame:
    """Return ``(pattern, k, support, n_hits, lift)`` for minimal patterns meeting both thresholds.

    Each row of ``cases`` represents ``support`` cases, of which ``n_hits`` had the outcome, and has
    an array of values in each of ``attribute_cols``. A pattern has at most one value per attribute.
    Its lift is its hit rate divided by the overall hit rate. With no hits, the result is empty.
    """
    count_aggs = [F.sum(name).alias(name) for name in ("support", "n_hits")]
    combinations, metrics = materialize_with_metrics(
        cases.groupBy(*attribute_cols).agg(*count_aggs),
        n_cases=F.sum("support"),
        n_hits=F.sum("n_hits"),
    )
    wildcard = array(lit(None).cast("string"))
    for col_name in attribute_cols:
        combinations = combinations.withColumn(
            col_name, explode_outer(array_union(col_name, wildcard))
        )
    # Use decimals because the product of two counts can overflow a bigint.
    observed = col("n_hits").cast("decimal(38,0)") * metrics["n_cases"]
    expected = col("support").cast("decimal(38,0)") * metrics["n_hits"]
    qualifying = materialize_with_size(
        combinations.groupBy(canonical_itemset(array(*attribute_cols)).alias("pattern"))
        .agg(*count_aggs)
        .where(
            (size("pattern") > 0)
            & (col("support") >= min_support)
            & (col("n_hits") > 0)
        )
        .where(meets_min_fraction(observed, expected, min_lift))
    )
    subsets = concat(
        *(item_combinations("pattern", k + 1) for k in range(len(attribute_cols)))
    )
    proper_subsets = qualifying.rows.select("pattern", explode(subsets).alias("subset"))
    proper_subsets = proper_subsets.where(col("subset") != col("pattern"))
    qualifying_subsets = qualifying.select(col("pattern").alias("subset"))
    non_minimal = lookup_join(proper_subsets, qualifying_subsets, "subset", "left_semi")
    return qualifying.rows.join(non_minimal, "pattern", "left_anti").select(
        "pattern",
        itemset_size("pattern").alias("k"),
        "support",
        "n_hits",
        (observed.cast("double") / expected.cast("double")).alias("lift"),
    )
