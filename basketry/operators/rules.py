"""Generate, apply and evaluate association rules, and compute item pair correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    coalesce,
    col,
    concat,
    desc,
    explode,
    greatest,
    least,
    lit,
    signum,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from basketry.functions.itemsets import item_combinations
from basketry.functions.thresholds import meets_min_fraction
from basketry.operators.containment import candidate_support, containment_join
from basketry.operators.growth import encode_frequent, find_frequent_code_pairs
from basketry.operators.itemsets import generate_all_pairs
from basketry.scaling.checkpoints import materialize, materialize_with_size
from basketry.scaling.joins import lookup_join
from basketry.scaling.ranking import top_n_per_group


def association_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float
) -> DataFrame:
    """Generate association rules from the complete set of frequent itemsets.

    Returns ``(antecedent, consequent, support, confidence, base_rate, lift)``, where the consequent
    is a single item. Confidence is the fraction of baskets with the antecedent that also contain
    the consequent, base rate is the consequent's relative support, and lift is their ratio.
    """
    supports = materialize_with_size(itemsets.select("itemset", "k", "support"))
    candidate_rules = (
        supports.rows.where(col("k") > 1)
        .select("itemset", "support", explode("itemset").alias("consequent"))
        .withColumn("antecedent", array_remove("itemset", col("consequent")))
    )
    antecedents = supports.select(
        col("itemset").alias("antecedent"), col("support").alias("antecedent_support")
    )
    consequents = supports.where(col("k") == 1).select(
        col("itemset")[0].alias("consequent"),
        col("support").alias("consequent_support"),
    )
    confident_rules = lookup_join(candidate_rules, antecedents, "antecedent").where(
        meets_min_fraction(col("support"), col("antecedent_support"), min_confidence)
    )
    confidence = col("support") / col("antecedent_support")
    return lookup_join(confident_rules, consequents, "consequent").select(
        "antecedent",
        "consequent",
        "support",
        confidence.alias("confidence"),
        (col("consequent_support") / n_baskets).alias("base_rate"),
        (confidence * n_baskets / col("consequent_support")).alias("lift"),
    )


def find_productive_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float
) -> DataFrame:
    """Return the rules with higher confidence than every sub-rule with the same consequent.

    Adds ``improvement`` (Bayardo, Agrawal and Gunopulos, ICDE 1999): the confidence gain over the
    best rule from any proper subset of the antecedent, including the empty set. Most other rules
    are redundant, only adding a popular item to a simpler rule.
    """
    all_rules = materialize_with_size(
        association_rules(itemsets, n_baskets, min_confidence=0)
    )
    confident_rules = all_rules.rows.where(col("confidence") >= min_confidence)
    max_antecedent_size = confident_rules.agg(F.max(size("antecedent"))).first()[0] or 1
    subsets = concat(
        *(item_combinations("antecedent", k + 1) for k in range(max_antecedent_size))
    )
    subrules = all_rules.select(
        col("antecedent").alias("part"), "consequent", col("confidence").alias("rival")
    )
    # A rule is not compared with itself, so reuse that row for the empty antecedent (the base rate).
    is_full_antecedent = col("part") == col("antecedent")
    subrule_confidence = when(is_full_antecedent, col("base_rate")).otherwise(
        col("rival")
    )
    return (
        lookup_join(
            confident_rules.withColumn("part", explode(subsets)),
            subrules,
            ["part", "consequent"],
        )
        .groupBy(*confident_rules.columns)
        .agg(F.min(col("confidence") - subrule_confidence).alias("improvement"))
        .where(col("improvement") > 0)
    )


def apply_rules(members: DataFrame, rules: DataFrame, limit: int) -> DataFrame:
    """Recommend the top items not yet in each basket, as ``(basket_id, position, item, confidence)``."""
    rule_itemsets = rules.select(
        col("antecedent").alias("itemset"), "consequent", "confidence"
    )
    recommendations = (
        containment_join(members, materialize(rule_itemsets))
        .groupBy("basket_id", col("consequent").alias("item"))
        .agg(F.max("confidence").alias("confidence"))
        .join(members, ["basket_id", "item"], "left_anti")
    )
    top_items = top_n_per_group(
        recommendations, "basket_id", [desc("confidence"), "item"], limit
    )
    return top_items.select("basket_id", "position", "item", "confidence")


def evaluate_rules(members: DataFrame, rules: DataFrame) -> DataFrame:
    """Score rules on test baskets, adding ``test_matches``, ``test_hits`` and ``test_confidence``."""
    full_itemset = sort_array(array_append("antecedent", col("consequent")))
    candidates = rules.select(
        explode(array("antecedent", full_itemset)).alias("itemset")
    ).distinct()
    supports = materialize_with_size(candidate_support(members, candidates))
    scored = rules
    for itemset, count_column in (
        (col("antecedent"), "test_matches"),
        (full_itemset, "test_hits"),
    ):
        counts = supports.select("itemset", col("support").alias(count_column))
        scored = lookup_join(
            scored.withColumn("itemset", itemset), counts, "itemset", "left"
        )
        scored = scored.drop("itemset").fillna(0, [count_column])
    return scored.withColumn("test_confidence", try_divide("test_hits", "test_matches"))


def compute_pair_correlations(
    members: DataFrame, n_baskets: int, min_support: int
) -> DataFrame:
    """Return ``(item_a, item_b, support, lift, phi)`` for every pair of frequent items.

    Pairs that never co-occur are included with support 0.
    """
    baskets = encode_frequent(members, min_support)
    co_occurrences = find_frequent_code_pairs(baskets.with_key("min_support", lit(1)))
    pairs = generate_all_pairs(baskets.dictionary.rows).withColumns(
        {"head": least("code_a", "code_b"), "partner": greatest("code_a", "code_b")}
    )
    pair_support = coalesce("support", lit(0))
    a = col("support_a").cast("double")
    b = col("support_b").cast("double")
    n = float(n_baskets)
    phi = try_divide(pair_support * n - a * b, sqrt((a * (n - a)) * (b * (n - b))))
    return pairs.join(co_occurrences, ["head", "partner"], "left").select(
        "item_a",
        "item_b",
        pair_support.alias("support"),
        (pair_support * n / (a * b)).alias("lift"),
        when(F.abs(phi) > 1, signum(phi)).otherwise(phi).alias("phi"),
    )
