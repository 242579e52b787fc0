"""Queries on business and user associations: rules, similarity and dense subgraphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketry.functions.thresholds import min_support_from_fraction
from basketry.functions.times import utc_midnight
from basketry.models.rules import RuleSet
from basketry.operators import graphs, rules, similarity
from basketry.operators.baskets import basket_count
from basketry.operators.growth import frequent_itemsets
from basketry.operators.itemsets import flatten_itemsets
from basketry.plans.inputs import (
    ACTIVE_ROW_THRESHOLD,
    MIN_SHARE,
    MIN_SUPPORT,
    load_ready_baskets,
    load_review_members,
)
from basketry.scaling.checkpoints import new_output_path

_MIN_CONFIDENCE = 0.5


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules between reviewed businesses with a confidence of at least 0.5."""
    review_rules = _train_review_rules(load_review_members(spark, folder)).rules
    return flatten_itemsets(review_rules.drop("base_rate"), "antecedent")


def productive_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the association rules with higher confidence than all of their generalizations."""
    members = load_review_members(spark, folder)
    itemsets = frequent_itemsets(members, MIN_SUPPORT)
    productive = rules.find_productive_rules(
        itemsets, basket_count(members), _MIN_CONFIDENCE
    )
    return flatten_itemsets(productive.drop("base_rate", "lift"), "antecedent")


def rule_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend up to three businesses per user based on association rules."""
    members = load_review_members(spark, folder)
    recommendations = _train_review_rules(members).recommend(members, 3)
    return recommendations.withColumnsRenamed(
        {"basket_id": "user_id", "item": "business_id"}
    )


def rule_holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save rules on prebuilt baskets from before 2024, then evaluate on later baskets."""
    records = load_ready_baskets(spark, folder)
    is_training = col("made_at") < utc_midnight("2024-01-01")
    training = records.where(is_training)
    test = records.where(~is_training)
    n_training = training.count()
    path = new_output_path(spark, "rules")
    min_support = min_support_from_fraction(n_training, MIN_SHARE)
    RuleSet.train(training, n_training, min_support, _MIN_CONFIDENCE).save(path)

    evaluation = (
        RuleSet.load(spark, path).evaluate(test).drop("support", "base_rate", "lift")
    )
    evaluation = evaluation.withColumnRenamed("confidence", "train_confidence")
    return flatten_itemsets(evaluation, "antecedent")


def related_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """For each business, return the five most similar ones with at least three users in common."""
    related = similarity.find_related_items(
        load_review_members(spark, folder), min_support=3, limit=5
    )
    return related.withColumnsRenamed({"item": "business_id", "related": "related_id"})


def similar_user_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Find user pairs with more than five businesses each and a Jaccard similarity of at least 0.5."""
    similar_pairs = similarity.find_similar_baskets(
        load_review_members(spark, folder), 0.5, more_than=ACTIVE_ROW_THRESHOLD
    )
    return similar_pairs.withColumnsRenamed(
        {"basket_a": "user_a", "basket_b": "user_b"}
    )


def business_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of businesses linked by at least five users and Jaccard >= 0.2."""
    edges = similarity.compute_item_similarities(
        load_review_members(spark, folder), min_support=5, min_jaccard=0.2
    )
    return graphs.find_connected_components(edges).withColumnRenamed(
        "item", "business_id"
    )


def dense_core(spark: SparkSession, folder: str) -> DataFrame:
    """Find the bipartite core with a minimum degree of four for users and eight for businesses."""
    users, businesses = graphs.find_dense_core(
        load_review_members(spark, folder), min_items=4, min_baskets=8
    )
    nodes = users.select(lit("user"), "*").union(
        businesses.select(lit("business"), "*")
    )
    return nodes.toDF("side", "id", "degree")


def _train_review_rules(members: DataFrame) -> RuleSet:
    return RuleSet.train(members, basket_count(members), MIN_SUPPORT, _MIN_CONFIDENCE)
