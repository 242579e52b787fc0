"""An association rule model that is trained once and applied to new baskets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketry.operators.growth import frequent_itemsets
from basketry.operators.rules import apply_rules, association_rules, evaluate_rules

_RULES_SCHEMA = (
    "antecedent array<string>, consequent string, support bigint, "
    "confidence double, base_rate double, lift double"
)


@dataclass(frozen=True)
class RuleSet:
    """A table of ``rules``, as returned by :func:`basketry.association_rules`."""

    rules: DataFrame

    @classmethod
    def train(
        cls, members: DataFrame, n_baskets: int, min_support: int, min_confidence: float
    ) -> RuleSet:
        """Mine rules from the ``n_baskets`` baskets and keep those that meet ``min_confidence``."""
        itemsets = frequent_itemsets(members, min_support)
        return cls(association_rules(itemsets, n_baskets, min_confidence))

    def save(self, path: str) -> None:
        """Write the rules to a new directory."""
        self.rules.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RuleSet:
        """Read rules written by :meth:`save`."""
        return cls(spark.read.schema(_RULES_SCHEMA).parquet(path))

    def recommend(self, members: DataFrame, limit: int) -> DataFrame:
        """Return the top ``limit`` recommendations for each basket, ranked by confidence."""
        return apply_rules(members, self.rules, limit)

    def evaluate(self, members: DataFrame) -> DataFrame:
        """Return each rule with how often it applies and how often it holds in these baskets."""
        return evaluate_rules(members, self.rules)
