"""An item-to-item recommender based on co-occurrence within baskets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    sequence,
    stack,
    struct,
    when,
)

from basketry.operators.baskets import count_items_per_basket
from basketry.operators.counting import count_item_supports
from basketry.operators.growth import frequent_pairs
from basketry.scaling.checkpoints import materialize, materialize_with_size
from basketry.scaling.concurrency import run_concurrently
from basketry.scaling.joins import apply_per_key, lookup_join, collect_chunked_lists
from basketry.scaling.ranking import top_n_per_group, add_global_row_number

_NEIGHBOURS_SCHEMA = "item string, suggestion string, affinity double"
_POPULARITY_SCHEMA = "item string, rank bigint"


@dataclass(frozen=True)
class Recommender:
    """A model of each item's ``neighbours``, with a ``popularity`` ranking as a fallback."""

    neighbours: DataFrame
    popularity: DataFrame

    @classmethod
    def train(
        cls,
        members: DataFrame,
        min_affinity: float = 0.1,
        min_support: int = 3,
        shrinkage: int = 5,
    ) -> Recommender:
        """Train the model on ``(basket_id, item)`` rows.

        Affinity is the fraction of an item's baskets that also contain the suggestion.
        ``shrinkage`` is added to the denominator to avoid overconfidence in rare items. A very
        popular item co-occurs with everything but is a weak predictor, so ``min_affinity`` prunes
        most of its neighbours.
        """
        both_directions = stack(
            lit(2), "item_a", "support_a", "item_b", "item_b", "support_b", "item_a"
        )
        affinity = col("support") / (col("n_baskets") + shrinkage)
        pairs, ranked_items = run_concurrently(
            members.sparkSession,
            lambda: frequent_pairs(members, min_support),
            lambda: add_global_row_number(
                count_item_supports(members), desc("support"), "item"
            ),
        )
        neighbours = (
            pairs.select(
                both_directions.alias("item", "n_baskets", "suggestion"), "support"
            )
            .select("item", "suggestion", affinity.alias("affinity"))
            .where(col("affinity") >= min_affinity)
        )
        return cls(
            neighbours, ranked_items.select("item", col("position").alias("rank"))
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        run_concurrently(
            self.neighbours.sparkSession,
            lambda: self.neighbours.write.parquet(f"{path}/neighbours"),
            lambda: self.popularity.write.parquet(f"{path}/popularity"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Recommender:
        """Read a model written by :meth:`save`."""
        return cls(
            spark.read.schema(_NEIGHBOURS_SCHEMA).parquet(f"{path}/neighbours"),
            spark.read.schema(_POPULARITY_SCHEMA).parquet(f"{path}/popularity"),
        )

    def recommend(
        self, members: DataFrame, limit: int, baseline: DataFrame | None = None
    ) -> DataFrame:
        """Return ``(basket_id, position, item, score)`` for each basket's top ``limit`` new items.

        The score is the sum of squared affinities from the basket's items, so one strong affinity
        outweighs many weak ones. Short lists are padded with popular items, which get a negative
        score. Pass the result of :meth:`most_popular` as ``baseline`` to avoid recomputing it.
        """
        baseline = self.most_popular(members, limit) if baseline is None else baseline
        neighbour_counts = materialize(self.neighbours.groupBy("item").count())
        neighbour = struct(col("suggestion").alias("item"), "affinity")
        neighbour_lists = materialize_with_size(
            collect_chunked_lists(self.neighbours, "item", neighbour, neighbour_counts)
        )

        def rank_candidates(df: DataFrame) -> DataFrame:
            self_entry = array(
                struct("item", lit(None).cast("double").alias("affinity"))
            )
            candidates = inline(coalesce(concat(self_entry, "values"), self_entry))
            in_basket = col("affinity").isNull() & col("fallback").isNull()
            score = coalesce(F.round(F.sum(F.pow("affinity", 2)), 9), F.max("fallback"))
            scored = (
                df.select("basket_id", "fallback", candidates)
                .groupBy("basket_id", "item")
                .agg(score.alias("score"), count_if(in_basket).alias("n_held"))
            )
            return _top_recommendations(scored.where(col("n_held") == 0), limit)

        # Union basket items and their neighbour lists with the fallbacks to share a single shuffle.
        fallbacks = baseline.select("basket_id", "item", col("score").alias("fallback"))
        scoring_input = lookup_join(
            members, neighbour_lists, "item", "left"
        ).unionByName(fallbacks, True)
        rows_per_item = 1 + (neighbour_counts.agg(avg("count")).first()[0] or 0)
        row_estimates = count_items_per_basket(members).select(
            "basket_id", col("n_items") * rows_per_item + limit
        )
        return apply_per_key(scoring_input, "basket_id", rank_candidates, row_estimates)

    def most_popular(self, members: DataFrame, limit: int) -> DataFrame:
        """Return the most popular items not in each basket, as a baseline with the same schema."""
        # Each result is within ``limit`` ranks of the top, or of a top-ranked item in the basket.
        basket_sizes = materialize_with_size(count_items_per_basket(members))
        max_basket_size = basket_sizes.rows.agg(F.max("n_items")).first()[0] or 0
        popularity = materialize_with_size(
            self.popularity.where(col("rank") <= max_basket_size + limit)
        )
        ranked_members = lookup_join(
            lookup_join(members, popularity, "item"),
            basket_sizes,
            "basket_id",
            n_facts="n_items",
        )
        is_near_top = col("rank") < col("n_items") + limit
        excluded_ranks = ranked_members.where(is_near_top).select("basket_id", "rank")
        start_ranks = materialize(
            excluded_ranks.union(basket_sizes.rows.select("basket_id", lit(0)))
        )

        def rank_candidates(df: DataFrame) -> DataFrame:
            rank_range = posexplode(sequence("rank", col("rank") + limit))
            candidate_ranks = (
                df.select("basket_id", rank_range.alias("distance", "rank"))
                .groupBy("basket_id", "rank")
                .agg(F.min("distance").alias("distance"))
                .where(col("distance") > 0)
            )
            score = -col("rank").cast("double")
            return _top_recommendations(
                lookup_join(candidate_ranks, popularity, "rank").withColumn(
                    "score", score
                ),
                limit,
            )

        row_estimates = start_ranks.groupBy("basket_id").agg(count("*") * (limit + 1))
        return apply_per_key(start_ranks, "basket_id", rank_candidates, row_estimates)


def split_leave_last_out(
    rows: DataFrame, order_col: str, more_than: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``(basket_id, item, order_col)`` rows into training members and held-out members.

    For each basket with over ``more_than`` items, hold out the item whose first occurrence
    (minimum ``order_col``) is latest.
    """

    def flag_last_item(df: DataFrame) -> DataFrame:
        members = df.groupBy("basket_id", "item").agg(F.min(order_col).alias("entered"))
        sort_key = struct("entered", "item")
        last_key = when(count("*") > more_than, F.max(sort_key))
        last_items = members.groupBy("basket_id").agg(last_key.alias("last"))
        is_last = sort_key.eqNullSafe(col("last")).alias("is_last")
        return members.join(last_items, "basket_id").select(
            "basket_id", "item", is_last
        )

    flagged = materialize(
        apply_per_key(
            rows.select("basket_id", "item", order_col), "basket_id", flag_last_item
        )
    )
    training = flagged.where(~col("is_last")).drop("is_last")
    return training, materialize(flagged.where("is_last").drop("is_last"))


def compute_hit_rates(held_out: DataFrame, **recommendations: DataFrame) -> DataFrame:
    """Return ``(method, n_baskets, hits, hit_rate)`` for each named table of recommendations."""
    outcomes = held_out
    for method, recommended in recommendations.items():
        hit_flags = recommended.select("basket_id", "item", lit(1).alias(method))
        outcomes = outcomes.join(hit_flags, ["basket_id", "item"], "left")
    return (
        outcomes.unpivot("basket_id", list(recommendations), "method", "hit")
        .groupBy("method")
        .agg(count("*").alias("n_baskets"), count("hit").alias("hits"))
        .withColumn("hit_rate", col("hits") / col("n_baskets"))
    )


def _top_recommendations(scored: DataFrame, limit: int) -> DataFrame:
    top_items = top_n_per_group(scored, "basket_id", [desc("score"), "item"], limit)
    return top_items.select("basket_id", "position", "item", "score")
