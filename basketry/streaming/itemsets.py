"""Streaming itemset mining over baskets with schema ``(basket_id, made_at, members)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    trunc,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from basketry.functions.thresholds import meets_min_fraction, min_support_from_fraction
from basketry.functions.times import utc_date
from basketry.operators.containment import candidate_support
from basketry.operators.growth import frequent_pairs
from basketry.operators.periods import mine_itemsets_per_period
from basketry.sources.stored import KeyedTable, PartitionedTable
from basketry.streaming.base import StreamJob, has_batch

# An itemset is tracked if its relative support reaches this fraction of min_share.
_TRACKING_THRESHOLD_RATIO = 0.75
_TRACKED_KEY = ["quarter_start", "itemset"]


class QuarterlyItemsets(StreamJob):
    """Incrementally maintains the frequent itemsets for each UTC calendar quarter.

    An itemset is frequent if it meets both ``min_support`` and ``min_share`` within the quarter.
    The job stores exact supports for itemsets that were frequent or nearly frequent when the
    quarter was last mined, and a support upper bound (``ceilings``) for all others. Each
    micro-batch updates both from its own rows. A quarter is re-mined, reading just its partition,
    only when the upper bound reaches the support threshold.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_support: int, min_share: float
    ) -> None:
        super().__init__(spark, path, min_support=min_support, min_share=min_share)
        self.min_support = min_support
        self.min_share = min_share
        self.baskets = PartitionedTable(
            spark,
            f"{path}/baskets",
            "quarter_start date, basket_id bigint, members array<string>",
            "quarter_start",
        )
        self.itemsets = PartitionedTable(
            spark,
            f"{path}/itemsets",
            "quarter_start date, itemset array<string>, k bigint, support bigint, n_baskets bigint",
            "quarter_start",
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_df = stream.where(col("made_at").isNotNull())
        baskets_df = valid_df.withColumn(
            "quarter_start", trunc(utc_date("made_at"), "quarter")
        )
        return baskets_df.writeStream.foreachBatch(self._apply)

    def read(self) -> DataFrame:
        support = col("support")
        meets_min_share = meets_min_fraction(support, col("n_baskets"), self.min_share)
        return self.itemsets.read().where(
            meets_min_share & (support >= self.min_support)
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(self.itemsets, batch_id):
            return
        if not has_batch(self.baskets, batch_id):
            self.baskets.append(batch_df, batch_id=batch_id)
        state = self.itemsets.log.latest("ceilings") or {"sizes": {}, "ceilings": {}}
        batch_counts = dict(batch_df.groupBy(_quarter_key()).count().collect())
        sizes = state["sizes"] | {
            quarter: state["sizes"].get(quarter, 0) + n
            for quarter, n in batch_counts.items()
        }
        tracked_counts = {
            quarter: n
            for quarter, n in batch_counts.items()
            if quarter in state["ceilings"]
        }
        upper_bounds = state["ceilings"] | {
            quarter: state["ceilings"][quarter] + delta
            for quarter, delta in self._untracked_gains(
                batch_df, tracked_counts
            ).items()
        }
        to_update = [
            quarter
            for quarter in tracked_counts
            if upper_bounds[quarter] < self._threshold(sizes[quarter])
        ]
        to_mine = [quarter for quarter in batch_counts if quarter not in to_update]

        itemsets_df = self.itemsets.read([])
        if to_update:
            itemsets_df = itemsets_df.unionByName(
                self._recounted(
                    batch_df, {quarter: sizes[quarter] for quarter in to_update}
                )
            )
        if to_mine:
            baskets_df = self.baskets.read(to_mine)
            tracking_share = self.min_share * _TRACKING_THRESHOLD_RATIO
            mined_df = mine_itemsets_per_period(
                baskets_df, "quarter_start", tracking_share, self.min_support
            )
            itemsets_df = itemsets_df.unionByName(mined_df)
            upper_bounds |= {
                quarter: self._threshold(sizes[quarter], _TRACKING_THRESHOLD_RATIO) - 1
                for quarter in to_mine
            }
        metadata = {"batch_id": batch_id, "sizes": sizes, "ceilings": upper_bounds}
        self.itemsets.replace_partitions(itemsets_df, list(batch_counts), **metadata)

    def _threshold(self, n_baskets: int, ratio: float = 1) -> int:
        return max(
            self.min_support,
            min_support_from_fraction(n_baskets, self.min_share * ratio),
        )

    def _untracked_gains(
        self, batch_df: DataFrame, batch_counts: dict[str, int]
    ) -> dict[str, int]:
        """Return a per-quarter upper bound on any untracked itemset's support in the batch."""
        max_deltas = {
            quarter: min(n, self._threshold(n) - 1)
            for quarter, n in batch_counts.items()
        }
        if to_mine := [
            quarter for quarter, n in batch_counts.items() if n >= self.min_support
        ]:
            baskets_df = batch_df.where(_quarter_key().isin(to_mine))
            frequent_df = mine_itemsets_per_period(
                baskets_df, "quarter_start", self.min_share, self.min_support
            )
            untracked_df = frequent_df.join(
                self.itemsets.read(to_mine), _TRACKED_KEY, "left_anti"
            )
            max_deltas |= dict(
                untracked_df.groupBy(_quarter_key()).agg(F.max("support")).collect()
            )
        return max_deltas

    def _recounted(self, batch_df: DataFrame, sizes: dict[str, int]) -> DataFrame:
        """Return the given quarters' tracked itemsets with the batch's support counts added."""
        tracked_df = self.itemsets.read(list(sizes))
        baskets_df = batch_df.where(_quarter_key().isin(list(sizes)))
        deltas_df = candidate_support(
            baskets_df, tracked_df.select("itemset").distinct(), ["quarter_start"]
        )
        size_by_quarter = map_from_arrays(lit(list(sizes)), lit(list(sizes.values())))
        joined_df = tracked_df.join(
            deltas_df.withColumnRenamed("support", "gain"), _TRACKED_KEY, "left"
        )
        support = col("support") + zeroifnull("gain")
        return joined_df.select(
            *_TRACKED_KEY,
            "k",
            support.alias("support"),
            size_by_quarter[_quarter_key()].alias("n_baskets"),
        )


def _quarter_key() -> Column:
    return col("quarter_start").cast("string")


class HeavyPairs(StreamJob):
    """Tracks heavy-hitter pairs, those in at least ``min_share`` of all baskets, in bounded space.

    Applies lossy counting (Manku and Motwani, VLDB 2002) per micro-batch. A pair is pruned when
    its support cannot exceed ``error`` times the number of baskets seen, which therefore also
    bounds the undercount of any estimate. There are no false negatives.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_share: float, error: float
    ) -> None:
        if not 0 < error <= min_share:
            raise ValueError(
                f"error must be positive and at most min_share, not {error}"
            )
        super().__init__(spark, path, min_share=min_share, error=error)
        self.min_share = min_share
        self.error = error
        schema = "item_a string, item_b string, est_support bigint, max_missed bigint, heavy boolean"
        self.summary = KeyedTable(
            spark, f"{path}/summary", schema, ["item_a", "item_b"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select("basket_id", "members").writeStream.foreachBatch(
            self._apply
        )

    def read(self) -> DataFrame:
        return (
            self.summary.read().where("heavy").select("item_a", "item_b", "est_support")
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(self.summary, batch_id):
            return
        last_commit = self.summary.log.latest("n_baskets")
        prev_n_baskets = last_commit["n_baskets"] if last_commit else 0
        n_baskets = prev_n_baskets + batch_df.count()
        prev_error_budget, error_budget = (
            min_support_from_fraction(n, self.error) - 1
            for n in (prev_n_baskets, n_baskets)
        )

        # Split the added error budget: half to skip the batch's rare pairs, half to prune state.
        max_skipped_support = (error_budget - prev_error_budget) // 2
        pairs_df = frequent_pairs(batch_df, max_skipped_support + 1)
        batch_error = when(col("support").isNull(), max_skipped_support).otherwise(0)
        merged_df = self.summary.read().join(pairs_df, self.summary.key, "full")
        merged_df = merged_df.withColumns(
            {
                "est_support": zeroifnull("est_support") + zeroifnull("support"),
                "max_missed": coalesce("max_missed", lit(prev_error_budget))
                + batch_error,
            }
        )
        upper_bound = col("est_support") + col("max_missed")
        is_heavy = upper_bound >= min_support_from_fraction(n_baskets, self.min_share)
        summary_df = merged_df.where(upper_bound > error_budget).withColumn(
            "heavy", is_heavy
        )
        self.summary.replace(summary_df, batch_id=batch_id, n_baskets=n_baskets)
