"""Streaming jobs that maintain exact support counts over reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    trunc,
)
from pyspark.sql.streaming import DataStreamWriter

from basketry import settings
from basketry.functions.itemsets import itemset_size
from basketry.functions.times import utc_date
from basketry.operators.baskets import basket_rows
from basketry.operators.containment import containment_join
from basketry.operators.preparation import drop_null_ids
from basketry.scaling.checkpoints import (
    SizedTable,
    materialize,
    materialize_with_size,
    materialize_with_subset_size,
)
from basketry.scaling.joins import lookup_join
from basketry.scaling.ranking import top_n_per_group
from basketry.sources.lines import fingerprint_rows
from basketry.sources.stored import Commit, KeyedTable
from basketry.streaming.base import StreamJob

_MEMBER_KEY = ["basket_id", "item"]
# A batch with this fraction of all completions is likely to affect most frequent itemsets.
_LARGE_SHARE = 1 / 8


class MonthlySupport(StreamJob):
    """Upserts review and distinct user counts per business and UTC calendar month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = "month_start date, business_id string, n_rows bigint, support bigint"
        self.table = KeyedTable(
            spark, f"{path}/counts", schema, ["month_start", "business_id"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        month = trunc(utc_date("reviewed_at"), "month").alias("month_start")
        reviews_df = drop_null_ids(stream).where(col("reviewed_at").isNotNull())
        visits_df = reviews_df.select(month, "business_id", "user_id")
        # Keep one state row per user, not a set of users per business, to avoid hot-key skew.
        first_visits_df = visits_df.dropDuplicates().withColumn("is_first", lit(True))
        counts_df = (
            visits_df.withColumn("is_first", lit(False))
            .unionByName(first_visits_df)
            .groupBy(*self.table.key)
            .agg(
                count_if(~col("is_first")).alias("n_rows"),
                count_if("is_first").alias("support"),
            )
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(self._apply)

    def read(self) -> DataFrame:
        return self.table.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id=batch_id)


class WatchlistAlerts(StreamJob):
    """Records watched itemsets completed by ``min_support`` users, and when they became frequent.

    A user completes an itemset as soon as they have reviewed every business in it. A micro-batch
    reprocesses only its own users, then the itemsets whose completions changed. A large batch
    recomputes all itemsets, because filtering costs more than it saves when most are affected.
    """

    def __init__(
        self, spark: SparkSession, path: str, watched: DataFrame, min_support: int
    ) -> None:
        self.watched = materialize(watched.select("itemset").distinct())
        fingerprint = fingerprint_rows(self.watched)
        super().__init__(spark, path, watched=fingerprint, min_support=min_support)
        self.min_support = min_support
        self.items = materialize_with_size(
            self.watched.select(explode("itemset").alias("item")).distinct()
        )
        self.visits = KeyedTable(
            spark,
            f"{path}/visits",
            "basket_id string, item string, first_at timestamp, batch_id bigint",
            _MEMBER_KEY,
            bucket_by=["basket_id"],
        )
        self.completions = KeyedTable(
            spark,
            f"{path}/completions",
            "itemset array<string>, basket_id string, completed_at timestamp",
            ["itemset", "basket_id"],
            bucket_by=["itemset"],
        )
        self.alerts = KeyedTable(
            spark,
            f"{path}/alerts",
            "itemset array<string>, k bigint, support bigint, frequent_since timestamp",
            ["itemset"],
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        visits_df = (
            basket_rows(stream, "user", keep=["reviewed_at"])
            .where(col("reviewed_at").isNotNull())
            .groupBy(*_MEMBER_KEY)
            .agg(F.min("reviewed_at").alias("first_at"))
        )
        return visits_df.writeStream.outputMode("update").foreachBatch(self._apply)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Every step writes absolute values, so replays are idempotent."""
        watched_visits_df = lookup_join(batch_df, self.items, "item", "left_semi")
        commit = self.visits.upsert(
            watched_visits_df.withColumn("batch_id", lit(batch_id))
        )
        users, max_visits = self._users(commit)
        completions_df = self._completions(users, max_visits, batch_id)
        commit = self.completions.upsert(completions_df, most_visits=max_visits)
        self.alerts.upsert(self._alerts_for(commit), batch_id=batch_id)

    def _users(self, commit: Commit) -> tuple[SizedTable, int]:
        """Return the upserted row ``count`` per user and an upper bound on any user's visits."""
        counts_df = self.visits.upserted(commit).groupBy("basket_id").count()
        _, users, metrics = materialize_with_subset_size(
            counts_df, lit(True), most=F.max("count")
        )
        last_commit = next(self.completions.log.newest_first(), None)
        prev_max_visits = (
            last_commit.get("most_visits", self.items.n_rows) if last_commit else 0
        )
        return users, min(prev_max_visits + metrics["most"], self.items.n_rows)

    def _completions(
        self, users: SizedTable, max_visits: int, batch_id: int
    ) -> DataFrame:
        """Return the completions for ``users`` that include a visit from this batch."""
        # Skip hot-key detection on the stored visits when no user can exceed the limit.
        no_hot_keys = max_visits <= settings.ROWS_PER_KEY.of(self.spark)
        visits_df = materialize(
            self.visits.read(users, "count" if no_hot_keys else None)
        )
        members_df = visits_df.select(
            *_MEMBER_KEY, struct("first_at", "batch_id").alias("value")
        )
        return (
            containment_join(members_df, self.watched, recurring=True)
            .where(array_contains("values.batch_id", batch_id))
            .withColumn("completed_at", array_max("values.first_at"))
        )

    def _alerts_for(self, commit: Commit) -> DataFrame:
        """Recompute the alerts that an upsert of completions may have affected."""
        changed_keys_df = None
        if self.completions.share_of(commit) < _LARGE_SHARE:
            changed_keys_df = (
                self.completions.upserted(commit).select("itemset").distinct()
            )
        completions_df = materialize(
            self.completions.read(changed_keys_df).drop("basket_id")
        )
        supports_df = completions_df.groupBy("itemset").agg(count("*").alias("support"))
        return (
            top_n_per_group(
                completions_df, "itemset", ["completed_at"], self.min_support
            )
            .where(col("position") == self.min_support)
            .join(supports_df, "itemset")
            .withColumns(
                {"k": itemset_size("itemset"), "frequent_since": col("completed_at")}
            )
        )
