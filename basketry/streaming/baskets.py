"""Baskets maintained incrementally from a stream of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    sort_array,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from basketry.functions.itemsets import canonical_itemset
from basketry.functions.times import MICROS_PER_HOUR, time_slot
from basketry.operators.baskets import filter_baskets
from basketry.operators.preparation import drop_null_ids
from basketry.scaling.checkpoints import materialize, materialize_with_size
from basketry.sources.stored import KeyedTable
from basketry.streaming.base import StreamJob, discard, has_batch


class ActiveBaskets(StreamJob):
    """Upserts the basket of every user who has more than ``more_than`` reviews."""

    def __init__(self, spark: SparkSession, path: str, more_than: int) -> None:
        super().__init__(spark, path, more_than=more_than)
        self.more_than = more_than
        schema = "user_id string, n_rows bigint, basket array<string>, last_reviewed_at timestamp"
        self.table = KeyedTable(spark, f"{path}/baskets", schema, ["user_id"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        baskets = (
            drop_null_ids(stream)
            .groupBy("user_id")
            .agg(
                count("*").alias("n_rows"),
                sort_array(collect_set("business_id")).alias("basket"),
                F.max("reviewed_at").alias("last_reviewed_at"),
            )
        )
        active_baskets = filter_baskets(baskets, self.more_than)
        return active_baskets.writeStream.outputMode("update").foreachBatch(self._apply)

    def read(self) -> DataFrame:
        return self.table.read()

    def _apply(self, updated_baskets: DataFrame, batch_id: int) -> None:
        self.table.upsert(updated_baskets, batch_id=batch_id)


class TripBaskets(StreamJob):
    """Maintains one basket per trip: a session of a user's reviews with no gap over ``gap_hours``.

    Spark's session windows need a watermark to emit results, but an arbitrarily late review may
    merge two trips. Each micro-batch is therefore merged into the stored trips of its users.
    """

    def __init__(self, spark: SparkSession, path: str, gap_hours: int) -> None:
        super().__init__(spark, path, gap_hours=gap_hours)
        self.gap_hours = gap_hours
        schema = (
            "user_id string, trip_start timestamp, trip_end timestamp, "
            "n_reviews bigint, basket array<string>"
        )
        key = ["user_id", "trip_start"]
        self.table = KeyedTable(
            spark, f"{path}/trips", schema, key, bucket_by=["user_id"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        reviews = drop_null_ids(stream).where(col("reviewed_at").isNotNull())
        return reviews.dropDuplicates(["review_id"]).writeStream.foreachBatch(
            self._apply
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _apply(self, reviews: DataFrame, batch_id: int) -> None:
        if has_batch(self.table, batch_id):
            discard(reviews)
            return
        # A user's reviews in one tumbling window of gap_hours always belong to the same trip.
        # Pre-aggregating them limits even the most active user to one row per window.
        partial_trips = materialize_with_size(
            reviews.groupBy(
                "user_id", time_slot("reviewed_at", self.gap_hours).alias("slot")
            )
            .agg(
                F.min("reviewed_at").alias("trip_start"),
                F.max("reviewed_at").alias("trip_end"),
                count("*").alias("n_reviews"),
                collect_set("business_id").alias("basket"),
            )
            .drop("slot")
        )
        stored_trips = self.table.read(partial_trips.select("user_id"))
        intervals = stored_trips.withColumn("old_start", col("trip_start"))
        trips = materialize(
            self._merge(
                intervals.unionByName(partial_trips.rows, allowMissingColumns=True)
            )
        )
        stale_start = explode(array_remove("old_starts", col("trip_start"))).alias(
            "trip_start"
        )
        self.table.upsert(
            trips, delete=trips.select("user_id", stale_start), batch_id=batch_id
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Merge each user's intervals at most ``gap_hours`` apart, and return the changed trips."""
        user_window = Window.partitionBy("user_id").orderBy("trip_start")
        prev_max_end = F.max("trip_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = unix_micros("trip_start") - unix_micros(prev_max_end)
        return (
            intervals.withColumn(
                "sets_out", gap_micros > self.gap_hours * MICROS_PER_HOUR
            )
            .withColumn("trip", count_if("sets_out").over(user_window))
            .groupBy("user_id", "trip")
            .agg(
                F.min("trip_start").alias("trip_start"),
                F.max("trip_end").alias("trip_end"),
                F.sum("n_reviews").alias("n_reviews"),
                canonical_itemset(flatten(collect_list("basket"))).alias("basket"),
                collect_list("old_start").alias("old_starts"),
                bool_or(col("old_start").isNull()).alias("changed"),
            )
            .where("changed")
        )
