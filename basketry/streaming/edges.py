"""Streaming preparation of one state's user-business pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from basketry.operators.preparation import filter_businesses, drop_null_ids
from basketry.scaling.checkpoints import materialize, materialize_with_size
from basketry.scaling.joins import lookup_join
from basketry.sources.edge_csv import EDGE_SCHEMA
from basketry.sources.stored import AppendTable
from basketry.streaming.base import StreamJob, discard, has_batch


class StateEdges(StreamJob):
    """Appends ``(review_id, user_id, business_id)`` once per review and listing in ``state``.

    A directory that is too large to broadcast is cut down to each batch's businesses before it is
    joined, and only the businesses that are hot in that batch are salted.
    """

    def __init__(
        self, spark: SparkSession, path: str, businesses: DataFrame, state: str
    ) -> None:
        super().__init__(spark, path, state=state)
        listings = filter_businesses(businesses, state).groupBy("business_id")
        self.listed = materialize_with_size(
            listings.agg(count("*").alias("n_listings"))
        )
        self.pairs = AppendTable(
            spark, f"{path}/pairs", f"review_id bigint, {EDGE_SCHEMA}"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        reviews = drop_null_ids(stream).select(*self.pairs.schema.names)
        if self.listed.fits_broadcast:
            # Filter early to keep other states' reviews out of the deduplication state store.
            reviews = lookup_join(reviews, self.listed, "business_id", "left_semi")
        return reviews.dropDuplicates(["review_id"]).writeStream.foreachBatch(
            self._apply
        )

    def read(self) -> DataFrame:
        return self.pairs.read()

    def _apply(self, reviews: DataFrame, batch_id: int) -> None:
        if has_batch(self.pairs, batch_id):
            discard(reviews)
            return
        listing_counts = self.listed
        if not listing_counts.fits_broadcast:
            reviews = materialize(reviews)
            review_counts = reviews.groupBy("business_id").agg(
                count("*").alias("n_reviews")
            )
            listing_counts = lookup_join(
                listing_counts.rows, review_counts, "business_id"
            )
        matched = lookup_join(
            reviews, listing_counts, "business_id", n_facts="n_reviews"
        )
        listing_index = explode(sequence(lit(1), "n_listings"))
        self.pairs.append(
            matched.withColumn("listing", listing_index), batch_id=batch_id
        )
