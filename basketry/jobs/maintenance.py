"""Incremental table maintenance. Every job is idempotent and writes a single commit."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    max_by,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from basketry.operators.preparation import (
    EDGE_COLUMNS,
    join_reviews,
    count_listings,
    project_edges,
    drop_null_ids,
)
from basketry.scaling.checkpoints import materialize, materialize_with_size
from basketry.sources import files
from basketry.sources.edge_csv import EDGE_SCHEMA, EdgeReader, read_edges_csv
from basketry.sources.itemset_files import ITEMSET_SCHEMA
from basketry.sources.json_lines import parse_review_lines
from basketry.sources.stored import KeyedTable, PartitionedTable

logger = logging.getLogger(__name__)


class EdgeCounts(KeyedTable):
    """Table of source row and source file counts per user-business pair."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, f"{EDGE_SCHEMA}, n_rows bigint, n_files bigint", EDGE_COLUMNS
        )

    def load(
        self,
        inbox: str,
        file_names: Sequence[str] | None = None,
        read: EdgeReader = read_edges_csv,
    ) -> list[str]:
        """Load new CSVs among ``file_names`` (default: all) in ``inbox`` and return their names.

        A directory of part files counts as one file. File names are committed atomically with
        their counts, so a file is never double-counted or partially loaded.
        """
        input_files = (
            files.list_names(self.spark, inbox) if file_names is None else file_names
        )
        loaded_files = {
            name for commit in self.log.history() for name in commit.get("files", [])
        }
        new_files = sorted(set(input_files) - loaded_files)
        if not new_files:
            return new_files

        path = regexp_replace("file_path", "^[^/]*(//[^/]*)?", "")
        source_file = substring_index(
            path, "/", files.get_path_depth(self.spark, inbox) + 2
        )
        edges = read(self.spark, [f"{inbox}/{name}" for name in new_files])
        counts = edges.groupBy(*self.key).agg(
            count("*").alias("n_rows"), count_distinct(source_file).alias("n_files")
        )
        self.increment(counts, files=new_files)
        return new_files


def load_edge_files(
    spark: SparkSession,
    inbox: str,
    table_path: str,
    *,
    read: EdgeReader = read_edges_csv,
) -> None:
    """Incrementally load new files from ``inbox`` into the counts table at ``table_path``."""
    new_files = EdgeCounts(spark, table_path).load(inbox, read=read)
    logger.info("loaded %d new files from %s", len(new_files), inbox)


class ReviewStore(KeyedTable):
    """Table with one row per review, holding the columns used to build baskets."""

    _VALUES = ("user_id", "business_id", "stars")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, f"review_id bigint, {EDGE_SCHEMA}, stars int", ["review_id"]
        )

    def store_archive(self, reviews: DataFrame) -> None:
        """Overwrite the table, assuming rows that share a ``review_id`` are exact duplicates."""
        self.replace(reviews.select("review_id", *self._VALUES).distinct())

    def apply_delivery(self, lines: DataFrame, quarantine_path: str) -> DataFrame:
        """Upsert ``(line_id, line)`` JSON lines; return the changed reviews with their ``action``.

        The last line for a review overwrites all its values, including with nulls. Lines without
        a valid ``review_id`` are quarantined.
        """
        is_invalid = col("review_id").isNull()
        parsed = parse_review_lines(lines).withColumn(
            "line", when(is_invalid, col("line"))
        )
        parsed = materialize(parsed.drop("reviewed_at"))
        parsed.where(is_invalid).select(*lines.columns, "status").write.parquet(
            quarantine_path
        )

        values = struct(*self._VALUES)
        action = when(col("stored").isNull(), "inserted").otherwise("updated")
        latest = max_by(values, "line_id").alias("delivered")
        incoming = materialize_with_size(
            parsed.where(~is_invalid).groupBy("review_id").agg(latest)
        )
        existing = self.read(incoming).select("review_id", values.alias("stored"))
        changes = materialize(
            incoming.rows.join(existing, "review_id", "left")
            .where(~col("delivered").eqNullSafe(col("stored")))
            .select("review_id", "delivered.*", action.alias("action"))
        )
        self.upsert(changes)
        return changes


class StatePairs(KeyedTable):
    """Table of one state's user-business pairs; ``n_rows`` is review count times listing count."""

    def __init__(self, spark: SparkSession, path: str, state: str) -> None:
        super().__init__(spark, path, f"{EDGE_SCHEMA}, n_rows bigint", EDGE_COLUMNS)
        self.state = state

    def rebuild(self, reviews: DataFrame, businesses: DataFrame) -> None:
        """Recompute all pairs and overwrite the table."""
        listing_counts = count_listings(businesses, self.state).where(
            col("n_listings") > 0
        )
        pairs = _count_reviews_per_pair(reviews, listing_counts)
        self.replace(pairs.withColumn("n_rows", col("times") * col("n_listings")))

    def refresh(
        self, reviews: DataFrame, old_snapshot: DataFrame, new_snapshot: DataFrame
    ) -> DataFrame:
        """Apply the changes between two business snapshots and return the changed pairs.

        Only the reviews of businesses whose listing count changed are shuffled and written.
        """
        new_counts = count_listings(new_snapshot, self.state).toDF(
            "business_id", "n_new"
        )
        changed_businesses = (
            count_listings(old_snapshot, self.state)
            .toDF("business_id", "n_old")
            .join(new_counts, "business_id", "full")
            .fillna(0)
            .where(col("n_old") != col("n_new"))
        )
        is_deleted = col("new_rows") == 0
        action = (
            when(col("old_rows") == 0, "insert")
            .when(is_deleted, "delete")
            .otherwise("update")
        )
        changes = materialize(
            _count_reviews_per_pair(reviews, changed_businesses)
            .select(
                *self.key,
                (col("times") * col("n_old")).alias("old_rows"),
                (col("times") * col("n_new")).alias("new_rows"),
            )
            .withColumn("action", action)
        )
        upserts = changes.where(~is_deleted).withColumnRenamed("new_rows", "n_rows")
        self.upsert(upserts, delete=changes.where(is_deleted))
        return changes


class EdgesByState(PartitionedTable):
    """Table of user-business pairs, including duplicates, partitioned by state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, f"{EDGE_SCHEMA}, state string", "state")

    def rebuild(
        self,
        reviews: DataFrame,
        businesses: DataFrame,
        states: Sequence[str] | None = None,
    ) -> None:
        """Rebuild the whole table, or overwrite only the partitions for ``states`` if given."""
        listings = businesses.where(col("state") != "").select("business_id", "state")
        edges = drop_null_ids(project_edges(reviews))
        if states is None:
            self.replace(join_reviews(listings, edges))
        else:
            selected_listings = listings.where(col("state").isin(list(states)))
            self.replace_partitions(join_reviews(selected_listings, edges), states)


class ItemsetTable(KeyedTable):
    """Table of frequent itemsets and their support counts for the current baskets."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, ITEMSET_SCHEMA, ["itemset"])

    def refresh(self, itemsets: DataFrame) -> DataFrame:
        """Merge the changes from a new mining result; return every itemset with its ``action``.

        ``old_support`` is null for inserts and ``new_support`` is null for deletes.
        """
        old_support = col("old_support")
        new_support = col("new_support")
        action = (
            when(old_support.isNull(), "insert")
            .when(new_support.isNull(), "delete")
            .when(old_support == new_support, "keep")
            .otherwise("update")
        )
        incoming = itemsets.withColumnRenamed("support", "new_support")
        existing = self.read().withColumnRenamed("support", "old_support")
        merged = materialize(existing.join(incoming, ["itemset", "k"], "full"))
        merged = merged.withColumn("action", action)
        upserts = merged.where(col("action").isin("insert", "update")).withColumn(
            "support", new_support
        )
        self.upsert(upserts, delete=merged.where(new_support.isNull()))
        return merged


def _count_reviews_per_pair(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Count reviews per user-business pair as ``times``. ``businesses`` must have unique ids."""
    matched = join_reviews(businesses, drop_null_ids(project_edges(reviews)))
    return matched.groupBy("user_id", *businesses.columns).agg(
        count("*").alias("times")
    )
