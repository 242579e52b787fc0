"""Segments of similar baskets, learned by k-means on sparse 0/1 vectors."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    sort_array,
    struct,
)

from basketry.scaling.checkpoints import materialize, materialize_with_size
from basketry.scaling.ranking import top_n_per_group

_MIN_PARTITIONS = 8
_BYTES_PER_PARTITION = 128 << 20


def train_segments(
    baskets: DataFrame, n_segments: int, max_passes: int = 10, seed: int = 1
) -> PipelineModel:
    """Learn up to ``n_segments`` segments from one or more baskets, each given as an ``itemset``.

    Every item has a dimension of its own, so the model holds the catalogue of items and one number
    per item and segment. Its size does not depend on the number of baskets.
    """
    # Equal baskets are merged. A layout that depends only on the data makes the seeded start, and
    # so the segments, the same in every run and on every cluster.
    distinct = materialize_with_size(
        baskets.groupBy("itemset").agg(count("*").alias("weight"))
    )
    n_partitions = max(_MIN_PARTITIONS, distinct.n_bytes // _BYTES_PER_PARTITION)
    laid_out = distinct.rows.repartition(n_partitions, "itemset").sortWithinPartitions(
        "itemset"
    )

    catalogue = distinct.rows.select(explode("itemset").alias("item")).distinct()
    items = sorted(catalogue.toArrow()["item"].to_pylist())
    vectors = CountVectorizerModel.from_vocabulary(
        items, "itemset", "features", binary=True
    )
    # MLlib's other solver fails when there are fewer different baskets than segments.
    means = KMeans(
        k=n_segments, maxIter=max_passes, seed=seed, solver="row", weightCol="weight"
    )
    stages = [vectors, means.setPredictionCol("segment")]
    return Pipeline(stages=stages).fit(materialize(laid_out))


def assign_segments(model: PipelineModel, baskets: DataFrame) -> DataFrame:
    """Add the ``segment`` whose centre is nearest to each basket."""
    return model.transform(baskets).select(
        *baskets.columns, col("segment").cast("long")
    )


def describe_segments(assigned: DataFrame, n_items: int) -> DataFrame:
    """``(segment, n_baskets, common_items)``, listing a segment's ``n_items`` most common items."""
    counts = assigned.select("segment", explode("itemset").alias("item"))
    counts = counts.groupBy("segment", "item").count()
    in_order = sort_array(collect_list(struct("position", "item")))
    common = (
        top_n_per_group(counts, "segment", [desc("count"), "item"], n_items)
        .groupBy("segment")
        .agg(in_order["item"].alias("common_items"))
    )
    return (
        assigned.groupBy("segment")
        .agg(count("*").alias("n_baskets"))
        .join(common, "segment")
    )
