"""Readers for the corpus tables, each stored at ``<folder>/<name>.parquet``.

=========  ========================================================
documents  ``doc_id``, ``text`` and any additional columns
labels     ``doc_id`` and ``quality`` (0 or 1), for some documents
benchmark  ``item_id``, ``text``: eval data for decontamination
pages      ``page_id``, ``url``, ``html``
=========  ========================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from basketry.sources.tables import table_path

QUALITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(table_path(folder, name))


def held_out(n_folds: int) -> Column:
    """Return a predicate for documents in the one fold of ``n_folds`` held out from training."""
    return crc32(col("doc_id").cast("string")) % n_folds == 1


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality labels, excluding the held-out fold."""
    return read_corpus_table(spark, folder, "labels").where(~held_out(QUALITY_FOLDS))
