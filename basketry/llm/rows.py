"""DataFrame helpers shared by the text processing operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from basketry.llm.batches import slice_batches
from basketry.scaling.checkpoints import SizedTable, materialize_with_size

# Bytes of text converted to Python objects at a time.
_SLICE_BYTES = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def limit_batch_size(spark: SparkSession) -> None:
    """Lower the maximum Arrow batch size, unless it is already configured for the session.

    A task holds several batches at once outside the JVM heap, and Spark's default allows a batch
    of documents to reach tens of megabytes.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, dropping null ids and replacing null text with an empty string."""
    limit_batch_size(documents.sparkSession)
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )
    return texts.where(col("doc_id").isNotNull())


def select_deduplicated_texts(documents: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and deduplicate by ``doc_id``."""
    return deduplicate_by_key(select_texts(documents))


def cast_text_to_binary(texts: DataFrame) -> DataFrame:
    """Cast the ``text`` column to UTF-8 bytes."""
    return texts.withColumn("text", col("text").cast("binary"))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop null keys and keep the row with the greatest ``order_col`` value for each ``key``.

    Only the keys are shuffled to detect duplicates, and only the duplicate rows to resolve them.
    """
    df = df.where(col(key).isNotNull())
    duplicate_keys = materialize_with_size(
        df.select(key).groupBy(key).count().where("count > 1").select(key)
    )
    if duplicate_keys.n_rows == 0:
        return df
    row_struct = struct("*")
    deduplicated = (
        _match_ids(df, key, duplicate_keys, "left_semi")
        .groupBy(key)
        .agg(max_by(row_struct, struct(order_col, to_json(row_struct))).alias("row"))
    )
    return _match_ids(df, key, duplicate_keys, "left_anti").union(
        deduplicated.select("row.*")
    )


def exclude_ids(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is null or in ``excluded_ids``, preserving all columns."""
    documents = documents.where(col("doc_id").isNotNull())
    return _match_ids(
        documents,
        "doc_id",
        materialize_with_size(excluded_ids.select("doc_id")),
        "left_anti",
    )


def join_by_id(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a key unique on both sides, broadcasting a small ``right`` to avoid shuffling ``left``."""
    return left.join(_broadcast_if_small(materialize_with_size(right)), key, how)


def _match_ids(df: DataFrame, key: str, ids: SizedTable, how: str) -> DataFrame:
    lookup = _broadcast_if_small(ids.select(col(key).alias("matched_id")))
    return df.join(lookup, df[key] == lookup["matched_id"], how)


def _broadcast_if_small(table: SizedTable) -> DataFrame:
    return broadcast(table.rows) if table.fits_broadcast else table.rows


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by hash, independently of partitioning and row order."""
    return df.orderBy(xxhash64(*df.columns)).limit(max_rows)


def map_texts(
    df: DataFrame, func: Callable[[Any], tuple], result_ddl: str, column: str = "text"
) -> DataFrame:
    """Replace ``column``, which must be non-null, with the ``result_ddl`` fields ``func`` maps it to."""
    limit_batch_size(df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_schema = df.drop(column).schema
    result_types = to_arrow_schema(result_schema).types
    passthrough_cols = passthrough_schema.names
    output_cols = passthrough_schema.names + result_schema.names

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, _SLICE_BYTES):
            results = zip(*map(func, batch[column].to_pylist()))
            arrays = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(results, result_types)
            ]
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *arrays], names=output_cols
            )

    return df.mapInArrow(
        map_batches, StructType(passthrough_schema.fields + result_schema.fields)
    )
