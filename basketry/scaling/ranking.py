"""Row numbering that avoids moving an entire table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from basketry.scaling.checkpoints import materialize


def add_global_row_number(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number in the given sort order.

    Rows are range-partitioned and sorted, then offset by the row count of all earlier partitions.
    """
    sorted_rows = materialize(
        rows.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # One row per partition, which bounds both the collected list and the broadcast.
    partition_stats = (
        sorted_rows.groupBy("_slice").agg(F.min("_serial"), count("*")).collect()
    )
    offset_records, position = [], 1
    for partition_id, first_row_id, n_rows in sorted(partition_stats):
        offset_records.append(
            {"_slice": partition_id, "_shift": position - first_row_id}
        )
        position += n_rows
    schema = pa.schema([("_slice", pa.int32()), ("_shift", pa.int64())])
    offsets = rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(offset_records, schema)
    )
    return sorted_rows.join(broadcast(offsets), "_slice").select(
        (col("_serial") + col("_shift")).alias("position"), *rows.columns
    )


def top_n_per_group(
    rows: DataFrame, group_key: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep each group's first ``limit`` rows and add their ``position``.

    Spark also applies the window group limit before the shuffle, which shrinks skewed groups early.
    """
    row_number = F.row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    return (
        rows.withColumn("position", row_number)
        .where(col("position") <= limit)
        .withColumn("position", col("position").cast("long"))
    )
