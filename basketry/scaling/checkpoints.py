"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import logging
import queue
import tempfile
import threading
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, when
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from basketry import settings
from basketry.sources import files

logger = logging.getLogger(__name__)

# Estimated bytes per value in a Spark row, excluding variable-length data.
_SLOT_BYTES = 16
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
# How long to wait for observed metrics before computing them in a separate job.
_REPORT_SECONDS = 30
# A table is tiny if it is this many times smaller than the broadcast limit.
_TINY = 64


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="basketry-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a report, model or table that should outlive the application.

    The path is under ``spark.basketry.outputDir`` if set, otherwise under the checkpoint directory.
    """
    base_dir = (
        spark.conf.get(settings.OUTPUT_DIR, None)
        or f"{get_checkpoint_dir(spark)}/basketry"
    )
    output_path = f"{base_dir}/{purpose}-{uuid.uuid4().hex}"
    logger.info("%s: %s", purpose, output_path)
    return output_path


def create_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for temporary data under the checkpoint directory.

    Its parent directory is created here and deleted when the application exits.
    """
    scratch_dir = f"{get_checkpoint_dir(spark)}/basketry/scratch-{uuid.uuid4().hex}"
    fs, path = files.resolve_hadoop_path(spark, scratch_dir)
    if not fs.exists(path) and fs.mkdirs(path):
        fs.deleteOnExit(path)
    return f"{scratch_dir}/data"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint ``rows`` and evaluate numeric aggregates over them in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    checkpointed = materialize(rows.observe(observation, *metric_exprs))
    metrics = (
        _await_observed_metrics(observation)
        or checkpointed.agg(*metric_exprs).first().asDict()
    )
    return checkpointed, {name: value or 0 for name, value in metrics.items()}


def _await_observed_metrics(observation: Observation) -> dict[str, int] | None:
    """Return the observed metrics, or None on timeout.

    Metrics are delivered by a listener event, which may be dropped under heavy load.
    ``Observation.get`` would then block indefinitely.
    """
    result_queue = queue.SimpleQueue()
    threading.Thread(
        target=lambda: result_queue.put(observation.get), daemon=True
    ).start()
    try:
        return result_queue.get(timeout=_REPORT_SECONDS)
    except queue.Empty:
        return None


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back.

    Loops use this instead of a checkpoint: a checkpoint inherits the size estimate of its plan,
    and estimates that are multiplied in every iteration soon stall the optimizer.
    """
    staging_path = create_scratch_path(rows.sparkSession)
    rows.write.parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_path)


@dataclass(frozen=True)
class SizedTable:
    """A checkpointed table together with its measured size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    headroom: int = 1

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the broadcast limit and the session allows broadcasts."""
        spark = self.rows.sparkSession
        broadcast_disabled = spark.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        return (
            not broadcast_disabled
            and self.n_bytes * self.headroom <= settings.BROADCAST_BYTES.of(spark)
        )

    def shuffled_unless_tiny(self) -> SizedTable:
        """Return a copy with a lower broadcast limit, for joins where broadcasting gains little."""
        return replace(self, headroom=_TINY)

    def select(self, *columns: Column | str) -> SizedTable:
        """Select or rename columns. The measured size remains an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column) -> SizedTable:
        """Filter rows by ``condition``. The measured size remains an upper bound."""
        return replace(self, rows=self.rows.where(condition))


def materialize_with_size(rows: DataFrame) -> SizedTable:
    """Checkpoint ``rows`` and record the row count and estimated size in bytes."""
    checkpointed, metrics = materialize_with_metrics(
        rows, n_rows=count("*"), n_bytes=F.sum(_estimate_row_bytes(rows))
    )
    return SizedTable(checkpointed, **metrics)


def measure_size(rows: DataFrame) -> SizedTable:
    """Measure an already checkpointed or stored table without copying it."""
    n_rows, n_bytes = rows.agg(count("*"), F.sum(_estimate_row_bytes(rows))).first()
    return SizedTable(rows, n_rows, n_bytes or 0)


def materialize_with_subset_size(
    rows: DataFrame, condition: Column, **aggregates: Column
) -> tuple[DataFrame, SizedTable, dict[str, int]]:
    """Checkpoint and aggregate ``rows``, and measure those matching ``condition``, in one pass."""
    n_bytes = F.sum(when(condition, _estimate_row_bytes(rows)))
    checkpointed, metrics = materialize_with_metrics(
        rows, n_rows=count_if(condition), n_bytes=n_bytes, **aggregates
    )
    subset = SizedTable(
        checkpointed.where(condition), metrics.pop("n_rows"), metrics.pop("n_bytes")
    )
    return checkpointed, subset, metrics


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Build an expression that conservatively estimates each row's in-memory size in bytes."""
    terms = [f"{_SLOT_BYTES * len(rows.schema)}L"]
    for field in rows.schema:
        data_type = field.dataType
        quoted_name = f"`{field.name}`"
        if isinstance(data_type, ArrayType):
            terms.append(f"zeroifnull(array_size({quoted_name})) * {_SLOT_BYTES}L")
            data_type = data_type.elementType
        if isinstance(data_type, _VARIABLE_LENGTH_TYPES):
            terms.append(f"zeroifnull(octet_length(string({quoted_name})))")
    return F.expr(" + ".join(terms))
