"""Size thresholds for choosing between a simple plan and one built for very large or skewed data.

Each threshold is a regular Spark setting. It affects speed and memory use but never changes an
exact result. Randomized operations may return a different, equally valid sample.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Output directory for the reports, models and tables written by the built-in queries.
OUTPUT_DIR = "spark.basketry.outputDir"


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A table is broadcast only if its measured size is at most this many bytes.
BROADCAST_BYTES = IntSetting("spark.basketry.broadcastBytes", 64 << 20)

# In a shuffle join, a key with more rows than this is salted across several tasks.
ROWS_PER_KEY = IntSetting("spark.basketry.rowsPerKey", 100_000)

# A basket with more items than this is "wide": it stays one row per item and is never an array.
PACKED_ITEMS = IntSetting("spark.basketry.packedItems", 512)

# The number of basket items that one task processes in memory at a time.
TASK_CELLS = IntSetting("spark.basketry.taskCells", 4_000_000)

# The number of buckets for a new keyed table. 0 means one per core.
TABLE_BUCKETS = IntSetting("spark.basketry.tableBuckets", 0)


def estimate_task_count(spark: SparkSession, n_items: int) -> int:
    """Estimate the task count for ``n_items`` basket items, with at least one task per core."""
    return max(spark.sparkContext.defaultParallelism, n_items // TASK_CELLS.of(spark))
