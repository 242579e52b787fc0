"""Joins that handle key skew on the large side."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from basketry import settings
from basketry.scaling.checkpoints import SizedTable, materialize_with_size

# Caps the broadcast list of hot keys. Any key past the cap has under 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
# Target number of sampled rows per salt bucket when estimating key counts.
_SAMPLED_ROWS_PER_SALT = 100
# A row that is being grouped takes about as much memory as this many basket items.
_CELLS_PER_ROW = 4


def lookup_join(
    facts: DataFrame,
    lookup: SizedTable | DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    n_facts: str | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, broadcasting it if small enough and otherwise salting hot keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``lookup`` has one row per
    key and a column with the approximate fact count for that key, pass its name as ``n_facts`` to
    avoid scanning ``facts`` for hot keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if isinstance(lookup, DataFrame):
        lookup = materialize_with_size(lookup)
    if lookup.fits_broadcast:
        return facts.join(broadcast(lookup.rows), keys, how)
    key_counts = (
        lookup.rows.select(*keys, n_facts) if n_facts else _estimated_loads(facts, keys)
    )
    return _salted_join(
        facts,
        lookup.rows,
        keys,
        how,
        _find_hot_keys(key_counts.toDF(*keys, "_n_facts")),
    )


def collect_chunked_lists(
    rows: DataFrame, key: str, value: Column | str, counts: DataFrame
) -> DataFrame:
    """Collect each key's values into ``(key, values)`` rows, splitting large lists into chunks.

    ``counts`` holds the number of rows per key in its ``count`` column.
    """
    max_items = settings.PACKED_ITEMS.of(rows.sparkSession)
    oversized_keys = counts.where(col("count") > max_items).select(key, "count")
    n_lists = coalesce(ceil(col("count") / max_items), lit(1))
    return (
        lookup_join(rows, oversized_keys, key, "left", n_facts="count")
        .groupBy(key, pmod(xxhash64(value), n_lists))
        .agg(collect_list(value).alias("values"))
        .select(key, "values")
    )


def apply_per_key(
    rows: DataFrame,
    key: str,
    step: Callable[[DataFrame], DataFrame],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Repartition once by ``key`` and apply ``step``, which must process each key independently.

    Fan-out and aggregation within a key then stay partition-local. Hot keys skip the repartition,
    so the step's own shuffles distribute them. ``key_counts`` holds each key and the number of rows
    the step generates for it; if omitted, input row counts are estimated from a sample.
    """
    key_counts = (
        _estimated_loads(rows, [key]) if key_counts is None else key_counts
    ).toDF(key, "_n_facts")
    hot_keys = _find_hot_keys(key_counts)
    n_rows = int(key_counts.agg(F.sum("_n_facts")).first()[0] or 0)
    n_tasks = settings.estimate_task_count(rows.sparkSession, n_rows * _CELLS_PER_ROW)
    if hot_keys.n_rows == 0:
        return step(rows.repartition(n_tasks, key))
    regular_rows, skewed_rows = (
        rows.join(broadcast(hot_keys.rows), key, how) for how in ("anti", "semi")
    )
    return step(regular_rows.repartition(n_tasks, key)).unionByName(step(skewed_rows))


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str, hot_keys: SizedTable
) -> DataFrame:
    """Run a shuffle join that distributes each hot key's facts across ``_n_salts`` salt buckets.

    Only ``lookup`` rows with hot keys are replicated. The salt hashes the row and its partition ID,
    which distributes even exact duplicates while staying deterministic across task retries.
    """
    if hot_keys.n_rows == 0:
        return facts.join(lookup, keys, how)
    n_salts = coalesce("_n_salts", lit(1))
    row_hash = xxhash64(*facts.columns, spark_partition_id())
    # Null join keys never match, so those rows can go to any partition.
    keys_not_null = reduce(and_, (col(key).isNotNull() for key in keys))
    salt = when(keys_not_null, pmod(row_hash, n_salts)).otherwise(row_hash)
    salted_facts = facts.join(broadcast(hot_keys.rows), keys, "left").select(
        *facts.columns, salt.alias("_salt")
    )
    replicated_lookup = lookup.join(broadcast(hot_keys.rows), keys, "left").select(
        *lookup.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(key_counts: DataFrame) -> SizedTable:
    """Return the keys that exceed the per-key row limit, with the number of salts each needs."""
    rows_per_key = settings.ROWS_PER_KEY.of(key_counts.sparkSession)
    return materialize_with_size(
        key_counts.where(col("_n_facts") > rows_per_key)
        .orderBy(desc("_n_facts"))
        .limit(_MAX_HOT_KEYS)
        .withColumn("_n_salts", ceil(col("_n_facts") / rows_per_key))
        .drop("_n_facts")
    )


def _estimated_loads(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate rows per key from a sample. This affects only load balancing, not join results."""
    fraction = min(
        1.0, _SAMPLED_ROWS_PER_SALT / settings.ROWS_PER_KEY.of(facts.sparkSession)
    )
    sample = facts.select(*keys).sample(fraction=fraction, seed=0)
    return sample.groupBy(*keys).agg(count("*") / fraction)
