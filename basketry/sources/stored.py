"""Crash-safe Parquet tables that jobs update incrementally.

Each change is written to its own directory and takes effect once a numbered log entry in
``_commits`` references it. Readers never see an incomplete write, a job can read the table that it
is updating, and no files are deleted. Each table must have only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    desc,
    lit,
    map_from_arrays,
    max_by,
    md5,
    pmod,
    row_number,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from basketry import settings
from basketry.scaling.checkpoints import SizedTable, materialize_with_size
from basketry.scaling.joins import lookup_join
from basketry.sources import files

# A commit's metadata, together with its "version" and "folder".
Commit = dict[str, Any]


class InputChangedError(ValueError):
    """Raised when a run is resumed with different inputs or parameters than it started with."""


class CommitLog:
    """A log of the committed directories under ``path`` and their metadata."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._known: dict[int, Commit] = {}
        self._n_commits: int | None = None

    def newest_first(self) -> Iterator[Commit]:
        """Yield commits from newest to oldest, reading log entries lazily."""
        for version in reversed(range(self._count())):
            if version not in self._known:
                text = files.read_small_file(self.spark, self._entry(version))
                self._known[version] = json.loads(text)
            yield self._known[version]

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return list(self.newest_first())[::-1]

    def latest(self, metadata_key: str) -> Commit | None:
        """Return the latest commit that contains ``metadata_key``, if any."""
        return next(
            (commit for commit in self.newest_first() if metadata_key in commit), None
        )

    def location(self, commit: Commit) -> str:
        """Return the path of a commit's data directory."""
        return f"{self.path}/{commit['folder']}"

    def commit(
        self,
        write_fn: Callable[[str], object],
        prefix: str = "commit=",
        **metadata: Any,
    ) -> Commit:
        """Call ``write_fn`` to write a new directory, then commit it with ``metadata``."""
        version = self._count()
        commit = {
            **metadata,
            "version": version,
            "folder": f"{prefix}{version}-{uuid.uuid4().hex}",
        }
        write_fn(self.location(commit))
        files.publish_small_file(self.spark, self._entry(version), json.dumps(commit))
        return commit

    def once(
        self, stage: str, inputs: dict[str, Any], write_fn: Callable[[str], object]
    ) -> str:
        """Return the output path of ``stage`` for ``inputs``, writing it if not yet committed."""
        for commit in self.history():
            if commit.get("stage") == stage and commit["inputs"] == inputs:
                return self.location(commit)
        return self.location(
            self.commit(write_fn, f"{stage}-", stage=stage, inputs=inputs)
        )

    def pin(self, inputs: dict[str, Any]) -> None:
        """Record the inputs for this path, or validate them against those already recorded."""
        inputs_path = f"{self.path}/_inputs.json"
        if not files.exists(self.spark, inputs_path):
            files.publish_small_file(self.spark, inputs_path, json.dumps(inputs))
        elif (
            recorded := json.loads(files.read_small_file(self.spark, inputs_path))
        ) != inputs:
            raise InputChangedError(
                f"{self.path} was made from {recorded}, not from {inputs}"
            )

    def _count(self) -> int:
        if self._n_commits is None:
            self._n_commits = len(files.list_names(self.spark, f"{self.path}/_commits"))
        while files.exists(self.spark, self._entry(self._n_commits)):
            self._n_commits += 1
        return self._n_commits

    def _entry(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"


class StoredTable:
    """A table made of one full commit and the partial commits after it."""

    # Above this many partial commits, the table is compacted into a single full commit.
    max_partial_commits = 256

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.log = CommitLog(spark, path)
        self.schema = StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        """Return the current snapshot. Later commits do not change the returned DataFrame."""
        return self._scan(self._live_commits()).select(*self.schema.names)

    def replace(self, rows: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with ``rows``."""
        self.log.commit(
            self._writer(self._conform(rows)).parquet, full=True, **metadata
        )

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories that retention may remove between runs."""
        live_dirs = {
            commit["folder"].partition("/")[0] for commit in self._live_commits()
        }
        names = files.list_names(self.spark, self.log.path)
        return [f"{self.log.path}/{name}" for name in names if name not in live_dirs]

    def _add(self, rows: DataFrame, **metadata: Any) -> Commit:
        if len(self._live_commits()) > self.max_partial_commits:
            self.replace(self.read())
        return self.log.commit(self._writer(rows).parquet, full=False, **metadata)

    def _live_commits(self) -> list[Commit]:
        commits = []
        for commit in self.log.newest_first():
            commits.append(commit)
            if commit["full"]:
                break
        return commits[::-1]

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _scan(self, commits: Sequence[Commit], *extra_fields: StructField) -> DataFrame:
        """Read the commits' rows, tagging each with the ``_version`` that wrote it."""
        schema = StructType(
            [*self.schema, *extra_fields, StructField("commit", StringType())]
        )
        if commits:
            reader = self.spark.read.schema(schema).option("basePath", self.log.path)
            rows = reader.parquet(*map(self.log.location, commits))
        else:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            rows = self.spark.range(1).where(lit(False)).select(*null_cols)
        return rows.withColumn(
            "_version", substring_index("commit", "-", 1).cast("int")
        )


class AppendTable(StoredTable):
    """A table that supports atomic batch appends."""

    def append(self, rows: DataFrame, **metadata: Any) -> None:
        """Append ``rows`` to the table."""
        self._add(self._conform(rows), **metadata)


class PartitionedTable(AppendTable):
    """A table partitioned by one column, whose partitions can be overwritten independently."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: str
    ) -> None:
        super().__init__(spark, path, schema)
        self.partition_by = partition_by
        self._folder = f"{partition_by}_key"

    def read(self, values: Sequence[Any] | None = None) -> DataFrame:
        """Return the current snapshot, pruned to the partitions in ``values`` if given."""
        commits = self._live_commits()
        rows = self._scan(commits, StructField(self._folder, StringType()))
        if values is not None:
            selected = array(
                *(_partition_folder_name(lit(str(value))) for value in values)
            )
            rows = rows.where(
                array_contains(selected.cast("array<string>"), col(self._folder))
            )
        overwrite_versions = {
            value: c["version"] for c in commits for value in c.get("replaces", [])
        }
        if overwrite_versions:
            names = array(
                *(_partition_folder_name(lit(value)) for value in overwrite_versions)
            )
            min_versions = map_from_arrays(
                names, lit(list(overwrite_versions.values()))
            )
            rows = rows.where(
                col("_version") >= zeroifnull(min_versions[col(self._folder)])
            )
        return rows.select(*self.schema.names)

    def replace_partitions(
        self, rows: DataFrame, values: Sequence[Any], **metadata: Any
    ) -> None:
        """Overwrite only the partitions in ``values`` with ``rows``."""
        self.append(rows, replaces=[str(value) for value in values], **metadata)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        dir_name = _partition_folder_name(col(self.partition_by).cast("string"))
        return rows.withColumn(self._folder, dir_name).write.partitionBy(self._folder)


class KeyedTable(StoredTable):
    """A table with one row per non-null key, hash-bucketed on ``bucket_by``.

    ``bucket_by`` is the subset of key columns used for lookups, and defaults to the full key. An
    upsert writes only the changed rows, and a lookup or compaction reads only the relevant buckets.
    """

    # Partial commits are merged on every read of a bucket, so the compaction threshold is lower.
    max_partial_commits = 16

    _DELETED = StructField("_deleted", BooleanType())
    _BUCKET = "key_bucket"
    # Broadcast the keys if that avoids shuffling data at least this many times their size.
    _BROADCAST_GAIN = 64

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        bucket_by: Sequence[str] | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.bucket_by = list(bucket_by or key)

    def read(
        self,
        matching: SizedTable | DataFrame | None = None,
        row_count_col: str | None = None,
    ) -> DataFrame:
        """Return the current snapshot, filtered to the keys in ``matching`` if given.

        ``matching`` must contain the ``bucket_by`` columns and may contain other key columns. If it
        has a column estimating how many stored rows each of its rows matches, pass that name as
        ``row_count_col`` to avoid a scan for hot keys.
        """
        if matching is None or self.log.latest("n_buckets") is None:
            return self._merged(self._live_commits())
        matching = (
            materialize_with_size(matching)
            if isinstance(matching, DataFrame)
            else matching
        )
        return self._merged(*self._located(matching), row_count_col)

    def replace(self, rows: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with ``rows``, resetting the bucket count to that of a new table."""
        self._commit(
            self._conform(rows), self._n_buckets(anew=True), full=True, **metadata
        )

    def upsert(
        self, rows: DataFrame, delete: DataFrame | None = None, **metadata: Any
    ) -> Commit:
        """Atomically upsert ``rows`` and remove the keys in ``delete``, which must not overlap."""
        changes = self._conform(rows).withColumn("_deleted", lit(False))
        if delete is not None:
            tombstones = delete.select(*self.key, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._add(changes, **metadata)

    def increment(self, deltas: DataFrame, **metadata: Any) -> Commit:
        """Add ``deltas`` to the stored values for each key. New keys start at zero."""
        deltas = materialize_with_size(self._conform(deltas))
        commits, keys = self._located(deltas.select(*self.key))
        stored = self._scan(commits).select(*self.schema.names, "_version")
        if keys.fits_broadcast:
            stored = lookup_join(stored, keys, self.key, "left_semi")
        is_delta = col("_version").isNull()

        def compute_total(name: str) -> Column:
            delta = F.sum(when(is_delta, col(name)))
            previous = max_by(name, "_version")
            return coalesce(delta + previous, delta, previous).alias(name)

        # A single shuffle finds each key's latest values (null if deleted) and adds the deltas.
        totals = (
            compute_total(name) for name in self.schema.names if name not in self.key
        )
        grouped = deltas.rows.unionByName(stored, allowMissingColumns=True).groupBy(
            *self.key
        )
        rows = grouped.agg(*totals, bool_or(is_delta).alias("_stepped")).where(
            "_stepped"
        )
        return self.upsert(rows, **metadata)

    def unmerged(self) -> DataFrame:
        """Return all current rows plus some superseded ones, for key searches without a shuffle."""
        return self._scan(self._live_commits()).select(*self.schema.names)

    def upserted(self, commit: Commit) -> DataFrame:
        """Return the rows that one upsert inserted or updated."""
        return self._surviving(self._scan([commit], self._DELETED))

    def share_of(self, commit: Commit) -> float:
        """Return an upsert's size as a fraction of the table's, using only file metadata."""
        return (
            self._bytes([commit]) / self._bytes(self._live_commits())
            if commit["buckets"]
            else 0
        )

    def _bytes(self, commits: Iterable[Commit]) -> int:
        return sum(
            files.get_total_bytes(self.spark, self.log.location(commit))
            for commit in commits
        )

    def _add(self, rows: DataFrame, **metadata: Any) -> Commit:
        commit = self._commit(rows, self._n_buckets(), full=False, **metadata)
        live_commits = self._live_commits(commit["buckets"])
        n_partial = Counter(
            entry["bucket"] for entry in live_commits if not entry["full"]
        )
        if to_compact := [
            bucket for bucket, n in n_partial.items() if n > self.max_partial_commits
        ]:
            compacted = self._merged(self._live_commits(to_compact))
            self._commit(compacted, self._n_buckets(), full=True, replaces=to_compact)
        return commit

    def _commit(self, rows: DataFrame, n_buckets: int, **metadata: Any) -> Commit:
        """Write one directory per bucket, and record the written ``buckets`` in the commit."""
        bucketed = rows.withColumn(self._BUCKET, self._bucket(n_buckets))
        buckets = []

        def write_buckets(path: str) -> None:
            bucketed.hint("rebalance", self._BUCKET).write.partitionBy(
                self._BUCKET
            ).parquet(path)
            names = files.list_names(self.spark, path)
            buckets.extend(int(name.partition("=")[2]) for name in names)

        return self.log.commit(
            write_buckets, n_buckets=n_buckets, buckets=buckets, **metadata
        )

    def _live_commits(self, buckets: Iterable[int] | None = None) -> list[Commit]:
        """Return one entry per commit and bucket, back to each bucket's latest full commit."""
        entries = []
        pending_buckets = set(range(self._n_buckets()) if buckets is None else buckets)
        for commit in self.log.newest_first():
            for bucket in pending_buckets.intersection(commit["buckets"]):
                bucket_dir = f"{commit['folder']}/{self._BUCKET}={bucket}"
                entries.append(commit | {"bucket": bucket, "folder": bucket_dir})
            if commit["full"]:
                pending_buckets -= set(commit.get("replaces", pending_buckets))
            if not pending_buckets:
                break
        return entries

    def _located(self, keys: SizedTable) -> tuple[list[Commit], SizedTable]:
        """Return live commits for the keys' buckets, and the keys set to broadcast or shuffle."""
        buckets = keys.rows.select(self._bucket(self._n_buckets())).distinct().collect()
        commits = self._live_commits(bucket for (bucket,) in buckets)
        shuffled = keys.shuffled_unless_tiny()
        if shuffled.fits_broadcast == keys.fits_broadcast:
            return commits, keys
        return commits, (
            keys
            if keys.n_bytes * self._BROADCAST_GAIN <= self._bytes(commits)
            else shuffled
        )

    def _n_buckets(self, anew: bool = False) -> int:
        last_commit = None if anew else self.log.latest("n_buckets")
        default = (
            settings.TABLE_BUCKETS.of(self.spark)
            or self.spark.sparkContext.defaultParallelism
        )
        return last_commit["n_buckets"] if last_commit else default

    def _bucket(self, n_buckets: int) -> Column:
        bucket_cols = (
            col(name).cast(self.schema[name].dataType) for name in self.bucket_by
        )
        return pmod(xxhash64(*bucket_cols), lit(n_buckets))

    def _merged(
        self,
        commits: list[Commit],
        matching: SizedTable | None = None,
        row_count_col: str | None = None,
    ) -> DataFrame:
        partial_commits = [commit for commit in commits if not commit["full"]]
        base = self._scan([commit for commit in commits if commit["full"]]).select(
            *self.schema.names
        )
        changes = self._scan(partial_commits, self._DELETED)
        if matching is not None and commits:
            join_keys = [name for name in self.key if name in matching.rows.columns]
            if len(partial_commits) < len(commits):
                base = lookup_join(
                    base, matching, join_keys, "left_semi", row_count_col
                )
            if partial_commits:
                changes = lookup_join(
                    changes, matching, join_keys, "left_semi", row_count_col
                )

        unchanged = base.join(changes.select(*self.key), self.key, "left_anti")
        if len({commit["version"] for commit in partial_commits}) > 1:
            row_num = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("_version"))
            )
            changes = changes.withColumn("_age", row_num).where(col("_age") == 1)
        return self._surviving(changes).unionByName(unchanged)

    def _surviving(self, changes: DataFrame) -> DataFrame:
        return changes.where(~col("_deleted")).select(*self.schema.names)


def _partition_folder_name(value: Column) -> Column:
    """Return the value if it is an unambiguous name on every file system, or else its MD5 hash."""
    return when(value.rlike(r"\A[A-Z0-9-]{1,30}\z"), value).otherwise(md5(value))
