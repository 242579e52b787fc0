"""A distributed digest index, stored as a DataFrame with one cuckoo filter per row."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from basketry.llm.cuckoo import CuckooFilter
from basketry.scaling.checkpoints import materialize_with_metrics, materialize_with_size

_SHARDS_SCHEMA = "shard int, n_live long, tags binary, keys binary, counts binary"
_COUNTS_SCHEMA = "digest binary, n_copies long"
_COUNTS_ARROW_SCHEMA = pa.schema([("digest", pa.binary()), ("n_copies", pa.int64())])


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of 32-byte digests and their counts. Every update returns a new index.

    Methods take DataFrames with a binary ``digest`` column and ignore null digests. A shard resizes
    automatically when it overflows. If an update could push the average shard size above
    ``shard_digests``, the index is resharded first, so no task holds many more digests than that.
    """

    shards: DataFrame
    n_shards: int
    n_live: int
    shard_digests: int

    @classmethod
    def empty(cls, spark: SparkSession, shard_digests: int = 100_000) -> DigestIndex:
        """Create an empty index."""
        return cls(
            spark.createDataFrame([], _SHARDS_SCHEMA).limit(0), 1, 0, shard_digests
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, shard_digests: int = 100_000
    ) -> DigestIndex:
        """Load an index written by ``save``."""
        saved_shards = spark.read.schema(f"{_SHARDS_SCHEMA}, n_shards int").parquet(
            path
        )
        n_shards, n_live = saved_shards.agg(F.max("n_shards"), F.sum("n_live")).first()
        return cls(
            saved_shards.drop("n_shards"), n_shards or 1, n_live or 0, shard_digests
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory as Parquet."""
        self.shards.withColumn("n_shards", lit(self.n_shards)).write.parquet(path)

    def insert(self, digests: DataFrame) -> DigestIndex:
        """Increment each digest's count once per input row."""
        return self._changed(_preaggregate_digests(digests, 1))

    def delete(self, digests: DataFrame) -> DigestIndex:
        """Decrement each digest's count once per input row, ignoring digests not in the index."""
        return self._changed(_preaggregate_digests(digests, -1))

    def probe(self, digests: DataFrame) -> DataFrame:
        """Return ``(digest, n_copies)`` for the distinct ``digests`` present in the index."""
        return self._by_shard(_preaggregate_digests(digests, 1)).applyInArrow(
            _probe_shard, _COUNTS_SCHEMA
        )

    def live(self, min_copies: int = 1) -> DataFrame:
        """Return ``(digest, n_copies)`` for counts >= ``min_copies``. Over 1 means a duplicate."""
        return self.shards.mapInArrow(
            partial(_scan_stored_digests, min_copies=min_copies), _COUNTS_SCHEMA
        )

    def _changed(self, changes: DataFrame) -> DigestIndex:
        spark = changes.sparkSession
        materialized = materialize_with_size(changes)
        index, changes = self, materialized.rows
        required_shards = -(-(self.n_live + materialized.n_rows) // self.shard_digests)
        if required_shards > self.n_shards:
            index = DigestIndex(
                self.empty(spark).shards, 2 * required_shards, 0, self.shard_digests
            )
            changes = changes.unionByName(self.live())
        shards, metrics = materialize_with_metrics(
            index._by_shard(changes).applyInArrow(_update_shard, _SHARDS_SCHEMA),
            n_live=F.sum("n_live"),
        )
        return DigestIndex(
            shards, index.n_shards, metrics["n_live"], self.shard_digests
        )

    def _by_shard(self, counts: DataFrame):
        shard_id = pmod(xxhash64("digest"), lit(self.n_shards)).cast("int")
        counts_by_shard = counts.withColumn("shard", shard_id).groupBy("shard")
        return self.shards.groupBy("shard").cogroup(counts_by_shard)


def _preaggregate_digests(digests: DataFrame, sign: int) -> DataFrame:
    """Return signed ``(digest, n_copies)``, aggregated per batch so hot keys don't skew a shard."""

    def count_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = batch["digest"].value_counts().flatten()
            yield pa.record_batch(
                [values, sign * counts.to_numpy()], schema=_COUNTS_ARROW_SCHEMA
            )

    return digests.select("digest").dropna().mapInArrow(count_per_batch, _COUNTS_SCHEMA)


def _load_filter(stored: pa.Table | pa.RecordBatch) -> CuckooFilter:
    rows = stored.select(["tags", "keys", "counts"]).to_pylist()
    return CuckooFilter.restore(**rows[0]) if rows else CuckooFilter()


def _update_shard(
    key: tuple[pa.Scalar, ...], stored: pa.Table, changes: pa.Table
) -> pa.Table:
    cuckoo_filter = _load_filter(stored)
    # Apply inserts before deletes, because existing keys arrive as inserts during resharding.
    for batch in changes.sort_by([("n_copies", "descending")]).to_batches(10_000):
        for digest, delta in zip(
            batch["digest"].to_pylist(), batch["n_copies"].to_pylist()
        ):
            cuckoo_filter.change(digest, delta)
    state = pa.Table.from_pylist(
        [{"n_live": len(cuckoo_filter), **cuckoo_filter.state()}]
    )
    return state.add_column(0, "shard", pa.array([key[0].as_py()], pa.int32()))


def _probe_shard(stored: pa.Table, asked: pa.Table) -> pa.Table:
    cuckoo_filter = _load_filter(stored)
    counts = (
        (digest, cuckoo_filter.count(digest))
        for digest in asked["digest"].unique().to_pylist()
    )
    return pa.Table.from_batches([_filter_by_min_copies(counts, 1)])


def _scan_stored_digests(
    batches: Iterable[pa.RecordBatch], min_copies: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield _filter_by_min_copies(
                _load_filter(batch.slice(row_index, 1)).items(), min_copies
            )


def _filter_by_min_copies(
    counts: Iterable[tuple[bytes, int]], min_copies: int
) -> pa.RecordBatch:
    filtered_counts = {digest: count for digest, count in counts if count >= min_copies}
    return pa.record_batch(
        [list(filtered_counts), list(filtered_counts.values())],
        schema=_COUNTS_ARROW_SCHEMA,
    )
