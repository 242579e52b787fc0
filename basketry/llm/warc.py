"""Read and write web archives (WARC) as a table of record chunks.

Each row is one chunk of a record's payload, keyed by ``record_id`` and ``chunk_no``. Its
``running_digest`` is the SHA-1 of the payload up to the chunk's end, so the last row holds the full
payload's checksum. Shuffles, the writer and the reader only ever hold chunks, never a whole record.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    max_by,
    md5,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from basketry.llm.batches import slice_batches
from basketry.llm.rows import join_by_id, deduplicate_by_key
from basketry.llm.stores import resolve_uri, resolve_filesystem
from basketry.llm.warc_task import (
    read_payload_chunks,
    payload_digest,
    read_records,
    write_record,
)
from basketry.scaling.checkpoints import materialize
from basketry.scaling.joins import lookup_join
from basketry.sources import files

CHUNK_BYTES = 64 << 10

# ``payload_bytes`` is the size stored in the record itself, so it is 0 for a revisit. A revisit's
# ``payload_digest`` is that of the record it ``refers_to``.
CHUNKS_ARROW_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("chunk_no", pa.int64()),
        ("is_last", pa.bool_()),
        ("record_type", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("refers_to", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("running_digest", pa.string()),
        ("data", pa.binary()),
    ]
)

_BUFFER_BYTES = 2 << 20
_ROW_BYTES = 1 << 10


def build_page_chunks(
    pages: DataFrame, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Build the chunk table from ``(page_id, url, html)``, with one record per page.

    The payload is the UTF-8 encoded HTML, or empty if null. Among identical payloads of at least
    ``min_revisit_bytes``, the largest ``page_id`` becomes the response and the others become revisit
    records. Rows are deduplicated by id, null ids are dropped, and other columns are ignored.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be at least 1")
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    pages = pages.select(col("page_id").cast("long"), "url", payload)
    pages = deduplicate_by_key(pages, "page_id", "payload")
    records = join_by_id(
        pages, _find_revisits(pages, min_revisit_bytes), "page_id", "left"
    ).select(_record_id().alias("record_id"), "page_id", "url", "refers_to", "payload")

    def split_into_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for record, payload_scalar in zip(
                batch.drop_columns("payload").to_pylist(), batch["payload"]
            ):
                buffer = payload_scalar.as_buffer()
                is_revisit = record["refers_to"] is not None
                record["record_type"] = "revisit" if is_revisit else "response"
                record["payload_bytes"] = 0 if is_revisit else buffer.size
                record["payload_digest"] = payload_digest(memoryview(buffer))
                yield from read_payload_chunks(
                    record, pa.BufferReader(buffer).read, chunk_bytes
                )

    return records.mapInArrow(
        lambda batches: _to_record_batches(split_into_chunks(batches)),
        from_arrow_schema(CHUNKS_ARROW_SCHEMA),
    )


def _record_id() -> Column:
    """Build a deterministic, name-based UUID for a page, so task retries write the same records."""
    name = concat_ws(" ", "page_id", "url", xxhash64("payload"))
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(page_id, refers_to)`` for pages that duplicate a response's payload.

    Payloads are matched by SHA-256, since SHA-1 is vulnerable to collision attacks.
    """
    payload_hashes = materialize(
        pages.where(length("payload") >= min_bytes).select(
            "page_id",
            _record_id().alias("record_id"),
            unhex(sha2("payload", 256)).alias("key"),
        )
    )
    responses = payload_hashes.groupBy("key").agg(
        max_by("record_id", "page_id").alias("refers_to"), count("*").alias("n_pages")
    )
    duplicates = lookup_join(
        payload_hashes, responses.where("n_pages > 1"), "key", n_facts="n_pages"
    )
    return duplicates.where(col("record_id") != col("refers_to")).select(
        "page_id", "refers_to"
    )


def write_archives(
    chunks: DataFrame,
    path: str,
    date: datetime | None = None,
    file_bytes: int = 256 << 20,
    compression_level: int = 4,
) -> None:
    """Write a chunk table of responses and revisits as ``*.warc.gz`` files in a new directory.

    Files roll over once they reach ``file_bytes``. Each is written to a hidden temporary file and
    then renamed, so failed or retried tasks leave no partial or duplicate records. Executors access
    the directory through PyArrow filesystems. A null URL is written as ``about:blank``, and invalid
    URL characters are percent-encoded.
    """
    spark = chunks.sparkSession
    files.require_paths_absent(spark, path)
    hadoop_fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)
    uri = resolve_uri(spark, path)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, output_dir = resolve_filesystem(uri)
        rows = (
            row
            for batch in slice_batches(batches, "data", _BUFFER_BYTES)
            for row in batch.to_pylist()
        )
        records = (record for _, record in groupby(rows, itemgetter("record_id")))
        for file_index, first_record in enumerate(records):
            temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as archive:
                for record in chain([first_record], records):
                    write_record(record, archive, timestamp, compression_level)
                    if archive.tell() >= file_bytes:
                        break
            file_name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            )
            fs.move(temp_path, f"{output_dir}/{file_name}")
            yield pa.record_batch({"name": [file_name]})

    sorted_chunks = chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    sorted_chunks.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``*.warc`` and ``*.warc.gz`` files at ``path`` into a chunk table.

    Files are streamed on the executors. A truncated record or payload digest mismatch fails the job.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be at least 1")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            fs, file_path = resolve_filesystem(uri)
            with fs.open_input_stream(file_path, None) as stream:
                source = (
                    gzip.GzipFile(fileobj=stream)
                    if file_path.endswith(".gz")
                    else stream
                )
                yield from read_records(io.BufferedReader(source), chunk_bytes)

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    uris = reader.load(path).select(col("_metadata.file_path").alias("uri"))
    return uris.mapInArrow(
        lambda batches: _to_record_batches(read_partition(batches)),
        from_arrow_schema(CHUNKS_ARROW_SCHEMA),
    )


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url)`` per page.

    Size and digest describe the bytes stored in the chunks. A revisit inherits both from its
    response, and ``refers_to`` is that response's ``page_id``; all three are null if it is missing.
    """
    records = materialize(chunks.where("is_last").drop("data", "payload_digest"))
    digest = col("running_digest").alias("payload_digest")
    responses = records.where(col("record_type") == "response")
    targets = responses.select(
        col("record_id").alias("target"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
        digest,
    )
    revisits = records.where(col("record_type") == "revisit").select(
        "page_id", "record_type", "url", col("refers_to").alias("target")
    )
    null_refers_to = lit(None).cast("long").alias("refers_to")
    response_pages = responses.select(
        "page_id", "payload_bytes", digest, "record_type", null_refers_to, "url"
    )
    return response_pages.unionByName(
        lookup_join(revisits, targets, "target", "left").drop("target")
    )


def _to_record_batches(chunks: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for chunk in chunks:
        rows.append(chunk)
        n_bytes += len(chunk["data"]) + _ROW_BYTES
        if n_bytes >= _BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(rows, CHUNKS_ARROW_SCHEMA)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, CHUNKS_ARROW_SCHEMA)
