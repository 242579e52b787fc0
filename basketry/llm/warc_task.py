"""Executor-side helpers for reading and writing WARC 1.1 records (ISO 28500) chunk by chunk."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import count
from typing import BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_MAX_HEADER_BYTES = 1 << 24
_GZIP_WINDOW = 31


def _base32(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def payload_digest(payload: memoryview) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return _base32(hashlib.sha1(payload))


def read_payload_chunks(
    record: dict, read: Callable[[int], bytes], chunk_bytes: int
) -> Iterator[dict]:
    """Read a record's ``payload_bytes`` as chunk rows. An empty payload yields one empty chunk."""
    sha1 = hashlib.sha1()
    remaining = record["payload_bytes"]
    for chunk_no in count():
        read_size = min(remaining, chunk_bytes)
        data = read(read_size)
        if len(data) != read_size:
            raise ValueError(f"record {record['record_id']} is cut off")
        sha1.update(data)
        remaining -= read_size
        yield record | {
            "chunk_no": chunk_no,
            "is_last": remaining == 0,
            "running_digest": _base32(sha1),
            "data": data,
        }
        if remaining == 0:
            return


def write_record(
    chunks: Iterable[dict], archive: BinaryIO, date: str, compression_level: int
) -> None:
    """Append one record as its own gzip member, checking each chunk against its running digest."""
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WINDOW)
    sha1 = hashlib.sha1()
    for chunk_no, chunk in enumerate(chunks):
        if chunk_no == 0:
            archive.write(compressor.compress(_build_headers(chunk, date)))
        sha1.update(chunk["data"])
        if chunk["chunk_no"] != chunk_no or chunk["running_digest"] != _base32(sha1):
            raise ValueError(
                f"chunk {chunk_no} of {chunk['record_id']} is missing or damaged"
            )
        archive.write(compressor.compress(chunk["data"]))
    if not chunk["is_last"]:
        raise ValueError(f"the last chunk of {chunk['record_id']} is missing")
    archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _build_headers(record: dict, date: str) -> bytes:
    """Build the WARC and HTTP headers that precede the payload."""
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    is_revisit = record["record_type"] == "revisit"
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"] or "about:blank", _URL_PUNCTUATION),
        "WARC-Payload-Digest": record["payload_digest"]
        and f"sha1:{record['payload_digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record["refers_to"],
        "Page-ID": record["page_id"],
        "Content-Type": _HTTP_RESPONSE,
        "Content-Length": len(http_header) + record["payload_bytes"],
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n{http_header}".encode()


def read_records(archive: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunk rows of every record in a decompressed archive. Raise on a corrupt record."""
    while version_line := archive.readline(_MAX_HEADER_BYTES):
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version_line[:40]!r}")
        fields, _ = _read_header_fields(archive, _MAX_HEADER_BYTES)
        length = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            length -= _read_header_fields(archive, min(length, _MAX_HEADER_BYTES))[1]
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        record = {
            "record_id": fields["warc-record-id"],
            "record_type": fields["warc-type"],
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "url": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"),
            "payload_bytes": length,
            "payload_digest": digest if algorithm == "sha1" else None,
        }
        for chunk in read_payload_chunks(record, archive.read, chunk_bytes):
            yield chunk
        is_digest_valid = record["payload_digest"] in (None, chunk["running_digest"])
        if record["record_type"] != "revisit" and not is_digest_valid:
            raise ValueError(
                f"the payload of {record['record_id']} does not match its digest"
            )


def _read_header_fields(
    archive: BinaryIO, max_bytes: int
) -> tuple[dict[str, str], int]:
    """Parse headers up to the blank line. Return fields by lowercase name and the byte count."""
    fields, n_bytes = {}, 0
    while True:
        line = archive.readline(max_bytes - n_bytes)
        n_bytes += len(line)
        if not line.strip():
            return fields, n_bytes
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
