"""Write and read WARC 1.1 archives compressed with a Zstandard dictionary.

Each `.warc.zst` file starts with a skippable frame containing a dictionary trained on the file's
first records. Each record is compressed as a separate frame, so it can be fetched by offset while
still benefiting from the markup and headers that pages share. Payloads are deduplicated: duplicate
pages get a revisit record that references the original response.
"""

from __future__ import annotations

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.folders import resolve_job_folder
from martwright.llm import files
from martwright.llm.tasks import SLICE_BYTES, bounded_slices, stage
from martwright.operators.joins import lookup_join

RECORD_SCHEMA = """
    page_id bigint, url string, record_type string, refers_to bigint, payload binary,
    payload_bytes bigint, payload_digest string, file string"""

_MANIFEST_SCHEMA = "file string, records bigint, bytes bigint"

# Constants defined by the WARC standard and its Zstandard proposal.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_RECORD_END = b"\r\n\r\n"

_PLACEHOLDER_URL = "about:blank"
_DICTIONARY_BYTES = 64 << 10
_TRAINING_BYTES = 2 << 20
_TRAINING_SAMPLE_BYTES = 16 << 10
_MIN_TRAINING_SAMPLES = 16


def write_archives(
    pages: DataFrame,
    location: str | None = None,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    level: int = 3,
) -> str:
    """Write `pages` (page_id, url, html) as WARC files to an empty folder and return its path.

    Each row becomes one record whose payload is the UTF-8 html, or empty if html is null. Among
    pages with identical payloads of at least `min_revisit_bytes`, the smallest id is written as the
    response and the rest as revisits. Null ids sort last, and rows tied for the smallest id are all
    responses. A null or empty URL is written as `about:blank`; whitespace, control and non-ASCII
    characters in URLs are percent-encoded. Files roll over once they reach `file_bytes`. Empty
    input produces no archive files.
    """
    folder = resolve_job_folder(pages.sparkSession, location)
    payload = coalesce("html", lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    # SHA-1 is the usual WARC digest but is open to collision attacks, so deduplicate on SHA-256.
    rows = rows.withColumn("content", unhex(sha2("payload", 256)))
    originals = stage(
        rows.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    refers_to = when(~col("original").eqNullSafe(col("page_id")), col("original"))
    records = lookup_join(rows, originals, ["content"]).select(
        "page_id", "url", "payload", refers_to.alias("refers_to")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(_write_partition, folder, date, file_bytes, level)
    files.write_folder(records, folder, write_fn, _MANIFEST_SCHEMA)
    return folder


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read the page records written by `write_archives` into a DataFrame with `RECORD_SCHEMA`.

    Revisit records have a null payload but keep the original's size and base32 SHA-1. A corrupt
    frame, a missing record or a payload digest mismatch fails the job.
    """
    folder = resolve_job_folder(spark, location)
    read_fn = partial(
        _read_partition, folder, to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    )
    manifest = files.read_manifest(spark, folder, _MANIFEST_SCHEMA)
    return files.read_files(manifest, read_fn, RECORD_SCHEMA)


def _write_partition(
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[part] for batch in batches for part in bounded_slices(batch["payload"])
    )
    records = (
        _encode_page_record(date, **page)
        for pages in slices
        for page in pages.to_pylist()
    )
    for file_index in count():
        if not (
            training_records := _take_batch(
                records, min(_TRAINING_BYTES, file_bytes), len
            )
        ):
            return
        file_name = files.part_file_name(file_index, ".warc.zst")
        dictionary = _train_dictionary(training_records, level)
        compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
        with files.created(f"{folder}/{file_name}") as stream:
            bytes_written = stream.write(_encode_dictionary_frame(dictionary))
            bytes_written += stream.write(
                compressor.compress(_encode_warcinfo_record(date, file_name))
            )
            records_written = 0
            for record in chain(training_records, records):
                bytes_written += stream.write(compressor.compress(record))
                records_written += 1
                if bytes_written >= file_bytes and records_written >= len(
                    training_records
                ):
                    break
        yield pa.record_batch(
            {
                "file": [file_name],
                "records": [records_written],
                "bytes": [bytes_written],
            }
        )


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary on record chunks, repeating them if the trainer needs more samples."""
    samples = [
        record[start : start + _TRAINING_SAMPLE_BYTES]
        for record in records
        for start in range(0, min(len(record), _TRAINING_BYTES), _TRAINING_SAMPLE_BYTES)
    ]
    dict_size = min(_DICTIONARY_BYTES, max(1024, sum(map(len, samples)) // 16))
    samples *= 1 + _MIN_TRAINING_SAMPLES // len(samples)
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, split_point=1.0, level=level
    )


def _encode_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return _FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(compressed)) + compressed


def _encode_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = _payload_digest(payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _PLACEHOLDER_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = _encode_header("HTTP/1.1 200 OK", http_fields)
    if refers_to is None:
        return _encode_record(fields, http_header + payload)
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = _record_id(date, refers_to, digest)
    fields["WARC-Refers-To-Page-ID"] = refers_to
    return _encode_record(fields, http_header)


def _encode_warcinfo_record(date: str, file_name: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        fields, b"software: martwright\r\nformat: WARC File Format 1.1\r\n"
    )


def _encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        _encode_header(_VERSION, {**fields, "Content-Length": len(block)})
        + block
        + _RECORD_END
    )


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _record_id(*parts: object) -> str:
    """Build a deterministic record id, so retries reproduce it and revisits can reference it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_partition(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        remaining = entry["records"]
        with files.open_input_file(f"{folder}/{entry['file']}") as archive:
            pages = _iter_page_records(_open_decompressed(archive), entry["file"])
            while rows := _take_batch(
                pages, SLICE_BYTES, lambda page: page["payload_bytes"] + 256
            ):
                remaining -= len(rows)
                yield pa.RecordBatch.from_pylist(rows, schema)
        if remaining:
            raise ValueError(f"{entry['file']} lacks {remaining} of its records.")


def _open_decompressed(archive: pa.NativeFile) -> BinaryIO:
    magic, size = _FRAME_HEADER.unpack(archive.read(_FRAME_HEADER.size))
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("The archive does not start with a dictionary frame.")
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(archive.read(size)))
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        archive, read_across_frames=True
    )
    return io.BufferedReader(reader)


def _iter_page_records(stream: BinaryIO, file_name: str) -> Iterator[dict[str, object]]:
    while fields := _read_header(stream):
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(f"A record of {file_name} is cut short.")
        if fields["WARC-Type"] == "warcinfo":
            continue
        size = int(_read_header(block)["Content-Length"])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = block.read() if fields["WARC-Type"] == "response" else None
        if payload is not None and (len(payload), _payload_digest(payload)) != (
            size,
            digest,
        ):
            raise ValueError(f"A payload in {file_name} does not match its digest.")
        page_id = fields.get("WARC-Page-ID")
        refers_to = fields.get("WARC-Refers-To-Page-ID")
        yield {
            "page_id": page_id and int(page_id),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to and int(refers_to),
            "payload": payload,
            "payload_bytes": size,
            "payload_digest": digest,
            "file": file_name,
        }


def _read_header(stream: BinaryIO) -> dict[str, str]:
    """Skip the first line and parse fields up to the blank line. Return an empty dict at EOF."""
    stream.readline()
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return dict(line.decode().split(": ", 1) for line in lines)


def _take_batch(
    items: Iterable, byte_budget: int, size_fn: Callable[[Any], int]
) -> list:
    """Consume items until their total size reaches `byte_budget`."""
    batch = []
    for item in items:
        batch.append(item)
        byte_budget -= size_fn(item)
        if byte_budget <= 0:
            break
    return batch
