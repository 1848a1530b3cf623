"""Tests for WARC archive round trips and the file layout that other readers rely on."""

import base64
import hashlib
import re
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from martwright.llm import queries
from martwright.llm.tables import read_table
from martwright.llm.warc import read_archives, write_archives
from tests.llm.brute_force import nulls_last_key
from tests.llm.corpus import generate_text, read_stored_rows, add_conflicting_columns
from tests.support import assert_rows_equal, table


def create_pages_df(spark, rows):
    return add_conflicting_columns(
        table(spark, "page_id bigint, url string, html string", rows)
    )


def decompress_frames(archive: Path) -> list[tuple[int, bytes]]:
    """Decompress each frame after the dictionary independently; return (compressed size, record) pairs."""
    content = archive.read_bytes()
    magic, dict_size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + dict_size])
    )
    remaining, records = content[8 + dict_size :], []
    while remaining:
        header = zstandard.get_frame_parameters(remaining)
        assert header.has_checksum and header.dict_id == dictionary.dict_id() != 0
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        record = decompressor.decompress(remaining)
        assert len(record) == header.content_size
        records.append((len(remaining) - len(decompressor.unused_data), record))
        remaining = decompressor.unused_data
    return records


def test_query_lists_archived_pages(spark, corpus_dir):
    pages = read_stored_rows(corpus_dir, "pages", "page_id", "html")
    first_id_by_payload = {}
    expected = []
    for page_id, html in sorted(pages, key=lambda row: nulls_last_key(row[0])):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_reference))
    assert_rows_equal(queries.archive_pages(spark, corpus_dir), expected)


def test_payloads_round_trip_without_record_injection(spark, tmp_path):
    # Synthetic injection attempts: a page and a URL that mimic WARC syntax.
    forged_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_text = generate_text(0, 500_000)
    rows = [
        (1, "http://a/\r\nWARC-Type: é", forged_record),
        (0, None, long_text),
        (3, "http://b", long_text),
    ]
    rows += [(4, "", "tiny"), (5, "http://c", "tiny")]
    output_dir = write_archives(
        create_pages_df(spark, rows),
        str(tmp_path / "an archive"),
        min_revisit_bytes=5,
        file_bytes=1,
    )
    records_df = read_archives(spark, output_dir)
    assert records_df.select("file").distinct().count() == 5
    assert_rows_equal(
        records_df.select("page_id", "url", "refers_to", "payload"),
        [
            (1, "http://a/%0D%0AWARC-Type:%20%C3%A9", None, forged_record.encode()),
            (0, "about:blank", None, long_text.encode()),
            (3, "http://b", 0, None),
            (4, "about:blank", None, b"tiny"),
            (5, "http://c", None, b"tiny"),
        ],
    )


def test_revisit_record_references_original_response(spark, tmp_path):
    pages_df = create_pages_df(
        spark, [(1, "http://a", "same"), (2, "http://b", "same")]
    )
    write_archives(
        pages_df, str(tmp_path), captured_at=datetime(2024, 5, 6, tzinfo=UTC)
    )
    records = [
        record
        for file in tmp_path.glob("*.warc.zst")
        for _, record in decompress_frames(file)
    ]
    headers = [
        dict(re.findall(r"(WARC-\S+): (.*)\r", record.decode())) for record in records
    ]
    headers_by_type = {header["WARC-Type"]: header for header in headers}
    assert (
        headers_by_type["revisit"]["WARC-Refers-To"]
        == headers_by_type["response"]["WARC-Record-ID"]
    )
    assert {header["WARC-Date"] for header in headers} == {"2024-05-06T00:00:00Z"}
    assert len({header["WARC-Record-ID"] for header in headers}) == len(headers)


def test_zstd_dictionary_improves_compression(spark, sample_dir, tmp_path):
    write_archives(read_table(spark, sample_dir, "pages"), str(tmp_path))
    records = [
        frame
        for file in tmp_path.glob("*.warc.zst")
        for frame in decompress_frames(file)
    ]
    size_without_dictionary = sum(
        len(zstandard.compress(record)) for _, record in records
    )
    assert sum(size for size, _ in records) < 0.75 * size_without_dictionary


def test_read_fails_on_truncated_archive(spark, tmp_path):
    write_archives(
        create_pages_df(spark, [(1, "http://a", generate_text(0, 500))]), str(tmp_path)
    )
    # Truncate the file to simulate corruption.
    (archive,) = tmp_path.glob("*.warc.zst")
    archive.write_bytes(archive.read_bytes()[:-20])
    with pytest.raises(PythonException, match="lacks 1 of its records"):
        read_archives(spark, str(tmp_path)).collect()


def test_write_and_read_reject_non_empty_directory_without_manifest(spark, tmp_path):
    (tmp_path / "other").write_text("keep")
    with pytest.raises(ValueError, match="not empty"):
        write_archives(create_pages_df(spark, []), str(tmp_path))
    with pytest.raises(ValueError, match="no complete manifest"):
        read_archives(spark, str(tmp_path))
