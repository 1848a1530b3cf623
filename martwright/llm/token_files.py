"""Store a tokenized corpus as flat token id arrays with Elias-Fano encoded document boundaries.

Each file contains, in order: the concatenated token ids (16-bit if the vocabulary fits), the
document boundaries, the doc_ids relative to the first doc_id, and a fixed-size footer. Boundaries
and doc_ids are Elias-Fano encoded, so the index takes about two bytes per document. File names sort
in ascending doc_id order, and the manifest only needs one token count per file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    spark_partition_id,
    substring,
    xxhash64,
)

from martwright.folders import resolve_job_folder
from martwright.llm import elias_fano, files
from martwright.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    run_start_mask,
)
from martwright.llm.elias_fano import EliasFano
from martwright.llm.tasks import SLICE_BYTES, bounded_slices
from martwright.llm.tokenizing import ID_TYPE, TokenEncoder
from martwright.operators.measures import RunningSum
from martwright.operators.windows import WindowDefinition, with_windows

_MANIFEST_SCHEMA = "file string, documents bigint, tokens bigint"
_MAGIC = b"MWTOKEF1"
# Footer fields: sizes of the two encoded sequences, first doc_id, bytes per token id, magic bytes.
_FOOTER = struct.Struct("<QQqB8s")
_DOCUMENTS_PER_BATCH = 8192
_TIE_BREAK_CHARACTERS = 32


def write_token_files(
    documents: DataFrame,
    encoder: TokenEncoder,
    location: str | None = None,
    *,
    file_bytes: int = 1 << 28,
) -> str:
    """Tokenize all documents into an empty folder in ascending doc_id order and return its path.

    Null ids sort last. Rows that share an id are all written, ordered by text prefix and then by
    hash, and a heavily skewed id is spread across tasks. The writer rolls over to a new file after
    `file_bytes` and never splits a document. Empty input produces no files.
    """
    folder = resolve_job_folder(documents.sparkSession, location)
    # Range partitioning collects a sample of the keys, so they must not include the full text.
    tie_breakers = substring("text", 1, _TIE_BREAK_CHARACTERS), xxhash64("text")
    sort_keys = asc_nulls_last("doc_id"), *tie_breakers
    source_partition = spark_partition_id().alias("origin")
    rows = documents.select(col("doc_id").cast("bigint"), "text", source_partition)
    sorted_rows = (
        rows.repartitionByRange(*sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(_write_partition, folder, encoder, file_bytes)
    files.write_folder(sorted_rows, folder, write_partition, _MANIFEST_SCHEMA)
    return folder


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Return doc_id, start, n_tokens and token_ids for every document in a folder.

    `start` is the document's global token offset, and `token_ids` holds the raw bytes of an
    `ID_TYPE` array.
    """
    folder = resolve_job_folder(spark, location)
    manifest = files.read_manifest(spark, folder, _MANIFEST_SCHEMA)
    with_running_totals = with_windows(
        manifest, WindowDefinition([], ["file"], tokens_so_far=RunningSum("tokens"))
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return files.read_files(
        with_running_totals, partial(_read_partition, folder), schema
    )


class TokenFileReader:
    """Random-access reader for the documents in an open token file, indexed from 0."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        *sizes, self._first_id, bytes_per_token, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        if magic != _MAGIC:
            raise ValueError("The file is not a complete token file.")
        self._dtype = np.dtype(f"<u{bytes_per_token}")
        self._boundaries = EliasFano(file.read_at(sizes[0], footer_offset - sum(sizes)))
        self._doc_ids = EliasFano(file.read_at(sizes[1], footer_offset - sizes[1]))

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.token_ids(*self.offsets(np.array([number, number + 1])))

    def offsets(self, doc_indices: np.ndarray) -> np.ndarray:
        """Return the token offset within the file for each document index."""
        return self._boundaries.select(doc_indices).astype(np.int64)

    def doc_ids(self, doc_indices: np.ndarray) -> pa.Array:
        """Return the doc_id for each document index."""
        has_id = doc_indices < len(self._doc_ids)
        ids = np.full(len(doc_indices), self._first_id)
        ids[has_id] += self._doc_ids.select(doc_indices[has_id]).view(np.int64)
        return pa.array(ids, mask=~has_id)

    def token_ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at offsets [start, end)."""
        bytes_per_token = self._dtype.itemsize
        return np.frombuffer(
            self._file.read_at(
                (end - start) * bytes_per_token, start * bytes_per_token
            ),
            self._dtype,
        )


def _write_partition(
    folder: str,
    encoder: TokenEncoder,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bytes_per_token = encoder.dtype.itemsize
    slices = (
        batch[chunk] for batch in batches for chunk in bounded_slices(batch["text"])
    )
    for file_index, first_slice in zip(count(), slices):
        file_name = files.part_file_name(file_index, ".tokens")
        doc_ids, lengths, bytes_written = [], [], 0
        with files.created(f"{folder}/{file_name}") as stream:
            for documents in chain([first_slice], slices):
                data, offsets = flatten_bytes(encoder.encode(documents["text"]))
                bytes_written += stream.write(data)
                doc_ids.append(documents["doc_id"].drop_null().to_numpy().copy())
                lengths.append(np.diff(offsets) // bytes_per_token)
                if bytes_written >= file_bytes:
                    break
            boundaries = sizes_to_offsets(np.concatenate(lengths))
            stream.write(
                _encode_index(boundaries, np.concatenate(doc_ids), bytes_per_token)
            )
        totals = {
            "documents": [len(boundaries) - 1],
            "tokens": [bytes_written // bytes_per_token],
        }
        yield pa.record_batch({"file": [file_name], **totals})


def _encode_index(
    boundaries: np.ndarray, doc_ids: np.ndarray, bytes_per_token: int
) -> bytes:
    first_id = doc_ids[0] if len(doc_ids) else 0
    encoded = [
        elias_fano.encode(boundaries),
        elias_fano.encode((doc_ids - first_id).view(np.uint64)),
    ]
    return b"".join(
        [*encoded, _FOOTER.pack(*map(len, encoded), first_id, bytes_per_token, _MAGIC)]
    )


def _read_partition(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with files.open_input_file(f"{folder}/{entry['file']}") as file:
            yield from _iter_document_batches(
                TokenFileReader(file), entry["tokens_so_far"] - entry["tokens"]
            )


def _iter_document_batches(
    file: TokenFileReader, base_offset: int
) -> Iterator[pa.RecordBatch]:
    for batch_start in range(0, len(file), _DOCUMENTS_PER_BATCH):
        doc_indices = np.arange(
            batch_start, min(batch_start + _DOCUMENTS_PER_BATCH, len(file)) + 1
        )
        batch_offsets = file.offsets(doc_indices)
        slice_starts = np.flatnonzero(
            run_start_mask(batch_offsets[1:] * ID_TYPE.itemsize // SLICE_BYTES)
        )
        for start, end in pairwise([*slice_starts, len(doc_indices) - 1]):
            offsets = batch_offsets[start : end + 1]
            token_ids = file.token_ids(offsets[0], offsets[-1]).astype(ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": file.doc_ids(doc_indices[start:end]),
                    "start": base_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": to_binary_array(
                        token_ids, (offsets - offsets[0]) * ID_TYPE.itemsize
                    ),
                }
            )
