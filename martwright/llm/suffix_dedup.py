"""Remove byte sequences found in an earlier document by merging Burrows-Wheeler transforms (BWTs).

Interleaving the whole corpus at once would cost a full shuffle per symbol of depth. Instead,
`anchors` partitions the text into groups that no match crosses, and the groups are packed into
merges of bounded size. Each shard of a merge is suffix-sorted once in its own task, and only its
BWT is shuffled. The merge refines the shards' interleave, uses the longest common prefix (LCP)
array to find intervals of equal substrings, and marks every occurrence outside an interval's
earliest document for removal.

A skewed group that is too large for one merge, such as a passage in a third of all documents, is
salted across several. Each merge deduplicates locally, and the unresolved windows are then grouped
by substring to find duplicates across merges.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, pmod, when, xxhash64

from martwright.llm import bwt
from martwright.llm.anchors import MIN_WINDOW_BYTES, find_candidate_excerpts
from martwright.llm.arrays import (
    coverage_mask,
    flatten_bytes,
    sizes_to_offsets,
    to_span_lists,
    find_true_runs,
)
from martwright.llm.blocks import BLOCK_BYTES, BlockedCorpus, count_partitions
from martwright.llm.tables import IDENTITY_FIELDS
from martwright.llm.tasks import stage, staged
from martwright.operators.joins import lookup_join, with_group_totals

_SYMBOLS_PER_PASS = 5
_SHARDS_PER_MERGE = 4
# A group is split across several merges once it exceeds this multiple of the target merge size.
_OVERSIZE_FACTOR = 4
_TRANSFORMS_SCHEMA = """
    split_group bigint, merge bigint, bwt binary,
    sources array<struct<seniority: bigint, variant: bigint, start: bigint, size: bigint>>"""
_MARKS_SCHEMA = (
    "seniority bigint, variant bigint, start bigint, end bigint, undecided binary"
)
_RESULT_SCHEMA = """
    doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"""


def remove_repeated_bytes(
    documents: DataFrame,
    *,
    length: int = 50,
    merge_bytes: int = 1 << 19,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return doc_id, n_bytes, spans (the maximal removed ranges) and kept for every document.

    A UTF-8 byte is removed if it is part of `length` consecutive bytes that also occur in a
    document with a smaller id. Matches are computed on the original input and never cross document
    boundaries. `kept` is binary because a span may end inside a multi-byte character. Rows that
    share an id are not deduplicated against each other, and every row is returned. `merge_bytes`
    and `block_bytes` bound per-task memory and do not affect the result.
    """
    if length < MIN_WINDOW_BYTES:
        raise ValueError(f"Repeats must be at least {MIN_WINDOW_BYTES} bytes long.")
    blocks = BlockedCorpus(documents, block_bytes)
    with staged(find_candidate_excerpts(blocks, length)) as excerpts:
        shards = _assign_shards(excerpts, merge_bytes).groupBy(
            "split_group", "merge", "shard"
        )
        merges = shards.applyInArrow(_transform_shard, _TRANSFORMS_SCHEMA).groupBy(
            "split_group", "merge"
        )
        with staged(
            merges.applyInArrow(
                lambda transforms: _merge_shards(length, transforms), _MARKS_SCHEMA
            )
        ) as marked_ranges:
            removals = stage(
                _resolve_removal_ranges(marked_ranges).withColumn(
                    "block", blocks.number()
                )
            )
    return blocks.each_with(removals, _remove_ranges, _RESULT_SCHEMA)


def _assign_shards(excerpts: DataFrame, merge_bytes: int) -> DataFrame:
    """Add `merge` and `shard` columns, plus `split_group` for groups that span several merges."""
    total_size = F.sum(F.length("excerpt")).alias("size")
    num_merges = count_partitions(
        excerpts.select(total_size).first()[0] or 0, merge_bytes
    )
    group_sizes = excerpts.groupBy("group").agg(total_size)
    oversized_groups = stage(
        group_sizes.filter(col("size") > _OVERSIZE_FACTOR * merge_bytes)
    )
    is_oversized = col("size").isNotNull()
    salt = pmod(xxhash64(*IDENTITY_FIELDS, "start"), ceil(col("size") / merge_bytes))
    return lookup_join(excerpts, oversized_groups, ["group"]).withColumns(
        {
            "split_group": when(is_oversized, col("group")),
            "merge": when(is_oversized, salt).otherwise(col("group") % num_merges),
            "shard": pmod(F.hash(*IDENTITY_FIELDS, "start"), _SHARDS_PER_MERGE),
        }
    )


def _transform_shard(shard: pa.Table) -> pa.Table:
    data, offsets = flatten_bytes(shard["excerpt"].combine_chunks())
    sources = shard.select([*IDENTITY_FIELDS, "start"]).append_column(
        "size", [np.diff(offsets)]
    )
    source_structs = sources.to_struct_array().combine_chunks()
    return (
        shard.select(["split_group", "merge"])[:1]
        .append_column(
            "bwt", [[zstandard.compress(bwt.transform(data, offsets).tobytes(), 1)]]
        )
        .append_column(
            "sources", pa.ListArray.from_arrays([0, len(sources)], source_structs)
        )
    )


def _merge_shards(length: int, transforms: pa.Table) -> pa.Table:
    """Return the ranges to remove and, for a split group, the windows to resolve across merges."""
    bwt_buffers = map(zstandard.decompress, transforms["bwt"].to_pylist())
    shards = bwt.ShardedBwt(
        [np.frombuffer(symbols, bwt.SYMBOL_TYPE) for symbols in bwt_buffers]
    )
    sources = pa.RecordBatch.from_struct_array(
        transforms["sources"].combine_chunks().flatten()
    )
    sizes = sources["size"].to_numpy()
    rows, lcp = shards.merge(length, _SYMBOLS_PER_PASS)
    positions = shards.positions(sizes)
    doc_ids = np.repeat(sources["seniority"].to_numpy(), sizes + 1)[positions[rows]]
    interval_starts = np.flatnonzero(lcp < length)
    min_doc_ids = np.minimum.reduceat(doc_ids, interval_starts).repeat(
        np.diff(interval_starts, append=len(rows))
    )
    is_duplicate = np.zeros(len(rows), bool)
    is_duplicate[positions[rows]] = doc_ids > min_doc_ids
    to_ranges = partial(_to_document_ranges, sources)
    starts, ends = find_true_runs(is_duplicate)
    marked_ranges = to_ranges(
        starts, ends + length - 1, pa.nulls(len(starts), pa.binary())
    )
    if transforms["split_group"].null_count:
        return marked_ranges
    source_offsets = sizes_to_offsets(sizes + 1)[:-1]
    starts = np.flatnonzero(
        coverage_mask(len(rows), source_offsets, source_offsets + sizes - length + 1)
        & ~is_duplicate
    )
    text = np.empty(len(rows), np.uint8)
    text[positions - 1] = shards.symbols - 1
    windows = pa.array(
        [text[start : start + length].tobytes() for start in starts], pa.binary()
    )
    return pa.concat_tables(
        [marked_ranges, to_ranges(starts, starts + length, windows)]
    )


def _to_document_ranges(
    sources: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray, undecided: pa.Array
) -> pa.Table:
    """Map ranges in a merge's concatenated text to ranges in the source documents."""
    source_offsets = sizes_to_offsets(sources["size"].to_numpy() + 1)
    source_indices = source_offsets.searchsorted(starts, "right") - 1
    shift = sources["start"].to_numpy()[source_indices] - source_offsets[source_indices]
    keys = {name: sources[name].take(source_indices) for name in IDENTITY_FIELDS}
    return pa.table(
        {**keys, "start": starts + shift, "end": ends + shift, "undecided": undecided}
    )


def _resolve_removal_ranges(marked_ranges: DataFrame) -> DataFrame:
    """Resolve duplicates across merges and return the ranges to remove, which may overlap."""
    is_unresolved = col("undecided").isNotNull()
    min_doc_id = F.min("seniority").alias("earliest")
    unresolved = with_group_totals(
        marked_ranges.filter(is_unresolved), ["undecided"], min_doc_id
    )
    duplicates = unresolved.filter(col("seniority") > col("earliest")).select(
        marked_ranges.columns
    )
    return marked_ranges.filter(~is_unresolved).union(duplicates).drop("undecided")


def _remove_ranges(block: pa.RecordBatch, removals: pa.Table) -> pa.Table:
    data, offsets = flatten_bytes(block["text"])
    # Add a padding byte after each text so that removed ranges in adjacent texts do not merge.
    padded_offsets = offsets + np.arange(len(offsets))
    data = np.insert(data, offsets[1:], 0)
    doc_offsets = pa.table(
        block.select(IDENTITY_FIELDS).append_column("origin", padded_offsets[:-1])
    )
    ranges = removals.join(doc_offsets, IDENTITY_FIELDS, use_threads=False)
    shift = ranges["origin"].to_numpy()
    remove_mask = coverage_mask(
        len(data), *(shift + ranges[bound].to_numpy() for bound in ("start", "end"))
    )
    starts, ends = find_true_runs(remove_mask)
    shift = padded_offsets[padded_offsets.searchsorted(starts, "right") - 1]
    deduped_texts = [
        data[a : b - 1][~remove_mask[a : b - 1]].tobytes()
        for a, b in pairwise(padded_offsets)
    ]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": to_span_lists(
                starts.searchsorted(padded_offsets), starts - shift, ends - shift
            ),
            "kept": pa.array(deduped_texts, pa.binary()),
        }
    )
