"""Partition a corpus by content to co-locate identical substrings of a given length.

A window's anchor is its minimizer, the minimum hash of its k-grams. Identical windows have the
same anchor, and adjacent windows usually share one. Each anchor is assigned to a group based on one
of its occurrences. The anchors of a duplicated passage therefore map to the same group, and the
passage is shuffled as one excerpt instead of as overlapping windows. A window whose anchor occurs
in no other document cannot match, so it is filtered out before the shuffle. Hash collisions only
cause extra windows to be shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.arrays import coverage_mask, flatten_bytes, mix64, run_start_mask
from martwright.llm.blocks import BlockedCorpus, TwoPassLookup, count_partitions

MIN_WINDOW_BYTES = 8

_EXCERPT_WINDOWS = 1 << 10
_WINDOWS_PER_BATCH = 32 * _EXCERPT_WINDOWS
_GROUP_BYTES = 16 << 10
_BLOCKS_PER_SLICE = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_candidate_excerpts(corpus: BlockedCorpus, window_bytes: int) -> DataFrame:
    """Return candidate excerpts with their group, document identity key and start offset.

    If a substring of length `window_bytes` occurs in two rows, each occurrence is fully contained
    in exactly one excerpt, and all of those excerpts belong to the same group.
    """
    num_groups = count_partitions(corpus.size, _GROUP_BYTES)
    router = _AnchorRouter(
        count_partitions(corpus.count, _BLOCKS_PER_SLICE),
        1 << 32,
        window_bytes,
        num_groups,
    )
    schema = (
        "group bigint, seniority bigint, variant bigint, start bigint, excerpt binary"
    )
    return router.run(corpus, schema)


@dataclass(frozen=True)
class _AnchorRouter(TwoPassLookup):
    length: int
    groups: int

    def ask(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Emit a candidate group per anchor, with a low bit set if multiple documents share it."""
        data, offsets = flatten_bytes(block["text"])
        starts, _, anchors = self._runs(data, offsets)
        doc_indices = offsets.searchsorted(starts, "right") - 1
        order = np.argsort(anchors, kind="stable")
        is_run_start = run_start_mask(anchors[order])
        first_indices = order[is_run_start]
        last_indices = order[np.roll(is_run_start, -1)]
        first_docs = doc_indices[first_indices]
        chunk_ids = (
            (starts[first_indices] - offsets[first_docs]) // _GROUP_BYTES
        ).view(np.uint64)
        doc_hashes = mix64(block["seniority"].to_numpy().view(np.uint64))
        group_ids = mix64(doc_hashes[first_docs] + chunk_ids) % self.groups
        return anchors[first_indices], 2 * group_ids + (
            first_docs != doc_indices[last_indices]
        )

    def merge(self, first_values: np.ndarray, request_counts: np.ndarray) -> np.ndarray:
        """Keep the first candidate group, setting the low bit if there are multiple requesters."""
        return first_values | (request_counts > 1)

    def answer(self, merged_values: np.ndarray) -> np.ndarray:
        """Return each anchor's 1-based group id, or 0 if it occurs in only one document."""
        return (merged_values // 2 + 1) * (merged_values & 1)

    def use(self, block: pa.RecordBatch, responses: np.ndarray) -> pa.Table:
        data, offsets = flatten_bytes(block["text"])
        starts, ends, anchors = self._runs(data, offsets)
        group_ids = responses[np.unique_inverse(anchors).inverse_indices]
        starts, ends, group_ids = (
            column[group_ids > 0] for column in (starts, ends, group_ids)
        )
        is_run_start = run_start_mask(group_ids, starts // _EXCERPT_WINDOWS) | (
            starts != np.roll(ends, 1)
        )
        starts, ends = (
            starts[is_run_start],
            ends[np.roll(is_run_start, -1)] + self.length - 1,
        )
        doc_indices = offsets.searchsorted(starts, "right") - 1
        excerpts = [
            data[start:end].tobytes() for start, end in zip(starts, ends, strict=True)
        ]
        return pa.table(
            {
                "group": group_ids[is_run_start],
                "seniority": block["seniority"].take(doc_indices),
                "variant": block["variant"].take(doc_indices),
                "start": starts - offsets[doc_indices],
                "excerpt": pa.array(excerpts, pa.binary()),
            }
        )

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start, end and anchor of each run of windows that share an anchor."""
        start_limits = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        is_within_doc = coverage_mask(len(data), offsets[:-1], start_limits)
        runs = [np.empty((3, 0), np.int64)]
        for batch_start in range(0, len(data) - self.length + 1, _WINDOWS_PER_BATCH):
            minimizers = _minimizer_hashes(
                data[batch_start : batch_start + _WINDOWS_PER_BATCH + self.length - 1],
                self.length,
            )
            is_valid = is_within_doc[batch_start : batch_start + len(minimizers)]
            is_run_start = run_start_mask(minimizers, is_valid)
            is_run_start[::_EXCERPT_WINDOWS] = True
            starts = np.flatnonzero(is_run_start)
            ends = np.append(starts[1:], len(minimizers))
            anchors = (
                mix64(minimizers[starts]) % (self.slices * self.slice_keys)
            ).view(np.int64)
            runs.append(
                np.stack([batch_start + starts, batch_start + ends, anchors])[
                    :, is_valid[starts]
                ]
            )
        return np.concatenate(runs, axis=1)


def _minimizer_hashes(data: np.ndarray, window_bytes: int) -> np.ndarray:
    """Return the minimum k-gram hash of each window, where k is about 3/5 of the window size."""
    kgram_bytes = max(MIN_WINDOW_BYTES, window_bytes * 3 // 5)
    word_hashes = (
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * _HASH_MULTIPLIER
    )
    word_hashes ^= word_hashes >> 32
    hashes = np.zeros(len(data) - kgram_bytes + 1, np.uint64)
    for offset in [*range(0, kgram_bytes - 8, 8), kgram_bytes - 8]:
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    kgrams_covered = 1
    kgrams_per_window = window_bytes - kgram_bytes + 1
    while step := min(kgrams_covered, kgrams_per_window - kgrams_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        kgrams_covered += step
    return hashes
