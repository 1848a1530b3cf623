"""Remove repeated word sequences, using a count-min sketch as a prefilter for exact counting.

Each block of documents builds a sketch of its windows, and the sketches are merged by summing their
counters. The merged sketch grows with the corpus, so it stays partitioned into slices. It never
underestimates, so a window with an estimate of one is unique and there are no false negatives. The
remaining candidates are grouped by 128 bits of their SHA-256. That aggregation combines map-side
and returns only the sketch's false positives, which avoids a skewed join on common passages.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from martwright.llm.arrays import (
    to_binary_array,
    coverage_mask,
    mix64,
    sizes_to_offsets,
    pack_sorted,
    unpack_sorted,
)
from martwright.llm.blocks import (
    BLOCK_BYTES,
    BlockedCorpus,
    TwoPassLookup,
    count_partitions,
)
from martwright.llm.tasks import stage
from martwright.llm.words import WHITESPACE_TABLE, WordBatch

_TYPICAL_WORD_BYTES = 6
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, text string"


def remove_repeated_windows(
    documents: DataFrame,
    *,
    window: int = 35,
    depth: int = 2,
    counters_per_word: float = 16,
    slice_words: int = 1 << 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, n_removed and text (the remaining words joined by single spaces).

    Text is split on ASCII whitespace. A word is removed if it is part of `window` consecutive words
    that also occur at any other position in the input, including the same document. The first
    occurrence is removed too. A text shorter than the window keeps all its words. Matching ignores
    ids: duplicate rows match each other, and every row is returned.

    The sketch has `depth` rows of `counters_per_word` counters per corpus word. The default false
    positive rate is about 0.4%. The sketch dimensions affect only performance, not the result.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    blocks = BlockedCorpus(documents, block_bytes)
    estimated_words = blocks.size / _TYPICAL_WORD_BYTES
    num_slices = count_partitions(estimated_words, slice_words)
    sketch = CountMinSketch(
        num_slices,
        depth * count_partitions(counters_per_word * estimated_words, num_slices),
        depth,
        window,
    )
    candidates = stage(sketch.run(blocks, "block bigint, suspects binary"))
    false_positives = stage(_find_false_positives(blocks, candidates, window))
    notes = candidates.unionByName(false_positives, allowMissingColumns=True)
    return blocks.each_with(
        notes, partial(_remove_repeated_words, window), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class CountMinSketch(TwoPassLookup):
    """A count-min sketch of word windows whose counters saturate at two, meaning "repeated".

    All `depth` counters for a window are in the same slice. Blocks emit only non-zero counters.
    """

    depth: int
    window: int

    def ask(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch(block["text"], WHITESPACE_TABLE)
        counter_indices, counts = np.unique(self._counters(words), return_counts=True)
        return counter_indices, np.minimum(counts, 2)

    def merge(self, first_counts: np.ndarray, num_blocks: np.ndarray) -> np.ndarray:
        """Sum counters, saturating at two. Each additional block with a counter adds at least 1."""
        return np.minimum(first_counts + num_blocks - 1, 2)

    def use(self, block: pa.RecordBatch, merged_counts: np.ndarray) -> pa.Table:
        """Return `suspects`: the packed start indices of windows that may be repeated."""
        words = WordBatch(block["text"], WHITESPACE_TABLE)
        _, inverse_indices = np.unique(self._counters(words), return_inverse=True)
        candidates = words.windows(self.window)[
            merged_counts[inverse_indices].min(axis=0) > 1
        ]
        return pa.table(
            {"block": block["block"][:1], "suspects": [pack_sorted(candidates)]}
        )

    def _counters(self, words: WordBatch) -> np.ndarray:
        """Return each window's counter index in each sketch row, with shape (depth, windows)."""
        hashes = words.window_hashes(words.windows(self.window), self.window)
        slice_offsets = hashes % self.slices * self.slice_keys
        width = self.slice_keys // self.depth
        rows = [
            slice_offsets + row * width + mix64(hashes + row) % width
            for row in range(self.depth)
        ]
        return np.stack(rows).view(np.int64)


def _find_false_positives(
    blocks: BlockedCorpus, candidates: DataFrame, window: int
) -> DataFrame:
    """Return the `block` and start index (`word`) of each candidate window that occurs once."""
    schema = "high bigint, low bigint, block bigint, word bigint"
    return (
        blocks.each_with(candidates, partial(_hash_candidate_windows, window), schema)
        .groupBy("high", "low")
        .agg(
            count("*").alias("count"),
            *(F.min(name).alias(name) for name in ("block", "word")),
        )
        .filter(col("count") == 1)
        .select("block", "word")
    )


def _hash_candidate_windows(
    window: int, block: pa.RecordBatch, notes: pa.Table
) -> pa.Table:
    window_starts = _unpack_candidates(notes)
    phrases = WordBatch(block["text"], WHITESPACE_TABLE).phrases(window_starts, window)
    digests = np.fromiter(
        (hashlib.sha256(phrase).digest()[:16] for phrase in phrases), "V16"
    )
    high, low = digests.view(np.int64).reshape(-1, 2).T
    block_ids = pa.repeat(block["block"][0], len(window_starts))
    return pa.table(
        {"high": high, "low": low, "block": block_ids, "word": window_starts}
    )


def _remove_repeated_words(
    window: int, block: pa.RecordBatch, notes: pa.Table
) -> pa.Table:
    words = WordBatch(block["text"], WHITESPACE_TABLE)
    false_positives = notes["word"].drop_null().to_numpy()
    window_starts = np.setdiff1d(
        _unpack_candidates(notes), false_positives, assume_unique=True
    )
    keep_mask = ~coverage_mask(len(words), window_starts, window_starts + window)
    word_sizes = np.diff(words.starts)
    deduped_bytes = np.frombuffer(words.joined, np.uint8)[
        np.repeat(keep_mask, word_sizes)
    ]
    deduped_texts = to_binary_array(
        deduped_bytes, sizes_to_offsets(word_sizes * keep_mask)[words.bounds]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_removed": words.count_per_text(~keep_mask),
            "text": pc.ascii_rtrim(deduped_texts.cast(pa.string(), safe=False), " "),
        }
    )


def _unpack_candidates(notes: pa.Table) -> np.ndarray:
    return unpack_sorted(notes["suspects"].drop_null()[0].as_py())
