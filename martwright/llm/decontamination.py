"""Find and remove benchmark text in training documents, without shuffling the documents.

The benchmark's word n-grams are broadcast as a hash set. Every window of every document is looked
up in it, and each match is verified against the n-gram's text to rule out hash collisions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item
shorter than the window yields a single n-gram, and an item with no words yields none. Items that
share an id are treated as one. An item with a null id still matches, but its id is not reported.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from martwright.folders import iterate_until_converged, materialized
from martwright.llm.arrays import (
    coverage_mask,
    offsets_to_segment_ids,
    run_start_mask,
    to_span_lists,
)
from martwright.llm.tasks import make_text_udf
from martwright.llm.words import ALPHANUMERIC_LOWER_TABLE, WordBatch

MAX_BROADCAST_BYTES = 32 << 20

_MATCHES_SCHEMA = """struct<
    n_words: bigint, n_hit: bigint, item_ids: array<string>,
    spans: array<struct<start: bigint, end: bigint>>>"""
_NGRAMS_SCHEMA = "array<struct<hash: bigint, size: bigint, phrase: binary>>"
_ENTRY_OVERHEAD_BYTES = 32
_FILTER_SLOTS_PER_NGRAM = 32


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, n_hit, item_ids and spans for every document.

    `benchmark` has item_id and text columns. `item_ids` are sorted as strings, and `spans` holds
    the UTF-8 byte range of each run of matched words. A benchmark whose n-grams exceed
    `max_broadcast_bytes` is split into chunks, and the documents are scanned once per chunk.
    """
    scanned = _scan_documents(
        documents.select("doc_id", "text"), benchmark, window, max_broadcast_bytes
    )
    return scanned.select("row.doc_id", "findings.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop rows whose text contains any benchmark n-gram."""
    scanned = _scan_documents(documents, benchmark, window, max_broadcast_bytes)
    return scanned.filter(col("findings.n_hit") == 0).select("row.*")


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove contaminated spans from each text, keeping all rows. Null texts stay null."""
    scanned = _scan_documents(documents, benchmark, window, max_broadcast_bytes)
    cleaned_text = make_text_udf(_remove_spans, "string")("row.text", "findings.spans")
    return scanned.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


class NgramIndex:
    """A hash-sorted index of benchmark n-grams and their item ids, with a bitmap prefilter."""

    def __init__(self, entries: pa.Table) -> None:
        entries = entries.sort_by([("hash", "ascending"), ("phrase", "ascending")])
        phrases = entries["phrase"].combine_chunks().dictionary_encode()
        run_starts = np.flatnonzero(run_start_mask(phrases.indices.to_numpy()))
        self._phrases = phrases.dictionary
        self._hashes = entries["hash"].to_numpy()[run_starts]
        self._sizes = np.unique(entries["size"].to_numpy()).tolist()
        self._item_bounds = np.append(run_starts, len(entries))
        self._item_ids = entries["item_id"].combine_chunks()

    def occurrences(self, words: WordBatch) -> Iterator[tuple[int, int, int]]:
        """Yield (start word, exclusive end word, n-gram index) for every verified match."""
        for size in self._sizes:
            starts = words.windows(size)
            hashes = words.window_hashes(starts, size).view(np.int64)
            is_candidate = self._used_slots[hashes & (len(self._used_slots) - 1)]
            starts, hashes = starts[is_candidate], hashes[is_candidate]
            lows, highs = (
                self._hashes.searchsorted(hashes, side) for side in ("left", "right")
            )
            starts, lows, highs = (
                column[lows < highs] for column in (starts, lows, highs)
            )
            phrases = words.phrases(starts, size)
            for start, phrase, low, high in zip(
                starts, phrases, lows, highs, strict=True
            ):
                for ngram_index in range(low, high):
                    if self._phrases[ngram_index].as_py() == phrase:
                        yield start, start + size, ngram_index

    def item_ids(self, ngram_indices: np.ndarray) -> list[str]:
        """Return the sorted ids of the items that contain any of the given n-grams."""
        matched_ids = set()
        for index in set(ngram_indices.tolist()):
            matched_ids.update(
                self._item_ids[slice(*self._item_bounds[index : index + 2])].tolist()
            )
        return sorted(matched_ids - {None})

    @cached_property
    def _used_slots(self) -> np.ndarray:
        slots = np.zeros(
            1 << (_FILTER_SLOTS_PER_NGRAM * len(self._hashes)).bit_length(), bool
        )
        slots[self._hashes & (len(slots) - 1)] = True
        return slots


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, window: int, max_bytes: int
) -> DataFrame:
    """Return each document as a `row` struct, with its benchmark matches in `findings`."""
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    item_id = col("item_id").cast("string")
    ngrams = make_text_udf(partial(_extract_ngrams, window), _NGRAMS_SCHEMA)("text")
    with materialized(benchmark.select(item_id, inline(ngrams)).distinct()) as entries:
        total_bytes = F.sum(
            octet_length(concat_ws("", "phrase", "item_id")) + _ENTRY_OVERHEAD_BYTES
        )
        num_chunks = math.ceil(
            (entries.select(total_bytes).first()[0] or 1) / max_bytes
        )
        pending = list(range(1, num_chunks))

        def scan_chunk(df: DataFrame, chunk_id: int) -> DataFrame:
            chunk_entries = entries.filter(
                pmod(xxhash64("hash", "item_id"), num_chunks) == chunk_id
            )
            return df.withColumn("findings", _matches_column(chunk_entries))

        null_matches = lit(None).cast(_MATCHES_SCHEMA).alias("findings")
        rows = documents.select(struct("*").alias("row"), null_matches)
        rows = iterate_until_converged(
            rows, lambda df: scan_chunk(df, pending.pop()) if pending else None
        )
        return scan_chunk(rows, 0)


def _matches_column(entries: DataFrame) -> Column:
    ngrams = entries.sparkSession.sparkContext.broadcast(NgramIndex(entries.toArrow()))
    match_udf = make_text_udf(partial(_match_ngrams, ngrams), _MATCHES_SCHEMA)
    return match_udf("row.text", "findings.item_ids", "findings.spans")


def _extract_ngrams(window: int, texts: pa.Array) -> pa.Array:
    words = WordBatch(texts, ALPHANUMERIC_LOWER_TABLE)
    starts, sizes = words.windows_or_whole(window)
    hashes = words.window_hashes(starts, sizes).view(np.int64)
    phrases = pa.array(list(words.phrases(starts, sizes)), pa.binary())
    ngrams = pa.StructArray.from_arrays(
        [hashes, sizes, phrases], ["hash", "size", "phrase"]
    )
    return pa.ListArray.from_arrays(
        starts.searchsorted(words.bounds).astype(np.int32), ngrams
    )


def _match_ngrams(
    ngrams: Broadcast[NgramIndex],
    texts: pa.Array,
    known_ids: pa.Array,
    known_spans: pa.Array,
) -> pa.Array:
    """Match texts against one benchmark chunk and merge in the matches from earlier chunks."""
    words = WordBatch(texts, ALPHANUMERIC_LOWER_TABLE)
    matches = np.fromiter(ngrams.value.occurrences(words), np.dtype((np.int64, 3)))
    starts, ends, ngram_indices = matches[np.argsort(matches[:, 0])].T
    hit_mask = coverage_mask(len(words), starts, ends) | _span_word_mask(
        words, known_spans
    )
    item_ids = known_ids.to_pylist()
    for text_index, (low, high) in enumerate(
        pairwise(starts.searchsorted(words.bounds))
    ):
        new_ids = ngrams.value.item_ids(ngram_indices[low:high]) if high > low else []
        item_ids[text_index] = sorted({*new_ids, *(item_ids[text_index] or ())})
    columns = {
        "n_words": np.diff(words.bounds),
        "n_hit": words.count_per_text(hit_mask),
        "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        "spans": _hits_to_spans(words, np.flatnonzero(hit_mask)),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _hits_to_spans(words: WordBatch, hit_indices: np.ndarray) -> pa.Array:
    is_run_start = run_start_mask(
        hit_indices - np.arange(len(hit_indices)), words.owners[hit_indices]
    )
    first_words = hit_indices[is_run_start]
    last_words = hit_indices[np.roll(is_run_start, -1)]
    return to_span_lists(
        first_words.searchsorted(words.bounds),
        *words.byte_spans(first_words, last_words),
    )


def _span_word_mask(words: WordBatch, spans: pa.Array) -> np.ndarray:
    text_indices = offsets_to_segment_ids(spans.offsets.to_numpy())
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return coverage_mask(
        len(words),
        words.ended_by(text_indices, starts),
        words.ended_by(text_indices, ends),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def clean_text(
        text: bytes | None, text_spans: list[dict[str, int]]
    ) -> bytes | None:
        bounds = [
            0,
            *(span[key] for span in text_spans for key in ("start", "end")),
            None,
        ]
        return text and b"".join(
            text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
        )

    cleaned_texts = map(
        clean_text, texts.cast(pa.binary()).to_pylist(), spans.to_pylist()
    )
    return pa.array(list(cleaned_texts), pa.binary()).cast(pa.string(), safe=False)
