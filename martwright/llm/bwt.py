"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them without re-sorting.

A collection's BWT lists the symbol preceding each suffix, in sorted suffix order. A symbol is a
byte value plus one, with 0 reserved as the string terminator. Terminators sort first, in string
order, and never compare equal. Merging uses the algorithm of Holt and McMillan (2014), which also
yields longest common prefix (LCP) lengths (Egidi and Manzini, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

from martwright.llm.arrays import sizes_to_offsets, run_start_mask

SYMBOL_TYPE = np.dtype("<u2")

_END = 0
_ALPHABET = 257
_FIRST_SYMBOLS = 5
_WORD_BITS = 63


def transform(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the BWT of the strings in the byte array `data`, delimited by `offsets`."""
    text = np.insert(data.astype(SYMBOL_TYPE) + 1, offsets[1:], _END)
    symbols = np.empty_like(text)
    symbols[_suffix_ranks(text)] = np.roll(text, 1)
    return symbols


class ShardedBwt:
    """Concatenated BWT shards, with rows and strings indexed globally across shards."""

    def __init__(self, shards: Sequence[np.ndarray]) -> None:
        self.symbols = np.concatenate(shards)
        # The last-to-first (LF) mapping takes a suffix's row to that of the suffix one symbol longer.
        self._longer = np.empty(len(self.symbols), np.int32)
        terminator_rows = []
        shard_offsets = sizes_to_offsets([len(symbols) for symbols in shards])
        for offset, symbols in zip(shard_offsets[:-1], shards, strict=True):
            rows = offset + np.arange(len(symbols))
            self._longer[offset + np.argsort(symbols, kind="stable")] = rows
            terminator_rows.append(rows[: np.count_nonzero(symbols == _END)])
        self._end_rows = np.concatenate(terminator_rows)

    def merge(self, depth: int, stride: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Interleave the rows by the first `depth` symbols of their suffixes.

        Returns the rows in merged order and each row's LCP length with the previous row. Lengths
        are capped at `depth`, and shorter ones are rounded down to a multiple of `stride`. If
        `depth` exceeds the longest string, `symbols[rows]` is the BWT of the whole collection.

        The shards start out concatenated. Each pass stably buckets the rows by their preceding
        symbols, extending the sorted prefix by `stride` symbols (at most 7). Adjacent rows still
        share a prefix if they come from the same block and bucket.
        """
        rows = np.arange(len(self.symbols))
        block_ids, lcp = np.zeros((2, len(rows)), np.int32)
        get_buckets = cache(self._buckets)
        for current_depth in range(0, depth, stride):
            step = min(stride, depth - current_depth)
            buckets, lf_rows = get_buckets(step)
            keys = buckets.take(rows)
            keys += block_ids
            keys, rows = _sort_pairs(keys, lf_rows.take(rows))
            is_run_start = run_start_mask(keys)
            lcp += np.uint8(step) * ~is_run_start
            block_ids = np.cumsum(is_run_start, dtype=np.int32)
        return rows, lcp

    def positions(self, lengths: np.ndarray) -> np.ndarray:
        """Return each row's suffix offset in the concatenation of all strings and terminators."""
        positions = np.empty(len(self.symbols), np.int32)
        rows = self._end_rows
        offsets = sizes_to_offsets(lengths + 1)[1:] - 1
        while len(rows):
            positions[rows] = offsets
            is_active = self.symbols[rows] != _END
            rows = self._longer[rows[is_active]]
            offsets = offsets[is_active] - 1
        return positions

    def _buckets(self, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's bucket id times the row count, and its row after `step` LF mappings.

        A suffix that terminates within the step needs no further sorting and gets its own bucket.
        """
        num_rows = len(self.symbols)
        lf_rows, kgrams, last_terminator = np.arange(num_rows), *np.zeros(
            (2, num_rows), np.int64
        )
        for distance in range(step):
            symbols = self.symbols.take(lf_rows)
            lf_rows = self._longer.take(lf_rows)
            kgrams += symbols * np.int64(_ALPHABET**distance)
            end_indices = np.flatnonzero(symbols == _END)
            kgrams[end_indices], last_terminator[end_indices] = 0, lf_rows[end_indices]
        kgrams, order = _sort_pairs(kgrams, np.arange(num_rows))
        is_terminated = kgrams % _ALPHABET == _END
        order[is_terminated] = order[is_terminated][
            np.lexsort((last_terminator[order[is_terminated]], kgrams[is_terminated]))
        ]
        buckets = np.empty(num_rows, np.int64)
        buckets[order] = np.cumsum(run_start_mask(kgrams) | is_terminated) * num_rows
        return buckets, lf_rows


def _suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Rank all suffixes by prefix doubling, re-sorting only those that are still tied."""
    kgrams, ranks = np.zeros((2, len(text)), np.int64)
    for exponent in range(_FIRST_SYMBOLS):
        kgrams = text * np.int64(_ALPHABET**exponent) + np.roll(kgrams, -1) * (
            text != _END
        )
    kgrams, tied_suffixes = _sort_pairs(kgrams, np.arange(len(text)))
    is_run_start = run_start_mask(kgrams) | (kgrams % _ALPHABET == _END)
    positions = np.arange(len(text))
    prefix_length = _FIRST_SYMBOLS
    while len(tied_suffixes):
        ranks[tied_suffixes] = current_ranks = np.maximum.accumulate(
            positions * is_run_start
        )
        tied_indices = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        tied_suffixes = tied_suffixes[tied_indices]
        positions = positions[tied_indices]
        keys, tied_suffixes = _sort_pairs(
            current_ranks[tied_indices] * len(text)
            + ranks[tied_suffixes + prefix_length],
            tied_suffixes,
        )
        is_run_start = run_start_mask(keys)
        prefix_length = 2 * prefix_length
    return ranks


def _sort_pairs(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by (key, row), bit-packing each pair into one word if it fits. May overwrite `keys`."""
    row_bits = int(rows.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + row_bits > _WORD_BITS:
        order = np.lexsort((rows, keys))
        return keys[order], rows[order]
    keys <<= row_bits
    keys |= rows
    keys.sort()
    rows = keys & ((1 << row_bits) - 1)
    keys >>= row_bits
    return keys, rows
