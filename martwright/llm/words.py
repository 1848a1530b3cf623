"""Split batches of texts into words and hash their word n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from martwright.llm.arrays import flatten_bytes, mix64, offsets_to_segment_ids

_SPACE = ord(" ")
_ALL_BYTES = bytes(range(256))
_HASH_BASE = 0x9E3779B97F4A7C15

# Byte translation tables that map every word separator to a space. All separators are ASCII, so
# multi-byte UTF-8 characters are never split.
WHITESPACE_TABLE = re.sub(rb"[\x09-\x0D]", b" ", _ALL_BYTES)
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", _ALL_BYTES.lower()
)


class WordBatch:
    """The words in a batch of texts, indexed as one flat sequence. A null text has no words.

    `joined` holds every word followed by a space, with word `i` at byte offset `starts[i]`. Text
    `t` spans words `bounds[t]:bounds[t + 1]`, and `owners[i]` is the text index of word `i`.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        data, offsets = flatten_bytes(texts)
        normalized = (
            np.insert(data, offsets[1:], _SPACE).tobytes().translate(translation_table)
        )
        data = np.frombuffer(normalized, np.uint8)
        is_word_byte = data != _SPACE
        is_word_end = np.roll(is_word_byte, 1) & ~is_word_byte
        self._text_starts = offsets + np.arange(len(offsets))
        self._source_ends = np.flatnonzero(is_word_end)
        joined = data[is_word_byte | is_word_end]
        self.joined = joined.tobytes()
        self.starts = np.concatenate([[0], np.flatnonzero(joined == _SPACE) + 1])
        self.bounds = np.searchsorted(self._source_ends, self._text_starts)
        self.owners = offsets_to_segment_ids(self.bounds)

    def __len__(self) -> int:
        return len(self.owners)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        digests = map(xxhash.xxh3_64_intdigest, self.joined.split(b" "))
        return np.fromiter(digests, np.uint64, len(self))

    def stem_hashes(self, size: int) -> np.ndarray:
        """Hash each word's first `size` bytes (at most 8), a prefix that inflected forms share."""
        padded = self.joined + bytes(8)
        prefixes = np.ndarray(len(self.joined), ">u8", padded, strides=(1,))[
            self.starts[:-1]
        ]
        stem_sizes = np.minimum(np.diff(self.starts) - 1, size).astype(np.uint64)
        return mix64(prefixes >> (64 - 8 * stem_sizes))

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every window of `size` words that lies within one text."""
        end_text_indices = self.owners[size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def window_hashes(
        self, start_indices: np.ndarray, size: int | np.ndarray
    ) -> np.ndarray:
        """Hash each word window in constant time. Collisions are possible, so verify matches."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[start_indices + size] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def windows_or_whole(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return window start indices and sizes, treating a shorter non-empty text as one window."""
        word_counts = np.diff(self.bounds)
        short_text_starts = self.bounds[:-1][(word_counts > 0) & (word_counts < size)]
        start_indices = np.sort(np.concatenate([self.windows(size), short_text_starts]))
        return start_indices, np.minimum(word_counts[self.owners[start_indices]], size)

    def phrases(
        self, start_indices: np.ndarray, size: int | np.ndarray
    ) -> Iterator[bytes]:
        """Yield the words of each window, joined by single spaces."""
        starts = self.starts[start_indices].tolist()
        ends = (self.starts[start_indices + size] - 1).tolist()
        return map(self.joined.__getitem__, map(slice, starts, ends))

    def byte_spans(
        self, start_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end UTF-8 byte offsets of each word span within its source text."""
        text_starts = self._text_starts[self.owners[start_indices]]
        first_word_sizes = (
            self.starts[start_indices + 1] - self.starts[start_indices] - 1
        )
        return (
            self._source_ends[start_indices] - first_word_sizes - text_starts,
            self._source_ends[last_indices] - text_starts,
        )

    def ended_by(self, text_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the first word that ends after the given byte offset in each text."""
        return self._source_ends.searchsorted(
            self._text_starts[text_indices] + offsets, "right"
        )

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.bounds) - 1)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        return (
            np.cumulative_sum(self.hashes * powers, include_initial=True),
            inverse_powers,
        )
