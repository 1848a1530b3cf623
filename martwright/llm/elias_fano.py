"""Elias-Fano encoding of a non-decreasing sequence, with random access by position.

For n values up to u, the low log2(u / n) bits of each value are stored verbatim. The high bits are
unary-coded: value i sets bit `high + i` in a vector of at most 3n bits. The position of every 128th
set bit is sampled, so `select` only needs to popcount a few words. In total a value takes less than
log2(u / n) + 3 bits: about 12 for the boundaries of 1,000-token documents, instead of 64.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<III")
_SAMPLE_STEP = 128


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of fewer than 2^30 unsigned 64-bit values."""
    values = values.astype(np.uint64)
    count = len(values)
    if count >= 1 << 30 or (values[1:] < values[:-1]).any():
        raise ValueError("The values must be sorted and fewer than 2^30.")
    low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    low_bits = np.empty((count, low_width), bool)
    for bit in range(low_width):
        low_bits[:, bit] = (values >> bit) & 1
    bit_positions = (values >> low_width).astype(np.int64) + np.arange(count)
    high_bits = np.zeros(bit_positions.max(initial=0) + 1, bool)
    high_bits[bit_positions] = True
    high_words = _pack_bits(high_bits)
    header = _HEADER.pack(count, low_width, len(high_words) // 8)
    samples = bit_positions[::_SAMPLE_STEP].astype("<u4").tobytes()
    return header + samples + high_words + _pack_bits(low_bits.ravel())


class EliasFano:
    """A view of an encoded sequence that supports random access without full decoding."""

    def __init__(self, encoded: bytes) -> None:
        self._count, self._low_width, num_high_words = _HEADER.unpack_from(encoded)
        self._samples = np.frombuffer(
            encoded, "<u4", -(-self._count // _SAMPLE_STEP), _HEADER.size
        )
        words = np.frombuffer(
            encoded, "<u8", offset=_HEADER.size + self._samples.nbytes
        )
        self._highs = words[:num_high_words]
        self._lows = words[num_high_words:]

    def __len__(self) -> int:
        return self._count

    def select(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at `positions`, which need not be sorted, as uint64."""
        if ((positions < 0) | (positions >= self._count)).any():
            raise IndexError("A position lies outside the sequence.")
        high_bits = (self._place_of_set_bit(positions) - positions).astype(np.uint64)
        return (high_bits << self._low_width) | self._low_bits(positions)

    def _place_of_set_bit(self, ranks: np.ndarray) -> np.ndarray:
        word_indices, bit_offsets = np.divmod(
            self._samples[ranks // _SAMPLE_STEP].astype(np.uint64), 64
        )
        words = self._highs[word_indices] >> bit_offsets << bit_offsets
        remaining = ranks % _SAMPLE_STEP
        active = np.arange(len(ranks))
        while len(
            active := active[remaining[active] >= np.bitwise_count(words[active])]
        ):
            remaining[active] -= np.bitwise_count(words[active])
            word_indices[active] += 1
            words[active] = self._highs[word_indices[active]]
        bit_positions = word_indices.astype(np.int64) * 64
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(words & ((1 << half_width) - 1))
            in_upper_half = remaining >= lower_popcount
            remaining -= in_upper_half * lower_popcount
            bit_positions += in_upper_half * half_width
            words = np.where(in_upper_half, words >> half_width, words)
        return bit_positions

    def _low_bits(self, positions: np.ndarray) -> np.ndarray:
        word_indices, shift = np.divmod(positions * self._low_width, 64)
        shift = shift.astype(np.uint64)
        next_word_bits = (
            self._lows.take(word_indices + 1, mode="clip") << 1 << (63 - shift)
        )
        return ((self._lows[word_indices] >> shift) | next_word_bits) & (
            (1 << self._low_width) - 1
        )


def _pack_bits(bits: np.ndarray) -> bytes:
    packed = np.packbits(bits, bitorder="little").tobytes()
    return packed + bytes(8 - len(packed) % 8)
