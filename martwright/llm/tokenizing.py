"""Encode texts as token ids using a Hugging Face `tokenizers` tokenizer file."""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Callable
from functools import lru_cache, partial, reduce
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from martwright.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
)

# Operators return token ids as little-endian unsigned 32-bit integers in a binary column.
ID_TYPE = np.dtype("<u4")

_CACHE_SLOTS = 1 << 20
_FIELD_BYTES = 24
_PADDING = b" " * _FIELD_BYTES
_FIELD_DTYPE = np.dtype((np.void, _FIELD_BYTES))
_SLOT_DTYPE = np.dtype(
    [("word", _FIELD_DTYPE), ("ids", _FIELD_DTYPE), ("size", np.uint8)]
)

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD = re.compile(f"([{_LETTERS}]*)([{re.escape(_PUNCTUATION)}]*)")

# Probe text for detecting how a tokenizer splits. It covers each character class on both sides of
# each ASCII whitespace character, each letter inside a word, and each trailing punctuation pair.
_PROBE_SAMPLES = ("a", "Éé", "7", ".", "'s", "\N{COMBINING ACUTE ACCENT}", "語")
_PROBE_TEXT = " ".join(
    [
        *map(
            "".join, product(_PROBE_SAMPLES, [*string.whitespace, "  "], _PROBE_SAMPLES)
        ),
        *(f"{letter}e{letter}{letter}." for letter in _LETTERS),
        *map("".join, product("a", _PUNCTUATION, _PUNCTUATION)),
    ]
)

EncodeFn = Callable[[str], list[int]]


class TokenEncoder:
    """Encodes texts without special tokens and appends `end_id`. A null text yields only `end_id`.

    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int) -> None:
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.dtype = np.dtype("<u2") if max_id < 1 << 16 else ID_TYPE
        self._end = np.array(end_id, self.dtype).tobytes()
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as the raw bytes of a `dtype` array."""
        ids = _load_batch_encoder(self._definition.value, self.dtype.char)(
            texts.fill_null("")
        )
        return pc.binary_join_element_wise(ids, self._end, b"")


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids for recently seen short words."""

    def __init__(
        self, ids: EncodeFn, type_code: str, num_slots: int = _CACHE_SLOTS
    ) -> None:
        self._encode = partial(_encode_to_bytes, ids, type_code)
        self._table = np.zeros(num_slots, _SLOT_DTYPE)
        self._table["word"] = _PADDING

    def encode(self, texts: pa.Array) -> pa.Array:
        """Look up each distinct word in the batch once, then concatenate the token ids per text."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.cast(pa.binary()).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _ids_of(self, words: pa.Array) -> pa.Array:
        keys, word_sizes = _to_fixed_width(words)
        hashes = reduce(
            lambda acc, chunk: mix64(acc + chunk), keys[:, None].view(np.uint64).T, 0
        )
        slots = hashes % len(self._table)
        cached = self._table[slots]
        is_miss = cached["word"] != keys
        new_ids = pa.array(
            map(self._encode, words.filter(is_miss).to_numpy(False)), pa.binary()
        )
        entries = np.zeros(len(new_ids), _SLOT_DTYPE)
        entries["ids"], id_sizes = _to_fixed_width(new_ids)
        entries["word"], entries["size"] = keys[is_miss], id_sizes
        # Cached keys always end in padding, so a truncated longer word can never match one.
        cacheable = (word_sizes[is_miss] < _FIELD_BYTES) & (id_sizes <= _FIELD_BYTES)
        self._table[slots[is_miss][cacheable]] = entries[cacheable]
        byte_mask = np.arange(_FIELD_BYTES) < cached["size"][:, None]
        cached_ids = to_binary_array(
            cached["ids"][:, None].view(np.uint8)[byte_mask],
            sizes_to_offsets(cached["size"]),
        )
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)


def _to_fixed_width(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return byte strings truncated or space-padded to a fixed width, and their original sizes."""
    padded = pc.binary_join_element_wise(values, _PADDING, b"")
    data, _ = flatten_bytes(pc.binary_slice(padded, 0, _FIELD_BYTES))
    return data.view(_FIELD_DTYPE), pc.binary_length(values).to_numpy()


@lru_cache(maxsize=1)
def _load_batch_encoder(
    definition: str, type_code: str
) -> Callable[[pa.Array], pa.Array]:
    """Load a tokenizer once per worker and return the fastest encoder that matches it on the probe.

    A tokenizer that splits on whitespace and discards it gives the same ids when applied per word,
    so common words can be cached. Any other tokenizer falls back to encoding the full text.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_uncached(texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_encode_to_bytes(encode_text, type_code, text) for text in raw_texts],
            pa.binary(),
        )

    cached_encoders = [
        _WordCache(fn, type_code).encode
        for fn in (_with_fast_path(tokenizer, encode_text), encode_text)
    ]
    probe = pa.array([_PROBE_TEXT])
    return next(
        (
            encode
            for encode in cached_encoders
            if encode(probe) == encode_uncached(probe)
        ),
        encode_uncached,
    )


def _with_fast_path(tokenizer: Tokenizer, ids: EncodeFn) -> EncodeFn:
    """Wrap `ids` to send plain words (Latin letters, then punctuation) directly to the model.

    Normalization and pre-tokenization dominate the cost of encoding a word. For plain words both
    work character by character, so their results can be precomputed.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        normalizer is None
        or pre_tokenizer is None
        or any(map(_PLAIN_WORD.fullmatch, added_tokens))
    ):
        return ids
    pieces_by_char = {
        c: pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(c))
        for c in _LETTERS + _PUNCTUATION
    }
    translation_table = {
        ord(c): "".join(piece for piece, _ in pieces)
        for c, pieces in pieces_by_char.items()
    }
    tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return ids(word)
        parts = filter(None, match.groups())
        return [
            token.id
            for part in parts
            for token in tokenize(part.translate(translation_table))
        ]

    return encode_word


def _encode_to_bytes(ids: EncodeFn, type_code: str, text: bytes) -> bytes:
    return array(type_code, ids(text.decode(errors="replace"))).tobytes()
