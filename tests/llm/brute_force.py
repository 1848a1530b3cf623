"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import re
import struct
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from functools import cache

import xxhash
from pyspark.sql import Row

from tests.llm.corpus import Document


def nulls_last_key(value: int | None) -> tuple:
    return (value is None, value or 0)


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def deduplicate_by_text(documents: list[Document]) -> list[Document]:
    sorted_docs = sorted(
        documents, key=lambda row: nulls_last_key(row[0]), reverse=True
    )
    return list(
        {
            re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or ""): row for row in sorted_docs
        }.values()
    )


@cache
def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    majority_bits = [
        2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(is_set << bit for bit, is_set in enumerate(majority_bits))


def find_connected_components(
    nodes: set[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    roots = {}
    for root in sorted(nodes):
        stack = [root] if roots.setdefault(root, root) == root else []
        while stack:
            node = stack.pop()
            neighbors = [
                other for other in nodes if other not in roots and has_edge(node, other)
            ]
            roots.update(dict.fromkeys(neighbors, root))
            stack += neighbors
    return roots


def group_near_duplicates(documents: list[Document]) -> list[list[Document]]:
    """Return groups of near-duplicate documents, each sorted by id with nulls last."""
    fingerprints = {fingerprint(text) for _, text in documents}
    roots = find_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 2
    )
    groups = defaultdict(list)
    for row in sorted(documents, key=lambda row: nulls_last_key(row[0])):
        groups[roots[fingerprint(row[1])]].append(row)
    return list(groups.values())


def without_repeated_bytes(documents: list[Document], length: int) -> list[tuple]:
    """Deduplicate substrings across documents, returning (doc_id, n_bytes, spans, kept_bytes)."""
    first_doc_ids, rows = {}, []
    for doc_id, text in sorted(documents, key=lambda row: nulls_last_key(row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first_doc_ids.setdefault(data[i : i + length], doc_id) != doc_id:
                removal_mask[i : i + length] = b"\1" * length
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        rows.append((doc_id, len(data), spans, kept_bytes))
    return rows


def remove_repeated_ngrams(documents: list[Document], window: int) -> list[tuple]:
    """Remove all repeated n-grams, returning (doc_id, n_words, n_removed, kept_text) rows."""
    tokenized_docs = [spaced_words(text) for _, text in documents]
    counts = Counter(
        ngram for words in tokenized_docs for ngram in _get_ngrams(words, window)
    )
    rows = []
    for (doc_id, _), words in zip(documents, tokenized_docs, strict=True):
        starts = [
            i for i, ngram in enumerate(_get_ngrams(words, window)) if counts[ngram] > 1
        ]
        removed_indices = {i + offset for i in starts for offset in range(window)}
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        rows.append((doc_id, len(words), len(removed_indices), kept_text))
    return rows


def compute_contamination(
    documents: list[Document], items: list[Document], window: int
) -> list[tuple]:
    """Compute benchmark n-gram overlap, returning (doc_id, n_words, n_hit, item_ids) rows."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := plain_words(text):
            for ngram in _get_ngrams(words, min(window, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    rows, sizes = [], set(map(len, item_ids_by_ngram))
    for doc_id, text in documents:
        words = plain_words(text)
        matched_indices = set()
        matched_item_ids = set()
        for size in sizes:
            for i, ngram in enumerate(_get_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_indices.update(range(i, i + size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_indices),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return rows


def check_packing(
    chunks: list[Row], encoded_docs: list[tuple], max_length: int
) -> list[int]:
    """Assert that the chunks exactly cover the (doc_id, ids) documents; return sequence lengths."""
    expected = Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )
    actual = Counter(
        (chunk.doc_id, chunk.doc_tokens, *token)
        for chunk in chunks
        for token in enumerate(
            struct.unpack(f"<{chunk.length}I", chunk.token_ids), chunk.start
        )
    )
    assert dict(actual) == dict(expected)
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.length > 0
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values(), default=0) <= max_length
    return list(sequence_lengths.values())


def _get_ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
