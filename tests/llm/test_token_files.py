"""Tests for tokenization, Elias-Fano encoding and the token file format."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm import elias_fano, files, queries, tokenizing
from martwright.llm.token_files import (
    TokenFileReader,
    read_token_files,
    write_token_files,
)
from martwright.llm.tokenizing import TokenEncoder
from tests.llm.brute_force import pack_token_ids, nulls_last_key
from tests.llm.corpus import create_documents_df, generate_text, read_stored_rows
from tests.support import assert_rows_equal, table

edge_case_characters = st.sampled_from(" \t\n\v\x1c\x85\u00a0\u0301'sSΣİe.7<|>")
edge_case_texts = st.text(edge_case_characters | st.characters(codec="utf-8"))
plain_texts = st.from_regex(r"([A-Za-zÀ-ÿ]{0,9}[!-/:-@]{0,3} )*", fullmatch=True)


def iter_documents_in_file_order(documents, plain_ids):
    """Yield each document's ID, start offset and token IDs in token file order."""
    start = 0
    for doc_id, text in sorted(
        documents, key=lambda row: (nulls_last_key(row[0]), row[1] or "")
    ):
        ids = plain_ids(text)
        yield doc_id, start, ids
        start += len(ids)


@settings(deadline=None, max_examples=500)
@given(edge_case_texts | plain_texts)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, text):
    (ids,) = encoder.encode(pa.array([text])).to_pylist()
    assert np.frombuffer(ids, encoder.dtype).tolist() == plain_ids(text)


@pytest.mark.parametrize("slots", [5, 5000])
def test_word_cache_handles_slot_collisions_and_long_shared_prefixes(plain_ids, slots):
    cache = tokenizing._WordCache(lambda word: plain_ids(word)[:-1], "I", slots)
    text = " ".join(
        [
            generate_text(0, 2000),
            "a\0",
            "a",
            "\0" * 24,
            *("!" * n for n in range(20, 30)),
        ]
    )
    for _ in range(2):
        assert cache.encode(pa.array([text])).to_pylist() == [
            pack_token_ids(plain_ids(text)[:-1])
        ]


def test_round_trip_with_whitespace_preserving_tokenizer_and_id_over_16_bits(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  words\n"
    output_dir = write_token_files(
        create_documents_df(spark, [(1, text)]), TokenEncoder(spark, path, 70_000)
    )
    ids = [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        70_000,
    ]
    assert_rows_equal(
        read_token_files(spark, output_dir), [(1, 0, len(ids), pack_token_ids(ids))]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2**64 - 1) | st.integers(0, 999), st.integers(1, 200))
    )
)
def test_elias_fano_select_supports_random_access(runs):
    values = sorted(value for value, repeats in runs for _ in range(repeats))
    encoded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert len(encoded) == len(values)
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_encoded_size_is_near_optimal():
    boundaries = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    assert 8 * len(elias_fano.encode(boundaries)) / 100_000 < np.log2(1000) + 2.5


def test_elias_fano_rejects_unsorted_values_and_out_of_range_indices():
    with pytest.raises(ValueError, match="sorted"):
        elias_fano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        elias_fano.EliasFano(elias_fano.encode(np.array([1, 2]))).select(np.array([2]))


def test_query_matches_brute_force(spark, corpus_dir, plain_ids):
    documents = read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, start, ids in iter_documents_in_file_order(documents, plain_ids)
    ]
    assert_rows_equal(queries.stored_tokens(spark, corpus_dir), expected)


def test_round_trip_over_many_files(
    spark, documents, encoder, plain_ids, small_batches
):
    output_dir = write_token_files(
        create_documents_df(spark, documents), encoder, file_bytes=1000
    )
    expected = [
        (*metadata, len(ids), pack_token_ids(ids))
        for *metadata, ids in iter_documents_in_file_order(documents, plain_ids)
    ]
    assert_rows_equal(read_token_files(spark, output_dir), expected)


def test_reads_single_document_without_spark(spark, encoder, plain_ids, tmp_path):
    documents = [(3 * n, generate_text(n, n % 7)) for n in range(9000)]
    write_token_files(
        table(spark, "doc_id int, text string", documents), encoder, str(tmp_path)
    )
    (path,) = tmp_path.glob("*.tokens")
    with files.open_input_file(str(path)) as file:
        reader = TokenFileReader(file)
        assert reader[8500].tolist() == plain_ids(documents[8500][1])
        assert reader.doc_ids(np.array([8500])).to_pylist() == [3 * 8500]
        (num_tokens,) = reader.offsets(np.array([len(reader)]))
        assert file.size() - 2 * num_tokens < 2 * len(documents)
    assert (
        read_token_files(spark, str(tmp_path)).select("start").distinct().count()
        == 9000
    )
