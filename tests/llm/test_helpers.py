"""Tests for word splitting, integer packing and running the CLI without installing the package."""

import os
import subprocess
import sys
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

import martwright
from martwright.llm.arrays import pack_sorted, unpack_sorted
from martwright.llm.words import ALPHANUMERIC_LOWER_TABLE, WHITESPACE_TABLE, WordBatch
from tests.llm.brute_force import plain_words, spaced_words
from tests.llm.corpus import read_stored_rows

text_lists = st.lists(st.none() | st.text(st.sampled_from("aB \t\x0b\x1c-_é 😀")))


@settings(deadline=None)
@given(
    text_lists,
    st.sampled_from(
        [(WHITESPACE_TABLE, spaced_words), (ALPHANUMERIC_LOWER_TABLE, plain_words)]
    ),
)
def test_word_splitting_matches_regex(texts, split_mode):
    translation_table, split_words = split_mode
    words = WordBatch(pa.array(["skipped", *texts], pa.string())[1:], translation_table)
    actual = [word.decode() for word in words.phrases(np.arange(len(words)), 1)]
    assert [actual[start:end] for start, end in pairwise(words.bounds)] == list(
        map(split_words, texts)
    )


@settings(deadline=None)
@given(text_lists)
def test_window_hashes_match_iff_phrases_match(texts):
    words = WordBatch(pa.array(texts, pa.string()), WHITESPACE_TABLE)
    windows = words.windows_or_whole(2)
    hashes = words.window_hashes(*windows)
    phrases = list(words.phrases(*windows))
    assert (
        len(set(hashes))
        == len(set(phrases))
        == len(set(zip(hashes, phrases, strict=True)))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1)).map(sorted))
def test_packed_integers_round_trip(values):
    assert unpack_sorted(pack_sorted(np.array(values, np.int64))).tolist() == values


def test_cli_ships_package_to_executors(awkward_corpus, tmp_path):
    root = str(Path(martwright.__file__).parents[1])
    bootstrap = f"sys.path.insert(0, {root!r}); runpy.run_module('martwright.llm', run_name='__main__')"
    command = [
        sys.executable,
        "-c",
        f"import runpy, sys; {bootstrap}",
        "benchmark_overlap",
    ]
    args = [awkward_corpus, "--output", str(tmp_path / "found.parquet")]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run([*command, *args], cwd=tmp_path, env=env, check=True, timeout=300)
    assert (5, True) in read_stored_rows(
        str(tmp_path), "found", "doc_id", "contaminated"
    )
