"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from martwright.llm import queries
from tests.llm.corpus import (
    TOXIC_WORDS,
    make_edge_case_documents,
    generate_text,
    write_corpus_tables,
)
from tests.support import settings


@pytest.fixture(params=["awkward", "only nulls", "empty"])
def documents(request) -> list:
    corpora = {
        "awkward": make_edge_case_documents(),
        "only nulls": [(None, None)],
        "empty": [],
    }
    return corpora[request.param]


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory) -> str:
    toxic_docs = [
        (1000 + n, f"{generate_text(n, 30)} {TOXIC_WORDS[n % 4]} {TOXIC_WORDS[n % 3]}")
        for n in range(20, 60)
    ]
    non_toxic_docs = [(2000 + n, generate_text(2000 + n, 30)) for n in range(120)]
    documents = [*make_edge_case_documents(), *toxic_docs, *non_toxic_docs]
    urls = [
        None,
        "",
        "https://A.Example.org/en/12?x",
        "http://b.com/de/",
        "ftp://c.net/é x\r\ny",
    ]
    return write_corpus_tables(
        tmp_path_factory.mktemp("awkward_corpus"),
        documents=[{"doc_id": doc_id, "text": text} for doc_id, text in documents],
        labels=[
            *((doc_id, None, 1) for doc_id, _ in toxic_docs),
            *((doc_id, 1, 0) for doc_id, _ in non_toxic_docs),
            *[(None, 1, 1), (4, 1, None), (1, 1, 0), (1, 1, 0), (99_999, 1, 1)],
        ],
        pages=[
            (doc_id, urls[n % 5], text)
            for n, (doc_id, text) in enumerate(make_edge_case_documents())
        ],
        benchmark=[
            *[
                (9, generate_text(1, 25)),
                (10, generate_text(1, 12).upper()),
                (10, generate_text(6, 11)),
                (11, "ONE, two!"),
            ],
            *[
                (None, generate_text(329, 10)),
                (12, None),
                (13, "?!"),
                (14, generate_text(77, 30)),
            ],
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample_dir", "awkward_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def encoder(spark):
    return queries.load_token_encoder(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that encodes a text in a single tokenizer call."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME)
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture
def small_batches(spark):
    """Disable AQE partition coalescing and limit Arrow batches to three rows."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    with settings(spark, conf):
        yield
