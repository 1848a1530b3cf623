"""Tests for the toxicity model and FTRL learner. The toxic words are synthetic nonsense words."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from martwright.llm import queries
from martwright.llm.ftrl import FtrlLearner, log_likelihood_ratios
from martwright.llm.toxicity import drop_toxic, train_model
from tests.llm.corpus import (
    TOXIC_WORDS,
    create_documents_df,
    check_and_drop_extra_columns,
    generate_text,
    read_stored_rows,
    write_corpus_tables,
)
from tests.support import assert_rows_equal, table


@pytest.fixture(scope="module")
def model(spark, awkward_corpus):
    return queries.train_toxicity_model(spark, awkward_corpus)


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    toxic_scores, clean_scores = (
        np.array([row.score for row in scored_rows if labels.get(row.doc_id) == label])
        for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.97
    assert (toxic_scores >= 0.3).mean() > 0.85
    assert (clean_scores >= 0.3).mean() < 0.01


def test_does_not_overfit_with_few_toxic_examples(spark):
    def make_text(n):
        return (
            f"{generate_text(n, 400)} {TOXIC_WORDS[n // 10 % 3] if n % 10 == 0 else ''}"
        )

    documents_df = create_documents_df(spark, [(n, make_text(n)) for n in range(120)])
    labels_df = table(
        spark, "doc_id bigint, toxic int", [(n, int(n % 10 == 0)) for n in range(120)]
    )
    scores = train_model(documents_df, labels_df).score_texts(
        pa.array(map(make_text, range(1000, 1300)))
    )
    assert np.flatnonzero(scores.to_numpy() >= 0.3).tolist() == list(range(0, 300, 10))


def test_query_scores_every_document(spark, corpus_dir):
    scored_df = queries.toxicity_scores(spark, corpus_dir)
    is_valid = col("score").between(0, 1) & (
        (col("score") >= 0.3) == (col("predicted") == 1)
    )
    expected = [
        (doc_id, doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2, True)
        for (doc_id,) in read_stored_rows(corpus_dir, "documents", "doc_id")
    ]
    assert_rows_equal(scored_df.select("doc_id", "held_out", is_valid), expected)


def test_held_out_labels_do_not_leak_into_training(
    spark, awkward_corpus, model, tmp_path
):
    flipped_labels = [
        (
            doc_id,
            1,
            1 - (toxic or 0) if zlib.crc32(str(doc_id).encode()) % 4 == 2 else toxic,
        )
        for doc_id, toxic in read_stored_rows(
            awkward_corpus, "labels", "doc_id", "toxic"
        )
    ]
    documents = read_stored_rows(awkward_corpus, "documents", "doc_id", "text")
    reordered_documents = [(*row, "xx", "elsewhere", 0) for row in reversed(documents)]
    data_dir = write_corpus_tables(
        tmp_path, documents=reordered_documents, labels=flipped_labels
    )
    models = model, queries.train_toxicity_model(spark, data_dir)
    before, after = (
        dict(zip(trained.coordinates, trained.weights, strict=True))
        for trained in models
    )
    assert after == before


def test_filter_drops_only_toxic_rows_regardless_of_length(spark, model, documents):
    toxic_rows = [
        (50, f"{generate_text(50, 40_000)} {TOXIC_WORDS[0].upper()}, {TOXIC_WORDS[1]}!")
    ]
    filtered_df = check_and_drop_extra_columns(
        drop_toxic(create_documents_df(spark, documents + toxic_rows), model, 0.3)
    )
    assert_rows_equal(filtered_df, documents)


def test_weights_are_sparse(model):
    assert 0 < len(model.weights) < 100


def test_sharded_training_learns_skip_gram_word_order(spark):
    def make_text(n):
        first, second = ("dog", "bites") if n % 2 else ("bites", "dog")
        return (
            f"{generate_text(n, 8)} {first} filler{n} {second} {generate_text(-n, 8)}"
        )

    documents_df = create_documents_df(spark, [(n, make_text(n)) for n in range(1200)])
    labels_df = table(
        spark, "doc_id bigint, toxic int", [(n, n % 2) for n in range(1200)]
    )
    model = train_model(
        documents_df,
        labels_df,
        max_examples=900,
        learner=FtrlLearner(shard_examples=300),
    )
    scores = model.score_texts(
        pa.array([make_text(n) for n in range(5000, 5100)])
    ).to_numpy()
    assert scores[1::2].min() > 0.7 > 0.3 > scores[::2].max()


def test_feature_selection_aggregates_across_shards(spark):
    def make_text(n):
        return f"note{n} rare{n // 30:02d}" if n % 10 == 0 else f"note{n}"

    documents_df = create_documents_df(spark, [(n, make_text(n)) for n in range(600)])
    labels_df = table(
        spark, "doc_id bigint, toxic int", [(n, int(n % 10 == 0)) for n in range(600)]
    )
    # Disable L1 regularization so every feature passed to the learner gets a weight.
    unsharded_model, sharded_model = (
        train_model(
            documents_df,
            labels_df,
            learner=FtrlLearner(l1=0.0, rounds=1, shard_examples=shard_size),
        )
        for shard_size in (600, 100)
    )
    assert len(unsharded_model.coordinates) > 60
    assert sharded_model.coordinates.tolist() == unsharded_model.coordinates.tolist()


def test_scores_default_to_one_half_without_labels(spark):
    model = train_model(
        create_documents_df(spark, [(1, "x")]),
        table(spark, "doc_id bigint, toxic int", []),
    )
    assert model.score_texts(pa.array(["x", "", None])).to_pylist() == [0.5] * 3


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_always_predicts_that_class(spark, label):
    labels_df = table(spark, "doc_id bigint, toxic int", [(1, label), (2, label)])
    model = train_model(create_documents_df(spark, [(1, "x y"), (2, None)]), labels_df)
    scores = model.score_texts(pa.array(["x", "new", None])).to_pylist()
    assert scores == pytest.approx([label] * 3, abs=0.01)


def test_log_likelihood_ratios_of_independent_and_perfectly_predictive_features():
    ratios = log_likelihood_ratios(
        np.array([[5, 10, 10, 0], [5, 10, 0, 10]]), np.array([10, 10])
    )
    assert ratios == pytest.approx([0, 0, 40 * np.log(2), 40 * np.log(2)])


def test_weight_formula():
    learner = FtrlLearner(alpha=0.5, beta=1.0, l1=2.0, l2=2.0)
    weights = learner.weights(
        np.array([-2.0, 1.0, -6.0, 12.0]), np.array([9.0, 9.0, 4.0, 9.0])
    )
    assert weights.tolist() == [0, 0, 0.5, -1]
