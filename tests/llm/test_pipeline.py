"""End-to-end tests for the five-stage corpus pipeline."""

import corpus_pipeline
from martwright.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    check_and_drop_extra_columns,
    read_stored_rows,
)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, plain_ids):
    toxic_rows = (
        queries.toxicity_scores(spark, corpus_dir).filter("predicted = 1").collect()
    )
    documents = read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    documents = [
        row
        for row in documents
        if row[0] not in {toxic_row.doc_id for toxic_row in toxic_rows}
    ]
    documents = [
        group[0]
        for group in brute_force.group_near_duplicates(
            brute_force.deduplicate_by_text(documents)
        )
    ]
    benchmark_items = read_stored_rows(corpus_dir, "benchmark", "item_id", "text")
    results = zip(
        documents,
        brute_force.compute_contamination(documents, benchmark_items, 10),
        strict=True,
    )
    expected = [
        (doc_id, plain_ids(text))
        for (doc_id, text), contamination in results
        if not contamination[2]
    ]
    brute_force.check_packing(
        corpus_pipeline.run(spark, corpus_dir).collect(), expected, 4096
    )


def test_stages_accept_extra_columns(spark, awkward_corpus):
    documents_df = create_documents_df(
        spark, [(1, None), (None, "some words"), (2, "other words")]
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        assert (
            check_and_drop_extra_columns(
                stage(spark, documents_df, awkward_corpus)
            ).count()
            == 3
        )
    assert pack_stage(spark, documents_df, awkward_corpus).count() == 3
