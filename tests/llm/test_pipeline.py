"""Test that each pipeline stage processes the rows retained by the previous stage."""

import corpus_pipeline
from ratingloom.llm.corpus import Corpus
from ratingloom.operators.sizing import materialize
from tests.llm.helpers import (
    find_similar_pairs,
    read_column_by_id,
    shingles,
    label_connected_components,
    table,
)
from tests.llm.odd_corpus import odd_corpus


def get_retained_ids_by_stage(spark, documents, data_dir) -> list[set[int]]:
    retained_ids = []
    input_rows = set(documents.collect())
    for _, stage in corpus_pipeline.STAGES:
        input_dtypes = documents.dtypes
        documents = materialize(stage(spark, documents, data_dir)).df
        rows = documents.collect()
        if stage is not corpus_pipeline.pack:
            assert documents.dtypes == input_dtypes and input_rows.issuperset(rows)
        retained_ids.append({row.doc_id for row in rows})
    return retained_ids


def assert_duplicates_removed(texts, non_toxic, exact_deduped, fuzzy_deduped) -> None:
    assert exact_deduped == set(
        {texts[doc_id] or "": doc_id for doc_id in sorted(non_toxic)}.values()
    )
    shingle_sets = {doc_id: shingles(texts[doc_id], 5) for doc_id in exact_deduped}
    assert fuzzy_deduped == set(
        label_connected_components(
            shingle_sets, find_similar_pairs(shingle_sets, 0.8)
        ).values()
    )


def test_each_stage_retains_expected_documents(spark, medium_dir):
    texts = read_column_by_id(medium_dir, "documents", "text")
    documents = Corpus(spark, medium_dir).read("documents")
    non_toxic, exact_deduped, fuzzy_deduped, mixed, packed = get_retained_ids_by_stage(
        spark, documents, medium_dir
    )
    assert set(texts) > non_toxic > exact_deduped > fuzzy_deduped > mixed == packed
    labels = read_column_by_id(medium_dir, "labels", "toxic")
    assert sum(
        (doc_id in non_toxic) == toxic for doc_id, toxic in labels.items()
    ) < 0.03 * len(labels)
    assert_duplicates_removed(texts, non_toxic, exact_deduped, fuzzy_deduped)


def test_handles_edge_case_and_duplicate_rows_with_conflicting_columns(
    spark, odd_corpus_dir
):
    rows = odd_corpus()["documents"]
    documents = table(spark, "documents", rows * 2)
    non_toxic, exact_deduped, fuzzy_deduped, mixed, packed = get_retained_ids_by_stage(
        spark, documents, odd_corpus_dir
    )
    assert non_toxic == {row[0] for row in rows} and fuzzy_deduped >= mixed == packed
    assert_duplicates_removed(
        {row[0]: row[1] for row in rows}, non_toxic, exact_deduped, fuzzy_deduped
    )


def test_empty_corpus_returns_no_sequences(spark, empty_corpus_dir):
    packed = corpus_pipeline.run(spark, empty_corpus_dir)
    assert "sequence_id" in packed.columns and packed.collect() == []
