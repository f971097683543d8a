"""Tests that each pipeline stage processes the output of the previous stage."""

import hashlib

import pyarrow.parquet as pq

import corpus_pipeline
from cabledger.llm.groups import checkpoint_rows
from tests.llm.support import (
    make_docs_df,
    make_edge_case_rows,
    generate_unique_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_applies_every_stage_to_edge_case_rows(spark):
    duplicate_rows = [
        (10, generate_unique_text(5, 100).upper(), "en", "web"),
        (11, generate_unique_text(5, 100) + " and more", "en", "web"),
    ]
    docs = with_conflicting_columns(
        make_docs_df(
            spark,
            [*make_edge_case_rows(), *duplicate_rows, (12, "1234 !?", "en", "web")],
        )
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs.dtypes
        results.append(checkpoint_rows(stage(spark, results[-1], "unused")))
    _, language_filtered_df, exact_deduped_df, near_deduped_df, mixed_df, encoded_df = (
        results
    )

    retained_ids = [(doc_id,) for doc_id in (4, 5, 6, 6, None, -(2**63))]
    assert_same_rows(
        language_filtered_df.select("doc_id"), [*retained_ids, (5,), (10,), (11,)]
    )
    assert_same_rows(exact_deduped_df.select("doc_id"), [*retained_ids, (11,)])
    assert_same_rows(near_deduped_df.select("doc_id"), retained_ids)
    sampled_rows = collect_sorted_rows(mixed_df.select("doc_id", "text"))
    assert sampled_rows and set(sampled_rows) <= set(
        collect_sorted_rows(near_deduped_df.select("doc_id", "text"))
    )
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in sampled_rows
    ]
    assert_same_rows(encoded_df.select("doc_id", "decoded_sha256"), expected)


def test_handles_empty_corpus(spark, tmp_path):
    pq.write_table(make_docs_df(spark, []).toArrow(), tmp_path / "documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "n_tokens",
        "ids",
        "ids_sha256",
        "decoded_sha256",
    ]
