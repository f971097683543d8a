"""Tests that exact deduplication is equivalent to grouping by the full text."""

import duckdb
from pyspark.sql.functions import lit

from cabledger import expected
from cabledger.llm import exact_dedup
from cabledger.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_copies,
    mark_exact_duplicates,
)
from tests.llm.support import (
    assert_no_python_udfs,
    make_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def get_duplicate_flags(docs, **options):
    return mark_exact_duplicates(docs, **options).select(
        "doc_id", "keep_id", "group_size", "kept"
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected_table = conn.sql(expected.sql("exact_copies")).to_arrow_table()
    result = exact_copies(spark, sample_dir)
    assert result.columns == expected_table.schema.names
    assert_same_rows(result, expected_table)
    assert_no_python_udfs(result)


def test_case_folding_is_opt_in_and_ascii_only(spark):
    docs = make_docs_df(spark, ["Café", "CAFé", "CAFÉ", "Café"])
    assert_same_rows(
        get_duplicate_flags(docs),
        [(0, 0, 2, True), (1, 1, 1, True), (2, 2, 1, True), (3, 0, 2, False)],
    )
    case_folded_df = get_duplicate_flags(docs, keep_largest=True, fold_case=True)
    assert_same_rows(
        case_folded_df,
        [(0, 3, 3, False), (1, 3, 3, False), (2, 2, 1, True), (3, 3, 3, True)],
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "content_hash", lambda content: lit(b"always"))
    expected_rows = [(0, 0, 2, True), (1, 1, 1, True), (2, 0, 2, False)]
    assert_same_rows(
        get_duplicate_flags(make_docs_df(spark, ["a", "b", "a"])), expected_rows
    )


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(make_docs_df(spark, make_edge_case_rows()))
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 6, 6, None, -(2**63))]
    empty_text_rows = [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False)]
    assert_same_rows(
        get_duplicate_flags(docs),
        [*unique_rows, *empty_text_rows, (5, 5, 2, True), (5, 5, 2, True)],
    )
    deduped_df = drop_exact_duplicates(docs, keep_largest=True)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"), [(2,), (5,), *(row[:1] for row in unique_rows)]
    )


def test_handles_empty_input(spark):
    assert get_duplicate_flags(make_docs_df(spark, [])).isEmpty()
