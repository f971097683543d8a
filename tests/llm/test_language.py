"""Tests language detection on held-out documents using only their text. The toy languages are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabledger.llm.language import (
    filter_by_language,
    detect_language,
    fit_profiles,
    predicted_languages,
)
from tests.llm.support import (
    make_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

# The first two languages share an alphabet, so only character order distinguishes them.
SYLLABLES = {
    "forth": ["kat", "mil", "sor"],
    "back": ["tak", "lim", "ros"],
    "east": ["東京", "大阪", "京都"],
}


def generate_language_text(language, seed, num_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


def predict_languages(docs, profiles):
    return collect_sorted_rows(
        docs.select("doc_id", detect_language("text", profiles).alias("found")).select(
            "doc_id", "found.*"
        )
    )


@pytest.fixture
def lessons(spark):
    return make_docs_df(
        spark,
        [
            (seed, generate_language_text(language, seed), language)
            for language in SYLLABLES
            for seed in range(9)
        ],
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    true_labels = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    masked_labels = pa.array(
        "leaked" if doc_id in held_out_ids else language
        for doc_id, language in true_labels.items()
    )
    pq.write_table(
        table.drop_columns("lang").append_column("lang", masked_labels),
        tmp_path / "documents.parquet",
    )
    rows = predicted_languages(spark, str(tmp_path)).collect()
    assert (
        len(rows) == len(true_labels)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert all(row.lang_pred != "leaked" and 0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_detection_is_order_sensitive_and_case_insensitive(spark, lessons):
    texts = [
        generate_language_text("forth", 99).upper(),
        generate_language_text("back", 99).replace(" ", "-1-"),
        generate_language_text("east", 99, 3),
        "12 ½ _ 😀",
    ]
    predictions = predict_languages(make_docs_df(spark, texts), fit_profiles(lessons))
    assert [row[1] for row in predictions] == ["forth", "back", "east", "und"]


def test_profiles_are_independent_of_partitioning(lessons):
    assert np.array_equal(
        fit_profiles(lessons.coalesce(1)).prototypes, fit_profiles(lessons).prototypes
    )


def test_profiles_are_independent_of_chunk_size(lessons, monkeypatch):
    expected = fit_profiles(lessons).prototypes
    monkeypatch.setattr("cabledger.llm.language.CHARACTERS_PER_STEP", 2)
    hyphenated_df = lessons.selectExpr("lang", "replace(text, ' ', ' - ') AS text")
    assert np.array_equal(fit_profiles(hyphenated_df).prototypes, expected)


def test_filter_drops_unknown_excluded_and_tied_languages(spark, lessons):
    texts = [
        generate_language_text("forth", 99),
        generate_language_text("east", 99),
        "жук ёж щука",
        "42",
        None,
    ]
    docs = with_conflicting_columns(make_docs_df(spark, texts))
    profiles = fit_profiles(lessons)
    assert filter_by_language(docs, profiles).dtypes == docs.dtypes
    assert_same_rows(filter_by_language(docs, profiles).select("doc_id"), [(0,), (1,)])
    assert_same_rows(
        filter_by_language(docs, profiles, ["east"]).select("doc_id"), [(1,)]
    )
    tied_profiles = fit_profiles(
        make_docs_df(
            spark,
            [
                (1, generate_language_text("forth", 1), "b"),
                (1, generate_language_text("forth", 1), "a"),
            ],
        )
    )
    assert (
        predict_languages(docs, tied_profiles)[0][1] == "a"
        and filter_by_language(docs, tied_profiles).count() == 0
    )


def test_handles_edge_case_rows_and_empty_training_set(spark):
    docs = with_conflicting_columns(make_docs_df(spark, make_edge_case_rows()))
    expected = [
        (doc_id, "en" if text and text.strip() else "und")
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(
        [row[:2] for row in predict_languages(docs, fit_profiles(docs))], expected
    )
    empty_profiles = fit_profiles(make_docs_df(spark, []))
    assert {row[1:] for row in predict_languages(docs, empty_profiles)} == {
        ("und", 0.0, 0.0)
    }
    assert filter_by_language(docs, empty_profiles).count() == 7
    assert predict_languages(make_docs_df(spark, []), empty_profiles) == []
