"""Tests the filtered join against a brute-force comparison of all blocks and templates. The notices are synthetic."""

import random
import re

import pytest

from cabledger.llm.licenses import PHRASES, TEMPLATES, license_notices, scan_licenses
from tests.llm.support import (
    assert_no_python_udfs,
    make_docs_df,
    lowercase_ascii,
    make_edge_case_rows,
    generate_unique_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def brute_force_license_matches(rows, templates, percent):
    template_sets = [(label, set(tokenize_words(text))) for label, text in templates]
    stride = max(len(tokenize_words(text)) for _, text in templates)
    phrases = [(label, phrase.split()) for label, phrase in PHRASES]
    for doc_id, text, *_ in rows:
        words = tokenize_words(text)
        phrase_matches = [
            (i, label)
            for i in range(len(words))
            for label, phrase_words in phrases
            if words[i : i + len(phrase_words)] == phrase_words
        ]
        template_matches = {
            (start, label, overlap / len(template))
            for start in range(0, max(len(words) - stride, 1), stride)
            for label, template in template_sets
            if 100 * (overlap := len(template & set(words[start : start + 2 * stride])))
            >= percent * len(template)
        }
        first_last_offsets = (
            (phrase_matches[0][0], phrase_matches[-1][0])
            if phrase_matches
            else (None, None)
        )
        phrase_labels = {label for _, label in phrase_matches}
        labels = (
            ",".join(sorted(label_set))
            for label_set in (
                phrase_labels,
                phrase_labels | {label for _, label, _ in template_matches},
            )
        )
        score = max(
            [
                float(bool(phrase_matches)),
                *(containment for *_, containment in template_matches),
            ]
        )
        yield doc_id, len(words), len(
            phrase_matches
        ), *first_last_offsets, *labels, score, sorted(
            start for start, *_ in template_matches
        )


def assert_matches_reference(result, rows, templates=TEMPLATES, percent=90):
    assert_same_rows(
        result.withColumn("matches", result["matches.start_word"]),
        brute_force_license_matches(rows, templates, percent),
    )


def test_sample_matches_reference(spark, sample_dir, sample_texts):
    result = license_notices(spark, sample_dir)
    assert_matches_reference(result, sample_texts.items())
    assert_no_python_udfs(result)


@pytest.mark.parametrize("percent", [30, 70, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    vocabulary = generate_unique_text(1, 30).split()
    weights = range(1, 31)
    templates = [
        (f"t{size}", " ".join(rng.choices(vocabulary, weights, k=size)))
        for size in range(2, 16)
    ]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(90)))
        for _ in range(150)
    ]
    result = scan_licenses(
        make_docs_df(spark, texts), templates, threshold=percent / 100
    )
    assert_matches_reference(result, enumerate(texts), templates, percent)


def test_detects_line_wrapped_or_edited_phrases_and_notices(spark):
    cases = {
        "CC-BY, cc_by; All\nRights  Reserved": (3, 0, 4, "cc-by,reserved"),
        "acc by, cc bye, cc é by, écc by": (0, None, None, ""),
        "# Permission is hereby granted, free of\n# charge, to ANY person getting a copy of this software": (
            (0, None, None, "mit")
        ),
        f"{generate_unique_text(1, 33)} the GNU Lesser General Public License": (
            1,
            36,
            36,
            "gpl,lgpl",
        ),
    }
    result = scan_licenses(make_docs_df(spark, cases)).select(
        "doc_id", "n_base", "first_word", "last_word", "labels"
    )
    assert [row[1:] for row in collect_sorted_rows(result)] == list(cases.values())


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *make_edge_case_rows(),
        (6, "under the MIT license"),
        (None, "cc by"),
        (None, "cc by"),
    ]
    assert_matches_reference(
        scan_licenses(with_conflicting_columns(make_docs_df(spark, rows))), rows
    )
    assert_matches_reference(scan_licenses(make_docs_df(spark, [])), [])
