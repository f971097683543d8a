"""Tests suffix sorting and substring deduplication against brute-force reference implementations."""

import hashlib
import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabledger.llm.suffix_dedup import (
    WINDOWS_PER_STEP,
    remove_repeated_strings,
    repeated_string_removal,
)
from cabledger.llm.suffix_sort import common_prefix_lengths, suffix_array
from tests.llm.support import (
    make_docs_df,
    make_edge_case_rows,
    generate_unique_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_suffix_dedup(rows, length):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]

    def hash_windows(text):
        return (
            hash(text[start : start + length])
            for start in range(len(text) - length + 1)
        )

    counts = Counter(
        window_hash for _, text in texts for window_hash in hash_windows(text)
    )
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                removed_mask[start : start + length] = True
        num_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        yield doc_id, len(text), num_spans, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def assert_matches_reference(docs, rows, length, **options):
    result = remove_repeated_strings(docs, length, **options).selectExpr(
        "doc_id", "n_bytes", "size(spans)", "kept"
    )
    assert_same_rows(result, brute_force_suffix_dedup(rows, length))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 97, 255]), st.booleans()), min_size=1),
    st.integers(1, 60),
)
def test_two_stage_suffix_sort_matches_naive_sort(marked_bytes, depth):
    text = bytes(byte for byte, _ in marked_bytes)
    suffix_mask = np.array([is_selected for _, is_selected in marked_bytes])
    sorted_offsets = suffix_array(np.frombuffer(text, np.uint8), suffix_mask, depth)
    prefixes = [text[start : start + depth] for start in sorted_offsets]
    assert sorted(sorted_offsets) == np.flatnonzero(suffix_mask).tolist()
    assert prefixes == sorted(prefixes)
    lcp_lengths = common_prefix_lengths(
        np.frombuffer(text, np.uint8), sorted_offsets, depth
    )
    assert lcp_lengths.tolist() == [
        len(commonprefix(pair)) for pair in pairwise(prefixes)
    ]


def test_sample_matches_reference(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(retained_bytes),
            num_spans,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, num_bytes, num_spans, retained_bytes in brute_force_suffix_dedup(
            sample_texts.items(), 400
        )
    ]
    assert_same_rows(repeated_string_removal(spark, sample_dir), expected)


def test_handles_length_threshold_overlaps_and_document_boundaries(spark):
    at_threshold = generate_unique_text(1, 100)[:400]
    below_threshold = generate_unique_text(2, 100)[:399]
    split_text = generate_unique_text(3, 100)[:500]
    repeated_text = generate_unique_text(4, 100)
    texts = [
        f"A{at_threshold}B",
        f"C{at_threshold}D",
        f"E{below_threshold}F",
        f"G{below_threshold}H",
        split_text,
        split_text[:250],
        split_text[250:],
    ]
    texts += [
        f"{repeated_text}|{repeated_text}",
        "x" * 400,
        "y" * 401,
        "ab" * 3000,
        "é" * 201,
        "漢" + "z" * 399,
        "¢" + "z" * 399,
    ]
    assert_matches_reference(make_docs_df(spark, texts), list(enumerate(texts)), 400)


@pytest.mark.parametrize("length", [1, 12])
def test_splits_skewed_anchors_without_missing_duplicates(spark, length):
    rng = random.Random(length)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 14)))

    texts = [f"{generate_noise()}shared{generate_noise()}" for _ in range(120)] + [
        "c" * 100,
        "Q",
    ]
    assert_matches_reference(
        make_docs_df(spark, texts),
        list(enumerate(texts)),
        length,
        block_bytes=5 * length,
    )


def test_spans_are_byte_ranges(spark):
    result = (
        remove_repeated_strings(make_docs_df(spark, ["é-abcd+efgh.", "abcdefgh"]), 4)
        .orderBy("doc_id")
        .collect()
    )
    assert [[tuple(span) for span in row.spans] for row in result] == [
        [(3, 7), (8, 12)],
        [(0, 8)],
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    batch_boundary_text = generate_unique_text(4, 40_000)[
        WINDOWS_PER_STEP - 300 : WINDOWS_PER_STEP + 700
    ]
    rows = [*make_edge_case_rows(), (7, batch_boundary_text)]
    assert_matches_reference(
        with_conflicting_columns(make_docs_df(spark, rows)), rows, 400
    )
    assert_matches_reference(make_docs_df(spark, []), [], 400)
