"""Tests that fingerprints match a reference Order MinHash and that edits, reordering and repeats lower similarity."""

import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import length

from cabledger.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.support import (
    assert_no_python_udfs,
    make_docs_df,
    make_edge_case_rows,
    generate_unique_text,
    with_conflicting_columns,
)
from tests.support import make_df, get_query_plan, collect_sorted_rows


def compute_similarities(spark, pairs):
    pairs_df = make_df(
        spark, [(i, *pair) for i, pair in enumerate(pairs)], "n int, a string, b string"
    )
    fingerprints_df = pairs_df.select(
        "n", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    return [
        similarity
        for _, similarity in collect_sorted_rows(
            fingerprints_df.select("n", fingerprint_similarity("a", "b"))
        )
    ]


def test_fingerprint_matches_reference_order_minhash(spark):
    def hash_rows(rows, schema, expression):
        indexed_df = make_df(
            spark, [(i, *row) for i, row in enumerate(rows)], f"n int, {schema}"
        )
        return [
            value
            for _, value in collect_sorted_rows(indexed_df.selectExpr("n", expression))
        ]

    words = random.Random(1).choices("abc", k=300)
    kmers = hash_rows(zip(words, words[1:]), "a string, b string", "hash(a, b)")
    occurrences = [
        Counter(kmers[:position])[kmer] for position, kmer in enumerate(kmers)
    ]
    ring_hashes = hash_rows(zip(kmers, occurrences), "a bigint, b int", "hash(a, b)")
    selected_kmers = []
    for rotation in range(16):
        min_hash_positions = sorted(
            range(len(ring_hashes)),
            key=lambda position: (ring_hashes[position] + 2**31 - rotation * 2**28)
            % 2**32,
        )[:3]
        selected_kmers.append(
            ([kmers[position] for position in sorted(min_hash_positions)],)
        )
    expected = "".join(
        f"{component >> 32 & 0xFFFFFFFF:08x}"
        for component in hash_rows(selected_kmers, "a array<int>", "xxhash64(a)")
    )
    assert (
        make_docs_df(spark, [" ".join(words)])
        .select(fingerprint("text", 2, 3, 16))
        .first()[0]
        == expected
    )


def test_similarity_decreases_with_edit_count(spark):
    def make_edited_pair(seed, num_edits):
        words = generate_unique_text(seed, 400).split()
        for position in random.Random(seed).sample(range(400), num_edits):
            words[position] += "x"
        return generate_unique_text(seed, 400), " ".join(words)

    edit_counts = (0, 4, 20, 60, 400)
    similarities = np.reshape(
        compute_similarities(
            spark,
            [
                make_edited_pair(seed, num_edits)
                for num_edits in edit_counts
                for seed in range(10)
            ],
        ),
        (-1, 10),
    )
    means = similarities.mean(axis=1)
    assert means[0] == 1 and means[-1] == 0 and all(np.diff(means) < 0)


def test_similarity_reflects_order_repetition_and_long_text_suffix(spark):
    first = generate_unique_text(1, 500)
    second = generate_unique_text(2, 500)
    long_text = generate_unique_text(3, 30_000)
    cjk_text = "".join(chr(0x4E00 + i) for i in range(500))
    pairs = [
        (f"{first} {second}", f"{second} {first}"),
        (first, f"{first} " * 4),
        (f"{long_text} {first * 60}", long_text),
    ]
    swapped, repeated, extended, substituted = compute_similarities(
        spark, [*pairs, (cjk_text, cjk_text.replace("丁", "x"))]
    )
    assert (
        0.3 < swapped < 0.7 and repeated < 0.2 and extended < 0.5 and substituted > 0.8
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    fingerprints_df = fingerprint_documents(
        with_conflicting_columns(
            make_docs_df(spark, [*make_edge_case_rows(), (7, "a"), (8, "a b")])
        )
    )
    assert "Exchange" not in get_query_plan(fingerprints_df)
    assert_no_python_udfs(fingerprints_df)
    counts_df = (
        fingerprints_df.groupBy("fingerprint")
        .count()
        .select("count", length("fingerprint"))
    )
    assert collect_sorted_rows(counts_df) == [(1, 512)] * 7 + [(2, 512), (4, 512)]
    assert fingerprint_documents(make_docs_df(spark, [])).isEmpty()
