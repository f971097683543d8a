"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from cabledger.llm import near_dedup
from cabledger.llm.minhash import MinHasher, shingle_hashes
from cabledger.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_copies,
    find_near_duplicate_clusters,
)
from tests.llm.support import (
    make_docs_df,
    lowercase_ascii,
    make_edge_case_rows,
    generate_unique_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_near_dedup(texts, length):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))
        starts = range(max(len(words) - length + 1, 1)) if words else []
        shingle_sets[doc_id] = {
            " ".join(words[start : start + length]) for start in starts
        }
    cluster_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and 100 * overlap >= 80 * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            min_id, max_id = sorted([cluster_ids[left_id], cluster_ids[right_id]])
            cluster_ids = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            cluster_ids[doc_id],
            doc_id == cluster_ids[doc_id],
        )
        for doc_id in shingle_sets
    ]


def assert_matches_reference(spark, texts, config):
    expected = brute_force_near_dedup(dict(enumerate(texts)), config.shingle_words)
    assert_same_rows(
        find_near_duplicate_clusters(make_docs_df(spark, texts), config), expected
    )
    return expected


def test_sample_matches_reference(spark, sample_dir, sample_texts):
    assert_same_rows(
        near_copies(spark, sample_dir), brute_force_near_dedup(sample_texts, 4)
    )


def test_handles_threshold_boundary_transitive_matches_and_short_texts(spark):
    words = generate_unique_text(1, 104).split()
    other_words = generate_unique_text(2, 104).split()
    chain_words = generate_unique_text(3, 200).split()
    at_threshold = [words, words[:84]]
    below_threshold = [other_words, other_words[:83]]
    chain = [chain_words[start : start + 100] for start in range(0, 100, 8)]
    short_texts = [
        "One two",
        "one\tTWO\x0b",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "la " * 5,
        "la " * 9,
    ]
    expected = assert_matches_reference(
        spark,
        [*map(" ".join, [*at_threshold, *below_threshold, *chain]), *short_texts],
        SimilarityConfig(),
    )
    assert [row[2] for row in expected[:17]] == [0, 0, 2, 3] + [4] * 13


def test_finds_similar_pairs_not_involving_bucket_representative(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "STAR_GROWTH", 3)
    monkeypatch.setattr(
        MinHasher, "buckets", lambda self, hashes: np.zeros(1, np.int64)
    )
    rng = random.Random(4)
    vocabulary = generate_unique_text(4, 24).split()
    texts = [
        generate_unique_text(5),
        *(" ".join(rng.sample(vocabulary, rng.randint(14, 19))) for _ in range(70)),
    ]
    expected = assert_matches_reference(spark, texts, SimilarityConfig(shingle_words=1))
    assert 10 < sum(is_kept for *_, is_kept in expected) < 65


@pytest.mark.parametrize("size", [10, 100, 3000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    hasher = MinHasher(40, 6)
    estimates = []
    for trial in range(40):
        words = [f"{trial}-{i}".encode() for i in range(size)]
        full_signature, subset_signature = (
            hasher.signature(shingle_hashes(tokens, 1))
            for tokens in (words, words[: size * 4 // 5])
        )
        estimates.append(np.mean(full_signature == subset_signature))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.02)


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_docs_df(
            spark, [*make_edge_case_rows(), (7, generate_unique_text(8) + " more")]
        )
    )
    blank_text_rows = [
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (None, 0, None, True),
    ]
    duplicate_id_rows = [
        (5, 96, 5, True),
        (5, 96, 5, True),
        (6, 56, 6, True),
        (6, 56, 6, True),
    ]
    other_rows = [
        (4, 39_996, 4, True),
        (None, 56, 7, False),
        (7, 57, 7, True),
        (-(2**63), 59, -(2**63), True),
    ]
    assert_same_rows(
        find_near_duplicate_clusters(docs),
        [*blank_text_rows, *duplicate_id_rows, *other_rows],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, None, 4, 5, 6, 6, 7, -(2**63))],
    )


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [], SimilarityConfig())
