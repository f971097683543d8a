"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from cabledger.llm import bpe
from tests.llm.support import (
    make_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def expected_rows(vocabulary, rows):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    for doc_id, text, *_ in rows:
        ids = encoding.encode_ordinary(text or "")
        yield doc_id, len(ids), np.array(ids, "<u4").tobytes(), (text or "").encode()


def assert_matches_reference(spark, vocabulary, texts):
    encoded_df = bpe.encode(
        make_docs_df(spark, texts).coalesce(2), vocabulary, with_decoded=True
    )
    assert_same_rows(encoded_df, expected_rows(vocabulary, enumerate(texts)))


def test_sample_digests_match_reference(spark, sample_dir, sample_texts, vocabulary):
    expected = [
        (
            doc_id,
            count,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, count, ids, text in expected_rows(vocabulary, sample_texts.items())
    ]
    assert_same_rows(bpe.token_digests(spark, sample_dir), expected)


def test_encodes_whitespace_mixed_scripts_and_varied_word_lengths(spark, vocabulary):
    rng = random.Random(1)
    fragments = [
        *"ab 'sltT19.=\n\r\t\x00\x1c\x85\xa0 　é漢😀٣²",
        "'ll",
        "  ",
        "<|endoftext|>",
        "é",
    ]
    mixed_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    repetitive_texts = [
        unit * repeats
        for unit in ("a", "ab", "=", " ", "漢", "0")
        for repeats in (2, 3, 7, 127, 128, 129, 20_001)
    ]
    assert_matches_reference(
        spark,
        vocabulary,
        [*mixed_texts, *repetitive_texts, "".join(rng.choices("etaoinshr", k=50_000))],
    )


@pytest.mark.parametrize(
    "end", [0x10000, 0x34000], ids=["the basic plane", "further planes"]
)
def test_tokenization_matches_tiktoken_for_each_code_point(spark, vocabulary, end):
    code_points = [
        code_point for code_point in range(end) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[start::50])
        for start in range(50)
    ]
    assert_matches_reference(spark, vocabulary, texts)


def test_default_splitter_matches_equivalent_regex(vocabulary):
    characters = [
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f"a{char}1{char}.{char}  {char}" for char in characters)
    equivalent_vocabulary = bpe.Vocabulary(
        vocabulary.ranks, f"(?:{vocabulary.pattern})"
    )
    assert vocabulary.splitter()(text) == equivalent_vocabulary.splitter()(text)


def test_merges_follow_rank_order_with_non_monotonic_ranks(spark):
    rng = random.Random(2)
    multibyte_tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(150)}
    )
    rng.shuffle(multibyte_tokens)
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
        )
    }
    assert_matches_reference(
        spark,
        bpe.Vocabulary(ranks),
        ["".join(rng.choices("abc", k=length)) for length in range(1, 260)],
    )


def test_round_trips_edge_case_rows(spark, vocabulary):
    encoded_df = bpe.encode(
        with_conflicting_columns(make_docs_df(spark, make_edge_case_rows())).coalesce(
            1
        ),
        vocabulary,
    )
    expected = list(expected_rows(vocabulary, make_edge_case_rows()))
    assert_same_rows(encoded_df, [row[:3] for row in expected])
    assert_same_rows(
        bpe.decode(encoded_df, vocabulary), [(row[0], row[3]) for row in expected]
    )


def test_handles_empty_and_null_input(spark, vocabulary):
    assert_matches_reference(spark, vocabulary, [])
    assert_matches_reference(spark, vocabulary, [None, ""])
    assert_same_rows(
        bpe.decode(
            make_df(spark, [(1, None)], "doc_id bigint, ids binary"), vocabulary
        ),
        [(1, b"")],
    )


def test_reencodes_words_after_cache_eviction(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 1)
    monkeypatch.setattr("cabledger.llm.batches.BATCH_BYTES", 8)
    assert_matches_reference(
        spark, vocabulary, ["zxqv wkrp jjjy", "wkrp zxqv", "jjjy"] * 4
    )


def test_decode_rejects_unknown_token_id(spark, vocabulary):
    with pytest.raises(Exception, match="not in the vocabulary"):
        bpe.decode(
            make_df(spark, [(1, b"\xff\xff\xff\xff")], "doc_id bigint, ids binary"),
            vocabulary,
        ).collect()
