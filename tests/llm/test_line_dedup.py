"""Tests that chunking is independent of preceding text and that exactly the duplicate passages are removed."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from cabledger.llm import corpus, exact_dedup
from cabledger.llm.line_dedup import (
    documents_without_repeated_lines,
    line_chunks,
    remove_repeated_chunks,
)
from tests.llm.support import (
    make_docs_df,
    make_edge_case_rows,
    generate_unique_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def lines(seed, count):
    return [generate_unique_text(f"{seed}-{i}", 6) for i in range(count)]


def find_duplicate_lines(rows, min_lines=2):
    """Map each document ID to the line indices of previously seen passages, without using chunking."""
    seen, duplicates_by_doc = {}, {}
    for doc_id, text in sorted(rows):
        all_lines, duplicates_by_doc[doc_id] = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(all_lines) if line.strip()]
        for first, last in zip(nonblank_indices, nonblank_indices[min_lines - 1 :]):
            original_id, original_end = seen.setdefault(
                tuple(all_lines[first : last + 1]), (doc_id, last)
            )
            duplicates_by_doc[doc_id].update(
                i
                for i in range(first, last + 1)
                if original_id != doc_id or i > original_end
            )
    return duplicates_by_doc


def drop_lines(text, indices):
    return "\n".join(
        line for i, line in enumerate((text or "").split("\n")) if i not in indices
    )


def brute_force_line_dedup(docs):
    rows = sorted(
        collect_sorted_rows(docs.select("doc_id", "text", line_chunks(col("text"))))
    )
    seen = set()
    duplicates_by_doc = find_duplicate_lines(row[:2] for row in rows)
    for doc_id, text, chunks in rows:
        all_lines = sum(chunks, [])
        assert all_lines == (text or "").split("\n")
        removed_indices = duplicates_by_doc[doc_id]
        start = 0
        removed_chunks = 0
        for chunk in chunks:
            if tuple(chunk) in seen and sum(bool(line.strip()) for line in chunk) >= 2:
                removed_indices.update(range(start, start + len(chunk)))
                removed_chunks += 1
            seen.add(tuple(chunk))
            start += len(chunk)
        yield doc_id, drop_lines(text, removed_indices), len(all_lines), len(
            chunks
        ), len(removed_indices), removed_chunks


def test_sample_matches_reference(spark, sample_dir):
    expected = list(brute_force_line_dedup(corpus.documents(spark, sample_dir)))
    assert any(row[-1] for row in expected)
    assert_same_rows(documents_without_repeated_lines(spark, sample_dir), expected)


def test_removes_duplicate_passage_at_any_offset(spark):
    passage = lines("shared", 100)
    texts = [
        "\n".join([*lines(offset, offset), *passage, *lines(-offset, 3)])
        for offset in range(1, 8)
    ]
    first, *others = (
        text
        for _, text in collect_sorted_rows(
            remove_repeated_chunks(make_docs_df(spark, texts))["doc_id", "text"]
        )
    )
    assert first == texts[0]
    for offset, text in enumerate(others, 2):
        remaining_lines = set(text.split("\n"))
        assert remaining_lines >= {
            *lines(offset, offset),
            *lines(-offset, 3),
        } and not remaining_lines & set(passage)


def test_fully_removes_later_duplicates_of_short_texts(spark):
    cases = product(range(2, 6), ("\n", "\n\n"), ("", "\n \n"), range(5))
    texts = [
        separator.join(lines(seed, count)) + suffix
        for seed, (count, separator, suffix, _) in enumerate(cases)
    ]
    result = remove_repeated_chunks(make_docs_df(spark, texts * 3))
    assert_same_rows(
        result.select("doc_id", "text"), enumerate(texts + [""] * 2 * len(texts))
    )


@pytest.mark.parametrize("mean_lines", [2, 3, 50])
def test_fully_removes_duplicate_passages_regardless_of_chunk_boundaries(
    spark, mean_lines
):
    texts, expected = [], []
    for count, separator, num_before, num_after in product(
        range(2, 7), ("\n", "\n\n"), range(4), range(4)
    ):
        seed = len(texts)
        passage = separator.join(lines(f"passage {seed}", count))
        source = "\n".join(
            [*lines(f"head {seed}", 2), passage, *lines(f"foot {seed}", 2)]
        )
        prefix_lines = lines(f"above {seed}", num_before)
        suffix_lines = lines(f"below {seed}", num_after)
        texts += [source, "\n".join([*prefix_lines, passage, *suffix_lines])]
        expected += [source, "\n".join(prefix_lines + suffix_lines)]
    result = remove_repeated_chunks(make_docs_df(spark, texts), mean_lines)
    assert_same_rows(result.select("doc_id", "text"), enumerate(expected))


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_overlapping_passages_match_unchunked_reference(spark, min_lines):
    rng = random.Random(0)
    line_pool = lines("pool", 20)
    texts = ["\n".join(lines(count, 1) * count) for count in range(1, 9)]
    texts += [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 15))) for _ in range(200)
    ]
    duplicates_by_doc = find_duplicate_lines(enumerate(texts), min_lines)
    expected = [
        (doc_id, drop_lines(texts[doc_id], indices), len(indices))
        for doc_id, indices in duplicates_by_doc.items()
    ]
    result = remove_repeated_chunks(make_docs_df(spark, texts), min_lines=min_lines)
    assert_same_rows(result.select("doc_id", "text", "removed_lines"), expected)


def test_preserves_single_lines_blank_lines_and_chunks_with_hash_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "content_hash", lambda content: lit(b"always"))
    texts = ["\nsame\n".join(lines(seed, 9)) + "\nend" + "\n" * 9 for seed in range(5)]
    result = remove_repeated_chunks(make_docs_df(spark, texts))
    assert_same_rows(result.select("doc_id", "text"), enumerate(texts))


def test_removes_duplicates_within_long_document(spark):
    docs = make_docs_df(spark, ["\r\n".join(lines(1, 50) * 400)])
    [expected] = brute_force_line_dedup(docs)
    assert expected[4] > 15_000
    assert_same_rows(remove_repeated_chunks(docs), [expected])


def test_handles_edge_case_rows_and_empty_input(spark):
    text = "\n".join(lines(1, 30))
    rows = [*make_edge_case_rows(), (7, text), (7, text)]
    result = remove_repeated_chunks(
        with_conflicting_columns(make_docs_df(spark, [*rows, (None, text)]))
    )
    assert_same_rows(
        result.where("removed_lines = 0")["doc_id", "text"],
        [(row[0], row[1] or "") for row in rows],
    )
    assert_same_rows(result.where("removed_lines > 0").select("doc_id"), [(None,)])
    assert remove_repeated_chunks(make_docs_df(spark, [])).isEmpty()
