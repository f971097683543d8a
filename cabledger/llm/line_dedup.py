"""Deduplication of repeated runs of lines, such as menus, footers and quoted passages.

The first pass uses content-defined chunking: a rolling hash over adjacent line hashes sets the chunk boundaries. A
boundary depends only on those lines, so a shared passage is split at the same points regardless of what precedes it.
The chunks at its edges also include other lines, and a short passage may contain no complete chunk. A second pass
therefore compares every sliding window of lines not contained in a removed chunk, which finds the remaining
duplicates exactly.

A span is a struct of 1-based, inclusive ``first`` and ``last`` line numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cabledger.llm import corpus, exact_dedup
from cabledger.llm.corpus import document_key, let, text_or_empty
from cabledger.llm.groups import (
    checkpoint_rows,
    canonical_key_aggregate,
    row_count,
    with_group_aggregates,
)


def line_chunks(
    text: Column, mean_lines: int = 3, window_lines: int = 2, min_lines: int = 2
) -> Column:
    """Split a text on line feeds into an array of chunks, each an array of lines.

    A segment ends where the hash of the last ``window_lines`` lines is divisible by ``mean_lines``, and at the last
    line. A segment with fewer than ``min_lines`` non-blank lines is merged into the next segment that meets the
    minimum, or into the last such segment if none follows. If no segment meets it, the text is a single chunk.
    """

    def build_chunks(lines: Column) -> Column:
        return transform(
            _chunk_spans(lines, mean_lines, window_lines, min_lines),
            lambda span: _slice_lines(lines, span),
        )

    return let(_split_lines(text), build_chunks)


def _chunk_spans(
    lines: Column, mean_lines: int, window_lines: int, min_lines: int
) -> Column:
    if mean_lines < 2 or not 1 <= window_lines <= 64:
        raise ValueError(
            "chunks need a mean of two lines or more, and a window of 1 to 64 lines"
        )

    def find_boundaries(hashes: Column) -> Column:
        def is_boundary(line: Column) -> Column:
            return (_rolling_hash(hashes, line, window_lines) % mean_lines == 0) | (
                line == size(hashes)
            )

        return F.filter(sequence(lit(1), size(hashes)), is_boundary)

    def to_spans(ends: Column) -> Column:
        return transform(
            ends,
            lambda end, index: _make_span(
                coalesce(get(ends, index - 1), lit(0)) + 1, end
            ),
        )

    def extend_last_chunk(ends: Column) -> Column:
        return concat(
            F.filter(ends, lambda _, index: index < size(ends) - 1), array(size(lines))
        )

    segments = let(
        let(transform(lines, lambda line: xxhash64(line)), find_boundaries), to_spans
    )
    return let(
        let(
            _filter_spans_by_min_lines(lines, segments, min_lines)["last"],
            extend_last_chunk,
        ),
        to_spans,
    )


def _window_spans(lines: Column, min_lines: int) -> Column:
    """Return the span of every sliding window of ``min_lines`` non-blank lines, including blank lines between them."""

    def build_windows(line_numbers: Column) -> Column:
        ends = F.slice(line_numbers, max(min_lines, 1), size(line_numbers))
        return transform(ends, lambda end, index: _make_span(line_numbers[index], end))

    return let(
        F.filter(
            sequence(lit(1), size(lines)), lambda line: _is_non_blank(lines[line - 1])
        ),
        build_windows,
    )


def _filter_spans_by_min_lines(lines: Column, spans: Column, min_lines: int) -> Column:
    return F.filter(
        spans,
        lambda span: size(F.filter(_slice_lines(lines, span), _is_non_blank))
        >= min_lines,
    )


def _split_lines(text: Column | str) -> Column:
    return split(text_or_empty(text), "\n")


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _make_span(first: Column, last: Column) -> Column:
    return struct(first.alias("first"), last.alias("last"))


def _slice_lines(lines: Column, span: Column) -> Column:
    return F.slice(lines, span["first"], span["last"] - span["first"] + 1)


def _rolling_hash(hashes: Column, line: Column, window_lines: int) -> Column:
    """Compute the cyclic polynomial hash (Buzhash) of the window ending at ``line``.

    Each line's hash is rotated by its distance from the end of the window.
    """

    def rotate_hash(distance: int) -> Column:
        line_hash = coalesce(get(hashes, line - 1 - distance), lit(0))
        return shiftleft(line_hash, distance).bitwiseOR(
            shiftrightunsigned(line_hash, -distance % 64)
        )

    return reduce(
        lambda left, right: left.bitwiseXOR(right),
        map(rotate_hash, range(window_lines)),
    )


def _extract_passages(
    texts: DataFrame, get_spans: Callable[[Column], Column]
) -> DataFrame:
    """Return a row of ``key``, ``span``, ``content`` and ``hash`` for each span that ``get_spans`` finds in a text."""

    def build_passages(lines: Column) -> Column:
        def build_passage(span: Column) -> Column:
            content = array_join(_slice_lines(lines, span), "\n").cast("binary")
            return struct(span.alias("span"), content.alias("content"))

        return transform(get_spans(lines), build_passage)

    passages = texts.select("key", inline(let(_split_lines("text"), build_passages)))
    return passages.withColumn("hash", exact_dedup.content_hash(col("content")))


def _find_duplicate_passages(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the ``key``, ``span`` and ``content`` of each passage that is byte-identical to an earlier one.

    Only passages that share a hash are re-extracted and compared, so overlapping windows do not multiply the amount
    of text shuffled. If a duplicate overlaps its own first occurrence, its span is trimmed to start after it.
    """
    hashes = checkpoint_rows(passages.select("key", "span", "hash"))
    candidates = with_group_aggregates(
        hashes, ["hash"], "key", sharers=row_count()
    ).where(col("sharers") > 1)
    candidate_spans = candidates.groupBy("key").agg(collect_set("span").alias("spans"))
    candidate_rows = checkpoint_rows(
        _extract_passages(
            texts.join(candidate_spans.hint("shuffle_hash"), "key"),
            lambda _: col("spans"),
        )
    )
    agg_fn, doc_sort_key = canonical_key_aggregate()
    location = struct(doc_sort_key.alias("document"), "span")
    duplicates = with_group_aggregates(
        candidate_rows, ["hash", "content"], "key", keeper=(agg_fn, location)
    ).where(location != col("keeper"))
    min_start_line = when(
        col("keeper.document.key") == col("key"), col("keeper.span.last") + 1
    )
    span = _make_span(greatest("span.first", min_start_line), col("span.last"))
    return duplicates.select("key", span.alias("span"), "content")


def remove_repeated_chunks(
    docs: DataFrame, mean_lines: int = 3, window_lines: int = 2, min_lines: int = 2
) -> DataFrame:
    """Remove every run of lines that exactly duplicates an earlier run in the same document or one with a smaller id.

    A run needs at least ``min_lines`` non-blank lines; surrounding blank lines are removed only as part of a whole
    chunk. Each row has ``doc_id``, the remaining ``text``, ``n_lines``, ``n_chunks``, ``removed_lines`` and
    ``removed_chunks``, which counts the chunks that duplicate an earlier chunk. A null or empty text counts as one
    blank line and is returned empty. Duplicate rows are treated as one document, so they do not remove each other's
    lines. Null ids sort last. Extra columns are not read, and empty input returns no rows.
    """

    def get_chunk_spans(lines: Column) -> Column:
        return _chunk_spans(lines, mean_lines, window_lines, min_lines)

    def to_document_span(window: Column) -> Column:
        offset = col("span.first") - 1
        return _make_span(offset + window["first"], offset + window["last"])

    texts = docs.select(document_key(), "text")
    chunks = _extract_passages(
        texts,
        lambda lines: _filter_spans_by_min_lines(
            lines, get_chunk_spans(lines), min_lines
        ),
    )
    inner_windows = let(
        _split_lines(col("content").cast("string")),
        lambda lines: _window_spans(lines, min_lines),
    )
    duplicate_chunks = checkpoint_rows(
        _find_duplicate_passages(texts, chunks).select(
            "key", "span", transform(inner_windows, to_document_span).alias("inner")
        )
    )

    # A window inside a duplicate chunk is removed with that chunk and cannot be a first occurrence.
    covered_windows = duplicate_chunks.select("key", explode("inner").alias("span"))
    windows = _extract_passages(texts, lambda lines: _window_spans(lines, min_lines))
    marked_windows = windows.join(
        covered_windows.distinct().withColumn("settled", lit(True)).hint("merge"),
        ["key", "span"],
        "left",
    )
    # Spark would push an anti join below the hashing, which would shuffle the bytes of every window.
    duplicate_windows = _find_duplicate_passages(
        texts, marked_windows.where(isnull("settled"))
    )

    duplicates = duplicate_chunks.select(
        "key", "span", col("span.first").alias("chunk")
    ).unionByName(duplicate_windows.select("key", "span"), allowMissingColumns=True)
    removals = duplicates.groupBy("key").agg(
        collect_set("span").alias("spans"), collect_set("chunk").alias("chunks")
    )

    def remove_spans(lines: Column) -> Column:
        removed_numbers = flatten(
            transform("spans", lambda span: sequence(span["first"], span["last"]))
        )
        retained_numbers = array_except(
            sequence(lit(1), size(lines)), coalesce(removed_numbers, array())
        )
        return let(
            transform(retained_numbers, lambda line_number: lines[line_number - 1]),
            lambda retained_lines: struct(
                array_join(retained_lines, "\n").alias("text"),
                size(lines).cast("long").alias("n_lines"),
                size(get_chunk_spans(lines)).cast("long").alias("n_chunks"),
                (size(lines) - size(retained_lines))
                .cast("long")
                .alias("removed_lines"),
                coalesce(array_size("chunks"), lit(0))
                .cast("long")
                .alias("removed_chunks"),
            ),
        )

    joined = texts.join(removals.hint("shuffle_hash"), "key", "left")
    return joined.select(
        col("key.id").alias("doc_id"),
        inline(array(let(_split_lines("text"), remove_spans))),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with previously seen runs of lines removed, along with removal counts."""
    return remove_repeated_chunks(corpus.documents(spark, data_dir))
