"""Exact substring deduplication: use suffix arrays to remove every repeated byte string of a given length.

A corpus-wide suffix array would shuffle one row per byte. Instead, sliding windows of that length are partitioned
by content, so identical windows go to the same task, and each task sorts only its own suffixes:

1. A window's anchor (minimizer) is the minimum hash of its byte n-grams, so identical windows have the same anchor.
   Consecutive windows with the same anchor form a segment.
2. A segment whose anchor occurs only once cannot contain a duplicate. The rest are deduplicated by SHA-256 digest
   and fetched with their occurrence counts, so even a passage found in a third of all documents is sorted once.
3. Each task packs segments into blocks without splitting an anchor, builds a suffix array per block, and marks
   adjacent suffixes whose common prefix spans a full window as duplicates.
4. A skewed anchor with more windows than fit in a block is split by recursing on its segments with longer n-grams.
   At the limit the n-gram is the whole window, so each anchor has only one distinct segment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    zip_with,
)

from cabledger.llm import corpus
from cabledger.llm.batches import split_batches_by_size
from cabledger.llm.corpus import document_key, text_or_empty
from cabledger.llm.groups import checkpoint_rows, salted_join, with_group_aggregates
from cabledger.llm.hashing import ngram_hashes, splitmix64
from cabledger.llm.suffix_sort import common_prefix_lengths, suffix_array

# Maximum total size of one anchor's windows, in bytes. A block can hold up to twice this amount.
BLOCK_BYTES = 32 << 20

# Hash long texts in chunks to bound the size of the working arrays.
WINDOWS_PER_STEP = 1 << 17

_SEGMENT_SCHEMA = (
    "first bigint, windows bigint, anchor bigint, sightings bigint, digest binary"
)


def remove_repeated_strings(
    docs: DataFrame, length: int = 400, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document; matches never cross document
    boundaries. Each row has ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte ranges ``[start, stop)``,
    and the remaining bytes as ``kept``. Span boundaries may split multibyte characters. Null text is treated as empty,
    and duplicate rows count as repeats. Extra columns are not read, and empty input returns no rows.
    """
    if length < 1:
        raise ValueError("the length must be positive")
    texts = docs.select(
        document_key().alias("owner"), text_or_empty().cast("binary").alias("bytes")
    )
    eligible_texts = texts.where(F.length("bytes") >= length).withColumn(
        "copies", lit(1).cast("long")
    )
    start_ranges = _find_repeated_windows(
        eligible_texts, length, max(length // 4, 1), max(block_bytes // length, 1)
    )
    byte_ranges = start_ranges.distinct().withColumn("stop", col("stop") + length - 1)
    with_spans = texts.join(
        _merge_spans(byte_ranges).hint("shuffle_hash"), "owner", "left"
    )
    spans = coalesce("spans", array())
    return with_spans.select(
        col("owner.id").alias("doc_id"),
        F.length("bytes").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(col("bytes"), spans).alias("kept"),
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, anchor_bytes: int, block_windows: int
) -> DataFrame:
    """Return the start offsets of repeated windows as ``[start, stop)`` ranges per owner.

    ``texts`` must have the columns ``owner``, ``bytes`` and ``copies``.
    """
    segments = checkpoint_rows(
        _split_into_segments(texts, length, anchor_bytes).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    with_counts = with_group_aggregates(
        segments, ["anchor"], "row", seen=(F.sum, col("sightings") * col("copies"))
    )
    candidates = checkpoint_rows(
        with_counts.where(col("seen") > 1).drop("seen", "sightings")
    )
    deduplicated = candidates.groupBy("digest").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("row", "owner", "first", "windows", "anchor")).alias("sample"),
    )
    with_load = with_group_aggregates(
        deduplicated.select("digest", "copies", "sample.*"),
        ["anchor"],
        "row",
        load=(F.sum, "windows"),
    )
    with_bytes = checkpoint_rows(_with_segment_bytes(with_load, texts, length))

    is_skewed = (col("load") > block_windows) & lit(anchor_bytes < length)
    matches = _search_segments(with_bytes.where(~is_skewed), length, block_windows)
    skewed = with_bytes.where(is_skewed).select(
        col("digest").alias("owner"), "bytes", "copies"
    )
    if not skewed.isEmpty():
        skewed_matches = _find_repeated_windows(
            skewed, length, length - (length - anchor_bytes) // 4, block_windows
        )
        matches = matches.unionByName(
            skewed_matches.withColumnRenamed("owner", "digest")
        )
    occurrences = salted_join(candidates, checkpoint_rows(matches), "digest", "row")
    return occurrences.select(
        "owner",
        *((col("first") + col(bound)).alias(bound) for bound in ("start", "stop")),
    )


def _split_into_segments(texts: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    def segment_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        byte_hashes = splitmix64(np.arange(256, dtype=np.uint64))
        segment_chunk = partial(
            _iter_segments,
            length=length,
            anchor_bytes=anchor_bytes,
            byte_hashes=byte_hashes,
        )
        for batch in split_batches_by_size(batches, "bytes"):
            rows = [
                (row_index, start + offset, *fields)
                for row_index, text in enumerate(batch["bytes"].to_pylist())
                for start in range(0, len(text) - length + 1, WINDOWS_PER_STEP)
                for offset, *fields in segment_chunk(
                    text[start : start + WINDOWS_PER_STEP + length - 1]
                )
            ]
            row_indices, *columns = (pa.array(column) for column in zip(*rows))
            names = [
                "owner",
                "copies",
                *(field.split()[0] for field in _SEGMENT_SCHEMA.split(",")),
            ]
            yield pa.record_batch(
                [
                    batch["owner"].take(row_indices),
                    batch["copies"].take(row_indices),
                    *columns,
                ],
                names,
            )

    return texts.mapInArrow(
        segment_partition,
        f"owner {dict(texts.dtypes)['owner']}, copies bigint, {_SEGMENT_SCHEMA}",
    )


def _iter_segments(
    piece: bytes, length: int, anchor_bytes: int, byte_hashes: np.ndarray
) -> Iterator[tuple]:
    """Yield a `_SEGMENT_SCHEMA` tuple for each segment of ``piece``, which must contain at least one window.

    ``sightings`` is the number of times the anchor occurs in the segment.
    """
    hashes = ngram_hashes(
        byte_hashes.take(np.frombuffer(piece, np.uint8)), anchor_bytes
    ).view(np.int64)
    ngrams_per_window = length - anchor_bytes + 1
    anchors, width = hashes, 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step
    boundaries = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(anchors)]):
        anchor = anchors[start]
        # Only repetitive text keeps the same anchor for more than ngrams_per_window consecutive windows.
        for first in range(start, stop, ngrams_per_window):
            last = min(first + ngrams_per_window, stop) - 1
            anchor_count = int(
                np.count_nonzero(hashes[first : last + ngrams_per_window] == anchor)
            )
            digest = hashlib.sha256(piece[first : last + length]).digest()[:16]
            yield first, last - first + 1, int(anchor), anchor_count, digest


def _with_segment_bytes(
    segments: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Extract each segment's bytes from its source text, grouping by owner so each text is joined only once."""
    fields = struct("digest", "copies", "anchor", "load", "first", "windows")
    segments_by_owner = segments.groupBy("owner").agg(
        collect_list(fields).alias("wanted")
    )
    joined = (
        texts.select("owner", "bytes")
        .join(segments_by_owner.hint("shuffle_hash"), "owner")
        .dropDuplicates(["owner"])
    )

    def add_bytes(segment: Column) -> Column:
        return segment.withField(
            "bytes",
            substr("bytes", segment["first"] + 1, segment["windows"] + length - 1),
        )

    return joined.select(inline(transform("wanted", add_bytes))).drop("first")


def _search_segments(segments: DataFrame, length: int, block_windows: int) -> DataFrame:
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[dict] = []
        n_windows = 0
        for _, anchor_group in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("anchor"),
        ):
            for segment in anchor_group:
                block.append(segment)
                n_windows += segment["windows"]
            if n_windows >= block_windows:
                yield _search_block(block, length)
                block, n_windows = [], 0
        if block:
            yield _search_block(block, length)

    partitioned = (
        segments.drop("load").repartition("anchor").sortWithinPartitions("anchor")
    )
    return partitioned.mapInArrow(
        search_partition, "digest binary, start bigint, stop bigint"
    )


def _search_block(block: list[dict], length: int) -> pa.RecordBatch:
    """Find the ranges of repeated windows per segment. A separator byte stops ranges from merging across segments."""
    text = np.frombuffer(
        b"".join(segment["bytes"] + b"\0" for segment in block), np.uint8
    )
    window_counts = np.array([segment["windows"] for segment in block])
    sizes = window_counts + length
    offsets = np.cumsum(sizes) - sizes
    is_window_start = np.repeat(
        np.tile([True, False], len(block)),
        np.column_stack([window_counts, sizes - window_counts]).ravel(),
    )

    order = suffix_array(text, is_window_start, length)
    matches_next = common_prefix_lengths(text, order, length) == length
    substring_ids = np.concatenate([[0], np.cumsum(~matches_next)])
    copies = np.repeat(
        np.array([min(segment["copies"], 2) for segment in block], np.int8), sizes
    )
    is_repeated = np.zeros(len(text), np.int8)
    is_repeated[order] = np.bincount(substring_ids, copies[order])[substring_ids] > 1

    starts, stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=np.int8(0))).reshape(-1, 2).T
    )
    segment_ids = np.searchsorted(offsets, starts, side="right") - 1
    digests = pa.array([segment["digest"] for segment in block]).take(segment_ids)
    return pa.record_batch(
        {
            "digest": digests,
            "start": starts - offsets[segment_ids],
            "stop": stops - offsets[segment_ids],
        }
    )


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge each owner's overlapping or adjacent ranges into a sorted array of ``spans``."""
    owner_window = Window.partitionBy("owner").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        owner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn(
        "opens", coalesce(col("start") > prev_max_stop, lit(True))
    )
    with_span_ids = flagged.withColumn("span", count_if("opens").over(owner_window))
    spans = with_span_ids.groupBy("owner", "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return spans.groupBy("owner").agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans. `array_join` requires strings; the casts preserve the raw bytes."""
    starts = array_prepend(spans["stop"], lit(0).cast("long"))
    stops = array_append(spans["start"], F.length(data).cast("long"))
    gaps = zip_with(
        starts,
        stops,
        lambda start, stop: substr(data, start + 1, stop - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and report each document's removal counts and remaining-text digest."""
    return remove_repeated_strings(corpus.documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
