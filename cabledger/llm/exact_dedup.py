"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group.

The first pass groups only hashes. The second fetches the content of rows that share a hash and groups it by its
bytes, so a hash collision costs time but never drops a distinct document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, md5, sha2, unhex

from cabledger.llm import corpus
from cabledger.llm.corpus import (
    passthrough_columns,
    document_key,
    lower_ascii,
    restored,
    text_or_empty,
    drop_documents_by_key,
)
from cabledger.llm.groups import (
    checkpoint_rows,
    canonical_key_aggregate,
    row_count,
    with_group_aggregates,
)


def content_hash(content: Column) -> Column:
    return unhex(md5(content))


def find_exact_duplicates(
    df: DataFrame, keep_largest: bool = False, fold_case: bool = False
) -> DataFrame:
    """Return each ``key`` whose ``content`` occurs in more than one row.

    The result has ``key``, ``keeper`` (the group's canonical key) and ``group_size``. A key is a struct whose first
    field is ``id``.
    """
    content = (lower_ascii(col("content")) if fold_case else col("content")).cast(
        "binary"
    )
    hashes = checkpoint_rows(df.select("key", content_hash(content).alias("hash")))
    candidates = with_group_aggregates(
        hashes, ["hash"], "key", sharers=row_count()
    ).where(col("sharers") > 1)
    candidate_keys = candidates.groupBy("key").agg(F.min("hash").alias("hash"))
    candidate_rows = checkpoint_rows(
        df.join(candidate_keys.hint("shuffle_hash"), "key").withColumn(
            "content", content
        )
    )
    groups = with_group_aggregates(
        candidate_rows,
        ["hash", "content"],
        "key",
        first=canonical_key_aggregate(keep_largest),
        group_size=row_count(),
    )
    duplicates = groups.where(col("group_size") > 1)
    return duplicates.select(
        "key", col("first.key").alias("keeper"), "group_size"
    ).dropDuplicates(["key"])


def mark_exact_duplicates(
    docs: DataFrame, keep_largest: bool = False, fold_case: bool = False
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row, replacing any existing columns with those names.

    Each group of identical texts keeps its smallest id, or its largest with ``keep_largest``. ``fold_case`` ignores
    ASCII case. Null and empty texts form one group. Duplicate rows all count towards ``group_size`` and get the same
    values. A null id is kept only if its group has no other id. Empty input returns no rows.
    """
    duplicates = find_exact_duplicates(
        _select_key_and_content(docs), keep_largest, fold_case
    )
    dedup_columns = {
        "keep_id": coalesce("keeper", "key")["id"],
        "group_size": coalesce("group_size", lit(1)),
        "kept": coalesce("keeper", "key") == col("key"),
    }
    docs = docs.drop(*dedup_columns)
    joined = docs.select(document_key(), *passthrough_columns(docs)).join(
        duplicates, "key", "left"
    )
    return joined.select(
        *restored(docs), *(column.alias(name) for name, column in dedup_columns.items())
    )


def drop_exact_duplicates(
    docs: DataFrame, keep_largest: bool = False, fold_case: bool = False
) -> DataFrame:
    """Return exactly one row per distinct text, chosen as in `mark_exact_duplicates`, with all its columns."""
    duplicates = find_exact_duplicates(
        _select_key_and_content(docs), keep_largest, fold_case
    )
    return drop_documents_by_key(docs, duplicates.where(col("key") != col("keeper")))


def _select_key_and_content(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), text_or_empty().alias("content"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one to keep: the latest (largest id) with the same text, ignoring ASCII case."""
    docs = corpus.documents(spark, data_dir).withColumn(
        "text_sha256", sha2(lower_ascii(text_or_empty()), 256)
    )
    marked = mark_exact_duplicates(docs, keep_largest=True, fold_case=True)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
