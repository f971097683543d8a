"""Corpus table readers and column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from cabledger.sources.folders import Folder

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGE_SCHEMA = "page_id bigint, url string, html string"

_SMALL_FILE_BYTES = 128 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's documents table."""
    return _read_table(spark, f"{data_dir}/documents.parquet", DOCUMENT_SCHEMA)


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's table of raw web pages."""
    return _read_table(spark, f"{data_dir}/pages.parquet", PAGE_SCHEMA)


def _read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table.

    A single small file usually has one row group and would run as one task, so it is repartitioned across all cores.
    """
    df = spark.read.schema(schema).parquet(path)
    location = Folder(spark, path)
    if (
        location.is_file()
        and location.file_system.getFileStatus(location.hadoop_path).getLen()
        <= _SMALL_FILE_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def document_key() -> Column:
    """Build the ``key`` column used to join results back to their source rows.

    The key is never null and distinguishes different texts that share an id.
    """
    return struct(
        col("doc_id").alias("id"), xxhash64(text_or_empty()).alias("variant")
    ).alias("key")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def split_words(text: Column, separator: str) -> Column:
    """Split on a separator regex and drop empty tokens. This is much faster than matching the words themselves."""
    return array_remove(split(text, separator), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def passthrough_columns(docs: DataFrame) -> list[Column]:
    """Alias every column by its position to avoid name collisions with an operator's own columns."""
    return [
        col(f"`{name.replace('`', '``')}`").alias(f"_{index}")
        for index, name in enumerate(docs.columns)
    ]


def restored(docs: DataFrame) -> list[Column]:
    """Alias the `passthrough_columns` of ``docs`` back to their original names."""
    return [col(f"_{index}").alias(name) for index, name in enumerate(docs.columns)]


def drop_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``key`` is in ``keys``, and deduplicate the rest by id and text.

    Duplicates are combined before the shuffle, so a heavily repeated row does not skew one task. A left outer join
    is used because Spark would push an anti join below the deduplication.
    """
    deduplicated = docs.select(
        document_key(), *passthrough_columns(docs)
    ).dropDuplicates(["key"])
    drop_keys = keys.select("key").distinct().withColumn("unwanted", lit(True))
    return (
        deduplicated.join(drop_keys.hint("merge"), "key", "left")
        .where(isnull("unwanted"))
        .select(*restored(docs))
    )
