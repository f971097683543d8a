"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target document count divided by its actual count. Each document's hash determines
its number of copies, drawn from a Poisson distribution with that mean. Draws do not depend on partitioning or on
other rows, so the output and its order are deterministic across task retries and cluster sizes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    isnull,
    least,
    lit,
    log,
    log1p,
    map_from_arrays,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from cabledger.llm import corpus
from cabledger.llm.corpus import passthrough_columns, restored, text_or_empty
from cabledger.llm.groups import checkpoint_rows, salted_join

# Broadcast the sampling rates (40 bytes each) for up to this many sources; above that, use a salted join.
MAX_BROADCAST_SOURCES = 100_000

# Replication is split across tasks when a document has more copies than this.
COPIES_PER_TASK = 256


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target proportion and shuffle the documents.

    ``weights`` sets the relative proportions. Unlisted sources are dropped, and the weights of sources without
    documents are redistributed. By default, a source's weight is its size raised to ``exponent``: 1 preserves the
    proportions and 0 makes them uniform. The expected row count is ``epochs`` times the input row count.

    The result has the input columns, followed by a zero-based ``copy_no`` and the sort key ``shuffle_key``; these
    two replace any input columns of the same names. Null is treated as a separate source. Duplicate rows get the same
    number of copies, null ids and texts are sampled like any other value, and empty input returns no rows.
    """
    docs = docs.drop("copy_no", "shuffle_key")
    return _resample_and_shuffle(docs, weights, exponent, epochs, seed).select(
        *restored(docs), "copy_no", "shuffle_key"
    )


def resample_documents(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle like `mix_sources`, returning exactly the input columns."""
    return _resample_and_shuffle(docs, weights, exponent, epochs, seed).select(
        *restored(docs)
    )


def _resample_and_shuffle(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    epochs: float,
    seed: int,
) -> DataFrame:
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("weights and epochs must be finite and not negative")
    source_counts = docs.groupBy("source").count()
    sources = checkpoint_rows(
        source_counts.select(
            _source_key(), "count", _source_weight(weights, exponent).alias("weight")
        )
    )
    summary = sources.agg(
        F.count("*"),
        F.sum("count"),
        F.sum("weight"),
        F.max(col("weight") / col("count")),
    )
    n_sources, n_docs, total_weight, max_doc_weight = summary.first()
    scale = epochs * n_docs / total_weight if total_weight else 0.0
    rates = sources.select(
        "source_key", (col("weight") / col("count") * scale).alias("rate")
    )

    doc_hash = xxhash64(lit(seed), "doc_id", text_or_empty())
    hashed_docs = docs.select(
        _source_key(), doc_hash.alias("draw"), *passthrough_columns(docs)
    )
    if n_sources <= MAX_BROADCAST_SOURCES:
        with_rates = hashed_docs.join(broadcast(rates), "source_key")
    else:
        with_rates = salted_join(hashed_docs, rates, "source_key", "draw")
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    # The explode blocks pushdown of the filter below, which would evaluate the Poisson quantile twice.
    with_counts = with_rates.withColumn(
        "copies", explode(array(poisson_quantile(col("rate"), uniform)))
    )

    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last_copy = col("copies") - 1
    chunks = with_counts.where(last_copy >= 0).withColumn(
        "first", explode(sequence(lit(0), last_copy, lit(COPIES_PER_TASK)))
    )
    if scale and max_doc_weight * scale > COPIES_PER_TASK:
        chunks = chunks.repartition(n_partitions, "draw", "first")
    copy_numbers = sequence(
        "first", least(last_copy, col("first") + COPIES_PER_TASK - 1)
    )
    copies = chunks.withColumn("copy_no", explode(copy_numbers))
    return _sort_by_shuffle_key(
        copies.withColumn("shuffle_key", xxhash64("draw", "copy_no")), n_partitions
    )


def _sort_by_shuffle_key(df: DataFrame, n_partitions: int) -> DataFrame:
    """Sort globally by ``shuffle_key``.

    Keys are uniformly distributed, so equal-width ranges give balanced partitions. `orderBy` would scan every text
    again to sample the range boundaries.
    """
    partition_id = shiftright(
        (shiftright("shuffle_key", 32) + 2**31) * n_partitions, 32
    )
    return df.repartitionById(
        n_partitions, partition_id.cast("int")
    ).sortWithinPartitions("shuffle_key", "draw")


def _source_key() -> Column:
    """Build a fixed-width join key from ``source``, mapping null to an empty, non-null key."""
    return coalesce(unhex(sha2(col("source").cast("string"), 256)), lit(b"")).alias(
        "source_key"
    )


def _source_weight(
    weights: Mapping[str | None, float] | None, exponent: float
) -> Column:
    if weights is None:
        return F.pow("count", lit(exponent))
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())),
    )
    weight = coalesce(try_element_at(weight_map, col("source")), lit(0.0))
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(weight)


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least ``probability``.

    The sum covers ten standard deviations on either side of the mean; the tail mass is below double precision.
    For a large mean, the first term is computed with Stirling's series because P(X = 0) would underflow.
    """
    half_width = 10 * sqrt(mean)
    lower = floor(mean - half_width)
    use_stirling = lower >= 50
    start = when(use_stirling, lower).otherwise(0)
    delta = mean - lower
    log_pmf = (
        lower * log1p(delta / lower)
        - delta
        - log(2 * math.pi * lower) / 2
        - 1 / (12.0 * lower)
    )
    start_pmf = exp(
        when(use_stirling, log_pmf + F.pow(lower, -3) / 360).otherwise(-mean)
    )

    def make_state(count: Column, pmf: Column, cdf: Column) -> Column:
        return struct(count.alias("count"), pmf.alias("mass"), cdf.alias("total"))

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        pmf = acc["mass"] * mean / count
        return when(
            acc["total"] < probability, make_state(count, pmf, acc["total"] + pmf)
        ).otherwise(acc)

    counts = sequence(start + 1, ceil(mean + half_width) + 20)
    return aggregate(counts, make_state(start, start_pmf, start_pmf), accumulate_cdf)[
        "count"
    ]


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mix_sources(corpus.documents(spark, data_dir))
