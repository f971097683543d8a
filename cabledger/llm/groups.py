"""Salted group aggregations and lookup joins for skewed keys.

Each row is assigned a salt bucket, with as many buckets as there are shuffle partitions. Group-level values are
computed on one row per non-empty bucket and joined back on the group key and salt. Each task therefore processes only
its share of a hot key, small groups are not replicated, and nothing is collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from cabledger.session import default_settings, materialize

# An aggregate function that can be reapplied to its partial results, such as sum, min or max, and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows. ``keys`` must not be null; ``salt_by`` should vary in a group."""
    salted = _with_salt(df, salt_by)
    agg_exprs = [
        agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()
    ]
    partial_aggs = salted.groupBy(*keys, "_slice").agg(*agg_exprs)
    window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()}
    )
    return salted.join(final_aggs.hint("merge"), [*keys, "_slice"]).drop("_slice")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join with ``lookup``, which has few rows per ``key``. ``salt_by`` should vary within a key."""
    salted = _with_salt(df, salt_by)
    salted_lookup = (
        salted.select(key, "_slice").distinct().join(lookup.hint("merge"), key)
    )
    return salted.join(salted_lookup.hint("merge"), [key, "_slice"], how).drop("_slice")


def row_count() -> AggregateSpec:
    """Return an aggregate that counts the rows in a group."""
    return F.sum, lit(1)


def canonical_key_aggregate(largest: bool = False) -> AggregateSpec:
    """Return an aggregate yielding a struct with the ``key`` of the group's smallest or largest id.

    Null ids rank last in both cases.
    """
    has_id = col("key.id").isNotNull()
    return F.max if largest else F.min, struct(
        (has_id if largest else ~has_id).alias("precedence"), "key"
    )


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder, clean up its upstream shuffle files, and return the materialized copy."""
    with default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(
        "_slice", pmod(xxhash64(salt_by), lit(num_buckets)).cast("int")
    )
