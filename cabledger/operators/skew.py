"""Salted joins for skewed data, where one key (e.g. the shared dispatch account) may hold a large share of rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

SLICE_ROWS_SETTING = "spark.cabledger.hotKeySliceRows"
DEFAULT_SLICE_ROWS = 200_000

# Only the largest keys are salted, which bounds the broadcast size. Every other key holds less than
# one ten-thousandth of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
MAX_SLICES = 10_000


class HotKeys:
    """Detect keys with too many rows for one task and salt them when joining.

    ``key_counts`` has one row per key, with the row count in the column named by ``size``. If the maximum count
    is passed as ``largest`` and fits in one task, ``key_counts`` is not scanned.
    """

    def __init__(
        self,
        key_counts: DataFrame,
        keys: Sequence[str],
        size: str,
        largest: int | None = None,
    ):
        self.keys = self._join_keys = list(keys)
        self._hot = None
        rows_per_bucket = int(
            key_counts.sparkSession.conf.get(
                SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)
            )
        )
        if largest is not None and largest <= rows_per_bucket:
            return
        num_buckets = (
            least(ceil(col(size) / rows_per_bucket), lit(MAX_SLICES))
            .cast("int")
            .alias("_slices")
        )
        skewed_keys = (
            key_counts.where(col(size) > rows_per_bucket)
            .orderBy(desc(size), *keys)
            .limit(MAX_HOT_KEYS)
        )
        if (
            hot_keys_table := skewed_keys.select(*keys, num_buckets).toArrow()
        ).num_rows:
            self._hot = broadcast(
                key_counts.sparkSession.createDataFrame(hot_keys_table)
            )
            self._join_keys = [*keys, "_slice"]

    @classmethod
    def count(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by counting the rows per key in ``df``."""
        return cls(df.groupBy(*keys).count(), keys, "count")

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` (inner, left or left anti) to ``lookup``, which must have at most one row per key.

        A hot key's rows are distributed across its salt buckets, and its lookup row is replicated to each bucket.
        """
        return self.join_scattered(self._scattered(df), lookup, how)

    @contextmanager
    def laid_out(self, df: DataFrame, num_partitions: int) -> Iterator[DataFrame]:
        """Salt, partition, sort and cache ``df`` so each `join_scattered` in the context shuffles only its lookup."""
        join_keys = self._join_keys
        partitioned = (
            self._scattered(df)
            .repartition(num_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
        try:
            # Spark only knows the partitioning of a cache once it is materialized.
            partitioned.count()
            yield partitioned
        finally:
            partitioned.unpersist()

    def join_scattered(
        self, salted_df: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Like `join`, but for a DataFrame already salted by `laid_out`."""
        if self._hot is not None:
            salts = explode(sequence(lit(0), coalesce("_slices", lit(1)) - 1))
            lookup = (
                lookup.join(self._hot, self.keys, "left")
                .withColumn("_slice", salts)
                .drop("_slices")
            )
        return salted_df.join(lookup, self._join_keys, how).drop("_slice")

    def _scattered(self, df: DataFrame) -> DataFrame:
        if self._hot is None:
            return df
        num_buckets = coalesce("_slices", lit(1))
        # The salt must be deterministic across task retries. The partition ID, which spreads duplicate rows,
        # is stable; the last digits of a floating-point sum may not be, so double columns are excluded.
        hash_columns = [name for name, dtype in df.dtypes if dtype != "double"]
        salt = when(
            num_buckets > 1,
            pmod(F.hash(spark_partition_id(), *hash_columns), num_buckets),
        ).otherwise(0)
        return (
            df.join(self._hot, self.keys, "left")
            .withColumn("_slice", salt)
            .drop("_slices")
        )
