"""A Bloom filter stored as a DataFrame so that it can scale beyond a single machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits for a value are in one 512-bit row, so
a membership test takes a single join. At 16 bits per value, the false positive rate is about 0.1%.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BITS_PER_VALUE = 16

_WORDS = [f"word_{n}" for n in range(8)]


def build(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter over a column, with one row per non-empty ``block`` and the total number of ``blocks``."""
    cardinality = df.agg(hll_sketch_estimate(hll_sketch_agg(xxhash64(column)))).first()[
        0
    ]
    num_blocks = cardinality * BITS_PER_VALUE // (64 * len(_WORDS)) + 1
    words = (bit_or(mask).alias(word) for word, mask in _bit_masks(column).items())
    return (
        df.groupBy(_block_index(column, num_blocks))
        .agg(*words)
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def probe(df: DataFrame, column: str, bloom: DataFrame, output_col: str) -> DataFrame:
    """Test each distinct value for membership; ``output_col`` is false only if the value is definitely absent."""
    first_row = bloom.select("blocks").first()
    probes = (
        df.select(column)
        .distinct()
        .select(column, _block_index(column, first_row.blocks if first_row else 1))
    )
    all_bits_set = reduce(
        and_,
        (col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(column).items()),
    )
    return probes.join(bloom, "block", "left").select(
        column, coalesce(all_bits_set, lit(False)).alias(output_col)
    )


def _block_index(column: str, num_blocks: int) -> Column:
    return pmod(xxhash64(column), lit(num_blocks)).alias("block")


def _bit_masks(column: str) -> dict[str, Column]:
    """Return a single-bit mask per word, each selected by six bits of a second hash."""
    second_hash = xxhash64(lit("bits"), column)
    offsets = (
        shiftright(second_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(len(_WORDS))
    )
    return {
        word: call_function("shiftleft", lit(1).cast("bigint"), offset)
        for word, offset in zip(_WORDS, offsets)
    }
