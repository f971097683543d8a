"""Reports that process each topic partition in offset order.

Topic partitions can be heavily skewed, so each is sorted in blocks of consecutive offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    shiftright,
    struct,
    substring,
    translate,
    when,
)

from cabledger.operators.ordered import running_sums
from cabledger.operators.skew import HotKeys
from cabledger.session import materialize
from cabledger.sources import dataset
from cabledger.sources.archive import SMALL_FILE_LINES

# Each block spans 2 ** BLOCK_BITS offsets.
BLOCK_BITS = 16


def batch_manifest(
    messages: DataFrame, size: int = SMALL_FILE_LINES, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Split partitions into batches of ``size``, label each by its last broker time, and flag duplicate labels."""
    block = shiftright("msg_offset", block_bits)
    numbered = running_sums(
        messages.drop("value"),
        ["partition_id"],
        block,
        ["msg_offset"],
        {"number": lit(1)},
    )
    batch_no = floor((col("number") - 1) / size).alias("batch_no")
    timestamp = translate(
        substring(max_by("broker_time", "msg_offset").cast("string"), 1, 19), " -:", "_"
    )
    batches = materialize(
        numbered.groupBy("partition_id", batch_no).agg(
            count("*").cast("int").alias("records"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            concat(lit("raw_rides_"), timestamp, lit(".jsonl")).alias("label"),
        )
    )
    # The join key can be skewed: a backlog that arrives within one second gives all its batches the same label.
    duplicate_labels = batches.groupBy("label").count().where(col("count") > 1)
    joined = HotKeys(duplicate_labels, ["label"], "count").join(
        batches, duplicate_labels, "left"
    )
    return joined.select(*batches.columns, isnotnull("count").alias("label_shared"))


def offset_gaps(messages: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Find missing offset ranges between adjacent messages, with the broker times before and after each gap."""
    current = struct("msg_offset", "broker_time")
    block_window = Window.partitionBy("partition_id", "block").orderBy("msg_offset")
    adjacent_pairs = messages.withColumn(
        "block", shiftright("msg_offset", block_bits)
    ).select(
        "partition_id",
        lag(current).over(block_window).alias("before"),
        current.alias("after"),
        isnull(lead("msg_offset").over(block_window)).alias("ends_block"),
    )
    gap_size = col("after.msg_offset") - col("before.msg_offset") - 1
    is_boundary = isnull("before") | col("ends_block")
    candidates = materialize(adjacent_pairs.where(is_boundary | (gap_size > 0)))
    # Pair the first message of each block with the last of the previous block to find gaps between blocks.
    prev_boundary = lag("after").over(
        Window.partitionBy("partition_id").orderBy("after.msg_offset")
    )
    cross_block_pairs = candidates.where(is_boundary).withColumn(
        "before", when(isnull("before"), prev_boundary)
    )
    return (
        candidates.unionByName(cross_block_pairs)
        .where(gap_size > 0)
        .select(
            "partition_id",
            (col("before.msg_offset") + 1).alias("first_missing"),
            (col("after.msg_offset") - 1).alias("last_missing"),
            gap_size.alias("missing"),
            col("before.broker_time").alias("time_before"),
            col("after.broker_time").alias("time_after"),
        )
    )


def archive_batch_manifest(
    spark: SparkSession, data_dir: str, size: int = SMALL_FILE_LINES
) -> DataFrame:
    """List the topic's archive batches, flagging those that would overwrite each other if named by time alone."""
    return batch_manifest(dataset.messages(spark, data_dir), size)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offsets missing from the captured topic, where a consumer skipped messages."""
    return offset_gaps(dataset.messages(spark, data_dir))
