"""Readers for a dataset: a directory with one Parquet export per stage of the ride service.

The root directory of the live stores can also be used as a dataset for queries that only need rides and revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabledger import schemas
from cabledger.functions.clock import event_day
from cabledger.sources.folders import Folder
from cabledger.sources.stores import open_revenue_table, open_ride_table
from cabledger.sources.topics import CapturedTopic


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unvalidated request bodies."""
    return _read(spark, data_dir, "ride_requests", schemas.REQUEST_SCHEMA)


def topic(data_dir: str) -> CapturedTopic:
    """Return the captured topic of unconsumed messages, for use as a streaming source."""
    return CapturedTopic(f"{data_dir}/ride_messages.parquet")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unconsumed topic messages as a batch DataFrame."""
    return topic(data_dir).read(spark)


def rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored ride events, including ``event_date``."""
    if (table_dir := Folder(spark, data_dir) / "rides").exists():
        return (
            open_ride_table(spark, table_dir.path)
            .read()
            .select(*schemas.RIDE_FIELDS, "event_date")
        )
    return _read(spark, data_dir, "stored_rides", schemas.RIDE_SCHEMA).withColumn(
        "event_date", event_day()
    )


def archive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw archive, one row per JSON Lines file."""
    return _read(spark, data_dir, "archive_objects", schemas.ARCHIVE_OBJECT_SCHEMA)


def revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the booked revenue totals per driver and day."""
    if (table_dir := Folder(spark, data_dir) / "revenue").exists():
        return (
            open_revenue_table(spark, table_dir.path)
            .read()
            .select(*schemas.REVENUE_FIELDS)
        )
    return _read(spark, data_dir, "driver_revenue", schemas.REVENUE_SCHEMA)


def revenue_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged batches of revenue restatements."""
    return _read(spark, data_dir, "revenue_updates", schemas.REVENUE_UPDATE_SCHEMA)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
