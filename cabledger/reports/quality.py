"""Data quality reports for each pipeline stage: requests, topic messages and stored rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    posexplode,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from cabledger.functions import json_text
from cabledger.functions.clock import (
    HOUR,
    event_day,
    period_start,
    to_epoch_seconds,
    epoch_to_timestamp,
)
from cabledger.functions.fares import is_finite
from cabledger.operators.validation import validate_requests
from cabledger.schemas import RIDE_FIELDS, STATUSES
from cabledger.sources import dataset

# The minimum and maximum fare expected from senders.
EXPECTED_FARE_RANGE = (5, 1000)


def count_hourly_requests(requests: DataFrame) -> DataFrame:
    """Count requests per hour: accepted, rejected and resent (accepted duplicates of an earlier body)."""
    hour = period_start(to_epoch_seconds(col("received_at")), HOUR).alias("hour")
    # Compare SHA-256 hashes to avoid shuffling large bodies. Rejected requests need no duplicate check.
    digest = when(col("accepted"), unhex(sha2("body", 256))).alias("digest")
    digest_counts = validate_requests(requests).groupBy(hour, digest).count()
    is_first = isnotnull("digest") & (
        col("hour") == F.min("hour").over(Window.partitionBy("digest"))
    )
    hourly_counts = (
        digest_counts.withColumn("is_first", is_first)
        .groupBy("hour")
        .agg(
            F.sum("count").alias("requests"),
            F.sum(when(isnotnull("digest"), col("count")).otherwise(0)).alias(
                "accepted"
            ),
            count_if("is_first").alias("first_sent"),
        )
    )
    rejected_count = col("requests") - col("accepted")
    return hourly_counts.select(
        epoch_to_timestamp(col("hour")).alias("hour_start"),
        "requests",
        "accepted",
        rejected_count.alias("rejected"),
        (col("accepted") - col("first_sent")).alias("resent"),
        (rejected_count / col("requests")).alias("reject_rate"),
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Profile the JSON types of the message root (``$``) and each top-level key, with first and last seen times."""

    def build_entry(path: Column, json_type: Column) -> Column:
        return struct(path.alias("path"), json_type.alias("json_type"))

    def build_field_entry(field: Column) -> Column:
        return build_entry(concat(lit("$."), field["key"]), field["type"])

    text = json_text.utf8_text("value")
    root_type = when(
        json_text.is_json(text, allow_nan=True), json_text.json_type(text)
    ).otherwise("invalid")
    root_entry = array(build_entry(lit("$"), col("whole_type")))
    field_entries = transform(json_text.member_types(text), build_field_entry)
    schema = when(
        col("whole_type") == "object", concat(root_entry, field_entries)
    ).otherwise(root_entry)
    # Most messages share a few schemas, so aggregate by schema before exploding the fields.
    schema_counts = (
        messages.withColumn("whole_type", root_type)
        .groupBy(schema.alias("shape"))
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_time").alias("first"),
            F.max("broker_time").alias("last"),
        )
    )
    last_type_per_key = (
        schema_counts.withColumn("shape_id", sha2(to_json("shape"), 256))
        .select(
            "shape_id",
            "messages",
            "first",
            "last",
            posexplode("shape").alias("position", "entry"),
        )
        .groupBy("shape_id", "messages", "first", "last", "entry.path")
        .agg(max_by("entry.json_type", "position").alias("json_type"))
    )
    return last_type_per_key.groupBy("path", "json_type").agg(
        F.sum("messages").alias("messages"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def count_ride_quality_failures(rides: DataFrame) -> DataFrame:
    """Count the stored rides that fail each data quality check not covered by ingest validation."""
    fare = col("fare_amount")
    row_count = col("count")
    failures = {
        "empty_ride_id": when(col("ride_id") == "", row_count),
        "id_not_positive": when(least("driver_id", "client_id") < 1, row_count),
        "unknown_status": when(~col("status").isin(*STATUSES), row_count),
        "fare_not_finite": when(~is_finite(), row_count),
        "fare_out_of_range": when(
            is_finite() & ~fare.between(*EXPECTED_FARE_RANGE), row_count
        ),
        "no_day": when(isnull(event_day()), row_count),
        "repeated_row": row_count - 1,
    }
    totals = (
        rides.groupBy(*RIDE_FIELDS)
        .count()
        .agg(
            *(
                coalesce(F.sum(count), lit(0)).alias(name)
                for name, count in {"checked": row_count, **failures}.items()
            )
        )
    )
    return totals.unpivot("checked", list(failures), "check_name", "failed").select(
        "check_name", "checked", "failed"
    )


def ingest_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted, rejected and resent requests per hour, to detect a faulty sender release."""
    return count_hourly_requests(dataset.requests(spark, data_dir))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types on the topic and when they appeared, to detect schema drift."""
    return profile_json_fields(dataset.messages(spark, data_dir))


def ride_table_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many stored rides fail each of the seven data quality checks."""
    return count_ride_quality_failures(dataset.rides(spark, data_dir))
