"""Check the integrity of the raw archive and reconcile it with the ride table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    sha2,
    size,
    unhex,
    when,
)

from cabledger.functions.clock import days_between, event_day
from cabledger.functions.json_text import is_json
from cabledger.operators.lines import split_body_lines, explode_object_lines
from cabledger.operators.parsing import filter_valid_rides, parse_lines
from cabledger.operators.rides import filter_by_dates
from cabledger.operators.skew import HotKeys
from cabledger.schemas import RIDE_FIELDS
from cabledger.session import materialize
from cabledger.sources import dataset
from cabledger.sources.archive import SMALL_FILE_LINES


def check_integrity(
    objects: DataFrame, expected_lines: int = SMALL_FILE_LINES
) -> DataFrame:
    """Count total and malformed lines per object, and map duplicates to the first identical object by name."""
    malformed_lines = F.filter(
        split_body_lines(), lambda line: ~is_json(line, allow_nan=True)
    )
    # Bodies are read once and compared by SHA-256, so they are never shuffled.
    summary = materialize(
        objects.select(
            "object_name",
            size(split_body_lines()).alias("lines"),
            size(malformed_lines).alias("broken_lines"),
            unhex(sha2("body", 256)).alias("digest"),
            (col("body") != "").alias("has_body"),
        )
    )
    per_digest = summary.groupBy("digest").agg(
        F.min("object_name").alias("original"), count("*").alias("count")
    )
    duplicates = per_digest.where(col("count") > 1)
    is_duplicate = col("has_body") & (col("original") != col("object_name"))
    return (
        HotKeys(duplicates, ["digest"], "count")
        .join(summary, duplicates, "left")
        .select(
            "object_name",
            "lines",
            "broken_lines",
            ((col("lines") == expected_lines) & (col("broken_lines") == 0)).alias(
                "sound"
            ),
            when(is_duplicate, col("original")).alias("copy_of"),
        )
    )


def reconcile(
    objects: DataFrame, rides: DataFrame, first: date, last: date
) -> DataFrame:
    """Count matched and unmatched valid rides per day between the archive and ride table, including duplicates."""
    days = days_between(first, last)
    valid_rides = filter_valid_rides(parse_lines(explode_object_lines(objects)))
    archived = filter_by_dates(valid_rides, days).select(
        *RIDE_FIELDS, lit(True).alias("in_archive")
    )
    stored = filter_by_dates(rides, days).select(
        *RIDE_FIELDS, lit(False).alias("in_archive")
    )
    per_ride = (
        archived.unionByName(stored)
        .groupBy(*RIDE_FIELDS)
        .agg(
            count_if("in_archive").alias("archived"),
            count_if(~col("in_archive")).alias("stored"),
        )
    )
    per_day = per_ride.groupBy(event_day().alias("event_date")).agg(
        F.sum("archived").alias("archived"),
        F.sum("stored").alias("stored"),
        F.sum(least("archived", "stored")).alias("matched"),
    )
    return per_day.withColumns(
        {f"only_{side}": col(side) - col("matched") for side in ("archived", "stored")}
    )


def archive_integrity_audit(
    spark: SparkSession, data_dir: str, expected_lines: int = SMALL_FILE_LINES
) -> DataFrame:
    """Audit archive objects for unexpected line counts, malformed lines and duplicate content."""
    return check_integrity(dataset.archive_objects(spark, data_dir), expected_lines)


def reconcile_archive_rides(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 22),
    last: date = date(2024, 1, 28),
) -> DataFrame:
    """Report daily counts of rides missing from or duplicated in the archive or the ride table."""
    return reconcile(
        dataset.archive_objects(spark, data_dir),
        dataset.rides(spark, data_dir),
        first,
        last,
    )
