"""Event-time validation for streamed rides.

Producer clocks can be off by years, so an event time is only trusted when it is close to the broker timestamp.
Consumer lag has no effect, since no streaming query uses a watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from cabledger.functions.clock import HOUR, parse_epoch_seconds, epoch_to_timestamp
from cabledger.operators.parsing import parse_valid_rides
from cabledger.operators.rides import filter_valid_timestamps

CLOCK_SKEW_TOLERANCE = 2 * HOUR


def filter_rides_within_tolerance(messages: DataFrame) -> DataFrame:
    """Return valid rides whose event time (added as ``second``) is within the skew tolerance of ``broker_time``."""
    return filter_valid_timestamps(parse_valid_rides(messages)).where(
        _is_within_clock_tolerance(col("second"))
    )


def filter_rides_outside_tolerance(messages: DataFrame) -> DataFrame:
    """Return the valid rides excluded by `filter_rides_within_tolerance`."""
    return parse_valid_rides(messages).where(
        ~coalesce(_is_within_clock_tolerance(parse_epoch_seconds()), lit(False))
    )


def _is_within_clock_tolerance(epoch_seconds: Column) -> Column:
    return F.abs(epoch_to_timestamp(epoch_seconds) - col("broker_time")) <= expr(
        f"INTERVAL {CLOCK_SKEW_TOLERANCE} SECONDS"
    )
