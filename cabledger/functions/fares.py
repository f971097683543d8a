"""Ride event predicates and conversions from fares to decimal revenue amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from cabledger.schemas import COMPLETED

MONEY_TOTAL_TYPE = "decimal(28,2)"


def has_status(status: str) -> Column:
    """Return whether an event has exactly this status (case- and whitespace-sensitive)."""
    return col("status") == status


def is_finite(column: Column | str = "fare_amount") -> Column:
    """Return whether a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(column) < float("inf")


def is_paid() -> Column:
    """Return whether an event is a completed ride with a finite, positive fare."""
    return has_status(COMPLETED) & (col("fare_amount") > 0) & is_finite()


def finite_fare_sum(condition: Column | None = None) -> Column:
    """Sum the finite fares of rows matching ``condition`` in double precision; 0 if none match."""
    is_included = is_finite() if condition is None else condition & is_finite()
    return F.sum(when(is_included, col("fare_amount").cast("double")).otherwise(0.0))


def round_to_cents(fare_sum: Column) -> Column:
    """Downcast a fare sum to a 32-bit float, then round half up to cents.

    Returns null if the sum is not finite or overflows ``decimal(18,2)``.
    """
    return fare_sum.cast("float").cast("double").try_cast("decimal(18,2)")


def money_or_zero(amount: Column | str = "total_revenue") -> Column:
    """Return a monetary amount, replacing null with zero."""
    return coalesce(amount, lit(0).cast("decimal(18,2)"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` in double precision; null if ``denominator`` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
