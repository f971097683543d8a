"""Tests for date and timestamp parsing and currency rounding."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql.functions import col

from cabledger.functions.clock import event_day, parse_epoch_seconds, epoch_to_timestamp
from cabledger.functions.fares import round_to_cents
from tests.support import assert_same_rows, make_df, settings


def test_date_and_timestamp_parsing_ignores_time_zones(spark):
    cases = [
        ("2024-03-10T02:30:00.5", date(2024, 3, 10), datetime(2024, 3, 10, 2, 30)),
        ("2024-02-29 23:30:00-05:00", date(2024, 2, 29), datetime(2024, 2, 29, 23, 30)),
        (
            "1969-12-31T23:59:59Z",
            date(1969, 12, 31),
            datetime(1969, 12, 31, 23, 59, 59),
        ),
        ("2024-01-15", date(2024, 1, 15), None),
        ("2024-01-15T25:61:00", date(2024, 1, 15), None),
        ("2024-01-15T10:00", date(2024, 1, 15), None),
        *(
            (text, None, None)
            for text in (
                "2023-02-29T10:00:00",
                "2024-1-5T10:00:00",
                " 2024-01-15",
                "2024",
                "",
            )
        ),
    ]
    input_df = make_df(spark, [case[:1] for case in cases], "event_timestamp string")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_same_rows(
            input_df.select(
                "event_timestamp",
                event_day(),
                epoch_to_timestamp(parse_epoch_seconds()),
            ),
            cases,
        )


def test_round_to_cents_rounds_exact_float32_value_half_up(spark):
    random_totals = 10 ** np.random.default_rng(3).uniform(-3, 17, 20_000)
    totals = [
        0.125,
        -0.125,
        2.675,
        1.005,
        131072.01,
        1e16,
        1e300,
        math.inf,
        math.nan,
        *map(float, random_totals),
    ]

    def reference_round_to_cents(total):
        if not abs(total) < 1e17:
            return None
        rounded = Decimal(float(np.float32(total))).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        return rounded if abs(rounded) < 10**16 else None

    rounded_df = make_df(spark, enumerate(totals), "n int, total double").select(
        "n", round_to_cents(col("total"))
    )
    assert_same_rows(
        rounded_df,
        [(n, reference_round_to_cents(total)) for n, total in enumerate(totals)],
    )
