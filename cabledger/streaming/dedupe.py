"""Deduplicate streamed events against all stored history, with no time limit."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabledger.operators.parsing import parse_valid_rides
from cabledger.operators.rides import find_missing_rides, filter_by_dates
from cabledger.schemas import RIDE_FIELDS
from cabledger.session import cached
from cabledger.sources import dataset
from cabledger.sources.stores import Stores
from cabledger.streaming.runner import start, wait


def store_new_rides(
    messages: DataFrame,
    stores: Stores,
    every: str | None = None,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Append the valid rides that are not already in the ride table or in ``history``.

    Deduplicating against the table itself avoids unbounded streaming state. Duplicate rides have the same
    timestamp, so each micro-batch only needs to look up the hours it covers.
    """
    ride_table = stores.rides

    def read_existing_rides(days: list[date | None]) -> DataFrame:
        existing_df = ride_table.read(days).select(*RIDE_FIELDS)
        return (
            existing_df
            if history is None
            else existing_df.unionByName(
                filter_by_dates(history, days).select(*RIDE_FIELDS)
            )
        )

    def write_batch(batch_df: DataFrame, load_name: str) -> None:
        with cached(batch_df.distinct()) as candidates:
            ride_table.append(
                find_missing_rides(candidates, read_existing_rides), load_name
            )

    return start(
        parse_valid_rides(messages).select(*RIDE_FIELDS, "event_date"),
        stores.progress("new_rides"),
        write_batch,
        every,
    )


def stream_dedupe_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct valid rides in the topic that are not already in the dataset's ride table."""
    stores = Stores.fresh(spark, "new-rides")
    wait(
        store_new_rides(
            dataset.topic(data_dir).stream(spark),
            stores,
            history=dataset.rides(spark, data_dir),
        )
    )
    return stores.rides.read().select(*RIDE_FIELDS)
