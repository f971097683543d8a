"""Jobs that run multiple pipeline stages in sequence."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabledger.functions.clock import days_between
from cabledger.operators.rides import missed_nightly_run
from cabledger.plans.ingest import ingest
from cabledger.plans.revenue import book_days
from cabledger.plans.setup import set_up_stores
from cabledger.schemas import REVENUE_FIELDS
from cabledger.sources import dataset
from cabledger.sources.stores import Stores
from cabledger.sources.tables import Load
from cabledger.sources.topics import LinesTopic
from cabledger.streaming.readers import fan_out, store_rides
from cabledger.streaming.runner import wait


def run_pipeline(requests: DataFrame, stores: Stores, load_name: str) -> Load:
    """Ingest requests through the topic into the archive and the ride table, then book revenue for every day.

    ``load_name`` is the idempotency key: rerunning with the same name resumes from the point of failure.
    """
    set_up_stores(stores)
    topic = LinesTopic(stores.path("topic"))
    ingest(requests, topic, stores, load_name)
    wait(*fan_out(topic.stream(stores.spark), stores))
    days = [day for day in stores.rides.days() if day]
    return book_days(stores.rides.read(days), stores.revenue, days)


def replay_nightly_runs(stores: Stores, days: Collection[date]) -> Load:
    """Book each day's revenue using only the stored rides that had arrived by its nightly run."""
    return book_days(
        stores.rides.read(days).where(~missed_nightly_run()), stores.revenue, days
    )


def requests_to_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline in empty stores and return the revenue table."""
    stores = Stores.fresh(spark, "chain")
    run_pipeline(dataset.requests(spark, data_dir), stores, "requests")
    return stores.revenue.read().select(*REVENUE_FIELDS)


def nightly_revenue_runs(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 29),
    last: date = date(2024, 2, 4),
) -> DataFrame:
    """Stream the topic into a ride table and return the revenue the 02:00 runs would book for the date range."""
    stores = Stores.fresh(spark, "nightly")
    wait(store_rides(dataset.topic(data_dir).stream(spark), stores))
    replay_nightly_runs(stores, days_between(first, last))
    return stores.revenue.read().select(*REVENUE_FIELDS)
