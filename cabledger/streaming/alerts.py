"""Flag incoming rides whose fare is far above the client's median fare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cabledger.functions.fares import is_paid
from cabledger.operators.ordered import fare_distribution, quantile
from cabledger.operators.parsing import parse_valid_rides
from cabledger.operators.skew import HotKeys
from cabledger.schemas import POSITION_SCHEMA, POSITION_FIELDS
from cabledger.session import cached
from cabledger.sources import dataset
from cabledger.sources.stores import Stores
from cabledger.sources.tables import AppendTable
from cabledger.streaming.runner import start, wait

MIN_HISTORY_RIDES = 5


def open_fare_alerts_table(stores: Stores) -> AppendTable:
    schema = f"{POSITION_SCHEMA}, ride_id string, driver_id bigint, client_id bigint, fare_amount float, usual_fare float"
    return AppendTable(stores.spark, stores.path("fare_alerts"), schema).create()


def usual_fares(rides: DataFrame) -> DataFrame:
    """Compute the exact lower median fare for each client with at least `MIN_HISTORY_RIDES` paid rides."""
    fares = fare_distribution(rides.where(is_paid()), ["client_id"]).where(
        col("position_total") >= MIN_HISTORY_RIDES
    )
    return fares.groupBy("client_id").agg(
        quantile("fare_amount", 1, 2).alias("usual_fare")
    )


def watch_fares(
    messages: DataFrame,
    stores: Stores,
    every: str | None = None,
    history: DataFrame | None = None,
    factor: float = 4.0,
) -> StreamingQuery:
    """Append an alert for each paid ride whose fare exceeds ``factor`` times the client's median fare.

    Medians are computed from ``history``, which defaults to the ride table. They are persisted on the first run,
    so rides replayed after a restart are compared against the same baseline.
    """
    baseline_table = AppendTable(
        stores.spark, stores.path("usual_fares"), "client_id bigint, usual_fare float"
    ).create()
    baseline_table.append(
        usual_fares(stores.rides.read() if history is None else history), "history"
    )
    median_fares = baseline_table.read()
    alerts_table = open_fare_alerts_table(stores)

    def write_batch(batch_df: DataFrame, load_name: str) -> None:
        with cached(batch_df):
            joined_df = HotKeys.count(batch_df, ["client_id"]).join(
                batch_df, median_fares
            )
            alerts_table.append(
                joined_df.where(
                    col("fare_amount") > col("usual_fare").cast("double") * factor
                ),
                load_name,
            )

    paid_rides = parse_valid_rides(messages).where(is_paid())
    ride_fares = paid_rides.select(
        *POSITION_FIELDS, "ride_id", "driver_id", "client_id", "fare_amount"
    )
    return start(ride_fares, stores.progress("fare_alerts"), write_batch, every)


def stream_fare_alerts(
    spark: SparkSession, data_dir: str, factor: float = 4.0
) -> DataFrame:
    """Return the rides in the topic whose fare exceeds ``factor`` times the client's historical median."""
    stores = Stores.fresh(spark, "fare-alerts")
    messages = dataset.topic(data_dir).stream(spark)
    wait(
        watch_fares(
            messages, stores, history=dataset.rides(spark, data_dir), factor=factor
        )
    )
    return open_fare_alerts_table(stores).read()
