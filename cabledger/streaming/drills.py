"""Restart and fault-injection drills that test recovery of the ride and archive consumers on captured traffic."""

from __future__ import annotations

import logging
import threading
import uuid
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from cabledger.functions.clock import timestamp_literal
from cabledger.functions.fares import finite_fare_sum
from cabledger.schemas import POSITION_FIELDS, RIDE_FIELDS
from cabledger.sources import dataset
from cabledger.sources.database import Database, DatabaseRideTable
from cabledger.sources.folders import Folder
from cabledger.sources.stores import Stores
from cabledger.sources.tables import LOAD, AppendTable, Load
from cabledger.sources.topics import CapturedTopic, Topic, open_topic
from cabledger.streaming.readers import (
    archive_messages,
    compare_stores,
    upload_pending_batches,
    fan_out,
    store_rides,
)
from cabledger.streaming.runner import wait

log = logging.getLogger(__name__)

INJECTED_FAILURE_MESSAGE = "planned write failure"

TOPIC_SETTING = "spark.cabledger.live.topic"
ARCHIVE_SETTING = "spark.cabledger.live.archive"


class FailOnceTable:
    """A table wrapper that raises on append number ``fail_on_append``, either before or after writing the rows."""

    def __init__(self, table: AppendTable, fail_on_append: int, after_writing: bool):
        self._table = table
        self._appends_left = fail_on_append
        self._after_writing = after_writing

    def __getattr__(self, name: str):
        return getattr(self._table, name)

    def append(self, df: DataFrame, name: str) -> Load:
        self._appends_left -= 1
        if self._appends_left != 0:
            return self._table.append(df, name)
        if self._after_writing:
            self._table.append(df, name)
        raise OSError(INJECTED_FAILURE_MESSAGE)


def create_batched_topic(messages: DataFrame, path: str, batches: int) -> CapturedTopic:
    """Copy captured messages to a topic that is consumed in approximately ``batches`` micro-batches."""
    batch_index = pmod(
        monotonically_increasing_id() + spark_partition_id(), lit(batches)
    )
    messages.withColumn("turn", batch_index).write.partitionBy("turn").parquet(path)
    num_files = len(Folder(messages.sparkSession, path).find("turn=*/*.parquet"))
    return CapturedTopic(path, files_per_batch=max(1, num_files // batches))


def split_by_arrival(
    messages: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split messages by broker time into those before ``cutoff`` and those at or after it."""
    is_before_cutoff = col("broker_time") < timestamp_literal(cutoff)
    return messages.where(is_before_cutoff), messages.where(~is_before_cutoff)


def stream_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2024, 2, 1)
) -> DataFrame:
    """Run the ride consumer three times over a growing topic; ``run_no`` identifies the run that stored each ride."""
    stores = Stores.fresh(spark, "resume")
    topic = CapturedTopic(stores.path("topic"))
    last_load_ids = []
    for new_messages in (
        *split_by_arrival(dataset.messages(spark, data_dir), stop_at),
        None,
    ):
        if new_messages is not None:
            topic.extend(new_messages)
        wait(store_rides(topic.stream(spark), stores))
        last_load_ids.append(max(stores.rides.loads().values(), default=""))
    run_no = sum(
        ((col(LOAD) > load_id).cast("int") for load_id in last_load_ids), lit(1)
    )
    return stores.rides.read(with_load=True).select(
        *POSITION_FIELDS, *RIDE_FIELDS, run_no.alias("run_no")
    )


def stream_from_latest_offset(
    spark: SparkSession, data_dir: str, joined_at: datetime = datetime(2024, 1, 30)
) -> DataFrame:
    """Start a new ride consumer at ``joined_at``, skipping the topic's backlog, and return the rides it stores."""
    stores = Stores.fresh(spark, "latest")
    topic = dataset.topic(data_dir).from_latest(
        spark, stores.progress("positions"), joined_at
    )
    wait(store_rides(topic.stream(spark), stores))
    return stores.rides.read().select(*POSITION_FIELDS, *RIDE_FIELDS)


def ride_sink_failure_recovery(
    spark: SparkSession, data_dir: str, batches: int = 2, failing_batch: int = 1
) -> DataFrame:
    """Inject a failure after one batch of rides is written, restart the query, and return totals per driver."""
    stores = Stores.fresh(spark, "ride-failure")
    topic = create_batched_topic(
        dataset.messages(spark, data_dir), stores.path("topic"), batches
    )
    stores.rides = FailOnceTable(stores.rides, failing_batch, after_writing=True)
    try:
        wait(store_rides(topic.stream(spark), stores))
    except StreamingQueryException as error:
        if INJECTED_FAILURE_MESSAGE not in str(error):
            raise
        log.warning(
            "the ride reader stopped on a %s and is restarted", INJECTED_FAILURE_MESSAGE
        )
        wait(store_rides(topic.stream(spark), stores))
    return (
        stores.rides.read()
        .groupBy("driver_id")
        .agg(
            count("*").alias("rides"),
            count_distinct("ride_id").alias("ride_ids"),
            finite_fare_sum().alias("fare_sum"),
        )
    )


def archive_failure_recovery(
    spark: SparkSession, data_dir: str, batches: int = 2, failing_batch: int = 1
) -> DataFrame:
    """Inject one upload failure, continue, retry pending uploads twice, and count ``copies`` of each archived line."""
    stores = Stores.fresh(spark, "archive-failure")
    topic = create_batched_topic(
        dataset.messages(spark, data_dir), stores.path("topic"), batches
    )
    stores.archive = FailOnceTable(stores.archive, failing_batch, after_writing=False)
    wait(archive_messages(topic.stream(spark), stores, carry_on=True))
    upload_pending_batches(stores)
    upload_pending_batches(stores)
    return stores.archive.read().groupBy("line").agg(count("*").alias("copies"))


def live_broker_to_stores(
    spark: SparkSession,
    data_dir: str,
    joined_at: datetime = datetime(2024, 1, 30),
    seconds: float = 60.0,
) -> DataFrame:
    """Run both consumers from a topic's latest offsets and return a reconciliation of their output by status.

    The Spark config specifies the topic (`TOPIC_SETTING`), the archive directory (`ARCHIVE_SETTING`) and the database
    in which to create a ride table. A configured topic is consumed for ``seconds``; captured topics start at
    ``joined_at``. By default, the dataset's messages are replayed through a file-based topic into scratch stores.
    """
    stores = Stores.fresh(spark, "live")
    if archive_path := spark.conf.get(ARCHIVE_SETTING, None):
        stores.paths["archive"] = archive_path
    if database := Database.from_settings(spark):
        stores.rides = DatabaseRideTable(
            database, f"rehearsal_{uuid.uuid4().hex[:12]}"
        ).create()
    if topic_uri := spark.conf.get(TOPIC_SETTING, None):
        _run_readers_for_duration(
            open_topic(topic_uri).from_latest(
                spark, stores.progress("positions"), joined_at
            ),
            stores,
            seconds,
        )
    else:
        _run_readers_with_simulated_traffic(
            *split_by_arrival(dataset.messages(spark, data_dir), joined_at), stores
        )
    return compare_stores(stores)


def _run_readers_for_duration(topic: Topic, stores: Stores, seconds: float) -> None:
    """Run both consumers for ``seconds``, then drain the remaining backlog."""
    queries = fan_out(topic.stream(stores.spark), stores, every="0 seconds")
    stop_event = threading.Event()
    timer = threading.Timer(seconds, stop_event.set)
    timer.start()
    try:
        wait(*queries, stop=stop_event)
    finally:
        timer.cancel()
    wait(*fan_out(topic.stream(stores.spark), stores))


def _run_readers_with_simulated_traffic(
    backlog: DataFrame, new_messages: DataFrame, stores: Stores
) -> None:
    spark = stores.spark
    topic = CapturedTopic(stores.path("topic"))
    topic.extend(backlog)
    queries = fan_out(
        topic.from_latest(spark, stores.progress("positions")).stream(spark),
        stores,
        every="0 seconds",
    )
    try:
        topic.extend(new_messages)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
