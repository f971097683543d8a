"""Publish ride events to a topic and consume them in batch."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, from_json, inline, when

from cabledger import schemas
from cabledger.functions.fares import is_finite
from cabledger.functions.json_text import to_json_message, utf8_text
from cabledger.operators.parsing import (
    parse_valid_rides,
    filter_valid_rides,
    filter_invalid_rides,
    parse_messages,
)
from cabledger.operators.validation import (
    get_accepted_events,
    validate_requests,
    get_rejected_requests,
)
from cabledger.schemas import POSITION_FIELDS, RIDE_FIELDS
from cabledger.session import cached
from cabledger.sources import dataset
from cabledger.sources.stores import Stores
from cabledger.sources.topics import KafkaTopic, LinesTopic

log = logging.getLogger(__name__)


def publish_events(
    events: DataFrame, topic: KafkaTopic | LinesTopic, load_name: str | None = None
) -> None:
    """Publish each event as a keyless JSON message containing exactly the six ride fields."""
    topic.publish(events.select(to_json_message(RIDE_FIELDS).alias("value")), load_name)


def ingest(
    requests: DataFrame,
    topic: KafkaTopic | LinesTopic,
    stores: Stores,
    load_name: str | None = None,
) -> None:
    """Publish valid requests as normalised events and store rejected requests with their validation errors.

    ``load_name`` is the idempotency key, so a retry writes no duplicates to the stores or to a file-based topic.
    """
    # Only rejected bodies are needed downstream, so null out the others before caching.
    validated = validate_requests(requests).withColumn(
        "body", when(~col("accepted"), col("body"))
    )
    with cached(validated):
        rejected = get_rejected_requests(validated).withColumn(
            "received_date", col("received_at").cast("date")
        )
        stores.rejected.append(rejected, load_name)
        publish_events(get_accepted_events(validated), topic, load_name)
        valid_count, total_count = validated.agg(
            count_if("accepted"), count("*")
        ).first()
    log.info("%d of %d requests were valid", valid_count, total_count)


def republish(rides: DataFrame, topic: KafkaTopic | LinesTopic, stores: Stores) -> None:
    """Republish stored rides. Those with NaN or infinite fares (invalid in JSON) go to the unpublished table."""
    stores.unpublished.append(rides.where(~is_finite()))
    publish_events(rides.where(is_finite()), topic)


def save_dropped(messages: DataFrame, stores: Stores, load_name: str) -> DataFrame:
    """Save the messages that the ride stream drops under ``load_name`` and return the written rows."""
    stores.dropped.append(filter_invalid_rides(parse_messages(messages)), load_name)
    return stores.dropped.read_load(stores.dropped.find_load(load_name))


def resend_fixable(
    dropped: DataFrame, topic: KafkaTopic | LinesTopic, load_name: str
) -> None:
    """Normalise and republish messages that were dropped only because of their numeric formatting.

    If a producer bypasses validation and quotes a fare, the ride is dropped, although validation would coerce it.
    """
    normalised = get_accepted_events(
        validate_requests(dropped.select(utf8_text("value").alias("body")))
    )
    encoded = normalised.select(to_json_message(RIDE_FIELDS).alias("value"))
    topic.publish(filter_valid_rides(parse_messages(encoded)), f"resent-{load_name}")


def decode_published(messages: DataFrame, schema: str) -> DataFrame:
    """Decode messages written by `publish_events` into the raw ``message`` text and its parsed fields."""
    text = col("value").cast("string")
    return messages.select(
        text.alias("message"), inline(array(from_json(text, schema)))
    )


def ingest_ride_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish the requests, then return the events read back from the topic."""
    stores = Stores.fresh(spark, "ingest")
    topic = LinesTopic(stores.path("topic"))
    ingest(dataset.requests(spark, data_dir), topic, stores)
    return decode_published(topic.read(spark), schemas.PUBLISHED_RIDE_SCHEMA).drop(
        "message"
    )


def reject_ride_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation error, with its ``field`` (``body`` for body-level errors) and ``reason``."""
    return get_rejected_requests(
        validate_requests(dataset.requests(spark, data_dir))
    ).select("request_id", inline("faults"))


def republish_stored_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the ride table and return each message with its decoded fields."""
    stores = Stores.fresh(spark, "republish")
    topic = LinesTopic(stores.path("topic"))
    republish(dataset.rides(spark, data_dir), topic, stores)
    return decode_published(topic.read(spark), schemas.RIDE_SCHEMA)


def parse_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into the six typed ride fields, with nulls for invalid input."""
    return parse_messages(dataset.messages(spark, data_dir)).select(
        *POSITION_FIELDS, *RIDE_FIELDS
    )


def clean_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ride stream: return the rides it would store, without writing anything."""
    return parse_valid_rides(dataset.messages(spark, data_dir)).select(
        *POSITION_FIELDS, *RIDE_FIELDS, "event_date"
    )


def dropped_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the messages that never reach the ride table and return the stored drop reason for each."""
    dropped = save_dropped(
        dataset.messages(spark, data_dir), Stores.fresh(spark, "dropped"), "topic"
    )
    return dropped.select(*POSITION_FIELDS, "reason", "null_fields")


def resend_fixable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish dropped messages that are valid after normalisation and return the recovered rides."""
    stores = Stores.fresh(spark, "resend")
    topic = LinesTopic(stores.path("topic"))
    resend_fixable(
        save_dropped(dataset.messages(spark, data_dir), stores, "topic"), topic, "topic"
    )
    return parse_valid_rides(topic.read(spark)).select(*RIDE_FIELDS)
