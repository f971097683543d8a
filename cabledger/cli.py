"""Command-line interface with one subcommand per job. Exits with a non-zero status on any failure."""

from __future__ import annotations

import inspect
import logging
import signal
import threading
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabledger import schemas
from cabledger.catalog import QUERIES
from cabledger.functions.clock import days_between
from cabledger.operators.lines import explode_object_lines
from cabledger.plans import chain, erasure, export, ingest, maintenance, revenue, setup
from cabledger.session import build_session
from cabledger.sources.archive import SMALL_FILE_LINES, Archive, read_objects
from cabledger.sources.database import (
    SETTINGS_PREFIX,
    Database,
    DatabaseRevenueTable,
    DatabaseRideTable,
    ExistingRideTable,
)
from cabledger.sources.stores import Stores, open_ride_table
from cabledger.sources.topics import (
    BATCH_BYTES_SETTING,
    BATCH_MESSAGES_SETTING,
    CapturedTopic,
    KafkaTopic,
    LinesTopic,
    Topic,
    open_topic,
)
from cabledger.streaming import (
    alerts,
    dedupe,
    outcomes,
    readers,
    sessions,
    totals,
    windows,
)
from cabledger.streaming.runner import wait

READERS = {
    "rides": readers.store_rides,
    "archive": readers.archive_messages,
    "new-rides": dedupe.store_new_rides,
    "live-revenue": totals.track_revenue,
    "driver-state": totals.track_driver_state,
    "status-windows": windows.track_statuses,
    "mistimed": windows.set_aside_mistimed,
    "sliding-revenue": windows.track_sliding_revenue,
    "drop-rates": windows.watch_drop_rate,
    "sessions": sessions.track_sessions,
    "outcomes": outcomes.track_outcomes,
    "fare-alerts": alerts.watch_fares,
}

Option = tuple[str, dict]

_COMMANDS: dict[str, tuple[Callable, Sequence[Option], bool]] = {}


def option(name: str, help_text: str, **kwargs) -> Option:
    return name, {"help": help_text, **kwargs}


def command(name: str, *options: Option, uses_stores: bool = True) -> Callable:
    """Register a subcommand handler, called with ``(stores, args)``, or ``(spark, args)`` if ``uses_stores`` is false."""

    def register(handler: Callable) -> Callable:
        _COMMANDS[name] = handler, options, uses_stores
        return handler

    return register


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _parse_topic(address: str) -> Topic:
    try:
        return open_topic(address)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _parse_target_topic(address: str) -> KafkaTopic | LinesTopic:
    if isinstance(topic := _parse_topic(address), CapturedTopic):
        raise ArgumentTypeError(
            "messages can be published to kafka: or jsonl: topics only"
        )
    return topic


_KEY_VALUE_KWARGS = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_SOURCE_TOPIC_OPTION = option(
    "--topic",
    "kafka:<brokers>/<name>, jsonl:<folder> or parquet:<path>",
    type=_parse_topic,
    required=True,
)
_TARGET_TOPIC_OPTION = option(
    "--topic",
    "kafka:<brokers>/<name> or jsonl:<folder>",
    type=_parse_target_topic,
    required=True,
)
_KAFKA_OPTION = option(
    "--kafka", "an option of Spark's Kafka connector", **_KEY_VALUE_KWARGS
)
_REQUESTS_OPTION = option(
    "--requests", "Parquet with request_id, received_at and body", required=True
)
_OBJECTS_OPTION = option(
    "--objects",
    "jsonl:<folder> or parquet:<path> of small archive objects; by default, the own archive",
)
_NAME_OPTION = option(
    "--name", "names this delivery, so that a retry adds nothing twice", required=True
)
_OUTPUT_DIR_OPTION = option("--into", "the folder of the new copy", required=True)
_DATE_RANGE_OPTIONS = [
    option(f"--{bound}", f"the {bound} day", type=date.fromisoformat, required=True)
    for bound in ("first", "last")
]
_TABLE_KWARGS = {"nargs": "?", "metavar": "TABLE"}
_DATABASE_OPTIONS = [
    option(
        "--rides-in-database",
        "keep the rides in the configured database",
        const="rides",
        **_TABLE_KWARGS,
    ),
    option(
        "--revenue-in-database",
        "keep the revenue in the configured database",
        const="driver_revenue",
        **_TABLE_KWARGS,
    ),
    option(
        "--existing-ride-table",
        "use this database table for rides, without transactions",
        metavar="TABLE",
    ),
]


@command("init", *_DATABASE_OPTIONS)
def _init(stores: Stores, args: Namespace) -> None:
    """Create the ride table and the revenue table if they are missing."""
    setup.set_up_stores(stores)


@command("import", option("--data", "a dataset folder", required=True))
def _import(stores: Stores, args: Namespace) -> None:
    """Import a dataset's rides and booked revenue idempotently."""
    setup.import_rides(stores, args.data)
    setup.import_revenue(stores, args.data)


@command("ingest", _REQUESTS_OPTION, _NAME_OPTION, _TARGET_TOPIC_OPTION, _KAFKA_OPTION)
def _ingest(stores: Stores, args: Namespace) -> None:
    """Publish the valid requests and store the rejected ones."""
    ingest.ingest(
        stores.spark.read.schema(schemas.REQUEST_SCHEMA).parquet(args.requests),
        args.topic,
        stores,
        args.name,
    )


@command("republish", _TARGET_TOPIC_OPTION, _KAFKA_OPTION)
def _republish(stores: Stores, args: Namespace) -> None:
    """Republish the ride table to a topic."""
    ingest.republish(stores.rides.read(), args.topic, stores)


@command(
    "stream",
    option("readers", "the readers to run side by side", nargs="+", choices=READERS),
    _SOURCE_TOPIC_OPTION,
    _KAFKA_OPTION,
    option("--every", "keep running, with a batch this often, such as '1 minute'"),
    option(
        "--from-latest",
        "at the first start, skip what the topic already holds",
        action="store_true",
    ),
    option(
        "--batch-bytes", "about how much of a folder topic one batch reads", type=int
    ),
    option(
        "--batch-messages", "the most Kafka messages that one batch reads", type=int
    ),
    option(
        "--lines-per-file",
        "the most lines in an archive file",
        type=int,
        default=SMALL_FILE_LINES,
    ),
    option(
        "--carry-on",
        "keep lines whose upload fails for 'deliver', instead of stopping",
        action="store_true",
    ),
    *_DATABASE_OPTIONS,
)
def _stream(stores: Stores, args: Namespace) -> None:
    """Stream a topic into the stores. Readers stop gracefully on interrupt and resume from checkpoints on restart."""
    stores.lines_per_file = args.lines_per_file
    for conf_key, limit in (BATCH_BYTES_SETTING, args.batch_bytes), (
        BATCH_MESSAGES_SETTING,
        args.batch_messages,
    ):
        if limit is not None:
            stores.spark.conf.set(conf_key, limit)
    queries = []
    with _stop_on_signal() as stop_event:
        try:
            for name in dict.fromkeys(args.readers):
                messages_df = _resolve_starting_offsets(
                    args.topic, args.from_latest, stores, name
                ).stream(stores.spark)
                reader_kwargs = {"carry_on": args.carry_on} if name == "archive" else {}
                queries.append(
                    READERS[name](messages_df, stores, args.every, **reader_kwargs)
                )
        except Exception:
            stop_event.set()
            raise
        finally:
            wait(*queries, stop=stop_event)


@command("deliver")
def _deliver(stores: Stores, args: Namespace) -> None:
    """Retry failed archive uploads."""
    readers.upload_pending_batches(stores)


@command("save-dropped", _SOURCE_TOPIC_OPTION, _KAFKA_OPTION, _NAME_OPTION)
def _save_dropped(stores: Stores, args: Namespace) -> None:
    """Save a topic's dropped messages to the dead-letter store, with the drop reason."""
    ingest.save_dropped(args.topic.read(stores.spark), stores, args.name)


@command(
    "resend",
    _TARGET_TOPIC_OPTION,
    _KAFKA_OPTION,
    option("--name", "the name given to save-dropped", required=True),
)
def _resend(stores: Stores, args: Namespace) -> None:
    """Republish dropped messages that become valid after numeric normalization."""
    load = stores.dropped.find_load(args.name)
    if not load.id:
        raise ValueError(f"no dropped messages were saved as {args.name}")
    ingest.resend_fixable(stores.dropped.read_load(load), args.topic, args.name)


@command(
    "book",
    option("--day", "the day to book", type=date.fromisoformat, required=True),
    *_DATABASE_OPTIONS,
)
def _book(stores: Stores, args: Namespace) -> None:
    """Upsert each driver's revenue totals for one day (the nightly job)."""
    revenue.book_days(stores.rides.read([args.day]), stores.revenue, [args.day])


@command("backfill", *_DATE_RANGE_OPTIONS, *_DATABASE_OPTIONS)
def _backfill(stores: Stores, args: Namespace) -> None:
    """Backfill revenue for every day in a date range."""
    days = days_between(args.first, args.last)
    revenue.book_days(stores.rides.read(days), stores.revenue, days)


@command("catch-up", *_DATE_RANGE_OPTIONS)
def _catch_up(stores: Stores, args: Namespace) -> None:
    """Backfill revenue for the days in a date range that were never booked."""
    days = revenue.missed_days(stores.revenue, args.first, args.last)
    revenue.book_days(stores.rides.read(days), stores.revenue, days)


@command("late-rides", _SOURCE_TOPIC_OPTION, _KAFKA_OPTION, _NAME_OPTION)
def _late_rides(stores: Stores, args: Namespace) -> None:
    """Batch-load late-arriving rides from a topic and recompute revenue for the affected days."""
    revenue.add_late_rides(args.topic.read(stores.spark), stores, args.name)


@command(
    "restate",
    option("--updates", "Parquet with batch_id and the revenue columns", required=True),
)
def _restate(stores: Stores, args: Namespace) -> None:
    """Apply each staged batch of revenue updates atomically."""
    revenue.apply_batches(
        stores.spark.read.schema(schemas.REVENUE_UPDATE_SCHEMA).parquet(args.updates),
        stores,
    )


@command("chain", _REQUESTS_OPTION, _NAME_OPTION)
def _chain(stores: Stores, args: Namespace) -> None:
    """Run the pipeline end to end, from requests through the topic, archive and ride table to the revenue table."""
    chain.run_pipeline(
        stores.spark.read.schema(schemas.REQUEST_SCHEMA).parquet(args.requests),
        stores,
        args.name,
    )


@command(
    "replay",
    _OBJECTS_OPTION,
    option(
        "--name", "names this replay; a name is replayed only once", default="replay"
    ),
)
def _replay(stores: Stores, args: Namespace) -> None:
    """Rebuild a lost ride table from the archive."""
    maintenance.replay(_read_archived_lines(stores, args.objects), stores, args.name)


@command("repair", _OBJECTS_OPTION)
def _repair(stores: Stores, args: Namespace) -> None:
    """Restore missing rides from the archive and print the days whose revenue must be recomputed."""
    _, days = maintenance.repair(
        _read_archived_lines(stores, args.objects), stores.rides
    )
    for day in days:
        print(day)


@command(
    "export",
    option("--table", "the ride table in the configured database", default="rides"),
    *_DATE_RANGE_OPTIONS,
)
def _export(stores: Stores, args: Namespace) -> None:
    """Export completed days from the database to the ride table, skipping days already present."""
    source = DatabaseRideTable(_database(stores.spark), args.table)
    export.export_days(source, stores.rides, days_between(args.first, args.last))


@command("sort-rides", _OUTPUT_DIR_OPTION)
def _sort_rides(stores: Stores, args: Namespace) -> None:
    """Copy the ride table into large files sorted by time."""
    maintenance.rewrite_in_time_order(
        stores.rides.read(), open_ride_table(stores.spark, args.into).create()
    )


@command("dedupe-rides", _OUTPUT_DIR_OPTION)
def _dedupe_rides(stores: Stores, args: Namespace) -> None:
    """Copy the ride table, removing exact duplicates."""
    maintenance.rewrite_deduplicated(
        stores.rides.read(), open_ride_table(stores.spark, args.into).create()
    )


@command(
    "compact",
    option("store", "the store to compact", choices=("rides", "revenue", "archive")),
    *_DATE_RANGE_OPTIONS,
)
def _compact(stores: Stores, args: Namespace) -> None:
    """Compact each daily partition in place and print the superseded directories."""
    table = getattr(stores, args.store)
    days = days_between(args.first, args.last)
    table.compact(days)
    for directory in table.superseded(days):
        print(directory)


@command("erase", option("clients", "the ids of the clients", nargs="+", type=int))
def _erase(stores: Stores, args: Namespace) -> None:
    """Rewrite the ride table and archive without the given clients, and print the directories that must then be deleted."""
    erasure.erase_rides(stores.rides, args.clients)
    erasure.erase_lines(stores.archive, args.clients)
    for directory in *stores.rides.superseded(), *stores.archive.superseded():
        print(directory)


@command(
    "merge-archive",
    option("--objects", "jsonl:<folder> or parquet:<path>", required=True),
    _OUTPUT_DIR_OPTION,
    uses_stores=False,
)
def _merge_archive(spark: SparkSession, args: Namespace) -> None:
    """Copy small archive objects into large daily files."""
    maintenance.compact(
        _objects(spark, args.objects), Archive(spark, args.into).create()
    ).show(truncate=False)


@command(
    "query",
    option(
        "name",
        "a query, as listed in the README",
        choices=sorted(QUERIES),
        metavar="NAME",
    ),
    option("--data", "a dataset folder, or the root of the stores", required=True),
    option(
        "--set", "a parameter of the query, such as day=2024-01-20", **_KEY_VALUE_KWARGS
    ),
    option(
        "--out",
        "a new folder for the result as Parquet; without it, the first rows are printed",
    ),
    uses_stores=False,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a dataset."""
    query = QUERIES[args.name]
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(query).parameters.items())[2:]
    }
    query_kwargs = {}
    for name, text in args.set:
        if name not in defaults:
            raise ValueError(
                f"{args.name} has no parameter {name}; it has: {', '.join(defaults) or 'none'}"
            )
        query_kwargs[name] = _parse_as(type(defaults[name]), text)
    result_df = query(spark, args.data, **query_kwargs)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabledger").setLevel(logging.INFO)
    spark = build_session(f"cabledger {args.command}", args.master, dict(args.conf))
    if isinstance(getattr(args, "topic", None), KafkaTopic):
        args.topic = replace(args.topic, options=dict(args.kafka))
    handler, _, uses_stores = _COMMANDS[args.command]
    handler(_open_stores(spark, args) if uses_stores else spark, args)
    return 0


def _parse_as(target_type: type, text: str) -> object:
    if target_type is tuple:
        return tuple(map(int, text.split(",")))
    return (
        target_type.fromisoformat(text)
        if issubclass(target_type, date)
        else target_type(text)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cabledger", description="Process ride events with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    session_options = [
        option("--master", "the Spark master, unless spark-submit sets it"),
        option("--conf", "a Spark setting", **_KEY_VALUE_KWARGS),
    ]
    path_options = [
        option("--root", "the folder of all stores", required=True),
        option(
            "--path",
            "another place for one store, such as rides=, revenue=, archive= or progress=",
            **_KEY_VALUE_KWARGS,
        ),
    ]
    for name, (handler, options, uses_stores) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, kwargs in (
            *options,
            *(path_options if uses_stores else []),
            *session_options,
        ):
            subparser.add_argument(flag, **kwargs)
    return parser


def _open_stores(spark: SparkSession, args: Namespace) -> Stores:
    stores = Stores(spark, args.root, dict(args.path))
    if "rides_in_database" in args and (
        args.rides_in_database or args.revenue_in_database or args.existing_ride_table
    ):
        database = _database(spark)
        if args.existing_ride_table:
            stores.rides = ExistingRideTable(database, args.existing_ride_table)
        elif args.rides_in_database:
            stores.rides = DatabaseRideTable(database, args.rides_in_database).create()
        if args.revenue_in_database:
            stores.revenue = DatabaseRevenueTable(
                database, args.revenue_in_database
            ).create()
    return stores


def _database(spark: SparkSession) -> Database:
    if database := Database.from_settings(spark):
        return database
    raise ValueError(f"set {SETTINGS_PREFIX}.url to use a table in a database")


def _resolve_starting_offsets(
    topic: Topic, from_latest: bool, stores: Stores, reader_name: str
) -> Topic:
    if from_latest:
        return topic.from_latest(
            stores.spark, stores.progress(f"positions-{reader_name}")
        )
    return (
        replace(topic, starting_offsets="earliest")
        if isinstance(topic, KafkaTopic)
        else topic
    )


def _objects(spark: SparkSession, address: str) -> DataFrame:
    scheme, _, path = address.partition(":")
    if scheme not in ("jsonl", "parquet"):
        raise ValueError(f"{address!r} is not jsonl:<folder> or parquet:<path>")
    return (
        read_objects(spark, path)
        if scheme == "jsonl"
        else spark.read.schema(schemas.ARCHIVE_OBJECT_SCHEMA).parquet(path)
    )


def _read_archived_lines(stores: Stores, address: str | None) -> DataFrame:
    return (
        explode_object_lines(_objects(stores.spark, address))
        if address
        else stores.archive.read()
    )


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
