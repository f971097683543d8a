"""Table definitions and storage locations for the ride service."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession

from cabledger import schemas
from cabledger.session import new_scratch_path
from cabledger.sources.archive import LARGE_FILE_LINES, Archive
from cabledger.sources.tables import AppendTable, KeyedTable

# Lineage columns identify a stored ride's source message or archive line, when known.
_LINEAGE_SCHEMA = f"{schemas.POSITION_SCHEMA}, broker_time timestamp_ntz, object_name string, line_no int"
_LINEAGE_FIELDS = (*schemas.POSITION_FIELDS, "broker_time", "object_name", "line_no")

_REJECTED_SCHEMA = f"{_LINEAGE_SCHEMA}, value binary, reason string, null_fields string"


def open_ride_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the ride table, partitioned by date and sorted by timestamp. Unparseable dates go to the null partition."""
    schema = f"{schemas.RIDE_SCHEMA}, event_date date, {_LINEAGE_SCHEMA}, copies bigint"
    optional_cols = (*_LINEAGE_FIELDS, "copies")
    return AppendTable(
        spark,
        path,
        schema,
        day="event_date",
        sort_by=["event_timestamp"],
        optional=optional_cols,
    )


def open_revenue_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of daily revenue per driver. ``batch_id`` is set on rows from a staged restatement."""
    schema = f"{schemas.REVENUE_SCHEMA}, batch_id bigint"
    return KeyedTable(
        spark, path, schema, schemas.REVENUE_KEY, day="calc_date", optional=["batch_id"]
    )


@dataclass
class Stores:
    """The data stores of one deployment. Each is created on first access if it does not exist.

    A store is located at ``<root>/<name>`` unless overridden in ``paths``.
    """

    spark: SparkSession
    root: str
    paths: dict[str, str] = field(default_factory=dict)
    lines_per_file: int = LARGE_FILE_LINES

    @classmethod
    def fresh(
        cls, spark: SparkSession, label: str, lines_per_file: int = LARGE_FILE_LINES
    ) -> Stores:
        """Return empty stores under a new scratch directory in the shared workspace."""
        return cls(spark, new_scratch_path(spark, label), lines_per_file=lines_per_file)

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.root}/{name}")

    def progress(self, consumer_name: str) -> str:
        """Return the checkpoint location for a streaming consumer's offsets and state."""
        return f"{self.path('progress')}/{consumer_name}"

    @cached_property
    def rides(self) -> AppendTable:
        return open_ride_table(self.spark, self.path("rides")).create()

    @cached_property
    def revenue(self) -> KeyedTable:
        return open_revenue_table(self.spark, self.path("revenue")).create()

    @cached_property
    def archive(self) -> Archive:
        return Archive(self.spark, self.path("archive"), self.lines_per_file).create()

    @cached_property
    def rejected(self) -> AppendTable:
        """Requests that failed validation, with their bodies and validation errors."""
        schema = f"{schemas.REQUEST_SCHEMA}, faults array<struct<field: string, reason: string>>, received_date date"
        return AppendTable(
            self.spark, self.path("rejected"), schema, day="received_date"
        ).create()

    @cached_property
    def quarantine(self) -> AppendTable:
        """Events rejected during ingestion into the ride table, with their raw payload and rejection reason."""
        return AppendTable(
            self.spark,
            self.path("quarantine"),
            _REJECTED_SCHEMA,
            optional=_LINEAGE_FIELDS,
        ).create()

    @cached_property
    def dropped(self) -> AppendTable:
        """Dead-letter table of all topic messages that cannot be stored, retained for repair and replay."""
        return AppendTable(
            self.spark, self.path("dropped"), _REJECTED_SCHEMA, optional=_LINEAGE_FIELDS
        ).create()

    @cached_property
    def unarchivable(self) -> AppendTable:
        """Messages that cannot be archived as a text line because the payload is null, empty or invalid UTF-8."""
        return AppendTable(
            self.spark, self.path("unarchivable"), schemas.MESSAGE_SCHEMA
        ).create()

    @cached_property
    def mistimed(self) -> AppendTable:
        """Valid rides excluded from live views because their event time is unparseable or far from the broker time."""
        schema = f"{schemas.POSITION_SCHEMA}, broker_time timestamp_ntz, {schemas.RIDE_SCHEMA}"
        return AppendTable(self.spark, self.path("mistimed"), schema).create()

    @cached_property
    def undelivered(self) -> AppendTable:
        """Archive lines that failed to upload."""
        return AppendTable(
            self.spark, self.path("undelivered"), "line string, archive_date date"
        ).create()

    @cached_property
    def unpublished(self) -> AppendTable:
        """Stored rides that could not be republished because their fare is not representable in JSON."""
        return AppendTable(
            self.spark, self.path("unpublished"), schemas.RIDE_SCHEMA
        ).create()

    @cached_property
    def refused_batches(self) -> AppendTable:
        """Staged revenue batches that were rejected, with the reason."""
        schema = (
            "batch_id bigint, reason string, null_keys bigint, repeated_keys bigint"
        )
        return AppendTable(self.spark, self.path("refused_batches"), schema).create()
