"""Message topic sources and sinks. All topic types are read with `cabledger.schemas.MESSAGE_SCHEMA`."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, isnull, lit, pmod, sequence
from pyspark.sql.streaming import DataStreamReader

from cabledger import schemas
from cabledger.functions.clock import timestamp_literal
from cabledger.sources.folders import Folder

# Starting offsets take 16 bytes per partition. Above this row count, use a salted join instead of a broadcast.
MAX_BROADCAST_POSITIONS = 1_000_000

_NUM_SALT_BUCKETS = 256

# Approximate micro-batch size limits, so a backlog is checkpointed incrementally. A file never spans batches.
BATCH_BYTES_SETTING = "spark.cabledger.batchBytes"
BATCH_MESSAGES_SETTING = "spark.cabledger.batchMessages"
DEFAULT_BATCH_BYTES = 16 << 30
DEFAULT_BATCH_MESSAGES = 100_000_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    ``starting_offsets`` only applies to a consumer's first run; restarts resume from the checkpoint.
    """

    brokers: str
    name: str
    starting_offsets: str = "latest"
    messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def stream_options(self) -> dict[str, str]:
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.messages_per_batch)}
            if self.messages_per_batch
            else {}
        )
        return {
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            **rate_limit,
            **self._connection(),
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        max_offsets = spark.conf.get(
            BATCH_MESSAGES_SETTING, str(DEFAULT_BATCH_MESSAGES)
        )
        reader = spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", max_offsets
        )
        return from_kafka_records(reader.options(**self.stream_options()).load())

    def from_latest(
        self, spark: SparkSession, offsets_dir: str, joined_at: datetime | None = None
    ) -> KafkaTopic:
        """Return a copy that starts from the latest offsets on its first run. ``joined_at`` is ignored for Kafka."""
        return replace(self, starting_offsets="latest")

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka")
            .options(subscribe=self.name, **self._connection())
            .load()
        )

    def publish(self, df: DataFrame, delivery_id: str | None = None) -> None:
        """Publish the string column ``value`` as unkeyed messages, at least once. ``delivery_id`` is ignored."""
        df.select("value").write.format("kafka").options(
            topic=self.name, **self._connection()
        ).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka columns to the message schema.

    Broker timestamps are converted to the session time zone, which should match the producers' time zone.
    """
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").cast("timestamp_ntz").alias("broker_time"),
        "value",
    )


@dataclass(frozen=True)
class LinesTopic:
    """A topic backed by a directory of JSON Lines files. Its messages have no partition or offset."""

    path: str

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._messages(
            _build_file_stream_reader(spark).text(self.path, lineSep="\n")
        )

    def from_latest(
        self, spark: SparkSession, offsets_dir: str, joined_at: datetime | None = None
    ) -> LinesTopic:
        raise ValueError("a jsonl: topic has no offsets to start from")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._messages(
            spark.read.text(self.path, lineSep="\n", recursiveFileLookup=True)
        )

    def publish(self, df: DataFrame, delivery_id: str | None = None) -> None:
        """Write the string column ``value``, one message per line. Idempotent for a given ``delivery_id``."""
        root = Folder(df.sparkSession, self.path)
        _write_if_absent(
            root,
            f"delivery-{delivery_id or uuid.uuid4().hex}",
            df.select("value").write.format("text"),
        )

    @staticmethod
    def _messages(lines: DataFrame) -> DataFrame:
        return lines.select(
            *(lit(None).cast("bigint").alias(name) for name in schemas.POSITION_FIELDS),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("broker_time"),
            col("value").cast("binary"),
        )


@dataclass(frozen=True)
class CapturedTopic:
    """Topic records stored as Parquet: a single file, or a directory that may receive new files while being read."""

    path: str
    files_per_batch: int | None = None
    positions: str | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = _build_file_stream_reader(spark, self.files_per_batch).schema(
            schemas.MESSAGE_SCHEMA
        )
        # The file stream source requires a directory or glob, so pass a single file as a glob that matches only it.
        path = (
            f"{self.path[:-1]}[{self.path[-1]}]"
            if Folder(spark, self.path).is_file()
            else self.path
        )
        return self._after_positions(reader.parquet(path))

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(schemas.MESSAGE_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        return self._after_positions(reader.parquet(self.path))

    def extend(self, messages: DataFrame) -> None:
        """Append records that already have a partition, offset and broker time."""
        messages.write.mode("append").parquet(self.path)

    def from_latest(
        self, spark: SparkSession, offsets_dir: str, joined_at: datetime | None = None
    ) -> CapturedTopic:
        """Return a copy that starts after the latest offsets, as of now or as of ``joined_at``.

        The first call saves each partition's last offset under ``offsets_dir``. Later calls reuse those offsets,
        so a restarted consumer does not skip ahead again.
        """
        backlog = self.read(spark)
        if joined_at:
            backlog = backlog.where(col("broker_time") < timestamp_literal(joined_at))
        latest_offsets = backlog.groupBy("partition_id").agg(
            F.max("msg_offset").alias("position")
        )
        _write_if_absent(
            Folder(spark, offsets_dir),
            "offsets",
            latest_offsets.write.format("parquet"),
        )
        return replace(self, positions=f"{offsets_dir}/offsets")

    def _after_positions(self, messages: DataFrame) -> DataFrame:
        if not self.positions:
            return messages
        offsets = messages.sparkSession.read.schema(
            "partition_id bigint, position bigint"
        ).parquet(self.positions)
        if offsets.count() <= MAX_BROADCAST_POSITIONS:
            joined_df = messages.join(broadcast(offsets), "partition_id", "left")
        else:
            salted_messages = messages.withColumn(
                "salt", pmod(F.hash("msg_offset"), lit(_NUM_SALT_BUCKETS))
            )
            salted_offsets = offsets.withColumn(
                "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
            )
            joined_df = salted_messages.join(
                salted_offsets, ["partition_id", "salt"], "left"
            )
        is_new = isnull("position") | (col("msg_offset") > col("position"))
        return joined_df.where(is_new).select(*messages.columns)


Topic = KafkaTopic | LinesTopic | CapturedTopic


def open_topic(uri: str) -> Topic:
    """Open the topic at ``kafka:<brokers>/<name>``, ``jsonl:<folder>`` or ``parquet:<file or folder>``."""
    scheme, _, location = uri.partition(":")
    brokers, _, name = location.rpartition("/")
    if scheme == "kafka" and brokers and name:
        return KafkaTopic(brokers, name)
    if scheme == "jsonl" and location:
        return LinesTopic(location)
    if scheme == "parquet" and location:
        return CapturedTopic(location)
    raise ValueError(
        f"{uri!r} is not kafka:<brokers>/<name>, jsonl:<folder> or parquet:<file or folder>"
    )


def _build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="3650000d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)),
    )


def _write_if_absent(parent: Folder, name: str, writer: DataFrameWriter) -> None:
    """Write the directory ``name`` unless it exists, using a hidden staging path so partial output is never visible."""
    if not (parent / name).exists():
        staging_dir = parent / f"_draft-{uuid.uuid4().hex}"
        writer.save(staging_dir.path)
        staging_dir.move_to(parent / name)
