"""JDBC access to the ride and revenue tables in a SQL database.

Executors write to a staging table in parallel; one transaction then moves the rows into the target table, so
writes are atomic. The SQL is standard and requires ``MERGE`` support (PostgreSQL 15, Derby).
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    substring,
    when,
)
from pyspark.sql.types import StructType

from cabledger.functions.clock import event_day
from cabledger.functions.fares import is_finite
from cabledger.operators.rides import filter_by_dates
from cabledger.schemas import REVENUE_FIELDS, RIDE_SCHEMA, RIDE_FIELDS
from cabledger.session import is_local, materialized
from cabledger.sources.tables import Load

SETTINGS_PREFIX = "spark.cabledger.database"
ENVIRONMENT_PREFIX = "CABLEDGER_DATABASE"

_UNDATED = "undated"


class Transaction:
    """Executes SQL statements on a single open JDBC connection."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, sql: str) -> None:
        with closing(self._connection.createStatement()) as statement:
            statement.executeUpdate(sql)

    def fetch(self, sql: str) -> list[tuple[str | None, ...]]:
        """Run a query and return all rows with values as strings. Intended for small result sets."""
        with closing(self._connection.createStatement()) as statement:
            result_set = statement.executeQuery(sql)
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            rows = []
            while result_set.next():
                rows.append(
                    tuple(result_set.getString(index) for index in column_indexes)
                )
            return rows

    def create_if_missing(
        self, table: str, columns: str, indexed: str | None = None
    ) -> None:
        metadata = self._connection.getMetaData()
        stored_name = (
            table.upper() if metadata.storesUpperCaseIdentifiers() else table.lower()
        )
        # getTables treats the name as a LIKE pattern, where an underscore matches any character.
        matches = metadata.getTables(
            None, self._connection.getSchema(), stored_name, None
        )
        while matches.next():
            if matches.getString("TABLE_NAME") == stored_name:
                return
        self.execute(f"CREATE TABLE {table} ({columns})")
        if indexed:
            self.execute(f"CREATE INDEX {table}_index ON {table} ({indexed})")


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``connections`` limits the number of concurrent executor connections."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """The database named by ``spark.cabledger.database.url``, or None if that is unset.

        Further settings under the same prefix are ``user``, ``password``, ``driver`` and ``connections``. Each may
        come from the environment instead, as ``CABLEDGER_DATABASE_PASSWORD`` and so on, which suits credentials.
        """
        names = ("url", "connections", "user", "password", "driver")
        env_settings = {
            name: os.environ.get(f"{ENVIRONMENT_PREFIX}_{name.upper()}")
            for name in names
        }
        resolved = {
            name: spark.conf.get(f"{SETTINGS_PREFIX}.{name}", env_settings[name])
            for name in names
        }
        settings = {name: value for name, value in resolved.items() if value}
        if "url" not in settings:
            return None
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        return cls(spark, url, settings, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database. It is visible only to this process, so it requires local mode."""
        if not is_local(spark):
            raise ValueError(
                f"executors cannot reach an embedded database; set {SETTINGS_PREFIX}.url"
            )
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:cabledger{uuid.uuid4().hex};create=true")

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits on success, or rolls back and re-raises on error."""
        jvm = self.spark._jvm
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"]
            )
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    @contextmanager
    def scratch_table(self, columns: str) -> Iterator[str]:
        """Create an empty staging table, yield its name, and drop it when the context exits."""
        table = f"stage_{uuid.uuid4().hex[:20]}"
        with self.transaction() as transaction:
            transaction.execute(f"CREATE TABLE {table} ({columns})")
        try:
            yield table
        finally:
            with self.transaction() as transaction:
                transaction.execute(f"DROP TABLE {table}")

    def insert(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to ``table`` from the executors. Task retries may insert duplicate rows."""
        writer = df.repartition(self.connections).write.option("batchsize", 10_000)
        writer.jdbc(self.url, table, mode="append", properties=dict(self.properties))

    def read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table in parallel, partitioned by disjoint ``predicates`` or else by ``driver_id`` ranges."""
        reader = self.spark.read.option("fetchsize", 10_000)
        properties = dict(self.properties)
        if predicates:
            df = reader.jdbc(
                self.url, table, predicates=predicates, properties=properties
            ).coalesce(self.connections)
        else:
            bounds_query = f"(SELECT MIN(driver_id) AS lowest, MAX(driver_id) AS highest FROM {table}) extent"
            bounds = (
                bound or 0
                for bound in reader.jdbc(
                    self.url, bounds_query, properties=properties
                ).first()
            )
            df = reader.jdbc(
                self.url,
                table,
                "driver_id",
                *bounds,
                self.connections,
                properties=properties,
            )
        return df.toDF(*(name.lower() for name in df.columns))


class DatabaseRevenueTable:
    """The revenue table, with the primary key ``driver_id, calc_date``."""

    COLUMNS = "driver_id BIGINT NOT NULL, total_rides INTEGER, total_revenue DECIMAL(18,2), calc_date DATE NOT NULL"
    KEYED_COLUMNS = f"{COLUMNS}, PRIMARY KEY (driver_id, calc_date)"

    def __init__(self, database: Database, table: str = "driver_revenue"):
        self.database = database
        self.table = _validate_identifier(table, r"[A-Za-z]\w*")

    def create(self) -> Self:
        with self.database.transaction() as transaction:
            transaction.create_if_missing(self.table, self.KEYED_COLUMNS)
        return self

    def upsert(self, df: DataFrame) -> Load:
        """Insert new keys and update both measures for existing keys, in one transaction."""
        database = self.database
        with database.scratch_table(self.COLUMNS) as staging, database.scratch_table(
            self.KEYED_COLUMNS
        ) as source:
            database.insert(df.select(*REVENUE_FIELDS), staging)
            with database.transaction() as transaction:
                # Deduplicate rows staged by task retries. Conflicting rows for one key violate the primary key.
                transaction.execute(
                    f"INSERT INTO {source} SELECT DISTINCT * FROM {staging}"
                )
                transaction.execute(
                    f"MERGE INTO {self.table} t USING {source} s "
                    "ON t.driver_id = s.driver_id AND t.calc_date = s.calc_date "
                    "WHEN MATCHED THEN UPDATE SET total_rides = s.total_rides, total_revenue = s.total_revenue "
                    f"WHEN NOT MATCHED THEN INSERT ({', '.join(REVENUE_FIELDS)}) "
                    "VALUES (s.driver_id, s.total_rides, s.total_revenue, s.calc_date)"
                )
                daily_counts = dict(
                    transaction.fetch(
                        f"SELECT calc_date, COUNT(*) FROM {source} GROUP BY calc_date"
                    )
                )
        return Load(
            days=tuple(map(date.fromisoformat, daily_counts)),
            upserted=sum(map(int, daily_counts.values())),
        )

    def read(self) -> DataFrame:
        return self.database.read(self.table).select(*REVENUE_FIELDS)


class DatabaseRideTable:
    """The ride table. A second table tracks committed loads, so replaying a batch is idempotent.

    Many databases cannot store NaN or infinity, so non-finite fares are stored as text in ``odd_fare``. The table is
    indexed by ``event_day`` and ``event_hour``, so a day is read in 24 partitions without scanning other days.
    """

    def __init__(self, database: Database, table: str = "rides"):
        self.database = database
        self.table = _validate_identifier(table, r"[A-Za-z]\w*")
        text_type = (
            "VARCHAR(32672)" if database.url.startswith("jdbc:derby:") else "TEXT"
        )
        self._columns = (
            f"ride_id {text_type} NOT NULL, driver_id BIGINT NOT NULL, client_id BIGINT NOT NULL, status {text_type} NOT NULL, "
            f"fare_amount REAL, event_timestamp {text_type} NOT NULL, odd_fare VARCHAR(9) NOT NULL, "
            "event_day VARCHAR(10) NOT NULL, event_hour INTEGER NOT NULL"
        )

    def create(self) -> Self:
        with self.database.transaction() as transaction:
            transaction.create_if_missing(
                self.table, self._columns, indexed="event_day, event_hour"
            )
            transaction.create_if_missing(
                f"{self.table}_loads", "name VARCHAR(200) NOT NULL PRIMARY KEY"
            )
        return self

    def append(self, df: DataFrame, load_name: str) -> None:
        """Append ``df`` in one transaction, unless ``load_name`` has already been committed."""
        load_name = _validate_identifier(load_name, r"[A-Za-z0-9-]+")
        with self.database.transaction() as transaction:
            if transaction.fetch(
                f"SELECT name FROM {self.table}_loads WHERE name = '{load_name}'"
            ):
                return
        fare = col("fare_amount")
        parsed_hour = substring("event_timestamp", 12, 2).try_cast("int")
        numbered = df.select(*RIDE_FIELDS).withColumns(
            {
                "fare_amount": when(is_finite(), fare),
                "odd_fare": when(is_finite(), "").otherwise(fare.cast("string")),
                "event_day": coalesce(event_day().cast("string"), lit(_UNDATED)),
                "event_hour": pmod(coalesce(parsed_hour, F.hash("ride_id")), lit(24)),
                "row_no": monotonically_increasing_id(),
            }
        )
        # Row numbers distinguish duplicate source events, which are kept, from duplicates staged by task retries.
        fields = ", ".join((*RIDE_FIELDS, "odd_fare", "event_day", "event_hour"))
        with materialized(numbered) as snapshot, self.database.scratch_table(
            f"{self._columns}, row_no BIGINT"
        ) as staging:
            self.database.insert(snapshot, staging)
            with self.database.transaction() as transaction:
                transaction.execute(
                    f"INSERT INTO {self.table}_loads VALUES ('{load_name}')"
                )
                dedup_query = (
                    f"SELECT {fields} FROM {staging} GROUP BY row_no, {fields}"
                )
                transaction.execute(
                    f"INSERT INTO {self.table} ({fields}) {dedup_query}"
                )

    def read(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Read all rides, or only those on ``days``; a ``None`` entry selects rides with no valid date."""
        fare = coalesce(col("fare_amount"), col("odd_fare").try_cast("float"))
        predicates = self.slices(self.rides_per_day() if days is None else days)
        return _select_rides_for_days(
            self.database.read(self.table, predicates or ["1 = 0"]).withColumn(
                "fare_amount", fare
            ),
            None,
        )

    def rides_per_day(self) -> dict[date | None, int]:
        """Return the ride count per day, computed in the database."""
        with self.database.transaction() as transaction:
            counts = transaction.fetch(
                f"SELECT event_day, COUNT(*) FROM {self.table} GROUP BY event_day"
            )
        return {
            None if day == _UNDATED else date.fromisoformat(day): int(count)
            for day, count in counts
        }

    @staticmethod
    def slices(days: Collection[date | None]) -> list[str]:
        """Build one partition predicate on the indexed columns for each hour of ``days``."""
        return [
            f"event_day = '{day or _UNDATED}' AND event_hour = {hour}"
            for day in set(days)
            for hour in range(24)
        ]


class ExistingRideTable:
    """An externally managed table of the six ride fields, in a non-transactional store.

    Rides are inserted directly, so batch replays and task retries insert duplicates. A day is read as ranges
    of ``event_timestamp``, so the table should be sorted or indexed by that column.
    """

    def __init__(self, database: Database, table: str):
        self.database = database
        self.table = _validate_identifier(table, r"[A-Za-z][\w.]*")

    def create(self) -> Self:
        """Check that the table is readable, without creating anything."""
        self.read()
        return self

    def append(self, df: DataFrame, load_name: str) -> None:
        self.database.insert(df.select(*RIDE_FIELDS), self.table)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        return _select_rides_for_days(
            self.database.read(self.table, _build_hourly_predicates(days)), days
        )


def _build_hourly_predicates(days: Collection[date] | None) -> list[str]:
    """Build a timestamp string range predicate for each hour of ``days``, avoiding the skew of driver ranges."""
    predicates = []
    for day in set(days or ()):
        bounds = [
            day,
            *(f"{day}T{hour:02d}" for hour in range(1, 24)),
            day + timedelta(days=1),
        ]
        predicates += [
            f"event_timestamp >= '{start}' AND event_timestamp < '{end}'"
            for start, end in pairwise(bounds)
        ]
    return predicates


def _select_rides_for_days(df: DataFrame, days: Collection[date] | None) -> DataFrame:
    rides = df.to(StructType.fromDDL(RIDE_SCHEMA)).withColumn("event_date", event_day())
    return rides if days is None else filter_by_dates(rides, days)


def _validate_identifier(identifier: str, pattern: str) -> str:
    """Return ``identifier``, or raise ValueError if it is unsafe to interpolate into SQL."""
    if not re.fullmatch(pattern, identifier, re.ASCII):
        raise ValueError(f"{identifier!r} must match {pattern}")
    return identifier
