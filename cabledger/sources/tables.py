"""Date-partitioned tables with atomic writes and immutable data files.

A plain Spark append is neither atomic nor idempotent. This directory layout makes it both::

    <table>/load=<id>/<day column>=2024-01-15/part-*.parquet
    <table>/load=<id>/_done
    <table>/_names/<name>.done

Each write, called a *load*, goes directly to its own directory and is then committed with a marker file. Readers
only see committed loads, so partial writes are invisible, and a load whose name is already committed is skipped.
Appends never list earlier loads, and reads need a single listing.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
)
from pyspark.sql.types import StructType

from cabledger.session import default_settings
from cabledger.sources.folders import Folder

log = logging.getLogger(__name__)

LOAD = "load"

_COMMIT_MARKER = "_done"
_REPLACES_MARKER = "_replaces"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Tables without a date partition use this constant partition column, so all tables share the same layout.
_PART = "part"

# Each date partition writes a file regardless of size, so avoid coalescing many small partitions into one task.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}

Days = Iterable[date | None] | None


@dataclass(frozen=True)
class Load:
    """Metadata for a single write. Append IDs increase over time; an empty write has no ID."""

    id: str | None = None
    days: tuple[date | None, ...] = ()
    upserted: int = 0

    @property
    def number(self) -> int:
        """The load's 1-based sequence number within its table."""
        return int(self.id.partition("_")[0])


class AppendTable:
    """An append-only Parquet table.

    ``day`` is the date partition column, ``sort_by`` sets the sort order within each file, and
    ``optional`` lists the columns that a writer may omit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day: str | None = None,
        sort_by: Sequence[str] = (),
        optional: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.day = day
        self.sort_by = sort_by
        self.optional = optional
        self._stored_schema = StructType(list(self.schema)).add(LOAD, "string")
        self._names = self.folder / "_names"

    def create(self) -> Self:
        """Create the table if it does not exist. Raise ``ValueError`` on unrelated files or a schema mismatch."""
        schema_file = self.folder / "_schema"
        if not self._names.exists():
            if self.folder.find("[^_.]*"):
                raise ValueError(
                    f"{self.folder.path} holds files that are not a table of this kind"
                )
            schema_file.write_text(self.schema.simpleString())
            self._names.make()
        elif (existing_schema := schema_file.read_text()) != self.schema.simpleString():
            raise ValueError(
                f"{self.folder.path} is a table with other columns: {existing_schema}"
            )
        return self

    def append(
        self,
        df: DataFrame,
        name: str | None = None,
        *,
        rebalance: bool = True,
        check: Callable[[DataFrame], int] | None = None,
    ) -> Load:
        """Append ``df``, skipping the write if a load with this ``name`` is already committed.

        ``rebalance=False`` preserves the input partitioning instead of rebalancing it to avoid small files.
        ``check`` validates the written rows before the commit; it returns the row count or raises.
        """
        if name is not None and self.holds(name):
            log.warning(
                "%s already holds the load %s, so nothing is written",
                self.folder.path,
                name,
            )
            return Load()
        self._require_table()
        attempt_id = uuid.uuid4().hex[:12]
        sequence_dir = self.folder / "_numbers"
        name = name or attempt_id
        load_id = f"{sequence_dir.next_number():010d}_{name}_{attempt_id}"
        load = self._write(df, load_id, rebalance, check)
        if not load.days:
            return Load()
        (sequence_dir / str(load.number)).write_text("")
        # Record the name as pending first; it takes effect once the commit marker exists.
        # The final record remains even if the load directory is deleted.
        pending_record = self._names / name
        pending_record.write_text(load_id)
        (self._place_of(load_id) / _COMMIT_MARKER).write_text("")
        pending_record.move_to(self._names / f"{name}.done")
        return load

    def read(self, days: Days = None, *, with_load: bool = False) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``days``. ``with_load`` adds each row's load ID."""
        listing = self._list()
        df = self._combine(self._in_use(listing, days).values(), listing)
        return df.select(*self.schema.names, *([LOAD] if with_load else []))

    def read_load(self, load: Load) -> DataFrame:
        """Read the rows written by a single load."""
        return self._scan([f"{LOAD}={load.id}"] if load.days else []).drop(LOAD)

    def holds(self, name: str) -> bool:
        """Return whether a load with this name has been committed."""
        return self._id_of(name) is not None

    def find_load(self, name: str) -> Load:
        """Return the committed load with this name, or an empty ``Load`` if there is none."""
        load_id = self._id_of(name)
        return Load(load_id, self._days_of(load_id)) if load_id else Load()

    def loads(self) -> dict[str, str]:
        """Return the committed load IDs keyed by name, oldest first."""
        return {load.split("_")[1]: load.partition("=")[2] for load in self._list()}

    def days(self) -> list[date | None]:
        """Return the dates of the non-empty partitions without scanning any data."""
        return sorted(
            self._in_use(self._list(), None), key=lambda day: (day is None, day)
        )

    def compact(
        self,
        days: Days = None,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Load:
        """Compact date partitions that span multiple loads, or rewrite all of ``days`` with ``transform`` if given.

        Concurrent appends and upserts are safe because they take precedence over the compacted load.
        Concurrent compactions are not.
        """
        listing = self._list()
        to_compact = [
            paths
            for paths in self._in_use(listing, days).values()
            if transform or len(paths) > 1
        ]
        if not to_compact:
            return Load()
        df = self._combine(to_compact, listing)
        attempt_id = uuid.uuid4().hex[:12]
        load = self._write(
            transform(df) if transform else df,
            f"{0:010d}_merged.{attempt_id}_{attempt_id}",
            rebalance=True,
        )
        (self._place_of(load.id) / _REPLACES_MARKER).write_text(
            "\n".join(path for paths in to_compact for path in paths)
        )
        (self._place_of(load.id) / _COMMIT_MARKER).write_text("")
        return load

    def superseded(self, days: Days = None) -> list[str]:
        """List the directories replaced by compaction. Deleting them is left to the owner's retention policy."""
        listing = self._list()
        existing_paths = {
            f"{load}/{entry}" for load, entries in listing.items() for entry in entries
        }
        replaced = {
            load: paths & existing_paths
            for load, paths in self._replaced(listing).items()
        }
        stale_paths = self._by_day(set().union(*replaced.values()), days).values()
        # A compaction's manifest must be retained while any path it lists still exists.
        removable = {
            load: entries for load, entries in listing.items() if not replaced.get(load)
        }
        return sorted(
            (self.folder / path).path
            for path in _collapse_to_load_paths(stale_paths, removable)
        )

    def _require_table(self) -> None:
        if not self._names.exists():
            raise FileNotFoundError(f"there is no table at {self.folder.path}")

    def _place_of(self, load_id: str) -> Folder:
        return self.folder / f"{LOAD}={load_id}"

    def _id_of(self, name: str) -> str | None:
        if not re.fullmatch(r"[A-Za-z0-9-]+", name):
            raise ValueError(
                f"a load name may hold only letters, digits and hyphens: {name!r}"
            )
        commit_record = self._names / f"{name}.done"
        pending_record = self._names / name
        if commit_record.exists():
            return commit_record.read_text()
        load_id = pending_record.exists() and pending_record.read_text()
        return (
            load_id
            if load_id and (self._place_of(load_id) / _COMMIT_MARKER).exists()
            else None
        )

    def _list(self) -> dict[str, list[str]]:
        """List the directory entries of each committed load."""
        self._require_table()
        listing = defaultdict(list)
        for path in self.folder.find(f"{LOAD}=*/*"):
            load, _, entry = path.partition("/")
            listing[load].append(entry)
        return {
            load: entries
            for load, entries in listing.items()
            if _COMMIT_MARKER in entries
        }

    def _replaced(self, listing: Mapping[str, list[str]]) -> dict[str, set[str]]:
        compactions = (
            load for load, entries in listing.items() if _REPLACES_MARKER in entries
        )
        return {
            load: set((self.folder / load / _REPLACES_MARKER).read_text().split())
            for load in compactions
        }

    def _in_use(
        self, listing: Mapping[str, list[str]], days: Days
    ) -> dict[date | None, list[str]]:
        paths = {
            f"{load}/{entry}"
            for load, entries in listing.items()
            for entry in entries
            if "=" in entry
        }
        return self._by_day(paths.difference(*self._replaced(listing).values()), days)

    def _by_day(self, paths: Iterable[str], days: Days) -> dict[date | None, list[str]]:
        paths_by_day = defaultdict(list)
        for path in sorted(paths):
            value = path.rpartition("=")[2]
            paths_by_day[
                (
                    date.fromisoformat(value)
                    if self.day and value != _NULL_PARTITION
                    else None
                )
            ].append(path)
        return (
            paths_by_day
            if days is None
            else {day: paths_by_day[day] for day in days if day in paths_by_day}
        )

    def _days_of(self, load_id: str) -> tuple[date | None, ...]:
        return tuple(self._by_day(self._place_of(load_id).find("*=*"), None))

    def _combine(
        self, paths_by_day: Collection[list[str]], listing: Mapping[str, list[str]]
    ) -> DataFrame:
        return self._scan(_collapse_to_load_paths(paths_by_day, listing))

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._stored_schema
            )
            return self.spark.range(0).select(*columns)
        # Cap listing parallelism; by default Spark would launch one task per partition directory.
        listing_tasks = str(self.spark.sparkContext.defaultParallelism)
        with default_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
        ):
            return self._open([(self.folder / path).path for path in paths]).select(
                *self._stored_schema.names
            )

    def _open(self, paths: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(self._stored_schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path)

    def _write(
        self,
        df: DataFrame,
        load_id: str,
        rebalance: bool,
        check: Callable[[DataFrame], int] | None = None,
    ) -> Load:
        """Write ``df`` to a new load directory, deleting the directory on failure or if there are no rows."""
        load_dir = self._place_of(load_id)
        load = Load(load_id)
        try:
            with default_settings(df.sparkSession, _WRITE_SETTINGS):
                self._save(
                    self._arrange(df, rebalance).write.partitionBy(self.day or _PART),
                    load_dir.path,
                )
            staged_load = Load(load_id, self._days_of(load_id))
            load = Load(
                load_id,
                staged_load.days,
                check(self.read_load(staged_load)) if check else 0,
            )
            return load
        finally:
            if not load.days:
                load_dir.file_system.delete(load_dir.hadoop_path, True)

    def _arrange(self, df: DataFrame, rebalance: bool) -> DataFrame:
        missing = set(self.optional) - set(df.columns)
        df = df.select(
            *(
                (lit(None) if f.name in missing else col(f.name))
                .cast(f.dataType)
                .alias(f.name)
                for f in self.schema
            )
        )
        if not self.day:
            return df.withColumn(_PART, lit("all"))
        # AQE coalesces small date partitions and splits skewed ones. Without it, each date would go to a single task.
        if (
            rebalance
            and df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            df = df.hint("rebalance", self.day)
        return df.sortWithinPartitions(self.day, *self.sort_by)


class MergedTable(AppendTable):
    """A merge-on-read table whose loads are partial results, combined by ``merge`` on read and during compaction.

    Single-load partitions are read directly. Only those with multiple loads need a shuffle, until `compact` is run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        **kwargs,
    ):
        super().__init__(spark, path, schema, **kwargs)
        self.merge = merge

    def _combine(
        self, paths_by_day: Collection[list[str]], listing: Mapping[str, list[str]]
    ) -> DataFrame:
        single_load_df = super()._combine(
            [paths for paths in paths_by_day if len(paths) == 1], listing
        )
        to_merge = [paths for paths in paths_by_day if len(paths) > 1]
        if not to_merge:
            return single_load_df
        return single_load_df.unionByName(
            self.merge(super()._combine(to_merge, listing)), allowMissingColumns=True
        )


class KeyedTable(MergedTable):
    """A table with one row per key. Upserts append the changed rows, and reads return the latest row for each key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        day: str | None = None,
        optional: Sequence[str] = (),
    ):
        if day and day not in key:
            raise ValueError(f"the day column {day} must be part of the key")
        sort_by = [column for column in key if column != day]
        super().__init__(
            spark,
            path,
            schema,
            self._latest,
            day=day,
            sort_by=sort_by,
            optional=optional,
        )
        self.key = key

    def upsert(self, df: DataFrame, name: str | None = None) -> Load:
        """Insert new keys and replace existing ones. Null or duplicate keys raise and leave the table unchanged.

        Data already aggregated by the key can use `append` to skip key validation.
        """
        return self.append(
            df,
            name,
            check=lambda staged_df: validate_keys_and_count(staged_df, self.key),
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in self.key))
        return (
            df.groupBy(*self.key)
            .agg(max_by(values, LOAD).alias("latest"))
            .select(*self.key, "latest.*")
        )


def validate_keys_and_count(df: DataFrame, key: Sequence[str]) -> int:
    """Return the row count of ``df``, raising ``ValueError`` on null or duplicate keys."""
    has_null = array_contains(array(*(isnull(column) for column in key)), True)
    key_counts = df.groupBy(*key).count()
    num_keys, num_null, num_duplicate = key_counts.agg(
        count("*"), count_if(has_null), count_if(col("count") > 1)
    ).first()
    if num_null or num_duplicate:
        raise ValueError(
            f"{num_null} null and {num_duplicate} repeated keys of ({', '.join(key)})"
        )
    return num_keys


def _collapse_to_load_paths(
    paths_by_day: Iterable[list[str]], listing: Mapping[str, list[str]]
) -> list[str]:
    """Replace partition paths with their parent load directory when all of that load's partitions are selected."""
    paths = {path for day_paths in paths_by_day for path in day_paths}
    for load, entries in listing.items():
        load_partitions = {f"{load}/{entry}" for entry in entries if "=" in entry}
        if load_partitions and load_partitions <= paths:
            paths -= load_partitions
            paths.add(load)
    return sorted(paths)
