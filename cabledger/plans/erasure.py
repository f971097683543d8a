"""Erase clients' events from both the ride table and the raw archive, so that a replay cannot restore them.

Affected date partitions are rewritten without those events and swapped in atomically. An interrupted run
therefore changes nothing and is safe to retry. The jobs do not delete any stored files themselves: erasure is
complete only once the owner has removed the directories that a store lists as superseded.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    to_date,
    when,
)

from cabledger import schemas
from cabledger.operators.lines import split_body_lines
from cabledger.operators.parsing import parse_lines
from cabledger.plans.setup import import_rides
from cabledger.session import materialize
from cabledger.sources import dataset
from cabledger.sources.folders import Folder
from cabledger.sources.stores import Stores
from cabledger.sources.tables import AppendTable, Load


def erase_rides(rides: AppendTable, client_ids: Collection[int]) -> Load:
    """Rewrite the ride table without the rows belonging to ``client_ids``."""
    return _erase_marked_rows(
        rides, lambda df: df.withColumn("is_erased", col("client_id").isin(*client_ids))
    )


def erase_lines(archive: AppendTable, client_ids: Collection[int]) -> Load:
    """Rewrite a line-based archive without the lines flagged by `mark_lines_for_erasure`."""
    return _erase_marked_rows(
        archive, lambda lines: mark_lines_for_erasure(lines, client_ids)
    )


def erase_from_objects(objects: AppendTable, client_ids: Collection[int]) -> Load:
    """Rewrite archive objects without the lines flagged by `mark_lines_for_erasure`, preserving line order."""

    def mark_object_lines(df: DataFrame) -> DataFrame:
        lines = df.select(
            *df.drop("body").columns,
            posexplode(split("body", "\n")).alias("place", "line"),
        )
        return mark_lines_for_erasure(lines, client_ids)

    def rebuild_objects(df: DataFrame) -> DataFrame:
        retained = sort_array(
            collect_list(when(~col("is_erased"), struct("place", "line")))
        )
        return (
            mark_object_lines(df)
            .groupBy(*df.drop("body").columns)
            .agg(array_join(retained["line"], "\n").alias("body"))
        )

    return objects.compact(
        _find_affected_partitions(objects, mark_object_lines), rebuild_objects
    )


def mark_lines_for_erasure(lines: DataFrame, client_ids: Collection[int]) -> DataFrame:
    """Add an ``is_erased`` flag, matching ``client_ids`` by parsed value or by regex to catch malformed lines."""
    id_pattern = "|".join(str(int(client_id)) for client_id in client_ids) or "(?!)"
    matches_raw_text = col("line").rlike(rf'"client_id": *"?(?:{id_pattern})(?![0-9])')
    is_erased = (
        coalesce(col("client_id").isin(*client_ids), lit(False)) | matches_raw_text
    )
    return parse_lines(lines).select(*lines.columns, is_erased.alias("is_erased"))


def erase_client_data(
    spark: SparkSession, data_dir: str, clients: tuple[int, ...] = (3, 5, 120)
) -> DataFrame:
    """Erase clients from copies of the ride table and archive; count kept and erased records per day and object."""
    stores = Stores.fresh(spark, "erasure")
    import_rides(stores, data_dir)
    schema = f"{schemas.ARCHIVE_OBJECT_SCHEMA}, archive_date date"
    objects = AppendTable(
        spark, stores.path("objects"), schema, day="archive_date"
    ).create()
    objects.append(
        dataset.archive_objects(spark, data_dir).withColumn(
            "archive_date", to_date("written_at")
        )
    )

    def count_records(alias: str) -> DataFrame:
        def count_by_unit(
            df: DataFrame, store: str, unit: Column, num_records: Column
        ) -> DataFrame:
            return df.groupBy(lit(store).alias("store"), unit.alias("unit")).agg(
                F.sum(num_records).alias(alias)
            )

        day = coalesce(col("event_date").cast("string"), lit("undated"))
        line_counts = count_by_unit(
            objects.read(), "archive", col("object_name"), size(split_body_lines())
        )
        return count_by_unit(stores.rides.read(), "rides", day, lit(1)).unionByName(
            line_counts
        )

    counts_before = materialize(count_records("held").where(col("held") > 0))
    erase_rides(stores.rides, clients)
    erase_from_objects(objects, clients)
    # This function owns the copies, so it is responsible for deleting their superseded directories.
    for path in *stores.rides.superseded(), *objects.superseded():
        superseded_dir = Folder(spark, path)
        superseded_dir.file_system.delete(superseded_dir.hadoop_path, True)
    counts = counts_before.join(
        count_records("kept"), ["store", "unit"], "left"
    ).fillna(0)
    return counts.select(
        "store", "unit", "kept", (col("held") - col("kept")).alias("erased")
    )


def _erase_marked_rows(
    table: AppendTable, mark_rows: Callable[[DataFrame], DataFrame]
) -> Load:
    return table.compact(
        _find_affected_partitions(table, mark_rows),
        lambda df: mark_rows(df).where(~col("is_erased")),
    )


def _find_affected_partitions(
    table: AppendTable, mark_rows: Callable[[DataFrame], DataFrame]
) -> list[date | None]:
    return [
        row[0]
        for row in mark_rows(table.read())
        .where("is_erased")
        .select(table.day)
        .distinct()
        .collect()
    ]
