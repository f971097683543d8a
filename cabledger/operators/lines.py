"""Convert between topic messages, archive lines and archive objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    posexplode,
    replace,
    split,
)

from cabledger.functions.json_text import utf8_text


def to_archive_lines(messages: DataFrame) -> DataFrame:
    """Convert each text message to one ``line`` with its arrival date, replacing line breaks with spaces."""
    line = col("value").cast("string")
    for line_break in "\r\n":
        line = replace(line, lit(line_break), lit(" "))
    arrival_date = col("broker_time").cast("date")
    return messages.where(_has_text()).select(
        line.alias("line"), arrival_date.alias("archive_date")
    )


def unarchivable(messages: DataFrame) -> DataFrame:
    """Return the messages that `to_archive_lines` drops: null, empty or invalid UTF-8."""
    return messages.where(~_has_text())


def split_body_lines() -> Column:
    """Split an archive object's ``body`` into an array of non-empty lines."""
    return array_remove(split("body", "\n"), "")


def explode_object_lines(objects: DataFrame) -> DataFrame:
    """Explode archive objects into one row per non-empty ``line``, with a 1-based ``line_no``."""
    passthrough_cols = [name for name in objects.columns if name != "body"]
    lines = objects.select(
        *passthrough_cols, posexplode(split("body", "\n")).alias("line_no", "line")
    )
    return lines.where(col("line") != "").withColumn("line_no", col("line_no") + 1)


def _has_text() -> Column:
    return coalesce(utf8_text("value") != "", lit(False))
