"""The raw archive: UTF-8 JSON Lines files, partitioned by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from cabledger.sources.tables import AppendTable

SMALL_FILE_LINES = 50
LARGE_FILE_LINES = 2_000_000

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# On ``file:`` paths Hadoop writes a checksum file per data file, which doubles the cost of writing small files.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Archive(AppendTable):
    """A table of non-empty ``line`` values partitioned by ``archive_date``, at most ``lines_per_file`` per file.

    Line readers strip a byte order mark at the start of a file, which would alter a line that begins with one.
    Such lines are therefore prefixed with a line feed on write, and empty lines are skipped on read.
    """

    def __init__(
        self, spark: SparkSession, path: str, lines_per_file: int = LARGE_FILE_LINES
    ):
        if lines_per_file < 1:
            raise ValueError("an archive file must hold at least one line")
        super().__init__(
            spark, path, "line string, archive_date date", day="archive_date"
        )
        self.lines_per_file = lines_per_file

    def _arrange(self, df: DataFrame, rebalance: bool) -> DataFrame:
        line = col("line")
        bom_safe_line = when(
            line.startswith(_BYTE_ORDER_MARK), concat(lit("\n"), line)
        ).otherwise(line)
        return super()._arrange(df.withColumn("line", bom_safe_line), rebalance)

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.options(
            maxRecordsPerFile=self.lines_per_file, **_NO_CHECKSUM_OPTIONS
        ).text(path, lineSep="\n")

    def _open(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.folder.path
        )
        return reader.text(list(paths), lineSep="\n").where(col("line") != "")


def read_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of small JSON Lines files from any writer as `cabledger.schemas.ARCHIVE_OBJECT_SCHEMA` rows."""
    return spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("object_name"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("written_at"),
        col("value").alias("body"),
    )
