"""Spark session setup, and the shared scratch directory for intermediate job data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cabledger.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def build_session(
    app_name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to ``spark-submit`` or ``conf``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={"spark.ui.enabled": "false", **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cabledger-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/cabledger/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the scratch directory and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics,
    so the result is broadcast only if it is small. The files are deleted when the application exits.
    """
    folder = Folder(rows.sparkSession, new_scratch_path(rows.sparkSession, "step"))
    materialized_df = _write_and_read_back(rows, folder)
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the context exits. Intended for long-running applications."""
    folder = Folder(rows.sparkSession, new_scratch_path(rows.sparkSession, "step"))
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        folder.file_system.delete(folder.hadoop_path, True)


def _write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits; lost partitions are recomputed."""
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
