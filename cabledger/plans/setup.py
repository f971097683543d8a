"""Create the ride and revenue tables, and load exports into them."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from cabledger.schemas import REVENUE_FIELDS, RIDE_FIELDS
from cabledger.sources import dataset
from cabledger.sources.stores import Stores

log = logging.getLogger(__name__)


def set_up_stores(stores: Stores) -> None:
    """Create the ride and revenue tables if they do not exist; raise on failure."""
    stores.rides.create()
    stores.revenue.create()
    log.info("the ride table and the revenue table are ready")


def import_rides(stores: Stores, data_dir: str) -> None:
    """Idempotently load a dataset's stored rides into the ride table."""
    stores.rides.append(dataset.rides(stores.spark, data_dir), "import")


def import_revenue(stores: Stores, data_dir: str) -> None:
    """Idempotently load a dataset's booked totals (one row per key) into the revenue table."""
    stores.revenue.append(dataset.revenue(stores.spark, data_dir), "import")


def count_nulls(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with the table's ``row_count`` and the column's ``null_count``."""
    counts = df.agg(
        count("*").alias("row_count"),
        *(count_if(isnull(name)).alias(name) for name in columns),
    )
    per_column = counts.unpivot("row_count", list(columns), "column_name", "null_count")
    return per_column.select(
        lit(table_name).alias("table_name"), "column_name", "row_count", "null_count"
    )


def init_ride_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the tables, then rerun setup; return row and null counts to show that setup is idempotent."""
    stores = Stores.fresh(spark, "setup")
    set_up_stores(stores)
    import_rides(stores, data_dir)
    import_revenue(stores, data_dir)
    set_up_stores(stores)
    ride_null_counts = count_nulls("rides", stores.rides.read(), RIDE_FIELDS)
    return ride_null_counts.unionByName(
        count_nulls("revenue", stores.revenue.read(), REVENUE_FIELDS)
    )
