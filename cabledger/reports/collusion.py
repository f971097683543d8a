"""Find groups of drivers and clients who share many rides, as leads for a collusion investigation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from cabledger.operators.components import connected_components
from cabledger.operators.rides import completed, filter_non_empty_ride_ids
from cabledger.operators.skew import HotKeys
from cabledger.session import materialize
from cabledger.sources import dataset


def find_linked_groups(rides: DataFrame, min_rides: int = 5) -> DataFrame:
    """Assign each linked driver and client to a connected component, identified by its lowest driver ID.

    An edge links a driver and a client who share at least ``min_rides`` distinct completed rides. Each client is
    represented by its lowest linked driver ID (its anchor), so components are computed over drivers only.
    """
    pairs = filter_non_empty_ride_ids(completed(rides)).groupBy(
        "driver_id", "client_id"
    )
    pair_counts = pairs.agg(count_distinct("ride_id").alias("rides"))
    edges = materialize(pair_counts.where(col("rides") >= min_rides).drop("rides"))
    anchors = edges.groupBy("client_id").agg(
        F.min("driver_id").alias("anchor"), count("*").alias("links")
    )
    edges_with_anchor = HotKeys(anchors, ["client_id"], "links").join(edges, anchors)
    components = connected_components(edges_with_anchor.select("driver_id", "anchor"))

    drivers = edges.select(lit("driver"), "driver_id", "driver_id").distinct()
    clients = anchors.select(lit("client"), "client_id", "anchor")
    members = drivers.union(clients).toDF("member_type", "member_id", "node")
    with_roots = HotKeys.count(members, ["node"]).join(members, components, "left")
    memberships = materialize(
        with_roots.select(
            "member_type", "member_id", coalesce("root", "node").alias("group_id")
        )
    )

    group_sizes = memberships.groupBy("group_id").agg(
        *(
            count_if(col("member_type") == role).alias(f"group_{role}s")
            for role in ("driver", "client")
        ),
        count("*").alias("members"),
    )
    with_sizes = HotKeys(group_sizes, ["group_id"], "members").join(
        memberships, group_sizes
    )
    return with_sizes.select(*memberships.columns, "group_drivers", "group_clients")


def driver_client_groups(
    spark: SparkSession, data_dir: str, min_rides: int = 5
) -> DataFrame:
    """Return groups of drivers and clients connected, directly or transitively, by many shared rides."""
    return find_linked_groups(dataset.rides(spark, data_dir), min_rides)
