"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows logarithmically with component size, rather than with its diameter.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    when,
)

from cabledger.operators.skew import HotKeys
from cabledger.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    Roots and nodes that only have self-loops are omitted from the result.
    """
    ordered_edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    links = materialize(ordered_edges.where(col("high") != col("low")).distinct())
    # At convergence, each node is either the centre of a star or has the centre as its only neighbour.
    is_unconverged = isnotnull("least") & (col("links_down") + col("links_up") > 1)
    for step in cycle((_large_star, _small_star)):
        nodes = _compute_node_stats(links)
        num_unconverged, max_degree = nodes.agg(
            count_if(is_unconverged), F.max(greatest("links_down", "links_up"))
        ).first()
        if not num_unconverged:
            return links.toDF("node", "root")
        links = materialize(step(links, nodes, max_degree).distinct())


def _compute_node_stats(links: DataFrame) -> DataFrame:
    """Compute each node's smallest lower neighbour and its edge counts to lower and higher nodes."""
    endpoints = links.select(col("high").alias("node"), "low").unionByName(
        links.select(col("low").alias("node")), allowMissingColumns=True
    )
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"),
        count("low").alias("links_down"),
        count_if(isnull("low")).alias("links_up"),
    )


def _large_star(links: DataFrame, nodes: DataFrame, largest: int) -> DataFrame:
    """Connect each node's higher neighbours to the smallest id among the node and its neighbours."""
    low_node_stats = nodes.withColumnRenamed("node", "low")
    joined = HotKeys(low_node_stats, ["low"], "links_up", largest).join(
        links, low_node_stats
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame, nodes: DataFrame, largest: int) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest id among them."""
    high_node_stats = nodes.withColumnRenamed("node", "high")
    joined = HotKeys(high_node_stats, ["high"], "links_down", largest).join(
        links, high_node_stats
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low"))
