"""Distributed connected components for graphs too large for one machine.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, and even a long chain
converges in a logarithmic number of iterations. Neighbourhoods are reduced by partial aggregation
and never collected, so nodes can have any degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from mobility.operators.joins import fits_broadcast, look_up
from mobility.session import materialize

EDGES_PER_TASK = 1_000_000


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have non-null ``high`` and ``low`` columns, with ``high > low``.
    """
    edges = materialize(edges.distinct())
    edge_count = edges.count()
    broadcast = fits_broadcast(edge_count, 2)
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism, edge_count // EDGES_PER_TASK
    )
    edges = edges.coalesce(num_partitions)
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(_large_star(edges, broadcast), broadcast).coalesce(
                num_partitions
            )
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame, broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = _with_min_neighbour(edges, "low", broadcast)
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = _with_min_neighbour(edges, "high", broadcast)
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _with_min_neighbour(edges: DataFrame, join_key: str, broadcast: bool) -> DataFrame:
    min_neighbour_df = edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )
    if broadcast:
        return edges.join(F.broadcast(min_neighbour_df), join_key, "left")
    return look_up(edges, materialize(min_neighbour_df), [join_key], "left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").count() == 0
