"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never increases, and the
number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from msgscan.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given edges as two integer columns.

    A component is identified by its smallest node, which gets no row of its own.
    """
    src, dst = (edges[name] for name in edges.columns)
    oriented = edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("peer")
    )
    oriented_edges = materialize(oriented.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _small_star(materialize(_large_star(oriented_edges)))
        )
    return oriented_edges.toDF("node", "component")


def _large_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = oriented_edges.union(oriented_edges.select("peer", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter(
        col("peer") > col("node")
    )
    return larger_neighbours.select(
        col("peer").alias("node"), least("node", "smallest").alias("peer")
    )


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    src = when(col("peer") == col("smallest"), col("node")).otherwise(col("peer"))
    return (
        _with_min_neighbour(oriented_edges)
        .select(src.alias("node"), col("smallest").alias("peer"))
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's `smallest` neighbour to its edges. The join is salted to avoid skew from high-degree nodes."""
    num_salts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = edges.withColumn("salt", pmod(xxhash64("peer"), lit(num_salts)))
    nodes = salted.groupBy("node").agg(
        F.min("peer").alias("smallest"), collect_set("salt").alias("salts")
    )
    return salted.join(
        nodes.select("node", "smallest", explode("salts").alias("salt")),
        ["node", "salt"],
    )


def _is_star_forest(oriented_edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = oriented_edges.select("node", lit(True).alias("larger")).union(
        oriented_edges.select("peer", lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        (F.max("larger") & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").count() == 0
