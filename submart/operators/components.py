"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and the number of iterations is logarithmic in the path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from submart.operators.joins import salted_join
from submart.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in the edges (a, b), excluding each component's minimum node.

    The component ID is its minimum node. Every iteration is materialized to the shared directory.
    """
    edges = materialize(_orient_edges(edges, "a", "b").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = salted_join(edges, min_neighbours, ["low"], spread_by=["high"])
    return joined_df.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = salted_join(
        edges, _get_min_neighbours(edges), ["high"], spread_by=["low"], how="inner"
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has exactly one, and no incoming edges."""
    endpoints = array(
        struct(col("high").alias("node"), lit(1).alias("outgoing")),
        struct(col("low").alias("node"), lit(0).alias("outgoing")),
    )
    degrees = (
        edges.select(inline(endpoints))
        .groupBy("node")
        .agg(F.sum("outgoing").alias("outgoing"), count("*").alias("degree"))
    )
    return degrees.filter((col("outgoing") > 0) & (col("degree") > 1)).isEmpty()
