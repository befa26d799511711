"""Connected components of a graph given as a table of edges.

Alternates the "large star" and "small star" steps from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Each iteration roughly halves the length of every path and never
adds edges. A node's neighbours are only aggregated, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shoplake.operators.joins import join_aggregate
from shoplake.scratch import materialize


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no row of their own."""
    directed_edges = materialize(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller one (edges point from larger to smaller)."""
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbour."""
    parents = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        join_aggregate(edges, parents, "root")
        .select("node", coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_aggregate(edges, _get_min_neighbours(edges), "node", "inner")
    return joined.select(
        new_source.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).isEmpty()
