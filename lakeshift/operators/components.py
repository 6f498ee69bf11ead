"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.session import saved


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``m``, the smallest of u and all its neighbours.

    The minima are written first: the join then reads two plain shuffles, whose
    large partitions adaptive execution can split when one vertex has most edges.
    """
    smallest = saved(edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "components")
    return edges.join(smallest, "u")


def _all_stars(edges: DataFrame) -> bool:
    """Whether each vertex either has one edge to a smaller one or is the smallest."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("u").alias("v"), F.lit(1).alias("up")), F.struct("v", F.lit(0).alias("up")))).alias("e")).select("e.*")
    left = ends.groupBy("v").agg(F.sum("up").alias("up"), F.count(F.lit(1)).alias("n")).filter("up > 0 AND n > 1")
    return left.agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """The smallest vertex of each vertex's component, as (v, label).

    ``vertices`` has a column v; ``edges`` has columns a and b between vertices,
    in either direction, repeats and loops allowed. Alternates two steps until only
    stars are left: each vertex hands its larger neighbours, then its smaller ones,
    to the smallest vertex it knows. Every component becomes a star around its
    smallest vertex after a number of rounds that grows with the logarithm of its
    size, so long chains need few rounds and no limit is set on them.
    """
    down = saved(edges.filter(F.col("a") != F.col("b"))
                 .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    while not _all_stars(down):
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = saved(_with_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .distinct(), "components")
        near = _with_smallest(large)
        down = saved(near.select("u", F.col("m").alias("v"))
                     .unionByName(near.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                     .distinct(), "components")
    return (vertices.join(down.select(F.col("u").alias("v"), F.col("v").alias("label")), "v", "left")
            .select("v", F.coalesce("label", "v").alias("label")))
