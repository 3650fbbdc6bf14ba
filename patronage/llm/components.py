"""Connected components using the alternating large-star/small-star algorithm.

Kiveris et al. (2014), "Connected components in MapReduce and beyond". Each step is an aggregate and
a join, so a high-degree node is partially aggregated before the shuffle and split after it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.runtime import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two non-null columns of the same orderable type.
    """
    stars = materialise(_orient_edges(edges).distinct())
    while not _has_converged(stars):
        stars = materialise(_small_star(materialise(_large_star(stars))).distinct())
    return stars


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("a", "b").filter("a != b")
    return endpoints.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour.

    Materialised because AQE cannot split a skewed join that reads directly from an aggregate.
    """
    return materialise(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = edges.join(_min_neighbours(edges).toDF("root", "lowest"), "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(child.alias("node"), F.col("lowest").alias("root"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return not degrees.filter("is_upper = 1 AND n > 1").count()
