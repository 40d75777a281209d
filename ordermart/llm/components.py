"""Connected components of a graph that is held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import checkpoint_root


def _all_stars(edges: DataFrame) -> bool:
    """Whether every id hangs under one other id at most, and nothing hangs under an id that hangs itself."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("u").alias("id"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
        F.struct(F.col("v").alias("id"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))))
    ends = ends.groupBy("id").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return ends.where("hangs > 1 or hangs = 1 and holds = 1").isEmpty()


def _hang(edges: DataFrame, least: DataFrame) -> DataFrame:
    return edges.join(least, "u").select(F.greatest("v", "least").alias("u"), F.least("v", "least").alias("v"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, from ``links`` (a, b).

    Rounds of two steps hang each node's larger, then its smaller neighbours
    under the smallest one, until every component is a star around its smallest id. The
    number of rounds grows with the logarithm of the largest component. All links stay in Spark; each
    round ends in a checkpoint.

    Returns id and component_id, one row for each id in a link between two
    different ids. Repeated links, links in both directions and links with a
    NULL end make no difference; without links the result is empty.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = edges.checkpoint()
    while not _all_stars(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        edges = _hang(both.where("v > u"), least).where("u <> v").distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("least"))
        edges = _hang(edges, least).where("u <> v").union(least).distinct().checkpoint()
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    return stars.union(edges.select("v", "v").distinct())
