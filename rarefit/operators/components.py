"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit.session import cut_lineage


def _distinct(df: DataFrame) -> DataFrame:
    return df.where("a > b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Every node hands its smallest neighbour to its larger neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _distinct(links.join(least, F.col("b") == F.col("u")).select("a", F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Every node hands its smallest neighbour to its smaller neighbours."""
    least = links.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
    moved = links.join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _distinct(moved.union(least.select(F.col("u").alias("a"), F.col("m").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; component is the smallest
    node reachable.

    ``links`` has two columns of integer node ids; direction, repeats and
    self-links do not matter.  Alternating star contractions halve the
    distances in every pass, so a handful of passes settles even long chains;
    a node with very many links costs one partial minimum per task.
    """
    a, b = links.columns
    state = cut_lineage(_distinct(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))))
    seen = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or now[0] == 0:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                state.select("b", F.col("b").alias("c")).distinct()
            )
        seen = now
        state = cut_lineage(_small_star(_large_star(state)))
