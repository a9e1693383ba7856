"""Connected components of a link table by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Ties every larger neighbour of a node to the least node the node sees."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Ties a node and its smaller neighbours to the least of them. Takes links with a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.toDF("a", "b").union(moved).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links`; the component is its least node.

    `links` has two long columns in any order and with repeats; links of a node to
    itself and links with a null are ignored. The two star steps alternate until the
    links form stars round the least nodes. Minima are aggregated before the shuffle
    and joined back, so a node with very many links is spread over tasks. Links are
    stored after each round and never leave the executors.
    """
    links = (links.toDF("x", "y").where("x != y")
             .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())
    state, before = stored(links, "links"), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return state.toDF("node", "component").union(
                state.select("b", "b").distinct())
        before = now
        state = stored(_small_star(_large_star(state)), "links")
