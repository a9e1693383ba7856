"""Candidate pairs in groups of nearly equal sets, found through what the sets do not share.

Copies of one text share almost all elements, so equal elements say little about which two
are similar enough. Each set is therefore described by its differences from one set of its
group, the hub. For sets x and y with differences Dx and Dy,

    |x ^ y| = |Dx| + |Dy| - 2 |Dx & Dy|,

so the similarity wanted states how many differences the two must share at least. A pair
that must share some meets in the rarest differences of both.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import stored

#: Sets are dealt into levels by their number of differences, so many to the allowed distance.
STEPS = 4


def _described(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """`groups` with n_differences, the differences that others have too (rarest first), cost and level.

    Two sets are similar enough if 2 * (100 + percent) times their shared differences reach
    the sum of their costs.
    """
    more, less = 100 + percent, 100 - percent
    hubs = sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    size, n = F.size("shingles"), F.size("differences")
    ratio = math.log(100 / min(percent, 99))
    apart = stored(
        groups.join(sets, "id").join(hubs, "hub")
        .withColumn("differences", F.concat(F.array_except("shingles", "hub_shingles"),
                                            F.array_except("hub_shingles", "shingles")))
        .select("hub", "id", "component", "differences", n.cast("long").alias("n_differences"),
                (more * n.cast("long") - less * size).alias("cost"),
                F.floor(F.log(size) / ratio + 1e-9).alias("size_class"),
                F.floor(STEPS * more * n / (max(less, 1) * size)).alias("step")), "differences")
    single = apart.select("hub", "id", F.explode("differences").alias("difference"))
    common = single.groupBy("hub", "difference").agg(F.count("*").alias("n")).where("n > 1")
    shared = (single.join(common, ["hub", "difference"]).groupBy("hub", "id")
              .agg(F.sort_array(F.collect_list(F.struct("n", "difference"))).alias("shared")))
    return stored(apart.drop("differences").join(shared, ["hub", "id"], "left"), "described-sets")


def _needed(cost: Column, percent: int) -> Column:
    """The least number of shared differences, one at least, for two costs that sum to `cost`."""
    return F.greatest(F.ceil(cost / (2 * (100 + percent))), F.lit(1))


def _entries(docs: DataFrame, levels: DataFrame, name: str, percent: int) -> DataFrame:
    """A row per set, level of possible partners, and difference that may be the rarest shared one."""
    needed = _needed(F.col("cost") + F.col("other.least_cost"), percent)
    own = F.col("n_differences") - F.size("shared")
    fitting = (docs.where("shared IS NOT NULL").join(levels, "hub").withColumn("other", F.explode("levels"))
               .where(F.abs(F.col("other.size_class") - F.col("size_class")) <= 1)
               .withColumn("first", F.col("n_differences") - needed + 1 - own)
               .where((F.col("first") > 0) & (needed <= F.col("other.most"))))
    return fitting.select(
        "hub", F.struct("size_class", "step").alias(f"{name}_level"),
        F.struct("other.size_class", "other.step").alias("other_level"),
        *[F.col(c).alias(f"{name}_{c}") for c in ("id", "component", "cost", "n_differences")], own.alias(f"{name}_own"),
        F.posexplode(F.slice("shared", F.lit(1), F.col("first").cast("int"))).alias(f"{name}_at", "difference"))


def crossing_pairs(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b), a < b, that decide which components of a group belong together.

    `groups` has (hub, id, component), one row per hub and id; the hub is the id of a set and
    also its component. `sets` has (id, shingles), distinct elements of one set each. If two
    members of a group, one of them outside the hub's component, are at least `percent` %
    similar, then the pairs returned and the given components connect them. Pairs returned may
    be less similar and need a test.

    Pairs that need no shared difference are similar for certain. All of them are connected
    through the member of least cost, so each member is paired with that one only.
    """
    docs = _described(groups, sets, percent)
    least = docs.groupBy("hub").agg(F.min_by(F.struct("id", "component", "cost"), F.struct("cost", "id")).alias("least"))
    certain = (docs.join(least, "hub").where("component != least.component AND cost + least.cost <= 0")
               .select(F.least("id", "least.id").alias("a"), F.greatest("id", "least.id").alias("b")))

    def levels(members: DataFrame) -> DataFrame:
        return (members.groupBy("hub", "size_class", "step")
                .agg(F.min("cost").alias("least_cost"), F.max("n_differences").alias("most"))
                .groupBy("hub").agg(F.collect_list(F.struct("size_class", "step", "least_cost", "most")).alias("levels")))

    outside = docs.where("component != hub")
    x = _entries(outside, levels(docs), "x", percent).withColumnRenamed("other_level", "y_level")
    y = _entries(docs, levels(outside), "y", percent).withColumnRenamed("other_level", "x_level")
    needed = _needed(F.col("x_cost") + F.col("y_cost"), percent)

    def early(name: str) -> Column:
        return F.col(f"{name}_own") + F.col(f"{name}_at") + needed <= F.col(f"{name}_n_differences")

    meeting = (x.join(y, ["hub", "difference", "x_level", "y_level"])
               .where("x_component != y_component AND (y_component = hub OR x_id < y_id)")
               .where(early("x") & early("y"))
               .select(F.least("x_id", "y_id").alias("a"), F.greatest("x_id", "y_id").alias("b")))
    return certain.union(meeting).distinct()
