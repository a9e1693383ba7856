"""Arithmetic on long vectors held as tables, and on array columns.

A long vector is a DataFrame of `(idx long, value double)`, one row per element,
so a vector of any length is spread over the cluster like any other table. Two
vectors are aligned by a join on `idx`; Spark shuffles both sides on the index
(or broadcasts one that its size statistics show to be small), so no vector is
ever gathered on the driver or in one task. Dot products are ordinary sums with
partial aggregation on every task.

Elements pair by equal index. An index that only one vector holds makes no pair; `unpaired_positions`
counts these, so vectors of different shapes do not go unnoticed.

Vectors that are small enough to sit in one row are array columns; the `array_*`
functions work on them with higher-order SQL functions, inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def vector_frame(spark: SparkSession, values, start: int = 0) -> DataFrame:
    """A small local sequence of numbers as a vector table, with indexes from `start`."""
    rows = [(start + i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "idx long, value double")


def align_by_index(a: DataFrame, b: DataFrame) -> DataFrame:
    """`(idx, a, b, in_a, in_b)`: the values at every index that either vector holds, and which one holds it."""
    left = a.select("idx", F.col("value").alias("a"), F.lit(True).alias("in_a"))
    right = b.select("idx", F.col("value").alias("b"), F.lit(True).alias("in_b"))
    return left.join(right, "idx", "full_outer").select(
        "idx", "a", "b", *(F.coalesce(side, F.lit(False)).alias(side) for side in ("in_a", "in_b")))


def unpaired_positions(aligned: DataFrame) -> int:
    """How many positions only one of the vectors holds."""
    return aligned.where("NOT (in_a AND in_b)").count()


def add_pairs(aligned: DataFrame) -> DataFrame:
    return aligned.where("in_a AND in_b").select("idx", (F.col("a") + F.col("b")).alias("value"))


def dot_pairs(aligned: DataFrame) -> DataFrame:
    """One row `(dot, n)` over the `n` pairs; without pairs `dot` is 0."""
    return aligned.where("in_a AND in_b").agg(
        F.coalesce(F.sum(F.col("a") * F.col("b")), F.lit(0.0)).alias("dot"), F.count(F.lit(1)).alias("n"))


def vector_add(a: DataFrame, b: DataFrame) -> DataFrame:
    """Element-wise sum `(idx, value)` over the pairs."""
    return add_pairs(align_by_index(a, b))


def vector_scale(a: DataFrame, scale: float = 5.0) -> DataFrame:
    """Every element multiplied by `scale`; a narrow projection with no shuffle."""
    return a.select("idx", (F.col("value") * F.lit(float(scale))).alias("value"))


def vector_dot(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row `(dot, n)`: the sum of element products over the `n` pairs."""
    return dot_pairs(align_by_index(a, b))


def array_dot(a: Column, b: Column) -> Column:
    """Sum of element products of two array columns; NULL when their lengths differ."""
    products = F.zip_with(a, b, lambda x, y: x * y)
    total = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(a) == F.size(b), total)


def array_add(a: Column, b: Column) -> Column:
    """Element-wise sum of two array columns; NULL when their lengths differ."""
    return F.when(F.size(a) == F.size(b), F.zip_with(a, b, lambda x, y: x + y))


def array_scale(a: Column, scale: float = 5.0) -> Column:
    """Every element of an array column multiplied by `scale`."""
    return F.transform(a, lambda x: x * F.lit(float(scale)))


def mean_vector_by(rows: DataFrame, key: str, col: str) -> DataFrame:
    """`(key, mean, n)`: the element-wise mean of array column `col` per key.

    The arrays are exploded to the long `(key, idx, value)` form so each position
    is averaged with partial aggregation on every task; a key holding most of the
    rows is still combined map-side. Each mean is then gathered back into an array
    of at most one vector's length. `n` counts the key's non-empty vectors; NULL
    keys and NULL vectors take no part, and NULL elements are left out of their
    position's mean.
    """
    kept = rows.where(F.col(key).isNotNull() & F.col(col).isNotNull())
    long = kept.select(key, F.posexplode(col).alias("idx", "value"))
    per_position = long.groupBy(key, "idx").agg(F.avg("value").alias("mean"),
                                               F.count(F.lit(1)).alias("n"))
    gathered = per_position.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("idx", "mean"))).alias("_m"),
        F.max(F.when(F.col("idx") == 0, F.col("n"))).alias("n"))
    return gathered.select(key, F.transform("_m", lambda x: x["mean"]).alias("mean"), "n")
