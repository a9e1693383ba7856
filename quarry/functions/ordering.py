"""Distributed ranks: repeatable seeded shuffles and global sequence numbers.

Neither helper uses a window without a partition key over the data, which would
pull every row into one task. Ranks are built from small per-bucket or
per-partition counts turned into offsets, plus a position inside each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path


def shuffle_hash(key: Column, seed: int | Column) -> Column:
    """The shuffle order key: md5 of '<seed>:<key>' as 32 hex characters.

    `seed` is a number, or a column when rows of different groups are shuffled
    with different seeds in one pass.
    """
    prefix = (F.lit(f"{seed}:") if isinstance(seed, int)
              else F.concat(seed.cast("string"), F.lit(":")))
    return F.md5(F.concat(prefix, key.cast("string")))


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inner join on `cols` where NULL keys match NULL; the right side's key copies are dropped."""
    if not cols:
        raise ValueError("join needs at least one column")
    renamed = right.select(*[F.col(c).alias(f"_k_{c}") if c in cols else F.col(c)
                             for c in right.columns])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"_k_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond)
    return joined.drop(*[f"_k_{c}" for c in cols])


def shuffled_rank(df: DataFrame, key: str, seed: int | Column, by: Sequence[str] = (),
                  out: str = "rank", prefix_hex: int = 4, total: str | None = None) -> DataFrame:
    """0-based position of each row in the order (md5(seed:key), key), within `by` groups.

    Rows are bucketed by the first `prefix_hex` hex digits of the hash. Bucket
    counts (at most 16**prefix_hex per group) become offsets, and `row_number`
    runs inside each (group, bucket), so a group holding a third of the data is
    still spread over many tasks. The result depends only on the data and seed,
    never on partitioning. Keys must be unique within a group. With `total`, the
    group's row count is added under that name. A column `seed` must be constant
    within each `by` group.
    """
    by = list(by)
    h = shuffle_hash(F.col(key), seed)
    d = (df.withColumn("_h", h)
           .withColumn("_b", F.conv(F.substring("_h", 1, prefix_hex), 16, 10).cast("int")))
    counts = d.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0)))
    before = before.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    offsets = counts.select(*by, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                            F.sum("_n").over(group).alias("_total"))
    inner = Window.partitionBy(*by, "_b").orderBy("_h", key)
    ranked = d.withColumn("_rn", F.row_number().over(inner) - 1)
    joined = null_safe_join(ranked, offsets, [*by, "_b"])
    return (joined.withColumn(out, (F.col("_off") + F.col("_rn")).cast("long"))
            .withColumnRenamed("_total", total or "_total")
            .drop("_h", "_b", "_rn", "_off", "_total"))


def sequence_number(df: DataFrame, order: Sequence[str | Column], out: str = "rank",
                    partitions: int | None = None, total: str | None = None) -> DataFrame:
    """0-based position of each row in a total order, computed without a single-task sort.

    Rows are range-partitioned on the order (Spark samples the keys, so a hot value
    range is split), sorted inside each partition, and numbered by
    `monotonically_increasing_id`. They are stored at that point: a second range
    partitioning could draw other bounds and shift the numbers. Per-partition counts, at most `partitions`
    rows, are turned into offsets and broadcast. Ties in `order` are numbered in
    an unspecified order. With `total`, the row count of the whole frame is added
    under that name, taken from the same small offsets table.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_p", F.spark_partition_id())
              .withColumn("_m", F.monotonically_increasing_id()))
    path = scratch_path(spark, "ordered-rows")
    staged.write.parquet(path)
    staged = spark.read.schema(staged.schema).parquet(path)
    counts = staged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(F.lit(0)).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                            F.sum("_n").over(everything).alias("_total"))
    local = F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33)
    return (staged.join(F.broadcast(offsets), "_p")
            .withColumn(out, (F.col("_off") + local).cast("long"))
            .withColumnRenamed("_total", total or "_total")
            .drop("_p", "_m", "_off", "_total"))


def previous_in_order(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str],
                      carry: Sequence[str], out: str = "prev",
                      bucket_seconds: int = 86400) -> DataFrame:
    """Adds `out`: a struct of the `carry` columns of the previous row of the same keys
    in (ts, tiebreak...) order, NULL for the first row.

    The sequence is cut into time buckets: `lag` runs inside each (keys, bucket),
    and the first row of a bucket takes the last row of the nearest earlier
    non-empty bucket, found by a window over one summary row per bucket. A key with
    a very long history is thereby spread over many tasks.
    """
    keys, tiebreak, carry = list(keys), list(tiebreak), list(carry)
    width = bucket_seconds * 1_000_000
    d = df.withColumn("_pb", F.floor(F.unix_micros(ts) / width))
    inner = Window.partitionBy(*keys, "_pb").orderBy(ts, *tiebreak)
    d = d.withColumn("_pi", F.lag(F.struct(*carry)).over(inner))
    order = F.struct(F.col(ts), *[F.col(c) for c in tiebreak])
    last = d.groupBy(*keys, "_pb").agg(F.max_by(F.struct(*carry), order).alias("_pl"))
    across = Window.partitionBy(*keys).orderBy("_pb")
    last = last.select(*keys, "_pb", F.lag("_pl").over(across).alias("_pp"))
    joined = null_safe_join(d, last, [*keys, "_pb"])
    return (joined.withColumn(out, F.coalesce(F.col("_pi"), F.col("_pp")))
            .drop("_pb", "_pi", "_pp"))
