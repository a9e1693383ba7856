"""Mixing sources to target weights with hash thresholds instead of a sort.

Each source may take its documents a whole number of times, plus once more those whose
hash lies below a threshold. The threshold is found from histograms: words are summed
by source and the first ten bits of the hash, the bucket in which the budget ends is
split by the next ten bits, and so on. Only that bucket is read again each time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.sources.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
_BITS = 10


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """(key, source_size, target) from (key, source, source_size), one row per source.

    Sources in code point order, null last, take the weights in turn. They share the sum
    of all sizes by weight. No target exceeds `most` times its source; what is cut off
    is shared by weight among the others until none is above. In order of cap to weight,
    a source is capped just when the shares that would fill it fit the total.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(order) - 1) % len(weights) + 1)
    capped = Window.orderBy("ratio", "key").rowsBetween(Window.unboundedPreceding, 0)
    full = F.col("caps") + F.col("ratio") * (F.col("all_weights") - F.col("taken_weights")) <= F.col("total")
    share = F.try_divide(F.col("total") - F.sum(F.when(full, F.col("cap")).otherwise(0)).over(everything),
                         F.sum(F.when(full, 0).otherwise(F.col("weight"))).over(everything))
    return (sizes.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size").cast("double") * most)
            .withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything).cast("double"))
            .withColumn("all_weights", F.sum("weight").over(everything))
            .withColumn("caps", F.sum("cap").over(capped))
            .withColumn("taken_weights", F.sum("weight").over(capped))
            .select("key", "source_size", F.when(full, F.col("cap"))
                    .otherwise(F.col("weight") * share).alias("target")))


def source_key(source: Column) -> Column:
    """A join key that keeps a null source apart from an empty one."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def document_hash(document: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), document)


def mixing_plan(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3,
                levels: int = 4) -> DataFrame:
    """Per source: `source_size`, `target`, whole `repeats` and the `threshold` for one more.

    `sized` has (source, key, size, hash). With four levels a threshold has 40 bits, so
    the bucket that is left at the end holds about one document, and is taken if that
    brings the source nearer to its target.
    """
    sizes = sized.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, most), "targets").withColumn(
        "repeats", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
        .otherwise(0).cast("int"))
    state = targets.select("key", F.lit(0).cast("long").alias("prefix"),
                           (F.col("target") - F.col("repeats") * F.col("source_size")).alias("left"))
    for level in range(1, levels + 1):
        bucket = F.shiftrightunsigned("hash", 64 - _BITS * level)
        inside = F.shiftrightunsigned("bucket", _BITS) == F.col("prefix")
        upto = Window.partitionBy("key").orderBy("bucket")
        state = (sized.where("size > 0").select("key", "size", bucket.alias("bucket")).join(state, "key")
                 .where(inside)
                 .groupBy("key", "left", "bucket").agg(F.sum("size").alias("words"))
                 .withColumn("before", F.sum("words").over(upto) - F.col("words"))
                 .where("before <= left")
                 .groupBy("key").agg(F.max_by(F.struct(F.col("bucket").alias("prefix"),
                                                       (F.col("left") - F.col("before")).alias("left"),
                                                       "words"), "bucket").alias("last"))
                 .select("key", "last.*"))
    threshold = F.col("prefix") + (2 * F.col("left") > F.col("words")).cast("long")
    return stored(targets.join(state, "key", "left").select(
        "key", "source_size", "target", "repeats", F.coalesce(threshold, F.lit(0)).alias("threshold"),
        F.lit(64 - _BITS * levels).alias("shift")), "mixing-plan")


def copies(hashed: Column) -> Column:
    """How often a document is taken, given its source's row of the plan."""
    more = F.call_function("shiftrightunsigned", hashed, F.col("shift")) < F.col("threshold")
    return F.col("repeats") + more.cast("int")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", weights: Sequence[float] = (5, 2, 1), most: int = 3,
                seed: int = 1) -> DataFrame:
    """(id, size, source_size, target, copies) for every document.

    Size is the number of words. A null text has size 0; a source without words has
    target 0. The choice depends on ids and seed alone, so reruns agree, and rows that
    repeat an id are taken equally often.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        source_key(F.col(source_col)).alias("key"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        document_hash(F.col(id_col), seed).alias("hash")), "sizes")
    return (sized.join(mixing_plan(sized, weights, most), "key")
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    copies(F.col("hash")).alias("copies")))


def take_mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
             text_col: str = "text", weights: Sequence[float] = (5, 2, 1), most: int = 3,
             seed: int = 1) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as `mix_sources` says."""
    key, hashed = source_key(F.col(source_col)), document_hash(F.col(id_col), seed)
    sized = stored(docs.select(
        F.col(source_col).alias("source"), key.alias("key"), hashed.alias("hash"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    plan = mixing_plan(sized, weights, most).select(
        F.struct("repeats", "threshold", "shift").alias("_plan"), F.col("key").alias("_key"))
    more = F.call_function("shiftrightunsigned", hashed, F.col("_plan.shift")) < F.col("_plan.threshold")
    times = F.array_repeat(F.lit(0), F.col("_plan.repeats") + more.cast("int"))
    return docs.join(plan, key == F.col("_key")).withColumn("_copy", F.explode(times)).select(
        *[docs[c] for c in docs.columns])


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2 and 1 takes of each document."""
    return (mix_sources(read_table(spark, tables, "documents"))
            .withColumn("taken", F.col("size") * F.col("copies")).drop("copies"))
