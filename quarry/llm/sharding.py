"""Uniform random shuffle of a corpus into shards of equal row counts.

Rows fall into blocks by a hash of their id. A random communication matrix says how
many rows of each block go to each shard. Its entries follow the multivariate
hypergeometric law, as they would if all rows were permuted at once, so row and
column sums are exact. Each block is permuted on its own and dealt out by its row of
the matrix; each shard then permutes what it got. No step sorts the whole corpus.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.ordering import shuffled_rank
from quarry.sources.tables import read_table, stored


def _draw(random: np.random.Generator, left: np.ndarray, n: int) -> np.ndarray:
    """How many of n rows, drawn without replacement, fall to each shard with `left` free places.

    A few rows too many are drawn place by place, and the surplus is drawn off again.
    The chosen places stay uniform, and the totals may exceed what NumPy's
    hypergeometric law takes at once.
    """
    total = int(left.sum())
    chance = min(1.0, (n + 6 * math.sqrt(n) + 10) / total) if total else 0.0
    while True:
        drawn = random.binomial(left, chance)
        surplus = int(drawn.sum()) - n
        if surplus >= 0:
            return drawn - random.multivariate_hypergeometric(drawn, surplus, method="marginals")


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows per (block, shard): row sums are `block_rows`, column sums differ by one at most."""
    random, total = np.random.default_rng(seed), sum(block_rows)
    left = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    matrix = np.zeros((len(block_rows), shards), np.int64)
    for block, n in enumerate(block_rows):
        matrix[block] = _draw(random, left, n)
        left -= matrix[block]
    return matrix


def shuffle_into_shards(docs: DataFrame, id_col: str = "doc_id", shards: int = 40,
                        seed: int = 1) -> DataFrame:
    """`docs` with `shard` (0 to shards - 1) and `slot` (gapless from 0 in each shard).

    Every assignment with shard sizes at most one apart is equally likely; the same
    ids and seed give the same one. The driver holds 4 * cbrt(rows) block counts and
    the matrix made from them: about 12,000 x 40 numbers for 30 billion rows. Rows with
    equal or null ids each get a place of their own. An empty table stays empty.
    Columns of `docs` keep their names and values; `shard` and `slot` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    blocks = math.ceil(4 * docs.count() ** (1 / 3)) or 1
    block = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(blocks)).cast("int")
    counts = dict(docs.groupBy(block.alias("_block")).count().collect())
    matrix = communication_matrix([counts.get(b, 0) for b in range(blocks)], shards, seed)
    ends = spark.range(1).select(F.posexplode(F.from_json(
        F.lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<long>>")).alias("_block", "_ends"))
    order = Window.partitionBy("_block").orderBy(F.xxhash64(F.lit(seed + 1), id_col), id_col)
    dealt = (docs.withColumn("_block", block).withColumn("_place", F.row_number().over(order) - 1)
             .join(F.broadcast(ends), "_block")
             .withColumn("shard", F.size(F.filter("_ends", lambda end: end <= F.col("_place"))))
             .drop("_block", "_place", "_ends"))
    return shuffled_rank(stored(dealt, "dealt-rows"), id_col, seed, by=["shard"], out="slot", prefix_hex=2)


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
