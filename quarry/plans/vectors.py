"""Vector arithmetic: two long vectors stored one element per row, and embeddings against their class means.

The long vectors are paired once; sum, dot product and the count of positions without a partner all
read the stored pairs.

Every embedding is paired with its class mean, the natural partner for a
nearest-centroid score. Per pair the job reports the dot product and the
element-wise sum, and the embedding scaled by a constant (5 by default). The means come
from the long form with partial aggregation; the pairing is one join on the
label, whose small side of one mean per class the adaptive planner broadcasts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import vectors
from quarry.sources.tables import read_table, stored

log = logging.getLogger(__name__)


def long_vector_operations(spark: SparkSession, root: str, scale: float = 5.0) -> DataFrame:
    """`(operation, idx, value)`: sum per pair, first vector scaled, and the dot product with no `idx`.

    Logs how many positions have no partner.
    """
    a, b = (read_table(spark, root, name) for name in ("long_vector_a", "long_vector_b"))
    aligned = stored(vectors.align_by_index(a, b), "vector-pairs")
    log.info("%d positions have no partner", vectors.unpaired_positions(aligned))
    row = lambda operation, rows: rows.select(F.lit(operation).alias("operation"), "idx", "value")
    dot = vectors.dot_pairs(aligned).select(F.lit(None).cast("long").alias("idx"), F.col("dot").alias("value"))
    return (row("add", vectors.add_pairs(aligned)).unionByName(row("scale", vectors.vector_scale(a, scale)))
            .unionByName(row("dot", dot)))


def vector_arithmetic(spark: SparkSession, root: str, scale: float = 5.0) -> DataFrame:
    """`(vec_id, label, class_size, dot_class_mean, sum_class_mean, scaled)` per embedding.

    Embeddings without a label or a vector keep their row, with NULL results where
    no class mean applies.
    """
    emb = read_table(spark, root, "embeddings").select("vec_id", "label", "embedding")
    means = vectors.mean_vector_by(emb, "label", "embedding")
    paired = emb.join(means, "label", "left")
    v, m = F.col("embedding"), F.col("mean")
    return paired.select(
        "vec_id", "label", F.col("n").alias("class_size"),
        vectors.array_dot(v, m).alias("dot_class_mean"),
        vectors.array_add(v, m).alias("sum_class_mean"),
        vectors.array_scale(v, scale).alias("scaled"))


VECTOR_ARITHMETIC_SQL = """
WITH x AS (SELECT e.label, u.i - 1 AS idx, e.embedding[u.i] AS v
           FROM embeddings e, LATERAL (SELECT unnest(range(1, len(e.embedding) + 1)) AS i) u
           WHERE e.label IS NOT NULL AND e.embedding IS NOT NULL),
p AS (SELECT label, idx, avg(v) AS m, count(*) AS n FROM x GROUP BY 1, 2),
c AS (SELECT label, list(m ORDER BY idx) AS mean, max(CASE WHEN idx = 0 THEN n END) AS n
      FROM p GROUP BY 1),
j AS (SELECT e.vec_id, e.label, e.embedding, c.mean, c.n,
             CASE WHEN len(e.embedding) = len(c.mean)
                  THEN list_transform(range(1, len(e.embedding) + 1),
                                      lambda i: e.embedding[i]::DOUBLE * c.mean[i]) END AS prod,
             CASE WHEN len(e.embedding) = len(c.mean)
                  THEN list_transform(range(1, len(e.embedding) + 1),
                                      lambda i: e.embedding[i]::DOUBLE + c.mean[i]) END AS total
      FROM embeddings e LEFT JOIN c USING (label))
SELECT vec_id, label, n AS class_size,
       CASE WHEN list_count(prod) = len(prod) THEN list_sum(prod)::DOUBLE END AS dot_class_mean,
       total AS sum_class_mean,
       list_transform(embedding, lambda x: x::DOUBLE * 5.0) AS scaled
FROM j
"""

LONG_VECTOR_OPERATIONS_SQL = """
WITH p AS (SELECT idx, a.value AS a, b.value AS b FROM long_vector_a a JOIN long_vector_b b USING (idx))
SELECT 'add' AS operation, idx, a + b AS value FROM p
UNION ALL SELECT 'scale', idx, 5.0 * value FROM long_vector_a
UNION ALL SELECT 'dot', NULL, coalesce(sum(a * b), 0) FROM p
"""
