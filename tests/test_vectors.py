import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import vectors


def _vec(spark, values, start=0):
    return vectors.vector_frame(spark, values, start)


def _as_array(df):
    return [r.value for r in df.orderBy("idx").collect()]


@pytest.fixture()
def pair(spark):
    rng = np.random.default_rng(7)
    a, b = rng.random(1000), rng.random(1000)
    # spread over several partitions so the join really shuffles
    va = _vec(spark, a).repartition(5)
    vb = _vec(spark, b).repartition(3)
    return a, b, va, vb


def test_dot_add_scale_match_numpy(pair):
    a, b, va, vb = pair
    row = vectors.vector_dot(va, vb).first()
    assert row.n == 1000 and np.isclose(row.dot, float(np.dot(a, b)), rtol=1e-12)
    assert np.allclose(_as_array(vectors.vector_add(va, vb)), a + b, rtol=0, atol=0)
    assert np.allclose(_as_array(vectors.vector_scale(va, 5)), a * 5, rtol=0, atol=0)


def test_positions_without_a_partner_make_no_pair(spark):
    a = _vec(spark, [1.0, 2.0, 3.0])
    b = _vec(spark, [10.0, 20.0], start=1)
    assert tuple(vectors.vector_dot(a, b).first()) == (80.0, 2)
    assert {r.idx: r.value for r in vectors.vector_add(a, b).collect()} == {1: 12.0, 2: 23.0}
    assert vectors.unpaired_positions(vectors.align_by_index(a, b)) == 1
    assert tuple(vectors.vector_dot(a, b.where("idx > 5")).first()) == (0.0, 0)


def test_null_element_is_not_a_missing_index(spark):
    a = _vec(spark, [1.0, None])
    b = _vec(spark, [2.0, 5.0])
    row = vectors.vector_dot(a, b).first()
    assert row.n == 2 and row.dot == 2.0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_long_vectors_match_sql(spark, sf):
    from table_checks import assert_matches_sql, sf_dir
    from quarry.plans import vectors as jobs
    assert_matches_sql(jobs.long_vector_operations(spark, sf_dir(sf)), sf_dir(sf), jobs.LONG_VECTOR_OPERATIONS_SQL)


def test_array_columns(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [4.0, 5.0, 6.0]), ([1.0], [1.0, 2.0]), ([], [])],
                               "a array<double>, b array<double>")
    out = df.select(vectors.array_dot(F.col("a"), F.col("b")).alias("dot"),
                    vectors.array_add(F.col("a"), F.col("b")).alias("sum"),
                    vectors.array_scale(F.col("a"), 5).alias("scaled")).collect()
    assert out[0].dot == 32.0 and out[0].sum == [5.0, 7.0, 9.0] and out[0].scaled == [5.0, 10.0, 15.0]
    assert out[1].dot is None and out[1].sum is None
    assert out[2].dot == 0.0 and out[2].sum == []


def test_mean_vector_by_matches_numpy(spark):
    # Made-up vectors: two classes, a NULL key, a NULL vector, an empty one and a NULL element.
    rows = [(1, "a", [1.0, 2.0, 3.0]), (2, "a", [3.0, None, 5.0]), (3, "b", [0.5, 0.5, 0.5]),
            (4, None, [9.0, 9.0, 9.0]), (5, "b", None), (6, "b", [])]
    df = spark.createDataFrame(rows, "id int, k string, v array<double>")
    got = {r.k: (r.mean, r.n) for r in vectors.mean_vector_by(df, "k", "v").collect()}
    assert got == {"a": ([2.0, 2.0, 4.0], 2), "b": ([0.5, 0.5, 0.5], 1)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_vector_arithmetic_matches_sql_and_numpy(spark, sf):
    from table_checks import assert_matches_sql, sf_dir
    from quarry.plans import vectors as jobs
    root = sf_dir(sf)
    out = jobs.vector_arithmetic(spark, root)
    assert_matches_sql(out, root, jobs.VECTOR_ARITHMETIC_SQL)
    emb = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    by_label = {}
    for r in emb:
        if r.label is not None and r.embedding is not None:
            by_label.setdefault(r.label, []).append(np.array(r.embedding, dtype=np.float64))
    means = {k: np.mean(v, axis=0) for k, v in by_label.items()}
    got = {r.vec_id: r for r in out.collect()}
    assert len(got) == len(emb)
    for r in emb:
        g = got[r.vec_id]
        if r.embedding is None or r.label not in means:
            assert g.dot_class_mean is None and g.sum_class_mean is None
            continue
        v = np.array(r.embedding, dtype=np.float64)
        assert g.class_size == len(by_label[r.label])
        assert np.isclose(g.dot_class_mean, float(v @ means[r.label]), rtol=1e-9, atol=1e-12)
        assert np.allclose(g.sum_class_mean, v + means[r.label], rtol=1e-9, atol=1e-12)
        assert np.allclose(g.scaled, 5 * v, rtol=0, atol=0)
