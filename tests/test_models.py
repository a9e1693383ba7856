import math

import numpy as np
import pyarrow as pa
import pytest

from table_checks import sf_dir


def _rows(spark, n=40, classes=3):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(n):
        label = i % classes
        data = np.clip(rng.normal(60 + 60 * label, 20, 12), 0, 255).astype(np.uint8).tobytes()
        rows.append((f"r{i:03d}", label, data, ["a", "b"]))
    return spark.createDataFrame(rows, "row_key string, label int, data binary, models array<string>")


@pytest.mark.parametrize("activation", ["relu", "sigmoid", "softmax"])
def test_scores_to_predictions_match_numpy(spark, activation):
    from quarry.operators.evaluation import scores_to_predictions
    rng = np.random.default_rng(3)
    scores = rng.normal(0, 3, (50, 6)).tolist() + [[1.0, 1.0, 0.5], [-2.0, -1.0, -1.0]]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "id int, scores array<double>")
    out = {r.id: r for r in scores_to_predictions(df, "scores", activation).collect()}
    for i, s in enumerate(scores):
        x = np.array(s)
        if activation == "relu":
            p = np.maximum(x, 0)
        elif activation == "sigmoid":
            p = 1 / (1 + np.exp(-x))
        else:
            e = np.exp(x - x.max())
            p = e / e.sum()
        assert np.allclose(out[i].probs, p, rtol=1e-12)
        assert out[i].prediction == int(np.argmax(p))


def test_class_accuracy_counts_each_true_class(spark):
    from quarry.operators.evaluation import class_accuracy
    classes = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "label int, class_name string")
    preds = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (0, 0)], "true_label int, predicted_label int")
    found = {r.class_name: r.accuracy for r in class_accuracy(preds, classes).collect()}
    assert found == {"a": 2 / 3, "b": 1.0, "c": 0.0}


def test_records_are_read_without_a_copy():
    from quarry.functions.pixels import binary_parts, fixed_records
    column = pa.array([b"skipped", b"abc", None, b"def"])[1:]
    matrix, nulls = fixed_records(column, 3)
    assert matrix.tobytes() == b"abcdef" and nulls.tolist() == [False, True, False]
    assert np.shares_memory(matrix, binary_parts(column)[1])
