"""Evaluation aggregates over prediction tables.

Multi-class inputs are `(true_label, predicted_label)` integer columns plus a class
table `(label, class_name, n_classes)`; binary inputs carry a rating and a text
label. Each metric is one aggregate over the predictions, with no repeated scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0.0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_matrix(preds: DataFrame, classes: DataFrame, true_col: str = "true_label",
                     pred_col: str = "predicted_label") -> DataFrame:
    """Counts for every (true, predicted) pair over 0..n-1, zero cells included.

    The grid is generated per class row with `sequence`, so it needs no cross join;
    counts are a partial aggregate joined onto it.
    """
    grid = classes.select(F.col("label").alias("true_label"),
                          F.explode(F.sequence(F.lit(0), F.col("n_classes") - 1))
                          .alias("predicted_label"))
    counts = (preds.groupBy(F.col(true_col).alias("true_label"),
                            F.col(pred_col).alias("predicted_label"))
              .agg(F.count(F.lit(1)).alias("count")))
    return (grid.join(counts, ["true_label", "predicted_label"], "left")
            .select(F.col("true_label").cast("int"), F.col("predicted_label").cast("int"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def per_class_counts(preds: DataFrame, classes: DataFrame, true_col: str = "true_label",
                     pred_col: str = "predicted_label") -> DataFrame:
    """Per class: correct, true and predicted counts, every class present."""
    by_true = (preds.groupBy(F.col(true_col).alias("label"))
               .agg(F.count(F.lit(1)).alias("n_true"),
                    F.count_if(F.col(true_col) == F.col(pred_col)).alias("n_correct")))
    by_pred = preds.groupBy(F.col(pred_col).alias("label")).agg(F.count(F.lit(1)).alias("n_pred"))
    return (classes.select("label", "class_name")
            .join(by_true, "label", "left").join(by_pred, "label", "left")
            .select("label", "class_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("n_correct", "n_true", "n_pred")]))


def classification_report(preds: DataFrame, classes: DataFrame, true_col: str = "true_label",
                          pred_col: str = "predicted_label") -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted averages.

    Undefined ratios are 0. Class rows are named by class name and ordered by label;
    the three summary rows are aggregates of the per-class table.
    """
    pc = per_class_counts(preds, classes, true_col, pred_col)
    p = safe_ratio(F.col("n_correct"), F.col("n_pred"))
    r = safe_ratio(F.col("n_correct"), F.col("n_true"))
    rows = (pc.withColumn("precision", p).withColumn("recall", r)
            .withColumn("f1", safe_ratio(2 * F.col("precision") * F.col("recall"),
                                         F.col("precision") + F.col("recall")))
            .withColumn("support", F.col("n_true")))
    per_class = rows.select(F.col("class_name").alias("row"), "precision", "recall", "f1",
                            "support", F.col("label").alias("_order"))
    totals = rows.agg(F.sum("n_correct").alias("correct"), F.sum("n_true").alias("total"),
                      F.avg("precision").alias("mp"), F.avg("recall").alias("mr"),
                      F.avg("f1").alias("mf"),
                      F.sum(F.col("precision") * F.col("support")).alias("wp"),
                      F.sum(F.col("recall") * F.col("support")).alias("wr"),
                      F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = safe_ratio(F.col("correct"), F.col("total"))

    def summary_row(name, precision, recall, f1, order):
        return F.struct(F.lit(name).alias("row"), precision.alias("precision"),
                        recall.alias("recall"), f1.alias("f1"), F.col("total").alias("support"),
                        F.lit(order).alias("_order"))

    summary = totals.select(F.inline(F.array(
        summary_row("accuracy", acc, acc, acc, 1 << 30),
        summary_row("macro avg", F.coalesce("mp", F.lit(0.0)), F.coalesce("mr", F.lit(0.0)),
                    F.coalesce("mf", F.lit(0.0)), (1 << 30) + 1),
        summary_row("weighted avg", safe_ratio(F.col("wp"), F.col("total")),
                    safe_ratio(F.col("wr"), F.col("total")),
                    safe_ratio(F.col("wf"), F.col("total")), (1 << 30) + 2))))
    out = per_class.unionByName(summary.select(per_class.columns))
    return out.select("row", "precision", "recall", "f1",
                      F.coalesce(F.col("support"), F.lit(0)).cast("long").alias("support"))


def accuracy(preds: DataFrame, true_col: str = "true_label", pred_col: str = "predicted_label",
             by: tuple[str, ...] = ()) -> DataFrame:
    """Share of predictions equal to the label, per `by` group."""
    return preds.groupBy(*by).agg(
        F.avg((F.col(true_col) == F.col(pred_col)).cast("double")).alias("accuracy"))


def cross_entropy_term(probs: Column, label: Column, eps: float = 1e-8) -> Column:
    """-ln(p[label] + eps) for one row; `probs` is 0-indexed by class."""
    return -F.log(F.get(probs, label) + F.lit(eps))


def class_accuracy(preds: DataFrame, classes: DataFrame, true_col: str = "true_label",
                   pred_col: str = "predicted_label") -> DataFrame:
    """Share correct within each true class (equal to its recall)."""
    pc = per_class_counts(preds, classes, true_col, pred_col)
    return pc.select("label", "class_name",
                     safe_ratio(F.col("n_correct"), F.col("n_true")).alias("accuracy"))


def binary_confusion(df: DataFrame, rating: str = "rating", label: str = "label",
                     threshold: float = 3.0) -> DataFrame:
    """tp, fp, tn, fn with truth positive when rating >= threshold.

    Labels other than 'positive' and 'negative' are left out; one pass over the data.
    """
    truth = (F.col(rating) >= F.lit(threshold)) & ~F.isnan(rating)
    pos = F.col(label) == "positive"
    neg = F.col(label) == "negative"
    return df.agg(F.count_if(pos & truth).alias("tp"), F.count_if(pos & ~truth).alias("fp"),
                  F.count_if(neg & ~truth).alias("tn"), F.count_if(neg & truth).alias("fn"))


def precision_recall(confusion: DataFrame) -> DataFrame:
    """Adds precision and recall, 0.0 when a denominator is 0."""
    return (confusion
            .withColumn("precision", safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")))
            .withColumn("recall", safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))))


def normalized_confusion(confusion: DataFrame) -> DataFrame:
    """Adds each cell of [[tp, fn], [fp, tn]] over the grand total, zeros when it is 0."""
    total = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    out = confusion
    for cell in ("tp", "fn", "fp", "tn"):
        out = out.withColumn(f"share_{cell}", safe_ratio(F.col(cell), total))
    return out


def confusion_percent_labels(confusion: DataFrame) -> DataFrame:
    """The normalised matrix as percent strings with two decimals, one row per cell."""
    return confusion.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("truth"), F.lit(p).alias("predicted"),
                 F.format_string("%.2f%%", F.col(f"share_{c}") * 100).alias("text"))
        for t, p, c in (("positive", "positive", "tp"), ("positive", "negative", "fn"),
                        ("negative", "positive", "fp"), ("negative", "negative", "tn"))])))


def mean_edit_distance(df: DataFrame, predicted: str = "decoded", truth: str = "text",
                       by: tuple[str, ...] = ()) -> DataFrame:
    """Mean over samples of Levenshtein(predicted, truth) / length(truth); empty truths counted apart."""
    ratio = F.when(F.length(truth) > 0,
                   F.levenshtein(F.col(predicted), F.col(truth)) / F.length(truth))
    return df.groupBy(*by).agg(F.avg(ratio).alias("mean_edit_distance"),
                               F.count_if(F.length(truth) == 0).alias("n_empty_truth"))


def scores_to_predictions(df: DataFrame, col: str = "scores", activation: str = "softmax") -> DataFrame:
    """Adds `probs` (the activation of the raw score array) and `prediction` (0-based argmax).

    Activations are `relu`, `sigmoid` and `softmax` (shifted by the row maximum);
    the prediction is the first position of the largest activated value. Both are
    higher-order SQL functions, evaluated without Python.
    """
    scores = F.col(col)
    if activation == "relu":
        probs = F.transform(scores, lambda x: F.greatest(x, F.lit(0.0)))
    elif activation == "sigmoid":
        probs = F.transform(scores, lambda x: F.lit(1.0) / (F.lit(1.0) + F.exp(-x)))
    elif activation == "softmax":
        top = F.array_max(scores)
        exps = F.transform(scores, lambda x: F.exp(x - top))
        total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
        probs = F.transform(exps, lambda x: x / total)
    else:
        raise ValueError(f"unknown activation {activation!r}")
    out = df.withColumn("probs", probs)
    return out.withColumn("prediction",
                          (F.array_position("probs", F.array_max("probs")) - 1).cast("int"))
