"""Review jobs over a folder holding `review_blocks.parquet`."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import evaluation, reviews, sentiment
from quarry.session import scratch_path
from quarry.sources.tables import read_table, stored

log = logging.getLogger(__name__)

BINARY_REPORT_COLUMNS = ["tp", "fp", "tn", "fn", "precision", "recall",
                         "share_tp", "share_fn", "share_fp", "share_tn"]


def review_parse(spark: SparkSession, root: str) -> DataFrame:
    return reviews.valid_reviews(reviews.parse_reviews(read_table(spark, root, "review_blocks")))


def sentiment_report(labelled: DataFrame) -> DataFrame:
    """Confusion counts, precision, recall and the normalised matrix in one row."""
    conf = evaluation.binary_confusion(labelled)
    return evaluation.normalized_confusion(evaluation.precision_recall(conf)).select(
        *BINARY_REPORT_COLUMNS)


def evaluate_labelled_file(spark: SparkSession, labelled: DataFrame, path: str) -> DataFrame:
    """Writes labelled reviews as quoted TSV, reads them back and reports on what was read."""
    reviews.write_labelled_reviews(labelled, path)
    return sentiment_report(reviews.read_labelled_reviews(spark, path))


def train_classifier(spark: SparkSession, root: str, path: str, seed: int = 1) -> DataFrame:
    """Fits the sentiment classifier on about four fifths of the reviews and saves it under `path`.

    Returns `(block_id, held_out, actual, predicted, p_positive)` for every review, judged by the
    classifier as read back from there, and logs precision and recall on the held-out ones.
    """
    rated = stored(review_parse(spark, root).select(
        "block_id", "rating", "text", sentiment.held_out(F.col("text"), seed).alias("held_out"),
        sentiment.actual_sentiment(F.col("rating")).alias("actual")), "rated-reviews")
    sentiment.fit_sentiment(rated.where("NOT held_out").select("text", "actual")).write().save(path)
    scored = sentiment.score_sentiment(rated, PipelineModel.load(path))
    report = sentiment_report(scored.where("held_out").select("rating", F.col("predicted").alias("label"))).first()
    log.info("held-out reviews: precision %.3f, recall %.3f", report.precision, report.recall)
    return scored.select("block_id", "held_out", "actual", "predicted", "p_positive")


def review_classifier_train(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    return train_classifier(spark, root, scratch_path(spark, "sentiment-classifier"), seed)


def review_sentiment_scoring(spark: SparkSession, root: str, classifier: str | None = None) -> DataFrame:
    """`(product_id, rating, text, label)` of every valid review, written as quoted TSV and read back.

    `classifier` is the folder of a saved classifier; without one it is trained first.
    """
    if classifier is None:
        classifier = scratch_path(spark, "sentiment-classifier")
        train_classifier(spark, root, classifier)
    scored = sentiment.score_sentiment(review_parse(spark, root), PipelineModel.load(classifier))
    path = scratch_path(spark, "labelled-reviews")
    reviews.write_labelled_reviews(scored.withColumnRenamed("predicted", "label"), path)
    return reviews.read_labelled_reviews(spark, path)


REVIEW_PARSE_SQL = """
WITH b AS (SELECT block_id, replace(block, chr(13) || chr(10), chr(10)) AS t FROM review_blocks),
p AS (SELECT block_id,
             regexp_extract(t, 'product/productId: ([^\\n]*)', 1) AS product_id,
             CASE WHEN contains(t, 'review/score: ')
                  THEN TRY_CAST(regexp_extract(t, 'review/score: ([^\\n]*)', 1) AS DOUBLE)
                  ELSE 0.0 END AS rating,
             regexp_extract(t, 'review/text: ([^\\n]*)', 1) AS text
      FROM b)
SELECT * FROM p
WHERE product_id <> '' AND text <> '' AND rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0
"""
