"""A sentiment classifier learned from star-rated reviews.

Words are hashed into a fixed number of features, so no vocabulary is gathered, and a logistic
regression weighs them. Both classes weigh the same in training however rare one is. The classifier is
one Spark ML pipeline from text to probability, saved and loaded as a whole.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIVE_FROM = 3.0
_HASH_STEPS = 10_000


def actual_sentiment(rating: Column) -> Column:
    """'positive' from three stars up, else 'negative'."""
    return F.when(rating >= POSITIVE_FROM, "positive").otherwise("negative")


def held_out(text: Column, seed: int, percent: int = 20) -> Column:
    """Whether a text is kept from training; equal texts always share the answer."""
    return F.pmod(F.xxhash64(F.lit(seed), text), F.lit(_HASH_STEPS)) < percent * _HASH_STEPS // 100


def fit_sentiment(reviews: DataFrame, features: int = 1 << 18, ridge: float = 0.1) -> PipelineModel:
    """A classifier from `(text, actual)`; both classes must occur.

    Equal reviews are counted first and then learned from once with that weight, so
    a text that makes up a third of all reviews costs no more than any other.
    """
    counted = reviews.groupBy("text", "actual").agg(F.count(F.lit(1)).alias("n"))
    sizes = {row.actual: row.n for row in counted.groupBy("actual").agg(F.sum("n").alias("n")).collect()}
    if len(sizes) < 2:
        raise ValueError("reviews of both classes are needed")
    total = sum(sizes.values())
    balance = F.when(F.col("actual") == "positive", total / (2 * sizes["positive"])).otherwise(total / (2 * sizes["negative"]))
    rows = counted.select("text", (F.col("actual") == "positive").cast("double").alias("label"),
                          (F.col("n") * balance).alias("weight"))
    return Pipeline(stages=[
        SQLTransformer(statement="SELECT *, lower(upper(text)) AS _folded FROM __THIS__"),
        RegexTokenizer(inputCol="_folded", outputCol="_words", pattern=r"[\p{L}\p{N}']+", gaps=False, toLowercase=False),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="label", weightCol="weight", regParam=ridge,
                           maxIter=100, tol=1e-9, rawPredictionCol="_raw", probabilityCol="_probability",
                           predictionCol="_prediction"),
    ]).fit(rows)


def score_sentiment(reviews: DataFrame, classifier: PipelineModel) -> DataFrame:
    """Adds `p_positive`, computed from `text` alone, and `predicted`."""
    scored = classifier.transform(reviews)
    return scored.select(*reviews.columns, vector_to_array("_probability")[1].alias("p_positive")).withColumn(
        "predicted", F.when(F.col("p_positive") >= 0.5, "positive").otherwise("negative"))
