"""Product reviews: record blocks to typed reviews, sentiment labels, tab-separated exchange.

A block is `key: value` lines such as `product/productId: ...`, `review/score: ...`
and `review/text: ...`. Parsing and validation are column expressions; only the
caller's text classifier runs in Python, on Arrow batches, with the model built
once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import ship_package

PRODUCT_KEY = "product/productId: "
SCORE_KEY = "review/score: "
TEXT_KEY = "review/text: "
BLANK = r"^\s*$"


def _quote(s: str) -> str:
    """A regex matching `s` literally."""
    return "\\Q" + s + "\\E"


def read_record_blocks(spark: SparkSession, path: str, line_break: str = "\n") -> DataFrame:
    """One row per blank-line separated block of a text dump; whitespace-only blocks dropped.

    `block_id` follows the order of files and blocks, with gaps. Dumps from Windows need
    `line_break` "\\r\\n".
    """
    raw = spark.read.option("lineSep", line_break * 2).text(path)
    return (raw.select(F.monotonically_increasing_id().alias("block_id"), F.col("value").alias("block"), F.col("_metadata.file_path").alias("source_file"))
            .where(~F.col("block").rlike(BLANK)))


def parse_reviews(blocks: DataFrame) -> DataFrame:
    """`(block_id, product_id, rating, text)` from each non-blank block.

    CRLF reads as LF. A missing product or text line gives ''; a missing score line
    gives 0.0; a score line that is not a decimal number gives NULL.
    """
    block = F.regexp_replace(F.col("block"), "\r\n", "\n")
    score_text = F.regexp_extract(block, _quote(SCORE_KEY) + "([^\\n]*)", 1)
    rating = F.when(F.instr(block, SCORE_KEY) > 0, score_text.try_cast("double")).otherwise(F.lit(0.0))
    return (blocks.where(~F.col("block").rlike(BLANK))
            .select("block_id",
                    F.regexp_extract(block, _quote(PRODUCT_KEY) + "([^\\n]*)", 1).alias("product_id"),
                    rating.alias("rating"),
                    F.regexp_extract(block, _quote(TEXT_KEY) + "([^\\n]*)", 1).alias("text")))


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Non-empty product and text, rating present, not NaN and >= 0."""
    return reviews.where((F.col("product_id") != "") & (F.col("text") != "")
                         & F.col("rating").isNotNull() & ~F.isnan("rating")
                         & (F.col("rating") >= 0))


def _map_label(raw: str | None) -> str:
    if raw is None:
        return "nil"
    label = str(raw).lower()
    return {"label_0": "negative", "label_1": "positive"}.get(label, label)


def classify_sentiment(reviews: DataFrame, model_factory: Callable[[], Callable[[list[str]], list]],
                       text: str = "text") -> DataFrame:
    """Adds `label` from a caller-supplied text classifier.

    `model_factory()` is called once per task and returns a function from a list of
    texts to a list of `{'label': ...}` results (or plain label strings). It gets whole
    texts; a model with a length limit has to cut or split them itself. Labels are lowercased, 'label_0' becomes 'negative' and 'label_1' 'positive'. If a batch
    fails it is retried row by row, and a row that still fails is labelled 'nil'.
    """
    ship_package(reviews.sparkSession)
    schema = T.StructType(reviews.schema.fields + [T.StructField("label", T.StringType())])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()

        def one(results) -> list[str]:
            return [_map_label(r.get("label") if isinstance(r, dict) else r) for r in results]

        for pdf in batches:
            texts = pdf[text].fillna("").tolist()
            try:
                labels = one(model(texts))
                if len(labels) != len(texts):
                    raise ValueError("model returned a different number of results")
            except Exception:
                labels = []
                for t in texts:
                    try:
                        labels.append(one(model([t]))[0])
                    except Exception:
                        labels.append("nil")
            yield pdf.assign(label=labels)

    return reviews.mapInPandas(score, schema)


TSV_OPTIONS = {"sep": "\t", "quote": '"', "escape": '"', "header": "false",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "emptyValue": '""', "nullValue": ""}

LABELLED_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("rating", T.DoubleType()),
    T.StructField("text", T.StringType()), T.StructField("label", T.StringType())])


def write_labelled_reviews(df: DataFrame, path: str) -> None:
    """Headerless tab-separated `product_id, rating, text, label`, quoted so tabs and
    line breaks inside the text survive."""
    (df.select("product_id", "rating", "text", "label").write.mode("overwrite")
     .options(**TSV_OPTIONS).option("quoteAll", "true").csv(path))


def read_labelled_reviews(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(LABELLED_SCHEMA).options(**TSV_OPTIONS)
            .option("multiLine", "true").csv(path))


def keyword_counts(text: Column, words: tuple[str, ...]) -> Column:
    """How many whitespace-separated tokens of the lowercased text are in `words`."""
    tokens = F.split(F.lower(text), r"\s+")
    return F.size(F.filter(tokens, lambda t: t.isin(list(words))))
