"""From raw documents to packed training sequences, one stored table per stage.

Every stage but the last returns the columns of `documents`, and works on all that the
stage before it kept. Rows are told apart by `doc_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.mixing import take_mix
from quarry.llm.near_duplicates import near_duplicate_groups
from quarry.llm.packing import pack_documents, read_ranks
from quarry.llm.quality import quality_rules
from quarry.llm.secrets import redact_secrets
from quarry.sources.tables import read_table, stored


def _only(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that `verdicts` (doc_id, kept) keeps, also those without an id."""
    kept = verdicts.where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves, or do not read like their language."""
    return _only(docs, quality_rules(docs.select("doc_id", "lang", "text")))


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the least id of every group of near duplicates."""
    return _only(docs, near_duplicate_groups(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Puts marks in place of secrets. No document is dropped; `n_chars` follows the new text."""
    return redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Takes documents up to three times or not at all, so that sources meet their weights."""
    return take_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences of all documents, one row per piece."""
    return pack_documents(docs, read_ranks())


STAGES = [
    ("quality rules", good_text),
    ("near duplicates", one_of_each),
    ("secret scans", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in `tables`."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
