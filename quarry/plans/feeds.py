"""Feed ingestion jobs over a folder holding `feed_polls.parquet` and `image_fetches.parquet`."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import feeds
from quarry.sources.files import exists, open_file, publish
from quarry.sources.tables import read_table


def polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_polls")


def fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_fetches")


def changed_polls(spark: SparkSession, root: str) -> DataFrame:
    return feeds.changed_polls(polls(spark, root))


def feed_entries(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_entries(polls(spark, root))


#: Paths that show what a feed's entries hold, also where they lead nowhere.
SAMPLE_PATHS = ("title", "link", "summary", "published", "id", "media_content/0/url", "media_content/1/url",
                "media_content/0/width", "media_content/url", "title/0")


def feed_field_paths(spark: SparkSession, root: str, paths: Sequence[str] = SAMPLE_PATHS) -> DataFrame:
    """The text at every given path of every feed entry."""
    return feeds.entry_values(polls(spark, root), paths)


def validated_articles(spark: SparkSession, root: str, fields: Mapping[str, str] = feeds.FIELD_PATHS) -> DataFrame:
    """Articles of every item of every changed poll, with their validation result."""
    p = polls(spark, root)
    kept = feeds.changed_polls(p).select("poll_id")
    entries = feeds.mapped_entries(p.join(kept, "poll_id", "left_semi"), fields)
    return feeds.validate_articles(feeds.normalize_articles(entries, p, fetches(spark, root)))


def article_validation(spark: SparkSession, root: str) -> DataFrame:
    return validated_articles(spark, root).select("poll_id", "position", "link", "accepted", "errors")


def feed_ingest_upsert(spark: SparkSession, root: str) -> DataFrame:
    return feeds.upsert_by_link(None, validated_articles(spark, root), fetches(spark, root))


def news_front_page(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The newest articles; their image bytes are not read into the page."""
    valid = validated_articles(spark, root).where("accepted")
    return feeds.front_page(feeds.latest_by_link(valid.select(*feeds.STORED_FIELDS, *feeds.ORDER_COLUMNS)), n)


def article_history(spark: SparkSession, root: str) -> DataFrame:
    """Every wording of every article in the feeds, with the time it was current."""
    return feeds.wording_history(validated_articles(spark, root).where("accepted"))


def ingest_and_publish(spark: SparkSession, root: str, out: str, version: str) -> str:
    """One ingestion run that publishes a new articles snapshot and its side tables.

    The new state is written under `out/articles/<version>` and made current by
    writing `out/CURRENT` last, so readers never see a half-written table. Rejected
    articles go to `out/quarantine/<version>` with their errors; per-poll counts to
    `out/counts/<version>`.
    """
    current = os.path.join(out, "CURRENT")
    target = None
    if exists(current):
        with open_file(current) as file:
            target = spark.read.parquet(os.path.join(out, "articles", file.read().decode()))
    batch = validated_articles(spark, root)
    path = os.path.join(out, "articles", version)
    feeds.upsert_by_link(target, batch, fetches(spark, root)).write.mode("errorifexists").parquet(path)
    (batch.where(~F.col("accepted"))
     .select("poll_id", "position", "link", "title", "source", "errors")
     .write.mode("errorifexists").parquet(os.path.join(out, "quarantine", version)))
    feeds.ingest_counts(batch, target).write.mode("errorifexists").parquet(
        os.path.join(out, "counts", version))
    publish(current, version.encode())
    return path
