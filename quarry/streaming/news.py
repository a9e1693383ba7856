"""The insert-if-new news scrape as a stream over arriving page snapshots.

A headline belongs to the first home page in crawl order that leads to it, and a home page's section
page may come minutes after it. A home page is therefore settled, and its headlines inserted, only
when no earlier page is still awaited: when pages have been seen that were fetched `WAIT_SECONDS` plus
`LATE_SECONDS` after it. Until then its pages stay in a small table of recent ones. All home pages settle in
crawl order, so the cuts between batches and restarts change neither inserts nor counts, as long
as pages arrive at most `LATE_SECONDS` behind the newest one.

The counts and captions returned also cover the home pages that are not settled yet, as if the stream
ended here. Files, images and notices are written for settled ones only, so no notice has to be taken
back. Image bytes travel between stages as unwrapped base64 text and are decoded exactly when
the images table is written. Every output of a batch is keyed by its batch id and published through `BatchLog`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import feeds, news
from quarry.plans.news import image_notices
from quarry.session import scratch_path
from quarry.sources.tables import read_landing, read_table
from quarry.streaming.commits import BatchLog

WAIT_SECONDS = 600
LATE_SECONDS = 600
_RECENT = "snapshot_id long, url string, fetched_at timestamp, status int, html string"


def _committed(spark: SparkSession, log: BatchLog, kind: str, upto: int | None) -> DataFrame | None:
    if upto is None:
        return None
    return spark.read.parquet(f"{log.root}/{kind}").where(F.col("batch_id") <= upto)


def _scrape(pages: DataFrame, homes: DataFrame, fetches: DataFrame,
            history: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """New captions of the given home pages, and their counts of processed and inserted headlines."""
    matched = news.match_sections(homes, pages, WAIT_SECONDS)
    cards = news.article_rows(pages).withColumnRenamed("snapshot_id", "section_id")
    images = news.encode_blobs(feeds.usable_images(fetches), "image", "image_b64").select(
        F.col("image_url").alias("img_url"), F.octet_length("image").cast("long").alias("image_size"), "image_b64")
    kept = matched.join(cards, "section_id").join(images, "img_url")
    seen = None if history is None else history.select("caption", "datetime")
    inserted = news.insert_new(kept, seen, carry=("image_b64",)).withColumn(
        "caption_id", news.caption_id(F.col("caption"), F.col("datetime")))
    count = lambda rows, name: rows.groupBy("home_id").agg(F.count(F.lit(1)).alias(name))
    counts = (matched.select("home_id").join(count(kept, "processed"), "home_id", "left")
              .join(count(inserted, "inserted"), "home_id", "left")
              .select(F.col("home_id").alias("snapshot_id"), *(F.coalesce(name, F.lit(0)).cast("long").alias(name)
                                                              for name in ("processed", "inserted"))))
    return inserted, counts


CAPTION_COLUMNS = ["caption_id", "caption", "img_url", "datetime", "snapshot_id", "image_size"]


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, fetches: DataFrame,
                  log: BatchLog) -> None:
    if log.committed(batch_id):
        return
    previous = log.current()
    pages = batch.select(*spark.createDataFrame([], _RECENT).columns)
    newest = None
    if previous is not None:
        pages = pages.unionByName(spark.read.schema(_RECENT).parquet(log.path("recent", previous)))
        newest = log.notes(previous)["newest"]
    pages = pages.persist()
    seen = pages.agg(F.unix_micros(F.max("fetched_at"))).first()[0]
    newest = max((time for time in (newest, seen) if time is not None), default=None)
    horizon = F.lit(newest).cast("long") - (WAIT_SECONDS + LATE_SECONDS) * 1_000_000

    settled = news.home_links(pages.where(F.unix_micros("fetched_at") <= horizon))
    inserted, counts = _scrape(pages, settled, fetches, _committed(spark, log, "captions", previous))
    inserted = inserted.persist()
    inserted.select(*CAPTION_COLUMNS).write.mode("overwrite").parquet(log.path("captions", batch_id))
    (news.decode_blobs(inserted, "image_b64", "image_data").select("caption_id", "image_data", F.lit("jpeg").alias("format"))
     .write.mode("overwrite").parquet(log.path("images", batch_id)))
    counts.write.mode("overwrite").parquet(log.path("counts", batch_id))
    image_notices(spark.read.parquet(log.path("counts", batch_id))).write.mode("overwrite").parquet(
        log.path("outbox", batch_id))
    (pages.where(F.unix_micros("fetched_at") > horizon)
     .write.mode("overwrite").parquet(log.path("recent", batch_id)))
    inserted.unpersist()
    pages.unpersist()
    log.commit(batch_id, {"newest": newest})


def run_news_stream(spark: SparkSession, source_dir: str, fetches: DataFrame, out: str,
                    glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                    schema=None) -> BatchLog:
    log = BatchLog(out)
    stream = read_landing(spark, source_dir, glob, max_files_per_trigger, schema)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: process_batch(spark, df, bid, fetches, log))
             .option("checkpointLocation", os.path.join(out, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return log


def _unsettled(spark: SparkSession, log: BatchLog, fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the recent home pages would insert and count if no further page came."""
    current = log.current()
    pages = spark.read.schema(_RECENT).parquet(log.path("recent", current))
    return _scrape(pages, news.home_links(pages), fetches, _committed(spark, log, "captions", current))


def stream_counts(spark: SparkSession, log: BatchLog, fetches: DataFrame) -> DataFrame:
    """Per home page with a section page: headlines processed and newly inserted."""
    settled = _committed(spark, log, "counts", log.current())
    if settled is None:
        return spark.createDataFrame([], "snapshot_id long, processed long, inserted long")
    return settled.drop("batch_id").unionByName(_unsettled(spark, log, fetches)[1])


def stream_captions(spark: SparkSession, log: BatchLog, fetches: DataFrame) -> DataFrame:
    """Every headline inserted so far, with those of unsettled home pages."""
    settled = _committed(spark, log, "captions", log.current())
    return settled.drop("batch_id").unionByName(_unsettled(spark, log, fetches)[0].select(*CAPTION_COLUMNS))


def news_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """The scrape stream over the snapshots table of `root`, run to completion."""
    fetches = read_table(spark, root, "image_fetches")
    log = run_news_stream(spark, root, fetches, scratch_path(spark, "news-stream"),
                          glob="news_snapshots.parquet")
    return stream_counts(spark, log, fetches)
