"""Feed ingestion as a stream over arriving polls, restartable and idempotent per batch.

Every micro-batch: keeps the polls whose validator changed (the last validator of
every feed is carried between batches as a small state table), parses and
normalises their items, validates them, quarantines the rejected ones, and
merges the others into the articles table. The table lies in buckets by link. A batch
writes new files only for the buckets of its own links, and its commit marker says
which batch wrote each bucket last, so small batches stay cheap however long the table is.
Articles keep their processing order (poll time, poll id, item position), and a link keeps the
article latest in that order whichever batch brought it, so the final table does not depend on how
the stream was cut. Outputs of a batch are keyed by its id and published only
through `BatchLog`, so a replay after a restart changes nothing. Images
join the new articles after these are merged, so their bytes pass through no aggregation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.ordering import previous_in_order
from quarry.operators import feeds
from quarry.session import scratch_path
from quarry.sources.tables import read_landing, read_table
from quarry.streaming.commits import BatchLog

BUCKETS = 64
_STORED = "link string, title string, summary string, image_url string, pub_date timestamp, source string, " \
          "image binary, fetched_at timestamp, poll_id long, position int"


def _validators(batch: DataFrame, state: DataFrame | None) -> DataFrame:
    """The validator of every successful poll of a batch, and the one carried for each feed."""
    ok = (batch.where(F.col("status") == 200)
          .select("poll_id", "feed_url", "fetched_at",
                  feeds.poll_token(F.col("etag"), F.col("last_modified")).alias("token"),
                  F.lit(False).alias("_carried")))
    if state is not None:
        carried = state.select("poll_id", "feed_url", "fetched_at", "token",
                               F.lit(True).alias("_carried"))
        ok = ok.unionByName(carried)
    return ok


def _changed(validators: DataFrame) -> DataFrame:
    """Changed polls of a batch; each feed's first poll compares with the carried validator."""
    kept = previous_in_order(validators, ["feed_url"], "fetched_at", ["poll_id"], ["token"])
    keep = (F.col("prev").isNull() | F.col("token").isNull()
            | ~F.col("token").eqNullSafe(F.col("prev.token")))
    return kept.where(keep & ~F.col("_carried")).select("poll_id", "feed_url", "fetched_at", "token")


def _last_validators(validators: DataFrame) -> DataFrame:
    last = validators.groupBy("feed_url").agg(
        F.max_by(F.struct("poll_id", "fetched_at", "token"), F.struct("fetched_at", "poll_id")).alias("s"))
    return last.select("s.poll_id", "feed_url", "s.fetched_at", "s.token")


def stored_articles(spark: SparkSession, log: BatchLog, buckets: dict[str, int]) -> DataFrame:
    """The articles in the given buckets; `buckets` names the batch that wrote each one last."""
    paths = [f"{log.path('articles', batch_id)}/bucket={bucket}" for bucket, batch_id in buckets.items()]
    # The false filter lets the optimizer see that nothing is stored yet, and leave out joins with it.
    return spark.read.schema(_STORED).parquet(*paths) if paths else spark.createDataFrame([], _STORED).where(F.lit(False))


def merge_articles(spark: SparkSession, new: DataFrame, batch_id: int, fetches: DataFrame, log: BatchLog,
                   buckets: dict[str, int]) -> dict[str, int]:
    """Writes the buckets that hold links of `new` anew, and returns which batch wrote each bucket last."""
    bucket = F.pmod(F.xxhash64("link"), F.lit(BUCKETS)).cast("int")
    new = feeds.latest_by_link(new).persist()
    touched = [str(row[0]) for row in new.select(bucket).distinct().collect()]
    old = stored_articles(spark, log, {name: buckets[name] for name in touched if name in buckets})
    order = F.struct(*feeds.ORDER_COLUMNS)
    known = old.select("link", order.alias("known"))
    newer = new.join(known, "link", "left").where(F.col("known").isNull() | (order > F.col("known"))).drop("known")
    kept = old.join(newer.select("link"), "link", "left_anti")
    with_images = newer.join(feeds.usable_images(fetches), "image_url", "left")
    (kept.unionByName(with_images).withColumn("bucket", bucket)
     .write.mode("overwrite").partitionBy("bucket").parquet(log.path("articles", batch_id)))
    new.unpersist()
    return buckets | dict.fromkeys(touched, batch_id)


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, fetches: DataFrame,
                  log: BatchLog) -> None:
    if log.committed(batch_id):
        return
    previous = log.current()
    state = spark.read.parquet(log.path("state", previous)) if previous is not None else None
    buckets = log.notes(previous)["buckets"] if previous is not None else {}
    batch = batch.persist()
    # Without the bodies: the steps that compare validators read them several times.
    validators = _validators(batch, state).persist()
    # Written first, since one plain pass fills both caches; plans with several scans of an unfilled one read the source again.
    _last_validators(validators).write.mode("overwrite").parquet(log.path("state", batch_id))
    kept = _changed(validators).select("poll_id")
    polls = batch.join(kept, "poll_id", "left_semi")
    arts = feeds.validate_articles(
        feeds.normalize_articles(feeds.mapped_entries(polls), batch, fetches)).persist()
    (arts.where(~F.col("accepted"))
     .select("poll_id", "position", "link", "title", "source", "errors")
     .write.mode("overwrite").parquet(log.path("quarantine", batch_id)))
    valid = arts.where("accepted").select(*feeds.STORED_FIELDS, *feeds.ORDER_COLUMNS)
    buckets = merge_articles(spark, valid, batch_id, fetches, log, buckets)
    arts.unpersist()
    validators.unpersist()
    batch.unpersist()
    log.commit(batch_id, {"buckets": buckets})


def run_feed_stream(spark: SparkSession, source_dir: str, fetches: DataFrame, out: str,
                    glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                    schema=None) -> BatchLog:
    """Ingests every poll landed in `source_dir`; `out` holds checkpoint, snapshots and state."""
    log = BatchLog(out)
    stream = read_landing(spark, source_dir, glob, max_files_per_trigger, schema)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: process_batch(spark, df, bid, fetches, log))
             .option("checkpointLocation", os.path.join(out, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return log


def current_articles(spark: SparkSession, log: BatchLog) -> DataFrame:
    """The articles table as of the newest committed batch."""
    current = log.current()
    buckets = log.notes(current)["buckets"] if current is not None else {}
    return stored_articles(spark, log, buckets).select(*feeds.ARTICLE_COLUMNS)


def feed_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The feed ingestion stream over the polls table of `root`, run to completion."""
    fetches = read_table(spark, root, "image_fetches")
    log = run_feed_stream(spark, root, fetches, scratch_path(spark, "feed-stream"),
                          glob="feed_polls.parquet")
    return current_articles(spark, log)
