"""RSS ingestion: change detection, item parsing, normalisation, validation and upserts.

Polls are `(poll_id, feed_url, fetched_at, status, etag, last_modified, body)`.
The articles table is keyed by `link`; a new state of the table is always a new
snapshot (the previous one is never overwritten in place).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.markup import entry_texts, feed_items
from quarry.functions.ordering import previous_in_order
from quarry.session import ship_package

ARTICLE_COLUMNS = ["link", "title", "summary", "image_url", "pub_date", "source", "image"]
STORED_FIELDS = [name for name in ARTICLE_COLUMNS if name != "image"]
ORDER_COLUMNS = ["fetched_at", "poll_id", "position"]
#: Where an article's fields are in a feed's entries.
FIELD_PATHS = {"title": "title", "link": "link", "summary": "summary", "pub_date_text": "published",
               "image_url": "image_urls/0"}
REQUIRED_FIELDS = ("title", "link", "image", "pub_date", "source")


def poll_token(etag: Column, last_modified: Column) -> Column:
    """The validator: ETag if present, else Last-Modified (possibly NULL)."""
    return F.coalesce(etag, last_modified)


def changed_polls(polls: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Status-200 polls whose validator differs from the feed's last processed poll.

    A poll is kept when its token is NULL, when it is the feed's first status-200
    poll, or when its token differs from the previous status-200 poll's token
    (which is always the last kept token, since a skipped poll repeats it).
    Other statuses neither appear nor advance the state.
    """
    ok = (polls.where(F.col("status") == 200)
          .select("poll_id", "feed_url", "fetched_at",
                  poll_token(F.col("etag"), F.col("last_modified")).alias("token")))
    with_prev = previous_in_order(ok, ["feed_url"], "fetched_at", ["poll_id"], ["token"],
                                  bucket_seconds=bucket_seconds)
    keep = (F.col("prev").isNull() | F.col("token").isNull()
            | ~F.col("token").eqNullSafe(F.col("prev.token")))
    return with_prev.where(keep).select("poll_id", "feed_url", "fetched_at", "token")


def feed_entries(polls: DataFrame) -> DataFrame:
    """One row per <item> of every status-200 poll with a well-formed RSS body."""
    ship_package(polls.sparkSession)
    ok = polls.where(F.col("status") == 200)
    return ok.select("poll_id", F.inline(feed_items(F.col("body"))))


def parse_pub_date(text: Column, fallback: Column) -> Column:
    """RFC 822 date without its weekday, numeric offset or GMT, as a UTC timestamp.

    Missing or unparsable text gives `fallback` (the poll's fetch time), so reruns agree.
    """
    body = F.trim(F.regexp_replace(text, r"^\s*[A-Za-z]{3},\s*", ""))
    zoned = F.regexp_replace(body, r"\s+GMT$", " +0000")
    parsed = F.try_to_timestamp(zoned, F.lit("d MMM yyyy HH:mm:ss Z"))
    return F.coalesce(parsed, fallback)


def entry_values(polls: DataFrame, paths: Sequence[str]) -> DataFrame:
    """`(poll_id, position, path, value)`: the text at every path of every entry, NULL where there is none.

    A new provider needs other paths, not other code; see `markup.extract_path` for what a path may say.
    """
    ship_package(polls.sparkSession)
    ok = polls.where(F.col("status") == 200)
    entries = ok.select("poll_id", F.inline(entry_texts(F.col("body"), list(paths))))
    named = F.arrays_zip(F.lit(list(paths)).alias("path"), F.col("texts").alias("value"))
    return entries.select("poll_id", "position", F.inline(named))


def mapped_entries(polls: DataFrame, fields: Mapping[str, str] = FIELD_PATHS) -> DataFrame:
    """`(poll_id, position, ...)` with one column per field, read from the path that `fields` gives it."""
    ship_package(polls.sparkSession)
    ok = polls.where(F.col("status") == 200)
    entries = ok.select("poll_id", F.inline(entry_texts(F.col("body"), list(fields.values()))))
    return entries.select("poll_id", "position", *(F.get("texts", i).alias(name) for i, name in enumerate(fields)))


def usable_images(fetches: DataFrame) -> DataFrame:
    """Fetched images that can be shown: `(image_url, image)`."""
    return (fetches.where((F.col("status") == 200) & (F.octet_length("body") > 0))
            .select(F.col("url").alias("image_url"), F.col("body").alias("image")))


def normalize_articles(entries: DataFrame, polls: DataFrame, fetches: DataFrame) -> DataFrame:
    """Mapped feed entries as articles, with `has_image` telling whether the image was fetched.

    Keeps `poll_id`, `fetched_at` and `position` for processing order. The image itself joins the
    articles that are kept, with `attach_images`.
    """
    meta = polls.select("poll_id", "feed_url", "fetched_at")
    fetched = usable_images(fetches).select("image_url", F.lit(True).alias("_fetched"))
    arts = (entries.join(meta, "poll_id")
            .select("poll_id", "fetched_at", "position", "title", "link", "summary", "image_url",
                    parse_pub_date(F.col("pub_date_text"), F.col("fetched_at")).alias("pub_date"),
                    F.col("feed_url").alias("source")))
    return arts.join(fetched, "image_url", "left").withColumn("has_image", F.col("_fetched").isNotNull()).drop("_fetched")


def validate_articles(articles: DataFrame) -> DataFrame:
    """Adds `errors` (the required fields that are missing, in a fixed order) and `accepted`."""
    missing = {field: F.col(field).isNull() for field in REQUIRED_FIELDS if field != "image"} | {"image": ~F.col("has_image")}
    checks = [F.when(missing[field], F.lit(field)) for field in REQUIRED_FIELDS]
    return (articles.withColumn("errors", F.array_compact(F.array(*checks)))
            .withColumn("accepted", F.size("errors") == 0))


def latest_by_link(articles: DataFrame) -> DataFrame:
    """The last article of every link, in the order of poll fetch time, poll id and item position.

    `max_by` is a partial aggregate, so a link repeated in many polls is reduced before the shuffle.
    """
    fields = [name for name in articles.columns if name != "link"]
    return (articles.groupBy("link").agg(F.max_by(F.struct(*fields), F.struct(*ORDER_COLUMNS)).alias("a"))
            .select("link", "a.*"))


def attach_images(articles: DataFrame, fetches: DataFrame) -> DataFrame:
    """The stored columns of articles, each with the bytes of its image."""
    return articles.drop("image").join(usable_images(fetches), "image_url", "left").select(*ARTICLE_COLUMNS)


def upsert_by_link(target: DataFrame | None, batch: DataFrame, fetches: DataFrame) -> DataFrame:
    """The new table state: the last valid article per link replaces every field.

    Links absent from the batch keep their current row.
    """
    latest = latest_by_link(batch.where("accepted").select(*STORED_FIELDS, *ORDER_COLUMNS))
    new = attach_images(latest, fetches)
    if target is None:
        return new
    return target.select(*ARTICLE_COLUMNS).join(latest.select("link"), "link", "left_anti").unionByName(new)


def wording_history(articles: DataFrame) -> DataFrame:
    """Every wording an article has had: `(link, version, title, summary, valid_from, valid_to)`.

    Takes accepted articles of all polls. A new title or summary starts a version, also when it returns
    to an earlier one; of several articles with one link in a poll only the last counts. The
    latest version has no `valid_to`.
    """
    per_poll = articles.groupBy("link", "fetched_at", "poll_id").agg(
        F.max_by(F.struct("title", "summary"), "position").alias("wording"))
    changes = previous_in_order(per_poll, ["link"], "fetched_at", ["poll_id"], ["wording"]).where(
        F.col("prev").isNull() | ~F.col("wording").eqNullSafe(F.col("prev.wording")))
    order = Window.partitionBy("link").orderBy("fetched_at", "poll_id")
    return changes.select("link", F.row_number().over(order).alias("version"), "wording.title", "wording.summary",
                          F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(order).alias("valid_to"))


def ingest_counts(batch: DataFrame, target: DataFrame | None) -> DataFrame:
    """Per poll: articles processed and links newly inserted (an update is not an insert)."""
    processed = batch.groupBy("poll_id").agg(F.count(F.lit(1)).alias("processed"))
    valid = batch.where(F.col("accepted"))
    first = valid.groupBy("link").agg(F.min_by("poll_id", F.struct("fetched_at", "poll_id",
                                                                   "position")).alias("poll_id"))
    if target is not None:
        first = first.join(target.select("link"), "link", "left_anti")
    inserted = first.groupBy("poll_id").agg(F.count(F.lit(1)).alias("inserted"))
    return (processed.join(inserted, "poll_id", "left")
            .select("poll_id", "processed", F.coalesce("inserted", F.lit(0)).alias("inserted")))


DISPLAY_DEFAULTS = {"title": "Untitled", "summary": "No summary available", "link": "#",
                    "image_url": "#", "source": "#"}


def front_page(articles: DataFrame, n: int = 100) -> DataFrame:
    """The newest `n` articles (ties by link) with display defaults; rank 1 is the newest.

    `orderBy().limit()` plans as a top-k that keeps at most `n` rows per task.
    """
    top = articles.orderBy(F.desc_nulls_last("pub_date"), F.asc("link")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc_nulls_last("pub_date"), F.asc("link"))).cast("int"))
    return ranked.select("rank", *[F.coalesce(F.col(c), F.lit(DISPLAY_DEFAULTS[c])).alias(c)
                                   for c in ("link", "title", "summary", "image_url", "source")],
                         "pub_date")
