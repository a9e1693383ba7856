import datetime as dt
import importlib
import math
import os

import pytest
from pyspark.sql import functions as F

from table_checks import sf_dir
from quarry.operators import metrics
from quarry.streaming import metrics as metric_stream

FIVE = 5_000_000
MINUTE = 60_000_000


def _expected_rates(spark, root):
    snaps = spark.read.parquet(f"{root}/host_snapshots.parquet")
    rows = (metrics.capture_samples(snaps)
            .where(F.col("metric").isin("io_read_bytes", "io_write_bytes"))
            .select("host", F.unix_micros("ts").alias("t"), "metric", "labels", "value").collect())
    series = {}
    for r in rows:
        device = r.labels[len('device="'):-1]
        series.setdefault((r.host, device, r.metric), []).append((r.t, r.value))
    out = {}
    for key, pts in series.items():
        pts.sort()
        ends = set()
        for t, _ in pts:
            e = -(-t // FIVE) * FIVE
            while e < t + MINUTE:
                ends.add(e)
                e += FIVE
        for e in ends:
            inside = [(t, v) for t, v in pts if e - MINUTE < t <= e]
            if len(inside) < 2:
                continue
            inc = sum((b - a) if b >= a else b for (_, a), (_, b) in zip(inside, inside[1:]))
            out[(e, *key)] = inc / ((inside[-1][0] - inside[0][0]) / 1e6)
    return out


def _got(df):
    return {(int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000), r.host, r.device,
             r.metric): r.rate for r in df.collect()}


def _assert_rates(got, exp):
    assert got.keys() == exp.keys()
    for k, v in exp.items():
        assert math.isclose(got[k], v, rel_tol=1e-9)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rate_stream_matches_brute_force(spark, sf):
    root = sf_dir(sf)
    _assert_rates(_got(metric_stream.host_metrics_stream(spark, root)), _expected_rates(spark, root))


def test_rate_stream_in_batches_with_restart(spark, tmp_out):
    root = sf_dir("sf0.01")
    snaps = spark.read.parquet(f"{root}/host_snapshots.parquet")
    ordered = snaps.orderBy("ts").collect()
    schema = snaps.schema
    land, out = os.path.join(tmp_out, "land"), os.path.join(tmp_out, "out")
    thirds = [ordered[: len(ordered) // 3], ordered[len(ordered) // 3: 2 * len(ordered) // 3],
              ordered[2 * len(ordered) // 3:]]
    for i, part in enumerate(thirds[:2]):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(land, f"part{i}"))
    flat = os.path.join(tmp_out, "flat")
    os.makedirs(flat)
    for i in range(2):
        src = os.path.join(land, f"part{i}")
        name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.link(os.path.join(src, name), os.path.join(flat, f"captures-{i}.parquet"))
    metric_stream.run_rate_stream(spark, flat, out, max_files_per_trigger=1, schema=schema)
    spark.createDataFrame(thirds[2], schema).coalesce(1).write.parquet(os.path.join(land, "part2"))
    src = os.path.join(land, "part2")
    name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.link(os.path.join(src, name), os.path.join(flat, "captures-2.parquet"))
    metric_stream.run_rate_stream(spark, flat, out, max_files_per_trigger=1, schema=schema)
    assert len(os.listdir(os.path.join(out, "updates"))) >= 3
    _assert_rates(_got(metric_stream.final_rates(spark, out)), _expected_rates(spark, root))


def _land(spark, df, order_col, folder, parts):
    """Writes `df` as `parts` Parquet files in `order_col` order, named so they sort."""
    rows = df.orderBy(order_col).collect()
    os.makedirs(folder, exist_ok=True)
    size = -(-len(rows) // parts)
    names = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        tmp = os.path.join(folder, f".tmp{i}")
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        names.append(os.path.join(folder, f"part-{i:03d}.parquet"))
        os.rename(os.path.join(tmp, src), names[-1])
    return names


def test_feed_stream_equals_batch_across_cuts_and_restart(spark, tmp_out):
    from quarry.plans import feeds as feed_jobs
    from quarry.streaming import feeds as feed_stream
    root = sf_dir("sf0.01")
    polls = spark.read.parquet(f"{root}/feed_polls.parquet")
    fetches = spark.read.parquet(f"{root}/image_fetches.parquet")
    land, out = os.path.join(tmp_out, "land"), os.path.join(tmp_out, "out")
    _land(spark, polls, "fetched_at", land, 4)
    hidden = os.path.join(land, "part-003.parquet")
    os.rename(hidden, hidden + ".later")
    feed_stream.run_feed_stream(spark, land, fetches, out, max_files_per_trigger=1, schema=polls.schema)
    os.rename(hidden + ".later", hidden)
    log = feed_stream.run_feed_stream(spark, land, fetches, out, max_files_per_trigger=1,
                                      schema=polls.schema)
    before = sorted(map(tuple, feed_stream.current_articles(spark, log).drop("image").collect()))
    last = log.current()
    batch = spark.read.parquet(hidden)
    feed_stream.process_batch(spark, batch, last, fetches, log)
    after = sorted(map(tuple, feed_stream.current_articles(spark, log).drop("image").collect()))
    expected = sorted(map(tuple, feed_jobs.feed_ingest_upsert(spark, root).drop("image").collect()))
    assert before == after == expected
    assert last >= 3


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_fleet_positions_match_sql(spark, sf):
    from table_checks import assert_matches_sql
    from quarry.streaming import transit
    assert_matches_sql(transit.live_fleet_positions(spark, sf_dir(sf)), sf_dir(sf), transit.LIVE_FLEET_POSITIONS_SQL)


def test_fleet_positions_across_cuts_and_restart(spark, tmp_out):
    from quarry.streaming import transit
    reports = spark.read.parquet(f"{sf_dir('sf0.001')}/bus_positions.parquet")
    land, out = os.path.join(tmp_out, "land"), os.path.join(tmp_out, "out")
    names = _land(spark, reports, "longitude", land, 4)  # far from the order of time
    os.rename(names[3], names[3] + ".later")
    transit.run_position_stream(spark, land, out, max_files_per_trigger=1)
    early = transit.current_positions(spark, out).count()
    os.rename(names[3] + ".later", names[3])
    transit.run_position_stream(spark, land, out, max_files_per_trigger=1)
    found = sorted(map(tuple, transit.current_positions(spark, out).collect()))
    expected = transit.latest_reports(reports).select("vehicle_id", "report.*").collect()
    assert 0 < early <= len(found) and found == sorted(map(tuple, expected))


def test_a_batch_rewrites_only_the_buckets_of_its_links(spark, tmp_out):
    from quarry.streaming import feeds as feed_stream
    from quarry.streaming.commits import BatchLog
    log = BatchLog(f"file://{tmp_out}")
    fetches = spark.createDataFrame([("u", 200, b"image")], "url string, status int, body binary")
    columns = "link string, title string, summary string, image_url string, pub_date timestamp, source string, " \
              "fetched_at timestamp, poll_id long, position int"
    when = dt.datetime(2025, 1, 1)

    def articles(links, title, hour):
        rows = [(link, title, None, "u", when, "s", when + dt.timedelta(hours=hour), hour, 0) for link in links]
        return spark.createDataFrame(rows, columns)

    first = feed_stream.merge_articles(spark, articles([f"l{i}" for i in range(500)], "old", 5), 0, fetches, log, {})
    second = feed_stream.merge_articles(spark, articles(["l7"], "new", 6), 1, fetches, log, first)
    third = feed_stream.merge_articles(spark, articles(["l8", "l7"], "late", 4), 2, fetches, log, second)
    assert len(first) == feed_stream.BUCKETS and list(second.values()).count(1) == 1
    assert len(os.listdir(f"{tmp_out}/articles/batch_id=1")) == 1 + len({"_SUCCESS", "._SUCCESS.crc"})
    rows = {row.link: row for row in feed_stream.stored_articles(spark, log, third).collect()}
    assert len(rows) == 500 and rows["l7"].title == "new" and rows["l8"].title == "old"
    assert {bytes(row.image) for row in rows.values()} == {b"image"}


def test_a_first_batch_joins_no_stored_articles(spark):
    from quarry.streaming import feeds as feed_stream
    stored = feed_stream.stored_articles(spark, None, {})
    joined = spark.range(3).selectExpr("string(id) AS link").join(stored, "link", "left")
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()
    assert joined.count() == 3 and stored.count() == 0


def test_validators_without_poll_bodies_find_the_changed_polls(spark):
    from quarry.streaming import feeds as feed_stream
    hour = lambda n: dt.datetime(2025, 1, 1, n)
    state = spark.createDataFrame([(1, "a", hour(1), "x"), (2, "b", hour(1), None)],
                                  "poll_id long, feed_url string, fetched_at timestamp, token string")
    polls = spark.createDataFrame(
        [(3, "a", hour(2), 200, "x", None, "body"), (4, "a", hour(3), 200, None, "y", None), (5, "a", hour(4), 304, "z", None, None),
         (6, "b", hour(2), 200, None, None, ""), (7, "c", hour(2), 200, "x", "y", "body"), (8, "c", hour(3), 200, "x", None, "body")],
        "poll_id long, feed_url string, fetched_at timestamp, status int, etag string, last_modified string, body string")
    validators = feed_stream._validators(polls, state)
    assert "body" not in validators.columns
    assert sorted(r.poll_id for r in feed_stream._changed(validators).collect()) == [4, 6, 7]
    last = feed_stream._last_validators(validators).collect()
    assert sorted((r.feed_url, r.poll_id, r.token) for r in last) == [("a", 4, "y"), ("b", 6, None), ("c", 8, "x")]


def test_feed_batches_with_odd_polls(spark, tmp_out):
    from quarry.streaming import feeds as feed_stream
    from quarry.streaming.commits import BatchLog
    hour = lambda n: dt.datetime(2025, 1, 1, n)
    log = BatchLog(f"file://{tmp_out}")
    fetches = spark.createDataFrame([("u", 200, b"image"), (None, 200, b"x")], "url string, status int, body binary")

    def feed(link, title):  # made up for this test
        return (f"<rss xmlns:media='m'><channel><item><title>{title}</title><link>{link}</link>"
                "<media:content url='u'/></item></channel></rss>")

    def run(batch_id, polls):
        schema = "poll_id long, feed_url string, fetched_at timestamp, status int, etag string, last_modified string, body string"
        feed_stream.process_batch(spark, spark.createDataFrame(polls, schema), batch_id, fetches, log)
        state = spark.read.parquet(log.path("state", batch_id)).collect()
        quarantined = spark.read.parquet(log.path("quarantine", batch_id)).collect()
        return (sorted((r.link, r.title) for r in feed_stream.current_articles(spark, log).collect()),
                sorted((r.feed_url or "", r.poll_id, r.token) for r in state),
                sorted((r.poll_id, r.link) for r in quarantined))

    first = run(0, [(1, "a", hour(1), 200, "x", None, feed("l1", "one"))] * 2 + [
        (2, None, hour(1), 200, "x", None, feed("l2", "no source")), (3, "b", hour(1), 200, None, None, None),
        (4, "c", hour(1), None, "x", None, feed("l4", "no status"))])
    assert first == ([("l1", "one")], [("", 2, "x"), ("a", 1, "x"), ("b", 3, None)], [(2, "l2")])
    assert run(1, []) == (first[0], first[1], [])
    later = run(2, [(5, "a", hour(2), 200, "x", None, feed("l1", "not changed")), (6, "a", hour(3), 200, "y", None, feed("l1", "two"))])
    assert later == ([("l1", "two")], [("", 2, "x"), ("a", 6, "y"), ("b", 3, None)], [])


@pytest.mark.parametrize("cut", [1, 2, 3, 4])
def test_the_earlier_home_page_gets_a_shared_story(spark, tmp_out, cut):
    """Made-up pages: two home pages share a story, and the later one's section page is fetched first."""
    from quarry.streaming import news as news_stream
    from quarry.streaming.commits import BatchLog
    home = "<a href='./{}'>top stories</a>"
    story = ("<article><figure><img src='.image'></figure><a>One story</a><time datetime='t'></time></article>")
    start = dt.datetime(2025, 1, 1)
    pages = [(1, "https://a.example/", 0, home.format("s")), (2, "https://b.example/", 100, home.format("s")),
             (4, "https://b.example/s", 105, story), (3, "https://a.example/s", 200, story)]
    rows = [(i, url, start + dt.timedelta(seconds=after), 200, html) for i, url, after, html in pages]
    fetches = spark.createDataFrame([(f"https://{site}.example/image", 200, b"x") for site in "ab"],
                                    "url string, status int, body binary")
    log = BatchLog(tmp_out)
    for batch_id, part in enumerate((rows[:cut], rows[cut:])):
        batch = spark.createDataFrame(part, "snapshot_id long, url string, fetched_at timestamp, status int, html string")
        news_stream.process_batch(spark, batch, batch_id, fetches, log)
    assert sorted(map(tuple, news_stream.stream_counts(spark, log, fetches).collect())) == [(1, 1, 1), (2, 1, 0)]


FOLDER_STREAMS = {
    "feeds.feed_stream_upsert": ("feed_polls", "image_fetches"),
    "metrics.host_metrics_stream": ("host_snapshots",),
    "transit.live_fleet_positions": ("bus_positions",),
    "news.news_hourly_stream": ("news_snapshots", "image_fetches"),
}


@pytest.mark.parametrize("job", FOLDER_STREAMS)
def test_a_streamed_table_may_be_a_folder_of_files(spark, tmp_out, job):
    module, name = job.split(".")
    run = getattr(importlib.import_module(f"quarry.streaming.{module}"), name)
    for table in FOLDER_STREAMS[job]:
        spark.read.parquet(f"{sf_dir('sf0.001')}/{table}.parquet").repartition(3).write.parquet(f"{tmp_out}/{table}.parquet")
    found, expected = (sorted(map(repr, run(spark, root).collect())) for root in (tmp_out, sf_dir("sf0.001")))
    assert found == expected and found
