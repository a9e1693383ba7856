import datetime as dt
import os
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from table_checks import sf_dir
from quarry.operators import feeds
from quarry.plans import feeds as feed_jobs

SF = ["sf0.01", "odd"]


def _rows(sf, name):
    return pq.read_table(f"{sf_dir(sf)}/{name}.parquet").to_pylist()


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _root(url):
    return re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", url).group(1) + "/"


# Made-up pages: an unclosed article, a card without a figure, entities and markup in the
# headline anchor, a time without datetime, and link text with a trailing space.
PAGE = ("<html><body>"
        "<article><figure><img src='/a=w280-h168'></figure><a href='x'>Read</a>"
        "<a>Tom &amp; <b>Jerry</b></a><time datetime='2025-01-01T00:00:00Z'>now</time></article>"
        "<article><img src='/b'><a>No figure</a><time datetime='t'></time></article>"
        "<article><figure></figure><img src='/c'><a>Bad time</a><time>no attr</time></article>"
        "<article><figure><img src='/d'></figure><a>Unclosed</a><time datetime='t2'></time>"
        "<p>trailing</p>")
HOME = ("<nav><a href='./a'>Top stories </a><a href='./b'>TOP <span>Stories</span></a>"
        "<a href='./c'>Hot topics</a></nav>")


def _et_items(body):
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return []
    channel = root.find("channel") if root.tag == "rss" else None
    if channel is None:
        return []
    ns = {}
    for _, (prefix, uri) in ET.iterparse(__import__("io").BytesIO(body.encode()), events=("start-ns",)):
        ns.setdefault(prefix, uri)
    out = []
    for i, item in enumerate(channel.findall("item")):
        def text(n):
            e = item.find(n)
            return None if e is None else "".join(e.itertext())
        media = "{%s}content" % ns.get("media")
        out.append((i, text("title"), text("link"), text("description"), text("pubDate"),
                    [c.get("url") for c in item if c.tag == media and c.get("url") is not None]))
    return out


@pytest.mark.parametrize("sf", SF)
def test_feed_entries_match_brute_force(spark, sf):
    exp = {}
    for p in _rows(sf, "feed_polls"):
        if p["status"] == 200 and p["body"] is not None:
            for item in _et_items(p["body"]):
                exp[(p["poll_id"], item[0])] = item[1:]
    got = {(r.poll_id, r.position): (r.title, r.link, r.description, r.pub_date_text, r.image_urls)
           for r in feed_jobs.feed_entries(spark, sf_dir(sf)).collect()}
    assert got == exp


def _expected_changed(sf):
    polls = [p for p in _rows(sf, "feed_polls") if p["status"] == 200]
    polls.sort(key=lambda p: (p["feed_url"], p["fetched_at"], p["poll_id"]))
    kept, last = {}, {}
    for p in polls:
        token = p["etag"] if p["etag"] is not None else p["last_modified"]
        f = p["feed_url"]
        if token is None or f not in last or token != last[f]:
            kept[p["poll_id"]] = (f, _utc(p["fetched_at"]), token)
            last[f] = token
    return kept


@pytest.mark.parametrize("sf", SF)
def test_changed_polls_match_replay(spark, sf):
    got = {r.poll_id: (r.feed_url, r.fetched_at, r.token)
           for r in feed_jobs.changed_polls(spark, sf_dir(sf)).collect()}
    assert got == _expected_changed(sf)


def test_changed_polls_across_buckets(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [(i, "f", base + dt.timedelta(days=3 * i), 200, tok, None, None)
            for i, tok in enumerate(["a", "a", None, "a", "b", "b"])]
    rows.append((9, "f", base + dt.timedelta(days=1), 503, "z", None, None))
    df = spark.createDataFrame(rows, "poll_id long, feed_url string, fetched_at timestamp, "
                                     "status int, etag string, last_modified string, body string")
    kept = sorted(r.poll_id for r in feeds.changed_polls(df, bucket_seconds=3600).collect())
    assert kept == [0, 2, 3, 4]


def _pub(text, fallback):
    if text is None:
        return fallback
    s = re.sub(r"^\s*[A-Za-z]{3},\s*", "", text).strip()
    s = re.sub(r"\s+(GMT|UT|UTC|Z)$", " +0000", s)
    try:
        return _utc(dt.datetime.strptime(s, "%d %b %Y %H:%M:%S %z"))
    except ValueError:
        return fallback


@pytest.mark.parametrize("sf", SF)
def test_ingest_upsert_and_front_page_match_replay(spark, sf):
    kept = _expected_changed(sf)
    polls = {p["poll_id"]: p for p in _rows(sf, "feed_polls")}
    images = {f["url"]: f["body"] for f in _rows(sf, "image_fetches")
              if f["status"] == 200 and f["body"]}
    order = sorted(kept, key=lambda pid: (kept[pid][1], pid))
    table, validation = {}, {}
    for pid in order:
        p = polls[pid]
        for item in _et_items(p["body"]) if p["body"] else []:
            pos, title, link, desc, pub, urls = item
            image_url = urls[0] if urls else None
            art = {"link": link, "title": title, "summary": desc, "image_url": image_url,
                   "pub_date": _pub(pub, _utc(p["fetched_at"])), "source": p["feed_url"],
                   "image": images.get(image_url)}
            errors = [f for f in ("title", "link", "image", "pub_date", "source") if art[f] is None]
            validation[(pid, pos)] = (link, not errors, errors)
            if not errors:
                table[link] = art
    got_v = {(r.poll_id, r.position): (r.link, r.accepted, r.errors)
             for r in feed_jobs.article_validation(spark, sf_dir(sf)).collect()}
    assert got_v == validation
    got = {r.link: r.asDict() for r in feed_jobs.feed_ingest_upsert(spark, sf_dir(sf)).collect()}
    assert got.keys() == table.keys()
    for link, art in table.items():
        g = got[link]
        g["image"] = bytes(g["image"]) if g["image"] is not None else None
        assert g == art
    top = sorted(table.values(), key=lambda a: (-a["pub_date"].timestamp(), a["link"]))[:100]
    front = sorted(feed_jobs.news_front_page(spark, sf_dir(sf)).collect(), key=lambda r: r.rank)
    assert [r.link for r in front] == [a["link"] for a in top]
    assert [r.rank for r in front] == list(range(1, len(top) + 1))


def test_publish_snapshots_and_quarantine(spark, tmp_out):
    root = sf_dir("sf0.01")
    first = feed_jobs.ingest_and_publish(spark, root, tmp_out, "v1")
    second = feed_jobs.ingest_and_publish(spark, root, tmp_out, "v2")
    a = sorted(map(tuple, spark.read.parquet(first).drop("image").collect()))
    b = sorted(map(tuple, spark.read.parquet(second).drop("image").collect()))
    assert a == b
    counts = spark.read.parquet(f"{tmp_out}/counts/v2").collect()
    assert sum(r.inserted for r in counts) == 0
    with pytest.raises(Exception):
        feed_jobs.ingest_and_publish(spark, root, tmp_out, "v2")


@pytest.mark.parametrize("sf", SF)
def test_article_history_matches_replay(spark, sf):
    articles = feed_jobs.validated_articles(spark, sf_dir(sf)).where("accepted").collect()
    last = {}
    for a in sorted(articles, key=lambda a: (a.fetched_at, a.poll_id, a.position)):
        last[a.link, a.fetched_at, a.poll_id] = (a.title, a.summary)
    versions = {}
    for (link, when, _), wording in last.items():
        known = versions.setdefault(link, [])
        if not known or known[-1][:2] != wording:
            known.append((*wording, when))
    expected = {(link, i + 1): (*version, known[i + 1][2] if i + 1 < len(known) else None)
                for link, known in versions.items() for i, version in enumerate(known)}
    found = {(r.link, r.version): (r.title, r.summary, r.valid_from, r.valid_to)
             for r in feed_jobs.article_history(spark, sf_dir(sf)).collect()}
    assert found == expected
    latest = {link: known[-1][:2] for link, known in versions.items()}
    assert latest == {r.link: (r.title, r.summary) for r in feed_jobs.feed_ingest_upsert(spark, sf_dir(sf)).collect()}
