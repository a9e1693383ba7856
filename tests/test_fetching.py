"""Fetching through a transport that counts what it is asked."""

import os
import uuid

import pytest
from quarry.sources.fetching import fetch_urls
from table_checks import sf_dir


def test_each_url_is_asked_once_and_failures_stay(spark, tmp_out):
    def connect():
        def transport(url):
            open(os.path.join(tmp_out, f"{url}-{uuid.uuid4().hex}"), "w").close()
            if url == "down":
                raise TimeoutError
            return {"missing": (404, b"no"), "empty": (200, b""), "null": (200, None)}.get(url, (200, url.encode()))
        return transport

    urls = ["a", "b", "a", None, "", "down", "missing", "empty", "null", "a "] * 30
    found = fetch_urls(spark.createDataFrame([(url,) for url in urls], "url string"), connect)
    rows = {row.url: (row.status, row.usable, row.body and bytes(row.body)) for row in found.collect()}
    assert found.count() == len(rows) == 7 == len(os.listdir(tmp_out))
    assert rows == {"a": (200, True, b"a"), "b": (200, True, b"b"), "a ": (200, True, b"a "), "down": (None, False, None),
                    "missing": (404, False, None), "empty": (200, False, None), "null": (200, False, None)}
