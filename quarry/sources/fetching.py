"""Fetching what URLs point to, through any transport, each URL once.

Requests run in the tasks. Their answers are stored before anything reads them, so a second look
at the result asks no server again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package
from quarry.sources.tables import stored

#: Takes a URL, and any further columns by name, and returns status and body, or raises.
Transport = Callable[..., tuple[int | None, bytes | None]]

_BATCH_BYTES = 1 << 24


def fetch_urls(urls: DataFrame, connect: Callable[[], Transport], tasks: int | None = None,
               at_once: int = 8) -> DataFrame:
    """`(url, status, usable, body)` for every distinct URL in `urls`.

    `connect()` is called once per task and returns the transport. Columns of `urls` beside `url` are passed
    to it by name; rows with equal `url` must agree in them. `status` is NULL when the transport
    raised. `usable` means status 200 and a body with at least one byte; only then `body` is kept. NULL and
    '' are no URLs. URLs are spread over `tasks` tasks (by default as many as shuffles have), each with
    `at_once` requests under way. Only a task that is lost and run again repeats its requests.
    """
    spark = urls.sparkSession
    ship_package(spark)
    names = [name for name in urls.columns if name != "url"]

    def ask(transport: Transport, request: dict) -> tuple[str, int | None, bytes | None]:
        try:
            status, body = transport(request["url"], **{name: request[name] for name in names})
        except Exception:
            return request["url"], None, None
        return request["url"], status, bytes(body) if status == 200 and body else None

    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            columns = [list(column) for column in zip(*answers)]
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()),
                 pa.array([body is not None for body in columns[2]]), pa.array(columns[2], pa.binary())],
                names=["url", "status", "usable", "body"])

        transport, answers, held = connect(), [], 0
        with ThreadPoolExecutor(at_once) as pool:
            for requests in batches:
                rows = requests.to_pylist()
                for start in range(0, len(rows), 4 * at_once):  # so many answers wait in memory at most
                    for answer in pool.map(lambda row: ask(transport, row), rows[start:start + 4 * at_once]):
                        answers.append(answer)
                        held += len(answer[2] or b"") + len(answer[0])
                    if held > _BATCH_BYTES:
                        yield batch()
                        answers, held = [], 0
        if answers:
            yield batch()

    count = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = urls.where(F.col("url") != "").groupBy("url").agg(*(F.first(name).alias(name) for name in names)) \
        if names else urls.where(F.col("url") != "").distinct()
    return stored(distinct.repartition(count, "url")
                  .mapInArrow(stage, "url string, status int, usable boolean, body binary"), "answers")
