"""Members of many tar or zip archives as rows, one task per archive.

The archive listing is read with the `binaryFile` source without its content
column, so the JVM never loads archive bytes; each task opens its own archive
from shared storage and streams the members out in Arrow batches.
"""

from __future__ import annotations

import tarfile
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.session import ship_package
from quarry.sources.files import open_file

MEMBER_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("member", T.StringType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])

_ARROW = pa.schema([("archive", pa.string()), ("member", pa.string()),
                    ("length", pa.int64()), ("content", pa.binary())])


def _members(path: str, batch_rows: int = 256):
    name = path.rstrip("/").rsplit("/", 1)[-1]
    rows: list[tuple] = []

    def contents(file):
        if zipfile.is_zipfile(file):
            with zipfile.ZipFile(file) as zf:
                yield from ((info.filename, zf.read(info)) for info in zf.infolist() if not info.is_dir())
        else:
            file.seek(0)
            with tarfile.open(fileobj=file, mode="r:*") as tf:
                yield from ((info.name, tf.extractfile(info).read()) for info in tf if info.isreg())

    with open_file(path) as file:
        for member, data in contents(file):
            rows.append((name, member, len(data), data))
            if len(rows) >= batch_rows:
                yield rows
                rows = []
    if rows:
        yield rows


def read_archives(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """`(archive, member, length, content)` for every regular file in the matching archives."""
    ship_package(spark)
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
               .select("path"))
    n = max(1, listing.count())
    spread = listing.repartitionByRange(n, "path")

    def expand(batches):
        for batch in batches:
            for p in batch.column(0).to_pylist():
                for rows in _members(p):
                    cols = list(zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cols[0], pa.string()), pa.array(cols[1], pa.string()),
                         pa.array(cols[2], pa.int64()), pa.array(cols[3], pa.binary())],
                        schema=_ARROW)

    return spread.mapInArrow(expand, MEMBER_SCHEMA)
