"""Big-endian IDX image and label files, read in parallel ranged chunks.

An image file is a 16-byte header (magic 2051, count, rows, cols) followed by
count x rows x cols unsigned bytes; a label file is an 8-byte header (magic
2049, count) followed by one byte per sample. Only the headers are read on the
driver. Each task reads one index range from both files, so images and labels are
paired by position without a join. Paths may be storage URLs; every executor must see them.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.session import ship_package
from quarry.sources.files import open_file

IMAGE_MAGIC = 2051
LABEL_MAGIC = 2049

IDX_SCHEMA = T.StructType([
    T.StructField("idx", T.LongType(), False),
    T.StructField("label", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
])


def read_idx_headers(images_path: str, labels_path: str) -> tuple[int, int, int]:
    """Validates both headers and file sizes; returns (count, rows, cols)."""
    with open_file(images_path) as f:
        magic, n, rows, cols = struct.unpack(">IIII", f.read(16))
        image_bytes = f.size()
    if magic != IMAGE_MAGIC:
        raise ValueError(f"bad image magic {magic}")
    with open_file(labels_path) as f:
        lmagic, ln = struct.unpack(">II", f.read(8))
        label_bytes = f.size()
    if lmagic != LABEL_MAGIC:
        raise ValueError(f"bad label magic {lmagic}")
    if n != ln:
        raise ValueError(f"image count {n} differs from label count {ln}")
    if image_bytes != 16 + n * rows * cols:
        raise ValueError("image file size does not match its header")
    if label_bytes != 8 + n:
        raise ValueError("label file size does not match its header")
    return n, rows, cols


def read_idx(spark: SparkSession, images_path: str | Sequence[str], labels_path: str | Sequence[str],
             chunk: int = 4096) -> DataFrame:
    """One row per sample: `(idx, label, pixels)`, `pixels` holding rows x cols bytes.

    Several pairs of files, given as lists in order, are read as if they were one.
    """
    ship_package(spark)
    pairs = list(zip([images_path], [labels_path])) if isinstance(images_path, str) else list(zip(images_path, labels_path, strict=True))
    chunks, first = [], 0
    for images, labels in pairs:
        n, rows, cols = read_idx_headers(images, labels)
        chunks += [(images, labels, first + start, start, min(chunk, n - start), rows * cols) for start in range(0, n, chunk)]
        first += n
    parts = spark.createDataFrame(chunks, "images string, labels string, idx long, start long, n long, size long")

    def read_chunks(batches):
        for part in (row for batch in batches for row in batch.to_pylist()):
            start, count, size = part["start"], part["n"], part["size"]
            with open_file(part["images"]) as f:
                f.seek(16 + start * size)
                pixels = f.read(count * size)
            with open_file(part["labels"]) as f:
                f.seek(8 + start)
                labels = np.frombuffer(f.read(count), dtype=np.uint8)
            if len(pixels) != count * size or labels.size != count:
                raise ValueError("file shorter than its header states")
            offsets = np.arange(count + 1, dtype=np.int32) * size
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(part["idx"], part["idx"] + count, dtype=np.int64)), pa.array(labels.astype(np.int32)),
                 pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer(offsets.astype(np.int32).tobytes()),
                                                            pa.py_buffer(pixels)])],
                schema=pa.schema([("idx", pa.int64(), False), ("label", pa.int32()), ("pixels", pa.binary())]))

    return parts.repartition(max(1, len(chunks))).mapInArrow(read_chunks, IDX_SCHEMA)
