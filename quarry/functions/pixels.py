"""Byte-level image columns.

Spark SQL has no way to read the bytes of a binary value as numbers, so these
helpers are Arrow UDFs: each works on whole Arrow batches with NumPy, never per
row in Python. Simple predicates on bytes stay JVM expressions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def binary_parts(a: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (len + 1) and the data bytes of an Arrow binary array, without copying."""
    if isinstance(a, pa.ChunkedArray):
        a = a.combine_chunks()
    bufs = a.buffers()
    width = np.int64 if pa.types.is_large_binary(a.type) else np.int32
    offsets = np.frombuffer(bufs[1], dtype=width)[a.offset:a.offset + len(a) + 1].astype(np.int64)
    data = (np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None
            else np.zeros(0, dtype=np.uint8))
    return offsets, data


def has_nonzero_byte(col: Column) -> Column:
    """True when the binary value has at least one byte that is not zero; NULL and empty are false."""
    n = F.octet_length(col)
    zeros = F.unhex(F.repeat(F.lit("00"), n))
    return F.coalesce((n > 0) & (col != zeros), F.lit(False))


def first_byte(col: Column) -> Column:
    """The first byte as an unsigned integer, NULL for NULL or empty values."""
    return F.conv(F.hex(F.substring(col, 1, 1)), 16, 10).cast("int")


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def unit_scaled(a: pa.Array) -> pa.Array:
    """Every byte as an unsigned value divided by 255.0, in stored order."""
    offsets, data = binary_parts(a)
    values = data[offsets[0]:offsets[-1]].astype(np.float64) / 255.0
    return pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()),
                                    pa.array(values), mask=a.is_null())


def fixed_records(a: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Non-NULL values of a binary array as rows of an (m, size) byte matrix, plus the NULL mask."""
    offsets, data = binary_parts(a)
    nulls = np.asarray(a.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    lengths = np.diff(offsets)
    if np.any(lengths[~nulls] != size):
        raise ValueError(f"every record must hold exactly {size} bytes")
    if offsets[-1] - offsets[0] == size * (len(nulls) - nulls.sum()):  # nothing lies between the records
        return data[offsets[0]:offsets[-1]].reshape(-1, size), nulls
    starts = offsets[:-1][~nulls]
    matrix = data[starts[:, None] + np.arange(size)[None, :]] if starts.size else \
        np.zeros((0, size), dtype=np.uint8)
    return matrix, nulls


def records_to_binary(matrix: np.ndarray, nulls: np.ndarray) -> pa.Array:
    """Inverse of `fixed_records`: one binary value per row, NULL where `nulls` is set."""
    size = matrix.shape[1] if matrix.ndim == 2 else 0
    lengths = np.where(nulls, 0, size)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    validity = pa.py_buffer(np.packbits(~nulls, bitorder="little").tobytes())
    return pa.Array.from_buffers(pa.binary(), len(nulls),
                                 [validity, pa.py_buffer(offsets.tobytes()),
                                  pa.py_buffer(np.ascontiguousarray(matrix).tobytes())],
                                 null_count=int(nulls.sum()))


def _permute_records(a: pa.Array, perm: np.ndarray) -> pa.Array:
    matrix, nulls = fixed_records(a, perm.size)
    return records_to_binary(matrix[:, perm], nulls)


def planar_to_interleaved_index(channels: int, height: int, width: int) -> np.ndarray:
    """out[(y*w + x)*c + k] = in[k*h*w + y*w + x], as a gather index."""
    k = np.arange(channels)
    yx = np.arange(height * width)
    return (k[None, :] * height * width + yx[:, None]).reshape(-1)


def planar_to_interleaved(col: Column, channels: int = 3, height: int = 32,
                          width: int = 32) -> Column:
    """Channel-first records to channel-last bytes; each record must be c*h*w bytes."""
    perm = planar_to_interleaved_index(channels, height, width)

    @F.arrow_udf(T.BinaryType())
    def convert(a: pa.Array) -> pa.Array:
        return _permute_records(a, perm)

    return convert(col)
