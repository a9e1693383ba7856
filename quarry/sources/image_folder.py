"""Labelled image folders: every `<class>/<file>.png` under a root, decoded to RGB.

The folder name is the class. Files are listed and read by the `binaryFile`
source, so the listing and the reads are spread over the executors; each Arrow
batch of file contents is decoded in the Python workers. The class index is the
position of the class name among the sorted distinct names, computed by the same
distributed ranking as for the image tables, so the two kinds of input label
alike.

Read tasks are packed by `spark.sql.files.maxPartitionBytes`, each file counting
at least `spark.sql.files.openCostInBytes` (4 MB by default). For millions of
small images, lowering the open cost toward the typical file size gives fewer,
fuller tasks.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.png import Picture, as_rgb, decode_pictures
from quarry.operators.images import class_index
from quarry.session import ship_package

RGB_TYPE = T.StructType([
    T.StructField("decoded", T.BooleanType(), False),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

_RGB_ARROW = pa.struct([
    pa.field("decoded", pa.bool_(), nullable=False),
    pa.field("height", pa.int32()), pa.field("width", pa.int32()),
    pa.field("channels", pa.int32()), pa.field("data", pa.binary()),
])


def _rgb(picture: Picture | None) -> dict:
    if picture is None:
        return {"decoded": False}
    h, w, c = (img := as_rgb(picture)).shape
    return {"decoded": True, "height": h, "width": w, "channels": c, "data": img.tobytes()}


@F.arrow_udf(RGB_TYPE)
def rgb_pixels(content: pa.Array) -> pa.Array:
    """PNG bytes to `(decoded, height, width, channels, data)`, data row-major RGB bytes."""
    return pa.array([_rgb(picture) for picture in decode_pictures(content.to_pylist())], type=_RGB_ARROW)


def class_of(path: Column) -> Column:
    """The name of the folder holding the file."""
    return F.regexp_extract(path, r"([^/]+)/[^/]+$", 1)


def relative_path(path: Column) -> Column:
    """`<class>/<file>`: the file path below the root."""
    return F.regexp_extract(path, r"([^/]+/[^/]+)$", 1)


def decode_folder_files(files: DataFrame) -> DataFrame:
    """Decoded, labelled rows for a `(path, content)` listing of class-folder files.

    Columns: `path`, `image_path` (`<class>/<file>`), `class_name`, `label`,
    `n_classes`, `decoded`, `height`, `width`, `channels` and `data` (channel-last
    bytes, the layout of the image tables). Files that are not valid PNGs keep
    their row with `decoded` false and no pixels, so nothing is silently lost.
    """
    ship_package(files.sparkSession)
    named = files.select("path", relative_path(F.col("path")).alias("image_path"),
                         class_of(F.col("path")).alias("class_name"), "content")
    labelled = named.join(class_index(named), "class_name", "left")
    return labelled.select("path", "image_path", "class_name", "label", "n_classes",
                           F.inline(F.array(rgb_pixels(F.col("content")))))


def read_image_folder(spark: SparkSession, root: str, pattern: str = "*.png") -> DataFrame:
    """Every file matching `pattern` exactly one folder below `root`, decoded and labelled.

    Files directly in `root`, or nested more deeply, are not read: the layout is
    one folder per class. Spark's file source does not list zero-length files, so
    an empty file has no row; a damaged one has a row with `decoded` false.
    """
    files = (spark.read.format("binaryFile")
             .load(f"{root.rstrip('/')}/*/{pattern}")
             .select("path", "content"))
    return decode_folder_files(files)
