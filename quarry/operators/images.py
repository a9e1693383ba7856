"""Labelled image tables: class indexes, features, one-hot labels, class selection and batches.

Images are rows `(image_path, class_name, height, width, channels, data)` with
`data` the row-major, channel-last bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.ordering import sequence_number
from quarry.functions.pixels import has_nonzero_byte, planar_to_interleaved, unit_scaled
from quarry.functions.png import decode_pictures, luminance
from quarry.session import ship_package


def class_index(images: DataFrame, col: str = "class_name") -> DataFrame:
    """`(class_name, label, n_classes)`: label is the position among the sorted distinct names.

    The distinct names are ranked by a range-partitioned sequence number, so even a
    very large label set is never sorted by one task.
    """
    names = images.select(col).where(F.col(col).isNotNull()).distinct()
    ranked = sequence_number(names, [col], out="label", total="n_classes")
    return (ranked.select(col, F.col("label").cast("int").alias("label"),
                    F.col("n_classes").cast("int").alias("n_classes")))


def with_labels(images: DataFrame, col: str = "class_name") -> DataFrame:
    """Adds `label` and `n_classes`; the class table is small, so adaptive execution broadcasts it."""
    return images.join(class_index(images, col), col, "left")


def image_features(images: DataFrame) -> DataFrame:
    """`(image_path, label, features)`: every byte / 255.0 in stored order; blank images kept."""
    ship_package(images.sparkSession)
    labelled = with_labels(images.select("image_path", "class_name", "data"))
    return labelled.select("image_path", "label", unit_scaled(F.col("data")).alias("features"))


def one_hot(labelled: DataFrame, width: int | None = None, label: str = "label",
            n_classes: str = "n_classes") -> DataFrame:
    """Adds `one_hot`: `width` entries (default the class count), 1 at the label, else 0."""
    w = F.lit(width) if width is not None else F.col(n_classes)
    positions = F.sequence(F.lit(0), w - 1)
    vec = F.when(w > 0, F.transform(positions, lambda i: F.when(i == F.col(label), 1).otherwise(0)))
    return labelled.withColumn("one_hot", F.coalesce(vec, F.array().cast("array<int>")))


def one_hot_labels(images: DataFrame, width: int | None = None) -> DataFrame:
    labelled = with_labels(images.select("image_path", "class_name"))
    return one_hot(labelled, width).select("image_path", "label", "one_hot")


def select_classes(images: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Rows of the listed classes, stacked in list order, then by `image_path`.

    `class_order` is the first position of the class in the list and `seq` the
    0-based position in the stacked order.
    """
    wanted = F.array(*[F.lit(c) for c in classes])
    picked = (images.where(F.col("class_name").isin(list(classes)))
              .select("image_path", "class_name",
                      (F.array_position(wanted, F.col("class_name")) - 1).cast("int")
                      .alias("class_order")))
    return sequence_number(picked, ["class_order", "image_path"], out="seq")


def drop_blank_images(images: DataFrame) -> DataFrame:
    """Images holding at least one non-zero byte; NULL or empty data is dropped too."""
    return images.where(has_nonzero_byte(F.col("data"))).select("image_path", "class_name")


def assign_batches(images: DataFrame, size: int = 64, take: int | None = None,
                   order: Sequence[str] = ("image_path",)) -> DataFrame:
    """Consecutive batches of `size` in `order`, after keeping the first `take` rows if given."""
    ranked = sequence_number(images.select(*order), list(order), out="rank")
    if take is not None:
        ranked = ranked.where(F.col("rank") < F.lit(take))
    return ranked.withColumn("batch", F.floor(F.col("rank") / F.lit(size)).cast("long"))


def unpack_image_batches(batches: DataFrame, class_names: DataFrame, channels: int = 3,
                         height: int = 32, width: int = 32) -> DataFrame:
    """One row per record of each batch: `<batch>_<i>`, its class name, channel-last bytes.

    `batches` holds `(batch, labels array<int>, records array<binary>)` with planar
    records; `class_names` is `(label, class_name)`.
    """
    ship_package(batches.sparkSession)
    exploded = batches.select(
        "batch", F.posexplode(F.arrays_zip("labels", "records")).alias("i", "r"))
    rows = exploded.select(
        F.concat_ws("_", F.col("batch"), F.col("i").cast("string")).alias("name"),
        F.col("r.labels").alias("label"),
        planar_to_interleaved(F.col("r.records"), channels, height, width).alias("data"))
    return (rows.join(class_names.select("label", "class_name"), "label", "left")
            .select("name", "class_name", "data"))


GRAY_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("pixels", T.ArrayType(T.DoubleType()))])


@F.arrow_udf(GRAY_TYPE)
def gray_pixels(content: pa.Array) -> pa.Array:
    """PNG bytes of any kind to `(ok, height, width, pixels)`, pixels row by row from 0 to 1."""
    gray = [None if picture is None else luminance(picture) for picture in decode_pictures(content.to_pylist())]
    bad = np.array([image is None for image in gray], bool)
    sizes = [[0 if image is None else image.shape[side] for image in gray] for side in (0, 1)]
    ends = np.cumsum([0] + [0 if image is None else image.size for image in gray])
    values = np.concatenate([np.zeros(0), *(image.ravel() for image in gray if image is not None)])
    pixels = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=pa.array(bad))
    return pa.StructArray.from_arrays(
        [pa.array(~bad), *(pa.array(side, pa.int32(), mask=bad) for side in sizes), pixels],
        names=["ok", "height", "width", "pixels"])


def gray_features(files: DataFrame) -> DataFrame:
    """`(path, ok, height, width, pixels)` for PNG files `(path, content)`.

    Every kind of PNG is read, and equal colours give equal values whichever kind holds them. A file that
    is null, damaged or no PNG keeps its row with `ok` false and no pixels.
    """
    ship_package(files.sparkSession)
    return files.select("path", F.inline(F.array(gray_pixels(F.col("content")))))


def label_conflicts(images: DataFrame) -> DataFrame:
    """`(image_path, class_name, classes, n_images)` for every image whose picture has several class names.

    A picture is the image's size and exact bytes, known by their SHA-256 digest, so no
    image bytes are shuffled. `classes` lists its class names in order, `n_images` counts its images.
    Blank images take no part.
    """
    ship_package(images.sparkSession)
    seen = (images.where(has_nonzero_byte(F.col("data")))
            .select("image_path", "class_name", F.struct("height", "width", "channels", F.sha2("data", 256)).alias("picture")))
    conflicts = (seen.groupBy("picture").agg(F.sort_array(F.collect_set("class_name")).alias("classes"),
                                             F.count(F.lit(1)).alias("n_images"))
                 .where(F.size("classes") > 1))
    return seen.join(conflicts, "picture").select("image_path", "class_name", "classes", "n_images")
