"""Image dataset jobs over a folder holding `labelled_images.parquet`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import datasets, images
from quarry.sources.image_folder import decode_folder_files
from quarry.sources.tables import read_table

VERSION_TAGS = ("v1", "v2", "v3")


def labelled_images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labelled_images")


def image_folder_load(spark: SparkSession, root: str) -> DataFrame:
    """Every stored image file with its class and RGB pixels; damaged files keep a row."""
    return decode_folder_files(read_table(spark, root, "image_files")).drop("path")


def uploaded_image_features(spark: SparkSession, root: str) -> DataFrame:
    """Every stored image file as gray values from 0 to 1, for a model that takes pictures of any kind."""
    return images.gray_features(read_table(spark, root, "image_files"))


def image_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Images whose picture is also filed under another class."""
    return images.label_conflicts(labelled_images(spark, root))


def image_features(spark: SparkSession, root: str) -> DataFrame:
    return images.image_features(labelled_images(spark, root))


def one_hot_labels(spark: SparkSession, root: str, width: int | None = None) -> DataFrame:
    return images.one_hot_labels(labelled_images(spark, root), width)


def select_classes(spark: SparkSession, root: str,
                   classes: tuple[str, ...] = ("teapot", "bicycle")) -> DataFrame:
    return images.select_classes(labelled_images(spark, root), classes)


def drop_blank_images(spark: SparkSession, root: str) -> DataFrame:
    return images.drop_blank_images(labelled_images(spark, root))


def assign_batches(spark: SparkSession, root: str, size: int = 64,
                   take: int | None = None) -> DataFrame:
    return images.assign_batches(labelled_images(spark, root), size, take)


def dataset_versions(spark: SparkSession, root: str, size: int = 20000,
                     seed: int = 26) -> DataFrame:
    """Three successive disjoint samples of the pool, carrying the image bytes."""
    pool = labelled_images(spark, root)
    return datasets.sample_versions(pool, "image_path", size, len(VERSION_TAGS), seed)


def image_dataset_versions(spark: SparkSession, root: str, size: int = 20000,
                           seed: int = 26) -> DataFrame:
    return dataset_versions(spark, root, size, seed).select("version", "image_path", "class_name")


def publish_dataset_versions(spark: SparkSession, root: str, out: str, size: int = 20000,
                             seed: int = 26) -> list[str]:
    """Writes v1..v3 with their image bytes under `out`; an existing tag fails."""
    return datasets.publish_versions(dataset_versions(spark, root, size, seed), out, VERSION_TAGS)


def prepared_dataset(spark: SparkSession, root: str, spec: str = "v1+v2+v3", size: int = 20000,
                     seed: int = 26, ratios=(0.7, 0.15, 0.15), versions: DataFrame | None = None,
                     version_seed: int = 26) -> DataFrame:
    """The versions of `spec` combined and split by class into train, val and test.

    Versions are published data drawn once with `version_seed`; `seed` drives the
    split. Pass `versions` to reuse an already computed set. Image bytes stay behind; join
    them by `image_path` where they are needed.
    """
    if versions is None:
        versions = dataset_versions(spark, root, size, version_seed)
    combined = datasets.combine_versions(versions.drop("data"), spec, VERSION_TAGS)
    return datasets.stratified_split(combined, "image_path", "class_name", ratios, seed)


def prepared_datasets(spark: SparkSession, root: str, experiments: dict[str, tuple[str, int]],
                      size: int = 20000, ratios=(0.7, 0.15, 0.15), versions: DataFrame | None = None,
                      version_seed: int = 26) -> DataFrame:
    """Many prepared datasets in one pass: `experiments` maps a name to (spec, split seed).

    The same rows as `prepared_dataset` for each entry, tagged with `experiment`:
    the combine, the per-class quotas and the seeded ranks all group by experiment,
    so the work is one set of shuffles rather than one per experiment.
    """
    if versions is None:
        versions = dataset_versions(spark, root, size, version_seed)
    specs = {name: spec for name, (spec, _) in experiments.items()}
    seeds = spark.createDataFrame([(name, int(seed)) for name, (_, seed) in experiments.items()],
                                  "spec_name string, _seed int")
    combined = (datasets.combine_version_specs(versions.drop("data"), specs, VERSION_TAGS)
                .join(F.broadcast(seeds), "spec_name"))
    split = datasets.stratified_split(combined, "image_path", "class_name", ratios, seed="_seed",
                                      by=["spec_name"])
    return split.withColumnRenamed("spec_name", "experiment").drop("_seed")


def image_dataset_prepare(spark: SparkSession, root: str, spec: str = "v1+v2+v3",
                          size: int = 20000, seed: int = 26) -> DataFrame:
    return prepared_dataset(spark, root, spec, size, seed).select("image_path", "class_name", "split")


def write_prepared_dataset(prepared: DataFrame, out: str) -> None:
    """Splits partitioned by split, per-split class counts and a per-split summary."""
    prepared.write.mode("overwrite").partitionBy("split").parquet(os.path.join(out, "splits"))
    (datasets.class_distribution(prepared, by=("split",))
     .write.mode("overwrite").option("header", True).csv(os.path.join(out, "class_counts")))
    (datasets.dataset_summary(prepared, by=("split",))
     .write.mode("overwrite").json(os.path.join(out, "summary")))


_CLASSES = """c AS (SELECT class_name, (row_number() OVER (ORDER BY class_name) - 1)::INT AS label,
                   count(*) OVER ()::INT AS n_classes
            FROM (SELECT DISTINCT class_name FROM labelled_images WHERE class_name IS NOT NULL))"""

IMAGE_FEATURES_SQL = f"""
WITH {_CLASSES}
SELECT i.image_path, c.label,
       list_transform(range(0, octet_length(i.data)),
                      lambda k: ('0x' || substr(hex(i.data), 2 * k + 1, 2))::INT / 255.0) AS features
FROM labelled_images i LEFT JOIN c USING (class_name)
"""

ONE_HOT_LABELS_SQL = f"""
WITH {_CLASSES}
SELECT i.image_path, c.label,
       list_transform(range(0, c.n_classes), lambda k: CASE WHEN k = c.label THEN 1 ELSE 0 END)::INT[]
         AS one_hot
FROM labelled_images i LEFT JOIN c USING (class_name)
"""

SELECT_CLASSES_SQL = """
WITH p AS (SELECT image_path, class_name,
                  (CASE class_name WHEN 'teapot' THEN 0 WHEN 'bicycle' THEN 1 END)::INT AS class_order
           FROM labelled_images WHERE class_name IN ('teapot', 'bicycle'))
SELECT *, row_number() OVER (ORDER BY class_order, image_path) - 1 AS seq FROM p
"""

DROP_BLANK_IMAGES_SQL = """
SELECT image_path, class_name FROM labelled_images
WHERE data IS NOT NULL AND replace(hex(data), '0', '') <> ''
"""

ASSIGN_BATCHES_SQL = """
SELECT image_path, rank, rank // 64 AS batch
FROM (SELECT image_path, row_number() OVER (ORDER BY image_path) - 1 AS rank FROM labelled_images)
"""

IMAGE_LABEL_CONFLICTS_SQL = """
WITH p AS (SELECT height, width, channels, data, list_sort(list(DISTINCT class_name)) AS classes, count(*) AS n_images
           FROM labelled_images WHERE length(replace(hex(data), '0', '')) > 0 GROUP BY 1, 2, 3, 4 HAVING len(classes) > 1)
SELECT i.image_path, i.class_name, p.classes, p.n_images
FROM labelled_images i JOIN p USING (height, width, channels, data)
"""
