"""Reading the stored Parquet tables a job starts from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.session import scratch_path, ship_package


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """`<root>/<name>.parquet` as a DataFrame; columns are pruned by the callers' selects.

    Also ships this package to the executors, since many jobs run Arrow stages.
    """
    ship_package(spark)
    return spark.read.parquet(table_path(root, name))


def read_landing(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """A stream of the Parquet files in `folder` whose names match `glob`.

    A match may also be a folder of files, as Spark writes a table. Without `schema`, the files there now give it.
    """
    # A stream takes a path without wildcards for a folder, so a single file is named by a pattern too.
    pattern = glob if any(sign in glob for sign in "*?[{") else f"[{glob[0]}]{glob[1:]}"
    path = os.path.join(folder, pattern)
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written as Parquet below `spark.checkpoint.dir`, then read back.

    This cuts the lineage: a lost executor then costs a re-read of finished files, and what
    `df` does on the way, such as asking a server, is done once.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
