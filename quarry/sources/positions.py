"""Vehicle position exports: reading with a declared schema, appending to a text-typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.transit import BUS_POSITION_SCHEMA


def read_positions(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Position reports with the declared schema; no type inference pass.

    CSV exports have a header and write missing values as the text `null`.
    """
    if fmt == "csv":
        return (spark.read.schema(BUS_POSITION_SCHEMA)
                .option("header", True).option("nullValue", "null")
                .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[XXX][X]")
                .csv(path))
    return spark.read.schema(BUS_POSITION_SCHEMA).format(fmt).load(path)


def as_text_columns(df: DataFrame) -> DataFrame:
    """Every column cast to string, as the relational sink declares them."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def append_to_relational_table(df: DataFrame, url: str, table: str,
                               properties: dict | None = None) -> None:
    """Append rows through JDBC; each task writes its own partition in one transaction batch."""
    (as_text_columns(df).write.mode("append")
     .option("batchsize", 10_000)
     .jdbc(url, table, properties=properties or {}))
