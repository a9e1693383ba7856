"""The latest position of every vehicle, kept while reports stream in.

The state is one row per vehicle: the greatest report by time, and by place and route among equals.
A greatest value does not depend on the order of arrival, on repeated reports or on how the stream
is cut into batches, so no report is too late and none needs to be remembered. Each batch appends
the vehicles whose row it may have changed. Readers take the greatest row per vehicle from what is there, while the
stream runs or after it. A batch that runs again after a restart only appends the same rows once more.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.geo import valid_coordinates
from quarry.session import scratch_path
from quarry.sources.tables import read_landing

REPORT = ["timestamp", "latitude", "longitude", "route_id"]
_UPDATES = "vehicle_id string, report struct<timestamp: timestamp, latitude: double, longitude: double, route_id: string>"


def latest_reports(reports: DataFrame) -> DataFrame:
    """`(vehicle_id, report)`: each vehicle's latest report with a time and valid coordinates.

    Works on a stream and on a table. Among reports of one time, the greatest latitude wins, then
    the greatest longitude, then the greatest route.
    """
    counted = reports.where(F.col("timestamp").isNotNull() & valid_coordinates(F.col("latitude"), F.col("longitude")))
    return counted.groupBy("vehicle_id").agg(F.max(F.struct(*REPORT)).alias("report"))


def run_position_stream(spark: SparkSession, source_dir: str, out: str, glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> None:
    """Takes in every report landed in `source_dir`; `out` holds the checkpoint and the positions."""
    reports = read_landing(spark, source_dir, glob, max_files_per_trigger).select("vehicle_id", *REPORT)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(os.path.join(out, "positions"))

    (latest_reports(reports).writeStream.outputMode("update").foreachBatch(append)
     .option("checkpointLocation", os.path.join(out, "checkpoint")).trigger(availableNow=True).start()
     .awaitTermination())


def current_positions(spark: SparkSession, out: str) -> DataFrame:
    """`(vehicle_id, timestamp, latitude, longitude, route_id)` as of now, also while the stream runs."""
    rows = spark.read.schema(_UPDATES).parquet(os.path.join(out, "positions"))
    return rows.groupBy("vehicle_id").agg(F.max("report").alias("report")).select("vehicle_id", "report.*")


def live_fleet_positions(spark: SparkSession, root: str) -> DataFrame:
    """The position stream over the reports table of `root`, run to its end."""
    out = scratch_path(spark, "fleet-positions")
    run_position_stream(spark, root, out, glob="bus_positions.parquet")
    return current_positions(spark, out)


LIVE_FLEET_POSITIONS_SQL = """
SELECT vehicle_id, timestamp, latitude, longitude, route_id FROM bus_positions
WHERE timestamp IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND NOT isnan(latitude) AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0)
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp DESC, latitude DESC, longitude DESC,
                           route_id DESC NULLS LAST) = 1
"""
