"""Transit jobs over a folder holding `bus_positions.parquet`.

Each job takes the session and the folder and returns the result DataFrame; the
SQL constants state the same results for DuckDB over the same table and are what
the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import transit
from quarry.sources.positions import read_positions
from quarry.sources.tables import table_path


def positions(spark: SparkSession, root: str) -> DataFrame:
    return read_positions(spark, table_path(root, "bus_positions"), fmt="parquet")


def bus_positions_load(spark: SparkSession, root: str) -> DataFrame:
    return transit.load_positions(positions(spark, root))


def route_centroids(spark: SparkSession, root: str) -> DataFrame:
    return transit.route_centroids(positions(spark, root))


def position_lookup(spark: SparkSession, root: str, route_id: str = "LX12",
                    trip_id: str | None = None) -> DataFrame:
    return transit.lookup_positions(positions(spark, root), route_id, trip_id)


def average_speed(spark: SparkSession, root: str) -> DataFrame:
    return transit.average_speed(positions(spark, root))


def speed_excesses(spark: SparkSession, root: str, limit: float = 30.0) -> DataFrame:
    return transit.speed_excesses(positions(spark, root), limit)


def distance_traveled(spark: SparkSession, root: str) -> DataFrame:
    return transit.distance_traveled(positions(spark, root))


def day_summary(spark: SparkSession, root: str) -> DataFrame:
    return transit.day_summary(positions(spark, root))


def day_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    return transit.day_summary(positions(spark, root), approx=True)


def vehicle_day_profile(spark: SparkSession, root: str) -> DataFrame:
    return transit.vehicle_day_profile(positions(spark, root), limit=30.0)


_VALID = """latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND NOT (latitude = 0 AND longitude = 0)"""

_HAVERSINE = """2 * 6371 * asin(sqrt(least(1.0,
    pow(sin(radians(lat - plat) / 2), 2)
    + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2))))"""

LOAD_FILTER_SQL = f"""
SELECT *, strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:00:00') AS report_hour,
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS report_date
FROM bus_positions WHERE {_VALID}
"""

ROUTE_CENTROIDS_SQL = """
SELECT route_id, avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS n_positions
FROM bus_positions
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY route_id
"""

POSITION_LOOKUP_SQL = """
SELECT "timestamp", trip_id, vehicle_id, latitude, longitude, speed
FROM bus_positions WHERE route_id = 'LX12'
"""

AVERAGE_SPEED_SQL = """
WITH d AS (SELECT DISTINCT * FROM bus_positions)
SELECT vehicle_id, avg(CASE WHEN NOT isnan(speed) THEN speed END) AS avg_speed,
       count(CASE WHEN NOT isnan(speed) THEN speed END) AS n_readings
FROM d WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
"""

SPEED_EXCESSES_SQL = """
WITH d AS (SELECT DISTINCT * FROM bus_positions),
o AS (SELECT vehicle_id, speed, floor(epoch_us("timestamp") / 300000000)::BIGINT AS w FROM d
      WHERE "timestamp" IS NOT NULL AND vehicle_id IS NOT NULL AND speed IS NOT NULL
        AND NOT isnan(speed) AND speed > 30)
SELECT to_timestamp(w * 300) AS window_start, to_timestamp(w * 300 + 300) AS window_end,
       vehicle_id, count(*) AS n_over, max(speed) AS max_speed
FROM o GROUP BY w, vehicle_id
"""

_LEGS = f"""
d AS (SELECT DISTINCT * FROM bus_positions),
f AS (SELECT vehicle_id, "timestamp" AS ts, latitude AS lat, longitude AS lon FROM d
      WHERE "timestamp" IS NOT NULL AND vehicle_id IS NOT NULL AND {_VALID}),
l AS (SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon FROM f
      WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts, lat, lon)),
g AS (SELECT vehicle_id, CAST(timezone('UTC', ts) AS DATE) AS report_date,
             CASE WHEN plat IS NULL THEN 0.0 ELSE {_HAVERSINE} END AS leg FROM l)
"""

DISTANCE_TRAVELED_SQL = f"""
WITH {_LEGS}
SELECT vehicle_id, sum(leg) AS distance_km, count(*) AS n_fixes FROM g GROUP BY vehicle_id
"""

DAY_SUMMARY_SQL = f"""
WITH {_LEGS},
b AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS report_date,
             count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT stop_id) AS stops,
             avg(CASE WHEN NOT isnan(speed) THEN speed END) AS avg_speed
      FROM d WHERE "timestamp" IS NOT NULL AND vehicle_id IS NOT NULL AND {_VALID}
      GROUP BY 1),
k AS (SELECT report_date, sum(leg) AS distance_km FROM g GROUP BY 1)
SELECT b.report_date, vehicles, stops, avg_speed, coalesce(distance_km, 0.0) AS distance_km
FROM b LEFT JOIN k USING (report_date)
"""

VEHICLE_DAY_PROFILE_SQL = f"""
WITH {_LEGS},
s AS (SELECT vehicle_id, CAST(timezone('UTC', "timestamp") AS DATE) AS report_date,
             avg(CASE WHEN NOT isnan(speed) THEN speed END) AS avg_speed,
             max(CASE WHEN NOT isnan(speed) THEN speed END) AS max_speed,
             count(DISTINCT CASE WHEN NOT isnan(speed) AND speed > 30
                   THEN floor(epoch_us("timestamp") / 300000000) END) AS excess_windows
      FROM d WHERE "timestamp" IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT vehicle_id, report_date, count(*) AS n_fixes, sum(leg) AS distance_km
      FROM g GROUP BY 1, 2)
SELECT s.vehicle_id, s.report_date, coalesce(n_fixes, 0) AS n_fixes,
       coalesce(distance_km, 0.0) AS distance_km, avg_speed, max_speed, excess_windows
FROM s LEFT JOIN k USING (vehicle_id, report_date)
"""


def stop_headways(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between buses and mean waits at every stop of every route."""
    return transit.stop_headways(positions(spark, root))


STOP_HEADWAYS_SQL = """
WITH a AS (SELECT route_id, stop_id, trip_start_date, min(timestamp) AS t FROM bus_positions
           WHERE stop_status = 'STOPPED_AT' AND route_id IS NOT NULL AND stop_id IS NOT NULL AND trip_start_date IS NOT NULL
             AND trip_id IS NOT NULL AND vehicle_id IS NOT NULL AND timestamp IS NOT NULL
           GROUP BY route_id, stop_id, trip_start_date, trip_id, vehicle_id),
h AS (SELECT *, epoch_us(t - lag(t) OVER (PARTITION BY route_id, stop_id, trip_start_date ORDER BY t)) / 1e6 AS h FROM a)
SELECT route_id, stop_id, count(*) AS arrivals, avg(h) AS mean_headway_s, max(h) AS max_headway_s,
       CASE WHEN sum(h) > 0 THEN sum(h * h) / (2 * sum(h)) END AS mean_wait_s
FROM h GROUP BY route_id, stop_id
"""
