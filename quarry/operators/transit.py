"""Vehicle position analytics: load filter, route centroids, speeds, distances and daily profiles.

Every function takes and returns DataFrames in the bus position layout
(`BUS_POSITION_SCHEMA`). Distances are haversine legs between consecutive valid
fixes of one vehicle. A vehicle's fixes are ordered inside (vehicle, time bucket)
groups and the buckets are stitched afterwards, so one very busy vehicle is spread
over many tasks instead of being sorted by a single one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.geo import has_coordinates, haversine_km, valid_coordinates
from quarry.functions.ordering import previous_in_order
from quarry.functions.timecols import MICROS_PER_DAY, utc_date, utc_date_text, utc_hour_text

BUS_POSITION_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("trip_start_time", T.StringType()),
    T.StructField("trip_start_date", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("vehicle_label", T.StringType()),
    T.StructField("vehicle_license_plate", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("bearing", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("stop_status", T.StringType()),
    T.StructField("occupancy_status", T.StringType()),
    T.StructField("congestion_level", T.StringType()),
    T.StructField("progress", T.StringType()),
    T.StructField("block_assigned", T.StringType()),
    T.StructField("dist_along_route", T.DoubleType()),
    T.StructField("dist_from_stop", T.DoubleType()),
])

POSITION_COLUMNS = [f.name for f in BUS_POSITION_SCHEMA.fields]


def _numeric(c: Column) -> Column:
    """The value when it is a usable number, else NULL (drops NaN)."""
    return F.when(~F.isnan(c), c)


def _text_digest(columns: list[str]) -> Column:
    """128 bits of SHA-256 over text columns; their lengths come first, so only equal rows read the same."""
    lengths = F.concat_ws(",", *(F.coalesce(F.octet_length(c), F.lit(-1)).cast("string") for c in columns))
    return F.unhex(F.substring(F.sha2(F.concat_ws("", lengths, F.lit(":"), *columns), 256), 1, 32))


def distinct_reports(df: DataFrame, used: list[str] | None = None) -> DataFrame:
    """Exact repeated reports count once.

    The dedupe hashes whole rows, so even a vehicle or route holding a large share
    of all reports spreads evenly over the shuffle. A job that reads only the columns
    `used` names them: the other texts then only tell reports apart, which their
    digest does in a fraction of the shuffled bytes.
    """
    if used is None:
        return df.select(*POSITION_COLUMNS).dropDuplicates()
    unused = [f for f in BUS_POSITION_SCHEMA.fields if f.name not in used]
    texts = [f.name for f in unused if isinstance(f.dataType, T.StringType)]
    numbers = [f.name for f in unused if f.name not in texts]
    return df.select(*used, *numbers, _text_digest(texts).alias("texts")).dropDuplicates().select(*used)


def add_report_time(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """`report_hour` ('yyyy-MM-dd HH:00:00') and `report_date` ('yyyy-MM-dd') strings in UTC."""
    return (df.withColumn("report_hour", utc_hour_text(F.col(ts)))
              .withColumn("report_date", F.when(F.col(ts).isNotNull(), utc_date_text(F.col(ts)))))


def keep_valid_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    return df.where(valid_coordinates(F.col(lat), F.col(lon)))


def load_positions(df: DataFrame) -> DataFrame:
    """Rows bound for the relational sink: report time fields added, invalid coordinates dropped.

    Repeated rows stay repeated, because the sink appends.
    """
    return add_report_time(keep_valid_coordinates(df.select(*POSITION_COLUMNS)))


def lookup_positions(df: DataFrame, route_id: str, trip_id: str | None = None,
                     columns: tuple[str, ...] = ("timestamp", "trip_id", "vehicle_id",
                                                 "latitude", "longitude", "speed")) -> DataFrame:
    """Reports of one route (exact match), optionally one trip, projected to `columns`.

    Both predicates are plain equalities, so they reach the Parquet scan as pushed filters.
    """
    cond = F.col("route_id") == F.lit(route_id)
    if trip_id is not None:
        cond = cond & (F.col("trip_id") == F.lit(trip_id))
    return df.where(cond).select(*columns)


def route_centroids(df: DataFrame) -> DataFrame:
    """Mean latitude and longitude per route over every report with both coordinates.

    No range filter; repeats count each time; the NULL route is its own group. The
    aggregate is partial before the shuffle, so a hot route costs one row per task.
    """
    counted = df.where(has_coordinates(F.col("latitude"), F.col("longitude")))
    return (counted.groupBy("route_id")
            .agg(F.avg("latitude").alias("latitude"),
                 F.avg("longitude").alias("longitude"),
                 F.count(F.lit(1)).alias("n_positions")))


def route_report_lines(centroids: DataFrame) -> DataFrame:
    """One text line per route: `<route> -> (<lat>, <lon>)`."""
    return centroids.select(F.format_string(
        "%s -> (%s, %s)", F.coalesce(F.col("route_id"), F.lit("null")),
        F.col("latitude").cast("string"), F.col("longitude").cast("string")).alias("value"))


def write_route_report(centroids: DataFrame, path: str) -> None:
    route_report_lines(centroids).write.mode("overwrite").text(path)


def average_speed(df: DataFrame) -> DataFrame:
    """Mean reported speed per vehicle over its distinct reports (NULL and NaN speeds skipped)."""
    rows = distinct_reports(df).where(F.col("vehicle_id").isNotNull())
    speed = _numeric(F.col("speed"))
    return (rows.groupBy("vehicle_id")
            .agg(F.avg(speed).alias("avg_speed"), F.count(speed).alias("n_readings")))


def speed_excesses(df: DataFrame, limit: float, window: str = "5 minutes") -> DataFrame:
    """Per vehicle and tumbling window, the number and maximum of readings strictly above `limit`."""
    rows = distinct_reports(df)
    over = rows.where(F.col("timestamp").isNotNull() & F.col("vehicle_id").isNotNull()
                      & F.col("speed").isNotNull() & ~F.isnan("speed")
                      & (F.col("speed") > F.lit(float(limit))))
    return (over.groupBy(F.window("timestamp", window).alias("w"), "vehicle_id")
            .agg(F.count(F.lit(1)).alias("n_over"), F.max("speed").alias("max_speed"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "vehicle_id", "n_over", "max_speed"))


def valid_fixes(rows: DataFrame) -> DataFrame:
    """Fixes usable for distances: timestamp and vehicle present, coordinates pass the load filter."""
    return (rows.where(F.col("timestamp").isNotNull() & F.col("vehicle_id").isNotNull()
                       & valid_coordinates(F.col("latitude"), F.col("longitude")))
            .select("vehicle_id", F.col("timestamp").alias("ts"),
                    F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))


def bucket_legs(fixes: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Per vehicle and time bucket: fix count and the length of every leg ending in the bucket.

    A leg joins two consecutive fixes of a vehicle in (timestamp, latitude, longitude)
    order and belongs to its later fix. Legs inside a bucket come from `lag` over a
    (vehicle, bucket) window; the leg into a bucket's first fix comes from the last fix
    of the vehicle's previous non-empty bucket, found by a second, much smaller window
    over one summary row per bucket. Buckets divide a UTC day, so each bucket has one
    `report_date`.
    """
    if (24 * 60) % bucket_minutes:
        raise ValueError("bucket_minutes must divide a day")
    bucket_micros = bucket_minutes * 60 * 1_000_000
    f = fixes.withColumn("bucket", F.floor(F.unix_micros("ts") / bucket_micros))
    inner = Window.partitionBy("vehicle_id", "bucket").orderBy("ts", "lat", "lon")
    legs = (f.withColumn("plat", F.lag("lat").over(inner))
             .withColumn("plon", F.lag("lon").over(inner))
             .withColumn("leg", F.when(F.col("plat").isNotNull(),
                                       haversine_km(F.col("plat"), F.col("plon"),
                                                    F.col("lat"), F.col("lon")))))
    per_bucket = (legs.groupBy("vehicle_id", "bucket")
                  .agg(F.count(F.lit(1)).alias("n_fixes"),
                       F.coalesce(F.sum("leg"), F.lit(0.0)).alias("inner_km"),
                       F.min(F.struct("ts", "lat", "lon")).alias("first"),
                       F.max(F.struct("ts", "lat", "lon")).alias("last")))
    across = Window.partitionBy("vehicle_id").orderBy("bucket")
    prev = F.lag("last").over(across)
    return (per_bucket.withColumn("prev", prev)
            .withColumn("entry_km", F.when(F.col("prev").isNotNull(), haversine_km(
                F.col("prev.lat"), F.col("prev.lon"), F.col("first.lat"), F.col("first.lon")))
                .otherwise(F.lit(0.0)))
            .select("vehicle_id", "bucket",
                    F.date_from_unix_date(
                        F.floor(F.col("bucket") * bucket_micros / MICROS_PER_DAY).cast("int")
                    ).alias("report_date"),
                    "n_fixes", (F.col("inner_km") + F.col("entry_km")).alias("leg_km")))


def distance_traveled(df: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Total haversine distance per vehicle over its distinct valid fixes; 0 for one fix."""
    legs = bucket_legs(valid_fixes(distinct_reports(df)), bucket_minutes)
    return (legs.groupBy("vehicle_id")
            .agg(F.sum("leg_km").alias("distance_km"),
                 F.sum("n_fixes").cast("long").alias("n_fixes")))


def day_summary(df: DataFrame, approx: bool = False, rsd: float = 0.01,
                bucket_minutes: int = 60) -> DataFrame:
    """Per UTC day: distinct vehicles and stops, mean speed, and the distance of legs ending that day.

    With `approx`, distinct counts use HyperLogLog++ (`rsd` relative standard
    deviation) so no per-day distinct sets are shuffled.
    """
    rows = distinct_reports(df, ["timestamp", "vehicle_id", "latitude", "longitude", "speed", "stop_id"])
    valid = rows.where(F.col("timestamp").isNotNull() & F.col("vehicle_id").isNotNull()
                       & valid_coordinates(F.col("latitude"), F.col("longitude")))
    day = utc_date(F.col("timestamp")).alias("report_date")
    if approx:
        vehicles = F.approx_count_distinct("vehicle_id", rsd).alias("vehicles")
        stops = F.approx_count_distinct("stop_id", rsd).alias("stops")
    else:
        vehicles = F.count_distinct("vehicle_id").alias("vehicles")
        stops = F.count_distinct("stop_id").alias("stops")
    basics = valid.groupBy(day).agg(vehicles, stops,
                                    F.avg(_numeric(F.col("speed"))).alias("avg_speed"))
    fixes = valid.select("vehicle_id", F.col("timestamp").alias("ts"),
                         F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    dist = (bucket_legs(fixes, bucket_minutes).groupBy("report_date")
            .agg(F.sum("leg_km").alias("distance_km")))
    return (basics.join(dist, "report_date", "left")
            .select("report_date", F.col("vehicles").cast("long").alias("vehicles"),
                    F.col("stops").cast("long").alias("stops"), "avg_speed",
                    F.coalesce("distance_km", F.lit(0.0)).alias("distance_km")))


def vehicle_day_profile(df: DataFrame, limit: float = 30.0, window: str = "5 minutes",
                        bucket_minutes: int = 60) -> DataFrame:
    """One row per vehicle and UTC date: fixes, distance, speed statistics and speeding windows.

    Distances follow `distance_traveled` with each leg on its later fix's date;
    `excess_windows` counts the date's tumbling windows holding a reading above `limit`.
    Reports of one vehicle, time and place are no distance apart, so the legs need only
    distinct fixes, not whole reports.
    """
    rows = (distinct_reports(df, ["timestamp", "vehicle_id", "latitude", "longitude", "speed"])
            .where(F.col("timestamp").isNotNull() & F.col("vehicle_id").isNotNull()))
    speed = _numeric(F.col("speed"))
    over_window = F.when(speed > F.lit(float(limit)), F.window("timestamp", window).start)
    stats = (rows.groupBy("vehicle_id", utc_date(F.col("timestamp")).alias("report_date"))
             .agg(F.count_if(valid_coordinates(F.col("latitude"), F.col("longitude"))).alias("n_fixes"),
                  F.avg(speed).alias("avg_speed"), F.max(speed).alias("max_speed"),
                  F.count_distinct(over_window).alias("excess_windows")))
    legs = (bucket_legs(valid_fixes(df).distinct(), bucket_minutes)
            .groupBy("vehicle_id", "report_date").agg(F.sum("leg_km").alias("distance_km")))
    return (stats.join(legs, ["vehicle_id", "report_date"], "left")
            .select("vehicle_id", "report_date", "n_fixes",
                    F.coalesce(F.col("distance_km"), F.lit(0.0)).alias("distance_km"),
                    "avg_speed", "max_speed",
                    F.col("excess_windows").cast("long").alias("excess_windows")))


def stop_headways(df: DataFrame) -> DataFrame:
    """How regularly each stop of a route is served: `(route_id, stop_id, arrivals, ...)`.

    An arrival is the first report that a trip's vehicle stands at the stop. Headways are the seconds between
    consecutive arrivals of one service day. Passengers who come at random times wait the sum of squared headways over
    twice their sum: long gaps count more, since more people come during them.
    """
    stop, trip = ["route_id", "stop_id", "trip_start_date"], ["trip_id", "vehicle_id"]
    stands = df.where(F.col("stop_status") == "STOPPED_AT").select(*stop, *trip, "timestamp").dropna()
    arrivals = stands.groupBy(*stop, *trip).agg(F.min("timestamp").alias("arrival"))
    gaps = previous_in_order(arrivals, stop, "arrival", trip, ["arrival"]).withColumn(
        "headway", (F.unix_micros("arrival") - F.unix_micros("prev.arrival")) / 1e6)
    total = F.sum("headway")
    return gaps.groupBy("route_id", "stop_id").agg(
        F.count(F.lit(1)).alias("arrivals"), F.avg("headway").alias("mean_headway_s"), F.max("headway").alias("max_headway_s"),
        F.when(total > 0, F.sum(F.col("headway") * F.col("headway")) / (2 * total)).alias("mean_wait_s"))
