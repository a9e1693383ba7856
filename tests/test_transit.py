import datetime as dt
import math

import pytest
from pyspark.sql import Row

from table_checks import assert_matches_sql, sf_dir
from quarry.operators import transit
from quarry.plans import transit as jobs
from quarry.sources.positions import as_text_columns

SF = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", SF)
def test_route_centroids_match_sql(spark, sf):
    root = sf_dir(sf)
    assert_matches_sql(jobs.route_centroids(spark, root), root, jobs.ROUTE_CENTROIDS_SQL)


@pytest.mark.parametrize("sf", SF)
def test_load_filter_match_sql(spark, sf):
    root = sf_dir(sf)
    assert_matches_sql(jobs.bus_positions_load(spark, root), root, jobs.LOAD_FILTER_SQL)


@pytest.mark.parametrize("sf", SF)
def test_position_lookup_match_sql(spark, sf):
    root = sf_dir(sf)
    assert_matches_sql(jobs.position_lookup(spark, root), root, jobs.POSITION_LOOKUP_SQL)


@pytest.mark.parametrize("sf", SF)
def test_average_speed_match_sql(spark, sf):
    root = sf_dir(sf)
    assert_matches_sql(jobs.average_speed(spark, root), root, jobs.AVERAGE_SPEED_SQL)


@pytest.mark.parametrize("sf", SF)
def test_speed_excesses_match_sql(spark, sf):
    root = sf_dir(sf)
    assert_matches_sql(jobs.speed_excesses(spark, root), root, jobs.SPEED_EXCESSES_SQL)


@pytest.mark.parametrize("sf", SF)
def test_distance_traveled_match_sql(spark, sf):
    root = sf_dir(sf)
    assert_matches_sql(jobs.distance_traveled(spark, root), root, jobs.DISTANCE_TRAVELED_SQL)


@pytest.mark.parametrize("sf", SF)
def test_day_summary_match_sql(spark, sf):
    root = sf_dir(sf)
    assert_matches_sql(jobs.day_summary(spark, root), root, jobs.DAY_SUMMARY_SQL)


@pytest.mark.parametrize("sf", SF)
def test_vehicle_day_profile_match_sql(spark, sf):
    root = sf_dir(sf)
    assert_matches_sql(jobs.vehicle_day_profile(spark, root), root, jobs.VEHICLE_DAY_PROFILE_SQL)


def test_day_summary_approx_within_five_percent(spark):
    root = sf_dir("sf0.01")
    exact = {r.report_date: r for r in jobs.day_summary(spark, root).collect()}
    approx = {r.report_date: r for r in jobs.day_summary_approx(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for day, e in exact.items():
        a = approx[day]
        assert abs(a.vehicles - e.vehicles) <= 0.05 * e.vehicles
        assert abs(a.stops - e.stops) <= 0.05 * max(e.stops, 1)
        assert math.isclose(a.distance_km, e.distance_km, rel_tol=1e-6)


def _pos(**kw):
    base = {f: None for f in transit.POSITION_COLUMNS}
    base.update(kw)
    return Row(**base)


def test_load_filter_edges(spark):
    ts = dt.datetime(2017, 7, 14, 0, 15, 24)
    rows = [_pos(timestamp=ts, vehicle_id="v", latitude=lat, longitude=lon)
            for lat, lon in [(0.0, 10.0), (90.0, -180.0), (0.0, 0.0), (90.1, 0.0),
                             (None, 10.0), (float("nan"), 1.0)]]
    df = spark.createDataFrame(rows, transit.BUS_POSITION_SCHEMA)
    out = transit.load_positions(df).collect()
    assert sorted((r.latitude, r.longitude) for r in out) == [(0.0, 10.0), (90.0, -180.0)]
    assert {(r.report_hour, r.report_date) for r in out} == {("2017-07-14 00:00:00", "2017-07-14")}


def test_distance_is_split_across_buckets_exactly(spark):
    # A vehicle crossing several hour buckets and a midnight: legs must equal the
    # sequential sum regardless of the bucket width.
    base = dt.datetime(2024, 1, 1, 22, 0, 0)
    rows = [_pos(timestamp=base + dt.timedelta(minutes=17 * i), vehicle_id="v1",
                 latitude=40.0 + i * 0.01, longitude=-73.0 - i * 0.02) for i in range(20)]
    df = spark.createDataFrame(rows, transit.BUS_POSITION_SCHEMA)
    one = transit.distance_traveled(df, bucket_minutes=1440).collect()[0]
    many = transit.distance_traveled(df, bucket_minutes=15).collect()[0]
    assert one.n_fixes == many.n_fixes == 20
    assert math.isclose(one.distance_km, many.distance_km, rel_tol=1e-12)


def _whole_report_shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning" in line and "trip_id#" in line for line in plan.splitlines())


def test_daily_figures_shuffle_no_whole_reports(spark):
    root = sf_dir("sf0.01")
    assert _whole_report_shuffles(jobs.vehicle_day_profile(spark, root)) == 0
    assert _whole_report_shuffles(jobs.day_summary(spark, root)) == 0


def test_reports_are_told_apart_by_any_column(spark):
    same = dict(timestamp=dt.datetime(2024, 1, 1, 8), vehicle_id="v", latitude=40.0, longitude=-73.0, speed=10.0)
    others = [dict(trip_id="a"), dict(route_id="a"), dict(trip_id="a", route_id=""), dict(trip_id="", route_id="a"),
              dict(trip_id="ab", route_id="c"), dict(trip_id="a", route_id="bc"), dict(trip_id="-"), dict(),
              dict(bearing=0.0), dict(bearing=float("nan"))]
    repeats = [dict(bearing=-0.0), dict(bearing=float("nan")), dict(trip_id="a"), dict()]
    df = spark.createDataFrame([_pos(**same, **o) for o in others + repeats], transit.BUS_POSITION_SCHEMA)
    profile = transit.vehicle_day_profile(df).first()
    assert (profile.n_fixes, profile.distance_km) == (len(others), 0.0)
    # Every distinct report weighs once in the day's mean speed.
    faster = spark.createDataFrame([_pos(**same | dict(speed=10.0 + len(others) + 1))], transit.BUS_POSITION_SCHEMA)
    day = transit.day_summary(df.union(faster)).first()
    assert (day.vehicles, day.stops, day.avg_speed, day.distance_km) == (1, 0, 11.0, 0.0)


def test_profile_keeps_reports_without_a_fix(spark):
    start = dt.datetime(2024, 1, 1, 22)
    rows = [_pos(timestamp=start + dt.timedelta(minutes=7 * i), vehicle_id="v", speed=[None, 20.0, 40.0, float("nan")][i % 4],
                 latitude=None if i % 3 == 1 or 5 < i < 15 else 40.0 + i, longitude=-73.0) for i in range(30)]
    rows += [_pos(timestamp=start, vehicle_id="unplaced", latitude=0.0, longitude=0.0), _pos(vehicle_id="v"), _pos(timestamp=start)]
    df = spark.createDataFrame(rows, transit.BUS_POSITION_SCHEMA)
    whole, *cut = [sorted(transit.vehicle_day_profile(df, window="20 minutes", bucket_minutes=m).collect()) for m in (1440, 60, 1)]
    assert [(r.vehicle_id, r.report_date.day, r.n_fixes, r.avg_speed, r.max_speed, r.excess_windows) for r in whole] == [
        ("unplaced", 1, 0, None, None, 0), ("v", 1, 6, 260 / 9, 40.0, 4), ("v", 2, 8, 30.0, 40.0, 3)]
    # Every fix lies on one meridian, so a day's legs add up to its span in latitude.
    degree = math.pi * 6371 / 180
    for profile in (whole, *cut):
        assert [r[:3] + r[5:] for r in profile] == [r[:3] + r[5:] for r in whole]
        assert [round(r.distance_km / degree, 6) for r in profile] == [0, 17, 12]


def test_route_centroid_of_two_points(spark):
    rows = [_pos(route_id="r", vehicle_id="v", latitude=40.0, longitude=-73.0),
            _pos(route_id="r", vehicle_id="v", latitude=42.0, longitude=-75.0)]
    df = spark.createDataFrame(rows, transit.BUS_POSITION_SCHEMA)
    r = transit.route_centroids(df).collect()[0]
    assert (r.latitude, r.longitude, r.n_positions) == (41.0, -74.0, 2)
    line = transit.route_report_lines(transit.route_centroids(df)).collect()[0].value
    assert line == "r -> (41.0, -74.0)"


@pytest.mark.parametrize("sf", SF)
def test_stop_headways_match_sql(spark, sf):
    assert_matches_sql(jobs.stop_headways(spark, sf_dir(sf)), sf_dir(sf), jobs.STOP_HEADWAYS_SQL)


def test_relational_sink_gets_every_value_as_text(spark):
    row = as_text_columns(spark.sql("SELECT 1.5D AS a, TIMESTAMP'2025-01-02 03:04:05' AS b, CAST(NULL AS INT) AS c, 'x' AS d"))
    assert {kind for _, kind in row.dtypes} == {"string"} and tuple(row.first()) == ("1.5", "2025-01-02 03:04:05", None, "x")


def test_route_report_file(spark, tmp_out):
    rows = spark.createDataFrame([("R1", 1.5, -2.0), (None, 0.25, 3.0)], "route_id string, latitude double, longitude double")
    transit.write_route_report(rows, tmp_out)
    assert sorted(r.value for r in spark.read.text(tmp_out).collect()) == ["R1 -> (1.5, -2.0)", "null -> (0.25, 3.0)"]
