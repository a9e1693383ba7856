import datetime as dt
import math
import re

import pytest

from table_checks import assert_matches_sql, sf_dir
from quarry.operators import metrics
from quarry.plans import metrics as jobs

SF = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", SF)
@pytest.mark.parametrize("name", ["metric_rollup", "disk_full_forecast", "counter_rate", "cpu_utilization", "memory_usage", "network_io",
                                  "disk_activity", "disk_available", "disk_free_percent",
                                  "disk_free_stat"])
def test_metric_jobs_match_sql(spark, sf, name):
    root = sf_dir(sf)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, getattr(jobs, f"{name.upper()}_SQL"))


def _parse_capture(kind, text):
    """Brute-force reading of one capture, line by line."""
    text = text.replace("\r\n", "\n")
    lines = text.split("\n")[:-1]
    out = []
    if kind == "iostat":
        for i, line in enumerate(lines):
            if "avg-cpu:" in line:
                if i + 1 < len(lines):
                    values = lines[i + 1].split()[:6]
                    if len(values) == 6 and all(v.replace(".", "", 1).isdigit() and "." in v for v in values):
                        for mode, k in (("user", 0), ("nice", 1), ("system", 2), ("iowait", 3), ("idle", 5)):
                            out.append(("cpu_avg_percent", f'mode="{mode}"', float(values[k])))
                break
        header = None
        for i, line in enumerate(lines):
            if "Device" in line and line.split()[-4:] == ["kB_dscd/s", "kB_read", "kB_wrtn", "kB_dscd"]:
                header = i
                break
        if header is not None:
            for line in lines[header + 1:]:
                f = line.split()
                if len(f) < 7 or not re.match(r"(sd|xvd|nvme|hd)", f[0]):
                    continue
                try:
                    vals = [float(f[k]) for k in (1, 2, 3, 5, 6)]
                except ValueError:
                    continue
                names = ("io_tps", "io_read_rate", "io_write_rate", "io_read_bytes", "io_write_bytes")
                for n, v in zip(names, vals):
                    out.append((n, f'device="{f[0]}"', v if n == "io_tps" else v * 1024))
    else:
        for line in lines:
            m = re.match(r"([^:]*):\s*(\d+)\s*(\w*)", line)
            if not m:
                continue
            key = m.group(1).strip().lower().replace(" ", "_").replace("(", "_").replace(")", "_")
            v = float(m.group(2))
            out.append((f"meminfo_{key}", "", v * 1024 if m.group(3).lower() == "kb" else v))
    return out


@pytest.mark.parametrize("sf", SF)
def test_capture_parser_matches_brute_force(spark, sf):
    root = sf_dir(sf)
    snaps = spark.read.parquet(f"{root}/host_snapshots.parquet").dropDuplicates(["host", "kind", "ts"]).collect()
    expected = sorted((s.host, s.ts, m, l, v) for s in snaps for m, l, v in _parse_capture(s.kind, s.text))
    got = sorted(tuple(r) for r in jobs.host_metrics_export(spark, root).collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:4] == e[:4] and math.isclose(g[4], e[4], rel_tol=1e-12)


# A made-up iostat capture: discard header, a loop device, an unreadable number, CRLF
# line ends and an unterminated last line.
IOSTAT = ("Linux 6.8.0 (h.example) \t01/01/2025 \t_x86_64_\t(4 CPU)\r\n\r\n"
          "avg-cpu:  %user   %nice %system %iowait  %steal   %idle\r\n"
          "           1.50    0.00    2.25    0.10    0.05   96.10\r\n\r\n"
          "Device            tps    kB_read/s    kB_wrtn/s    kB_dscd/s    kB_read    kB_wrtn    kB_dscd\r\n"
          "loop0            0.10         1.00         0.00         0.00        10          0          0\r\n"
          "nvme0n1          3.00         2.00         4.00         0.00       100        200          0\r\n"
          "sda              n/a          2.00         4.00         0.00       100        200          0\r\n"
          "sdb              1.00         1.00         1.00         0.00         1          1")
MEMINFO = "MemTotal:  16 kB\nHugePages_Total:       0\nActive(anon):  2 kB\nbroken line\nTail: 5 kB"


def test_capture_parser_edges(spark):
    ts = dt.datetime(2025, 1, 1, 0, 0, 0)
    df = spark.createDataFrame([("h", ts, "iostat", IOSTAT), ("h", ts, "meminfo", MEMINFO)],
                               "host string, ts timestamp, kind string, text string")
    got = {(r.metric, r.labels): r.value for r in metrics.capture_samples(df).collect()}
    assert got[("cpu_avg_percent", 'mode="idle"')] == 96.10
    assert ("cpu_avg_percent", 'mode="steal"') not in got
    assert got[("io_read_bytes", 'device="nvme0n1"')] == 100 * 1024
    assert got[("io_tps", 'device="nvme0n1"')] == 3.0
    assert not any('sda' in l or 'loop0' in l or 'sdb' in l for _, l in got)
    assert got[("meminfo_memtotal", "")] == 16 * 1024
    assert got[("meminfo_hugepages_total", "")] == 0
    assert got[("meminfo_active_anon_", "")] == 2048
    assert ("meminfo_tail", "") not in got
    text = {r.kind: r.exposition for r in metrics.exposition_text(df).collect()}
    assert text["meminfo"].startswith("# Timestamp: 1735689600")
    assert "meminfo_memtotal 16384\n" in text["meminfo"] and text["meminfo"].endswith("\n")
    assert 'io_read_rate{device="nvme0n1"} 2048\n' in text["iostat"]


def _samples(spark, rows):
    return spark.createDataFrame(rows, "ts timestamp, host string, metric string, labels string, value double")


def test_counter_rate_reset_and_bucket_edges(spark):
    base = dt.datetime(2025, 1, 1, 0, 59, 30)
    vals = [10.0, 20.0, 5.0, 15.0, 15.0]
    rows = [(base + dt.timedelta(seconds=15 * i), "h", "c_total", "", v) for i, v in enumerate(vals)]
    rows.append(rows[1])
    out = {r.ts: r.rate for r in metrics.counter_rate(_samples(spark, rows), bucket_seconds=60).collect()}
    # At 01:00:30 the range (00:59:30, 01:00:30] holds 20, 5, 15, 15: increases 5 (reset) + 10 + 0.
    assert math.isclose(out[base + dt.timedelta(seconds=60)], 15.0 / 45.0)
    assert base not in out
    same = {r.ts: r.rate for r in metrics.counter_rate(_samples(spark, rows), bucket_seconds=3600).collect()}
    assert out.keys() == same.keys()
    assert all(math.isclose(out[k], same[k]) for k in out)


def test_threshold_band(spark):
    df = spark.createDataFrame([(5.0,), (10.0,), (69.9,), (95.0,)], "v double")
    got = [r.b for r in df.select(metrics.threshold_band(df.v).alias("b")).collect()]
    assert got == [0, 10, 40, 90]


def test_dashboard_has_every_panel(spark):
    out = jobs.host_dashboard(spark, sf_dir("sf0.001"))
    panels = {r.panel for r in out.select("panel").distinct().collect()}
    assert panels == {"cpu", "memory", "network", "disk_available", "disk_free_percent",
                      "disk_io", "disk_free_stat"}


def _label(labels, name):
    m = re.search(rf'(?:^|,){name}="((?:[^"\\]|\\.)*)"', labels)
    return m.group(1) if m else None


@pytest.mark.parametrize("sf", SF)
def test_sum_by_matches_brute_force(spark, sf):
    samples = metrics.clean_samples(jobs.samples(spark, sf_dir(sf))).where(
        "metric = 'node_cpu_seconds_total'")
    got = {(r.ts, r.host, r.mode): r.value for r in metrics.sum_by(samples, ["host", "mode"]).collect()}
    expected = {}
    for r in samples.collect():
        k = (r.ts, r.host, _label(r.labels, "mode"))
        expected[k] = expected.get(k, 0.0) + r.value
    assert got.keys() == expected.keys() and got
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-9, abs_tol=1e-9) for k in got)


def test_combine_series_keeps_matched_series_only(spark):
    ts = dt.datetime(2024, 1, 1)
    a = spark.createDataFrame([(ts, "h", "free", 'd="x"', 4.0), (ts, "h", "free", 'd="y"', 1.0),
                               (ts, "h", "free", 'd="z"', 2.0)],
                              "ts timestamp, host string, metric string, labels string, value double")
    b = spark.createDataFrame([(ts, "h", "size", 'd="x"', 8.0), (ts, "h", "size", 'd="y"', 0.0)],
                              "ts timestamp, host string, metric string, labels string, value double")
    got = {r.labels: r.value for r in metrics.combine_series(a, b, "/").collect()}
    assert got == {'d="x"': 0.5, 'd="y"': None}
    assert {r.value for r in metrics.combine_series(a, b, "-").collect()} == {-4.0, 1.0}
    with pytest.raises(ValueError):
        metrics.combine_series(a, b, "%")


def test_capture_without_text_gives_no_samples(spark):
    ts = dt.datetime(2025, 1, 1, 0, 0, 0)
    df = spark.createDataFrame([("h", ts, "iostat", None), ("h", ts, "meminfo", None),
                                ("h", ts, "other", "x: 1 kB\n")],
                               "host string, ts timestamp, kind string, text string")
    assert metrics.capture_samples(df).count() == 0
    text = {r.kind: r.exposition for r in metrics.exposition_text(df).collect()}
    assert text["iostat"] is None and text["meminfo"] is None
    assert text["other"] == "# Timestamp: 1735689600.000000\n\n"


def test_select_series_by_metric_labels_and_time(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(t + dt.timedelta(seconds=i), "h", metric, labels, float(i)) for i, (metric, labels) in enumerate(
        [("a", 'device="lo"'), ("a", 'device="eth0"'), ("a", ""), ("b", ""), ("a", 'device="eth1"')])]
    samples = spark.createDataFrame(rows, "ts timestamp, host string, metric string, labels string, value double")
    values = lambda df: sorted(row.value for row in df.collect())
    assert values(metrics.select_series(samples, "a", {"device": "lo"})) == [1, 2, 4]
    assert values(metrics.select_series(samples, "a", {"device": ""})) == [0, 1, 4]
    assert values(metrics.select_series(samples, "a", start=rows[1][0], end=rows[2][0])) == [1, 2]


def test_forecast_of_a_shrinking_disk(spark):
    """Made-up disks: one loses 2 GiB an hour, one grows, one was seen once, one is past its end."""
    t = dt.datetime(2025, 1, 1)
    rows = [(t + dt.timedelta(hours=i), "h", device, space) for device, spaces in
            {"down": [10.0, 8.0, 6.0], "up": [1.0, 2.0], "once": [5.0], "gone": [4.0, 0.0, 0.0], "flat": [3.0, 3.0]}.items()
            for i, space in enumerate(spaces)]
    found = {r.device: r for r in metrics.full_forecast(
        spark.createDataFrame(rows, "ts timestamp, host string, device string, available_gib double")).collect()}
    assert math.isclose(found["down"].hours_left, 3, rel_tol=1e-6) and math.isclose(found["down"].gib_per_day, -48, rel_tol=1e-6)
    assert found["up"].hours_left is None and found["once"].gib_per_day is None and found["once"].hours_left is None
    assert found["gone"].hours_left == 0 and found["flat"].gib_per_day == 0 and found["flat"].hours_left is None
