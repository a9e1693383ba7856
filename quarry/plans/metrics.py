"""Host metric jobs over a folder holding `metric_samples.parquet` and `host_snapshots.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import metrics
from quarry.sources.tables import read_table


def samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_samples")


def host_metrics_export(spark: SparkSession, root: str) -> DataFrame:
    return metrics.capture_samples(read_table(spark, root, "host_snapshots"))


def host_exposition(spark: SparkSession, root: str) -> DataFrame:
    return metrics.exposition_text(read_table(spark, root, "host_snapshots"))


def counter_rate(spark: SparkSession, root: str) -> DataFrame:
    return metrics.counter_rate(samples(spark, root))


def cpu_utilization(spark: SparkSession, root: str, cores: int = 12) -> DataFrame:
    return metrics.cpu_utilization(samples(spark, root), cores)


def memory_usage(spark: SparkSession, root: str) -> DataFrame:
    return metrics.memory_usage(samples(spark, root))


def network_io(spark: SparkSession, root: str) -> DataFrame:
    return metrics.network_io(samples(spark, root))


def disk_available(spark: SparkSession, root: str) -> DataFrame:
    return metrics.disk_available(samples(spark, root))


def disk_free_percent(spark: SparkSession, root: str) -> DataFrame:
    return metrics.disk_free_percent(samples(spark, root))


def disk_activity(spark: SparkSession, root: str) -> DataFrame:
    return metrics.disk_activity(samples(spark, root))


def disk_free_stat(spark: SparkSession, root: str) -> DataFrame:
    return metrics.disk_free_stat(samples(spark, root))


def metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute summaries of every series, cheap to keep and to chart."""
    return metrics.rollup(samples(spark, root))


def disk_full_forecast(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """When each filesystem runs full, judged by its available space from `start` to `end`."""
    rows = metrics.disk_available(samples(spark, root))
    if start is not None:
        rows = rows.where(F.col("ts") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("ts") <= F.lit(end))
    return metrics.full_forecast(rows)


def host_dashboard(spark: SparkSession, root: str, start=None, end=None,
                   cores: int = 12) -> DataFrame:
    """All seven panels in one long table `(panel, series, ts, host, value)`.

    Panels: CPU per core and overall, memory (total, available, used, swap used),
    network transmit and receive, disk available, disk free percent, disk read and
    written, and the latest free-space stat. The sample table is read once, cleaned
    once and cached for the panels that share it; counter rates are computed once
    for all counters.
    """
    s = metrics.clean_samples(samples(spark, root))
    if start is not None:
        s = s.where(F.col("ts") >= F.lit(start))
    if end is not None:
        s = s.where(F.col("ts") <= F.lit(end))
    s = s.persist()
    cpu = metrics.cpu_utilization(s, cores).select(
        F.lit("cpu").alias("panel"), F.coalesce("cpu", F.lit("all")).alias("series"), "ts", "host",
        F.col("utilization").alias("value"))
    mem = metrics.memory_usage(s).select(
        F.lit("memory").alias("panel"), "ts", "host",
        F.inline(F.array(*[F.struct(F.lit(c).alias("series"), F.col(c).alias("value"))
                           for c in ("total_gib", "available_gib", "used_gib", "swap_used_gib")])))
    net = metrics.network_io(s).select(
        F.lit("network").alias("panel"), "ts", "host", "device",
        F.inline(F.array(F.struct(F.lit("transmit").alias("d"), F.col("transmit_rate").alias("value")),
                         F.struct(F.lit("receive").alias("d"), F.col("receive_rate").alias("value")))))
    net = net.select("panel", F.concat_ws(":", "device", "d").alias("series"), "ts", "host", "value")
    avail = metrics.disk_available(s).select(
        F.lit("disk_available").alias("panel"), F.col("device").alias("series"), "ts", "host",
        F.col("available_gib").alias("value"))
    free = metrics.disk_free_percent(s).select(
        F.lit("disk_free_percent").alias("panel"), F.col("device").alias("series"), "ts", "host",
        F.col("free_percent").alias("value"))
    io = metrics.disk_activity(s).select(
        F.lit("disk_io").alias("panel"), "ts", "host", "device",
        F.inline(F.array(F.struct(F.lit("read").alias("d"), F.col("read_rate").alias("value")),
                         F.struct(F.lit("written").alias("d"), F.col("written_rate").alias("value")))))
    io = io.select("panel", F.concat_ws(":", "device", "d").alias("series"), "ts", "host", "value")
    stat = metrics.disk_free_stat(s).select(
        F.lit("disk_free_stat").alias("panel"), F.col("device").alias("series"), "ts", "host",
        F.col("free_percent").alias("value"))
    cols = ["panel", "series", "ts", "host", "value"]
    out = cpu.select(cols)
    for part in (mem, net, avail, free, io, stat):
        out = out.unionByName(part.select(cols))
    return out


# DuckDB's isnan misses some stored NaN bit patterns; the text form catches them.
_CLEAN = """s AS (SELECT DISTINCT host, metric, labels, ts, value FROM metric_samples
      WHERE NOT isnan(value) AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan'))"""

_RATES = """p AS (SELECT host, metric, labels, ts, value, lag(ts) OVER w AS pts, lag(value) OVER w AS pv
      FROM s WHERE metric LIKE '%\\_total' ESCAPE '\\'
      WINDOW w AS (PARTITION BY host, metric, labels ORDER BY ts)),
r AS (SELECT t.ts, t.host, t.metric, t.labels,
             sum(CASE WHEN p.value >= p.pv THEN p.value - p.pv ELSE p.value END)
               / ((epoch_us(t.ts) - epoch_us(min(p.pts))) / 1e6) AS rate
      FROM s t JOIN p ON p.host = t.host AND p.metric = t.metric AND p.labels = t.labels
        AND p.pts > t.ts - INTERVAL 60 SECOND AND p.ts <= t.ts
      GROUP BY t.ts, t.host, t.metric, t.labels)"""

_DEVICE = """regexp_extract(labels, '(?:^|,)device="([^"]*)"', 1)"""

COUNTER_RATE_SQL = f"""
WITH {_CLEAN}, {_RATES}
SELECT ts, host, metric, labels, rate FROM r
"""

CPU_UTILIZATION_SQL = f"""
WITH {_CLEAN}, {_RATES},
c AS (SELECT *, CASE WHEN regexp_matches(labels, '(?:^|,)cpu="')
                     THEN regexp_extract(labels, '(?:^|,)cpu="([^"]*)"', 1) END AS cpu
      FROM r WHERE metric = 'node_cpu_seconds_total')
SELECT ts, host, cpu, sum(rate) / 12 AS utilization FROM c
GROUP BY GROUPING SETS ((ts, host, cpu), (ts, host))
"""

MEMORY_USAGE_SQL = f"""
WITH {_CLEAN},
g AS (SELECT ts, host,
        sum(CASE WHEN metric = 'node_memory_MemTotal_bytes' THEN value END) AS mt,
        sum(CASE WHEN metric = 'node_memory_MemAvailable_bytes' THEN value END) AS ma,
        sum(CASE WHEN metric = 'node_memory_SwapTotal_bytes' THEN value END) AS st,
        sum(CASE WHEN metric = 'node_memory_SwapFree_bytes' THEN value END) AS sf
      FROM s WHERE metric IN ('node_memory_MemTotal_bytes', 'node_memory_MemAvailable_bytes',
                              'node_memory_SwapTotal_bytes', 'node_memory_SwapFree_bytes')
      GROUP BY ts, host)
SELECT ts, host, mt / 1073741824 AS total_gib, ma / 1073741824 AS available_gib,
       (mt - ma) / 1073741824 AS used_gib, (st - sf) / 1073741824 AS swap_used_gib FROM g
"""

NETWORK_IO_SQL = f"""
WITH {_CLEAN}, {_RATES},
d AS (SELECT *, {_DEVICE} AS device FROM r
      WHERE metric IN ('node_network_transmit_bytes_total', 'node_network_receive_bytes_total'))
SELECT ts, host, device,
       sum(CASE WHEN metric = 'node_network_transmit_bytes_total' THEN rate END) AS transmit_rate,
       sum(CASE WHEN metric = 'node_network_receive_bytes_total' THEN rate END) AS receive_rate
FROM d WHERE device <> 'lo' GROUP BY ts, host, device
"""

DISK_ACTIVITY_SQL = f"""
WITH {_CLEAN}, {_RATES},
d AS (SELECT *, {_DEVICE} AS device FROM r
      WHERE metric IN ('node_disk_read_bytes_total', 'node_disk_written_bytes_total'))
SELECT ts, host, device,
       sum(CASE WHEN metric = 'node_disk_read_bytes_total' THEN rate END) AS read_rate,
       sum(CASE WHEN metric = 'node_disk_written_bytes_total' THEN rate END) AS written_rate
FROM d GROUP BY ts, host, device
"""

DISK_AVAILABLE_SQL = f"""
WITH {_CLEAN}
SELECT ts, host, {_DEVICE} AS device, sum(value) / 1073741824 AS available_gib
FROM s WHERE metric = 'node_filesystem_avail_bytes'
  AND {_DEVICE} NOT IN ('tmpfs', 'gvfsd-fuse')
GROUP BY ts, host, device
"""

_FREE_PERCENT = f"""f AS (SELECT ts, host, labels, {_DEVICE} AS device, value FROM s
      WHERE metric = 'node_filesystem_free_bytes' AND {_DEVICE} NOT IN ('tmpfs', 'gvfsd-fuse')),
z AS (SELECT ts, host, labels, value FROM s WHERE metric = 'node_filesystem_size_bytes'),
fp AS (SELECT f.ts, f.host, f.device, 100 * sum(f.value) / sum(z.value) AS free_percent
       FROM f JOIN z USING (ts, host, labels) GROUP BY f.ts, f.host, f.device
       HAVING sum(z.value) <> 0)"""

DISK_FREE_PERCENT_SQL = f"""
WITH {_CLEAN}, {_FREE_PERCENT}
SELECT ts, host, device, free_percent FROM fp
"""

DISK_FREE_STAT_SQL = f"""
WITH {_CLEAN}, {_FREE_PERCENT},
l AS (SELECT host, device, max(ts) AS ts FROM fp WHERE NOT isnan(free_percent) GROUP BY host, device)
SELECT l.host, l.device, l.ts, fp.free_percent,
       (CASE WHEN fp.free_percent >= 90 THEN 90 WHEN fp.free_percent >= 70 THEN 70
             WHEN fp.free_percent >= 40 THEN 40 WHEN fp.free_percent >= 20 THEN 20
             WHEN fp.free_percent >= 10 THEN 10 ELSE 0 END)::INT AS band
FROM l JOIN fp USING (host, device, ts)
"""


METRIC_ROLLUP_SQL = """
WITH s AS (SELECT DISTINCT ts, host, metric, labels, value FROM metric_samples
           WHERE NOT isnan(value) AND CAST(value AS VARCHAR) <> 'nan'),
d AS (SELECT *, lag(value) OVER (PARTITION BY host, metric, labels ORDER BY ts) AS p FROM s)
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, host, metric, labels, count(*) AS n_samples,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value, arg_max(value, ts) AS last_value,
       sum(CASE WHEN metric LIKE '%\\_total' ESCAPE '\\' AND p IS NOT NULL
                THEN CASE WHEN value >= p THEN value - p ELSE value END END) AS increase
FROM d GROUP BY ALL
"""

DISK_FULL_FORECAST_SQL = f"""
WITH a AS (SELECT * FROM ({DISK_AVAILABLE_SQL}) WHERE isfinite(available_gib)),
f AS (SELECT host, device, max(ts) AS ts, arg_max(available_gib, ts) AS available_gib,
             regr_slope(available_gib, epoch_us(ts) / 86400e6 - 20000) AS s, avg(available_gib) AS y,
             avg(epoch_us(ts) / 86400e6 - 20000) AS x FROM a GROUP BY host, device),
g AS (SELECT *, CASE WHEN abs(s) < 1e-6 THEN 0.0 ELSE s END AS k FROM f),
l AS (SELECT *, y + k * (epoch_us(ts) / 86400e6 - 20000 - x) AS line FROM g)
SELECT host, device, ts, available_gib, k AS gib_per_day,
       CASE WHEN k < 0 THEN CASE WHEN line <= 0 THEN 0.0 ELSE -24 * line / k END END AS hours_left
FROM l
"""
