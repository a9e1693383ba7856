"""Host metrics: parsing raw captures into samples, counter rates and dashboard panels.

Samples are rows `(ts, host, metric, labels, value)`; `labels` is the text
`k="v",k2="v2"` in a fixed order per series ('' when none), and a series is
(host, metric, labels) compared as text.

Parsing runs entirely on array expressions inside each capture row, so it needs
no shuffle. Rates use a window per series over a trailing range; each series is
cut into time buckets that carry the preceding range as read-only context, so a
very long or very dense series is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.ordering import previous_in_order

GIB = float(2 ** 30)

# Columns of an iostat device table with discards, after the device name.
DEVICE_COLUMNS = ("tps", "kB_read/s", "kB_wrtn/s", "kB_dscd/s", "kB_read", "kB_wrtn", "kB_dscd")
DEVICE_PREFIX = r"^(sd|xvd|nvme|hd)"
MEMINFO_LINE = r"^([^:]*):\s*(\d+)\s*(\w*)"

# iostat avg-cpu columns exported, by 1-based position; the fifth (steal) is dropped.
CPU_MODES = (("user", 1), ("nice", 2), ("system", 3), ("iowait", 4), ("idle", 6))
# iostat device fields exported: (metric, 0-based field, multiplier to bytes).
DEVICE_FIELDS = (("io_tps", 1, 1.0), ("io_read_rate", 2, 1024.0), ("io_write_rate", 3, 1024.0),
                 ("io_read_bytes", 5, 1024.0), ("io_write_bytes", 6, 1024.0))


def _sample(metric: Column, labels: Column, value: Column) -> Column:
    return F.struct(metric.alias("metric"), labels.alias("labels"), value.alias("value"))


def _complete_lines(text: Column) -> Column:
    """Lines that end in a line break; CRLF counts as LF, the unterminated tail is dropped."""
    parts = F.split(F.regexp_replace(text, "\r\n", "\n"), "\n")
    return F.slice(parts, 1, F.size(parts) - 1)


def _is_device_header(line: Column) -> Column:
    fields = F.split(F.trim(line), r"\s+")
    last = F.slice(fields, F.greatest(F.size(fields) - len(DEVICE_COLUMNS) + 1, F.lit(1)), len(DEVICE_COLUMNS))
    return line.contains("Device") & (F.array_join(last, " ") == " ".join(DEVICE_COLUMNS))


def _iostat_samples(cpu_line: Column, device_fields: Column) -> Column:
    """CPU samples from the line after 'avg-cpu:', device samples from the split lines after the header."""
    values = F.slice(F.split(F.trim(cpu_line), r"\s+"), 1, 6)
    decimals = F.size(F.filter(values, lambda v: v.rlike(r"^[0-9]+[.][0-9]+$")))
    ok = F.coalesce(decimals == 6, F.lit(False))
    cpu = F.when(ok, F.array(*[
        _sample(F.lit("cpu_avg_percent"), F.lit(f'mode="{mode}"'),
                F.get(values, idx - 1).try_cast("double"))
        for mode, idx in CPU_MODES])).otherwise(F.array())

    def usable(f: Column) -> Column:
        cond = (F.size(f) >= 7) & F.get(f, 0).rlike(DEVICE_PREFIX)
        for _, idx, _ in DEVICE_FIELDS:
            cond = cond & F.get(f, idx).try_cast("double").isNotNull()
        return cond

    def device_samples(f: Column) -> Column:
        label = F.format_string('device="%s"', F.get(f, 0))
        return F.array(*[_sample(F.lit(m), label, F.get(f, idx).try_cast("double") * F.lit(mul))
                         for m, idx, mul in DEVICE_FIELDS])

    devices = F.flatten(F.transform(F.filter(device_fields, usable), device_samples))
    return F.concat(cpu, devices)


def _meminfo_samples(lines: Column) -> Column:
    def sample(l: Column) -> Column:
        key = F.trim(F.regexp_extract(l, MEMINFO_LINE, 1))
        n = F.regexp_extract(l, MEMINFO_LINE, 2).cast("double")
        unit = F.lower(F.regexp_extract(l, MEMINFO_LINE, 3))
        name = F.concat(F.lit("meminfo_"), F.translate(F.lower(key), " ()", "___"))
        return _sample(name, F.lit(""), F.when(unit == "kb", n * 1024.0).otherwise(n))

    return F.transform(F.filter(lines, lambda l: l.rlike(MEMINFO_LINE)), sample)


def distinct_captures(snapshots: DataFrame) -> DataFrame:
    """Rows equal in host, kind and ts are copies; keep one."""
    return snapshots.dropDuplicates(["host", "kind", "ts"])


def _staged(df: DataFrame, **cols: Column) -> DataFrame:
    """Adds `cols` behind a one-row generator, so they are evaluated once per row.

    Projections are merged by the optimizer, which would copy these expressions
    into every place that uses them, including the bodies of per-line functions;
    a generator cannot be merged through, so later steps read the stored values.
    """
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in cols.items()]))))


def parse_captures(snapshots: DataFrame) -> DataFrame:
    """Adds `samples`: array<struct<metric, labels, value>> in exposition order.

    The lines, the positions of the 'avg-cpu:' marker and the device header, and the
    split fields of the device lines are each computed once per capture.
    """
    iostat = F.col("kind") == "iostat"
    lines = F.col("_lines")
    staged = _staged(snapshots, _lines=_complete_lines(F.col("text")))
    staged = _staged(
        staged,
        _marker=F.when(iostat, F.array_position(
            F.transform(lines, lambda l: F.instr(l, "avg-cpu:") > 0), True).cast("int")),
        _header=F.when(iostat, F.array_position(
            F.transform(lines, _is_device_header), True).cast("int")))
    marker, header = F.col("_marker"), F.col("_header")
    after_header = F.when(header > 0, F.slice(lines, header + 1, F.size(lines))) \
        .otherwise(F.array().cast("array<string>"))
    staged = _staged(
        staged,
        _cpu_line=F.when((marker > 0) & (marker < F.size(lines)), F.element_at(lines, marker + 1)),
        _device_fields=F.transform(after_header, lambda l: F.split(F.trim(l), r"\s+")))
    samples = (F.when(iostat, F.when(lines.isNotNull(),
                                     _iostat_samples(F.col("_cpu_line"), F.col("_device_fields"))))
               .when(F.col("kind") == "meminfo", _meminfo_samples(lines))
               .otherwise(F.array()))
    return staged.withColumn("samples", samples).drop(
        "_lines", "_marker", "_header", "_cpu_line", "_device_fields")


def capture_samples(snapshots: DataFrame) -> DataFrame:
    """One row per parsed sample: `(host, ts, metric, labels, value)`."""
    parsed = parse_captures(distinct_captures(snapshots))
    return (parsed.select("host", "ts", F.inline("samples"))
            .select("host", "ts", "metric", "labels", "value"))


def _number_text(v: Column) -> Column:
    return F.regexp_replace(F.format_string("%.6f", v), r"\.?0+$", "")


def exposition_text(snapshots: DataFrame) -> DataFrame:
    """Per capture: '# Timestamp: <epoch s>', then `name{labels} value` lines, then a final newline."""
    parsed = parse_captures(distinct_captures(snapshots))

    def line(s: Column) -> Column:
        labels = F.when(s["labels"] == "", F.lit("")).otherwise(F.concat(F.lit("{"), s["labels"], F.lit("}")))
        return F.concat(s["metric"], labels, F.lit(" "), _number_text(s["value"]))

    stamp = F.format_string("%.6f", F.unix_micros("ts") / 1e6)
    body = F.array_join(F.transform("samples", line), "\n")
    return parsed.select("host", "ts", "kind", F.concat(
        F.lit("# Timestamp: "), stamp, F.lit("\n"), body, F.lit("\n")).alias("exposition"))


def label_value(labels: Column, name: str) -> Column:
    """The value of label `name` in a `k="v",...` text, NULL when the label is absent."""
    pattern = f'(?:^|,){name}="((?:[^"\\\\]|\\\\.)*)"'
    return F.when(labels.rlike(pattern), F.regexp_extract(labels, pattern, 1))


def clean_samples(samples: DataFrame) -> DataFrame:
    """Exact repeated samples once, NaN values dropped."""
    return (samples.dropDuplicates(["host", "metric", "labels", "ts"])
            .where(~F.isnan("value")))


def counter_rate(samples: DataFrame, metrics: Sequence[str] | None = None,
                 range_seconds: int = 60, bucket_seconds: int = 3600) -> DataFrame:
    """Per-second increase of each counter series over (t - range, t], at every sample time t.

    Counters are metrics ending in '_total' (or the given `metrics`). A drop between
    consecutive samples is a reset and counts the new value as the increase. The
    increase is divided by the seconds between the first and last sample of the
    range; fewer than two samples give no row. No extrapolation.
    """
    s = clean_samples(samples)
    s = s.where(F.col("metric").isin(list(metrics)) if metrics is not None
                else F.col("metric").endswith("_total"))
    range_us = range_seconds * 1_000_000
    bucket_us = bucket_seconds * 1_000_000
    if bucket_us < range_us:
        raise ValueError("bucket_seconds must be at least range_seconds")
    s = s.withColumn("_us", F.unix_micros("ts")).withColumn("_b", F.floor(F.col("_us") / bucket_us))
    # Samples within one range of the next bucket are copied into it as context.
    context = (s.where(F.col("_us") > (F.col("_b") + 1) * bucket_us - range_us)
               .withColumn("_b", F.col("_b") + 1).withColumn("_ctx", F.lit(True)))
    rows = s.withColumn("_ctx", F.lit(False)).unionByName(context)
    series = Window.partitionBy("host", "metric", "labels", "_b").orderBy("_us")
    prev = F.lag("value").over(series)
    delta = F.when(prev.isNull(), F.lit(0.0)).when(F.col("value") >= prev, F.col("value") - prev) \
        .otherwise(F.col("value"))
    frame = series.rangeBetween(-(range_us - 1), 0)
    rated = (rows.withColumn("_d", delta)
             .withColumn("_n", F.count(F.lit(1)).over(frame))
             .withColumn("_first_us", F.first("_us").over(frame))
             .withColumn("_inc", F.sum("_d").over(frame) - F.first("_d").over(frame)))
    return (rated.where(~F.col("_ctx") & (F.col("_n") >= 2))
            .select("ts", "host", "metric", "labels",
                    (F.col("_inc") / ((F.col("_us") - F.col("_first_us")) / 1e6)).alias("rate")))


def cpu_utilization(samples: DataFrame, cores: int = 12,
                    exclude_modes: Sequence[str] = ()) -> DataFrame:
    """Summed CPU-seconds rate per cpu and per host, divided by `cores`; idle is included."""
    rates = counter_rate(samples, ["node_cpu_seconds_total"])
    if exclude_modes:
        rates = rates.where(~F.coalesce(label_value(F.col("labels"), "mode"), F.lit(""))
                            .isin(list(exclude_modes)))
    rates = rates.withColumn("cpu", label_value(F.col("labels"), "cpu"))
    return (rates.groupingSets([["ts", "host", "cpu"], ["ts", "host"]], "ts", "host", "cpu")
            .agg((F.sum("rate") / F.lit(float(cores))).alias("utilization"), F.grouping("cpu").alias("_all"))
            .where("cpu IS NOT NULL OR _all = 1")
            .select("ts", "host", "cpu", "utilization"))


MEMORY_GAUGES = ("node_memory_MemTotal_bytes", "node_memory_MemAvailable_bytes",
                 "node_memory_SwapTotal_bytes", "node_memory_SwapFree_bytes")


def memory_usage(samples: DataFrame) -> DataFrame:
    """GiB total, available, used (total - available) and swap used per host and sample time."""
    s = clean_samples(samples).where(F.col("metric").isin(list(MEMORY_GAUGES)))

    def gauge(name: str) -> Column:
        return F.sum(F.when(F.col("metric") == name, F.col("value")))

    g = s.groupBy("ts", "host").agg(*[gauge(m).alias(m) for m in MEMORY_GAUGES])
    total, avail, swap_total, swap_free = (F.col(m) for m in MEMORY_GAUGES)
    return g.select("ts", "host", (total / GIB).alias("total_gib"),
                    (avail / GIB).alias("available_gib"),
                    ((total - avail) / GIB).alias("used_gib"),
                    ((swap_total - swap_free) / GIB).alias("swap_used_gib"))


def _device(labels: Column) -> Column:
    return F.coalesce(label_value(labels, "device"), F.lit(""))


def _paired_rates(rates: DataFrame, first: str, second: str, a: str, b: str) -> DataFrame:
    """Per host, ts and device: summed rates of two counters side by side, NULL when absent."""
    return (rates.withColumn("device", _device(F.col("labels")))
            .groupBy("ts", "host", "device")
            .agg(F.sum(F.when(F.col("metric") == first, F.col("rate"))).alias(a),
                 F.sum(F.when(F.col("metric") == second, F.col("rate"))).alias(b)))


def network_io(samples: DataFrame, exclude_devices: Sequence[str] = ("lo",)) -> DataFrame:
    tx, rx = "node_network_transmit_bytes_total", "node_network_receive_bytes_total"
    rates = counter_rate(samples, [tx, rx])
    rates = rates.where(~_device(F.col("labels")).isin(list(exclude_devices)))
    return _paired_rates(rates, tx, rx, "transmit_rate", "receive_rate")


def disk_activity(samples: DataFrame) -> DataFrame:
    rd, wr = "node_disk_read_bytes_total", "node_disk_written_bytes_total"
    return _paired_rates(counter_rate(samples, [rd, wr]), rd, wr, "read_rate", "written_rate")


FILESYSTEM_EXCLUDED = ("tmpfs", "gvfsd-fuse")


def _filesystem(samples: DataFrame, metrics: Sequence[str],
                exclude: Sequence[str] = FILESYSTEM_EXCLUDED) -> DataFrame:
    s = clean_samples(samples).where(F.col("metric").isin(list(metrics)))
    s = s.withColumn("device", _device(F.col("labels")))
    return s.where(~F.col("device").isin(list(exclude)))


def disk_available(samples: DataFrame) -> DataFrame:
    s = _filesystem(samples, ["node_filesystem_avail_bytes"])
    return (s.groupBy("ts", "host", "device")
            .agg((F.sum("value") / GIB).alias("available_gib")))


def disk_free_percent(samples: DataFrame) -> DataFrame:
    """100 x sum(free) / sum(size) per device over series that have both at that time."""
    s = _filesystem(samples, ["node_filesystem_free_bytes", "node_filesystem_size_bytes"])
    per_series = (s.groupBy("ts", "host", "labels", "device")
                  .agg(F.sum(F.when(F.col("metric") == "node_filesystem_free_bytes",
                                    F.col("value"))).alias("free"),
                       F.sum(F.when(F.col("metric") == "node_filesystem_size_bytes",
                                    F.col("value"))).alias("size"))
                  .where(F.col("free").isNotNull() & F.col("size").isNotNull()))
    per_device = (per_series.groupBy("ts", "host", "device")
                  .agg(F.sum("free").alias("free"), F.sum("size").alias("size"))
                  .where(F.col("size") != 0))
    return per_device.select("ts", "host", "device",
                             (F.lit(100.0) * F.col("free") / F.col("size")).alias("free_percent"))


def threshold_band(value: Column, steps: Sequence[float] = (10, 20, 40, 70, 90)) -> Column:
    """The highest step not above the value, 0 below the lowest step."""
    out = F.lit(0)
    for step in sorted(steps):
        out = F.when(value >= F.lit(float(step)), F.lit(int(step))).otherwise(out)
    return out


def disk_free_stat(samples: DataFrame) -> DataFrame:
    """Latest non-NULL free percentage per host and device, with its threshold band."""
    fp = disk_free_percent(samples).where(F.col("free_percent").isNotNull()
                                          & ~F.isnan("free_percent"))
    latest = (fp.groupBy("host", "device")
              .agg(F.max_by(F.struct("ts", "free_percent"), F.col("ts")).alias("r")))
    return latest.select("host", "device", F.col("r.ts").alias("ts"),
                         F.col("r.free_percent").alias("free_percent"),
                         threshold_band(F.col("r.free_percent")).alias("band"))


def select_series(samples: DataFrame, metric: str, matchers: dict[str, str] | None = None,
                  start=None, end=None) -> DataFrame:
    """Samples of one metric whose labels differ from each `matchers` value (absent = '')."""
    s = samples.where(F.col("metric") == metric)
    for name, excluded in (matchers or {}).items():
        s = s.where(F.coalesce(label_value(F.col("labels"), name), F.lit("")) != excluded)
    if start is not None:
        s = s.where(F.col("ts") >= F.lit(start))
    if end is not None:
        s = s.where(F.col("ts") <= F.lit(end))
    return s


def sum_by(samples: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Values summed per sample time and the kept labels: `(ts, *keep, value)`.

    A kept name that is a column (such as `host`) groups by that column; any other
    name is a label read from `labels`. Series lacking a kept label share the NULL
    group for it. The sum is a partial aggregate, so each task reduces its own
    series before the shuffle.
    """
    groups = [F.col(k) if k in samples.columns else label_value(F.col("labels"), k).alias(k)
              for k in keep]
    return samples.groupBy("ts", *groups).agg(F.sum("value").alias("value"))


_SERIES_OPS = {"+": lambda a, b: a + b, "-": lambda a, b: a - b, "*": lambda a, b: a * b,
               "/": lambda a, b: F.try_divide(a, b)}


def combine_series(a: DataFrame, b: DataFrame, op: str,
                   on: Sequence[str] = ("ts", "host", "labels")) -> DataFrame:
    """`a op b` for the series present in both at the same time: `(*on, value)`.

    Series are matched on `on` (the metric name is not part of the match); a series
    in only one input drops out. Division by zero gives NULL.
    """
    if op not in _SERIES_OPS:
        raise ValueError(f"unsupported operator {op!r}")
    left = a.select(*on, F.col("value").alias("_a"))
    right = b.select(*on, F.col("value").alias("_b"))
    joined = left.join(right, list(on))
    return joined.select(*on, _SERIES_OPS[op](F.col("_a"), F.col("_b")).alias("value"))


def rollup(samples: DataFrame, window: str = "5 minutes") -> DataFrame:
    """One row per series and window with its number of samples, extremes, mean, last value and increase.

    `increase` is for counters (metrics ending in `_total`): each sample adds its rise since the series'
    previous sample, or its own value after a reset, to its own window. It is NULL for other metrics, and for a
    window that holds only the series' first sample.
    """
    series = ["host", "metric", "labels"]
    points = previous_in_order(clean_samples(samples), series, "ts", [], ["value"])
    before, value = F.col("prev.value"), F.col("value")
    rise = F.when(F.col("metric").endswith("_total") & F.col("prev").isNotNull(),
                  F.when(value >= before, value - before).otherwise(value))
    return (points.groupBy(F.window("ts", window).alias("w"), *series)
            .agg(F.count(F.lit(1)).alias("n_samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.avg("value").alias("avg_value"), F.max_by("value", "ts").alias("last_value"), F.sum(rise).alias("increase"))
            .select(F.col("w.start").alias("window_start"), *series, "n_samples", "min_value", "max_value", "avg_value",
                    "last_value", "increase"))


def full_forecast(available: DataFrame) -> DataFrame:
    """When each filesystem runs full, by a straight line through its rows `(ts, host, device, available_gib)`.

    `gib_per_day` is the line's slope: NULL for a single time, 0 below a millionth. `hours_left` runs from the
    latest row to where the line meets 0; it is NULL unless space shrinks.
    """
    space = F.col("available_gib")
    days = F.unix_micros("ts") / 86_400e6
    fits = (available.where(space.isNotNull() & ~F.isnan(space) & (F.abs(space) < float("inf"))).groupBy("host", "device")
            .agg(F.max("ts").alias("ts"), F.max_by(space, "ts").alias("available_gib"), F.regr_slope(space, days).alias("slope"),
                 F.avg(space).alias("mean_space"), F.avg(days).alias("mean_day")))
    slope = F.when(F.abs("slope") < 1e-6, 0.0).otherwise(F.col("slope"))
    now = F.col("mean_space") + slope * (days - F.col("mean_day"))
    hours = F.when(slope < 0, F.when(now <= 0, 0.0).otherwise(-24 * now / slope))
    return fits.select("host", "device", "ts", "available_gib", slope.alias("gib_per_day"), hours.alias("hours_left"))
