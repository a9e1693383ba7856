"""Host captures as a stream: samples parsed on arrival, sliding one-minute byte rates.

Captures may arrive up to `late` (default 10 minutes) behind the newest event
time and still count; the watermark bounds both the deduplication state and the
window state. Windows are one minute long, sliding every five seconds, aligned to
the epoch, with the start excluded and the end included: a sample at t belongs to
the Spark window [s, s + 1 min) of t - 1 microsecond.

The aggregation runs in update mode. Each micro-batch's updated windows are
written to their own batch folder (a replay overwrites the same folder), and the
result is the latest version of every window across folders, so restarts from the
checkpoint neither lose nor double count.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.metrics import label_value, parse_captures
from quarry.session import scratch_path
from quarry.sources.tables import read_landing

RATE_METRICS = ("io_read_bytes", "io_write_bytes")


def _rate_of(points: Column) -> Column:
    """Per-second increase over time-sorted (ts, value) points; a drop counts the new value."""
    s = F.array_sort(points)
    n = F.size(s)

    def step(acc, i):
        cur, prev = F.get(s, i)["value"], F.get(s, i - 1)["value"]
        return acc + F.when(cur >= prev, cur - prev).otherwise(cur)

    increase = F.aggregate(F.sequence(F.lit(1), n - 1), F.lit(0.0), step)
    seconds = (F.unix_micros(F.get(s, n - 1)["ts"]) - F.unix_micros(F.get(s, 0)["ts"])) / 1e6
    return F.when(n >= 2, increase / seconds)


def device_rates(captures: DataFrame, late: str = "10 minutes", window: str = "1 minute",
                 slide: str = "5 seconds") -> DataFrame:
    """Streaming (or batch) `(window_end, host, device, metric, rate, n)` from raw captures."""
    timed = captures.withColumn("_ets", F.col("ts") - F.expr("INTERVAL 1 MICROSECOND"))
    clean = timed.withWatermark("_ets", late).dropDuplicatesWithinWatermark(["host", "kind", "ts"])
    samples = (parse_captures(clean)
               .select("host", "ts", "_ets", F.inline("samples"))
               .where(F.col("metric").isin(list(RATE_METRICS)))
               .withColumn("device", label_value(F.col("labels"), "device")))
    grouped = (samples.groupBy(F.window("_ets", window, slide).alias("w"), "host", "device", "metric")
               .agg(F.collect_list(F.struct("ts", "value")).alias("points")))
    return grouped.select(F.col("w.end").alias("window_end"), "host", "device", "metric",
                          _rate_of(F.col("points")).alias("rate"), F.size("points").alias("n"))


def run_rate_stream(spark: SparkSession, source_dir: str, out: str, glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None, schema=None):
    """Runs the stream over Parquet captures landing in `source_dir` until all are processed.

    `out` holds the checkpoint and one folder of updated windows per batch.
    """
    stream = read_landing(spark, source_dir, glob, max_files_per_trigger, schema)
    rates = device_rates(stream).where(F.col("rate").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(os.path.join(out, "updates", f"batch_id={batch_id}")))

    query = (rates.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", os.path.join(out, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def final_rates(spark: SparkSession, out: str) -> DataFrame:
    """The latest emitted version of every window."""
    updates = spark.read.parquet(os.path.join(out, "updates"))
    latest = Window.partitionBy("window_end", "host", "device", "metric").orderBy(F.desc("batch_id"))
    return (updates.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .select("window_end", "host", "device", "metric", "rate"))


def host_metrics_stream(spark: SparkSession, root: str) -> DataFrame:
    """The device byte-rate stream over the captures table of `root`, run to completion."""
    out = scratch_path(spark, "host-metrics-stream")
    run_rate_stream(spark, root, out, glob="host_snapshots.parquet")
    return final_rates(spark, out)
