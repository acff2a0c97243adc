"""Sessions and silences along each series' time axis, safe for very hot series.

A window partitioned by series alone would put all readings of a busy
series into one task.  Instead, readings are cut into fixed time chunks:

1. Inside each (series, chunk), a window ordered by ``ts`` splits the
   readings into local sessions wherever consecutive readings are more than
   ``gap`` apart, and each local session is reduced to one row (start, end,
   statistics).
2. The local sessions of a series, one or a few per chunk, are ordered by
   start; a session continues across a chunk boundary when the gap to the
   previous local session is at most ``gap``.  This second window holds one
   row per local session, so its size depends on time span, not on data
   volume.

Every silence longer than ``gap`` is exactly a boundary between two
consecutive local sessions, so the same rows give both reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.timecols import MICROS_PER_HOUR, floor_div, micros, seconds_between
from gaugeflow.operators.stats import merge_stats, value_stats


def local_sessions(readings: DataFrame, gap_seconds: float, chunk_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Sessions cut inside each (series, chunk): ``series, start, end, n, max_value, min_value, sum_value``."""
    r = readings.select("series", "ts", "value", floor_div(micros("ts"), chunk_micros).alias("chunk"))
    w = Window.partitionBy("series", "chunk").orderBy("ts")
    prev = F.lag("ts").over(w)
    flagged = r.withColumn("prev_ts", prev).withColumn(
        "starts", (F.col("prev_ts").isNull() | (seconds_between("ts", "prev_ts") > F.lit(float(gap_seconds)))).cast("int"))
    wc = Window.partitionBy("series", "chunk").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = flagged.withColumn("local_id", F.sum("starts").over(wc))
    return (numbered.groupBy("series", "chunk", "local_id")
            .agg(F.min("ts").alias("start"), F.max("ts").alias("end"), *value_stats())
            .drop("chunk", "local_id"))


def _chained(parts: DataFrame, gap_seconds: float) -> DataFrame:
    w = Window.partitionBy("series").orderBy("start")
    return parts.withColumn("prev_end", F.lag("end").over(w)).withColumn(
        "gap", seconds_between("start", "prev_end"))


def sessions(readings: DataFrame, gap_seconds: float, chunk_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Maximal runs of readings with no silence above ``gap_seconds``, with statistics."""
    c = _chained(local_sessions(readings, gap_seconds, chunk_micros), gap_seconds)
    new = (F.col("prev_end").isNull() | (F.col("gap") > F.lit(float(gap_seconds)))).cast("int")
    w = Window.partitionBy("series").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sid = c.withColumn("sid", F.sum(new).over(w))
    return (sid.groupBy("series", "sid")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"), *merge_stats())
            .drop("sid"))


def gaps(readings: DataFrame, gap_seconds: float, chunk_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Consecutive readings of a series more than ``gap_seconds`` apart: ``series, gap_start, gap_end, gap_seconds``."""
    c = _chained(local_sessions(readings, gap_seconds, chunk_micros), gap_seconds)
    return (c.where(F.col("gap") > F.lit(float(gap_seconds)))
            .select("series", F.col("prev_end").alias("gap_start"), F.col("start").alias("gap_end"),
                    F.col("gap").alias("gap_seconds")))
