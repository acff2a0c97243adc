"""Interval statistics over readings and the stored history."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow import settings
from gaugeflow.functions.timecols import (MICROS_PER_MINUTE, MICROS_PER_SECOND, bucket_of, truncate_to,
                                          utc_calendar, micros, floor_div)
from gaugeflow.sources.workdir import written


def exact_sum(col: str):
    """Sum of a long column, null if it doesn't fit a long.

    High and low halves are summed apart, so nothing overflows on the way.
    """
    v = F.col(col).cast("long")
    high, low = F.sum(F.shiftright(v, 32)), F.sum(v.bitwiseAND(F.lit(0xFFFFFFFF)))
    return (high.cast("decimal(20,0)") * F.lit(2**32).cast("decimal(10,0)") + low.cast("decimal(20,0)")).try_cast("long")


def value_stats(col: str = "value") -> list:
    """max, min, overflow-safe sum and count of a value column."""
    return [F.max(col).alias("max_value"), F.min(col).alias("min_value"),
            exact_sum(col).alias("sum_value"), F.count(F.lit(1)).alias("n")]


def merge_stats() -> list:
    """Merge partial statistics rows: max of max, min of min, sum of sums and counts.

    The sum is null if a part's is, as that part overflowed.
    """
    complete = F.count("sum_value") == F.count(F.lit(1))
    return [F.max("max_value").alias("max_value"), F.min("min_value").alias("min_value"),
            F.when(complete, exact_sum("sum_value")).alias("sum_value"), F.sum("n").alias("n")]


def bucket_stats(readings: DataFrame, seconds: int = settings.BUCKET_SECONDS) -> DataFrame:
    """Partials: max, min, sum and count per series and bucket.

    Spark aggregates each task's rows before the shuffle, so a hot series
    sends one row per (task, bucket) instead of its raw readings.
    """
    return (readings.select("series", bucket_of("ts", seconds).alias("bucket"), "value")
            .groupBy("series", "bucket").agg(*value_stats()))


def bucket_range(records: DataFrame, seconds: int = settings.BUCKET_SECONDS,
                 clock: str = "timestamp") -> tuple[int | None, int | None]:
    """First and last bucket of a record clock column, as Python ints (one scalar row)."""
    row = records.agg(F.min(bucket_of(clock, seconds)), F.max(bucket_of(clock, seconds))).first()
    return (None, None) if row is None else (row[0], row[1])


def bucket_counts(readings: DataFrame, lo: int | None, hi: int | None,
                  seconds: int = settings.BUCKET_SECONDS, clock: str = "ts") -> DataFrame:
    """Readings per bucket over ``[lo, hi]`` (zero for empty buckets) and the running total.

    The running total is a cumulative window over one row per bucket, so its
    single ordered partition holds only the range's bucket count, never the
    readings.
    """
    spark = readings.sparkSession
    if lo is None or hi is None:
        return spark.createDataFrame([], "bucket BIGINT, n BIGINT, running_total BIGINT")
    b = bucket_of(clock, seconds)
    counts = (readings.select(b.alias("bucket")).where(F.col("bucket").between(lo, hi))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(lo, hi + 1).withColumnRenamed("id", "bucket")
    filled = grid.join(counts, "bucket", "left").select("bucket", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    w = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("running_total", F.sum("n").over(w).cast("long"))


def bucket_sample(readings: DataFrame, seconds: int = settings.BUCKET_SECONDS) -> DataFrame:
    """One reading per non-empty bucket: the one with the smallest (arrival_ts, topic, partition, offset).

    The earliest arrival of each bucket is found first, as numbers merge in a
    hash table of one row per bucket.  Only readings of that arrival are then
    compared whole, for which a task sorts them.
    """
    placed = readings.withColumns({"bucket": bucket_of("ts", seconds), "_at": F.coalesce(F.unix_micros("arrival_ts"), F.lit(-2**63))})
    # written, so Spark knows how few they are and leaves the readings where they are
    first = written(placed.groupBy("bucket").agg(F.min("_at").alias("_at")), "first-arrivals")
    order = F.struct("arrival_ts", "topic", "partition", "offset")
    pick = F.struct("series", "ts", "value", "topic", "partition", "offset")
    return (placed.join(first, ["bucket", "_at"], "left_semi").select("bucket", order.alias("o"), pick.alias("r"))
            .groupBy("bucket").agg(F.min_by("r", "o").alias("r"))
            .select("bucket", "r.series", "r.ts", "r.value", "r.topic", "r.partition", "r.offset"))


def sliding_window_stats(readings: DataFrame, length_seconds: int = 300, slide_seconds: int = 60) -> DataFrame:
    """Statistics per series over epoch-aligned sliding windows ``[k*S, k*S + W)``.

    Readings are first reduced to panes, the longest stretches that no window
    cuts.  Only panes are copied to the windows that contain them.  The copies
    move to their window before they are merged: where they are made, each
    belongs to another window, so a task would keep them all and merge nothing.
    """
    w_us, s_us = length_seconds * MICROS_PER_SECOND, slide_seconds * MICROS_PER_SECOND
    pane_us = math.gcd(w_us, s_us)
    panes = (readings.select("series", floor_div(micros("ts"), pane_us).alias("pane"), "value")
             .groupBy("series", "pane").agg(*value_stats()))
    start = F.col("pane") * F.lit(pane_us)
    # Windows k with k*S <= start < k*S + W, i.e. k in (floor((start - W) / S), floor(start / S)].
    ks = F.sequence(floor_div(start - F.lit(w_us), s_us) + 1, floor_div(start, s_us))
    return (panes.withColumn("k", F.explode(ks)).repartition("series", "k").groupBy("series", "k").agg(*merge_stats())
            .select("series",
                    F.timestamp_micros(F.col("k") * F.lit(s_us)).alias("window_start"),
                    F.timestamp_micros(F.col("k") * F.lit(s_us) + F.lit(w_us)).alias("window_end"),
                    "max_value", "min_value", "sum_value", "n",
                    F.try_divide(F.col("sum_value"), F.col("n")).alias("avg_value")))


def minute_candles(readings: DataFrame) -> DataFrame:
    """First, last, max, min and count per series and UTC minute."""
    return (readings.select("series", truncate_to("ts", MICROS_PER_MINUTE).alias("minute_start"), "ts", "value")
            .groupBy("series", "minute_start")
            .agg(F.min_by("value", "ts").alias("first_value"), F.max_by("value", "ts").alias("last_value"),
                 F.max("value").alias("max_value"), F.min("value").alias("min_value"),
                 F.count(F.lit(1)).alias("n")))


def hourly_stats(readings: DataFrame) -> DataFrame:
    """Statistics per series and UTC hour with the calendar keys of the hour."""
    cal = utc_calendar("ts")
    return (readings.select("series", cal["year"].alias("year"), cal["month"].alias("month"),
                            cal["day"].alias("day"), cal["hour"].alias("hour"), "value")
            .groupBy("series", "year", "month", "day", "hour").agg(*value_stats())
            .withColumn("avg_value", F.try_divide(F.col("sum_value"), F.col("n"))))


def rollup_stats(readings: DataFrame) -> DataFrame:
    """Statistics at year, month, day and hour levels in one table (``GROUP BY ROLLUP``).

    One pass: hourly partials are computed once and rolled up, so each
    coarser row is exactly the merge of its finer rows.
    """
    hourly = hourly_stats(readings).drop("avg_value")
    rolled = (hourly.rollup("series", "year", "month", "day", "hour").agg(*merge_stats(), F.grouping_id().alias("g")))
    level = (F.when(F.col("g") == 0, "hour").when(F.col("g") == 1, "day")
             .when(F.col("g") == 3, "month").when(F.col("g") == 7, "year"))
    return (rolled.where(level.isNotNull())
            .select("series", level.alias("level"), "year", "month", "day", "hour",
                    "max_value", "min_value", "sum_value", F.col("n").cast("long").alias("n"),
                    F.try_divide(F.col("sum_value"), F.col("n")).alias("avg_value")))


def latest_per_series(readings: DataFrame, order: list[str]) -> DataFrame:
    """The last reading of each series: greatest ``ts``, ties broken by ``order``."""
    return (readings.groupBy("series")
            .agg(F.max_by(F.struct("ts", "value"), F.struct("ts", *order)).alias("r"))
            .select("series", F.col("r.ts").alias("last_ts"), F.col("r.value").alias("last_value")))
