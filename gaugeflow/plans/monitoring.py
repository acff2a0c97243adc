"""Window monitoring jobs: bucket statistics, window alerts and their reports."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow import settings
from gaugeflow.functions.timecols import bucket_of, floor_div
from gaugeflow.operators import reports, stats, windows
from gaugeflow.operators.rules import RuleRegistry, SlotRule, max_above_rule, rising_rule
from gaugeflow.plans import inputs
from gaugeflow.sources.workdir import new_work_dir, written

#: Days of which one task writes window results at once; if it has more, it sorts the rest.
TASK_DAYS = 8


def bucket_stats(spark: SparkSession, data_dir: str, seconds: int = settings.BUCKET_SECONDS) -> DataFrame:
    """Max, min, sum and count per series per bucket, for every series, tracked or not."""
    return stats.bucket_stats(inputs.readings(spark, data_dir), seconds)


def bucket_counts(spark: SparkSession, data_dir: str, seconds: int = settings.BUCKET_SECONDS) -> DataFrame:
    """Readings per bucket over the record-time range, zeros included, with the running total."""
    lo, hi = inputs.arrival_range(spark, data_dir, seconds)
    return stats.bucket_counts(inputs.readings(spark, data_dir), lo, hi, seconds)


def bucket_sample(spark: SparkSession, data_dir: str, seconds: int = settings.BUCKET_SECONDS) -> DataFrame:
    """One repeatable sample reading per non-empty bucket; the topic is decoded once and its readings are read twice."""
    return stats.bucket_sample(written(inputs.readings(spark, data_dir), "readings"), seconds)


def monitor_alerts(spark: SparkSession, data_dir: str, seconds: int = settings.BUCKET_SECONDS,
                   registry: RuleRegistry | None = None) -> DataFrame:
    """Status of every configured window at every bucket of the record-time range.

    Invalid config lines are left out (see ``config_errors``) and records
    that do not decode are left out (see ``reject_report``).
    """
    cfg = inputs.config(spark, data_dir, registry)
    lo, hi = inputs.arrival_range(spark, data_dir, seconds)
    return windows.monitor(inputs.readings(spark, data_dir), cfg, lo, hi, seconds, registry)


def custom_rule_registry() -> RuleRegistry:
    """The built-in rules plus ``max_gt_50``: alert when the window's max is above 50."""
    return RuleRegistry.default().with_rule(max_above_rule("max_gt_50", 50))


def custom_rule_alerts(spark: SparkSession, data_dir: str, registry: RuleRegistry | None = None) -> DataFrame:
    """Window alerts with user-registered rules next to the built-in ones."""
    return monitor_alerts(spark, data_dir, registry=registry or custom_rule_registry())


def _near_partials(spark: SparkSession, data_dir: str, cfg: DataFrame, lo: int, hi: int, seconds: int) -> DataFrame:
    """Partials of tracked series in the buckets that windows of ``lo..hi`` reach."""
    relevant = windows.tracked_readings(inputs.readings(spark, data_dir), cfg).where(
        bucket_of("ts", seconds).between(lo - windows.max_window(cfg) + 1, hi))
    return stats.bucket_stats(relevant, seconds)


def slot_rule_alerts(spark: SparkSession, data_dir: str, rule: SlotRule | None = None, seconds: int = settings.BUCKET_SECONDS) -> DataFrame:
    """A rule over the ordered slots of every configured window at every bucket; by default, a steady rise."""
    rule, cfg = rule or rising_rule(), inputs.config(spark, data_dir)
    lo, hi = inputs.arrival_range(spark, data_dir, seconds)
    if lo is None:
        return windows.slot_results(cfg, cfg, None, None, rule)
    return windows.slot_results(_near_partials(spark, data_dir, cfg, lo, hi, seconds), cfg, lo, hi, rule)


def window_slots(spark: SparkSession, data_dir: str, seconds: int = settings.BUCKET_SECONDS) -> DataFrame:
    """The last N bucket partials of each config row at each bucket, one row per slot."""
    cfg = inputs.config(spark, data_dir)
    lo, hi = inputs.arrival_range(spark, data_dir, seconds)
    if lo is None:
        return windows.window_slots(spark.createDataFrame([], "series STRING, bucket BIGINT"), cfg, None, None)
    return windows.window_slots(_near_partials(spark, data_dir, cfg, lo, hi, seconds), cfg, lo, hi)


# -- reports over the window results ------------------------------------------

def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive alerting buckets per config row."""
    return reports.alert_episodes(monitor_alerts(spark, data_dir))


def alert_notifications(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One notification per episode of alerts or silence of a config row, written as a table."""
    path = out_dir or new_work_dir(spark, "notifications")
    found = reports.alert_notifications(monitor_alerts(spark, data_dir))
    found.write.mode("errorifexists").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes of each config row between consecutive buckets."""
    return reports.status_changes(monitor_alerts(spark, data_dir))


def alert_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result counts per UTC hour, rule and status."""
    return reports.alert_hourly_summary(monitor_alerts(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert counts of the built-in rules under candidate thresholds."""
    return reports.threshold_sweep(monitor_alerts(spark, data_dir))


def top_alerting_series(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The config rows that alert most often."""
    return reports.top_alerting_series(monitor_alerts(spark, data_dir), k)


def _epoch_micros(t: datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return (t - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def backfill_alerts(spark: SparkSession, data_dir: str, ts_from: datetime | None = None,
                    ts_to: datetime | None = None, seconds: int = settings.BUCKET_SECONDS,
                    out_dir: str | None = None) -> DataFrame:
    """Recompute window alerts from the stored history and write them partitioned by day.

    Buckets are those whose start lies in ``[ts_from, ts_to)``, by default
    the stored time span; windows also count readings before the range.
    Every task writes the results that it made, some config rows' for about a
    day, so they are never shuffled.
    """
    cfg = inputs.config(spark, data_dir)
    hist = inputs.store_latest(spark, data_dir)
    if ts_from is None or ts_to is None:
        span = hist.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
        if span[0] is None:
            return spark.createDataFrame([], windows.RESULT_SCHEMA)
    from_us = _epoch_micros(ts_from) if ts_from is not None else span[0]
    to_us = _epoch_micros(ts_to) if ts_to is not None else span[1] + 1
    return write_alerts(hist, cfg, from_us, to_us, out_dir or new_work_dir(spark, "backfill"), seconds)


def write_alerts(readings: DataFrame, cfg: DataFrame, from_us: int, to_us: int, out_dir: str, seconds: int = settings.BUCKET_SECONDS) -> DataFrame:
    """Write the window results of all buckets that begin in ``[from_us, to_us)``, partitioned by day, and read them back."""
    width = seconds * 1_000_000
    res = windows.monitor(readings, cfg, -(-from_us // width), -(-to_us // width) - 1, seconds)
    day = F.date_from_unix_date(floor_div(F.col("bucket") * F.lit(seconds), 86400).cast("int"))
    conf, writers = readings.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    # a task's results are of a few days, whose files it writes side by side; with one file at a time, it would sort them all by day
    conf.set(writers, str(max(int(before), TASK_DAYS)))
    try:
        res.withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(out_dir)
    finally:
        conf.set(writers, before)
    return readings.sparkSession.read.schema(windows.RESULT_SCHEMA + ", day DATE").parquet(out_dir).select(*windows.RESULT_COLUMNS)


def silent_series(spark: SparkSession, data_dir: str, k: int = 10,
                  seconds: int = settings.BUCKET_SECONDS) -> DataFrame:
    """Configured series with no reading in the last ``k`` buckets of the range."""
    cfg_series = inputs.config(spark, data_dir).select("series").distinct()
    lo, hi = inputs.arrival_range(spark, data_dir, seconds)
    if hi is None:
        return spark.createDataFrame([], "series STRING, last_ts TIMESTAMP, silent_buckets BIGINT")
    rd = windows.tracked_readings(inputs.readings(spark, data_dir), cfg_series)
    b = bucket_of("ts", seconds)
    per = (rd.where(b <= F.lit(hi))
           .groupBy("series").agg(F.max("ts").alias("last_ts")))
    out = cfg_series.join(per, "series", "left").withColumn("last_bucket", bucket_of("last_ts", seconds))
    return (out.where(F.col("last_bucket").isNull() | (F.col("last_bucket") < F.lit(hi - k + 1)))
            .select("series", "last_ts", (F.lit(hi) - F.col("last_bucket")).cast("long").alias("silent_buckets")))


def gap_fill_buckets(spark: SparkSession, data_dir: str, seconds: int = settings.BUCKET_SECONDS) -> DataFrame:
    """Each config series in every bucket of the range, carrying its last reading forward.

    Per (series, bucket) the last reading is found with a partially
    aggregated ``max_by``; the carry-forward is a window ``last(...,
    ignorenulls)`` over one row per series and bucket, so each window
    partition holds one series' bucket grid, never its raw readings.
    """
    cfg_series = inputs.config(spark, data_dir).select("series").distinct()
    lo, hi = inputs.arrival_range(spark, data_dir, seconds)
    if lo is None:
        return spark.createDataFrame([], "series STRING, bucket BIGINT, last_ts TIMESTAMP, value BIGINT, filled BOOLEAN")
    rd = windows.tracked_readings(inputs.readings(spark, data_dir), cfg_series)
    b = bucket_of("ts", seconds)
    order = F.struct("ts", "arrival_ts", "topic", "partition", "offset")
    last_in_bucket = (rd.where(b <= F.lit(hi))
                      .select("series", F.greatest(b, F.lit(lo - 1)).alias("bucket"), order.alias("o"), "value")
                      .groupBy("series", "bucket")
                      .agg(F.max_by(F.struct(F.col("o.ts").alias("ts"), "value"), "o").alias("r")))
    grid = windows.with_buckets(cfg_series, lo - 1, hi)
    g = grid.join(last_in_bucket, ["series", "bucket"], "left")
    w = Window.partitionBy("series").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = g.withColumn("c", F.last("r", ignorenulls=True).over(w))
    return (carried.where(F.col("bucket") >= F.lit(lo))
            .select("series", F.col("bucket").cast("long"), F.col("c.ts").alias("last_ts"),
                    F.col("c.value").alias("value"), F.col("r").isNull().alias("filled")))
