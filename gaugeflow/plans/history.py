"""Batch jobs over the stored history, and the jobs that write the store."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow import settings
from gaugeflow.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, micros, truncate_to, utc_calendar
from gaugeflow.operators import readings as rd
from gaugeflow.operators import stats, timeline
from gaugeflow.plans import inputs
from gaugeflow.sources.hourly import HourlyStats
from gaugeflow.sources.series_files import series_file_rejects
from gaugeflow.sources.store import ReadingStore, latest_rows, merge_latest, store_rows, with_calendar
from gaugeflow.sources.tables import read_table
from gaugeflow.sources.workdir import new_work_dir, written

# SQL of the hourly history statistics, for cross-checking with another engine
# over the ``stored_readings`` table.
HISTORY_STATS_SQL = """
WITH latest AS (
  SELECT series, ts, arg_max(value, seq) AS value
  FROM stored_readings GROUP BY series, ts
)
SELECT series,
       CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(ts AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(ts AT TIME ZONE 'UTC') AS INTEGER) AS day,
       CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       max(value) AS max_value, min(value) AS min_value, CAST(sum(value) AS BIGINT) AS sum_value,
       count(*) AS n, sum(value) / count(*) AS avg_value
FROM latest GROUP BY ALL
"""


# SQL of the one-minute candles over the stored history.
DOWNSAMPLE_MINUTES_SQL = """
WITH latest AS (
  SELECT series, ts, arg_max(value, seq) AS value
  FROM stored_readings GROUP BY series, ts
)
SELECT series, time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start,
       arg_min(value, ts) AS first_value, arg_max(value, ts) AS last_value,
       max(value) AS max_value, min(value) AS min_value, count(*) AS n
FROM latest GROUP BY ALL
"""

# SQL of the store keys written more than once with different values.
STORE_CORRECTIONS_SQL = """
WITH rows AS (SELECT DISTINCT series, ts, value, seq FROM stored_readings)
SELECT series, ts, count(DISTINCT seq) AS writes, count(DISTINCT value) AS "values",
       arg_max(value, seq) AS kept_value, arg_min(value, seq) AS first_value
FROM rows GROUP BY series, ts HAVING count(DISTINCT value) > 1
"""


def _ts_window(df: DataFrame, series: list[str] | None, ts_from: datetime | None, ts_to: datetime | None) -> DataFrame:
    if series:
        df = df.where(F.col("series").isin(list(series)))
    if ts_from is not None:
        df = df.where(F.col("ts") >= F.lit(ts_from))
    if ts_to is not None:
        df = df.where(F.col("ts") < F.lit(ts_to))
    return df


def history_stats(spark: SparkSession, data_dir: str, series: list[str] | None = None,
                  ts_from: datetime | None = None, ts_to: datetime | None = None) -> DataFrame:
    """Statistics per series and UTC hour over the stored history (latest write per key).

    Series and time filters apply before the per-key reduction so they reach
    the Parquet scan.
    """
    raw = _ts_window(read_table(spark, data_dir, "stored_readings"), series, ts_from, ts_to)
    return stats.hourly_stats(latest_rows(raw)).select(
        "series", "year", "month", "day", "hour", "max_value", "min_value", "sum_value",
        F.col("n").cast("long").alias("n"), "avg_value")


def history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-history statistics at year, month, day and hour levels in one table."""
    return stats.rollup_stats(inputs.store_latest(spark, data_dir))


def downsample_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute candles per series from the stored history."""
    return stats.minute_candles(inputs.store_latest(spark, data_dir))


def series_range_scan(store: ReadingStore, series: str, ts_from: datetime, ts_to: datetime) -> DataFrame:
    """Chart query: one series' readings in ``[ts_from, ts_to)``, read from the date partitions of that range only."""
    return store.read(store_range_filter(series, ts_from, ts_to)).select("series", "ts", "value")


def store_range_filter(series: str, ts_from: datetime, ts_to: datetime) -> Column:
    """Predicate on series, ts and the date partition columns covering ``[ts_from, ts_to)``."""
    days = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    lo_day = ts_from.astimezone(timezone.utc).date()
    hi_day = ts_to.astimezone(timezone.utc).date()
    return ((F.col("series") == F.lit(series)) & (F.col("ts") >= F.lit(ts_from)) & (F.col("ts") < F.lit(ts_to))
            & days.between(F.lit(lo_day), F.lit(hi_day)))


def reporting_gaps(spark: SparkSession, data_dir: str, gap_seconds: int = settings.GAP_SECONDS) -> DataFrame:
    """Silences longer than ``gap_seconds`` between consecutive stored readings of a series."""
    return timeline.gaps(inputs.store_latest(spark, data_dir), gap_seconds)


def reading_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = settings.GAP_SECONDS) -> DataFrame:
    """Runs of a series' stored readings with no silence longer than ``gap_seconds``, with statistics."""
    return timeline.sessions(inputs.store_latest(spark, data_dir), gap_seconds).select(
        "series", "session_start", "session_end", F.col("n").cast("long").alias("n"),
        "max_value", "min_value", "sum_value")


def store_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store keys written more than once with different values, and the value that wins."""
    raw = read_table(spark, data_dir, "stored_readings").select("series", "ts", "value", "seq").distinct()
    return (raw.groupBy("series", "ts")
            .agg(F.countDistinct("seq").alias("writes"), F.countDistinct("value").alias("values"),
                 F.max_by("value", "seq").alias("kept_value"), F.min_by("value", "seq").alias("first_value"))
            .where(F.col("values") > 1))


def store_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose calendar keys disagree with ``ts`` in UTC, with the clock offset in minutes."""
    raw = read_table(spark, data_dir, "stored_readings").distinct()
    cal = utc_calendar("ts")
    differs = F.lit(False)
    for k, v in cal.items():
        differs = differs | (F.col(k) != v)
    named_us = (F.unix_date(F.make_date("year", "month", "day")).cast("long") * F.lit(MICROS_PER_DAY)
                + F.col("hour").cast("long") * F.lit(MICROS_PER_HOUR)
                + F.col("minute").cast("long") * F.lit(MICROS_PER_MINUTE))
    offset_us = named_us - micros(truncate_to("ts", MICROS_PER_MINUTE))
    return (raw.where(differs)
            .select("series", "ts", "seq", "year", "month", "day", "hour", "minute",
                    F.call_function("div", offset_us, F.lit(MICROS_PER_MINUTE)).cast("long").alias("offset_minutes")))


def store_compaction(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Rewrite the store to one row per (series, ts), latest seq winning, with UTC calendar keys.

    Writes a new date-partitioned snapshot sorted by (series, ts) and
    publishes it atomically; returns the compacted rows read back.
    """
    store = ReadingStore(spark, store_root or new_work_dir(spark, "store"))
    store.replace(inputs.store_latest(spark, data_dir))
    snap = store.snapshot()
    return snap.select("series", "year", "month", "day", "hour", "minute", "ts", "value", "seq")


def _merge_and_write(spark: SparkSession, data_dir: str, newer: DataFrame, order: list[str],
                     store_root: str | None) -> DataFrame:
    merged = merge_latest(read_table(spark, data_dir, "stored_readings"), newer, order)
    store = ReadingStore(spark, store_root or new_work_dir(spark, "store"))
    store.replace(merged)
    return store.read()


def capture_to_store(spark: SparkSession, data_dir: str, store_root: str | None = None,
                     quarantine_dir: str | None = None) -> DataFrame:
    """Decode the topic dump, quarantine bad records, and upsert readings into the store.

    The topic is decoded once, to a work table that both outputs read.
    """
    decoded = rd.decode_all(inputs.records(spark, data_dir))
    decoded = written(decoded.withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("raw"))), "decoded")
    decoded.where("reason IS NOT NULL").select(*rd.REJECT_COLUMNS).write.mode("overwrite").parquet(
        quarantine_dir or new_work_dir(spark, "quarantine"))
    return _merge_and_write(spark, data_dir, decoded.where("reason IS NULL").select(*rd.READING_COLUMNS),
                            ["arrival_ts", "topic", "partition", "offset"], store_root)


def refresh_hourly_stats(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bring the hourly statistics up to date with the topic dump; returns the series-hours that it touches.

    Without ``table_dir`` the table of the stored history is made first.
    """
    table, stored = HourlyStats(spark, table_dir or new_work_dir(spark, "hourly-stats")), read_table(spark, data_dir, "stored_readings")
    if table_dir is None:
        table.create(latest_rows(stored))
    return table.refresh(stored, written(inputs.readings(spark, data_dir), "decoded"), ["arrival_ts", "topic", "partition", "offset"])


def load_series_files_to_store(spark: SparkSession, data_dir: str, store_root: str | None = None,
                               rejects_dir: str | None = None) -> DataFrame:
    """Bulk-load series file readings into the store (the last file line per key wins)."""
    lines = read_table(spark, data_dir, "series_files")
    series_file_rejects(lines).write.mode("overwrite").parquet(rejects_dir or new_work_dir(spark, "file-rejects"))
    return _merge_and_write(spark, data_dir, inputs.file_readings(spark, data_dir), ["path", "line_no"], store_root)


def latest_values(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Last known reading per series at ``as_of`` (default: the latest record timestamp).

    Reads the store after merging the topic dump into it, without writing:
    the newest write per (series, ts) wins, then the greatest ts per series.
    """
    records = inputs.records(spark, data_dir)
    if as_of is None:
        as_of = records.agg(F.max("timestamp")).first()[0]
    if as_of is None:
        return spark.createDataFrame([], "series STRING, last_ts TIMESTAMP, last_value BIGINT")
    merged = merge_latest(read_table(spark, data_dir, "stored_readings").where(F.col("ts") <= F.lit(as_of)),
                          inputs.readings(spark, data_dir).where(F.col("ts") <= F.lit(as_of)),
                          ["arrival_ts", "topic", "partition", "offset"])
    return stats.latest_per_series(merged, []).select("series", "last_ts", "last_value")
