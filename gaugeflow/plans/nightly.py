"""The nightly run: everything that arrived goes into the store, and what is derived from it is brought up to date."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow import settings
from gaugeflow.functions.timecols import utc_date
from gaugeflow.operators import readings as rd
from gaugeflow.plans import inputs
from gaugeflow.plans.monitoring import write_alerts
from gaugeflow.sources.hourly import HourlyStats
from gaugeflow.sources.series_files import read_series_files, series_file_rejects
from gaugeflow.sources.store import ReadingStore, latest_rows, merge_latest
from gaugeflow.sources.tables import read_table
from gaugeflow.sources.window_config import config_errors
from gaugeflow.sources.workdir import new_work_dir, written

REPORT_SCHEMA = "site STRING, day DATE, n BIGINT, added BIGINT, series_count BIGINT, alert_buckets BIGINT, no_data_buckets BIGINT"


def site_of(series: str):
    """The site of a series: its name before the first dot."""
    return F.substring_index(series, ".", 1)


def nightly_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 7) -> DataFrame:
    """Load the topic dump and the landed files, renew statistics and alerts, and report every site's days.

    Writes to ``out_dir`` the tables ``store``, ``hourly`` and ``alerts``, and
    what could not be used: ``rejected_records``, ``rejected_lines`` and
    ``config_errors``.  Readings of files count as later than those of the topic.

    Alerts and the report begin ``days`` days before the day of the latest
    record.  The report has one row for each site and day with readings or
    alert rows: readings on that day, those of them that the store did not have
    before, their series, and the buckets whose windows alert or lack data.
    Every run reads the same inputs, so another run leaves the same tables.
    """
    out = (out_dir or new_work_dir(spark, "nightly")).rstrip("/")
    stored, lines = read_table(spark, data_dir, "stored_readings"), read_table(spark, data_dir, "series_files")
    decoded = rd.decode_all(inputs.records(spark, data_dir))
    decoded = written(decoded.withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("raw"))), "decoded")
    for name, rejected in {"rejected_records": decoded.where("reason IS NOT NULL").select(*rd.REJECT_COLUMNS),
                           "rejected_lines": series_file_rejects(lines),
                           "config_errors": config_errors(read_table(spark, data_dir, "window_config"))}.items():
        rejected.write.mode("overwrite").parquet(f"{out}/{name}")

    arrived, landed = decoded.where("reason IS NULL").select(*rd.READING_COLUMNS), written(read_series_files(lines), "landed")
    by_arrival, by_line = list(ReadingStore.TOPIC_ORDER), list(ReadingStore.FILE_ORDER)
    captured = written(merge_latest(stored, arrived, by_arrival), "captured")
    store = ReadingStore(spark, f"{out}/store")
    store.replace(merge_latest(captured, landed, by_line))
    readings = store.snapshot().select("series", "ts", "value")

    hourly = HourlyStats(spark, f"{out}/hourly")
    if not hourly.exists():
        hourly.create(latest_rows(stored))
    hourly.refresh(stored, arrived, by_arrival)
    hourly.refresh(captured, landed, by_line)

    latest = decoded.agg(F.unix_micros(F.max("arrival_ts"))).first()[0]
    if latest is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    today = latest // 86_400_000_000
    alerts = write_alerts(readings, inputs.config(spark, data_dir), (today - days) * 86_400_000_000, latest, f"{out}/alerts")

    first, last = (datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(days=d) for d in (today - days, today + 1))
    near = (F.col("ts") >= first) & (F.col("ts") < last)
    known = stored.where(near).select("series", "ts", F.lit(1).alias("known")).distinct()
    loaded = readings.where(near).join(known, ["series", "ts"], "left").groupBy("series", utc_date("ts").alias("day")).agg(
        F.count("*").alias("n"), F.count_if(F.col("known").isNull()).alias("added"), F.lit(0).cast("long").alias("alert"), F.lit(0).cast("long").alias("no_data"))
    day = utc_date(F.timestamp_seconds(F.col("bucket") * settings.BUCKET_SECONDS)).alias("day")
    none = F.lit(0).cast("long")
    watched = alerts.groupBy("series", day).agg(none.alias("n"), none.alias("added"), F.count_if(F.col("status") == "alert").alias("alert"),
                                                F.count_if(F.col("status") == "no_data").alias("no_data"))
    # one row for each series and day is left of either, so a site's series meet in few rows
    return loaded.unionByName(watched).groupBy(site_of("series").alias("site"), "day").agg(
        F.sum("n").alias("n"), F.sum("added").alias("added"), F.count_if(F.col("n") > 0).alias("series_count"),
        F.sum("alert").alias("alert_buckets"), F.sum("no_data").alias("no_data_buckets"))
