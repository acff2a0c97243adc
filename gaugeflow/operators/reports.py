"""Reports over window results: episodes, status changes, summaries, sweeps and rankings.

Each function takes the rows of the window monitor (one per config row
and bucket) and aggregates them; windows here are partitioned by config
row and ordered by bucket, so each holds one row per bucket of the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow import settings
from gaugeflow.functions.timecols import MICROS_PER_HOUR, bucket_start, truncate_to

def alert_episodes(results: DataFrame) -> DataFrame:
    """Maximal runs of consecutive alerting buckets per config row (gaps-and-islands)."""
    alerts = results.where(F.col("status") == "alert")
    w = Window.partitionBy("line_no").orderBy("bucket")
    island = F.col("bucket") - F.row_number().over(w)
    return (alerts.withColumn("island", island)
            .groupBy("line_no", "island")
            .agg(F.first("series").alias("series"), F.first("rule").alias("rule"),
                 F.min("bucket").alias("first_bucket"), F.max("bucket").alias("last_bucket"),
                 F.max(F.when(F.col("rule") == "range", F.col("value_range"))).alias("peak_range"),
                 F.min(F.when(F.col("rule") == "low_avg", F.col("avg_value"))).alias("low_avg"))
            .select("line_no", "series", "rule", "first_bucket", "last_bucket",
                    (F.col("last_bucket") - F.col("first_bucket") + 1).alias("buckets"), "peak_range", "low_avg"))


def alert_notifications(results: DataFrame, seconds: int = settings.BUCKET_SECONDS) -> DataFrame:
    """One row per run of consecutive buckets of a config row that alert or lack data, with its first and last message.

    Only an ``ok`` bucket ends a run, so a window that alerts and then falls
    silent is notified once.
    """
    w = Window.partitionBy("line_no").orderBy("bucket")
    runs = (results.where(F.col("status") != "ok").withColumn("run", F.col("bucket") - F.row_number().over(w))
            .groupBy("line_no", "series", "window_size", "rule", "run")
            .agg(F.min("bucket").alias("first_bucket"), F.max("bucket").alias("last_bucket"),
                 F.min_by("message", "bucket").alias("first_message"), F.max_by("message", "bucket").alias("last_message")))
    return runs.select("line_no", "series", "window_size", "rule", "first_bucket", "last_bucket",
                       bucket_start("first_bucket", seconds).alias("started_at"), "first_message", "last_message")


def status_changes(results: DataFrame) -> DataFrame:
    """Rows where a config row's status differs from its previous bucket (first bucket included)."""
    w = Window.partitionBy("line_no").orderBy("bucket")
    prev = F.lag("status").over(w)
    first = F.row_number().over(w) == 1
    return (results.select("line_no", "bucket", "series", prev.alias("previous_status"), "status", "message",
                           first.alias("first"))
            .where(F.col("first") | (F.col("previous_status") != F.col("status")))
            .drop("first"))


def alert_hourly_summary(results: DataFrame, seconds: int = settings.BUCKET_SECONDS) -> DataFrame:
    """Result counts per UTC hour (of the bucket start), rule and status."""
    hour = truncate_to(bucket_start("bucket", seconds), MICROS_PER_HOUR)
    return (results.select(hour.alias("hour_start"), "rule", "status", "line_no")
            .groupBy("hour_start", "rule", "status")
            .agg(F.count(F.lit(1)).alias("results"), F.countDistinct("line_no").alias("config_rows")))


RANGE_CANDIDATES = [1, 3, 5, 7, 10, 20, 50, 100]
LOW_AVG_CANDIDATES = [0, 1, 3, 10, 100, 1000]


def threshold_sweep(results: DataFrame, range_candidates=RANGE_CANDIDATES,
                    low_avg_candidates=LOW_AVG_CANDIDATES) -> DataFrame:
    """How many results of each built-in rule would alert under each candidate threshold.

    The candidates are a short literal list, so they are attached by
    generating them next to each result row (no join).
    """
    evaluated = results.where((F.col("n") > 0) & F.col("rule").isin("range", "low_avg"))
    cands = F.when(F.col("rule") == "range", F.array(*[F.lit(float(c)) for c in range_candidates])) \
        .otherwise(F.array(*[F.lit(float(c)) for c in low_avg_candidates]))
    spread = evaluated.select("rule", "line_no", "value_range", "avg_value", F.explode(cands).alias("threshold"))
    hit = F.when(F.col("rule") == "range", F.col("value_range") > F.col("threshold")) \
        .otherwise(F.col("avg_value") < F.col("threshold"))
    agg = (spread.groupBy("rule", "threshold")
           .agg(F.sum(F.when(hit, 1).otherwise(0)).cast("long").alias("alerts"),
                F.countDistinct(F.when(hit, F.col("line_no"))).alias("config_rows"),
                F.count(F.lit(1)).alias("evaluated")))
    spark = results.sparkSession
    every = spark.createDataFrame([("range", float(c)) for c in range_candidates]
                                  + [("low_avg", float(c)) for c in low_avg_candidates], "rule STRING, threshold DOUBLE")
    return (every.join(agg, ["rule", "threshold"], "left")
            .select("rule", "threshold", F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
                    F.coalesce("config_rows", F.lit(0)).cast("long").alias("config_rows"),
                    F.coalesce("evaluated", F.lit(0)).cast("long").alias("evaluated")))


def top_alerting_series(results: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` config rows with most alerting buckets (ties: smaller line_no first)."""
    per_line = (results.groupBy("line_no")
                .agg(F.first("series").alias("series"), F.first("rule").alias("rule"),
                     F.first("window_size").alias("window_size"),
                     F.sum(F.when(F.col("status") == "alert", 1).otherwise(0)).cast("long").alias("alert_buckets"),
                     F.sum(F.when(F.col("status") == "no_data", 1).otherwise(0)).cast("long").alias("no_data_buckets"))
                .where(F.col("alert_buckets") > 0))
    top = per_line.orderBy(F.col("alert_buckets").desc(), F.col("line_no").asc()).limit(k)
    w = Window.orderBy(F.col("alert_buckets").desc(), F.col("line_no").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "line_no", "series", "rule",
                      F.col("window_size").cast("int"), "alert_buckets", "no_data_buckets")


