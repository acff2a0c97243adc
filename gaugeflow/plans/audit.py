"""Data-quality and inventory reports over the topic, the store, the files and the config."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow import settings
from gaugeflow.functions.timecols import MICROS_PER_HOUR, MICROS_PER_MINUTE, seconds_between, truncate_to
from gaugeflow.operators import readings as rd
from gaugeflow.operators import sketches, stats
from gaugeflow.plans import inputs
from gaugeflow.sources.tables import read_table


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads (byte-exact) carried by more than one record: producer resends.

    Counting by payload is a plain aggregation; the decode runs only on the
    duplicated payloads that survive it.
    """
    recs = inputs.records(spark, data_dir)
    groups = (recs.groupBy("value")
              .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_arrival"),
                   F.max("timestamp").alias("last_arrival"), F.countDistinct("topic").alias("topics"))
              .where(F.col("copies") > 1))
    return _dup_out(groups)


def _dup_out(groups: DataFrame) -> DataFrame:
    from gaugeflow.functions.codec import decode_columns
    d = decode_columns(groups.withColumnRenamed("value", "payload"), value="payload")
    return d.select(F.col("payload").alias("value"), "series", "copies", "first_arrival", "last_arrival", "topics")


def topic_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, record count, missing offsets, arrival span and decodable count."""
    d = rd.decode_all(inputs.records(spark, data_dir))
    return (d.groupBy("topic", "partition")
            .agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count(F.lit(1)).alias("records"), F.countDistinct("offset").alias("_distinct"),
                 F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"),
                 F.count(F.when(F.col("reason").isNull(), 1)).alias("decodable"))
            .select("topic", "partition", "min_offset", "max_offset", "records",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")).alias("missing"),
                    "first_arrival", "last_arrival", "decodable"))


def late_arrival_summary(spark: SparkSession, data_dir: str, lateness_seconds: int = settings.LATENESS_SECONDS,
                         ahead_seconds: int = settings.AHEAD_SECONDS) -> DataFrame:
    """Per series: readings, how many were late or ahead, and the largest delay."""
    r = inputs.readings(spark, data_dir).withColumn("delay", seconds_between("arrival_ts", "ts"))
    return (r.groupBy("series")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("delay") > F.lit(float(lateness_seconds)), 1)).alias("late"),
                 F.count(F.when(F.col("delay") < F.lit(-float(ahead_seconds)), 1)).alias("ahead"),
                 F.max("delay").alias("max_delay_seconds")))


def config_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured series against reporting series: tracked, silent or untracked."""
    cfg = inputs.config(spark, data_dir).groupBy("series").agg(F.count(F.lit(1)).alias("config_rows"))
    rdg = inputs.readings(spark, data_dir).groupBy("series").agg(F.count(F.lit(1)).alias("readings"))
    j = cfg.join(rdg, "series", "full_outer").select(
        "series", F.coalesce("config_rows", F.lit(0)).cast("long").alias("config_rows"),
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"))
    status = (F.when((F.col("config_rows") > 0) & (F.col("readings") > 0), "tracked")
              .when(F.col("config_rows") > 0, "silent").otherwise("untracked"))
    return j.withColumn("status", status)


def series_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series names that differ only in letter case or outer white space."""
    rdg = inputs.readings(spark, data_dir).groupBy("series").agg(F.count(F.lit(1)).alias("readings"))
    cfg = inputs.config(spark, data_dir).select("series").distinct().withColumn("in_config", F.lit(True))
    names = rdg.join(cfg, "series", "full_outer").select(
        "series", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        F.coalesce("in_config", F.lit(False)).alias("in_config"))
    normal = F.lower(F.regexp_replace(F.col("series"), r"(?U)^\s+|\s+$", ""))
    n = names.withColumn("normal", normal)
    w = Window.partitionBy("normal")
    return (n.withColumn("variants", F.count(F.lit(1)).over(w))
            .where(F.col("variants") > 1)
            .select("series", "normal", F.col("variants").cast("long"), "readings", "in_config"))


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series seen in the topic, the store or the files, with counts and time span."""
    def per(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("series").agg(F.count(F.lit(1)).alias(name), F.min("ts").alias(f"{name}_first"),
                                         F.max("ts").alias(f"{name}_last"))
    t = per(inputs.readings(spark, data_dir), "topic_n")
    s = per(inputs.store_latest(spark, data_dir), "store_n")
    f = per(inputs.file_readings(spark, data_dir), "files_n")
    j = t.join(s, "series", "full_outer").join(f, "series", "full_outer")
    return j.select("series", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("topic_n", "store_n", "files_n")],
                    F.least("topic_n_first", "store_n_first", "files_n_first").alias("first_ts"),
                    F.greatest("topic_n_last", "store_n_last", "files_n_last").alias("last_ts"))


def top_series_by_volume(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest series of each UTC hour, with their share of the hour's readings.

    ``row_number() <= k`` lets Spark keep only the top rows per hour inside
    each task before the window shuffle.
    """
    r = inputs.readings(spark, data_dir).select(truncate_to("ts", MICROS_PER_HOUR).alias("hour_start"), "series")
    per = r.groupBy("hour_start", "series").agg(F.count(F.lit(1)).alias("n"))
    totals = per.groupBy("hour_start").agg(F.sum("n").alias("hour_n"))
    w = Window.partitionBy("hour_start").orderBy(F.col("n").desc(), F.col("series").asc())
    top = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(totals, "hour_start")
            .select("hour_start", F.col("rank").cast("int"), "series", "n",
                    (F.col("n") / F.col("hour_n")).alias("share")))


def time_window_stats(spark: SparkSession, data_dir: str, length_seconds: int = 300,
                      slide_seconds: int = 60) -> DataFrame:
    """Per-series statistics over sliding event-time windows."""
    return stats.sliding_window_stats(inputs.readings(spark, data_dir), length_seconds, slide_seconds)


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and an HLL estimate of distinct series per UTC minute."""
    r = inputs.readings(spark, data_dir).select(truncate_to("ts", MICROS_PER_MINUTE).alias("minute_start"), "series")
    return (r.groupBy("minute_start")
            .agg(F.count(F.lit(1)).alias("readings"), sketches.distinct_sketch("series").alias("sk"))
            .select("minute_start", "readings", sketches.sketch_estimate(F.col("sk")).alias("distinct_series")))


def approx_top_series(spark: SparkSession, data_dir: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Series holding at least ``support`` of all readings, found with bounded memory per task."""
    return sketches.heavy_hitters(inputs.readings(spark, data_dir), "series", support, error)


def approx_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile per series and UTC hour of the stored history."""
    r = inputs.store_latest(spark, data_dir).select("series", truncate_to("ts", MICROS_PER_HOUR).alias("hour_start"), "value")
    return (r.groupBy("series", "hour_start")
            .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [0.5, 0.95], accuracy).alias("q"))
            .select("series", "hour_start", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def arrival_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate delivery-delay quantiles per topic and UTC hour of arrival."""
    r = inputs.readings(spark, data_dir).select(
        "topic", truncate_to("arrival_ts", MICROS_PER_HOUR).alias("hour_start"),
        seconds_between("arrival_ts", "ts").alias("delay"))
    return (r.groupBy("topic", "hour_start")
            .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"),
                 F.max("delay").alias("max_delay"))
            .select("topic", "hour_start", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"), "max_delay"))
