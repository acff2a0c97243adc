"""The table of hourly statistics, kept up to date by renewing only the hours that were written to.

One row per series and UTC hour, partitioned by ``year, month, day``.  A
refresh rewrites the partitions of the days it touches and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.timecols import MICROS_PER_HOUR, truncate_to
from gaugeflow.operators.stats import hourly_stats
from gaugeflow.sources import fs
from gaugeflow.sources.store import PARTITION_COLUMNS, merge_latest
from gaugeflow.sources.workdir import written

HOUR = ["series", "year", "month", "day", "hour"]
SCHEMA = ("series STRING, hour INT, max_value BIGINT, min_value BIGINT, sum_value BIGINT, n BIGINT, avg_value DOUBLE, "
          "year INT, month INT, day INT")
COLUMNS = [*HOUR, "max_value", "min_value", "sum_value", "n", "avg_value"]


class HourlyStats:
    """An hourly statistics table in a folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(self.root).select(*COLUMNS)

    def exists(self) -> bool:
        return fs.exists(self.spark, f"{self.root}/_SUCCESS")

    def _write(self, rows: DataFrame, mode: str) -> None:
        # by range, so that a day with many series is spread over tasks
        (rows.select(*COLUMNS).repartitionByRange(*PARTITION_COLUMNS, "series", "hour").sortWithinPartitions(*PARTITION_COLUMNS, "series", "hour")
         .write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS).parquet(self.root))

    def create(self, readings: DataFrame) -> None:
        """Write the statistics of ``series, ts, value`` readings, one per series and instant, to a new folder."""
        self._write(hourly_stats(readings), "errorifexists")

    def refresh(self, older: DataFrame, newer: DataFrame, newer_order: list[str]) -> DataFrame:
        """Renew the series-hours that ``newer`` readings fall into and return their rows with ``previous_n``.

        ``older`` and ``newer`` are the store before the write and what was
        written, as :func:`merge_latest` takes them; of ``older`` only the
        touched hours are merged.  ``previous_n`` is the number of readings the
        table had for the hour, 0 if none.  A refresh that is repeated changes
        nothing but ``previous_n``.
        """
        hour = truncate_to("ts", MICROS_PER_HOUR).alias("_hour")
        touched = newer.select("series", hour).distinct()
        near = older.select("*", hour).join(touched, ["series", "_hour"], "left_semi").drop("_hour")
        before = self.read().select(*HOUR, F.col("n").alias("previous_n"))
        renewed = hourly_stats(merge_latest(near, newer, newer_order)).join(before, HOUR, "left").select(
            *COLUMNS, F.coalesce("previous_n", F.lit(0)).cast("long").alias("previous_n"))
        renewed = written(renewed, "renewed-hours")  # the table that it was made from is about to change
        days = renewed.select(*PARTITION_COLUMNS).distinct()
        rest = self.read().join(days, PARTITION_COLUMNS, "left_semi").join(renewed, HOUR, "left_anti")
        self._write(rest.unionByName(renewed.select(*COLUMNS)), "overwrite")
        return renewed
