"""Shared input preparation for jobs: decoded readings, config rows, store rows and ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import settings
from gaugeflow.operators.readings import decode_readings
from gaugeflow.operators.rules import RuleRegistry
from gaugeflow.operators.stats import bucket_range
from gaugeflow.sources.series_files import read_series_files
from gaugeflow.sources.store import latest_rows
from gaugeflow.sources.tables import read_table
from gaugeflow.sources.window_config import load_window_config


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records (Kafka's record columns)."""
    return read_table(spark, data_dir, "sensor_messages")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings of the topic records."""
    return decode_readings(records(spark, data_dir))


def config(spark: SparkSession, data_dir: str, registry: RuleRegistry | None = None) -> DataFrame:
    """Valid window config rows."""
    return load_window_config(read_table(spark, data_dir, "window_config"), registry)


def store_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings reduced to one row per (series, ts), the highest seq winning."""
    return latest_rows(read_table(spark, data_dir, "stored_readings"))


def file_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the series files."""
    return read_series_files(read_table(spark, data_dir, "series_files"))


def arrival_range(spark: SparkSession, data_dir: str,
                  seconds: int = settings.BUCKET_SECONDS) -> tuple[int | None, int | None]:
    """First and last bucket of the record timestamps (all records, decodable or not)."""
    return bucket_range(records(spark, data_dir), seconds, clock="timestamp")
