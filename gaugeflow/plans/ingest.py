"""Ingest jobs: topic records and series files to readings, config lines to config rows, and back out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow import settings
from gaugeflow.operators import readings as rd
from gaugeflow.operators.publish import rekeyed, to_records, write_records_folder
from gaugeflow.plans import inputs
from gaugeflow.sources import series_files, topic, window_config
from gaugeflow.sources.tables import read_table
from gaugeflow.sources.topic import RECORD_SCHEMA
from gaugeflow.sources.workdir import new_work_dir, written


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every topic record that decodes."""
    return inputs.readings(spark, data_dir)


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record that does not decode, with its raw bytes and the first problem found."""
    return rd.reject_report(inputs.records(spark, data_dir))


def assign_bucket(spark: SparkSession, data_dir: str, seconds: int = settings.BUCKET_SECONDS) -> DataFrame:
    """Readings tagged with their tumbling interval index and start."""
    out = rd.assign_bucket(inputs.readings(spark, data_dir), seconds)
    return out.select("topic", "partition", "offset", "series", "ts", "value", "bucket", "bucket_start")


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with their UTC calendar keys."""
    out = rd.calendar_keys(inputs.readings(spark, data_dir))
    return out.select("topic", "partition", "offset", "series", "ts", "year", "month", "day", "hour", "minute")


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with the JSON message that encodes them."""
    out = rd.encode_readings(inputs.readings(spark, data_dir))
    return out.select("topic", "partition", "offset", "series", "ts", "value", "message")


def read_topic(spark: SparkSession, data_dir: str, topic_name: str = settings.DEFAULT_LIVE_TOPIC,
               starting_offsets: str | dict[int, int] = "earliest") -> DataFrame:
    """Records of one topic from the given starting offsets (or the earliest)."""
    return topic.from_offsets(inputs.records(spark, data_dir), topic_name, starting_offsets)


def read_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of every series file line that is a reading."""
    return inputs.file_readings(spark, data_dir)


def series_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series file lines that are not readings, with a reason."""
    return series_files.series_file_rejects(read_table(spark, data_dir, "series_files"))


def load_window_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid config rows of the window configuration."""
    return inputs.config(spark, data_dir)


def config_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid window configuration lines with a reason."""
    return window_config.config_errors(read_table(spark, data_dir, "window_config"))


def _publish(spark: SparkSession, readings: DataFrame, order: list[str], topic_name: str,
             num_partitions: int, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "published")
    # ordering the records reads the readings twice
    write_records_folder(to_records(written(readings, "decoded"), topic_name, num_partitions, order), out_dir)
    decoded = rd.decode_readings(spark.read.schema(RECORD_SCHEMA).parquet(out_dir), keep=("key",))
    return decoded.select("key", "topic", "partition", "series", "ts", "value")


def publish_readings(spark: SparkSession, data_dir: str, topic_name: str = settings.DEFAULT_REPLAY_TOPIC,
                     num_partitions: int = 12, out_dir: str | None = None) -> DataFrame:
    """Publish the decoded readings to a topic folder, keyed by series; returns the published records decoded."""
    return _publish(spark, inputs.readings(spark, data_dir), ["ts", "arrival_ts", "topic", "partition", "offset"],
                    topic_name, num_partitions, out_dir)


def replay_series_files(spark: SparkSession, data_dir: str, topic_name: str = settings.DEFAULT_REPLAY_TOPIC,
                        num_partitions: int = 12, out_dir: str | None = None) -> DataFrame:
    """Replay series file readings to a topic folder in file order, keyed by series."""
    pub = _publish(spark, inputs.file_readings(spark, data_dir), ["path", "line_no"],
                   topic_name, num_partitions, out_dir)
    return pub.select("series", "ts", "value", "key", "topic", "partition")


def repartition_topic(spark: SparkSession, data_dir: str, topic_name: str = settings.DEFAULT_LIVE_TOPIC, num_partitions: int = 24,
                      target_topic: str = "sensor-readings-keyed", out_dir: str | None = None) -> DataFrame:
    """Move a topic to one with ``num_partitions`` partitions and a key for each series; returns the new records."""
    out_dir = out_dir or new_work_dir(spark, "rekeyed")
    records = inputs.records(spark, data_dir).where(F.col("topic") == topic_name)
    moved = rekeyed(written(rd.decode_all(records, keep=("key",)), "decoded"), num_partitions)
    write_records_folder(moved.withColumn("topic", F.lit(target_topic)), out_dir)
    return spark.read.schema(RECORD_SCHEMA + ", source_partition INT, source_offset BIGINT").parquet(out_dir).select(
        "partition", "offset", "key", "value", "timestamp", "source_partition", "source_offset")
