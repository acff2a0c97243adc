"""Topic records with Kafka's record schema.

``key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
timestamp TIMESTAMP``.  A topic is read either from a Kafka broker (when the
Kafka connector is on the classpath) or from a folder of Parquet files with
the same columns, which is how topic dumps are archived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
RECORD_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, "
                 "offset BIGINT, timestamp TIMESTAMP")


def records(df: DataFrame) -> DataFrame:
    """Project any DataFrame with Kafka's record columns to exactly those columns."""
    return df.select(*RECORD_COLUMNS)


def from_offsets(df: DataFrame, topic: str, starting_offsets: str | dict[int, int] = "earliest") -> DataFrame:
    """Records of ``topic`` at or after the starting offset of their partition.

    ``starting_offsets`` is ``"earliest"`` or a mapping from partition to the
    first offset to read; partitions missing from the mapping start at their
    earliest record.  Resuming with the last offset read plus one per
    partition returns exactly the remaining records.
    """
    out = records(df).where(F.col("topic") == F.lit(topic))
    if isinstance(starting_offsets, dict) and starting_offsets:
        starts = F.create_map(*[x for p, o in starting_offsets.items() for x in (F.lit(int(p)), F.lit(int(o)))])
        first = F.try_element_at(starts, F.col("partition"))
        out = out.where(first.isNull() | (F.col("offset") >= first))
    elif starting_offsets not in ("earliest", None, {}):
        raise ValueError(f"starting_offsets must be 'earliest' or a partition->offset mapping, got {starting_offsets!r}")
    return out


def last_offsets(df: DataFrame) -> dict[str, dict[int, int]]:
    """The greatest offset of every topic and partition among records: one number for each partition."""
    found: dict[str, dict[int, int]] = {}
    for r in df.groupBy("topic", "partition").agg(F.max("offset").alias("last")).collect():
        found.setdefault(r.topic, {})[r.partition] = r.last
    return found


def read_topic_archive(spark: SparkSession, path: str, topic: str,
                       starting_offsets: str | dict[int, int] = "earliest") -> DataFrame:
    """Read a topic from a Parquet archive folder of records."""
    return from_offsets(spark.read.schema(RECORD_SCHEMA).parquet(path), topic, starting_offsets)


def read_topic_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str | dict[int, int] = "earliest") -> DataFrame:
    """Read a topic from a Kafka broker (needs the spark-sql-kafka connector)."""
    import json
    offsets = starting_offsets
    if isinstance(starting_offsets, dict):
        offsets = json.dumps({topic: {str(p): int(o) for p, o in starting_offsets.items()}})
    df = (spark.read.format("kafka")
          .option("kafka.bootstrap.servers", bootstrap_servers)
          .option("subscribe", topic)
          .option("startingOffsets", offsets)
          .load())
    return records(df)


def stream_topic_archive(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream records from a landing folder of Parquet files, oldest file first."""
    reader = spark.readStream.schema(RECORD_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return records(reader.parquet(path))


def stream_topic_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream records from a Kafka broker (needs the spark-sql-kafka connector).

    A new stream starts behind the newest record, or with ``earliest`` at the
    first one; a restart goes on from the checkpoint either way.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return records(reader.load())
