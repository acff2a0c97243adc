"""Publishing readings as topic records keyed by series.

Every record of one series goes to the same topic partition (chosen from a
hash of the key) and the series' records are written in reading order, so
a consumer sees each series in order.  The records are written either to a
Kafka topic or to a folder of Parquet files with Kafka's record schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.codec import encode_message
from gaugeflow.sources.workdir import written


def partition_of(key: Column, num_partitions: int) -> Column:
    """Topic partition of a record key (bytes): equal keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(num_partitions)).cast("int")


def with_offsets(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``offset``: in each ``partition`` from 0 without a gap, in the given order.

    Rows are shuffled once into ranges of partition and ``order``, so a busy
    partition is spread over many tasks.  Each task numbers its rows; what the
    tasks before it hold of the same partition is added, one count for each
    task and partition.
    """
    place = ["partition", *order]
    ranged = written(rows.repartitionByRange(*place).sortWithinPartitions(*place).select(
        "*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_at")), "ordered")
    runs = ranged.groupBy("partition", "_task").agg(F.min("_at").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("partition").orderBy("_task")) - F.col("n")
    runs = runs.select("partition", "_task", (earlier - F.col("first")).alias("_shift"))
    return ranged.join(runs, ["partition", "_task"]).withColumn("offset", F.col("_at") + F.col("_shift")).drop("_task", "_at", "_shift")


def to_records(readings: DataFrame, topic: str, num_partitions: int, order: list[str]) -> DataFrame:
    """Kafka record rows for ``readings``: a series' records share a partition, in which they follow ``order``."""
    key = F.encode(F.col("series"), "UTF-8")
    records = readings.select(key.alias("key"), encode_message("series", "ts", "value").alias("value"),
                              partition_of(key, num_partitions).alias("partition"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    return with_offsets(records, [f"_o{i}" for i in range(len(order))]).select(
        "key", "value", F.lit(topic).alias("topic"), "partition", "offset", F.current_timestamp().alias("timestamp"))


def rekeyed(decoded: DataFrame, num_partitions: int) -> DataFrame:
    """Every record again, keyed by its series, for a topic with other partitions.

    ``decoded`` has the rows of ``decode_all`` with the column ``key``.  A record
    that doesn't decode keeps its key; one without a key goes to any partition.
    Values and timestamps stay.  Records of one key follow ``timestamp``, then
    ``source_partition`` and ``source_offset``, their place in the old topic.
    """
    rows = decoded.select(F.when(F.col("reason").isNull(), F.encode("series", "UTF-8")).otherwise(F.col("key")).alias("key"),
                          F.col("raw").alias("value"), F.col("arrival_ts").alias("timestamp"),
                          F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    anywhere = F.pmod(F.xxhash64("source_partition", "source_offset"), F.lit(num_partitions)).cast("int")
    target = F.when(F.col("key").isNull(), anywhere).otherwise(partition_of(F.col("key"), num_partitions))
    return with_offsets(rows.withColumn("partition", target), ["timestamp", "source_partition", "source_offset"])


def write_records_folder(records: DataFrame, path: str) -> None:
    """Write records with Kafka's schema to a Parquet folder (one subfolder per topic partition)."""
    records.write.mode("errorifexists").partitionBy("partition").parquet(path)


def write_records_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Write records to Kafka (needs the spark-sql-kafka connector); ``topic`` comes from each row.

    The broker numbers records as they come, so each topic partition has one
    task that sends its records in offset order.
    """
    (records.repartition("partition").sortWithinPartitions("partition", "offset").select("key", "value", "topic", "partition")
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())
