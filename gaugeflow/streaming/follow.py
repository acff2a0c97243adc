"""Following a running topic from its newest records on.

The place where a job starts is fixed once, at its first start, and kept beside
its checkpoint: the last offset that each partition had then.  From there on the
checkpoint tells what was delivered, so records that arrive while the job is
down are not lost.  A partition that was empty at the first start is followed
from its first record.

This is for topics archived as Parquet files.  Spark's Kafka source does the
same by itself with ``startingOffsets`` set to ``latest``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.sources import fs
from gaugeflow.sources.topic import RECORD_SCHEMA, from_offsets, last_offsets, stream_topic_archive
from gaugeflow.streaming.progress import BatchTables


def start_positions(spark: SparkSession, archive: str, topic: str, state_root: str) -> dict[int, int]:
    """The first offset to deliver of every partition that had records when the job first started."""
    path = f"{state_root.rstrip('/')}/start"
    text = fs.read_text(spark, path)
    if text is None:
        last = last_offsets(from_offsets(spark.read.schema(RECORD_SCHEMA).parquet(archive), topic)).get(topic, {})
        text = json.dumps({p: offset + 1 for p, offset in last.items()})
        fs.write_text(spark, path, text)
    return {int(p): offset for p, offset in json.loads(text).items()}


def follow_topic(spark: SparkSession, archive: str, topic: str, state_root: str, trigger: dict | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Deliver every record that ``topic`` gets after the first start, once and unchanged, to the ``messages`` table."""
    tables = BatchTables(spark, state_root)
    new = from_offsets(stream_topic_archive(spark, archive, max_files_per_trigger), topic, start_positions(spark, archive, topic, state_root))

    def deliver(records: DataFrame, batch_id: int) -> None:
        tables.write("messages", batch_id, records)

    return (new.writeStream.foreachBatch(deliver).option("checkpointLocation", f"{tables.root}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())
