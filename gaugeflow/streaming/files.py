"""Streaming load of series text files into the readings store.

New ``*.data`` files in a landing folder are picked up by Spark's file
source, each file whole in one trigger, parsed, and appended to the
store's log; rejected lines go to a ``file_rejects`` table.  The file
source's checkpoint records which files were consumed, so a restart never
loads a file twice, and a replayed trigger overwrites its own log folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.sources.series_files import read_series_files, series_file_rejects
from gaugeflow.sources.store import ReadingStore
from gaugeflow.streaming.progress import BatchTables, stream_id


def run_series_file_stream(lines: DataFrame, store: ReadingStore, state_root: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Start loading streamed ``path, line_no, line`` rows into ``store`` (log order: path, line_no)."""
    tables = BatchTables(lines.sparkSession, state_root)
    checkpoint = f"{state_root.rstrip('/')}/checkpoint"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            tables.write("file_rejects", batch_id, series_file_rejects(df))
            store.append_batch(read_series_files(df), batch_id, stream_id(df.sparkSession, checkpoint))
        finally:
            df.unpersist()

    return (lines.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
