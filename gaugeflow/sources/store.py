"""The readings store: one row per (series, ts), the latest write winning.

Layout under a root folder::

    snapshots/<id>/year=YYYY/month=M/day=D/*.parquet   compacted rows, unique (series, ts)
    current/<n>                                        the highest n names the visible snapshot
    log/writer=<id>/batch=<n>/year=YYYY/month=M/day=D/*.parquet    readings appended by streaming capture

A snapshot becomes visible when the next file of ``current`` is renamed into
place; earlier ones stay, so readers see the old store or the new one whenever
a writer stops.  Streaming capture appends each
trigger to its own ``batch=<n>`` folder (overwritten on retry, so a
replayed trigger never doubles rows), under the id of its stream, as every
stream counts its own batches.  A pointer names, for each stream, the last
batch that its snapshot includes.  Readers resolve the log against the
snapshot: the log is newer than every snapshot row, and inside the log the
greatest ``(arrival_ts, topic, partition, offset)`` wins.  Compaction folds
the log into a new snapshot.

Files are partitioned by UTC date and sorted by ``(series, ts)`` so a chart
query over a series and a time range reads only the days it needs and can
skip row groups by statistics and by Bloom filters on the series.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.timecols import utc_calendar
from gaugeflow.sources import fs

STORE_COLUMNS = ["series", "year", "month", "day", "hour", "minute", "ts", "value"]
PARTITION_COLUMNS = ["year", "month", "day"]


def latest_rows(stored: DataFrame) -> DataFrame:
    """Reduce raw store rows to one per (series, ts): copies collapse, the highest ``seq`` wins.

    Keeps ``series, ts, value, seq``.  The aggregation is keyed by
    (series, instant), which spreads even a very hot series over many keys.
    """
    return (stored.groupBy("series", "ts")
            .agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")))


def with_calendar(df: DataFrame) -> DataFrame:
    """Add UTC ``year, month, day, hour, minute`` derived from ``ts``."""
    cal = utc_calendar("ts")
    return df.select(*[c for c in df.columns if c not in cal], *[v.alias(k) for k, v in cal.items()])


def store_rows(df: DataFrame) -> DataFrame:
    """Project to the store's public columns with calendar keys recomputed from ``ts``."""
    return with_calendar(df.select("series", "ts", "value")).select(*STORE_COLUMNS)


def sort_for_layout(df: DataFrame) -> DataFrame:
    """Range-partition by (date, series, ts) and sort each task's rows.

    Range partitioning samples the keys, so a busy day or a hot series is
    split over several tasks instead of landing in one; each output file
    then covers a contiguous, sorted (series, ts) range of one day.
    """
    return (df.repartitionByRange(*PARTITION_COLUMNS, "series", "ts")
            .sortWithinPartitions(*PARTITION_COLUMNS, "series", "ts"))


def merge_latest(older: DataFrame, newer: DataFrame, newer_order: list[str]) -> DataFrame:
    """Upsert ``newer`` readings over ``older`` store rows, one row per (series, ts).

    ``older`` has ``series, ts, value, seq``, raw store rows allowed; every ``newer`` row is a later
    write than every ``older`` row, and among ``newer`` rows the greatest
    ``newer_order`` tuple wins.  Returns ``series, ts, value, seq`` where the
    merged rows from ``newer`` carry ``seq = max(older.seq) + 1``.
    """
    base = older.select("series", "ts", "value",
                        F.struct(F.lit(0).alias("tier"), F.col("seq").alias("seq"),
                                 *[F.lit(None).cast(newer.schema[c].dataType).alias(c) for c in newer_order]).alias("o"),
                        F.col("seq"))
    fresh = newer.select("series", "ts", "value",
                         F.struct(F.lit(1).alias("tier"), F.lit(None).cast("long").alias("seq"),
                                  *[F.col(c) for c in newer_order]).alias("o"),
                         F.lit(None).cast("long").alias("seq"))
    merged = (base.unionByName(fresh)
              .groupBy("series", "ts")
              .agg(F.max_by("value", "o").alias("value"), F.max_by("seq", "o").alias("seq"),
                   F.max("o.tier").alias("tier")))
    # a subquery, which reads that do without the column never run
    next_seq = older.agg(F.coalesce(F.max("seq"), F.lit(0)) + 1).scalar()
    return merged.select("series", "ts", "value",
                         F.when(F.col("tier") == 1, next_seq).otherwise(F.col("seq")).alias("seq"))


class ReadingStore:
    """A readings store rooted at a folder; see the module docstring for the layout."""

    #: Order of log rows from topic capture: the latest record wins.
    TOPIC_ORDER = ("arrival_ts", "topic", "partition", "offset")
    #: Order of log rows from series files: the last line of the last file wins.
    FILE_ORDER = ("path", "line_no")

    ORDER_TYPES = {"arrival_ts": "TIMESTAMP", "topic": "STRING", "partition": "INT", "offset": "BIGINT",
                   "path": "STRING", "line_no": "INT"}

    def __init__(self, spark: SparkSession, root: str, log_order: tuple[str, ...] = TOPIC_ORDER):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_order = list(log_order)

    # -- paths ---------------------------------------------------------------
    def _published(self) -> list[str]:
        """Names of the pointer files, oldest first."""
        return sorted(n for n in fs.list_names(self.spark, f"{self.root}/current") if n.isdigit())

    def _snapshot_path(self, snap_id: str) -> str:
        return f"{self.root}/snapshots/{snap_id}"

    def _log_path(self) -> str:
        return f"{self.root}/log"

    def _pointer(self) -> tuple[str | None, dict[str, int]]:
        """Visible snapshot id, and for each log writer the highest batch folded into it."""
        published = self._published()
        text = fs.read_text(self.spark, f"{self.root}/current/{published[-1]}") if published else None
        if not text:
            return None, {}
        pointer = json.loads(text)
        return pointer["snapshot"], pointer["folded"]

    def current_snapshot(self) -> str | None:
        return self._pointer()[0]

    def log_batches(self) -> dict[str, list[int]]:
        """For each writer, the batches written to the end, in order; one still being written has no success mark yet."""
        found = {}
        for writer in fs.list_names(self.spark, self._log_path()):
            folder = f"{self._log_path()}/{writer}"
            found[writer.removeprefix("writer=")] = sorted(
                int(n.removeprefix("batch=")) for n in fs.list_names(self.spark, folder)
                if n.startswith("batch=") and fs.exists(self.spark, f"{folder}/{n}/_SUCCESS"))
        return found

    # -- reads -----------------------------------------------------------------
    def snapshot(self) -> DataFrame:
        """Rows of the visible snapshot: store columns plus ``seq``."""
        snap = self.current_snapshot()
        schema = ("series STRING, ts TIMESTAMP, value BIGINT, seq BIGINT, hour INT, minute INT, "
                  "year INT, month INT, day INT")
        if snap is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._snapshot_path(snap))

    def log(self) -> DataFrame | None:
        """Log rows not yet folded into the visible snapshot, or None."""
        folded = self._pointer()[1]
        paths = [f"{self._log_path()}/writer={writer}/batch={b}" for writer, batches in self.log_batches().items()
                 for b in batches if b > folded.get(writer, -1)]
        if not paths:
            return None
        order = ", ".join(f"{c} {self.ORDER_TYPES[c]}" for c in self.log_order)
        schema = (f"series STRING, ts TIMESTAMP, value BIGINT, {order}, hour INT, minute INT, "
                  "writer STRING, batch BIGINT, year INT, month INT, day INT")
        return self.spark.read.schema(schema).option("basePath", self._log_path()).parquet(*paths).drop("writer", "batch")

    def resolved(self, where: Column | None = None) -> DataFrame:
        """One row per (series, ts), the latest write winning: ``series, ts, value, seq`` plus calendar keys.

        ``where`` may filter on ``series``, ``ts`` and the date partition
        columns ``year, month, day``; it is applied before resolution so
        partitions are pruned in both snapshot and log.
        """
        snap = self.snapshot()
        if where is not None:
            snap = snap.where(where)
        log = self.log()
        if log is None:
            return snap.select("series", "ts", "value", "seq", *PARTITION_COLUMNS, "hour", "minute")
        if where is not None:
            log = log.where(where)
        merged = merge_latest(snap.select("series", "ts", "value", "seq"), log, self.log_order)
        return with_calendar(merged)

    def read(self, where: Column | None = None) -> DataFrame:
        """The store as users see it: ``series, year, month, day, hour, minute, ts, value``."""
        return self.resolved(where).select(*STORE_COLUMNS)

    # -- writes ----------------------------------------------------------------
    def replace(self, rows: DataFrame, folded: dict[str, int] | None = None) -> str:
        """Write ``series, ts, value, seq`` rows (unique per key) as a new snapshot and publish it.

        ``folded`` gives for each log writer the highest batch the rows already
        include; by default that is what the visible snapshot includes.
        """
        snap_id = uuid.uuid4().hex
        folded = self._pointer()[1] if folded is None else folded
        out = with_calendar(rows.select("series", "ts", "value", "seq"))
        # filters as small as their series allow; else each has a megabyte, far more than the rows of a quiet day
        (sort_for_layout(out).write.mode("errorifexists").option("parquet.bloom.filter.enabled#series", "true")
         .option("parquet.bloom.filter.adaptive.enabled", "true")
         .partitionBy(*PARTITION_COLUMNS).parquet(self._snapshot_path(snap_id)))
        number = int(published[-1]) + 1 if (published := self._published()) else 0
        fs.write_text(self.spark, f"{self.root}/current/{number:012d}", json.dumps({"snapshot": snap_id, "folded": folded}))
        return snap_id

    def append_batch(self, readings: DataFrame, batch_id: int, writer: str) -> None:
        """Append decoded readings of one stream trigger to the log.

        ``writer`` is the id of the stream, which must stay the same when it
        goes on from its checkpoint and be a new one when it starts afresh.  A
        batch that is written again replaces itself.
        """
        out = with_calendar(readings.select("series", "ts", "value", *self.log_order))
        (sort_for_layout(out).write.mode("overwrite")
         .partitionBy(*PARTITION_COLUMNS).parquet(f"{self._log_path()}/writer={writer}/batch={int(batch_id)}"))

    def initialize(self, rows: DataFrame) -> None:
        """Publish ``rows`` (``series, ts, value, seq``; raw store rows allowed) as the first snapshot.

        Does nothing when the store already has a snapshot, so a restarted
        capture job keeps what it has written.
        """
        if self.current_snapshot() is None:
            self.replace(latest_rows(rows))

    def compact(self) -> str:
        """Fold the log into a new snapshot; later reads skip the folded log batches.

        Batches that land meanwhile stay in the log, even if the snapshot has some of their rows.
        """
        folded = self._pointer()[1] | {writer: batches[-1] for writer, batches in self.log_batches().items() if batches}
        return self.replace(self.resolved(), folded)


def new_store_root(base: str, name: str) -> str:
    """A fresh, unique folder name under ``base`` for a store."""
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
