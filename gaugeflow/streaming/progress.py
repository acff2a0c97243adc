"""Per-batch bookkeeping shared by the streaming jobs.

``BatchTables`` manages folders of per-batch Parquet outputs under a state
root (``<root>/<table>/batch=<id>``).  A table either gathers the rows of all
batches, or holds a state of which every batch writes the next version, so a
trigger reads one folder however long the stream has run.  ``Progress`` keeps
the arrivals so far that way, from which a job derives the closed-bucket
boundary before and after the batch.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.timecols import MICROS_PER_SECOND
from gaugeflow.sources import fs


#: Versions of a state table that stay, for retried batches and for those who are reading one.
KEPT_VERSIONS = 10


class BatchTables:
    """Folders of per-batch outputs under one state root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[int]] = {}

    def path(self, table: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if batch_id is None else f"{base}/batch={int(batch_id)}"

    def write(self, table: str, batch_id: int, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write one batch's rows, replacing any earlier attempt of the same batch."""
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(table, batch_id))

    def advance(self, table: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the version of a state table that follows from this batch, and read it back.

        All but the last KEPT_VERSIONS are removed, if this object wrote them.
        """
        self.write(table, batch_id, df)
        written = self._written.setdefault(table, [])
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > KEPT_VERSIONS:
            fs.delete_own(self.spark, self.path(table, written.pop(0)))
        return self.spark.read.schema(df.schema).parquet(self.path(table, batch_id))

    @contextmanager
    def held(self, name: str, df: DataFrame) -> Iterator[DataFrame]:
        """``df`` written to a new folder and read back, until the block ends."""
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"
        try:
            df.write.parquet(path)
            yield self.spark.read.schema(df.schema).parquet(path)
        finally:
            fs.delete_own(self.spark, path)

    def version(self, table: str, upto: int | None = None) -> DataFrame | None:
        """The newest version of a state table (or the newest up to batch ``upto``); None before the first."""
        ids = [b for b in self.batches(table) if upto is None or b <= upto]
        return self.spark.read.parquet(self.path(table, ids[-1])) if ids else None

    def batches(self, table: str) -> list[int]:
        names = fs.list_names(self.spark, self.path(table))
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch="))

    def read(self, table: str, upto: int | None = None, schema: str | None = None) -> DataFrame | None:
        """Rows of every batch (or of batches up to ``upto``), without the batch column; None when empty."""
        ids = [b for b in self.batches(table) if upto is None or b <= upto]
        if not ids:
            return None
        reader = self.spark.read.option("basePath", self.path(table))
        df = reader.parquet(*[self.path(table, b) for b in ids])
        return df.drop("batch")


class KeyedState:
    """A table with one row for each key, kept in parts by a hash of the key.

    A batch rewrites only the parts that its keys fall into; an index tells for
    each part the batch that wrote it last.  Parts that were replaced stay for
    KEPT_VERSIONS batches and go then, if this object wrote them.
    """

    def __init__(self, tables: BatchTables, name: str, key: str, parts: int = 64):
        self.tables, self.name, self.key, self.parts = tables, name, key, parts
        self._written: set[tuple[str, int]] = set()
        self._replaced: list[tuple[int, str, int]] = []

    def _index(self, upto: int | None) -> dict[str, int]:
        df = self.tables.version(f"{self.name}_parts", upto)
        return {} if df is None else json.loads(df.first().parts)

    def _read(self, index: dict[str, int]) -> DataFrame | None:
        if not index:
            return None
        root = self.tables.path(self.name)
        return self.tables.spark.read.option("basePath", root).parquet(
            *[f"{root}/batch={batch}/part={part}" for part, batch in index.items()]).drop("batch", "part")

    def read(self, upto: int | None = None) -> DataFrame | None:
        """All rows as they were after a batch, or as they are now; None before the first."""
        return self._read(self._index(upto))

    def update(self, batch_id: int, fresh: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Merge a batch's rows into those with the same keys; ``merge`` reduces old and new rows to one for each key."""
        index, part = self._index(batch_id - 1), F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("string").alias("part")
        fresh = fresh.persist()
        try:
            touched = [r.part for r in fresh.select(part).distinct().collect()]
            earlier = self._read({p: index[p] for p in touched if p in index})
            rows = merge(fresh if earlier is None else fresh.unionByName(earlier))
            self.tables.write(self.name, batch_id, rows.select("*", part), ["part"])
        finally:
            fresh.unpersist()
        self._replaced += [(batch_id, p, index[p]) for p in touched if (p, index.get(p)) in self._written]
        self._written |= {(p, batch_id) for p in touched}
        self.tables.advance(f"{self.name}_parts", batch_id, self.tables.spark.createDataFrame(
            [(json.dumps(index | dict.fromkeys(touched, batch_id)),)], "parts STRING"))
        while self._replaced and self._replaced[0][0] <= batch_id - KEPT_VERSIONS:
            _, p, batch = self._replaced.pop(0)
            fs.delete_own(self.tables.spark, f"{self.tables.path(self.name, batch)}/part={p}")


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Id of the stream that uses a checkpoint folder: restarts keep it, a new checkpoint has a new one."""
    return json.loads(fs.read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]


@dataclass(frozen=True)
class Seen:
    """Arrivals up to some batch (epoch microseconds)."""

    first_us: int | None = None
    last_us: int | None = None
    #: Time up to which every record is in; buckets close by it.
    clock_us: int | None = None
    #: Last offset and arrival of every topic partition.
    positions: dict[str, dict[str, list[int]]] = field(default_factory=dict)

    def closed_through(self, bucket_seconds: int, lateness_seconds: float) -> int | None:
        """Last bucket index whose end is at or before the clock minus the lateness; None before any record."""
        if self.clock_us is None:
            return None
        mark = self.clock_us - int(lateness_seconds * MICROS_PER_SECOND)
        return mark // (bucket_seconds * MICROS_PER_SECOND) - 1

    def first_bucket(self, bucket_seconds: int) -> int | None:
        if self.first_us is None:
            return None
        return self.first_us // (bucket_seconds * MICROS_PER_SECOND)


def _extreme(pick, *values: int | None) -> int | None:
    return pick((v for v in values if v is not None), default=None)


class Progress:
    """How far a stream has come, kept in the ``progress`` table of a state root.

    The clock follows the latest arrival, with two exceptions.  While a topic
    partition has not reached its offset in ``backlog``, the clock waits for
    the slowest such partition.  And when a trigger brings ticks but no record,
    nothing is left to read, so the clock is the latest tick, less the
    ``grace_seconds`` that a record may take to show up.  It never goes back.
    """

    def __init__(self, tables: BatchTables, backlog: dict[str, dict[int, int]] | None = None, grace_seconds: float = 0):
        self.tables = tables
        self.backlog = {(topic, str(p)): last for topic, ends in (backlog or {}).items() for p, last in ends.items()}
        self.grace_us = int(grace_seconds * MICROS_PER_SECOND)

    def record(self, batch_id: int, rows: DataFrame) -> tuple[Seen, Seen]:
        """Add a batch of records and ticks (rows without a topic); returns what was seen before and after it."""
        before = self.seen(batch_id - 1)
        at = F.unix_micros("timestamp")
        spans = rows.groupBy("topic", "partition").agg(F.min(at).alias("first"), F.max(at).alias("last"), F.max("offset").alias("offset")).collect()
        records, ticks = [s for s in spans if s.topic is not None], [s.last for s in spans if s.topic is None]
        positions = {topic: dict(known) for topic, known in before.positions.items()}
        for s in records:
            known = positions.setdefault(s.topic, {})
            offset, last = known.get(str(s.partition), (s.offset, s.last))
            known[str(s.partition)] = [max(offset, s.offset), max(last, s.last)]
        last_us = _extreme(max, before.last_us, *[s.last for s in records])
        read = {(topic, p): place for topic, known in positions.items() for p, place in known.items()}
        behind = [read.get(key, (-1, None))[1] for key, end in self.backlog.items() if read.get(key, (-1, None))[0] < end]
        if behind:
            clock = None if None in behind else min(behind)
        else:
            clock = max(ticks) - self.grace_us if ticks and not records else last_us
        after = Seen(_extreme(min, before.first_us, *[s.first for s in records]), last_us, _extreme(max, before.clock_us, clock), positions)
        self.tables.advance("progress", batch_id, self.tables.spark.createDataFrame([(json.dumps(asdict(after)),)], "seen STRING"))
        return before, after

    def seen(self, upto: int | None = None) -> Seen:
        """What was seen up to a batch, or until now."""
        df = self.tables.version("progress", upto)
        return Seen() if df is None else Seen(**json.loads(df.first().seen))
