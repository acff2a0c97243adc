"""Streaming jobs over topic records, built from per-batch handlers.

``run_topic_stream`` drives one stream of topic records through a list of
handlers.  Each trigger's records are decoded once and written to a folder of
their own until the trigger ends, so tasks read stretches of bounded size and
only the columns they use.  The batch's arrival span is recorded, and every
handler writes its outputs for that batch id.  Handlers:

* :func:`quarantine` — decoded readings and rejected records.
* :func:`capture` — readings appended to a :class:`ReadingStore` log.
* :func:`bucket_partials` — per-series bucket partials, emitted once per closed bucket.
* :func:`window_alerts` — window rule results, emitted once per closed bucket.
* :func:`arrival_alerts` — the same with windows over arrival times.
* :func:`ingest_counts` — readings per arrival bucket with the running total.
* :func:`minute_distinct` — HLL sketches per minute, emitted once per closed minute.
* :func:`latest_values` — a keyed table of each series' latest reading, updated in place.
* :func:`late_readings` — readings too late or too far ahead for the window alerts.
* :func:`dedup_resends` — readings whose payload was not already seen within a horizon.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow import settings
from gaugeflow.functions.timecols import MICROS_PER_MINUTE, MICROS_PER_SECOND, bucket_of, floor_div, seconds_between
from gaugeflow.operators import readings as rd
from gaugeflow.operators import sketches, stats, windows
from gaugeflow.operators.rules import RuleRegistry
from gaugeflow.sources.store import ReadingStore
from gaugeflow.streaming.progress import BatchTables, KeyedState, Progress, Seen, stream_id


@dataclass
class Batch:
    """What a handler sees of one trigger."""

    spark: SparkSession
    batch_id: int
    records: DataFrame
    decoded: DataFrame
    before: Seen
    after: Seen
    tables: BatchTables
    #: Id of the stream, which stays the same across restarts from its checkpoint.
    stream: str

    def readings(self) -> DataFrame:
        return rd.readings_of(self.decoded)


Handler = Callable[[Batch], None]


def run_topic_stream(records: DataFrame, state_root: str, handlers: list[Handler],
                     trigger: dict | None = None, query_name: str | None = None, ticks: DataFrame | None = None,
                     grace_seconds: float = settings.GRACE_SECONDS, backlog: dict[str, dict[int, int]] | None = None) -> StreamingQuery:
    """Start a stream of topic records through ``handlers``; progress lives under ``state_root``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default
    ``availableNow``).  Restarting with the same ``state_root`` resumes from
    the checkpoint.

    ``ticks`` is a second stream with a ``timestamp`` column, such as Spark's
    ``rate`` source.  With it buckets close while the topic is silent:
    ``grace_seconds`` after their end, the time a record may take to show up.

    After an outage partitions may be read at unequal pace.  ``backlog`` names
    for each topic and partition the last offset there is at the start (see
    ``last_offsets``); until all are read, buckets wait for the slowest partition.
    """
    spark = records.sparkSession
    tables = BatchTables(spark, state_root)
    progress = Progress(tables, backlog, grace_seconds)
    checkpoint = f"{state_root.rstrip('/')}/checkpoint"
    if ticks is not None:
        records = records.unionByName(ticks.select("timestamp"), allowMissingColumns=True)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        with tables.held("decoded", rd.decode_all(df)) as found:
            before, after = progress.record(batch_id, found.withColumnRenamed("arrival_ts", "timestamp"))
            batch = Batch(df.sparkSession, batch_id, df.where("topic IS NOT NULL"), found.where("topic IS NOT NULL"), before, after, tables,
                          stream_id(df.sparkSession, checkpoint))
            for h in handlers:
                h(batch)

    writer = records.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True}))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


# -- handlers ------------------------------------------------------------------

def quarantine() -> Handler:
    """Write decoded readings to ``readings`` and undecodable records to ``quarantine``."""
    def handle(b: Batch) -> None:
        b.tables.write("readings", b.batch_id, b.readings())
        b.tables.write("quarantine", b.batch_id, rd.rejects_of(b.decoded))
    return handle


def capture(store: ReadingStore) -> Handler:
    """Append every decoded reading (late, old or ahead included) to the store's log."""
    def handle(b: Batch) -> None:
        store.append_batch(b.readings(), b.batch_id, b.stream)
    return handle


def _emit_range(b: Batch, seconds: int, lateness: float) -> tuple[int | None, int | None]:
    """Buckets newly closed by this batch: (first, last), or (None, None)."""
    now = b.after.closed_through(seconds, lateness)
    prev = b.before.closed_through(seconds, lateness)
    if now is None or (prev is not None and now <= prev):
        return None, None
    return (None if prev is None else prev + 1), now


def _open_partials(b: Batch, table: str, fresh: DataFrame, keys: list[str], merge: list, since: int | None) -> DataFrame:
    """This batch's partials merged with those that earlier ones left, from bucket ``since`` (of the last key) on."""
    earlier = b.tables.version(table, b.batch_id - 1)
    rows = fresh if earlier is None else fresh.unionByName(earlier)
    if since is not None:
        rows = rows.where(F.col(keys[-1]) >= F.lit(since))
    return b.tables.advance(table, b.batch_id, rows.groupBy(*keys).agg(*merge))


def _kept(b: Batch, lateness: float, ahead: float) -> DataFrame:
    return rd.on_time(b.readings(), lateness, ahead)


def bucket_partials(seconds: int = settings.BUCKET_SECONDS, lateness: float = settings.LATENESS_SECONDS,
                    ahead: float = settings.AHEAD_SECONDS) -> Handler:
    """Per-series bucket partials; each closed bucket's merged row is emitted once to ``bucket_stats``."""
    def handle(b: Batch) -> None:
        closed = b.before.closed_through(seconds, lateness)
        parts = _open_partials(b, "partials", stats.bucket_stats(_kept(b, lateness, ahead), seconds), ["series", "bucket"],
                               stats.merge_stats(), None if closed is None else closed + 1)
        _, hi = _emit_range(b, seconds, lateness)
        if hi is not None:
            b.tables.write("bucket_stats", b.batch_id, parts.where(F.col("bucket") <= F.lit(hi)))
    return handle


def window_alerts(config: DataFrame, seconds: int = settings.BUCKET_SECONDS,
                  lateness: float = settings.LATENESS_SECONDS, ahead: float = settings.AHEAD_SECONDS,
                  registry: RuleRegistry | None = None) -> Handler:
    """Window rule results of every config row, emitted once per closed bucket to ``alerts``.

    Only tracked series' partials are kept (``alert_partials``), and only of
    buckets that the windows of open buckets can still reach.
    """
    return _alerts(config, lambda b: _kept(b, lateness, ahead), seconds, lateness, registry)


def arrival_alerts(config: DataFrame, seconds: int = settings.BUCKET_SECONDS, registry: RuleRegistry | None = None) -> Handler:
    """Like :func:`window_alerts`, but a reading counts when it arrives, whatever its own time, so none is late.

    With ticks (see :func:`run_topic_stream`) a silent topic raises "No data".
    """
    return _alerts(config, lambda b: b.readings().withColumn("ts", F.col("arrival_ts")), seconds, 0, registry)


def _alerts(config: DataFrame, readings: Callable[[Batch], DataFrame], seconds: int, lateness: float, registry: RuleRegistry | None) -> Handler:
    known: list[tuple[DataFrame, int]] = []

    def handle(b: Batch) -> None:
        if not known:  # the config as it is at the start of the stream
            stored = b.tables.advance("config", b.batch_id, config)
            known.append((stored, windows.max_window(stored)))
        rows, max_n = known[0]
        kept = windows.tracked_readings(readings(b), rows)
        closed = b.before.closed_through(seconds, lateness)
        parts = _open_partials(b, "alert_partials", stats.bucket_stats(kept, seconds), ["series", "bucket"],
                               stats.merge_stats(), None if closed is None else closed + 2 - max_n)
        lo, hi = _emit_range(b, seconds, lateness)
        first = b.after.first_bucket(seconds)
        if hi is None or first is None:
            return
        lo = first if lo is None else max(lo, first)
        if hi < lo:
            return
        near = parts.where(F.col("bucket").between(lo - max_n + 1, hi))
        b.tables.write("alerts", b.batch_id, windows.window_results(near, rows, lo, hi, registry))
    return handle


def ingest_counts(seconds: int = settings.BUCKET_SECONDS) -> Handler:
    """Readings per arrival bucket; complete buckets are emitted once to ``ingest_counts`` with the running total.

    Records arrive in arrival order, so every bucket before the one holding
    the latest arrival is complete.  The running total continues from the
    rows emitted last, which survive restarts in the emitted table itself.
    """
    width = seconds * MICROS_PER_SECOND

    def handle(b: Batch) -> None:
        counts = (b.readings().groupBy(bucket_of("arrival_ts", seconds).alias("bucket"))
                  .agg(F.count(F.lit(1)).alias("n")))
        parts = _open_partials(b, "arrival_counts", counts, ["bucket"], [F.sum("n").alias("n")],
                               None if b.before.last_us is None else b.before.last_us // width)
        if b.after.last_us is None:
            return
        hi = b.after.last_us // width - 1
        lo = b.after.first_us // width if b.before.last_us is None else b.before.last_us // width
        if hi < lo:
            return
        prior = b.tables.version("ingest_counts", b.batch_id - 1)
        carry = 0 if prior is None else (prior.agg(F.max("running_total")).first()[0] or 0)
        b.tables.write("ingest_counts", b.batch_id, _counts_rows(b.spark, parts, lo, hi, carry))
    return handle


def _counts_rows(spark: SparkSession, counts: DataFrame, lo: int, hi: int, carry: int) -> DataFrame:
    grid = spark.range(lo, hi + 1).withColumnRenamed("id", "bucket")
    filled = grid.join(counts, "bucket", "left").select("bucket", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    w = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("running_total", (F.sum("n").over(w) + F.lit(carry)).cast("long"))


def ingest_counts_output(spark: SparkSession, state_root: str, seconds: int = settings.BUCKET_SECONDS) -> DataFrame:
    """Emitted count rows plus the still-open last arrival bucket."""
    tables = BatchTables(spark, state_root)
    emitted = tables.read("ingest_counts")
    seen = Progress(tables).seen()
    if seen.last_us is None:
        return spark.createDataFrame([], "bucket BIGINT, n BIGINT, running_total BIGINT")
    last = seen.last_us // (seconds * MICROS_PER_SECOND)
    carry = 0 if emitted is None else (emitted.agg(F.max("running_total")).first()[0] or 0)
    start = last if emitted is not None else seen.first_us // (seconds * MICROS_PER_SECOND)
    tail = _counts_rows(spark, tables.version("arrival_counts"), start, last, carry)
    return tail if emitted is None else emitted.unionByName(tail)


def minute_distinct(lateness: float = settings.LATENESS_SECONDS, ahead: float = settings.AHEAD_SECONDS) -> Handler:
    """Per-minute reading counts and HLL sketches; each closed minute is emitted once to ``distinct``."""
    def handle(b: Batch) -> None:
        kept = _kept(b, lateness, ahead).select(
            floor_div(F.unix_micros("ts"), MICROS_PER_MINUTE).alias("minute"), "series")
        fresh = kept.groupBy("minute").agg(F.count(F.lit(1)).alias("readings"), sketches.distinct_sketch("series").alias("sk"))
        closed = b.before.closed_through(60, lateness)
        parts = _open_partials(b, "minute_sketches", fresh, ["minute"],
                               [F.sum("readings").alias("readings"), sketches.merge_sketches("sk").alias("sk")],
                               None if closed is None else closed + 1)
        _, hi = _emit_range(b, 60, lateness)
        if hi is None:
            return
        b.tables.write("distinct", b.batch_id, parts.where(F.col("minute") <= F.lit(hi)).select(
            F.timestamp_micros(F.col("minute") * F.lit(MICROS_PER_MINUTE)).alias("minute_start"),
            F.col("readings").cast("long"), sketches.sketch_estimate(F.col("sk")).alias("distinct_series")))
    return handle


def latest_values(ahead: float = settings.AHEAD_SECONDS) -> Handler:
    """Keep ``latest``: one row per series with its greatest ts; a batch rewrites only the parts that hold its series."""
    order = ["ts", "arrival_ts", "topic", "partition", "offset"]
    state: list[KeyedState] = []

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("series").agg(F.max_by("r", F.struct(*[F.col(f"r.{c}") for c in order])).alias("r"))

    def handle(b: Batch) -> None:
        if not state:
            state.append(KeyedState(b.tables, "latest", "series"))
        r = b.readings().where(seconds_between("arrival_ts", "ts") >= F.lit(-float(ahead)))
        state[0].update(b.batch_id, newest(r.select("series", F.struct(*order, "value").alias("r"))), newest)
    return handle


def latest_values_output(spark: SparkSession, state_root: str) -> DataFrame:
    """The latest-values table as it is now."""
    t = KeyedState(BatchTables(spark, state_root), "latest", "series").read()
    if t is None:
        return spark.createDataFrame([], "series STRING, last_ts TIMESTAMP, last_value BIGINT")
    return t.select("series", F.col("r.ts").alias("last_ts"), F.col("r.value").alias("last_value"))


def late_readings(lateness: float = settings.LATENESS_SECONDS, ahead: float = settings.AHEAD_SECONDS) -> Handler:
    """Readings the window alerts drop: ``late`` or ``ahead`` of their arrival."""
    def handle(b: Batch) -> None:
        kind = rd.lateness_kind(lateness, ahead)
        out = (b.readings().withColumn("kind", kind).where(F.col("kind").isNotNull())
               .select("topic", "partition", "offset", "series", "ts", "arrival_ts", "kind",
                       seconds_between("arrival_ts", "ts").alias("delay_seconds")))
        b.tables.write("late", b.batch_id, out)
    return handle


def dedup_resends(horizon_seconds: float = 600.0) -> Handler:
    """Readings of records whose payload was not kept within ``horizon_seconds`` before them.

    State per payload (a SHA-256 digest) is the arrival of its last kept
    copy, kept only while it can still suppress a copy.  Within a batch,
    the copies of one payload (a handful of resends) are walked in order
    with ``aggregate`` to decide which are kept.
    """
    h_us = int(horizon_seconds * MICROS_PER_SECOND)

    def handle(b: Batch) -> None:
        # copies of a payload decode alike, so what doesn't decode can't suppress a reading, and one reading stands for all copies
        recs = b.decoded.where("reason IS NULL").select(F.sha2(F.col("raw"), 256).alias("digest"), F.struct("series", "ts", "value").alias("reading"),
                                F.struct(F.unix_micros("arrival_ts").alias("a"), "topic", "partition", "offset").alias("o"))
        state = b.tables.version("dedup_state", b.batch_id - 1)
        groups = recs.groupBy("digest").agg(F.array_sort(F.collect_list("o")).alias("copies"), F.any_value("reading").alias("reading"))
        if state is not None:
            groups = groups.join(state, "digest", "left")
        else:
            groups = groups.withColumn("last_kept", F.lit(None).cast("long"))
        start = F.struct(F.col("last_kept").alias("last"),
                         F.array().cast("array<struct<a:bigint,topic:string,partition:int,offset:bigint>>").alias("kept"))
        # a record that was delivered twice is no resend
        walk = F.aggregate(
            "copies", start,
            lambda acc, x: F.when(acc["last"].isNull() | (x["a"] - acc["last"] > F.lit(h_us)) | x.eqNullSafe(F.try_element_at(acc["kept"], F.lit(-1))),
                                  F.struct(x["a"].alias("last"), F.array_append(acc["kept"], x).alias("kept")))
            .otherwise(acc))
        with b.tables.held("walked", groups.select("digest", "reading", walk.alias("w"))) as walked:
            kept = walked.select("reading", F.inline("w.kept")).dropna(subset=["partition", "offset"])
            b.tables.write("dedup", b.batch_id, kept.select("topic", "partition", "offset", "reading.*", F.timestamp_micros("a").alias("arrival_ts")))
            horizon = (b.after.last_us or 0) - h_us
            new_state = walked.select("digest", F.col("w.last").alias("last_kept"))
            if state is not None:
                new_state = state.join(new_state.select("digest"), "digest", "left_anti").unionByName(new_state)
            b.tables.advance("dedup_state", b.batch_id, new_state.where(F.col("last_kept") >= F.lit(horizon)))
    return handle
