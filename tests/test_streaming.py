"""Stream jobs against their batch counterparts, across trigger splits and a restart."""

import json
import os

from pyspark.sql import functions as F

from gaugeflow.operators import readings as rd
from gaugeflow.operators import stats, windows
from gaugeflow.sources.series_files import stream_series_file_lines
from gaugeflow.sources.store import ReadingStore
from gaugeflow.sources.topic import last_offsets, stream_topic_archive
from gaugeflow.streaming import jobs, progress
from gaugeflow.streaming.files import run_series_file_stream
from gaugeflow.streaming.progress import BatchTables, Progress
from tests.helpers import T0, config_df, ts

SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
CONFIG = [(1, "seriesA", 2, "range"), (2, "seriesB", 3, "low_avg"), (3, "seriesD", 2, "range")]


def make_records():
    """Readings arriving one second after their time, plus a late one, an ahead one and a bad record."""
    rows = [("seriesA", 1, 1), ("seriesB", 2, 1), ("seriesB", 3, 1), ("seriesB", 4, 1), ("seriesC", 5, 100),
            ("seriesA", 10, 8), ("seriesA", 30, 9), ("seriesB", 35, 9), ("seriesB", 61, 0), ("seriesA", 125, 4),
            ("seriesC", 155, -2), ("seriesC", 300, 0)]
    recs = []
    for i, (s, t, v) in enumerate(rows):
        payload = json.dumps({"series": s, "timestamp": T0 + t, "value": v}).encode()
        recs.append((None, payload, "t", 0, i, ts(T0 + t + 1)))
    # Late: reading time 2 s, arrives at 200 s.  Ahead: reading at +2000 s arriving at 201 s.
    recs.append((None, json.dumps({"series": "seriesA", "timestamp": T0 + 2, "value": 999}).encode(), "t", 1, 0, ts(T0 + 200)))
    recs.append((None, json.dumps({"series": "seriesA", "timestamp": T0 + 2000, "value": 5}).encode(), "t", 1, 1, ts(T0 + 201)))
    recs.append((None, b"{broken", "t", 1, 2, ts(T0 + 202)))
    return sorted(recs, key=lambda r: r[5])


def write_files(spark, folder, recs, start, stop, first_index):
    for i, chunk in enumerate(recs[start:stop]):
        df = spark.createDataFrame([chunk], SCHEMA).coalesce(1)
        out = os.path.join(folder, "tmp-%d" % (first_index + i))
        df.write.parquet(out)
        src = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        dst = os.path.join(folder, "in", "r-%04d.parquet" % (first_index + i))
        os.makedirs(os.path.dirname(dst), exist_ok=True)
        os.rename(os.path.join(out, src), dst)
        os.utime(dst, (1_700_000_000 + first_index + i,) * 2)


def test_stream_alerts_equal_batch_across_restart(spark, scratch):
    recs = make_records()
    cfg = config_df(spark, CONFIG)
    state = os.path.join(scratch, "state")
    write_files(spark, scratch, recs, 0, 6, 0)
    src = os.path.join(scratch, "in")
    handlers = lambda: [jobs.quarantine(), jobs.window_alerts(cfg), jobs.bucket_partials(), jobs.ingest_counts()]
    q = jobs.run_topic_stream(stream_topic_archive(spark, src, max_files_per_trigger=2), state, handlers())
    q.awaitTermination()
    # Restart from the checkpoint with more files landed.
    write_files(spark, scratch, recs, 6, len(recs), 6)
    q = jobs.run_topic_stream(stream_topic_archive(spark, src, max_files_per_trigger=3), state, handlers())
    q.awaitTermination()

    tables = BatchTables(spark, state)
    streamed = tables.read("alerts")
    all_recs = spark.createDataFrame(recs, SCHEMA)
    kept = rd.on_time(rd.decode_readings(all_recs))
    last_arrival = max(r[5] for r in recs)
    closed = int((last_arrival.timestamp() - 60) // 30) - 1
    first = int(min(r[5] for r in recs).timestamp() // 30)
    batch = windows.monitor(kept, cfg, first, closed)
    key = ["line_no", "bucket", "n", "max_value", "min_value", "sum_value", "status"]
    assert sorted(map(tuple, streamed.select(*key).collect())) == sorted(map(tuple, batch.select(*key).collect()))
    assert streamed.groupBy("line_no", "bucket").count().where("count > 1").count() == 0
    # The late reading (value 999) never reaches a window.
    assert streamed.where(F.col("max_value") == 999).count() == 0
    # Every record is either a reading or quarantined, exactly once.
    assert tables.read("readings").count() + tables.read("quarantine").count() == len(recs)
    # Bucket partials: each closed bucket emitted once and equal to the batch partials.
    sp = tables.read("bucket_stats")
    bp = stats.bucket_stats(kept).where(F.col("bucket") <= closed)
    assert sorted(map(tuple, sp.collect())) == sorted(map(tuple, bp.collect()))
    counts = jobs.ingest_counts_output(spark, state).orderBy("bucket").collect()
    assert counts[-1].running_total == len(recs) - 1
    assert sum(r.n for r in counts) == len(recs) - 1


def test_state_holds_only_what_open_buckets_need(spark, scratch, monkeypatch):
    monkeypatch.setattr(progress, "KEPT_VERSIONS", 2)
    recs = make_records()
    src, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    write_files(spark, scratch, recs, 0, len(recs), 0)
    jobs.run_topic_stream(stream_topic_archive(spark, src, max_files_per_trigger=5), state,
                          [jobs.bucket_partials()]).awaitTermination()
    tables = BatchTables(spark, state)
    assert len(tables.batches("partials")) == len(tables.batches("progress")) == 2
    before_last = Progress(tables).seen(tables.batches("progress")[-2])
    assert tables.version("partials").agg(F.min("bucket")).first()[0] > before_last.closed_through(30, 60)
    kept = rd.on_time(rd.decode_readings(spark.createDataFrame(recs, SCHEMA)))
    closed = Progress(tables).seen().closed_through(30, 60)
    expected = stats.bucket_stats(kept).where(F.col("bucket") <= closed)
    assert sorted(map(tuple, tables.read("bucket_stats").collect())) == sorted(map(tuple, expected.collect()))


def test_series_files_load_once_as_they_land(spark, scratch):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    store = ReadingStore(spark, os.path.join(scratch, "store"), log_order=ReadingStore.FILE_ORDER)

    def land(name, text):
        os.makedirs(os.path.dirname(os.path.join(landing, name)), exist_ok=True)
        with open(os.path.join(landing, name), "w", encoding="utf-8") as f:
            f.write(text)
        run_series_file_stream(stream_series_file_lines(spark, landing), store, state).awaitTermination()

    land("2026-01-01/a.data", "message_count 2\n100, 1\n101 2\nn/a\n")
    land("2026-01-02/a.data", "101, 5\n")
    land("2026-01-02/empty.data", "")
    assert sorted((r.series, r.s, r.value) for r in store.read().select("series", F.unix_seconds("ts").alias("s"), "value").collect()) == [
        ("a", 100, 1), ("a", 101, 5)]
    assert store.log().count() == 3


ALERT_KEY = ["line_no", "bucket", "n", "max_value", "min_value", "sum_value", "status"]


def rows_of(df, columns=ALERT_KEY):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_silence_raises_no_data_by_the_clock(spark, scratch):
    recs, cfg = make_records(), config_df(spark, CONFIG)
    src, clock, state = (os.path.join(scratch, n) for n in ("in", "clock", "state"))

    def run(*ticks):
        spark.createDataFrame([(ts(T0 + t),) for t in ticks], "timestamp TIMESTAMP").coalesce(1).write.mode("append").parquet(clock)
        jobs.run_topic_stream(stream_topic_archive(spark, src, max_files_per_trigger=4), state, [jobs.arrival_alerts(cfg)], grace_seconds=5,
                              ticks=spark.readStream.schema("timestamp TIMESTAMP").parquet(clock)).awaitTermination()

    write_files(spark, scratch, recs, 0, 5, 0)
    run(0, 10_000)  # a tick is no news while records come
    write_files(spark, scratch, recs, 5, len(recs), 5)
    run(20)
    run(404)
    run(485)  # a restart in the middle of the silence
    alerts = BatchTables(spark, state).read("alerts")
    arrived = rd.decode_readings(spark.createDataFrame(recs, SCHEMA)).withColumn("ts", F.col("arrival_ts"))
    first, last = (T0 + 2) // 30, (T0 + 480) // 30 - 1
    assert rows_of(alerts) == rows_of(windows.monitor(arrived, cfg, first, last))
    assert {r.status for r in alerts.where(F.col("bucket") == last).collect()} == {"no_data"}


def test_slow_partition_loses_no_reading(spark, scratch):
    """Partition 0 is read to its end before partition 1, which is as old, begins."""
    def partition(p, values):
        return [(None, json.dumps({"series": "seriesA", "timestamp": T0 + 20 * i, "value": v}).encode(), "t", p, i, ts(T0 + 20 * i + 1))
                for i, v in enumerate(values)]

    recs, cfg = partition(0, range(20)) + partition(1, range(100, 118)), config_df(spark, CONFIG)
    frame = spark.createDataFrame(recs, SCHEMA)
    src, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    for start, stop in ((0, 20), (20, 25), (25, 38)):
        write_files(spark, scratch, recs, start, stop, start)
        jobs.run_topic_stream(stream_topic_archive(spark, src, max_files_per_trigger=10), state, [jobs.window_alerts(cfg)],
                              backlog=last_offsets(frame)).awaitTermination()
        if start == 0:
            assert BatchTables(spark, state).read("alerts") is None
    last = (T0 + 20 * 19 + 1 - 60) // 30 - 1
    expected = windows.monitor(rd.on_time(rd.decode_readings(frame)), cfg, T0 // 30, last)
    assert rows_of(BatchTables(spark, state).read("alerts")) == rows_of(expected)


def test_second_stream_after_a_compaction_is_read(spark, scratch):
    store, src = ReadingStore(spark, os.path.join(scratch, "store")), os.path.join(scratch, "in")
    recs = make_records()
    write_files(spark, scratch, recs, 0, 4, 0)

    def capture(state):
        jobs.run_topic_stream(stream_topic_archive(spark, src), os.path.join(scratch, state), [jobs.capture(store)]).awaitTermination()

    capture("first")
    store.compact()
    write_files(spark, scratch, recs, 4, len(recs), 4)
    capture("second")
    everything = rd.decode_readings(spark.createDataFrame(recs, SCHEMA))
    assert rows_of(store.read(), ["series", "ts", "value"]) == rows_of(everything, ["series", "ts", "value"])
    capture("first")  # goes on from its own checkpoint
    store.compact()
    assert store.log() is None
    assert rows_of(store.read(), ["series", "ts", "value"]) == rows_of(everything, ["series", "ts", "value"])


def test_latest_values_rewrite_only_the_parts_of_their_series(spark, scratch, monkeypatch):
    monkeypatch.setattr(progress, "KEPT_VERSIONS", 1)
    src, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")

    def row(series, t, value, offset):
        return None, json.dumps({"series": series, "timestamp": T0 + t, "value": value}).encode(), "t", 0, offset, ts(T0 + 100 + offset)

    recs = [row(f"s{i}", 10, i, i) for i in range(40)] + [row("s3", 11, 77, 40), row("s3", 5, 1, 41), row("s4", 10, 78, 42), row("s5", 9_000, 1, 43)]
    for start, stop in ((0, 40), (40, 42), (42, 44)):
        folder = os.path.join(src, f"{start}")
        spark.createDataFrame(recs[start:stop], SCHEMA).coalesce(1).write.parquet(folder)
        jobs.run_topic_stream(stream_topic_archive(spark, os.path.join(src, "*")), state, [jobs.latest_values()]).awaitTermination()
    written = [sorted(os.listdir(os.path.join(state, "latest", f"batch={b}"))) for b in range(3)]
    assert [sum(n.startswith("part=") for n in names) for names in written][1:] == [1, 1]
    got = {r.series: (r.last_ts.timestamp() - T0, r.last_value) for r in jobs.latest_values_output(spark, state).collect()}
    assert got == {f"s{i}": (10, i) for i in range(40)} | {"s3": (11, 77), "s4": (10, 78)}


def test_handlers_read_decoded_records_from_files_that_go_with_the_trigger(spark, scratch):
    src, state, plans = os.path.join(scratch, "in"), os.path.join(scratch, "state"), []
    write_files(spark, scratch, make_records(), 0, 15, 0)

    def look(b):
        plans.append(b.decoded._jdf.queryExecution().executedPlan().toString())
        assert b.decoded.count() == b.records.count() == 15

    jobs.run_topic_stream(stream_topic_archive(spark, src), state, [look]).awaitTermination()
    # a cache is read in whole partitions with all columns, files in stretches
    assert len(plans) == 1 and "FileScan" in plans[0] and "InMemoryTableScan" not in plans[0]
    assert not [n for n in os.listdir(state) if n.startswith("decoded")]


def test_resends_are_dropped_without_joining_the_kept_positions(spark, scratch, monkeypatch):
    src, state, plans, write = os.path.join(scratch, "in"), os.path.join(scratch, "state"), [], BatchTables.write

    def message(offset, series, at):
        return None, json.dumps({"series": series, "timestamp": T0, "value": 7}).encode(), "t", 0, offset, ts(T0 + at)

    def look(tables, table, batch_id, df, *rest):
        if table == "dedup":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(tables, table, batch_id, df, *rest)

    monkeypatch.setattr(BatchTables, "write", look)
    for i, batch in enumerate([[message(0, "a", 1), message(1, "a", 2), message(2, "b", 3), message(2, "b", 3)],
                               [message(3, "a", 500), message(4, "b", 700), message(5, "c", 701)]]):
        write_files(spark, scratch, [None] * 4 * i + batch, 4 * i, 4 * i + 4, 4 * i)
        jobs.run_topic_stream(stream_topic_archive(spark, src), state, [jobs.dedup_resends(600)]).awaitTermination()
    got = BatchTables(spark, state).read("dedup").collect()
    # offset 2 was delivered twice, which is no resend
    assert sorted((r.offset, r.series, r.value, r.arrival_ts.timestamp() - T0) for r in got) == [
        (0, "a", 7, 1), (2, "b", 7, 3), (2, "b", 7, 3), (4, "b", 7, 700), (5, "c", 7, 701)]
    assert len(plans) == 2 and not any("Join" in p for p in plans)
