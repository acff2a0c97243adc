"""Jobs over the tables of a folder, against plain recomputations of small made-up tables."""

import json
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gaugeflow.functions.timecols import micros
from gaugeflow.operators import reports
from gaugeflow.plans import audit, history, ingest, monitoring, nightly
from gaugeflow.sources.hourly import HourlyStats
from gaugeflow.sources.store import ReadingStore
from gaugeflow.sources.topic import RECORD_SCHEMA
from tests.helpers import T0, ts

SERIES = ["a.x.power", "b", "a.y", "late"]


def make_readings():
    """(partition, offset, series, seconds, value, seconds of arrival), some of one series and instant."""
    draw, rows = random.Random(8), []
    for i in range(160):
        series, t = draw.choice(SERIES[:3]), draw.randrange(0, 900) // 5 * 5
        rows.append((i % 3, i // 3, series, t, draw.randrange(-9, 9), 1000 + i // 2))
    return rows + [(0, 900, "late", -4000, 1, 1100)]


READINGS = make_readings()
STORED = [("a.y", -3600, 4, 1), ("a.y", -3600, 5, 2), ("a.y", 5, 99, 3), ("old", -86400 * 40, 7, 4), ("old", -86400 * 40, 7, 4)]
LINES = ["Start 1", f"{T0 + 5}, 1000", f"{T0 + 5} 1001", "n/a", f"{T0 + 7}\t1002"]
CONFIG = ["a.y,3,range", "b,2,low_avg", "ghost,4", "late,2,range", "a.y,1,low_avg"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))

    def payload(series, t, value):
        return json.dumps({"series": series, "timestamp": T0 + t, "value": value}).encode()

    tables = {
        "sensor_messages": ([(None, payload(s, t, v), "sensor-readings", p, o, ts(T0 + at)) for p, o, s, t, v, at in READINGS]
                            + [(None, b"{", "sensor-readings", 1, 999, ts(T0)), (None, b"{", "other", 0, 0, ts(T0 + 1100))], RECORD_SCHEMA),
        "stored_readings": ([(s, ts(T0 + t), v, q) for s, t, v, q in STORED], "series STRING, ts TIMESTAMP, value BIGINT, seq BIGINT"),
        "series_files": ([("/in/2017-07-14/a.y.data", i + 1, line) for i, line in enumerate(LINES)], "path STRING, line_no INT, line STRING"),
        "window_config": (list(enumerate(CONFIG, 1)), "line_no BIGINT, line STRING"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def rows(df, *columns):
    """Rows in order, instants as seconds after T0."""
    names = columns or df.columns
    stamps = {f.name for f in df.schema if f.dataType.typeName() == "timestamp"}
    picked = df.select(*[(micros(c) / 10**6 - T0).alias(c) if c in stamps else c for c in names])
    return sorted(map(tuple, picked.collect()), key=repr)


def same(got, expected):
    assert got == sorted(expected, key=repr)


def bucket(t):
    return (T0 + t) // 30


LO, HI = bucket(0), bucket(1100)


def store(newer):
    """The stored rows with later writes over them."""
    found = {(s, t): v for s, t, v, _ in STORED}
    return found | {(s, t): v for s, t, v in newer}


BY_ARRIVAL = [(s, t, v) for p, o, s, t, v, at in sorted(READINGS, key=lambda r: (r[5], r[0], r[1]))]


def test_buckets_counts_and_samples(spark, folder):
    same(rows(ingest.assign_bucket(spark, folder), "partition", "offset", "bucket", "bucket_start"),
         [(p, o, bucket(t), bucket(t) * 30 - T0) for p, o, _, t, _, _ in READINGS])
    counts, total, expected = defaultdict(int), 0, []
    for _, _, _, t, _, _ in READINGS:
        counts[bucket(t)] += 1
    for b in range(LO, HI + 1):
        total += counts[b]
        expected.append((b, counts[b], total))
    same(rows(monitoring.bucket_counts(spark, folder)), expected)
    first = {}
    for p, o, s, t, v, at in sorted(READINGS, key=lambda r: (r[5], r[0], r[1])):
        first.setdefault(bucket(t), (bucket(t), s, t, v, "sensor-readings", p, o))
    same(rows(monitoring.bucket_sample(spark, folder)), first.values())


def test_gaps_are_filled_and_silent_series_found(spark, folder):
    expected = []
    for series in ("a.y", "b", "ghost", "late"):
        for b in range(LO, HI + 1):
            seen = [(t, i, v) for i, (s, t, v) in enumerate(BY_ARRIVAL) if s == series and bucket(t) <= b]
            t, _, v = max(seen, default=(None, None, None))
            expected.append((series, b, t, v, t is None or bucket(t) < b))
    same(rows(monitoring.gap_fill_buckets(spark, folder)), expected)
    last = {s: max(t for q, t, _ in BY_ARRIVAL if q == s) for s in ("a.y", "b", "late")}
    silent = [(s, t, HI - bucket(t)) for s, t in last.items() if bucket(t) < HI - 4] + [("ghost", None, None)]
    same(rows(monitoring.silent_series(spark, folder, k=5)), silent)


def test_captures_loads_and_compaction(spark, folder):
    captured = store(BY_ARRIVAL)
    same(rows(history.capture_to_store(spark, folder), "series", "ts", "value"), [(*k, v) for k, v in captured.items()])
    loaded = store([("a.y", 5, 1000), ("a.y", 5, 1001), ("a.y", 7, 1002)])
    same(rows(history.load_series_files_to_store(spark, folder), "series", "ts", "value"), [(*k, v) for k, v in loaded.items()])
    compact = history.store_compaction(spark, folder)
    same(rows(compact, "series", "ts", "value", "seq"), [("a.y", -3600, 5, 2), ("a.y", 5, 99, 3), ("old", -86400 * 40, 7, 4)])
    assert compact.where("series = 'old'").select("year", "month", "day", "hour", "minute").first() == (2017, 6, 4, 2, 40)


def test_history_levels_and_inventory(spark, folder):
    got = history.history_rollup(spark, folder)
    assert rows(got.where("series = 'a.y'"), "level", "day", "hour", "sum_value", "n") == [
        ("day", 14, None, 104, 2), ("hour", 14, 1, 5, 1), ("hour", 14, 2, 99, 1), ("month", None, None, 104, 2), ("year", None, None, 104, 2)]
    of = {s: [t for q, t, _ in BY_ARRIVAL if q == s] for s in SERIES}
    expected = [(s, len(t), 0, 0, min(t), max(t)) for s, t in of.items() if s != "a.y"] + [("old", 0, 1, 0, -86400 * 40, -86400 * 40)]
    expected.append(("a.y", len(of["a.y"]), 2, 3, -3600, max(of["a.y"])))
    same(rows(audit.series_inventory(spark, folder)), expected)


def test_sliding_windows_and_distinct_series(spark, folder):
    windows, minutes = defaultdict(list), defaultdict(list)
    for s, t, v in BY_ARRIVAL:
        minutes[(T0 + t) // 60 * 60 - T0].append(s)
        for k in range((T0 + t) // 60 - 4, (T0 + t) // 60 + 1):
            windows[s, k * 60 - T0].append(v)
    same(rows(audit.time_window_stats(spark, folder)), [
        (s, start, start + 300, max(v), min(v), sum(v), len(v), sum(v) / len(v)) for (s, start), v in windows.items()])
    same(rows(audit.approx_distinct_series(spark, folder)), [(m, len(s), float(len(set(s)))) for m, s in minutes.items()])


def test_topic_from_offsets_and_replay(spark, folder):
    got = ingest.read_topic(spark, folder, starting_offsets={0: 50, 2: 0})
    assert {(r.partition, r.offset) for r in got.collect()} == {(p, o) for p, o, *_ in READINGS if p or o >= 50} | {(1, 999)}
    replay = ingest.replay_series_files(spark, folder)
    same(rows(replay, "series", "ts", "value"), [("a.y", 5, 1000), ("a.y", 5, 1001), ("a.y", 7, 1002)])
    assert {bytes(r.key) for r in replay.collect()} == {b"a.y"} and replay.select("partition").distinct().count() == 1


def test_backfill_uses_the_store_before_its_range(spark, folder):
    got = monitoring.backfill_alerts(spark, folder, ts(T0), ts(T0 + 60))
    # buckets that begin in the range; the one that holds T0 began before it
    assert {r.bucket for r in got.collect()} == {b for b in range(LO - 1, HI) if T0 <= b * 30 < T0 + 60}
    assert {(r.line_no, r.bucket - LO): r.n for r in got.where("n > 0").collect()} == {
        (line, b - LO): 1 for line, size in ((1, 3), (5, 1)) for b in range(-(-T0 // 30), -(-(T0 + 60) // 30)) if b - size < bucket(5) <= b}


def test_backfill_writes_the_days_of_a_task_side_by_side(spark, folder, monkeypatch):
    option, during, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args, **named: (during.append(int(spark.conf.get(option))), write(*args, **named))[1])
    before, days = spark.conf.get(option), monitoring.TASK_DAYS + 4
    got = monitoring.backfill_alerts(spark, folder, ts(T0 - 86400 * days), ts(T0))
    # with no more than one file at a time, Spark sorts all results by day
    assert during[-1] > 1 and spark.conf.get(option) == before
    assert {(r.line_no, r["count"]) for r in got.groupBy("line_no").count().collect()} == {(line, 2880 * days) for line in range(1, 6)}
    assert got.distinct().count() == 5 * 2880 * days


def test_nightly_run_reports_sites_and_can_be_repeated(spark, folder, tmp_path):
    out = str(tmp_path / "nightly")
    merged = store(BY_ARRIVAL + [("a.y", 5, 1000), ("a.y", 5, 1001), ("a.y", 7, 1002)])
    known = {(s, t) for s, t, _, _ in STORED}
    first = (T0 // 86400 - 7) * 86400 - T0
    days = defaultdict(lambda: [0, 0, set(), 0, 0])
    for s, t in merged:
        if t >= first:
            day = days[s.split(".")[0], (T0 + t) // 86400]
            day[0] += 1
            day[1] += (s, t) not in known
            day[2].add(s)
    for series, size, rule in (("a.y", 3, "range"), ("b", 2, "low_avg"), ("ghost", 4, None), ("late", 2, "range"), ("a.y", 1, "low_avg")):
        held = defaultdict(list)
        for (s, t), v in merged.items():
            if s == series:
                held[bucket(t)].append(v)
        for b in range(-(-(T0 + first) // 30), -(-(T0 + 1100) // 30)):
            values = [v for k in range(b - size + 1, b + 1) for v in held.get(k, [])]
            alert = values and (rule == "range" and max(values) - min(values) > 7 or rule == "low_avg" and sum(values) / len(values) < 3)
            day = days[series.split(".")[0], b * 30 // 86400]
            day[3] += bool(alert)
            day[4] += not values
    expected = [(site, day, n, added, len(series), alerts, silent) for (site, day), (n, added, series, alerts, silent) in days.items()]
    hourly = None
    for _ in range(2):
        report = nightly.nightly_batch(spark, folder, out)
        same(rows(report.withColumn("day", F.unix_date("day"))), expected)
        table = rows(HourlyStats(spark, f"{out}/hourly").read())
        assert hourly in (None, table)
        hourly = table
    assert sum(r[8] for r in hourly) == len(merged) == ReadingStore(spark, f"{out}/store").read().count()
    assert spark.read.parquet(f"{out}/rejected_records").count() == 2 and spark.read.parquet(f"{out}/rejected_lines").count() == 2


RESULTS = [  # line_no, bucket, rule, status, value_range, avg_value
    (1, 0, "range", "alert", 9, 1.0), (1, 1, "range", "alert", 12, 1.0), (1, 2, "range", "ok", 2, 1.0), (1, 3, "range", "alert", 8, 1.0),
    (2, 0, "low_avg", "no_data", None, None), (2, 1, "low_avg", "alert", 0, 2.5), (2, 2, "low_avg", "alert", 0, 0.5), (2, 3, "low_avg", "ok", 0, 3.0)]


def test_reports_of_window_results(spark):
    results = spark.createDataFrame([(line, "s", 2, rule, b, int(status != "no_data"), status, None, r, a) for line, b, rule, status, r, a in RESULTS],
                                    "line_no BIGINT, series STRING, window_size INT, rule STRING, bucket BIGINT, n BIGINT, status STRING, "
                                    "message STRING, value_range BIGINT, avg_value DOUBLE")
    same(rows(reports.alert_episodes(results)), [
        (1, "s", "range", 0, 1, 2, 12, None), (1, "s", "range", 3, 3, 1, 8, None), (2, "s", "low_avg", 1, 2, 2, None, 0.5)])
    same(rows(reports.status_changes(results), "line_no", "bucket", "previous_status", "status"), [
        (1, 0, None, "alert"), (1, 2, "alert", "ok"), (1, 3, "ok", "alert"), (2, 0, None, "no_data"), (2, 1, "no_data", "alert"), (2, 3, "alert", "ok")])
    same(rows(reports.alert_hourly_summary(results), "rule", "status", "results", "config_rows"), [
        ("range", "alert", 3, 1), ("range", "ok", 1, 1), ("low_avg", "alert", 2, 1), ("low_avg", "ok", 1, 1), ("low_avg", "no_data", 1, 1)])
    sweep = {(r.rule, r.threshold): (r.alerts, r.config_rows, r.evaluated) for r in reports.threshold_sweep(results).collect()}
    assert len(sweep) == 14 and sweep["range", 7] == (3, 1, 4) and sweep["range", 10] == (1, 1, 4) and sweep["range", 50] == (0, 0, 4)
    assert sweep["low_avg", 3] == (2, 1, 3) and sweep["low_avg", 10] == (3, 1, 3)
    assert rows(reports.top_alerting_series(results, k=1)) == [(1, 1, "s", "range", 2, 3, 0)]
