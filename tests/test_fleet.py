"""Fleet reports and signal jobs on small made-up histories with answers worked out by hand."""

import bisect
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import stats
from gaugeflow.plans import fleet, signals
from tests.helpers import readings_df, ts

DAY0 = 1_500_076_800  # a midnight in UTC


def write_store(spark, folder, rows):
    stored = [(s, ts(t), v, i) for i, (s, t, v) in enumerate(rows)]
    spark.createDataFrame(stored, "series STRING, ts TIMESTAMP, value BIGINT, seq BIGINT").write.parquet(f"{folder}/stored_readings.parquet")


def test_energy_is_split_at_midnight_and_skips_gaps(spark, scratch):
    write_store(spark, scratch, [("s.a.power", DAY0 - 1800, 100), ("s.a.power", DAY0 + 1800, 300), ("s.a.power", DAY0 + 9000, 5),
                                 ("s.a.temp", DAY0, 9), ("s.b.power", DAY0 + 5, 7)])
    got = {(r.series, r.day.day): (r.energy_wh, r.measured_seconds) for r in fleet.daily_energy(spark, scratch).collect()}
    assert got == {("s.a.power", 14): (pytest.approx(75), 1800), ("s.a.power", 15): (pytest.approx(125), 1800), ("s.b.power", 15): (0, 0)}


def test_peer_median_leaves_the_sensor_itself_out(spark, scratch):
    values = {f"s.inv{i:02d}.power": v for i, v in enumerate([5, 1, 9, 4, 4, 30])} | {"s.x1.power": 3, "lone": 2, "t.x1": 0, "t.x2": 8}
    write_store(spark, scratch, [(s, DAY0 + 60, v) for s, v in values.items()])
    got = {r.series: r for r in fleet.peer_comparison(spark, scratch).collect()}
    for s, v in values.items():
        peers = [w for p, w in values.items() if p != s and p[:5] == s[:5] and "inv" in s] or {"t.x1": [8], "t.x2": [0]}.get(s, [])
        median = statistics.median(peers) if peers else None
        assert (got[s].peers, got[s].peer_median) == (len(peers), median)
        assert got[s].ratio == (v / median if median else None)


def test_site_levels_merge_exactly(spark, scratch):
    big = 2**63 - 1
    write_store(spark, scratch, [("a.x.p", DAY0, big), ("a.y.p", DAY0 + 1, big), ("a.y.p", DAY0 + 7200, 1), ("b", DAY0, 4)])
    got = {(r.site, r.level, r.hour): (r.series_count, int(r.sum_value), r.n) for r in fleet.store_rollup_by_site(spark, scratch).collect()}
    assert got[("a", "hour", 0)] == (2, 2 * big, 2) and got[("a", "year", None)] == (2, 2 * big + 1, 3)
    assert got[("b", "day", None)] == (1, 4, 1) and len(got) == 9


def test_value_bands_are_within_one_percent_of_the_rank(spark, scratch):
    draw = random.Random(4)
    rows = [(f"s.{k % 3}", DAY0 + 9 * k, int(draw.lognormvariate(5, 2)) - 50) for k in range(30_000)] + [("lone", DAY0, -7), ("", DAY0, 1), ("", DAY0 + 1, 2)]
    write_store(spark, scratch, rows)
    got = fleet.value_band_rollup(spark, scratch, scratch + "/summaries").collect()
    groups = {}
    for series, t, v in rows:
        at = ts(t)
        for name in (series, None):
            for level, key in (("hour", (at.year, at.month, at.day, at.hour)), ("day", (at.year, at.month, at.day, None)),
                               ("month", (at.year, at.month, None, None)), ("year", (at.year, None, None, None))):
                groups.setdefault((series.split(".")[0], name, level, *key), []).append(v)
    assert {tuple(r)[:7] for r in got} == groups.keys() and len(got) == len(groups)
    for r in got:
        values = sorted(groups[tuple(r)[:7]])
        assert r.n == len(values)
        for share, found in ((0.5, r.p50), (0.95, r.p95)):
            wanted, slack = math.ceil(share * r.n), 0.01 * r.n + 1
            ranks = bisect.bisect_left(values, found) + 1, bisect.bisect_right(values, found)
            assert found in values and ranks[0] - slack <= wanted <= ranks[1] + slack


def test_sums_that_overflow_are_null_in_every_merge(spark):
    readings = readings_df(spark, [("a", DAY0, 2**62), ("a", DAY0 + 1, 2**62), ("a", DAY0 + 40, 1), ("b", DAY0, -5), ("b", DAY0 + 40, 3)])
    parts = stats.bucket_stats(readings)
    merged = {r.series: r.sum_value for r in parts.groupBy("series").agg(*stats.merge_stats()).collect()}
    assert merged == {"a": None, "b": -2}


@pytest.fixture(scope="module")
def signal_files(spark, tmp_path_factory):
    """Made-up series files of known shape; only two of them are labeled."""
    rng = random.Random(4)
    shapes = {"trend": lambda i: 10 * i + rng.randint(-5, 5), "periodic": lambda i: round(500 + 400 * math.sin(i / 8)),
              "random": lambda i: rng.randint(0, 1000), "constant": lambda i: 700}
    rows = [(f"/landing/series/2026-03-01/{s}{k}.data", i + 1, f"{DAY0 + 10 * i} {f(i)}") for s, f in shapes.items() for k in range(4)
            for i in range(150)]
    folder = str(tmp_path_factory.mktemp("signals"))
    spark.createDataFrame(rows, "path STRING, line_no INT, line STRING").write.parquet(f"{folder}/series_files.parquet")
    labels = [(f"/landing/series/2026-03-01/{s}0.data", s, ts(DAY0)) for s in ("trend", "random")]
    spark.createDataFrame(labels, "path STRING, shape STRING, labeled_at TIMESTAMP").write.parquet(f"{folder}/shape_labels.parquet")
    return folder


def test_shapes_are_told_apart_with_few_labels(spark, signal_files):
    got = signals.series_shape_classifier(spark, signal_files).collect()
    assert len(got) == 16 and all(f"/{r.shape}" in r.path for r in got)


def test_only_waves_have_a_sure_period(spark, signal_files):
    got = signals.period_estimation(spark, signal_files).collect()
    assert len(got) == 16
    for r in got:
        assert (r.confidence > 0.5) == ("/periodic" in r.path), r
        if "/periodic" in r.path:
            assert r.period_seconds == pytest.approx(2 * math.pi * 80, rel=0.05)


def write_topic(spark, folder, rows):
    records = [(None, b'{"series":"%s","timestamp":%d,"value":%d}' % (s.encode(), t, v), "t", 0, i, ts(a)) for i, (s, t, v, a) in enumerate(rows)]
    spark.createDataFrame(records, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP").write.parquet(
        f"{folder}/sensor_messages.parquet")


def test_a_jump_from_a_constant_is_an_anomaly(spark, scratch):
    write_store(spark, scratch, [("flat", DAY0 + 30 * i, 5) for i in range(50)])
    now = DAY0 + 30 * 100
    write_topic(spark, scratch, [("flat", now, 5, now), ("flat", now + 30, 50, now + 30), ("new", now, 1, now)])
    got = {(r.series, r.avg_value): (r.anomalous, r.no_history) for r in signals.anomaly_scores(spark, scratch).collect()}
    assert got == {("flat", 5.0): (False, False), ("flat", 50.0): (True, False), ("new", 1.0): (False, True)}


def test_forecast_follows_the_line_and_ignores_clocks_ahead(spark, scratch):
    write_store(spark, scratch, [("up", DAY0 + 30 * i, i) for i in range(40)])
    now = DAY0 + 30 * 40
    write_topic(spark, scratch, [("up", now, 40, now), ("up", now + 10**8, 7, now)])
    spark.createDataFrame([(1, "up,1,range"), (2, "up,20,range"), (3, "silent,3")], "line_no BIGINT, line STRING").write.parquet(
        f"{scratch}/window_config.parquet")
    got = {r.line_no: r for r in signals.series_forecast(spark, scratch).collect()}
    assert got[1].forecast_bucket == now // 30 + 1 and got[1].forecast_avg == pytest.approx(41)
    assert (got[1].alert_expected, got[2].alert_expected) == (False, True) and got[3].forecast_avg is None
