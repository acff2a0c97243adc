import random

from pyspark.sql import functions as F

from gaugeflow.operators import stats, windows
from gaugeflow.operators.rules import RuleRegistry, low_average_rule, max_above_rule, range_rule, rising_rule
from tests.helpers import T0, config_df, readings_df, ts

B0 = T0 // 30  # bucket index of T0
SCENARIO = [("seriesA", 1, 1), ("seriesB", 2, 1), ("seriesB", 3, 1), ("seriesB", 4, 1), ("seriesC", 5, 100),
            ("seriesA", 10, 8), ("seriesA", 30, 9), ("seriesB", 35, 9), ("seriesB", 61, 0), ("seriesA", 125, 4),
            ("seriesC", 155, -2)]
CONFIG = [(1, "seriesA", 2, "range"), (2, "seriesB", 3, "low_avg"), (3, "seriesD", 2, "range")]

# (series, bucket offset, max, min, sum, n, status)
EXPECTED = [
    ("seriesA", 0, 8, 1, 9, 2, "ok"), ("seriesA", 1, 9, 1, 18, 3, "alert"), ("seriesA", 2, 9, 9, 9, 1, "ok"),
    ("seriesA", 3, None, None, None, 0, "no_data"), ("seriesA", 4, 4, 4, 4, 1, "ok"), ("seriesA", 5, 4, 4, 4, 1, "ok"),
    ("seriesB", 0, 1, 1, 3, 3, "alert"), ("seriesB", 1, 9, 1, 12, 4, "ok"), ("seriesB", 2, 9, 0, 12, 5, "alert"),
    ("seriesB", 3, 9, 0, 9, 2, "ok"), ("seriesB", 4, 0, 0, 0, 1, "alert"), ("seriesB", 5, None, None, None, 0, "no_data"),
] + [("seriesD", k, None, None, None, 0, "no_data") for k in range(6)]


def run(spark, rows=SCENARIO, config=CONFIG, registry=None):
    r = readings_df(spark, [(s, T0 + t, v) for s, t, v in rows])
    return windows.monitor(r, config_df(spark, config), B0, B0 + 5, registry=registry)


def test_golden_scenario(spark):
    out = run(spark).collect()
    got = sorted((r.series, r.bucket - B0, r.max_value, r.min_value, r.sum_value, r.n, r.status) for r in out)
    assert got == sorted(EXPECTED)
    msgs = {(r.series, r.bucket - B0): r.message for r in out}
    assert msgs[("seriesA", 1)] == "Range more than 7"
    assert msgs[("seriesB", 2)] == "Average is < 3"
    assert msgs[("seriesD", 0)] == "No data"
    assert msgs[("seriesA", 0)] is None
    avg = {(r.series, r.bucket - B0): r.avg_value for r in out}
    assert avg[("seriesB", 2)] == 2.4 and avg[("seriesB", 3)] == 4.5


def test_grid_of_buckets_is_never_broadcast(spark, scratch):
    config_df(spark, CONFIG).write.parquet(f"{scratch}/config")  # a table of known, small size
    readings = readings_df(spark, [(s, T0 + t, v) for s, t, v in SCENARIO])
    found = windows.monitor(readings, spark.read.parquet(f"{scratch}/config"), B0, B0 + 5).where("n > 0")
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    grid = next(i for i, line in enumerate(plan) if "Generate explode" in line)
    # it is made last, so it is neither joined nor moved
    assert not [line for line in plan[:grid] if "Join" in line or "Exchange" in line]
    assert [line for line in plan[grid:] if "Exchange" in line]


def test_extra_config_row_and_null_rule(spark):
    out = run(spark, config=CONFIG + [(4, "seriesA", 1, "low_avg"), (5, "seriesC", 2, None)]).collect()
    by = {(r.line_no, r.bucket - B0): r.status for r in out}
    assert [by[(4, k)] for k in range(6)] == ["ok", "ok", "no_data", "no_data", "ok", "no_data"]
    assert [by[(5, k)] for k in range(6)] == ["ok", "ok", "no_data", "no_data", "no_data", "ok"]


def test_threshold_parameter(spark):
    reg = RuleRegistry([range_rule(5), low_average_rule(3)])
    out = {(r.series, r.bucket - B0): (r.status, r.message) for r in run(spark, registry=reg).collect()}
    assert out[("seriesA", 0)] == ("alert", "Range more than 5")


def test_custom_rule(spark):
    reg = RuleRegistry.default().with_rule(max_above_rule("max_gt_50", 50))
    out = run(spark, config=CONFIG + [(4, "seriesC", 2, "max_gt_50")], registry=reg).collect()
    alerts = sorted(r.bucket - B0 for r in out if r.line_no == 4 and r.status == "alert")
    assert alerts == [0, 1]
    base = {(r.line_no, r.bucket): r.status for r in run(spark).collect()}
    assert all(base[(r.line_no, r.bucket)] == r.status for r in out if r.line_no != 4)


def test_duplicates_count_twice(spark):
    out = {(r.series, r.bucket - B0): r for r in run(spark, rows=SCENARIO + [("seriesB", 35, 9)]).collect()}
    r = out[("seriesB", 2)]
    assert (r.sum_value, r.n, r.status) == (21, 6, "ok")


def brute_force(rows, config, lo, hi):
    out = {}
    for line, series, n_size, rule in config:
        for b in range(lo, hi + 1):
            vals = [v for s, t, v in rows if s == series and b - n_size + 1 <= t // 30 <= b]
            out[(line, b)] = (len(vals), max(vals) if vals else None, min(vals) if vals else None,
                              sum(vals) if vals else None)
    return out


def test_windows_match_brute_force(spark):
    rnd = random.Random(11)
    series = ["s1", "s2", "S1", "s1 "]
    rows = [(rnd.choice(series), T0 - 200 + rnd.randint(0, 900), rnd.randint(-20, 20)) for _ in range(400)]
    config = [(i + 1, rnd.choice(series + ["ghost"]), rnd.randint(1, 9), rnd.choice(["range", "low_avg", None]))
              for i in range(12)]
    lo, hi = B0, B0 + 20
    got = windows.monitor(readings_df(spark, rows), config_df(spark, config), lo, hi).collect()
    exp = brute_force(rows, config, lo, hi)
    assert len(got) == len(exp)
    for r in got:
        assert (r.n, r.max_value, r.min_value, r.sum_value) == exp[(r.line_no, r.bucket)]


def test_merged_partials_equal_direct_aggregates(spark):
    rnd = random.Random(5)
    rows = [("s", T0 + rnd.randint(0, 300), rnd.randint(-100, 100)) for _ in range(200)]
    r = readings_df(spark, rows)
    parts = stats.bucket_stats(r)
    merged = parts.agg(*stats.merge_stats()).first()
    assert (merged.max_value, merged.min_value, merged.sum_value, merged.n) == (
        max(v for *_, v in rows), min(v for *_, v in rows), sum(v for *_, v in rows), len(rows))


def test_window_slots(spark):
    r = readings_df(spark, [(s, T0 + t, v) for s, t, v in SCENARIO])
    slots = windows.window_slots(stats.bucket_stats(r), config_df(spark, CONFIG), B0, B0 + 5)
    assert slots.count() == 6 * (2 + 3 + 2)
    row = slots.where((F.col("line_no") == 2) & (F.col("bucket") == B0 + 2)).orderBy("slot").collect()
    assert [x.sum_value for x in row] == [3, 9, 0]
    assert [x.slot_bucket - B0 for x in row] == [0, 1, 2]


def test_trend_slope_by_least_squares(spark, scratch):
    import os
    from gaugeflow.plans import signals
    rows = [("/l/2026-01-01/a.data", i + 1, f"{3600 * i} {2 * i + 1}") for i in range(5)] + \
        [("/l/2026-01-01/flat.data", 1, "7200 5"), ("/l/2026-01-01/flat.data", 2, "7200 6")]
    d = os.path.join(scratch, "data")
    spark.createDataFrame(rows, "path STRING, line_no INT, line STRING").write.parquet(os.path.join(d, "series_files.parquet"))
    out = {r.path: r for r in signals.trend_slopes(spark, d).collect()}
    a = out["/l/2026-01-01/a.data"]
    assert abs(a.slope_per_hour - 2.0) < 1e-9 and abs(a.intercept - 1.0) < 1e-6 and a.n == 5
    flat = out["/l/2026-01-01/flat.data"]
    assert flat.slope_per_hour is None and flat.intercept is None and flat.mean_value == 5.5


def rising(rows, series, size, b):
    """Number of newest buckets of a window whose maxima rise without a gap, and whether the window has a reading."""
    top = [max((v for s, t, v in rows if s == series and t // 30 == k), default=None) for k in range(b - size + 1, b + 1)]
    run = 0
    for i, value in enumerate(top):
        run = 0 if value is None else run + 1 if run and value > top[i - 1] else 1
    return run, any(v is not None for v in top)


def test_rule_over_ordered_slots_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(s, T0 + 30 * k, 2 * k + rnd.randint(-3, 4)) for s in ("s1", "s2") for k in range(-80, 150) if rnd.random() < 0.8]
    config = [(1, "s1", 1, "range"), (2, "s1", 5, None), (3, "s2", 70, "low_avg"), (4, "s2", 70, "rising"), (5, "ghost", 3, "rising")]
    lo, hi, cfg, rule = B0, B0 + 149, config_df(spark, config), rising_rule()
    partials = stats.bucket_stats(readings_df(spark, rows))
    got = {(r.line_no, r.bucket): r for r in windows.slot_results(partials, cfg, lo, hi, rule).collect()}
    assert len(got) == 5 * 150
    for line_no, series, size, _ in config:
        for b in range(lo, hi + 1):
            r, (run, filled) = got[line_no, b], rising(rows, series, size, b)
            assert r.rising == run
            assert (r.status, r.message) == (("no_data", "No data") if not filled else ("alert", "Rising for 3 buckets") if run >= 3 else ("ok", None))
    assert max(r.rising for r in got.values()) > 3
    # the monitor applies a registered slot rule to the rows that name it
    seen = windows.window_results(partials, cfg, lo, hi, RuleRegistry.default().with_rule(rule)).collect()
    plain = {(r.line_no, r.bucket): r.status for r in windows.window_results(partials, cfg, lo, hi).collect()}
    for r in seen:
        assert r.status == (got[r.line_no, r.bucket].status if r.line_no > 3 else plain[r.line_no, r.bucket])


def test_slot_rules_without_a_range_or_config(spark):
    cfg = config_df(spark, CONFIG)
    assert windows.slot_results(cfg, cfg, None, None, rising_rule()).columns == [
        "line_no", "series", "window_size", "bucket", "rising", "status", "message"]
    partials = stats.bucket_stats(readings_df(spark, SCENARIO))
    assert windows.slot_results(partials, cfg.limit(0), B0, B0 + 5, rising_rule()).collect() == []


def test_sliding_windows_merge_panes_after_the_shuffle(spark):
    rows = [("a", T0 + 13 * i, i) for i in range(40)]
    found = stats.sliding_window_stats(readings_df(spark, rows), 300, 60)
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    copies = next(i for i, line in enumerate(plan) if "Generate explode" in line)
    above = next(line for line in reversed(plan[:copies]) if "Aggregate" in line or "Exchange" in line)
    assert "Exchange" in above  # where the copies are made there is nothing to merge, but all of them to hold
    got = {(r.s, r.n, r.sum_value) for r in found.selectExpr("unix_seconds(window_start) AS s", "n", "sum_value").collect()}
    inside = {s: [v for _, t, v in rows if s <= t < s + 300] for s in range(T0 // 60 * 60 - 300, T0 + 600, 60)}
    assert got == {(s, len(v), sum(v)) for s, v in inside.items() if v}


def test_windows_reach_over_stretches_and_equal_config_rows_count_apart(spark, monkeypatch):
    monkeypatch.setattr(windows, "STRETCH", 7)
    rows = [("s1", T0 + 30 * k, k) for k in (-4, 0, 1, 9, 30)]
    config = [(1, "s1", 10, "range"), (1, "s1", 10, "range"), (2, "s1", 1, None), (3, "ghost", 3, "low_avg")]
    lo, hi = B0 - 2, B0 + 33
    got = windows.monitor(readings_df(spark, rows), config_df(spark, config), lo, hi).collect()
    expected = brute_force(rows, config, lo, hi)
    assert sorted((r.line_no, r.bucket) for r in got) == sorted((line, b) for line, *_ in config for b in range(lo, hi + 1))
    for r in got:
        assert (r.n, r.max_value, r.min_value, r.sum_value) == expected[r.line_no, r.bucket]


def test_samples_sort_only_readings_of_a_buckets_first_arrival(spark):
    rows = [("t", p, o, s, ts(T0 + t), v, ts(T0 + at)) for p, o, s, t, v, at in
            [(1, 0, "a", 1, 10, 5), (0, 7, "b", 2, 11, 5), (0, 3, "c", 3, 12, 5), (0, 1, "d", 4, 13, 6), (2, 0, "e", 40, 14, 50)]]
    found = stats.bucket_sample(spark.createDataFrame(
        rows, "topic STRING, partition INT, offset BIGINT, series STRING, ts TIMESTAMP, value BIGINT, arrival_ts TIMESTAMP"))
    assert {(r.bucket - B0, r.series, r.value, r.offset) for r in found.collect()} == {(0, "c", 12, 3), (1, "e", 14, 0)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("min_by") < plan.index("LeftSemi")
