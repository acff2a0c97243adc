import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from gaugeflow.operators import stats
from gaugeflow.plans.history import series_range_scan
from gaugeflow.sources.store import ReadingStore, latest_rows, merge_latest
from tests.helpers import ts

# (seq, series, epoch seconds, value)
STORED = [(1, "a", 1500000000, 5), (2, "a", 1500000000, 6), (3, "b", 1500000000, 7),
          (4, "a", 1514764799.999, 8), (5, "a", 1514764800, 9), (5, "a", 1514764800, 9)]


def stored(spark):
    return spark.createDataFrame([(s, ts(t), v, q) for q, s, t, v in STORED], "series STRING, ts TIMESTAMP, value BIGINT, seq BIGINT")


def test_latest_rows_and_yearly_stats(spark):
    latest = latest_rows(stored(spark))
    assert latest.count() == 4
    assert latest.where((F.col("series") == "a") & (F.col("ts") == ts(1500000000))).first().value == 6
    yearly = (stats.hourly_stats(latest).groupBy("series", "year").agg(*stats.merge_stats())
              .where((F.col("series") == "a") & (F.col("year") == 2017)).first())
    assert (yearly.max_value, yearly.min_value, yearly.sum_value, yearly.n) == (8, 6, 14, 2)


def test_merge_new_readings_win_and_rerun_is_idempotent(spark):
    new = spark.createDataFrame([("a", ts(1500000000), 60, ts(1), "t", 0, 1), ("a", ts(1500000000), 61, ts(2), "t", 0, 2),
                                 ("c", ts(1), 1, ts(1), "t", 0, 3)],
                                "series STRING, ts TIMESTAMP, value BIGINT, arrival_ts TIMESTAMP, topic STRING, partition INT, offset BIGINT")
    order = ["arrival_ts", "topic", "partition", "offset"]
    once = merge_latest(latest_rows(stored(spark)), new, order)
    assert once.where((F.col("series") == "a") & (F.col("ts") == ts(1500000000))).first().value == 61
    twice = merge_latest(once, new, order)
    assert sorted(map(tuple, once.select("series", "ts", "value").collect())) == \
        sorted(map(tuple, twice.select("series", "ts", "value").collect()))


def test_store_snapshot_log_and_compaction(spark, scratch):
    store = ReadingStore(spark, scratch + "/store")
    store.initialize(stored(spark))
    assert store.read().count() == 4
    new = spark.createDataFrame([("a", ts(1500000000), 70, ts(10), "t", 0, 1), ("z", ts(-86400.5), 1, ts(10), "t", 0, 2)],
                                "series STRING, ts TIMESTAMP, value BIGINT, arrival_ts TIMESTAMP, topic STRING, partition INT, offset BIGINT")
    store.append_batch(new, 0, "a")
    store.append_batch(new, 0, "a")  # a replayed batch replaces itself
    rows = {(r.series, r.us): r for r in store.read().withColumn("us", F.unix_micros("ts")).collect()}
    assert len(rows) == 5
    assert rows[("a", 1500000000 * 10**6)].value == 70
    z = rows[("z", -86400500000)]
    assert (z.year, z.month, z.day, z.hour, z.minute) == (1969, 12, 30, 23, 59)
    before = sorted(map(tuple, store.read().collect()))
    store.compact()
    assert sorted(map(tuple, store.read().collect())) == before


def test_chart_query_opens_only_the_days_of_its_range(spark, scratch):
    store = ReadingStore(spark, scratch + "/store")
    store.initialize(stored(spark))
    got = series_range_scan(store, "a", datetime(2017, 7, 14, tzinfo=timezone.utc), datetime(2017, 7, 15, tzinfo=timezone.utc))
    for folder, _, files in os.walk(store.root):
        for name in files:
            if name.endswith(".parquet") and "year=2017/month=7/day=14" not in folder:
                with open(os.path.join(folder, name), "wb") as f:
                    f.write(b"made unreadable for this test")
    assert [r.value for r in got.collect()] == [6]


def test_snapshot_files_are_no_larger_than_their_rows_ask_for(spark, scratch):
    store = ReadingStore(spark, f"{scratch}/store")
    store.initialize(stored(spark))
    sizes = [os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(store.root) for f in files if f.endswith(".parquet")]
    assert sizes and max(sizes) < 100_000
