"""Refreshing hourly statistics, and following a topic from its newest records."""

import os

from pyspark.sql import functions as F

from gaugeflow.operators.stats import hourly_stats
from gaugeflow.sources.hourly import COLUMNS, HourlyStats
from gaugeflow.sources.store import latest_rows, merge_latest
from gaugeflow.sources.topic import RECORD_SCHEMA
from gaugeflow.streaming.follow import follow_topic
from gaugeflow.streaming.progress import BatchTables
from tests.helpers import T0, ts

DAY = 86400
STORED = [("a", T0, 5, 1), ("a", T0, 6, 2), ("a", T0 + 10, 7, 3), ("b", T0, 1, 4), ("a", T0 + DAY, 8, 5), ("c", T0 - 30 * DAY, 9, 6)]
#: A correction, a new hour of an old day, a new series and a clock that restarted near 1970.
NEW = [("a", T0 + 10, 70), ("a", T0 + 7200, 4), ("z", T0 + DAY, 2**62), ("z", T0 + DAY + 1, 2**62), ("a", 60, 3)]


def files(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_refresh_renews_only_touched_hours_and_days(spark, scratch):
    stored = spark.createDataFrame([(s, ts(t), v, q) for s, t, v, q in STORED], "series STRING, ts TIMESTAMP, value BIGINT, seq BIGINT")
    new = spark.createDataFrame([(s, ts(t), v, i) for i, (s, t, v) in enumerate(NEW)], "series STRING, ts TIMESTAMP, value BIGINT, place BIGINT")
    table = HourlyStats(spark, scratch + "/hourly")
    table.create(latest_rows(stored))
    before = files(table.root)
    changed = {(r.series, r.year, r.day, r.hour): r for r in table.refresh(stored, new, ["place"]).collect()}
    assert {k: (r.n, r.previous_n, r.sum_value) for k, r in changed.items()} == {
        ("a", 2017, 14, 2): (2, 2, 76), ("a", 2017, 14, 4): (1, 0, 4), ("z", 2017, 15, 2): (2, 0, None), ("a", 1970, 1, 0): (1, 0, 3)}
    expected = hourly_stats(merge_latest(stored, new, ["place"])).select(*COLUMNS)
    assert sorted(map(tuple, table.read().collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    after = files(table.root)
    assert {f for f in before if after.get(f) == before[f]} == {f for f in before if "month=6" in f}
    again = table.refresh(stored, new, ["place"])
    assert again.where("n != previous_n").count() == 0 and table.read().count() == expected.count()


def test_topic_is_followed_from_its_newest_records(spark, scratch):
    archive, state = os.path.join(scratch, "topic"), os.path.join(scratch, "state")

    def land(*places):
        rows = [(None, b"{broken" if o % 2 else b"x", topic, p, o, ts(T0 + o)) for topic, p, o in places]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(archive)

    land(("t", 0, 0), ("t", 0, 1), ("t", 1, 7), ("other", 0, 0))
    follow_topic(spark, archive, "t", state).awaitTermination()
    land(("t", 0, 2), ("t", 2, 0), ("other", 0, 1))  # partition 2 was empty at the start
    follow_topic(spark, archive, "t", state).awaitTermination()
    land(("t", 1, 8))  # two files arrive while the job is down
    land(("t", 1, 9), ("t", 2, 1))
    follow_topic(spark, archive, "t", state, max_files_per_trigger=1).awaitTermination()
    got = BatchTables(spark, state).read("messages")
    assert got.columns == ["key", "value", "topic", "partition", "offset", "timestamp"]
    assert sorted((r.partition, r.offset) for r in got.collect()) == [(0, 2), (1, 8), (1, 9), (2, 0), (2, 1)]
    assert got.where(F.col("value") == b"{broken").count() == 2
