"""Inventories, audits and store scans on a few records whose answers can be counted by hand."""

import json
import os

import pytest
from pyspark.sql import functions as F

from gaugeflow.plans import audit, history
from gaugeflow.sources.store import ReadingStore
from gaugeflow.sources.tables import read_table
from tests.helpers import T0, ts


def message(series, seconds, value):
    return json.dumps({"series": series, "timestamp": T0 + seconds, "value": value}).encode()


# (offset, payload, seconds of arrival): a resend, a late, a broken and an early record; offset 3 is missing
RECORDS = [(0, message("a", 0, 1), 1), (1, message("a", 0, 1), 5), (2, message("b", -100, 7), 10),
           (4, b"{broken", 12), (5, message("A", 500, 2), 13)]
# T0 is 2017-07-14 02:40 in UTC; the second row's keys are eight hours behind, the third corrects the first
STORED = [("a", 2017, 7, 14, 2, 40, ts(T0), 1, 1), ("a", 2017, 7, 13, 18, 41, ts(T0 + 60), 5, 2),
          ("a", 2017, 7, 14, 2, 40, ts(T0), 3, 3)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "sensor_messages": ([(None, p, "t", 0, o, ts(T0 + t)) for o, p, t in RECORDS],
                            "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"),
        "window_config": ([(1, "a,2,range"), (2, "ghost,3")], "line_no BIGINT, line STRING"),
        "stored_readings": (STORED, "series STRING, year INT, month INT, day INT, hour INT, minute INT, ts TIMESTAMP, "
                                    "value BIGINT, seq BIGINT"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def rows(df):
    """Sorted rows, with times in seconds from T0."""
    return sorted(tuple(r) for r in df.select(*[
        (F.unix_seconds(c) - T0).alias(c) if kind == "timestamp" else F.col(c) for c, kind in df.dtypes]).collect())


def test_duplicate_messages(spark, folder):
    assert rows(audit.duplicate_messages(spark, folder)) == [(message("a", 0, 1), "a", 2, 1, 5, 1)]


def test_topic_offset_ranges(spark, folder):
    assert rows(audit.topic_offset_ranges(spark, folder)) == [("t", 0, 0, 5, 5, 1, 1, 13, 4)]


def test_late_arrival_summary(spark, folder):
    assert rows(audit.late_arrival_summary(spark, folder, lateness_seconds=60, ahead_seconds=60)) == [
        ("A", 1, 0, 1, -487.0), ("a", 2, 0, 0, 5.0), ("b", 1, 1, 0, 110.0)]


def test_config_coverage(spark, folder):
    assert rows(audit.config_coverage(spark, folder)) == [
        ("A", 0, 1, "untracked"), ("a", 1, 2, "tracked"), ("b", 0, 1, "untracked"), ("ghost", 1, 0, "silent")]


def test_series_name_variants(spark, folder):
    assert rows(audit.series_name_variants(spark, folder)) == [("A", "a", 2, 1, False), ("a", "a", 2, 2, True)]


def test_top_series_by_volume_breaks_ties_by_name(spark, folder):
    assert rows(audit.top_series_by_volume(spark, folder, k=2)) == [(-2400, 1, "a", 2, 0.5), (-2400, 2, "A", 1, 0.25)]


def test_quantiles(spark, folder):
    assert rows(audit.approx_value_quantiles(spark, folder)) == [("a", -2400, 2, 3, 5)]
    assert rows(audit.arrival_lag_quantiles(spark, folder)) == [("t", -2400, 4, 1.0, 110.0, 110.0, 110.0)]


def test_store_calendar_audit(spark, folder):
    assert rows(history.store_calendar_audit(spark, folder)) == [("a", 60, 2, 2017, 7, 13, 18, 41, -480)]


def test_series_range_scan_ends_before_its_last_instant(spark, folder):
    store = ReadingStore(spark, folder + "/store")
    store.initialize(read_table(spark, folder, "stored_readings"))
    assert rows(history.series_range_scan(store, "a", ts(T0), ts(T0 + 60))) == [("a", 0, 3)]


def test_latest_values_ignore_times_after_the_last_arrival(spark, folder):
    assert rows(history.latest_values(spark, folder)) == [("a", 0, 1), ("b", -100, 7)]
