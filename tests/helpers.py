"""Builders for small test inputs."""

from datetime import datetime, timedelta, timezone

T0 = 1_500_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def ts(seconds: float) -> datetime:
    return EPOCH + timedelta(microseconds=round(seconds * 1_000_000))


def readings_df(spark, rows):
    """rows: (series, epoch_seconds, value)."""
    return spark.createDataFrame([(s, ts(t), v) for s, t, v in rows], "series STRING, ts TIMESTAMP, value BIGINT")


def config_df(spark, rows):
    """rows: (line_no, series, window_size, rule)."""
    return spark.createDataFrame(rows, "line_no BIGINT, series STRING, window_size INT, rule STRING")


def records_df(spark, payloads, arrival=None):
    """Topic records for raw payload bytes, one partition, offsets from 0."""
    rows = [(None, p, "t", 0, i, arrival or ts(T0)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                                       "timestamp TIMESTAMP")
