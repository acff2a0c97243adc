"""Compare jobs with equivalent SQL run by DuckDB over the same Parquet tables."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from gaugeflow.plans import history


def duck(data_dir, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_stats_matches_sql(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = history.history_stats(spark, d).select(
        "series", "year", "month", "day", "hour", "max_value", "min_value", "sum_value", "n",
        F.round("avg_value", 6)).collect()
    exp = duck(d, f"SELECT series, year, month, day, hour, max_value, min_value, sum_value, n, round(avg_value, 6) "
                  f"FROM ({history.HISTORY_STATS_SQL})", ["stored_readings"])
    assert sorted(map(tuple, got)) == sorted(map(tuple, exp))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_downsample_minutes_matches_sql(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = history.downsample_minutes(spark, d).select(
        "series", F.unix_micros("minute_start"), "first_value", "last_value", "max_value", "min_value", "n").collect()
    exp = duck(d, f"SELECT series, epoch_us(minute_start), first_value, last_value, max_value, min_value, n "
                  f"FROM ({history.DOWNSAMPLE_MINUTES_SQL})", ["stored_readings"])
    assert sorted(map(tuple, got)) == sorted(map(tuple, exp))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_store_corrections_matches_sql(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = history.store_corrections(spark, d).select(
        "series", F.unix_micros("ts"), "writes", "values", "kept_value", "first_value").collect()
    exp = duck(d, f"SELECT series, epoch_us(ts), writes, \"values\", kept_value, first_value "
                  f"FROM ({history.STORE_CORRECTIONS_SQL})", ["stored_readings"])
    assert sorted(map(tuple, got)) == sorted(map(tuple, exp))
