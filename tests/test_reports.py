"""Reports over hand-made window results."""

from gaugeflow.operators.reports import alert_notifications


def test_notifications_run_until_an_ok_bucket(spark):
    states = {1: "ok alert no_data ok alert", 2: "no_data no_data ok ok ok"}
    rows = [(line, "s", 2, None, 10 + i, s, None if s == "ok" else f"{s} {i}")
            for line, text in states.items() for i, s in enumerate(text.split())]
    results = spark.createDataFrame(rows, "line_no BIGINT, series STRING, window_size INT, rule STRING, bucket BIGINT, status STRING, message STRING")
    got = alert_notifications(results).selectExpr("*", "unix_seconds(started_at) AS s").drop("started_at").collect()
    assert sorted(map(tuple, got), key=str) == [
        (1, "s", 2, None, 11, 12, "alert 1", "no_data 2", 330), (1, "s", 2, None, 14, 14, "alert 4", "alert 4", 420),
        (2, "s", 2, None, 10, 11, "no_data 0", "no_data 1", 300)]
