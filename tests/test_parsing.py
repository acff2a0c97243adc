from pyspark.sql import functions as F

from gaugeflow.functions.timecols import micros
from gaugeflow.operators.rules import RuleRegistry, max_above_rule
from gaugeflow.sources.series_files import read_series_files, series_file_rejects
from gaugeflow.sources.window_config import config_errors, load_window_config


def test_series_file_lines(spark):
    path = "/landing/series/2017-07-14/panel_1.data"
    lines = ["Start 7/14/2017  02:40:00", "End   7/14/2017  02:40:03", "message_count 3",
             "1500000000, 0", "1500000001, 3", "1500000002 6", "", "  ", "# comment", "1 2 3", "1500000003,",
             "n/a", "1500000004, 1.5", "1500000005\t7", "  1500000006 ,  8  ", "1500000007, 99999999999999999999",
             "x" * 1000]
    df = spark.createDataFrame([(path, i + 1, l) for i, l in enumerate(lines)], "path STRING, line_no INT, line STRING")
    good = read_series_files(df).select("line_no", "series", micros("ts").alias("us"), "value").orderBy("line_no").collect()
    assert [(r.line_no, r.series, r.us, r.value) for r in good] == [
        (4, "panel_1", 1500000000000000, 0), (5, "panel_1", 1500000001000000, 3), (6, "panel_1", 1500000002000000, 6),
        (14, "panel_1", 1500000005000000, 7), (15, "panel_1", 1500000006000000, 8)]
    bad = {r.line_no: r.reason for r in series_file_rejects(df).collect()}
    assert bad[1] == bad[2] == bad[3] == "header"
    assert bad[7] == bad[8] == "blank"
    assert all(bad[i] == "malformed" for i in (9, 10, 11, 12, 13, 16, 17))
    assert len(bad) + len(good) == len(lines)


def test_window_config_lines(spark):
    lines = ["seriesA,2,seriesA_alert", "seriesB,3,seriesB_alert", "seriesA,4,low_avg", "seriesE,5", "",
             "seriesF,0,range", "seriesG,2,nope", "seriesH,2,range,x", "  seriesI , +7 , range ", "seriesJ,2,",
             ",2,range", "seriesK,1.5", "seriesL,-1", "seriesM,99999999999", "# comment", "seriesN,2,RANGE",
             "seriesO,2,max_gt_50"]
    df = spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no BIGINT, line STRING")
    ok = {r.line_no: (r.series, r.window_size, r.rule) for r in load_window_config(df).collect()}
    assert ok == {1: ("seriesA", 2, "range"), 2: ("seriesB", 3, "low_avg"), 3: ("seriesA", 4, "low_avg"),
                  4: ("seriesE", 5, None), 9: ("seriesI", 7, "range")}
    err = {r.line_no: r.reason for r in config_errors(df).collect()}
    assert err == {6: "bad_size", 7: "unknown_rule", 8: "field_count", 10: "unknown_rule", 11: "empty_series",
                   12: "bad_size", 13: "bad_size", 14: "bad_size", 15: "field_count", 16: "unknown_rule",
                   17: "unknown_rule"}
    custom = RuleRegistry.default().with_rule(max_above_rule("max_gt_50", 50))
    assert load_window_config(df, custom).where(F.col("line_no") == 17).first()["rule"] == "max_gt_50"
