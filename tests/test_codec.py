from gaugeflow.operators.readings import decode_all, decode_readings, encode_readings
from gaugeflow.functions.timecols import micros
from tests.helpers import records_df, readings_df

GOOD = [
    (b'{"series":"a","timestamp":1500000000.001,"value":5}', 1500000000001000, 5),
    (b'{"series":"a","timestamp":"1500000001","value":"7"}', 1500000001000000, 7),
    (b'{"series":"a","timestamp":1500000002,"value":5.9}', 1500000002000000, 5),
    (b'{"series":"a","timestamp":1500000003,"value":-5.9}', 1500000003000000, -5),
    (b'{"series":"a","timestamp":1500000004,"value":1,"x":2}', 1500000004000000, 1),
    (b'{"series":"a","timestamp":1500000004,"value":5.9999999999999999999}', 1500000004000000, 5),
    (b'{"series":"a","timestamp":1500000004,"value":-0.5}', 1500000004000000, 0),
    (b'{"value":3,"timestamp":1772409600.1229999,"series":"a"}', 1772409600123000, 3),
    (b'  {"series": "a\\u00b0", "timestamp": "-1.5", "value": "-9223372036854775808"}\n', -1500000, -9223372036854775808),
]
BAD = [
    b'{"series":"a","timestamp":1500000005,"value":"5.9"}',
    b'{"series":"a","timestamp":"1500000006,","value":"7"}',
    b'{"series":"a","timestamp":1500000007,"value":null}',
    b'{"timestamp":1500000008,"value":1}',
    b'not json',
    b'',
    b'\xff\xfe\x00junk',
    b'{"series":5,"timestamp":1,"value":1}',
    b'{"series":"a","timestamp":1,"value":12345678901234567890}',
    b'{"series":"a","timestamp":"","value":1}',
    b'{"series":"a","timestamp":1,"value":1} trailing',
    b'{"series":"a","timestamp":1,"val',
    b'[1,2,3]',
    b'{"series":"a","timestamp":true,"value":1}',
    b'{"series":"a","timestamp":1,"value":1}{"x":1}',
    b'{"series":"a","timestamp":1,"value":1},{"x":1}',
    b'{"series":"a","timestamp":1,"value":1} x}',
    b'{"series":"a","timestamp":1,"value":1}}',
    b'{"series":"a","timestamp":1,"value":1}] [{}',
    b'{"series":"a","timestamp":1,"value":"5\\n"}',
    b'{"series":"a","timestamp":"1\\n","value":5}',
]


def test_decode_golden(spark):
    recs = records_df(spark, [g[0] for g in GOOD] + BAD)
    d = decode_all(recs).select("offset", "series", micros("ts").alias("us"), "value", "reason").orderBy("offset").collect()
    for i, (_, us, v) in enumerate(GOOD):
        assert d[i]["reason"] is None, (GOOD[i], d[i])
        assert (d[i]["us"], d[i]["value"]) == (us, v)
    assert d[8]["series"] == "a°"
    for row in d[len(GOOD):]:
        assert row["reason"] is not None and row["series"] is None and row["value"] is None, row


def test_decode_null_payload(spark):
    recs = spark.createDataFrame([(None, None, "t", 0, 0, None)],
                                 "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    assert decode_all(recs).first()["reason"] == "null_payload"


def test_encode_decode_round_trip(spark):
    import random
    rnd = random.Random(3)
    names = ["a", " padded ", "UPPER", "temp_°C", "irr_Wm²", 'q"uote\\slash', "tab\tname", "ünï", "x" * 300]
    rows = []
    for i in range(300):
        t = rnd.choice([rnd.uniform(-2e9, 4e9), rnd.uniform(1.7e9, 1.8e9), -62135596800 + 1, 253402300799])
        rows.append((rnd.choice(names), round(t, 6), rnd.choice([0, -1, 2**63 - 1, -(2**63), rnd.randint(-10**6, 10**6)])))
    r = readings_df(spark, rows)
    enc = encode_readings(r).withColumnRenamed("message", "value_bytes")
    recs = enc.selectExpr("CAST(NULL AS BINARY) AS key", "value_bytes AS value", "'t' AS topic", "0 AS partition",
                          "monotonically_increasing_id() AS offset", "ts AS timestamp", "series AS s0", "ts AS t0",
                          "value AS v0")
    back = decode_readings(recs.select("key", "value", "topic", "partition", "offset", "timestamp"))
    orig = recs.select("offset", "s0", "t0", "v0")
    j = back.join(orig, "offset")
    assert j.count() == len(rows)
    assert j.where("series <=> s0 AND ts <=> t0 AND value <=> v0").count() == len(rows)


def test_readings_and_rejects_cover_every_record_once(spark, data_root):
    import os
    from gaugeflow.plans import ingest
    for scale in ("sf0.001", "odd"):
        d = os.path.join(data_root, scale)
        records = spark.read.parquet(os.path.join(d, "sensor_messages.parquet"))
        keys = ["topic", "partition", "offset"]
        good = ingest.decode_readings(spark, d).select(*keys)
        bad = ingest.reject_report(spark, d)
        assert bad.where("reason IS NULL").count() == 0
        both = good.unionByName(bad.select(*keys))
        assert both.count() == records.count()
        assert both.join(records.select(*keys), keys, "left_anti").count() == 0
        assert records.select(*keys).join(both, keys, "left_anti").count() == 0
