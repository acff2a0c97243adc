"""Publishing keeps each series in order in one partition, however many tasks write it."""

from collections import Counter

from gaugeflow.operators.publish import rekeyed, to_records, write_records_folder
from gaugeflow.operators.readings import decode_all, decode_readings
from gaugeflow.sources.topic import RECORD_SCHEMA
from tests.helpers import readings_df, ts


def test_busy_series_keeps_its_order_over_many_tasks(spark, scratch):
    rows = [("busy", 1_000 + i, i) for i in range(2_000)] + [(f"s{i}", 5, i) for i in range(20)]
    records = to_records(readings_df(spark, rows).repartition(7), "replay", 3, ["ts"])
    write_records_folder(records, scratch + "/topic")
    back = spark.read.schema(RECORD_SCHEMA).parquet(scratch + "/topic")
    got = decode_readings(back, keep=("key",)).orderBy("offset").collect()
    assert [r.value for r in got if r.series == "busy"] == list(range(2_000))
    assert sorted((r.series, r.value) for r in got) == sorted((s, v) for s, _, v in rows)
    assert all(bytes(r.key).decode() == r.series for r in got)
    assert len({(r.series, r.partition) for r in got}) == 21
    check_offsets(back)


def check_offsets(records):
    """In every partition, offsets start at 0 and leave no gap."""
    found = {}
    for r in records.select("partition", "offset").collect():
        found.setdefault(r.partition, []).append(r.offset)
    assert all(sorted(offsets) == list(range(len(offsets))) for offsets in found.values())


def test_topic_moves_to_keyed_partitions(spark):
    def row(key, value, p, o, t):
        return key, value, "old", p, o, ts(t)

    names = [f"s{i}" for i in range(150)]
    rows = [row(None, f'{{"series": "{names[i % 150]}", "timestamp": {i}, "value": {i}}}'.encode(), i % 4, i // 4, i // 9) for i in range(1_500)]
    rows += [row(b"s1", b"{broken", 7, 0, 3), row(None, b"{broken", 7, 1, 3), row(None, b"", 7, 2, 4)]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    moved = rekeyed(decode_all(records.repartition(5), keep=("key",)), 24)
    check_offsets(moved)
    got, keys = moved.collect(), {}
    old = {(r[3], r[4]): r for r in rows}
    for r in sorted(got, key=lambda r: r.offset):
        source = old.pop((r.source_partition, r.source_offset))
        assert (r.value, r.timestamp.timestamp()) == (source[1], source[5].timestamp())
        if r.key is not None:
            keys.setdefault(bytes(r.key), []).append((r.partition, r.timestamp, r.source_partition, r.source_offset))
    assert not old and keys.keys() == {n.encode() for n in names} and len(keys[b"s1"]) == 11
    assert all(len({k[0] for k in places}) == 1 and places == sorted(places) for places in keys.values())
    assert max(Counter(places[0][0] for places in keys.values()).values()) <= len(keys) / 4
