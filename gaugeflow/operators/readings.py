"""From topic records to readings and back.

A reading is ``series STRING, ts TIMESTAMP, value BIGINT``; readings decoded
from a topic also carry their record's position (``topic, partition,
offset``) and its timestamp as ``arrival_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow import settings
from gaugeflow.functions.codec import decode_columns, encode_message
from gaugeflow.functions.timecols import bucket_of, bucket_start, seconds_between, utc_calendar

READING_COLUMNS = ["topic", "partition", "offset", "series", "ts", "value", "arrival_ts"]
REJECT_COLUMNS = ["topic", "partition", "offset", "raw", "arrival_ts", "reason"]


def decode_all(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record with its decode outcome: reading columns, ``raw`` bytes and ``reason``.

    ``reason`` is null for records that decode.  One JSON parse per record
    serves both outputs; split with :func:`readings_of` and
    :func:`rejects_of`, caching or persisting in between when both are
    written from one pass.  Record columns named in ``keep`` are carried along.
    """
    d = decode_columns(records.select("topic", "partition", "offset", F.col("value").alias("raw"),
                                      F.col("timestamp").alias("arrival_ts"), *keep), value="raw")
    return d.select("topic", "partition", "offset", "series", "ts",
                    F.col("decoded_value").alias("value"), "arrival_ts", "raw", "reason", *keep)


def _split(decoded: DataFrame, keep, columns: list[str]) -> DataFrame:
    # A generator, not a filter: Catalyst pushes filters down through
    # projections by inlining them, which would repeat the JSON parse every
    # time a decoded column is used; filters on a generator's output stay above it.
    row = F.struct(*[F.col(c) for c in columns])
    return decoded.select(F.inline(F.when(keep, F.array(row))))


def readings_of(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The decoded readings among :func:`decode_all` rows, with the columns in ``keep``."""
    return _split(decoded, F.col("reason").isNull(), [*READING_COLUMNS, *keep])


def rejects_of(decoded: DataFrame) -> DataFrame:
    """The rejected records among :func:`decode_all` rows."""
    return _split(decoded, F.col("reason").isNotNull(), REJECT_COLUMNS)


def decode_readings(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings of the records that decode (resent payloads stay separate rows)."""
    return readings_of(decode_all(records, keep), keep)


def reject_report(records: DataFrame) -> DataFrame:
    """Records that do not decode: position, raw bytes, arrival time and the first problem found."""
    return rejects_of(decode_all(records))


def assign_bucket(readings: DataFrame, seconds: int = settings.BUCKET_SECONDS, clock: str = "ts") -> DataFrame:
    """Tag each reading with the index and start of its ``seconds``-long interval on ``clock``."""
    b = bucket_of(clock, seconds)
    return readings.withColumn("bucket", b).withColumn("bucket_start", bucket_start("bucket", seconds))


def calendar_keys(readings: DataFrame) -> DataFrame:
    """Add the store's calendar keys of ``ts`` in UTC."""
    cal = utc_calendar("ts")
    return readings.select(*readings.columns, *[v.alias(k) for k, v in cal.items()])


def encode_readings(readings: DataFrame) -> DataFrame:
    """Add ``message``: UTF-8 JSON bytes that decode back to the same series, ts and value."""
    return readings.withColumn("message", encode_message("series", "ts", "value"))


def with_delay(readings: DataFrame) -> DataFrame:
    """Add ``delay_seconds = arrival_ts - ts`` (negative when the reading's clock is ahead)."""
    return readings.withColumn("delay_seconds", seconds_between("arrival_ts", "ts"))


def lateness_kind(lateness_seconds: int = settings.LATENESS_SECONDS,
                  ahead_seconds: int = settings.AHEAD_SECONDS):
    """Column: ``late``, ``ahead`` or null, comparing a reading's ts with its arrival."""
    delay = seconds_between("arrival_ts", "ts")
    return (F.when(delay > F.lit(float(lateness_seconds)), F.lit("late"))
            .when(delay < F.lit(-float(ahead_seconds)), F.lit("ahead")))


def on_time(readings: DataFrame, lateness_seconds: int = settings.LATENESS_SECONDS,
            ahead_seconds: int = settings.AHEAD_SECONDS) -> DataFrame:
    """Readings a stream can still place: neither late nor ahead of their arrival."""
    return readings.where(lateness_kind(lateness_seconds, ahead_seconds).isNull())
