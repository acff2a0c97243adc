"""JSON wire format of a reading: ``{"series": ..., "timestamp": ..., "value": ...}``.

Producers send the timestamp and value either as JSON numbers or as JSON
strings.  Decoding goes through Spark's variant type, which keeps the JSON
type of each field, so that a quoted fraction (``"5.9"``) can be rejected
while a numeric fraction (``5.9``) is truncated toward zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.timecols import epoch_seconds_text, seconds_decimal_to_ts, seconds_text_to_ts

# Text forms accepted inside JSON strings.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# White space JSON allows around a document.
JSON_SPACE_CHARS = " \t\r\n"


def decode_columns(df: DataFrame, value: str = "value", prefix: str = "_d_") -> DataFrame:
    """Add ``series``, ``ts``, ``value`` and ``reason`` columns decoded from JSON bytes in ``value``.

    ``reason`` is null for a good message; otherwise it names the first
    problem found and the decoded fields are null.  The work is staged in
    successive projections so the JSON is parsed once per record and each
    field is extracted once; Spark keeps these stages apart because the
    parse is too costly to inline into every use.

    The parser stops after the first value and would let more text follow, so
    the message is parsed as the first element of an array whose second is
    the message's hash; only a message that is one whole value leaves the hash
    in its place.
    """
    keep = [c for c in df.columns]
    p = prefix
    raw = F.col(value)
    text = raw.cast("string")
    stage1 = df.select(*keep, raw.isNull().alias(p + "null"), F.is_valid_utf8(text).alias(p + "utf8"),
                       F.btrim(text, F.lit(JSON_SPACE_CHARS)).alias(p + "body"))
    mark = F.xxhash64(F.col(value))
    closed = F.concat(F.lit("["), F.col(value).cast("string"), F.lit(","), mark.cast("string"), F.lit("]"))
    stage2 = stage1.select("*", mark.alias(p + "mark"), F.when(F.col(p + "utf8"), F.try_parse_json(closed)).alias(p + "doc"))
    doc = F.col(p + "doc")

    def field(name: str, kind: str) -> Column:
        return F.try_variant_get(doc, f"$[0].{name}", kind)

    stage3 = stage2.select("*", *[F.schema_of_variant(field(name, "variant")).alias(p + name) for name in ("series", "timestamp", "value")])
    s_type, t_type, v_type = (F.col(p + name) for name in ("series", "timestamp", "value"))

    def missing(kind: Column) -> Column:
        return kind.isNull() | (kind == "VOID")

    def numeric(kind: Column) -> Column:
        return kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")

    stage4 = stage3.select(
        *[c for c in stage3.columns if c != p + "doc"],
        F.when(s_type == "STRING", field("series", "string")).alias(p + "ss"),
        # seconds as a number, or as the text that a string holds
        F.when(numeric(t_type), field("timestamp", "decimal(38,6)")).alias(p + "t_number"),
        F.when(t_type == "STRING", field("timestamp", "string")).alias(p + "t_text"),
        F.when(numeric(v_type), field("value", "long")).alias(p + "v_number"),
        F.when(v_type == "STRING", field("value", "string")).alias(p + "v_text"),
        doc.isNull().alias(p + "unparsed"),
        F.try_variant_get(doc, "$[1]", "long").eqNullSafe(F.col(p + "mark")).alias(p + "whole"),
    )
    t_text, v_text = F.col(p + "t_text"), F.col(p + "v_text")
    stage5 = stage4.select(
        "*",
        F.when(t_text.isNull(), seconds_decimal_to_ts(F.col(p + "t_number")))
         .when(t_text.rlike(DECIMAL_TEXT), seconds_text_to_ts(t_text)).alias(p + "tsv"),
        F.when(v_text.isNull(), F.col(p + "v_number")).when(v_text.rlike(INTEGER_TEXT), v_text.try_cast("long")).alias(p + "val"),
    )
    reason = (
        F.when(F.col(p + "null"), F.lit("null_payload"))
        .when(~F.col(p + "utf8"), F.lit("invalid_utf8"))
        .when(F.col(p + "unparsed"), F.lit("malformed_json"))
        .when(~F.col(p + "body").startswith("{"), F.lit("not_an_object"))
        .when(~F.col(p + "whole"), F.lit("trailing_characters"))
        .when(missing(s_type), F.lit("missing_series"))
        .when(s_type != "STRING", F.lit("series_not_string"))
        .when(missing(t_type), F.lit("missing_timestamp"))
        .when(t_text.isNull() & ~numeric(t_type), F.lit("timestamp_not_number"))
        .when(F.col(p + "tsv").isNull() & ~t_text.rlike(DECIMAL_TEXT), F.lit("timestamp_not_decimal_text"))
        .when(F.col(p + "tsv").isNull(), F.lit("timestamp_out_of_range"))
        .when(missing(v_type), F.lit("missing_value"))
        .when(v_text.isNull() & ~numeric(v_type), F.lit("value_not_number"))
        .when(F.col(p + "val").isNull() & ~v_text.rlike(INTEGER_TEXT), F.lit("value_not_integer_text"))
        .when(F.col(p + "val").isNull(), F.lit("value_out_of_range"))
    )
    stage6 = stage5.select("*", reason.alias(p + "reason"))
    ok = F.col(p + "reason").isNull()
    out = stage6.select(
        *[c for c in keep if c not in ("series", "ts", "reason")],
        F.when(ok, F.col(p + "ss")).alias("series"),
        F.when(ok, F.col(p + "tsv")).alias("ts"),
        F.when(ok, F.col(p + "val")).alias("decoded_value"),
        F.col(p + "reason").alias("reason"),
    )
    return out


def encode_message(series, ts, value) -> Column:
    """UTF-8 JSON bytes of a reading, timestamp as decimal epoch seconds.

    The timestamp keeps all six fraction digits, so decoding it gives back
    the same microsecond; the value is a JSON integer.
    """
    s = F.col(series) if isinstance(series, str) else series
    t = F.col(ts) if isinstance(ts, str) else ts
    v = F.col(value) if isinstance(value, str) else value
    payload = F.struct(
        s.alias("series"),
        epoch_seconds_text(t).cast("decimal(38,6)").alias("timestamp"),
        v.cast("long").alias("value"),
    )
    return F.encode(F.to_json(payload), "UTF-8")
