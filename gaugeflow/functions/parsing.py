"""Parsers for the two text inputs: window configuration lines and series file lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.functions.timecols import seconds_text_to_ts

# Outer white space, Unicode-aware (Java regex).
OUTER_SPACE = r"(?U)^\s+|\s+$"

# A series file reading: timestamp and value separated by one comma (white
# space around it allowed) or by white space alone.
SERIES_LINE = r"^([+-]?[0-9]+(?:\.[0-9]+)?)(?:\s*,\s*|\s+)([+-]?[0-9]+)$"
SERIES_HEADER = r"^(Start|End|message_count)\s"
WINDOW_SIZE_TEXT = r"^\+?[0-9]+$"


def strip(c: Column) -> Column:
    """Remove outer white space (spaces, tabs, Unicode spaces)."""
    return F.regexp_replace(c, OUTER_SPACE, "")


def parse_config_line(line: Column, rule_names: dict[str, str]) -> Column:
    """Parse ``series,window_size[,rule]`` into ``struct(series, window_size, rule, reason, skip)``.

    ``rule_names`` maps every accepted spelling to the canonical rule name.
    ``skip`` marks lines that are empty after stripping; ``reason`` names
    why a non-skipped line is invalid, checked in the order field count,
    series, size, rule.
    """
    stripped = strip(line)
    fields = F.transform(F.split(stripped, ",", -1), strip)
    nf = F.size(fields)
    series = F.get(fields, 0)
    size_text = F.get(fields, 1)
    rule_text = F.get(fields, 2)
    size = F.when(size_text.rlike(WINDOW_SIZE_TEXT), size_text.try_cast("int"))
    spelling = F.create_map(*[x for k, v in rule_names.items() for x in (F.lit(k), F.lit(v))])
    rule = F.when(nf == 3, F.try_element_at(spelling, rule_text))
    reason = (
        F.when((nf < 2) | (nf > 3), F.lit("field_count"))
        .when(series == "", F.lit("empty_series"))
        .when(size.isNull() | (size < 1), F.lit("bad_size"))
        .when((nf == 3) & rule.isNull(), F.lit("unknown_rule"))
    )
    skip = stripped == ""
    return F.struct(
        series.alias("series"),
        size.alias("window_size"),
        rule.alias("rule"),
        F.when(~skip, reason).alias("reason"),
        skip.alias("skip"),
    )


def series_from_path(path: Column) -> Column:
    """The series a file holds: its last path segment without a final ``.data``."""
    return F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"\.data$", "")


def parse_series_line(line: Column) -> Column:
    """Parse one series file line into ``struct(ts, value, reason)``.

    A reading has a null reason.  Other lines get ``header``, ``blank`` or
    ``malformed``.
    """
    stripped = strip(line)
    ts_text = F.regexp_extract(stripped, SERIES_LINE, 1)
    value_text = F.regexp_extract(stripped, SERIES_LINE, 2)
    matched = stripped.rlike(SERIES_LINE)
    ts = F.when(matched, seconds_text_to_ts(ts_text))
    value = F.when(matched, value_text.try_cast("long"))
    good = ts.isNotNull() & value.isNotNull()
    reason = (
        F.when(good, F.lit(None).cast("string"))
        .when(stripped.rlike(SERIES_HEADER), F.lit("header"))
        .when(stripped == "", F.lit("blank"))
        .otherwise(F.lit("malformed"))
    )
    return F.struct(
        F.when(good, ts).alias("ts"),
        F.when(good, value).alias("value"),
        reason.alias("reason"),
    )
