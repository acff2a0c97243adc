"""The window configuration: ``series,window_size[,rule]`` lines.

Each valid line becomes one config row; a series may have several rows with
different windows and rules.  Lines that are empty after stripping are
skipped; other invalid lines are reported with a reason and never evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.parsing import parse_config_line
from gaugeflow.operators.rules import RuleRegistry


def _parsed(lines: DataFrame, registry: RuleRegistry | None) -> DataFrame:
    registry = registry or RuleRegistry.default()
    return lines.select(
        F.col("line_no").cast("long").alias("line_no"),
        F.col("line"),
        parse_config_line(F.col("line"), registry.spellings()).alias("p"),
    )


def load_window_config(lines: DataFrame, registry: RuleRegistry | None = None) -> DataFrame:
    """Config rows ``line_no, series, window_size, rule`` from ``line_no, line`` rows."""
    p = _parsed(lines, registry)
    return (p.where(~F.col("p.skip") & F.col("p.reason").isNull())
             .select("line_no", F.col("p.series").alias("series"),
                     F.col("p.window_size").alias("window_size"), F.col("p.rule").alias("rule")))


def config_errors(lines: DataFrame, registry: RuleRegistry | None = None) -> DataFrame:
    """Invalid config lines ``line_no, line, reason``."""
    p = _parsed(lines, registry)
    return p.where(F.col("p.reason").isNotNull()).select("line_no", "line", F.col("p.reason").alias("reason"))


def config_lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` rows of one configuration text file (line numbers from 1)."""
    whole = spark.read.option("wholetext", "true").text(path)
    return whole.select(F.posexplode(F.split(F.col("value"), r"\r?\n", -1)).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("long").alias("line_no"), "line")
