"""Series text files: one ``<series>.data`` file per series and landing date.

Lines are ``epoch_seconds, value`` or ``epoch_seconds value``; files may start
with ``Start``/``End``/``message_count`` headers.  The series is the file
name without ``.data``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.parsing import parse_series_line, series_from_path

LINE_SCHEMA = "path STRING, line_no INT, line STRING"


def _parsed(lines: DataFrame) -> DataFrame:
    return lines.select("path", "line_no", "line", parse_series_line(F.col("line")).alias("p"))


def read_series_files(lines: DataFrame) -> DataFrame:
    """Readings ``path, line_no, series, ts, value`` from ``path, line_no, line`` rows."""
    return (_parsed(lines).where(F.col("p.reason").isNull())
            .select("path", "line_no", series_from_path(F.col("path")).alias("series"),
                    F.col("p.ts").alias("ts"), F.col("p.value").alias("value")))


def series_file_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not readings: ``path, line_no, line, reason``."""
    return (_parsed(lines).where(F.col("p.reason").isNotNull())
            .select("path", "line_no", "line", F.col("p.reason").alias("reason")))


def series_file_lines(spark: SparkSession, directory: str, recursive: bool = True) -> DataFrame:
    """``path, line_no, line`` rows for every ``*.data`` file under ``directory``.

    Each file is read whole so its lines can be numbered; a series file holds
    one series for one landing date, which bounds its size.
    """
    reader = spark.read.option("wholetext", "true").option("pathGlobFilter", "*.data")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    whole = reader.text(directory).select(F.col("_metadata.file_path").alias("path"), "value")
    return _number_lines(whole)


def stream_series_file_lines(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming version of :func:`series_file_lines`: each new file arrives whole."""
    reader = (spark.readStream.option("wholetext", "true").option("pathGlobFilter", "*.data")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    whole = reader.text(directory).select(F.col("_metadata.file_path").alias("path"), "value")
    return _number_lines(whole)


def _number_lines(whole: DataFrame) -> DataFrame:
    lines = F.split(F.regexp_replace(F.col("value"), r"\r?\n$", ""), r"\r?\n", -1)
    return whole.select("path", F.posexplode(lines).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
