"""Sliding windows of bucket partials, sized per configured series.

A config row ``(line_no, series, window_size N, rule)`` asks, for every
bucket ``b`` of a range, for the statistics of that series' readings in
buckets ``[b-N+1, b]``.  Empty buckets count toward N, and a window with no
reading at all is still a result row (``no_data``).

Plan (pane-based windows): readings are first reduced to one partial per
(series, bucket).  Partials move to their config row and stretch of buckets
while they are few, along with one empty row for every config row and stretch.
There each is copied to the at most N windows that contain it, the copies are
merged, and every window with a reading, or the empty row, is followed by the
silent ones up to the next.  So neither copies nor results are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow import settings
from gaugeflow.functions.timecols import bucket_of, floor_div
from gaugeflow.operators.rules import NO_DATA_MESSAGE, RuleRegistry, SlotRule, apply_rules
from gaugeflow.operators.stats import bucket_stats, merge_stats

RESULT_COLUMNS = ["line_no", "series", "window_size", "rule", "bucket", "n", "max_value", "min_value",
                  "sum_value", "value_range", "avg_value", "status", "message"]
RESULT_SCHEMA = ("line_no BIGINT, series STRING, window_size INT, rule STRING, bucket BIGINT, n BIGINT, "
                 "max_value BIGINT, min_value BIGINT, sum_value BIGINT, value_range BIGINT, avg_value DOUBLE, "
                 "status STRING, message STRING")

#: Buckets in a row that one task computes for a config row: a day of half minutes.
STRETCH = 2880
#: Results of a task, once there are more than 64 tasks.
TASK_RESULTS = 250_000


def tracked_readings(readings: DataFrame, config: DataFrame) -> DataFrame:
    """Readings of configured series only."""
    return readings.join(config.select("series").distinct(), "series", "left_semi")


def window_statistics(partials: DataFrame, config: DataFrame, lo: int, hi: int) -> DataFrame:
    """Merged statistics of every config row at every bucket ``lo..hi``, null where the window has no reading.

    Each task makes the results of some config rows for a stretch of STRETCH
    buckets.  There are as many tasks as the number of results asks for.
    """
    keys = ["line_no", "series", "window_size", "rule"]
    first, last = lo // STRETCH, hi // STRETCH
    results = config.count() * (hi - lo + 1)
    tasks = min(-(-results // 50_000), max(64, -(-results // TASK_RESULTS)))
    groups = max(1, -(-tasks // (last - first + 1)))
    # rows that are equal in all columns count apart
    rows = config.groupBy(*keys).count().select(
        *keys, F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("copy"), F.pmod(F.xxhash64("line_no"), F.lit(groups)).alias("group"))
    keys += ["copy", "group"]

    def placed(df: DataFrame, start: Column, end: Column, *values) -> DataFrame:
        """Each row once for every stretch between two buckets, with the part of it that lies between them."""
        begin = F.col("stretch") * STRETCH
        return df.select("*", F.explode(F.sequence(floor_div(start, STRETCH), floor_div(end, STRETCH))).alias("stretch")).select(
            *keys, "stretch", F.greatest(start, begin).alias("start"), F.least(end, begin + STRETCH - 1).alias("end"), *values)

    whole = lambda v: F.lit(v).cast("long")
    empty = placed(rows, whole(lo), whole(hi), whole(None).alias("max_value"), whole(None).alias("min_value"), whole(0).alias("sum_value"), whole(0).alias("n"))
    empty = empty.withColumn("end", F.col("start"))
    ends = F.col("bucket") + F.col("window_size") - 1
    near = partials.join(rows, "series").where((F.col("bucket") <= hi) & (ends >= lo) & (F.col("window_size") > 0))
    found = placed(near, F.greatest("bucket", whole(lo)), F.least(ends, whole(hi)), "max_value", "min_value", "sum_value", "n")
    moved = empty.unionByName(found).repartition(groups * (last - first + 1), "stretch", "group")
    merged = moved.select(*keys, "stretch", F.explode(F.sequence("start", "end")).alias("first"), "max_value", "min_value", "sum_value", "n").groupBy(
        *keys, "stretch", "first").agg(*merge_stats())
    following = F.lead("first").over(Window.partitionBy(*keys, "stretch").orderBy("first"))
    last_silent = F.coalesce(following, F.least(F.col("stretch") * STRETCH + STRETCH, whole(hi + 1))) - 1
    filled = merged.withColumn("_until", last_silent).select("*", F.explode(F.sequence("first", "_until")).alias("bucket"))
    value = lambda c: F.when((F.col("bucket") == F.col("first")) & (F.col("n") > 0), F.col(c)).alias(c)
    return filled.select("line_no", "series", "window_size", "rule", "bucket", *map(value, ["max_value", "min_value", "sum_value", "n"]))


def with_buckets(rows: DataFrame, lo: int, hi: int) -> DataFrame:
    """Every row once for each ``bucket`` in ``lo..hi``, generated next to the row in runs of bounded length."""
    lo, hi, run = F.lit(lo).cast("long"), F.lit(hi).cast("long"), F.lit(4096).cast("long")
    runs = rows.select("*", F.explode(F.sequence(lo, hi, run)).alias("_run"))
    return runs.select("*", F.explode(F.sequence("_run", F.least(F.col("_run") + run - 1, hi))).alias("bucket")).drop("_run")


def config_grid(config: DataFrame, lo: int, hi: int) -> DataFrame:
    """One row per config row and bucket ``lo..hi``."""
    return with_buckets(config.select("line_no", "series", "window_size", "rule"), lo, hi)


def window_results(partials: DataFrame, config: DataFrame, lo: int | None, hi: int | None,
                   registry: RuleRegistry | None = None) -> DataFrame:
    """Rule results for every config row and bucket in ``[lo, hi]`` from bucket partials."""
    spark = partials.sparkSession
    if lo is None or hi is None or hi < lo:
        return spark.createDataFrame([], RESULT_SCHEMA)
    registry = registry or RuleRegistry.default()
    results = apply_rules(window_statistics(partials, config, lo, hi), registry)
    for rule in registry.slot_rules():
        found = slot_results(partials, config.where(F.col("rule") == rule.name), lo, hi, rule).where("status = 'alert'")
        results = results.join(found.select("line_no", "bucket", F.col("message").alias("_said")), ["line_no", "bucket"], "left").withColumns({
            "status": F.when(F.col("_said").isNotNull(), "alert").otherwise(F.col("status")),
            "message": F.coalesce("_said", "message")}).drop("_said")
    return results.select(
        F.col("line_no").cast("long"), "series", F.col("window_size").cast("int"), "rule",
        F.col("bucket").cast("long"), F.col("n").cast("long"), "max_value", "min_value", "sum_value",
        "value_range", "avg_value", "status", "message")


def max_window(config: DataFrame) -> int:
    """Largest configured window size (1 when the config is empty)."""
    v = config.agg(F.max("window_size")).first()[0]
    return int(v) if v is not None else 1


def monitor(readings: DataFrame, config: DataFrame, lo: int | None, hi: int | None,
            seconds: int = settings.BUCKET_SECONDS, registry: RuleRegistry | None = None) -> DataFrame:
    """Window results from raw readings: only tracked series, only buckets that can reach the range."""
    if lo is None or hi is None:
        return window_results(readings, config, None, None, registry)
    earliest = lo - max_window(config) + 1
    relevant = tracked_readings(readings, config).where(bucket_of("ts", seconds).between(earliest, hi))
    return window_results(bucket_stats(relevant, seconds), config, lo, hi, registry)


def window_slots(partials: DataFrame, config: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """The window state as rows: for each config row, bucket and slot, that slot's partial.

    Slot 0 is the oldest bucket ``b-N+1`` and slot ``N-1`` is ``b``; an empty
    slot has null statistics.
    """
    spark = partials.sparkSession
    if lo is None or hi is None:
        return spark.createDataFrame([], "line_no BIGINT, bucket BIGINT, slot INT, slot_bucket BIGINT, series STRING, "
                                         "max_value BIGINT, min_value BIGINT, sum_value BIGINT, n BIGINT")
    grid = config_grid(config, lo, hi)
    slots = grid.select("line_no", "bucket", "series",
                        F.posexplode(F.sequence(F.col("bucket") - F.col("window_size") + 1, F.col("bucket")))
                        .alias("slot", "slot_bucket"))
    parts = partials.withColumnRenamed("bucket", "slot_bucket")
    return (slots.join(parts, ["series", "slot_bucket"], "left")
            .select(F.col("line_no").cast("long"), F.col("bucket").cast("long"), F.col("slot").cast("int"),
                    F.col("slot_bucket").cast("long"), "series", "max_value", "min_value", "sum_value",
                    F.col("n").cast("long")))


def slot_results(partials: DataFrame, config: DataFrame, lo: int | None, hi: int | None, rule: SlotRule) -> DataFrame:
    """What a slot rule finds in the window of every config row and bucket, whatever rule the row names.

    Returns ``line_no, series, window_size, bucket``, the rule's number under the
    rule's name, ``status`` and ``message``.

    The slots of many windows stand in one array, from which each window takes
    its stretch: a run of buckets as long as the window, 64 at least, with the
    window's reach before it.  So a partial is copied twice at most.
    """
    if lo is None or hi is None:
        return partials.sparkSession.createDataFrame([], f"line_no BIGINT, series STRING, window_size INT, bucket BIGINT, {rule.name} BIGINT, "
                                                         "status STRING, message STRING")
    size, run = F.col("window_size"), F.greatest("window_size", F.lit(64))
    sizes = config.select("series", "window_size").distinct()
    starts = sizes.select("series", "window_size", F.explode(F.sequence(F.lit(lo).cast("long"), F.lit(hi).cast("long"), run.cast("long"))).alias("start"))
    last = F.least(F.col("start") + run - 1, F.lit(hi))
    places = starts.select("series", "window_size", "start", F.explode(F.sequence(F.col("start") - size + 1, last)).alias("bucket"))
    slot = F.when(F.col("n").isNotNull(), F.struct("max_value", "min_value", "sum_value", "n"))
    stretches = places.join(partials, ["series", "bucket"], "left").groupBy("series", "window_size", "start").agg(
        F.array_sort(F.collect_list(F.struct("bucket", slot.alias("slot"))))["slot"].alias("slots"))

    def window(i):
        slots = F.slice("slots", i, size)
        return F.struct((F.col("start") + i - 1).alias("bucket"), rule.measure(slots).cast("long").alias(rule.name),
                        F.exists(slots, lambda s: s.isNotNull()).alias("filled"))

    found = stretches.select("series", "window_size", F.inline(F.transform(F.sequence(F.lit(1), F.size("slots") - size + 1), window)))
    alert = F.col("filled") & (F.col(rule.name) >= rule.least)
    return config.select("line_no", "series", "window_size").join(found, ["series", "window_size"]).select(
        F.col("line_no").cast("long"), "series", F.col("window_size").cast("int"), "bucket", rule.name,
        F.when(~F.col("filled"), "no_data").when(alert, "alert").otherwise("ok").alias("status"),
        F.when(~F.col("filled"), NO_DATA_MESSAGE).when(alert, rule.message).alias("message"))
