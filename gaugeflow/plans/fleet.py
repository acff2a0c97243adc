"""Fleet reports over the stored history: statistics by site, energy by day, sensors against their peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.functions.timecols import micros, utc_calendar
from gaugeflow.operators import sketches
from gaugeflow.plans import inputs
from gaugeflow.sources.workdir import new_work_dir

DAY = 86_400_000_000


def store_rollup_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of all series of a site at year, month, day and hour level, in one table.

    The site is a series' name before the first dot.  Readings are reduced to
    series and hours first, so a large site doesn't meet in one task.
    """
    cal = utc_calendar("ts")
    levels = ["year", "month", "day", "hour"]
    value = F.col("value").cast("decimal(20,0)")
    hourly = (inputs.store_latest(spark, data_dir).select("series", "value", *[cal[c].alias(c) for c in levels])
              .groupBy("series", *levels).agg(F.max("value").alias("max_value"), F.min("value").alias("min_value"),
                                              F.sum(value).alias("sum_value"), F.count(F.lit(1)).alias("n"))
              .withColumn("site", F.substring_index("series", ".", 1)))
    rolled = hourly.rollup("site", *levels).agg(
        F.grouping_id().alias("g"), F.countDistinct("series").alias("series_count"), F.max("max_value").alias("max_value"),
        F.min("min_value").alias("min_value"), F.sum("sum_value").cast("decimal(38,0)").alias("sum_value"), F.sum("n").alias("n"))
    level = F.when(F.col("g") == 0, "hour").when(F.col("g") == 1, "day").when(F.col("g") == 3, "month").when(F.col("g") == 7, "year")
    return rolled.where(level.isNotNull()).select(
        "site", level.alias("level"), *levels, "series_count", "max_value", "min_value", "sum_value", "n",
        (F.col("sum_value").cast("double") / F.col("n")).alias("avg_value"))


def value_band_rollup(spark: SparkSession, data_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Median and 95th percentile of every series and site at year, month, day and hour level, in one table.

    Each series-hour is summed up in a quantile sketch, written to
    ``summary_dir``; all rows are merged from these summaries.  Rows of a whole
    site have no series.
    """
    levels, cal = ["year", "month", "day", "hour"], utc_calendar("ts")
    hourly = inputs.store_latest(spark, data_dir).select("series", "value", *[cal[c].alias(c) for c in levels]).groupBy("series", *levels).agg(
        sketches.value_sketch("value").alias("sketch"), F.count(F.lit(1)).alias("n"))
    path = summary_dir or new_work_dir(spark, "hourly-summaries")
    hourly.write.parquet(path)
    hourly = spark.read.schema(hourly.schema).parquet(path).withColumn("site", F.substring_index("series", ".", 1))

    def rolled(*keys: str) -> DataFrame:
        merged = hourly.rollup(*keys, *levels).agg(F.grouping_id().alias("g"), sketches.merge_value_sketches("sketch").alias("sketch"), F.sum("n").alias("n"))
        level = F.when(F.col("g") == 0, "hour").when(F.col("g") == 1, "day").when(F.col("g") == 3, "month").when(F.col("g") == 7, "year")
        series = F.col("series") if "series" in keys else F.lit(None).cast("string")
        return merged.where(level.isNotNull()).select("site", series.alias("series"), level.alias("level"), *levels, "n",
                                                      sketches.sketch_quantile(F.col("sketch"), 0.5).alias("p50"),
                                                      sketches.sketch_quantile(F.col("sketch"), 0.95).alias("p95"))

    return rolled("site", "series").unionByName(rolled("site"))


def daily_energy(spark: SparkSession, data_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Energy of each power sensor and day in watt-hours, and the time that was measured.

    Power changes linearly between readings at most ``gap_seconds`` apart.
    A stretch over midnight is split there.  A series' neighbours are looked up
    within its days; only a day's last reading meets the next day's first.
    """
    r = inputs.store_latest(spark, data_dir).where(F.get(F.split("series", "[.]"), F.lit(2)) == "power").select(
        "series", micros("ts").alias("t"), F.col("value").cast("double").alias("v")).withColumn("day", F.floor(F.col("t") / DAY))
    own = F.struct("t", "v")
    edges = r.groupBy("series", "day").agg(F.min(own).alias("next"))
    follow = Window.partitionBy("series").orderBy("day")
    edges = edges.select("series", "day", F.lead("next").over(follow).alias("after"))
    pairs = r.withColumn("next", F.lead(own).over(Window.partitionBy("series", "day").orderBy("t"))).join(edges, ["series", "day"])
    pairs = pairs.withColumn("next", F.coalesce("next", "after"))
    length = F.col("next.t") - F.col("t")
    linked = F.coalesce(length <= gap_seconds * 1_000_000, F.lit(False))
    # gaps are under a day or so, but a longer one may span several midnights
    spans = F.when(linked, F.sequence("day", F.floor(F.col("next.t") / DAY))).otherwise(F.array("day"))
    parts = pairs.select("series", "t", "v", "next", linked.alias("linked"), F.explode(spans).alias("day"))
    start = F.greatest("t", F.col("day") * DAY)
    end = F.least(F.col("next.t"), (F.col("day") + 1) * DAY)
    at = lambda t: F.col("v") + (F.col("next.v") - F.col("v")) * (t - F.col("t")) / length
    seconds = F.when(F.col("linked"), (end - start) / 1e6).otherwise(0.0)
    watt = F.when(F.col("linked"), (at(start) + at(end)) / 2).otherwise(0.0)
    # a stretch that ends at midnight adds nothing to a day without a reading
    sums = parts.groupBy("series", "day").agg(F.sum(watt * seconds / 3600).alias("energy_wh"), F.sum(seconds).alias("measured_seconds"))
    return sums.join(r.select("series", "day").distinct(), ["series", "day"], "left_semi").select(
        "series", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "energy_wh", "measured_seconds")


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' daily average against the median of its peers': like sensors of the same site.

    Peers have the same name but for the digits in its second part.  A group's
    sorted averages give every member the median without itself.
    """
    parts = F.split("series", "[.]")
    kind = F.when(F.size(parts) > 1, F.concat(F.slice(parts, 1, 1), F.array(F.regexp_replace(F.get(parts, F.lit(1)), "[0-9]", "")),
                                              F.slice(parts, F.lit(3), F.greatest(F.size(parts) - 2, F.lit(0))))).otherwise(parts)
    daily = inputs.store_latest(spark, data_dir).select(
        "series", F.date_from_unix_date(F.floor(micros("ts") / DAY).cast("int")).alias("day"), "value").groupBy("series", "day").agg(
        F.avg("value").alias("avg_value")).withColumn("kind", kind)
    group = Window.partitionBy("kind", "day")
    ranked = daily.withColumn("rank", F.row_number().over(group.orderBy("avg_value", "series"))).withColumn(
        "peers", F.count(F.lit(1)).over(group) - 1)
    # the two middle places among the others, in ranks that count the row itself
    low, high = F.floor((F.col("peers") + 1) / 2), F.floor(F.col("peers") / 2) + 1
    shifted = lambda k: (k + F.when(k >= F.col("rank"), 1).otherwise(0)).cast("int")
    wanted = ranked.withColumn("low", shifted(low)).withColumn("high", shifted(high))
    middle = ranked.where((F.abs(2 * F.col("rank") - F.col("peers") - 2) <= 3)).groupBy("kind", "day").agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "avg_value"))).alias("middle"))
    value = lambda c: F.try_element_at("middle", F.col(c))
    median = F.when(F.col("peers") > 0, (value("low") + value("high")) / 2)
    return wanted.join(middle, ["kind", "day"]).withColumn("peer_median", median).select(
        "series", "day", "avg_value", "peers", "peer_median", F.try_divide("avg_value", "peer_median").alias("ratio"))
