"""Signal analysis: trends, shapes, periods, anomalies and short-term forecasts.

Features are computed with Spark aggregations and per-file windows (a
series file is bounded: one series for one landing date); learning uses
Spark MLlib.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow import settings
from gaugeflow.functions.timecols import MICROS_PER_HOUR, bucket_of, micros
from gaugeflow.operators import stats
from gaugeflow.plans import inputs
from gaugeflow.sources.tables import read_table
from gaugeflow.sources.workdir import new_work_dir

SHAPES = ["constant", "periodic", "random", "trend"]
#: What a shape given by rule counts for, next to a hand label.
RULE_WEIGHT = 0.1


def _hours(ts: str = "ts"):
    return micros(ts) / F.lit(float(MICROS_PER_HOUR))


def trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of value against time (hours since 1970) per series file."""
    r = inputs.file_readings(spark, data_dir).select("path", "series", _hours().alias("x"),
                                                     F.col("value").cast("double").alias("y"))
    agg = (r.groupBy("path")
           .agg(F.first("series").alias("series"), F.count(F.lit(1)).alias("n"),
                F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"),
                F.avg("x").alias("mx"), F.avg("y").alias("mean_value")))
    # Slope and intercept stay null (rather than failing) when every x is equal.
    slope = F.when(F.col("vx") > 0, F.try_divide(F.col("cxy"), F.col("vx")))
    return agg.select("path", "series", "n", slope.alias("slope_per_hour"),
                      (F.col("mean_value") - slope * F.col("mx")).alias("intercept"), "mean_value")


def shape_features(readings: DataFrame) -> DataFrame:
    """Per-file features that separate trends, waves, noise and constants.

    ``abs_corr`` (strength of the linear fit), ``resid_lag1`` (lag-one
    autocorrelation of what is left after the linear fit: high for waves,
    low for noisy ramps and noise), ``lag1`` (raw smoothness), ``turn_rate``
    (share of direction changes), ``smooth_turn_rate`` (direction changes
    of a 5-point moving average), ``cv`` (relative spread) and
    ``distinct_ratio``.  Windows are per file and ordered by line.
    """
    w = Window.partitionBy("path").orderBy("line_no")
    r = readings.select("path", "line_no", _hours().alias("x"), F.col("value").cast("double").alias("y"))
    fit = r.groupBy("path").agg(F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"),
                                F.avg("x").alias("mx"), F.avg("y").alias("my"))
    slope = F.coalesce(F.when(F.col("vx") > 0, F.try_divide(F.col("cxy"), F.col("vx"))), F.lit(0.0))
    r = r.join(fit, "path").withColumn("e", F.col("y") - F.col("my") - slope * (F.col("x") - F.col("mx")))
    smooth = F.avg("y").over(w.rowsBetween(-2, 2))
    r = (r.withColumn("prev_y", F.lag("y").over(w)).withColumn("prev_e", F.lag("e").over(w))
          .withColumn("sm", smooth))
    r = (r.withColumn("d", F.col("y") - F.col("prev_y")).withColumn("prev_d", F.lag("d").over(w))
          .withColumn("sd_", F.col("sm") - F.lag("sm").over(w)))
    r = r.withColumn("prev_sd", F.lag("sd_").over(w))
    turn = (F.signum("d") * F.signum("prev_d") < 0).cast("double")
    smooth_turn = (F.signum("sd_") * F.signum("prev_sd") < 0).cast("double")
    return (r.groupBy("path")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.coalesce(F.abs(_safe_corr("x", "y")), F.lit(0.0)).alias("abs_corr"),
                 F.coalesce(_safe_corr("e", "prev_e"), F.lit(0.0)).alias("resid_lag1"),
                 F.coalesce(_safe_corr("y", "prev_y"), F.lit(0.0)).alias("lag1"),
                 F.coalesce(F.avg(turn), F.lit(0.0)).alias("turn_rate"),
                 F.coalesce(F.avg(smooth_turn), F.lit(0.0)).alias("smooth_turn_rate"),
                 F.coalesce(F.try_divide(F.stddev_pop("y"), F.greatest(F.abs(F.avg("y")), F.lit(1.0))),
                            F.lit(0.0)).alias("cv"),
                 (F.approx_count_distinct("y") / F.count(F.lit(1))).alias("distinct_ratio")))


def _safe_corr(a: str, b: str):
    """Pearson correlation, null (not an error) when either side is constant."""
    return F.try_divide(F.covar_pop(a, b), F.sqrt(F.var_pop(a) * F.var_pop(b)))


FEATURES = ["abs_corr", "resid_lag1", "lag1", "turn_rate", "smooth_turn_rate", "cv", "distinct_ratio"]


def shape_by_rule():
    """Shape from scale-free features alone: what a file looks like before any label is known.

    Noise that is small against the level it moves around counts as constant.
    """
    return (F.when(F.col("abs_corr") > 0.85, "trend")
            .when((F.col("resid_lag1") > 0.6) & (F.col("cv") > 0.01), "periodic")
            .when(F.col("cv") < 0.15, "constant").otherwise("random"))


def series_shape_classifier(spark: SparkSession, data_dir: str, folds: int = 5, min_readings: int = 5,
                            seed: int = 7) -> DataFrame:
    """Classify every series file's signal as trend, periodic, random or constant.

    A random forest learns from the hand labels and, with a small weight, from
    the shape that fixed rules give every file, so it works however few labels
    there are.  A labeled file is scored by a forest that saw no label of its
    fold.  The held-out agreement per shape is written next to the results, as
    table ``shape-agreement-*`` in the checkpoint folder.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    feats = shape_features(inputs.file_readings(spark, data_dir)).where(F.col("n") >= min_readings)
    labels = read_table(spark, data_dir, "shape_labels").select("path", F.col("shape").alias("label"))
    path = new_work_dir(spark, "shape-features")
    (feats.join(labels, "path", "left").withColumn("rule", shape_by_rule())
     .withColumn("fold", F.pmod(F.xxhash64("path"), F.lit(folds)).cast("int")).write.parquet(path))
    data = spark.read.parquet(path)
    number = lambda c: F.array_position(F.array(*map(F.lit, SHAPES)), F.col(c)).cast("double") - 1
    by_rule = data.select(*FEATURES, number("rule").alias("y"), F.lit(RULE_WEIGHT).alias("weight"))
    forest = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), RandomForestClassifier(
        labelCol="y", featuresCol="features", weightCol="weight", numTrees=60, maxDepth=6, seed=seed)])

    def predicted(fold: int, files: DataFrame) -> DataFrame:
        seen = data.where(F.col("label").isin(SHAPES) & (F.col("fold") != fold)).select(
            *FEATURES, number("label").alias("y"), F.lit(1.0).alias("weight"))
        if by_rule.isEmpty():
            return files.select("path", "rule", "label")
        votes = forest.fit(by_rule.unionByName(seen)).transform(files)
        return votes.select("path", F.element_at(F.array(*map(F.lit, SHAPES)), F.col("prediction").cast("int") + 1).alias("shape"), "label")

    out = predicted(-1, data.where("label IS NULL"))
    for fold in range(folds):
        out = out.union(predicted(fold, data.where((F.col("fold") == fold) & F.col("label").isNotNull())))
    done = new_work_dir(spark, "shapes")
    out.write.parquet(done)
    out = spark.read.parquet(done)
    shape_agreement(out.select("path", "shape"), labels.withColumnRenamed("label", "shape")).write.parquet(
        new_work_dir(spark, "shape-agreement"))
    return out.select("path", "shape")


def shape_agreement(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Agreement of predicted shapes with labels, per labeled shape."""
    j = predictions.join(labels.select("path", F.col("shape").alias("label")), "path")
    return j.groupBy("label").agg(F.avg((F.col("shape") == F.col("label")).cast("double")).alias("agreement"),
                                  F.count(F.lit(1)).alias("files"))


def period_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat period of each series file from the spacing of its mean-level crossings.

    A crossing is where the value passes the file's mean with a hysteresis
    of a fifth of a standard deviation, so noise around the mean does not
    count twice.  The period is twice the median spacing between
    consecutive crossings; files that cross fewer than three times have none.
    ``confidence`` is near 1 for even spacings that are long against the time
    between readings, as a wave has, and near 0 for noise.
    """
    r = inputs.file_readings(spark, data_dir)
    level = r.groupBy("path").agg(F.avg("value").alias("mu"), F.stddev_pop("value").alias("sd"))
    w = Window.partitionBy("path").orderBy("line_no")
    band = F.col("sd") * F.lit(0.2)
    side = (F.when(F.col("value") > F.col("mu") + band, 1).when(F.col("value") < F.col("mu") - band, -1))
    s = r.join(level, "path").select("path", "series", "line_no", "ts", side.alias("side")).where(F.col("side").isNotNull())
    s = s.withColumn("prev_side", F.lag("side").over(w))
    crossings = s.where(F.col("prev_side").isNotNull() & (F.col("side") != F.col("prev_side")))
    c = crossings.withColumn("prev_ts", F.lag("ts").over(w)).withColumn(
        "spacing", (micros("ts") - micros("prev_ts")) / F.lit(1e6))
    per = (c.groupBy("path")
           .agg(F.count(F.lit(1)).alias("crossings"), F.percentile_approx("spacing", 0.5).alias("half"),
                F.avg("spacing").alias("mean"), F.stddev_pop("spacing").alias("spread")))
    step = r.groupBy("path").agg(F.first("series").alias("series"), F.count(F.lit(1)).alias("n"),
                                 ((F.max(micros("ts")) - F.min(micros("ts"))) / F.lit(1e6)).alias("seconds"))
    labels = read_table(spark, data_dir, "shape_labels").select("path", F.col("shape").alias("labeled_shape"))
    even = F.greatest(1 - F.try_divide(F.col("spread"), F.col("mean")), F.lit(0.0))
    long = F.greatest(1 - F.try_divide(3 * F.col("seconds"), F.col("half") * F.col("n")), F.lit(0.0))
    known = F.col("crossings") >= 3
    return (step.join(per, "path", "left").join(labels, "path", "left")
            .select("path", "series", "labeled_shape", F.coalesce("crossings", F.lit(0)).alias("crossings"),
                    F.when(known, F.col("half") * 2).alias("period_seconds"),
                    F.coalesce(F.when(known, even * long), F.lit(0.0)).alias("confidence")))


def anomaly_scores(spark: SparkSession, data_dir: str, seconds: int = settings.BUCKET_SECONDS,
                   threshold: float = 3.0) -> DataFrame:
    """Z-score of each live bucket's average against the series' own stored history.

    The baseline per series is the mean and spread of its historical bucket
    averages (stored readings, latest write per key); each bucket of the
    topic readings is scored against it.  History from the topic's own time
    on doesn't count.  The spread is taken as one unit at least, so that a
    jump of a series that was constant scores high.  Series without history
    are marked ``no_history`` and have no score.
    """
    first, _ = inputs.arrival_range(spark, data_dir, seconds)
    hist = stats.bucket_stats(inputs.store_latest(spark, data_dir), seconds)
    if first is not None:
        hist = hist.where(F.col("bucket") < first)
    base = (hist.withColumn("avg", F.col("sum_value") / F.col("n"))
            .groupBy("series").agg(F.avg("avg").alias("baseline_mean"), F.stddev_pop("avg").alias("baseline_std"),
                                   F.count(F.lit(1)).alias("baseline_buckets")))
    live = stats.bucket_stats(inputs.readings(spark, data_dir), seconds).withColumn(
        "avg_value", F.col("sum_value") / F.col("n"))
    z = (F.col("avg_value") - F.col("baseline_mean")) / F.greatest(F.col("baseline_std"), F.lit(1.0))
    return (live.join(base, "series", "left")
            .select("series", "bucket", "n", "avg_value", "baseline_mean", "baseline_std", "baseline_buckets",
                    z.alias("z_score"), F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False)).alias("anomalous"),
                    F.col("baseline_mean").isNull().alias("no_history")))


def series_forecast(spark: SparkSession, data_dir: str, seconds: int = settings.BUCKET_SECONDS,
                    half_life: int = 120) -> DataFrame:
    """Forecast of each configured window's next statistics, from all the history of its series.

    History is the stored readings and the topic's, one for each instant, up
    to the last arrival, so clocks that run ahead don't move the present.  The
    forecast average follows a least-squares line over the series' buckets in
    which weights halve every ``half_life`` buckets; minimum and maximum keep
    their usual distance from the average, which grows with the window as the
    series moves.  ``alert_expected`` tells whether the row's own rule would
    then alert; it is null for rules other than the built-in ones.
    """
    cfg = inputs.config(spark, data_dir)
    _, now = inputs.arrival_range(spark, data_dir, seconds)
    both = inputs.store_latest(spark, data_dir).select("series", "ts", "value").union(
        inputs.readings(spark, data_dir).select("series", "ts", "value"))
    both = both.join(cfg.select("series").distinct(), "series", "left_semi").groupBy("series", "ts").agg(F.max("value").alias("value"))
    b = stats.bucket_stats(both, seconds)
    if now is not None:
        b = b.where(F.col("bucket") <= now)
    last = b.groupBy("series").agg(F.max("bucket").alias("last_bucket"))
    b = b.join(last, "series").withColumn("x", (F.col("bucket") - F.col("last_bucket") - 1).cast("double"))
    w, x, y = F.pow(F.lit(0.5), -F.col("x") / half_life), F.col("x"), F.try_divide(F.col("sum_value"), F.col("n"))
    fit = b.where(y.isNotNull()).groupBy("series", "last_bucket").agg(
        F.count(F.lit(1)).alias("buckets_used"), F.sum(w).alias("w"), F.sum(w * x).alias("wx"), F.sum(w * x * x).alias("wxx"),
        F.sum(w * y).alias("wy"), F.sum(w * x * y).alias("wxy"), (F.sum(w * (F.col("max_value") - y)) / F.sum(w)).alias("up"),
        (F.sum(w * (y - F.col("min_value"))) / F.sum(w)).alias("down"))
    slope = F.coalesce(F.try_divide(F.col("w") * F.col("wxy") - F.col("wx") * F.col("wy"),
                                    F.col("w") * F.col("wxx") - F.col("wx") * F.col("wx")), F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("next", F.try_divide(F.col("wy") - F.col("slope") * F.col("wx"), F.col("w")))
    # a window of N buckets reaches N - 1 buckets back from the next one
    back = F.col("slope") * (F.col("window_size") - 1)
    out = cfg.join(fit, "series", "left").select(
        "line_no", "series", "window_size", "rule", "last_bucket", (F.col("last_bucket") + 1).alias("forecast_bucket"), "buckets_used",
        (F.col("next") - back / 2).alias("forecast_avg"),
        (F.col("next") + F.col("up") + F.greatest(-back, F.lit(0.0))).alias("forecast_max"),
        (F.col("next") - F.col("down") - F.greatest(back, F.lit(0.0))).alias("forecast_min"))
    return out.withColumn("alert_expected", F.when(
        F.col("rule").isin("range", "seriesA_alert"), F.col("forecast_max") - F.col("forecast_min") > settings.RANGE_THRESHOLD).when(
        F.col("rule").isin("low_avg", "seriesB_alert"), F.col("forecast_avg") < settings.LOW_AVG_THRESHOLD))
