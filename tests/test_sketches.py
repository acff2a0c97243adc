import random

from pyspark.sql import functions as F

from gaugeflow.operators import sketches


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(9)
    items = ["hot"] * 3000 + ["warm%d" % i for i in range(5) for _ in range(150)] + \
        ["tail%d" % rnd.randint(0, 3000) for _ in range(6000)]
    rnd.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "series STRING").repartition(6)
    n = len(items)
    exact = {}
    for x in items:
        exact[x] = exact.get(x, 0) + 1
    got = {r.series: r.est_n for r in sketches.heavy_hitters(df, "series", 0.01, 0.001).collect()}
    for s, c in exact.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.005 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - exact[s]) <= 0.005 * n


def test_distinct_sketch_exact_for_small_counts(spark):
    rows = [(m, "s%d" % i) for m in range(20) for i in range(m % 10)]
    df = spark.createDataFrame(rows, "minute INT, series STRING")
    out = df.groupBy("minute").agg(sketches.distinct_sketch("series").alias("sk")).select(
        "minute", sketches.sketch_estimate(F.col("sk")).alias("est")).collect()
    assert all(r.est == r.minute % 10 for r in out)
