"""Approximate aggregates that stay small however much data flows in.

* Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``),
  which are exact while a sketch holds few items and mergeable across
  tasks and stream triggers.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary).
* Quantiles that are merged again later, as from hours to years, use KLL
  sketches, whose rank error does not grow with the number of merges.
* Heavy hitters use a frequent-items sketch (``approx_top_k``), which keeps a
  bounded number of items and counts however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# DataSketches HLL log2 of the register count: 2^14 registers give a relative
# standard error near 0.8%.
HLL_LG_K = 14

# KLL size: the rank error stays under 0.3 % in 99 of 100 sketches, and under 1 % in all.
# A sketch of fewer values is exact.
KLL_K = 1600


def value_sketch(col: str, k: int = KLL_K) -> Column:
    """Mergeable KLL sketch (binary) of a long column's values."""
    return F.kll_sketch_agg_bigint(F.col(col), k)


def merge_value_sketches(col: str, k: int = KLL_K) -> Column:
    """One KLL sketch for all values that the sketches in ``col`` stand for."""
    return F.kll_merge_agg_bigint(F.col(col), k)


def sketch_quantile(sketch: Column, share: float) -> Column:
    """The value in a KLL sketch that about ``share`` of the values don't exceed."""
    return F.kll_sketch_get_quantile_bigint(sketch, F.lit(float(share)))


def distinct_sketch(col: str, lg_k: int = HLL_LG_K) -> Column:
    """Mergeable HLL sketch (binary) of the distinct values of ``col``."""
    return F.hll_sketch_agg(F.col(col), lg_k)


def sketch_estimate(sketch: Column) -> Column:
    """Distinct-count estimate of an HLL sketch, as a double."""
    return F.hll_sketch_estimate(sketch).cast("double")


def merge_sketches(col: str, lg_k: int = HLL_LG_K) -> Column:
    """Union of HLL sketches in ``col`` (for merging per-task or per-trigger sketches)."""
    return F.hll_union_agg(F.col(col), True)


def heavy_hitters(df: DataFrame, item: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Items holding at least ``support`` of the rows, with an estimated count.

    One aggregate counts the rows and keeps a frequent-items sketch of bounded
    size, whose estimates are off by at most ``error`` of the rows.  Items
    estimated within that error of the support, or over it, are reported.
    """
    top = F.expr(f"approx_top_k(`{item}`, {int(2 / support)}, {int(4 / error)})")
    found = df.where(F.col(item).isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= (support - error) * F.col("total"))
            .select(F.col("t.item").alias(item), F.col("t.count").cast("double").alias("est_n")))
