"""Shared pieces of the corpus operators: intermediate tables, document folds and connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.sources.workdir import new_work_dir

#: White space that separates words; Python's ``bytes.split()`` cuts at the same six bytes.
BLANKS = r"[\x20\x09-\x0D]+"


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read instead of a
    recomputation, and gives the planner the table's true size for its choice
    of joins.  The folder stays until the checkpoint folder is cleaned.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def given(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of ``value``, which is computed once however often ``result`` uses it."""
    return F.transform(F.array(value), result)[0]


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of an undirected graph given by its edges.

    Returns (node, component), the component being the smallest node in it,
    for every node that has an edge.  Each round replaces every edge by edges
    to the smallest neighbour, from both ends (large-star, then small-star),
    which keeps the number of edges bounded by the input's and ends after a
    number of rounds that grows with the logarithm of the longest path.
    Edges with a null end are ignored; loops and repeats change nothing.
    """
    edges = settle(edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u != v")
                   .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where("u != v").distinct())
        edges = settle(small, "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
