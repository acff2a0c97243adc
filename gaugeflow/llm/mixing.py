"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the output over
its share of the input.  A document is repeated as often as a Poisson
distribution with that mean says, read off at a number between 0 and 1 that a
seeded hash of the document gives, so a rerun or a recomputed task repeats the
same documents.  The copies are then shuffled over the whole output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.work import settle


def tempered_weights(docs: DataFrame, exponent: float = 0.7) -> DataFrame:
    """(source, weight) with weights that are the sources' characters to the power ``exponent``.

    Below 1 this lifts small sources over their natural share.
    """
    return docs.groupBy("source").agg(F.sum(F.coalesce(F.char_length("text"), F.lit(0))).alias("n")).select(
        "source", F.pow(F.col("n").cast("double"), F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """(source, rate): how often a document of each source is repeated on average.

    Shares are of characters; the output has ``epochs`` times the input's.
    Sources without a weight, with one that isn't above zero or without any
    characters have rate 0, but a source of empty texts alone keeps them once.
    A null source is a source like others.
    """
    size = docs.groupBy("source").agg(F.sum(F.coalesce(F.char_length("text"), F.lit(0))).alias("n"))
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    both = size.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left").select(
        "s.source", "n", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    total = both.agg(F.sum("n").alias("all_n"), F.sum(F.when(F.col("n") > 0, F.col("weight"))).alias("all_weight"))
    rate = F.col("weight") / F.col("all_weight") * F.col("all_n") / F.col("n") * epochs
    return both.crossJoin(total).select("source", F.when(F.col("n") == 0, F.lit(1.0)).otherwise(
        F.coalesce(F.when(F.col("all_weight") > 0, rate), F.lit(0.0))).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The cumulative probabilities of 0, 1, 2, ... under a Poisson distribution, up to where they reach 1.

    Terms are added up as logarithms, which don't underflow at high rates.
    """
    most = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def step(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), most), start, step, lambda s: s["steps"])).otherwise(
        F.array(F.lit(1.0)))


def mix(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 7) -> DataFrame:
    """``docs`` repeated to the target weights and shuffled; the columns stay as they are, and ``copy`` numbers the repeats.

    ``docs`` needs doc_id, text and source.  Null ids and texts are drawn like
    others; rows alike in id and text are repeated alike.  An input column
    named copy is replaced.
    """
    steps = settle(repetition_rates(docs, weights, epochs).select(
        F.col("source").alias("source_"), poisson_steps(F.col("rate")).alias("steps_")), "rates")
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)
    columns = [c for c in docs.columns if c.lower() != "copy"]
    rows = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), docs["source"].alias("source"), drawn.alias("drawn"))
    copies = (rows.join(steps, F.col("source").eqNullSafe(F.col("source_")))
              .withColumn("times", F.size(F.filter("steps_", lambda s: s <= F.col("drawn"))))
              .where("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy")))
    place = F.xxhash64(F.lit(seed + 1), "row.doc_id", "row.source", "copy")
    return (copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row.*", "copy"))
