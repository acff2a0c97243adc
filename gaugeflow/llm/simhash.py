"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A 64-bit fingerprint is cut into so few segments that two fingerprints within
the distance have one segment that differs in one bit at most.  Each segment
is indexed under its variants with one bit deleted, so an equality join on the
variants finds every such pair, and the whole fingerprints are compared.
Copies share a fingerprint and are one point from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.work import components, settle


def fingerprint_of(text: str, shingle: int = 3) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's word shingles, repeats included.

    A text with fewer words than a shingle counts as one shingle; one without
    words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    total, n = np.zeros(64, np.int64), 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), ">u8")
    for i in range(0, len(hashes), 100_000):
        part = hashes[i:i + 100_000]
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        n += len(part)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a signed long; null counts as a text without words."""
    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint_of(t, shingle) for t in batch.fillna("")], dtype="int64")

    return compute(text)


def near_pairs(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """All pairs a < b of different values in column ``fingerprint`` that differ in ``distance`` bits or fewer.

    A pair whose segments are equal meets under every variant of them; it is
    taken from the first variant only.
    """
    segments = distance // 2 + 1
    width = -(-64 // segments)
    rows = []
    for s in range(segments):
        bits = range(s * width, min(64, (s + 1) * width))
        of = sum(1 << b for b in bits)
        # the deleted bit's place, the segment without it, and the bit itself
        rows += [F.struct(F.lit(b).alias("place"), F.col("fingerprint").bitwiseAND(F.lit(_signed(of & ~(1 << b)))).alias("rest"),
                          F.lit(_signed(of)).alias("segment"), F.lit(b == bits[0]).alias("first")) for b in bits]
    index = fingerprints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*rows)).alias("v")).select(
        "fingerprint", "v.*")
    # the index has many rows for each point, which the planner doesn't foresee: it must not be broadcast
    a, b = index.hint("merge").alias("a"), index.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    return a.join(b, (F.col("a.place") == F.col("b.place")) & (F.col("a.rest") == F.col("b.rest"))
                  & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.bit_count(differ) <= distance)
                  & (F.col("a.first") | (differ.bitwiseAND(F.col("a.segment")) != 0))
                  ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """The rows of ``near_duplicates`` with ``component``, which tells groups apart even if they have an id in common."""
    marked = settle(docs.where("doc_id IS NOT NULL").select("doc_id", fingerprint(docs["text"], shingle).alias("fingerprint")),
                    "fingerprints")
    points = settle(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "fingerprints")
    linked = components(near_pairs(points, distance), "a", "b")
    group = F.coalesce("component", "fingerprint")
    points = points.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "smallest", group.alias("component"))
    smallest = points.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = settle(points.join(smallest, "component").select("fingerprint", "component", "component_id"), "fingerprints")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row for each document: doc_id, fingerprint (long) and component_id, the smallest id linked to it.

    Documents link when their fingerprints differ in ``distance`` bits or
    fewer, and through each other.  Only doc_id and text are read.  Null and
    empty texts have fingerprint zero and link like any other; rows without an
    id are left out; rows that share an id each get a row, all in components
    of their own texts.
    """
    return grouped(docs, shingle, distance).drop("component")


def keep_one(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with all its columns.

    Rows without an id can't be compared and stay.  Rows that share an id are
    told apart by their texts: each group keeps one row of its own.
    """
    groups = grouped(docs, shingle, distance)
    rest = groups.where("doc_id != component_id").select("doc_id")
    repeated = settle(groups.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated")
    single = docs.join(rest, "doc_id", "left_anti").join(repeated, "doc_id", "left_anti").select(docs.columns)
    first = groups.where("doc_id = component_id").join(repeated, "doc_id", "left_semi").select(
        F.col("doc_id").alias("id"), F.col("fingerprint").alias("print"), "component").distinct()
    rows = docs.join(repeated, "doc_id", "left_semi").select(
        F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), fingerprint(F.col("text"), shingle).alias("print"))
    return single.union(rows.join(first, ["id", "print"]).dropDuplicates(["component"]).select("row.*"))
