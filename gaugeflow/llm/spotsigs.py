"""Document fingerprints from spot signatures: what follows the common words of running text.

Each anchor, a common function word, starts a chain with the next content
words after it.  The set of chains is a text's fingerprint; boilerplate and
lists have few anchors and hardly weigh.  Fingerprints are compared by their
Jaccard similarity, which two sets can only reach if their sizes are close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.work import given

#: Common function words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be but by for from has have he in is it its not of on or she that the their they this to was we were
which will with you
aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit nach
nicht noch oder sich sie sind und von vor war wie wird zu zum zur
au aux avec ce cette dans de du elle en est et il ils je la le les leur mais ne ou par pas plus pour que qui sa se ses son
sont sur un une
al como con del el ella era esta este fue ha las lo los más muy no nos para pero por se si sin sobre su sus también y ya
""".split()
CHAIN = 2
REACH = 6


def spots(text: Column) -> Column:
    """The sorted set of a text's chains, as hashes of 32 bits.

    A chain is an anchor and up to CHAIN content words among the REACH words
    after it.  A text without any has one hash of its whole word sequence, so
    that equal texts, and only these, stay alike.
    """
    # even hashes are anchors, odd ones content words
    marked = F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.when(
        w.isin(ANCHORS), F.hash(w).bitwiseAND(F.lit(-2))).when(w != "", F.hash(w).bitwiseOR(F.lit(1))))
    content = lambda w: w.bitwiseAND(F.lit(1)) == 1
    chain = lambda t, i: F.slice(F.filter(F.slice(t, i + 2, REACH), content), 1, CHAIN)
    chains = lambda t: F.filter(F.transform(t, lambda w, i: F.when(~content(w), F.hash(w, chain(t, i)))), lambda h: h.isNotNull())
    return given(marked, lambda t: given(chains(t), lambda found: F.when(F.size(found) > 0, F.array_sort(
        F.array_distinct(found))).otherwise(F.array(F.hash(t)))))


def as_text(chains: Column) -> Column:
    """A fingerprint as a string: eight hex digits for each chain."""
    return F.lower(F.array_join(F.transform(chains, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two sets of chains; 0 if their sizes alone keep it under ``least``."""
    both = F.size(F.array_intersect(a, b))
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    return F.when(small < large * least, F.lit(0.0)).otherwise(both / (small + large - both))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next``, a struct of ``columns`` of the row that follows by doc_id; the first follows the last.

    Rows are dealt to blocks of neighbouring ids, as many as the session has
    shuffle partitions, so no task sorts them all; a block's last row takes the
    first row of the block after it.
    """
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)] or [0.5], 10_000)).first()[0] or []
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<long>")
    dealt = docs.withColumn("block", F.size(F.filter(bounds, lambda c: c <= F.coalesce("doc_id", F.lit(-(2**63))))))
    own = F.struct("doc_id", *columns)
    heads = dealt.groupBy("block").agg(F.min(own).alias("head"))
    order = Window.orderBy("block")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("block", F.coalesce(F.lead("head").over(order), F.first("head").over(everything)).alias("head"))
    inside = Window.partitionBy("block").orderBy("doc_id", *columns)
    return dealt.withColumn("next", F.lead(own).over(inside)).join(heads, "block").withColumn(
        "next", F.coalesce("next", "head")).drop("block", "head")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edit replaces the last quarter of a text by the start of the next
    document's.  Only doc_id and text are read; a null text counts as empty.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next, the likeness to the next document's text.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = with_next(texts.withColumn("chains", spots(F.col("text"))), ["text", "chains"])
    n = F.char_length("text")
    cut = F.floor(n / 4).cast("int")
    edited = texts.select("doc_id", n.cast("long").alias("n_chars"), "chains", F.col("next.chains").alias("next_chains"),
                          F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next.text", F.lit(1), cut)).alias("edited"))
    edited = edited.withColumn("edited_chains", spots(F.col("edited")))
    return edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("chains")).alias("fingerprint"),
                         as_text(F.col("edited_chains")).alias("edited_fingerprint"),
                         likeness(F.col("chains"), F.col("edited_chains")).alias("near_edited"),
                         likeness(F.col("chains"), F.col("next_chains")).alias("near_next"))


def near_pairs(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs (a, b, likeness) of documents, a < b, whose fingerprints are alike by ``least`` or more.

    Documents with equal fingerprints are one point, named by the smallest id;
    ``b`` and ``a`` are such representatives.  Sets are partitioned by length
    so that only neighbouring partitions can hold partners, and each is
    indexed under its first chains in an order that puts rare ones first: of
    two sets alike enough, one of these is common to both.
    """
    import math

    sets = docs.where("doc_id IS NOT NULL").select("doc_id", spots(F.coalesce(docs["text"], F.lit(""))).alias("chains"))
    sets = sets.groupBy("chains").agg(F.min("doc_id").alias("id")).withColumn("n", F.size("chains"))
    seen = sets.select(F.explode("chains").alias("chain")).groupBy("chain").agg(F.count("*").alias("seen"))
    ranked = (sets.select("id", "n", F.explode("chains").alias("chain")).join(seen, "chain").groupBy("id", "n")
              .agg(F.array_sort(F.collect_list(F.struct("seen", "chain"))).alias("rare")))
    prefix = F.col("n") - F.ceil(F.col("n") * least).cast("int") + 1
    length = F.floor(F.log("n") / -math.log(least)).cast("int")
    index = ranked.select("id", "n", length.alias("part"), F.explode(F.slice("rare", F.lit(1), prefix)).alias("r")).select(
        "id", "n", "part", F.col("r.chain").alias("chain"))
    other = index.select(F.col("id").alias("id2"), F.col("n").alias("n2"), "chain",
                         F.explode(F.array(F.col("part") - 1, F.col("part"), F.col("part") + 1)).alias("part"))
    met = index.join(other, ["part", "chain"]).where((F.col("id") < F.col("id2")) & (F.least("n", "n2") >= least * F.greatest("n", "n2")))
    a, b = (sets.select(F.col("id").alias(k), F.col("chains").alias(f"chains_{k}")) for k in "ab")
    return (met.select(F.col("id").alias("a"), F.col("id2").alias("b")).distinct().join(a, "a").join(b, "b")
            .select("a", "b", likeness(F.col("chains_a"), F.col("chains_b"), least).alias("likeness")).where(F.col("likeness") >= least))
