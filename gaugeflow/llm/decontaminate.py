"""Find benchmark items in documents by SimHash fingerprints of windows as long as the items.

A window can only be similar to an item if they share a shingle, so windows
are laid where a shingle of some item occurs, each with the item's length and
offset.  Their fingerprints meet the items' in a multi-index of four blocks:
two fingerprints within RADIUS bits differ in at most RADIUS // 4 bits in one
block, and every item is indexed under all values that close.  A weighted
Jaccard similarity of the shingles, repeats counted, then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.work import given, settle

#: Of windows with a similarity of just 0.8, one in a thousand differs from its item in more bits.
RADIUS = 19
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(tokens: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words in order, repeats included; of the whole sequence if it is shorter."""
    runs = lambda h: F.slice(F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, size)])),
                             F.lit(1), F.size(h) - size + 1)
    return given(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) >= size, runs(h)).when(
        F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<long>")))


def simhash(hashes: Column) -> Column:
    """64 bits, each set if it is set in over half of the hashes."""
    def add(bits: Column, place: Column) -> Column:
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), place)
        return F.when(2 * F.size(F.filter(hashes, lambda h: h.bitwiseAND(mask) != 0)) > F.size(hashes),
                      bits.bitwiseOR(mask)).otherwise(bits)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add)


def block(bits: Column, k: int) -> Column:
    return F.shiftrightunsigned(bits, k * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two lists of shingles in which each weighs as often as it comes."""
    count = lambda x, of: F.size(F.filter(of, lambda y: y == x))
    both = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(count(x, a), count(x, b)))
    return both / (F.size(a) + F.size(b) - both)


def close_fingerprints(windows: DataFrame, items: DataFrame) -> DataFrame:
    """All pairs (window, item) of the columns ``fingerprint`` of both tables that differ in RADIUS bits or fewer."""
    near = F.filter(F.sequence(F.lit(0).cast("long"), F.lit((1 << BLOCK_BITS) - 1).cast("long")),
                    lambda m: F.bit_count(m) <= RADIUS // BLOCKS)
    blocks = lambda: F.explode(F.array(*[F.struct(F.lit(k).alias("k"), block(F.col("fingerprint"), k).alias("value"))
                                         for k in range(BLOCKS)]))
    index = (items.select(F.col("fingerprint")).distinct().select("fingerprint", blocks().alias("b"))
             .select(F.col("fingerprint").alias("item"), "b.k", "b.value", F.explode(near).alias("flips"))
             .select("item", "k", F.col("value").bitwiseXOR(F.col("flips")).alias("value")))
    probes = windows.select("fingerprint").distinct().select(F.col("fingerprint").alias("window"), blocks().alias("b")).select(
        "window", "b.k", "b.value")
    return probes.hint("merge").join(index, ["k", "value"]).where(
        F.bit_count(F.col("window").bitwiseXOR(F.col("item"))) <= RADIUS).select("window", "item").distinct()


def find_items(docs: DataFrame, items: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, similarity, first_word and n_words of the closest window.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns
    are not read.  Case and everything but letters and digits are ignored.
    An item with fewer words than a shingle is found only as a whole text.
    Null and empty texts hold nothing; rows without an id are left out; rows
    that share an id count as one document, items that share a text are all
    reported.
    """
    items = settle(items.where("item_id IS NOT NULL").select("item_id", words(items["text"]).alias("w")).where("size(w) > 0")
                   .select("item_id", F.size("w").alias("n_words"), shingles(F.col("w"), shingle).alias("shingles")), "items")
    items = items.withColumn("fingerprint", simhash(F.col("shingles")))
    marks = items.select("n_words", F.posexplode("shingles").alias("offset", "hash")).distinct()
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    listed = shingles(words(F.col("text")), shingle)
    hits = texts.select("doc_id", F.posexplode(listed).alias("at", "hash")).join(marks, "hash")
    first = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    places = settle(hits.select("doc_id", first.alias("first"), (F.col("n_words") + F.least(F.col("at") - F.col("offset"), F.lit(0)))
                                .alias("length")).groupBy("doc_id").agg(F.collect_set(F.struct("first", "length")).alias("places")),
                    "places")
    cut = F.transform("places", lambda p: F.struct(p["first"].alias("first"), F.slice(
        F.col("s"), p["first"] + 1, F.greatest(p["length"] - shingle + 1, F.lit(1))).alias("shingles")))
    windows = settle(texts.join(places, "doc_id").select("doc_id", "places", listed.alias("s"))
                     .select("doc_id", F.explode(cut).alias("window")).select("doc_id", "window.*")
                     .withColumn("fingerprint", simhash(F.col("shingles"))), "windows")
    close = close_fingerprints(windows, items)
    matched = (windows.alias("d").join(close, F.col("d.fingerprint") == F.col("window"))
               .join(items.alias("i"), F.col("i.fingerprint") == F.col("item"))
               .select("doc_id", "item_id", "first", (F.size("d.shingles") + shingle - 1).alias("n_words"),
                       similarity(F.col("d.shingles"), F.col("i.shingles")).alias("similarity")).where(F.col("similarity") >= least))
    best = F.max(F.struct("similarity", -F.col("first"), "n_words")).alias("best")
    return matched.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("first_word"), "best.n_words")


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; rows without an id stay."""
    found = find_items(docs, items, shingle, least).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
