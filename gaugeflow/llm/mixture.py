"""Language-model scores by logistic mixing of hashed-context bit predictors.

A text is a string of tokens: its words in lower case, and an end.  The model
spells a token byte by byte, and each byte as a few binary decisions along a
Huffman tree of the corpus's bytes.  For every decision, the two, three and
five bytes before it each give a prediction, from how often the corpus went on
which way after them.  The predictions are added up as log odds, under weights
that are gated by which of the longer contexts are known.  Weights are learned
online while the corpus's words stream by: each block is predicted first, then
the weights move towards what would have predicted it best.

A word's own share of the corpus then refines its spelled probability.  Shares
differ by language and subject, so frequent words also have one for the text
after each of a few very common words.  All of these predict a document side by
side, and with every token the weights move to those that predict it well.

Contexts begin with the word, so equal words have equal probabilities.  Each
different word of the corpus is spelled once, however often it occurs.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.work import settle

#: Bytes of context and bits of its hash, for each predictor.
CONTEXTS = ((2, 12), (3, 15), (5, 15))
OFFSETS = np.cumsum([0] + [256 << bits for _, bits in CONTEXTS])
SLOTS = int(OFFSETS[-1])
PACK = 20
#: Tasks that learn from the words, whatever the corpus's size; each returns at most SLOTS counts.
LEARNERS = 24
#: Words looked at together.
BATCH = 5_000
#: Log odds are kept as signed bytes, in steps of 1 / SCALE.
SCALE = 14.0
#: First weights: a row for each number of known longer contexts, a column for each context.
START = np.array([[1.0, 0.5, 0.5], [0.35, 0.75, 0.5], [0.15, 0.35, 0.65]])
#: A word found in one of this many tokens or more is frequent; there can be no more such words than that.
FREQUENT = 200_000
#: Very common words after which the frequent words have shares of their own.
GUIDES = 16
#: Tokens that a word's overall share counts for beside its share after a guide.
TRUST = 1000
END = b""


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, and the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def spelling(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """All bytes of the words, each word closed by a space; the word of each byte; for each predictor, its context's first slot."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    size = np.array([len(w) + 1 for w in words])
    word = np.repeat(np.arange(len(words)), size)
    place = np.arange(len(data)) - (np.cumsum(size) - size)[word]
    slots, key = [], np.zeros(len(data), np.uint64)
    for back in range(1, CONTEXTS[-1][0] + 1):
        before = np.zeros(len(data), np.uint64)
        before[back:] = data[:-back]
        key = key << np.uint64(8) | np.where(place >= back, before, np.uint64(0))
        for (order, bits), offset in zip(CONTEXTS, OFFSETS):
            if order == back:
                row = (key + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)
                slots.append((row.astype(np.int64) << 8) + offset)
    return data, word, slots


def huffman(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tree of a Huffman code for 256 bytes: decisions of each byte, its nodes and its branches, in order."""
    heap = [(int(n) + 1, i, [i]) for i, n in enumerate(counts)]
    paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
    heapq.heapify(heap)
    for node in range(255):
        (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        for branch, leaves in enumerate((left, right)):
            for leaf in leaves:
                paths[leaf].append((node, branch))
        heapq.heappush(heap, (a + b, 256 + node, left + right))
    size = np.array([len(p) for p in paths])
    flat = np.array([step for p in paths for step in reversed(p)])
    return size, flat[:, 0].astype(np.int32), flat[:, 1].astype(np.float32)


def odds_of(counts: np.ndarray, sizes: np.ndarray, nodes: np.ndarray, branches: np.ndarray) -> np.ndarray:
    """Log odds of all decisions of some contexts, from how often each byte followed (contexts by 256)."""
    right, left = np.zeros((256, 256), np.float32), np.zeros((256, 256), np.float32)
    leaf = np.repeat(np.arange(256), sizes)
    right[leaf, nodes], left[leaf, nodes] = branches, 1 - branches
    return np.clip(np.rint(SCALE * np.log((counts @ right + 0.4) / (counts @ left + 0.4))), -127, 127).astype(np.int8)


@dataclass
class WordModel:
    """``odds`` has the log odds of every context's decisions, SCALE steps to one; the rest is the Huffman tree."""

    odds: np.ndarray
    sizes: np.ndarray
    nodes: np.ndarray
    branches: np.ndarray
    weights: np.ndarray

    def decisions(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The word, the branch taken, the gate and the predictions of every decision."""
        data, word, slots = spelling(words)
        size = self.sizes[data]
        ends = np.cumsum(size)
        step = np.arange(ends[-1]) + np.repeat((np.cumsum(self.sizes) - self.sizes)[data] - ends + size, size)
        x = np.stack([self.odds[np.repeat(s, size) + self.nodes[step]] for s in slots]) / SCALE
        return np.repeat(word, size), self.branches[step], (x[1] != 0).astype(int) + (x[2] != 0), x

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Common logarithm of each word's probability."""
        word, branch, gate, x = self.decisions(words)
        odds = (self.weights[gate].T * x).sum(0)
        return np.bincount(word, -np.logaddexp(0, np.where(branch > 0, -odds, odds)), len(words)) / np.log(10)

    def refine(self, words: list[bytes], counts: np.ndarray) -> None:
        """Move the weights by a damped Newton step towards what predicts these words best, each as often as it counts."""
        word, branch, gate, x = self.decisions(words)
        p = 1 / (1 + np.exp(-np.clip((self.weights[gate].T * x).sum(0), -30, 30)))
        heavy = counts[word] / max(counts.sum(), 1)
        for g in range(len(self.weights)):
            at = gate == g
            slope = x[:, at] @ ((branch - p) * heavy)[at]
            curve = (x[:, at] * (p * (1 - p) * heavy)[at]) @ x[:, at].T
            self.weights[g] += 0.2 * np.linalg.solve(curve + 0.01 * np.eye(len(CONTEXTS)), slope)


def vocabulary(docs: DataFrame, learn: str) -> DataFrame:
    """(word, hash, n): every token of the documents, and how often it is in those for which ``learn`` holds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text, learned in zip(batch.column("text"), batch.column("learned").to_pylist()):
                words = tokens(text.as_py())
                found.update(words) if learned else found.update(dict.fromkeys(words, 0))
                if len(found) > 200_000:
                    yield rows(found)
                    found.clear()
        yield rows(found)

    def rows(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select("text", F.expr(learn).alias("learned")).mapInArrow(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def train(words: DataFrame) -> WordModel:
    """Learn the model from the counted words of ``vocabulary``, all of them."""
    words = words.where("n > 0").select("word", "n").repartition(LEARNERS)

    def follow(context: int) -> DataFrame:
        """How often each byte followed in one predictor's contexts, which bounds what a task holds to that table."""
        start, end = OFFSETS[context:context + 2]

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(end - start, np.int64)
            for batch in batches:
                data, word, slots = spelling(batch.column("word").to_pylist())
                np.add.at(total, slots[context] - start + data, batch.column("n").to_numpy()[word])
            at = np.flatnonzero(total)
            for i in range(0, len(at), 100_000):
                part = at[i:i + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(part + start, pa.int32()), pa.array(total[part])], ["slot", "n"])

        return words.mapInArrow(count, "slot int, n long")

    followed = reduce(DataFrame.union, map(follow, range(len(CONTEXTS))))
    counts = settle(followed.groupBy("slot").agg(F.sum("n").alias("n")), "contexts")
    used = counts.where(F.col("slot") < int(OFFSETS[1])).groupBy((F.col("slot") % 256).alias("byte")).agg(F.sum("n").alias("n")).toPandas()
    tree = huffman(np.bincount(used["byte"], used["n"], 256))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        dense = np.zeros(1 << PACK, np.float32)
        dense[table.column("slot").to_numpy() & ((1 << PACK) - 1)] = table.column("n").to_numpy()
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "odds": [odds_of(dense.reshape(-1, 256), *tree).tobytes()]})

    odds = np.zeros(-(-SLOTS >> PACK) << PACK, np.int8)
    for part, packed in counts.groupBy(F.shiftright("slot", PACK).alias("part")).applyInArrow(pack, "part int, odds binary").collect():
        odds[part << PACK:(part + 1) << PACK] = np.frombuffer(packed, np.int8)
    model = WordModel(odds, *tree, START.copy())

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = WordModel(model.odds, *tree, START.copy()), 0
        for batch in batches:
            listed, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            for i in range(0, len(listed), BATCH):
                own.refine(listed[i:i + BATCH], n[i:i + BATCH])
            seen += int(n.sum())
        yield pa.RecordBatch.from_arrays([pa.array([own.weights.ravel().tolist()]), pa.array([seen])], ["weights", "seen"])

    learned = words.mapInArrow(mix, "weights array<double>, seen long").where("seen > 0").toPandas()
    if len(learned):
        model.weights = np.average(np.stack(learned["weights"]), 0, learned["seen"]).reshape(START.shape)
    return model


def look_up(words: list[bytes], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes and their places in the sorted ``keys``, -1 for a word that isn't there."""
    word = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)
    if not len(keys):
        return word, np.full(len(word), -1)
    at = np.minimum(np.searchsorted(keys, word), len(keys) - 1)
    return word, np.where(keys[at] == word, at, -1)


def guided_shares(docs: DataFrame, keys: np.ndarray, n: np.ndarray, overall: np.ndarray) -> np.ndarray:
    """Common logarithms of the frequent words' shares after each guide, and before the first one (words by guides).

    ``keys``, ``n`` and ``overall`` are the frequent words' hashes, counts and
    logarithms of their overall shares, which add up to as much as the shares
    after a guide.  Each task counts in one array of fixed size.
    """
    guide = np.full(len(keys) + 1, -1)
    common = np.argsort(-n, kind="stable")[:GUIDES]
    guide[common] = np.arange(len(common))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((GUIDES + 1) * len(keys), np.int64)
        for batch in batches:
            for text in batch.column("text"):
                at = look_up(tokens(text.as_py()), keys)[1]
                own = guide[at]
                last = np.r_[-1, np.maximum.accumulate(np.where(own >= 0, np.arange(len(own)), -1))[:-1]]
                after = np.where(last >= 0, own[last], GUIDES)
                np.add.at(found, (at * (GUIDES + 1) + after)[at >= 0], 1)
        used = np.flatnonzero(found)
        for i in range(0, len(used), 100_000):
            part = used[i:i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(found[part])], ["slot", "n"])

    counted = docs.select("text").mapInArrow(follow, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((GUIDES + 1) * len(keys))
    counts[counted["slot"]] = counted["n"]
    counts, share = counts.reshape(-1, GUIDES + 1), 10.0 ** overall[:, None]
    whole = share.sum()
    return np.log10((counts * whole + TRUST * share) / (counts.sum(0) + TRUST)).astype(np.float32)


def score(docs: DataFrame, learn: str = "true") -> DataFrame:
    """Log probabilities of whole texts: one row for each doc_id.

    ``learn`` is a condition on the columns of ``docs`` that says which rows to
    learn from.  Returns doc_id, n_tokens, n_known (tokens that were learned),
    train_tokens, base_score (of single words, each counted once more than
    found), score (of the model), both common logarithms.
    Null texts count as empty and consist of the end.  The values of rows that
    share an id are added up.
    """
    found = settle(vocabulary(docs, learn), "words")
    total, different = found.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = train(found)

    @F.pandas_udf("double")
    def spelled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            listed = batch.tolist()
            yield pd.Series(np.concatenate([model.log_probabilities(listed[i:i + BATCH]) for i in range(0, len(listed), BATCH)] or [[]]))

    @F.pandas_udf("long")
    def hashed(batch: pd.Series) -> pd.Series:
        return pd.Series(np.array([xxhash.xxh3_64_intdigest(w) for w in batch], np.uint64).view(np.int64))

    # the spelled probability is refined by the word's own share, trusted the less the more words are new
    new = (different + 1) / (total + different + 1)
    refined = lambda log: F.log10(F.col("n") / F.lit(float(max(total, 1))) * (1 - new) + F.pow(F.lit(10.0), log) * new)

    known = settle(found.select(hashed("word").alias("hash"), (F.col("n") > 0).cast("long").alias("known"),
                                F.log10((F.col("n") + 1) / F.lit(float(total + different + 1))).alias("base"),
                                refined(spelled("word")).alias("score"), "n"), "words")
    # at most FREQUENT words, which each task keeps; the others are joined
    often = known.where(F.col("n") >= max(total / FREQUENT, 1)).orderBy("hash").toPandas()
    keys, values = often["hash"].to_numpy(), often[["known", "base"]].to_numpy(float)
    shares = guided_shares(docs.where(learn), keys, often["n"].to_numpy(), often["score"].to_numpy(float))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 300) for b in batches for i in range(0, b.num_rows, 300)):
            ids, hashes, times, sums = [], [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = tokens(text.as_py())
                word, at = look_up(words, keys)
                often, n = np.unique(at[at >= 0], return_counts=True)
                # weights that follow each guide's success token by token give the mean of the guides' probabilities
                guided = np.logaddexp.reduce(n @ shares[often] * np.log(10)) / np.log(10) - np.log10(GUIDES + 1)
                rare, times_rare = np.unique(word[at < 0], return_counts=True)
                # the document's own row has the sums over frequent words, under a key of its own
                ids += [doc] * (len(rare) + 1)
                hashes += [np.array([xxhash.xxh3_64_intdigest(str(doc))], np.uint64).view(np.int64), rare]
                times += [np.zeros(1, int), times_rare]
                sums += [np.r_[len(words), n @ values[often], guided][None], np.zeros((len(rare), 4))]
            flat = np.concatenate([*sums, np.zeros((0, 4))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(np.concatenate([*hashes, np.empty(0, int)])),
                 pa.array(np.concatenate([*times, np.empty(0, int)]), pa.int32()), *(pa.array(flat[:, k].copy()) for k in range(4))],
                ["doc_id", "hash", "times", "tokens", "known0", "base0", "score0"])

    parts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        add_up, "doc_id long, hash long, times int, tokens double, known0 double, base0 double, score0 double")
    whole = lambda c: F.sum(F.col(f"{c}0") + F.col("times") * F.coalesce(c, F.lit(0))).alias(c)
    return parts.join(known.drop("n"), "hash", "left").groupBy("doc_id").agg(
        F.sum("tokens").cast("long").alias("n_tokens"), whole("known"), whole("base"), whole("score")).select(
        "doc_id", "n_tokens", F.col("known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), "score")
