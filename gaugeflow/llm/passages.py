"""Remove passages that repeat what an earlier document says, word for word.

A passage is a run of ``length`` words.  Every run holds the phrase that the
hashes of its words pick, so a run can only occur twice if its phrase does:

1. Phrases that occur in two documents or more are confirmed over the whole
   corpus and dealt to the shards of the documents that hold them.
2. Each shard compiles its phrases to an Aho-Corasick automaton and streams its
   documents through it, which locates every occurrence.
3. The runs around these are compared over the whole corpus by their hashes;
   words of runs that start in a document with a smaller id are cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.work import BLANKS, settle

FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 2**64))
#: Characters of documents in a shard, on average.
SHARD = 8_000_000


def word_hashes(text: str) -> np.ndarray:
    words = text.encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, equal for equal runs wherever they stand."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power = np.cumprod(np.r_[np.uint64(1), np.full(len(words) - 1, FACTOR)])
    total = np.r_[np.uint64(0), np.cumsum(words * power)]
    mixed = (total[length:] - total[:-length]) * np.cumprod(np.r_[np.uint64(1), np.full(n - 1, INVERSE)])
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def picked_phrases(words: np.ndarray, length: int, phrase: int) -> np.ndarray:
    """Where the phrases stand that have the smallest hash in some run of ``length`` words."""
    hashes = run_hashes(words, phrase)
    span = length - phrase + 1
    if len(hashes) < span:
        return np.empty(0, int)
    # smallest of every ``span`` neighbours, by halves of powers of two
    least, width = hashes, 1
    while width * 2 <= span:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:len(hashes) - span + 1], least[span - width:])
    near = np.r_[least[:1].repeat(span - 1), least, least[-1:].repeat(span - 1)]
    # a phrase is picked if it is the smallest of a run that it is part of
    most, width = near, 1
    while width * 2 <= span:
        most, width = np.maximum(most[:-width], most[width:]), width * 2
    most = np.maximum(most[:len(hashes)], most[span - width:][:len(hashes)])
    return np.flatnonzero(hashes == most)


def spelled(words: np.ndarray) -> str:
    """Words as three characters each, from their hashes: what the automata read."""
    return np.ascontiguousarray((words >> np.uint64(40)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]).tobytes().decode("latin-1")


def repeated_runs(docs: DataFrame, length: int, phrase: int) -> DataFrame:
    """(doc_id, starts): where runs of ``length`` words start in a document that start in one with a smaller id too."""
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    size = docs.agg(F.sum(F.char_length("text"))).first()[0] or 0
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD))
    docs = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for doc, shard, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "shard", "text"))):
                words = word_hashes(text)
                letters = spelled(words)
                rows.update((letters[3 * i:3 * (i + phrase)].encode("latin-1"), shard, doc)
                            for i in picked_phrases(words, length, phrase).tolist())
            phrases, places, ids = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.binary()), pa.array(places, pa.int32()),
                                              pa.array(ids, pa.int64())], ["phrase", "shard", "doc"])

    found = settle(docs.mapInArrow(pick, "phrase binary, shard int, doc long").groupBy("phrase", "shard").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last")), "phrases")
    confirmed = found.groupBy("phrase").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first < last")
    dictionary = found.select("phrase", "shard").join(confirmed.select("phrase"), "phrase")

    def locate(key: tuple, phrases: pa.Table, texts: pa.Table) -> pa.Table:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for p in phrases.column("phrase").to_pylist():
            automaton.add_word(p.decode("latin-1"))
        automaton.make_automaton()
        ids, starts, hashes = [], [], []
        for doc, text in zip(texts.column("doc_id"), texts.column("text")) if len(automaton) else ():
            words = word_hashes(text.as_py())
            # matches that end between two words are chance
            ends = np.array([end + 1 for end, _ in automaton.iter(spelled(words))], int)
            at = ends[ends % 3 == 0] // 3 - phrase
            n = len(words) - length + 1
            if n <= 0 or not len(at):
                continue
            change = np.zeros(len(words) + 1, int)
            np.add.at(change, np.maximum(at + phrase - length, 0), 1)
            np.add.at(change, at + 1, -1)
            runs = np.flatnonzero(np.cumsum(change)[:n] > 0)
            ids.append(np.full(len(runs), doc.as_py()))
            starts.append(runs)
            hashes.append(run_hashes(words, length)[runs].view(np.int64))
        flat = [np.concatenate([*x, np.empty(0, int)]) for x in (ids, starts, hashes)]
        return pa.table({"doc_id": pa.array(flat[0], pa.int64()), "start": pa.array(flat[1], pa.int32()), "run": pa.array(flat[2], pa.int64())})

    runs = settle(dictionary.groupBy("shard").cogroup(docs.groupBy("shard")).applyInArrow(
        locate, "doc_id long, start int, run long"), "runs")
    # settled, so that the join may split the rows of a run that many documents share
    owners = settle(runs.groupBy("run").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last"), "runs")
    return runs.join(owners, "run").where("owner < doc_id").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def cut_repeats(docs: DataFrame, length: int = 50, phrase: int = 8) -> DataFrame:
    """``docs`` without the words of passages that start in a document with a smaller id too, and two counts.

    A passage is ``length`` words in a row, white space apart; all are judged
    on the texts as given.  What is left keeps its white space.  ``n_words``
    and ``n_removed`` follow the columns of ``docs`` and replace columns of
    these names.  Null texts stay null and have no words.  Rows without an id
    keep their text; rows that share an id are judged as one document, so they
    never cut each other.
    """
    columns = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    starts = settle(repeated_runs(docs, length, phrase), "repeats")

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, places in batches:
            yield pd.DataFrame([without(t, p, length) for t, p in zip(texts, places)], columns=["text", "n_words", "n_removed"])

    rows = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), docs["doc_id"].alias("doc_id"), docs["text"].alias("text"))
    rows = rows.join(starts, "doc_id", "left").select("row", cut("text", "starts").alias("cut"))
    return rows.select(*[F.col("cut.text").alias(c) if c.lower() == "text" else F.col("row")[c].alias(c) for c in columns],
                       "cut.n_words", "cut.n_removed")


def without(text: str | None, starts: np.ndarray | None, length: int) -> tuple[str | None, int, int]:
    """A text without the words of the runs at ``starts``, its number of words and how many are gone."""
    if text is None:
        return None, 0, 0
    if starts is None:
        return text, len(text.encode("utf-8", "surrogatepass").split()), 0
    words = [m.span() for m in re.finditer(BLANKS.replace("[", "[^"), text)]
    change = np.zeros(len(words) + 1, int)
    np.add.at(change, starts, 1)
    np.add.at(change, np.asarray(starts) + length, -1)
    gone = np.cumsum(change)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
    kept, end = [], 0
    for first, last in zip(edges[::2], edges[1::2]):
        # the white space after a removed stretch goes with it
        kept.append(text[end:words[first][0]])
        end = words[last][0] if last < len(words) else len(text)
    return "".join(kept) + text[end:], len(words), int(gone.sum())
