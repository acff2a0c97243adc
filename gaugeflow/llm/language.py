"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

One, two and three letters in a row are hashed to a fixed number of features.
Weights are learned one document at a time by follow-the-regularised-leader
with an elastic-net penalty, which leaves features that don't tell languages
apart at exactly zero; a temperature then calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 16
#: Letters hashed at a time, which bounds the memory for a very long text.
STRETCH = 200_000
UNKNOWN = "und"


def grams(text: str) -> np.ndarray:
    """Hashes of all runs of one, two and three characters, in lower case."""
    c = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint32(1)
    one = c * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B) + one[1:]
    three = (two[:-1] ^ np.uint32(0x27D4EB2F)) * np.uint32(0xC2B2AE35) + one[2:]
    shift = np.uint32(32 - BITS)
    return np.concatenate([one * np.uint32(5) >> shift, two * np.uint32(0x01000193) >> shift,
                           three * np.uint32(0x01000193) >> shift])


def stretches(text: str) -> Iterator[np.ndarray]:
    """The hashes of a text, a stretch at a time; neighbouring stretches share two characters."""
    for i in range(0, max(len(text) - 2, 1), STRETCH):
        yield grams(text[i:i + STRETCH + 2])


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of the texts each feature occurs, and the number of texts with a letter.

    Each task counts its own rows in one array, so what is shuffled is bounded
    by the number of features for each task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, seen, n = np.zeros(2**BITS, np.int64), np.zeros(2**BITS, bool), 0
        for batch in batches:
            for text in filter(has_letter, batch.column("text").to_pylist()):
                for hashes in stretches(text):
                    seen[hashes] = True
                found += seen
                seen[:] = False
                n += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, at], pa.int32()), pa.array(np.r_[n, found[at]])], ["feature", "n"])

    total = docs.select("text").mapInArrow(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(2**BITS, np.int64)
    at = total["feature"].to_numpy()
    frequency[at[at >= 0]] = total["n"].to_numpy()[at >= 0]
    return frequency, int(total["n"].to_numpy()[at < 0].sum())


@dataclass
class LanguageModel:
    """``weights`` has a row for each feature, its rarity already multiplied in, and a column for each language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for hashes in stretches(text):
            total += self.weights[hashes].sum(0)
            n += len(hashes)
        return total / max(n, 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` with certainty for a text without letters."""
        if not has_letter(text) or not self.languages:
            return UNKNOWN, 1.0
        p = softmax(self.logits(text) / self.temperature)
        return self.languages[p.argmax()], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray, classes: int, passes: int = 3,
                      alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights (features by classes) from sparse rows of (features, values), each seen ``passes`` times in turn."""
    z, n = np.zeros((2**BITS + 1, classes)), np.zeros((2**BITS + 1, classes))

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for (at, x), y in zip(rows, label):
            w = weights(at)
            error = softmax(x @ w)
            error[y] -= 1
            gradient = x[:, None] * error
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(slice(None))


def train(docs: DataFrame, sample: int = 600) -> LanguageModel:
    """Learn from documents with text and lang.

    Feature rarities come from all of them; the weights from ``sample``
    documents of each language at most, drawn by a hash of their ids, whose
    feature counts come to the driver.  Every fifth of these only sets the
    temperature.  Of rows that share id and language, one text is drawn.  A
    column named like one of those used here is no trouble: only doc_id, text
    and lang are read.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    frequency, n = document_frequencies(docs)
    rarity = np.log((1 + n) / (1 + frequency)) + 0.1
    # ranked in parts of each language first, so no task ranks a whole one
    chosen = docs.select("doc_id", "lang").distinct().withColumn("part", F.pmod(F.hash("doc_id"), F.lit(256)))
    for keys in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sample)

    @F.pandas_udf("features binary, counts binary")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                total = np.zeros(2**BITS, np.int32)
                for hashes in stretches(text if has_letter(text) else ""):
                    total += np.bincount(hashes, minlength=2**BITS).astype(np.int32)
                at = np.flatnonzero(total)
                rows.append((at.astype(np.uint16).tobytes(), total[at].tobytes()))
            yield pd.DataFrame(rows, columns=["features", "counts"])

    # the sample is small by its definition, so the texts stay where they are
    drawn = docs.join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"], "left_semi").groupBy("doc_id", "lang").agg(
        F.min("text").alias("text"))
    found = drawn.select("doc_id", "lang", counted("text").alias("f")).select("doc_id", "lang", "f.*").toPandas()
    found = found[found["features"].str.len() > 0].sort_values("doc_id")
    found = found.iloc[np.argsort(pd.util.hash_array(found["doc_id"].to_numpy()), kind="stable")]
    languages = sorted(found["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((2**BITS, 0), np.float32), np.zeros(0))
    # a text's values sum to about the mean rarity; SPREAD brings them to a size that the penalties suit
    rows = []
    for features, counts in zip(found["features"], found["counts"]):
        at, count = np.frombuffer(features, np.uint16).astype(int), np.frombuffer(counts, np.int32)
        rows.append((np.r_[at, 2**BITS], np.r_[SPREAD * count / count.sum() * rarity[at], 1.0]))
    label = found["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    apart = np.arange(len(rows)) % 5 == 4
    learned = follow_the_leader([r for r, a in zip(rows, apart) if not a], label[~apart], len(languages))
    logits = np.array([x @ learned[at] for (at, x), a in zip(rows, apart) if a]).reshape(-1, len(languages))
    return LanguageModel(languages, (learned[:-1] * rarity[:, None] * SPREAD).astype(np.float32), learned[-1],
                         best_temperature(logits, label[apart]))


SPREAD = 10.0


def best_temperature(logits: np.ndarray, label: np.ndarray) -> float:
    """Of temperatures from 1/20 to 20 in even ratios, the one under which the labels are likeliest."""
    if not len(label):
        return 1.0
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(label)), label] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of lang_pred and score for a text column."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)
