"""Document quality from line labels: a linear-chain conditional random field over the lines of a text.

Every line gets a good or a bad label.  The field weighs features of the line
and of the lines before and after it, and how often neighbours share a label;
forward-backward sums give each line's probability of being good.  A document
scores the mean of these, each line weighing its length, calibrated on
documents that the weights weren't fitted on.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWER, UPPER, DIGIT, STOP, MARK, BLANK = range(6)
#: Upper bounds of the bins that a share or a ratio falls into.
SHARES = np.array([0.0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.95])
#: Upper bounds of the bins for lengths: letters in a word, words in a line.
LENGTHS = np.array([1, 2, 3, 4, 5, 6, 8, 12, 25, 60])
BINS = len(SHARES) + 1
FEATURES = 7 * BINS


def _kinds() -> np.ndarray:
    kind = {"Ll": LOWER, "Lu": UPPER, "Nd": DIGIT, "Zs": BLANK, "Cc": BLANK}
    table = np.array([kind.get(c := unicodedata.category(chr(i)), LOWER if c[0] in "LM" else MARK)
                      for i in range(0x3000)], np.uint8)
    table[[ord(c) for c in ".!?,;:'\""]] = STOP
    return table


KINDS = _kinds()


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each of seven features for every line that isn't blank, and the lines' lengths.

    Features: upper case among letters, digits, sentence marks and other marks
    among all characters, letters in a word, words, and different words among
    all words.
    """
    lines = [s for s in text.split("\n") if s and not s.isspace()]
    if not lines:
        return np.empty((0, 7), np.int16), np.empty(0)
    length = np.array([len(s) for s in lines])
    code = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = KINDS[np.minimum(code, len(KINDS) - 1)]
    starts = np.cumsum(length) - length
    n = [np.add.reduceat(kind == k, starts, dtype=np.int64) for k in (LOWER, UPPER, DIGIT, STOP, MARK)]
    words = [s.split() for s in lines]
    count = np.array([len(w) for w in words])
    letters = np.maximum(n[LOWER] + n[UPPER], 1)
    shares = [n[UPPER] / letters, n[DIGIT] / length, n[STOP] / length, n[MARK] / length,
              np.array([len(set(w)) for w in words]) / np.maximum(count, 1)]
    lengths = [letters / np.maximum(count, 1), count]
    bins = [np.searchsorted(SHARES, x) for x in shares] + [np.searchsorted(LENGTHS, x) for x in lengths]
    return np.stack(bins, 1).astype(np.int16), length.astype(float)


class Chains:
    """The lines of many documents, laid out so that one array operation takes a step in all of them."""

    def __init__(self, features: list[np.ndarray]):
        self.sizes = np.array([len(f) for f in features], int)
        self.starts = np.cumsum(self.sizes) - self.sizes
        own = np.concatenate([*features, np.empty((0, 7), np.int16)]) + np.arange(7) * BINS
        n = len(own)
        first, last = np.zeros(n, bool), np.zeros(n, bool)
        full = self.sizes > 0
        first[self.starts[full]] = last[(self.starts + self.sizes)[full] - 1] = True
        edge = 3 * FEATURES  # one more weight for a line at the text's start or end, and a bias
        before = np.where(first[:, None], edge, np.roll(own, 1, 0) + FEATURES) if n else own
        after = np.where(last[:, None], edge, np.roll(own, -1, 0) + 2 * FEATURES) if n else own
        self.active = np.concatenate([own, before, after, np.full((n, 1), edge + 1)], 1)
        self.order = self.starts[np.argsort(-self.sizes, kind="stable")]
        self.alive = np.searchsorted(np.sort(-self.sizes), -np.arange(self.sizes.max(initial=0)), "left")
        self.last = last

    def marginals(self, weights: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds of each line being good, and the parts that come from before it and from after it."""
        own = weights[self.active].sum(1)
        carry = lambda x: np.logaddexp(x + stay, 0) - np.logaddexp(x, stay)
        before, after = np.zeros(len(own)), np.zeros(len(own))
        for t in range(1, len(self.alive)):
            at = self.order[:self.alive[t]] + t
            before[at] = carry(before[at - 1] + own[at - 1])
        for t in range(len(self.alive) - 1, 0, -1):
            at = self.order[:self.alive[t]] + t - 1
            after[at] = carry(after[at + 1] + own[at + 1])
        return own + before + after, own + before, own + after


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class LineField:
    """Fitted weights; ``scale`` and ``shift`` turn a document's mean into a probability, ``empty`` is that of no lines."""

    weights: np.ndarray
    stay: float
    scale: float = 1.0
    shift: float = 0.0
    empty: float = 0.5

    def means(self, features: list[np.ndarray], lengths: list[np.ndarray]) -> np.ndarray:
        """Log odds of the length-weighted mean of the lines' probabilities; NaN for texts without lines."""
        chains = Chains(features)
        good = sigmoid(chains.marginals(self.weights, self.stay)[0])
        doc = np.repeat(np.arange(len(features)), chains.sizes)
        size = np.concatenate([*lengths, np.empty(0)])
        with np.errstate(invalid="ignore"):
            mean = np.bincount(doc, good * size, len(features)) / np.bincount(doc, size, len(features))
        return np.log(np.clip(mean, 1e-6, 1 - 1e-6) / (1 - np.clip(mean, 1e-6, 1 - 1e-6)))

    def scores(self, texts: list[str]) -> np.ndarray:
        features, lengths = zip(*map(line_features, texts)) if texts else ((), ())
        return np.nan_to_num(sigmoid(self.scale * self.means(list(features), list(lengths)) + self.shift), nan=self.empty)


def fit_field(features: list[np.ndarray], lengths: list[np.ndarray], good: np.ndarray,
              steps: int = 120, penalty: float = 1e-3) -> LineField:
    """Fit the field to documents whose lines all carry the document's label.

    Every fifth document is left out of the weights' gradient (Adam on the
    mean conditional log likelihood) and calibrates the scores.
    """
    apart = np.arange(len(good)) % 5 == 0
    pick = lambda mask, xs: [x for x, m in zip(xs, mask) if m]
    chains = Chains(pick(~apart, features))
    label = np.repeat(good[~apart], chains.sizes).astype(float)
    n = max(len(label), 1)
    # a document counts alike however many lines it has, so that a few long ones don't decide
    weight = 1 / np.repeat(np.maximum(chains.sizes, 1), chains.sizes)
    theta = np.zeros(3 * FEATURES + 3)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        total, left, right = chains.marginals(theta[:-1], theta[-1])
        slope = (label - sigmoid(total)) * weight
        grad = np.bincount(chains.active.ravel(), np.repeat(slope, chains.active.shape[1]), len(theta)) 
        inner = np.flatnonzero(~chains.last)
        x, y = left[inner], right[inner + 1] if len(inner) else right[:0]
        same = np.logaddexp(0, x + y) + theta[-1]
        grad[-1] = ((1 - sigmoid(same - np.logaddexp(x, y))) * weight[inner]).sum()
        grad = grad / max(len(chains.sizes), 1) - penalty * theta
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        theta += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    field = LineField(theta[:-1], float(theta[-1]), empty=float(good.mean()) if len(good) else 0.5)
    mean, y = field.means(pick(apart, features), pick(apart, lengths)), good[apart]
    mean, y = mean[~np.isnan(mean)], y[~np.isnan(mean)].astype(float)
    if 0 < y.sum() < len(y):
        field.scale, field.shift = calibrate(mean, y)
    return field


def calibrate(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Scale and shift of a logistic curve through (x, y), by Newton's method with a small penalty towards 1 and 0."""
    a = np.array([1.0, 0.0])
    rows = np.stack([x, np.ones_like(x)], 1)
    for _ in range(rounds):
        p = sigmoid(rows @ a)
        gradient = rows.T @ (y - p) - 0.1 * (a - [1, 0])
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2)
        move = np.linalg.solve(curve, gradient)
        a += move * min(1, 2 / max(np.abs(move).max(), 1e-9))
    return float(a[0]), float(a[1])


def train(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> LineField:
    """Learn from ``sample`` labelled documents at most, drawn by a hash of their ids.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad);
    rows with a null in them don't count.  Features are taken on the
    executors, and only those of the sample come to the driver, where the fit
    runs.  Without any label the field is neutral and scores 0.5.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    @F.pandas_udf("bins binary, lengths binary")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [line_features(t) for t in texts]
            yield pd.DataFrame({"bins": [b.tobytes() for b, _ in rows], "lengths": [n.tobytes() for _, n in rows]})

    found = (docs.where("text IS NOT NULL").select("doc_id", "text").join(chosen, "doc_id")
             .select("doc_id", "quality", features("text").alias("f")).select("doc_id", "quality", "f.*").toPandas())
    found = found.sort_values(["doc_id", "quality"])
    return fit_field([np.frombuffer(b, np.int16).reshape(-1, 7) for b in found["bins"]],
                     [np.frombuffer(b) for b in found["lengths"]], found["quality"].to_numpy() > 0)


def quality(text: Column, field: LineField) -> Column:
    """Probability that a text is good; a null text counts as an empty one, which scores the share of good documents."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            yield pd.Series(np.concatenate([field.scores(texts[i:i + 1000]) for i in range(0, len(texts), 1000)] or [[]]))

    return score(text)


def keep_good(docs: DataFrame, field: LineField, least: float = 0.3) -> DataFrame:
    """The rows whose text scores ``least`` or more, unchanged, whatever other columns they have."""
    return docs.where(quality(docs["text"], field) >= least)
