"""Learned operators: quality, language and likelihood, on made-up texts with a known answer."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import language, mixture, quality

GOOD = "the river runs past old stone houses and a quiet mill where people meet in the evening".split()


def prose(rng, lines=4):
    return "\n".join(" ".join(rng.choices(GOOD, k=rng.randint(6, 14))).capitalize() + "." for _ in range(lines))


def junk(rng, lines=4):
    return "\n".join(" ".join([rng.choice(["BUY!!", "$$$", "CLICK>>", "|", "9999"])] * rng.randint(6, 14)) for _ in range(lines))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [(i, (prose if i % 3 else junk)(rng, 1 + i % 5), int(i % 3 > 0), "x") for i in range(240)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, score string").cache()


def test_quality_tells_prose_from_junk_it_has_not_seen(spark, labelled):
    field = quality.train(labelled.where("doc_id < 160").drop("quality"), labelled.where("doc_id < 160"))
    found = labelled.where("doc_id >= 160").select("quality", quality.quality(F.col("text"), field).alias("p")).collect()
    assert all((r.p >= 0.3) == (r.quality == 1) for r in found)
    odd = spark.createDataFrame([(1, None), (None, ""), (1, "\n \n"), (2, "word " * 50_000)], "doc_id long, text string")
    scores = [r[0] for r in odd.select(quality.quality(F.col("text"), field)).collect()]
    assert scores[0] == scores[1] == scores[2] == pytest.approx(field.empty)
    assert all(0 <= x <= 1 for x in scores)
    assert quality.keep_good(labelled.limit(0), field).columns == labelled.columns


def test_quality_without_labels_is_neutral(labelled):
    field = quality.train(labelled.drop("quality"), labelled.limit(0))
    assert [r[0] for r in labelled.limit(3).select(quality.quality(F.col("text"), field)).collect()] == [0.5] * 3


def test_line_marginals_equal_a_sum_over_all_labelings():
    rng = np.random.default_rng(3)
    features = [rng.integers(0, quality.BINS, (n, 7)).astype(np.int16) for n in (3, 1, 0, 4)]
    chains = quality.Chains(features)
    weights, stay = rng.normal(size=3 * quality.FEATURES + 2), 0.7
    own, got = weights[chains.active].sum(1), chains.marginals(weights, stay)[0]
    for start, n in zip(chains.starts, chains.sizes):
        total, good = 0.0, np.zeros(n)
        for labels in np.ndindex(*[2] * n):
            y = np.array(labels)
            weight = math.exp(own[start:start + n] @ y + stay * (y[1:] == y[:-1]).sum())
            total, good = total + weight, good + weight * y
        assert np.allclose(quality.sigmoid(got[start:start + n]), good / total)


def test_language_is_learned_from_its_letters(spark):
    rng = random.Random(2)
    alphabets = {"aa": "abcde", "bb": "vwxyz", "cc": "mnopq"}
    rows = [(i, " ".join("".join(rng.choices(alphabets[k], k=5)) for _ in range(rng.randint(3, 40))), k)
            for i, k in enumerate(rng.choices(list(alphabets), k=300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 200"))
    found = docs.where("doc_id >= 200").select("lang", language.language(F.col("text"), model).alias("p")).select("lang", "p.*").collect()
    assert all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in found)
    assert (model.weights == 0).mean() > 0.9
    for text in (None, "", "12 :-) 3"):
        assert model.predict(text) == ("und", 1.0)
    assert language.train(docs.limit(0)).predict("abc") == ("und", 1.0)


def test_stretches_hash_every_run_of_characters_once(monkeypatch):
    monkeypatch.setattr(language, "STRETCH", 7)
    text = "a long text, cut in many pieces"
    three = lambda pieces: sorted(h for p in pieces for h in p[-(len(p) // 3 - 1):])
    parts = list(language.stretches(text))
    assert sum(len(p) // 3 - 1 for p in parts) == len(text) - 2
    assert three(parts) == three([language.grams(text)])


def test_likelihood_counts_tokens_and_sums_to_one(spark):
    texts = {0: "the cat sat", 1: "The cat", 2: "a dog sat", 3: None, 4: "the the unseen", 5: ""}
    docs = spark.createDataFrame([(k, t, k != 4) for k, t in texts.items()], "doc_id long, text string, learn boolean")
    got = {r.doc_id: r for r in mixture.score(docs, "learn").collect()}
    words = {k: [*(t or "").lower().split(), ""] for k, t in texts.items()}
    train = [w for k, ws in words.items() if k != 4 for w in ws]
    for k, ws in words.items():
        r = got[k]
        assert (r.n_tokens, r.train_tokens, r.n_known) == (len(ws), len(train), sum(w in train for w in ws))
        assert r.base_score == pytest.approx(sum(math.log10((train.count(w) + 1) / (len(train) + len(set(train)) + 1)) for w in ws))
        assert r.score < 0


def test_spelled_probabilities_of_all_short_words_stay_under_one(spark):
    words = spark.createDataFrame([(b"ab", 5), (b"ba", 2), (b"", 3), (b"b", 1)], "word binary, n long")
    model = mixture.train(words)
    short = [b"", *(bytes([a]) for a in range(256) if a != 32), *(bytes([a, b]) for a in b"abc" for b in b"abc")]
    p = 10 ** model.log_probabilities(short)
    assert 0.5 < p.sum() <= 1 + 1e-9
    assert p[short.index(b"ab")] > p[short.index(b"cc")]


def test_likelihood_follows_the_language_of_a_text(spark):
    rng = random.Random(4)
    made_up = [["".join(rng.choices(letters, k=5)) for _ in range(300)] for letters in ("abcdefgh", "mnopqrst", "stuvwxyz")]
    texts = [" ".join(x for _ in range(60) for x in (f"the{i % 3}", rng.choice(made_up[i % 3]))) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    unseen = mixture.score(docs, "doc_id < 500").where("doc_id >= 500").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    # which of three languages it is says half a digit about every word
    assert unseen[0] > unseen[1] + 0.3 * unseen[2]


def test_likelihood_of_an_empty_table(spark):
    assert mixture.score(spark.createDataFrame([], "doc_id long, text string")).count() == 0
