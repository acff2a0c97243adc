"""Exact operators against brute force, on small made-up rows with nulls, empty and long texts, repeats and odd columns."""

import base64
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gaugeflow.llm import decontaminate, licensing, mixing, passages, simhash, spotsigs, tokens
from gaugeflow.llm.work import components


def words(rng, n, kinds=400):
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))


def table(spark, texts, extra=True):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, i) for i, t in enumerate(texts)]
    # names that the operators use inside must not matter
    return spark.createDataFrame(rows, "doc_id long, text string, source string, fingerprint int")


def test_components_are_named_by_their_smallest_node(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(90), rng.randrange(90)) for _ in range(60)] + [(3, 3), (None, 4)]
    group = {n: n for e in edges if None not in e for n in e}
    for _ in group:
        for a, b in edges:
            if a is not None:
                group[a] = group[b] = min(group[a], group[b])
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {n: g for n, g in group.items() if any(n in e and e[0] != e[1] for e in edges if None not in e)}


def plain_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    parts = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or [" ".join(w)] * bool(w)
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", "one", "One", "a b", "A B", "É é x"]
    for _ in range(12):
        text = words(rng, 250).split()
        texts += [" ".join(text)] * 2
        for _ in range(4):
            text[rng.randrange(250)] = "other"
            texts.append(" ".join(text))
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in range(8):
        for a, b in itertools.combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    docs = table(spark, texts)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == group
    kept = simhash.keep_one(docs.union(docs.limit(9)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == docs.columns


def test_different_texts_under_one_id_are_kept(spark):
    rng = random.Random(11)
    a, b, c, d = (words(rng, 60) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, d), (3, d), (4, d), (None, a)]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (2, b), (3, c), (3, d), (None, a)])


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_near_pairs_lose_none_within_the_distance(spark, distance):
    rng = random.Random(distance)
    points = {rng.getrandbits(64) - 2**63 for _ in range(20)}
    for p in list(points):
        for flips in range(1, 6):
            points.add((p ^ sum(1 << b for b in rng.sample(range(63), flips))))
    expected = {(a, b) for a, b in itertools.combinations(sorted(points), 2) if ((a ^ b) % 2**64).bit_count() <= distance}
    got = simhash.near_pairs(spark.createDataFrame([(p,) for p in points], "fingerprint long"), distance).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_repeated_passages_equal_a_comparison_of_all_runs(spark):
    rng = random.Random(6)
    shared = [words(rng, n).split() for n in (50, 51, 70, 49, 120)]
    texts = [None, "", " \n", "short text"]
    for _ in range(40):
        parts = [words(rng, rng.randrange(60)).split()] + [p for _ in range(2) for p in (rng.choice(shared), words(rng, rng.randrange(9)).split())]
        texts.append(rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p))
    texts += [texts[9], "a " * 130, "a " * 60]
    split = [(t or "").split() for t in texts]
    first = {}
    for i, w in enumerate(split):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    docs = table(spark, texts)
    got = {r.doc_id: r for r in passages.cut_repeats(docs).collect()}
    for i, w in enumerate(split):
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(50)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert (got[i].text or "").split() == [x for k, x in enumerate(w) if k not in gone]
        assert gone or got[i].text == texts[i]


def test_benchmark_items_are_found_in_longer_texts(spark):
    rng = random.Random(7)
    items = [words(rng, n, 5000) for n in (14, 30, 59, 30)] + [None, ""]
    edited = items[2].split()
    edited[50] = "changed"
    far = items[1].split()
    far[5::6] = ["changed"] * len(far[5::6])
    texts = [None, "", words(rng, 300, 5000), f"{words(rng, 40, 5000)} {items[0].upper()}! {words(rng, 9, 5000)}", items[1],
             f"{words(rng, 8)} {' '.join(edited)} end", " ".join(far), f"{items[3]} and {items[0]}"]
    got = decontaminate.find_items(table(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.first_word) for r in got.collect()} == {(3, 0, 40), (4, 1, 0), (5, 2, 8), (7, 3, 0), (7, 0, 31)}
    clean = decontaminate.drop_contaminated(table(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted(r.doc_id for r in clean.collect()) == [0, 1, 2, 6]


def test_an_edited_item_is_found_though_its_fingerprint_is_far(spark):
    item = words(random.Random(36), 49, 5000).split()
    edited = [*item[:-5], "changed", *item[-4:]]
    frame = lambda w, names: spark.createDataFrame([(1, " ".join(w))], names)
    bits = lambda w: frame(w, "id long, text string").select(
        decontaminate.simhash(decontaminate.shingles(decontaminate.words(F.col("text")), 5))).first()[0]
    assert ((bits(item) ^ bits(edited)) % 2**64).bit_count() == 16
    found = decontaminate.find_items(frame(edited, "doc_id long, text string"), frame(item, "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.similarity) for r in found] == [(1, 1, 0.8)]


def test_close_fingerprints_lose_none_within_the_radius(spark):
    rng = random.Random(8)
    items = [rng.getrandbits(63) for _ in range(5)]
    windows = [p ^ sum(1 << b for b in rng.sample(range(63), n)) for p in items for n in range(0, 25, 3)]
    frame = lambda xs: spark.createDataFrame([(x,) for x in xs], "fingerprint long")
    got = {tuple(r) for r in decontaminate.close_fingerprints(frame(windows), frame(items)).collect()}
    assert got == {(w, i) for w in windows for i in items if (w ^ i).bit_count() <= decontaminate.RADIUS}


def test_spot_signatures_find_likeness(spark):
    rng = random.Random(9)
    texts = [" ".join(x for _ in range(n) for x in (rng.choice(["the", "and", "of"]), words(rng, 2))) for n in (60, 60, 40, 5)] + [None, "", "solo"]
    texts += [texts[0], texts[1] + " the last word"]
    docs = table(spark, texts)
    got = {r.doc_id: r for r in spotsigs.compare_with_edits(docs).collect()}
    for i, text in enumerate(texts):
        after, own = texts[(i + 1) % len(texts)] or "", text or ""
        cut = len(own) // 4
        edited = own[:len(own) - cut] + after[:cut]
        digest = spotsigs.compare_with_edits(table(spark, [edited])).first().fingerprint if i < 3 else got[i].edited_fingerprint
        assert got[i].n_chars == len(own) and got[i].edited_fingerprint == digest
    assert got[0].fingerprint == got[7].fingerprint != got[1].fingerprint and got[4].fingerprint == got[5].fingerprint
    assert got[0].near_edited > 0.4 and got[0].near_next < 0.1
    assert {(r.a, r.b) for r in spotsigs.near_pairs(docs).collect()} == {(1, 8)}


def test_next_row_in_order_of_ids_over_all_blocks(spark):
    ids = random.Random(1).sample(range(10**6), 50)
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    ids.sort()
    assert {r.doc_id: r.next.doc_id for r in spotsigs.with_next(docs, ["text"]).collect()} == dict(zip(ids, ids[1:] + ids[:1]))


def test_licences_are_found_despite_trivial_differences(spark):
    known = licensing.known_licences(spark)
    mit = known.where("licence_id = 'MIT'").orderBy(F.length("text").desc()).first().text
    texts = [None, "", "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace(",", " ,"), mit + " and more",
             "Some text.\nreleased under the MIT Licence\nmore", "Copyright 2020"]
    got = {(r.doc_id, r.line, r.licence_id) for r in licensing.scan(table(spark, texts), known).collect()}
    assert {(2, 0, "MIT"), (4, 2, "MIT")} == {x for x in got}


def test_licences_are_found_in_their_usual_form(spark):
    known = licensing.known_licences(spark)
    body = {r.licence_id: r.text for r in known.groupBy("licence_id").agg(F.max_by("text", F.length("text")).alias("text")).collect()}
    full = ["Apache-2.0", "BSD-3-Clause", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    mit = known.where("licence_id = 'MIT' AND text LIKE '\nPermission%'").first().text
    # the holders are made up for the test
    texts = [body[k] for k in full] + ["MIT License\n\nCopyright (c) 2021 Jane B. Doe, Acme Inc. All rights reserved.\n" + mit]
    found = licensing.scan(table(spark, texts), known).where("line = 0").collect()
    assert {(r.doc_id, r.licence_id) for r in found} == set(enumerate([*full, "MIT"]))


def test_only_copyright_statements_are_left_out(spark):
    # the holders are made up for the test
    cases = {"copyright notice and this permission notice appear": "copyright notice and this permission notice appear",
             "(c) 2021 Jane Doe. Licensed under CC BY 4.0": "licensed under cc by 4 0", "© Jane B. Doe, licensed under X": "licensed under x",
             "(c) You must retain": "c you must retain", "COPYRIGHT HOLDERS BE LIABLE": "copyright holders be liable",
             "# Copyright 2020 Acme Co. Ltd. All rights reserved.": "", "Copyright Jane Doe\nnext": "next", "Copyright License. Each": "copyright license each"}
    rows = spark.createDataFrame([(t,) for t in cases], "text string")
    assert {r.text: r.plain for r in rows.select("text", licensing.canonical(F.col("text")).alias("plain")).collect()} == cases


def test_sources_reach_their_weights(spark):
    docs = spark.createDataFrame([(i, "x" * 20, "big" if i % 10 else None, 1) for i in range(6000)], "doc_id long, text string, source string, copy int")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix(docs, weights)
    rows = mixed.collect()
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    share = Counter(r.source for r in rows)
    assert abs(share["big"] - 3000) < 300 and abs(share[None] - 3000) < 300
    assert len({(r.doc_id, r.copy) for r in rows}) == len(rows)
    assert sorted((r.doc_id, r.copy) for r in rows) == sorted((r.doc_id, r.copy) for r in mixing.mix(docs.repartition(7), weights).collect())
    times = Counter(Counter(r.doc_id for r in rows if r.source is None).values())
    assert abs(times[5] / 600 - 0.175) < 0.06
    assert mixing.mix(docs.limit(0), weights).count() == 0


def test_poisson_steps_at_high_rates(spark):
    steps = np.array(spark.range(1).select(mixing.poisson_steps(F.lit(1500.0))).first()[0])
    assert abs(np.searchsorted(steps, 0.5) - 1500) <= 1 and steps[-1] == pytest.approx(1)


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", " ", "  two  spaces ", "line\n\nline \n x", "naïve café 漢字 😀", "<s> </s> <unk> <0x0A>", "a" * 3000, "=" * 500,
             "▁▁x", "\ttab́", "The quick brown fox jumps over the lazy dog. " * 200]
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    got = {r.doc_id: r for r in tokens.count_tokens(table(spark, texts), file).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or ""))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 4096)


def test_no_rows_give_no_rows(spark):
    empty = table(spark, ["x"]).limit(0)
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert simhash.keep_one(empty).count() == passages.cut_repeats(empty).count() == 0
    assert decontaminate.find_items(empty, items).count() == decontaminate.find_items(table(spark, ["a b"]), items.limit(0)).count() == 0
    assert spotsigs.compare_with_edits(empty).count() == licensing.scan(empty, licensing.known_licences(spark)).count() == 0


def test_long_words_are_counted_like_the_library():
    """Words of one letter, of few, of base64 and of Chinese, long enough to be merged by rank."""
    import sentencepiece

    file = tokens.default_vocabulary()
    library, merger, draw = sentencepiece.SentencePieceProcessor(model_file=file), tokens.PairMerger(file), random.Random(2)
    texts = ["a" * 5_001, "".join(draw.choices("ab", k=4_000)), base64.b64encode(draw.randbytes(30_000)).decode(),
             "".join(chr(draw.randrange(0x4E00, 0x9FFF)) for _ in range(3_000)), "x " + "".join(draw.choices(["th", "e", "ing"], k=50_000)) + "  y"]
    assert merger.texts(texts) == [len(library.encode(t)) for t in texts]
