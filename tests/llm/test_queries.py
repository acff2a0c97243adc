"""Result columns of the corpus jobs, worked out apart from the operators, on small made-up documents."""

import re
from hashlib import sha256

import pytest

from gaugeflow.llm import queries
from gaugeflow.llm.simhash import fingerprint_of

PASSAGE = " ".join(f"p{i}" for i in range(55))
TEXTS = {1: f"one  two\n{PASSAGE} three", 2: f"{PASSAGE}\tfour five", 3: "é" * 10, 5: None, 8: "", 9: "a b c\n"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", "web") for i, t in TEXTS.items()], "doc_id LONG, text STRING, lang STRING, source STRING").write.parquet(
        f"{root}/documents.parquet")
    return root


def test_digest_of_what_is_left_after_repeats(spark, folder):
    got = {r.doc_id: r for r in queries.repeated_passages(spark, folder).collect()}
    assert got.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        kept = words[55:] if i == 2 else words
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(words) - len(kept))
        assert got[i].kept_sha256 == sha256(" ".join(kept).encode()).hexdigest()


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, folder):
    got = {r.doc_id: r.fingerprint for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert got == {i: f"{fingerprint_of(t or '') % 2**64:016x}" for i, t in TEXTS.items()}


def test_edited_texts_take_the_start_of_the_next_document(spark, folder):
    got = {r.doc_id: r for r in queries.document_fingerprints(spark, folder).collect()}
    ids = sorted(TEXTS)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, after = TEXTS[i] or "", TEXTS[following] or ""
        part = len(text) // 4
        edited = text[:len(text) - part] + after[:part]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
