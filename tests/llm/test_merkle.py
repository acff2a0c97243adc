"""Hash trees against a plain recursive version."""

from hashlib import sha256

from pyspark.sql import functions as F

from gaugeflow.llm import merkle

SCHEMA = "tree STRING, doc_id LONG, digest STRING, claimed STRING, steps INT"


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_of(digests):
    while len(digests) > 1:
        digests = [joined(*digests[i:i + 2]) for i in range(0, len(digests), 2)]
    return digests[0]


def folded(digest, steps):
    for step in steps:
        digest = joined(digest) if step == "-" else joined(step[1:], digest) if step[0] == "<" else joined(digest, step[1:])
    return digest


def check(spark, trees):
    """``trees``: for each group, (doc_id, digest, claimed) in order."""
    rows = [(tree, *row, 0) for tree, members in trees.items() for row in members]
    got = merkle.manifest(spark.createDataFrame(rows, SCHEMA).orderBy(F.xxhash64("doc_id", "digest"))).collect()
    order = sorted(trees, key=lambda t: (t is not None, t or ""))
    subroots = {t: root_of([d for _, d, _ in trees[t]]) for t in trees}
    root = root_of([subroots[t] for t in order])
    assert sorted((r.tree or "", r.doc_id or 0, r.digest, r.claimed) for r in got) == sorted((r[0] or "", r[1] or 0, r[2], r[3]) for r in rows)
    for r in got:
        assert (r.subroot, r.root) == (subroots[r.tree], root)
        assert folded(r.digest, r.steps) == root
        assert r.claimed_root == folded(r.claimed, r.steps)
        assert (r.claimed_root == root) == (r.claimed == r.digest)
    return got


def test_trees_of_several_blocks_odd_sizes_nulls_and_repeats(spark):
    def rows(n, start=0):
        return [(i, joined(str(i)), joined(str(i), "x" * (i % 7 == 0))) for i in range(start, start + n)]

    check(spark, {"en": rows(2 * 4096 + 3), "é": rows(5, 10_000), "z": rows(1, 20_000), None: [(None, "b" * 64, "b" * 64), *rows(2, 30_000)],
                  "again": [(7, "a" * 64, "a" * 64), (7, "a" * 64, "a" * 64), (7, "c" * 64, "d" * 64)]})


def test_one_row_is_its_own_root(spark):
    row, = check(spark, {"en": [(1, "a" * 64, "b" * 64)]})
    assert (row.root, row.steps, row.claimed_root) == ("a" * 64, [], "b" * 64)


def test_no_rows(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_row_digest_tells_nulls_empty_texts_and_shifted_values_apart(spark):
    rows = [(1, "é"), (None, ""), (None, None), (11, ""), (1, "1"), (1, "x" * 1_000_000)]
    df = spark.createDataFrame(rows, "a LONG, b STRING")
    got = [r.d for r in df.select(merkle.row_digest(df["a"], df["b"]).alias("d")).collect()]
    assert got == [joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)) for row in rows]
