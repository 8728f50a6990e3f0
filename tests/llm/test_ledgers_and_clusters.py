"""The rule ledger, the manifest and centroid clustering against plain versions."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarefit.llm import centroids, manifest, rule_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LINE = "river stone walking under bright morning light"

# Made-up texts.
TEXTS = [
    None, "", " \t\n\x0b ", "one", "one two", "a b c", "a b c a b c", "a a a a", "x y z\nx y z\n\nx y z \n", "#*$%&|<> ## 10%",
    "Äpfel ß   zwei drei \U0001f600", "\n".join([LINE] * 9), " ".join(f"w{i}" for i in range(60)), " ".join(["same old words"] * 5000),
    "WORDS IN CAPITALS " * 30, "12 34 56 78 " * 20, " ".join(f"w{i % 700}" for i in range(30_000)),
]


def _plain_counts(text):
    words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)] + [(3, "one", "x", "y"), (None, LINE, None, None)]
    return rule_ledger.rule_ledger(spark.createDataFrame(rows, "doc_id long, text string, failed string, n_words string")).cache()


def test_rule_measurements(ledger):
    got = {r.doc_id: r for r in ledger.collect()}
    assert ledger.count() == len(TEXTS) + 2 and None in got
    for i, text in enumerate(TEXTS):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _plain_counts(text)


def test_policies_and_ablations(spark, ledger):
    rows = ledger.withColumns({"one": rule_ledger.keeps(1), "two": rule_ledger.keeps(2)}).collect()
    for r in rows:
        base = r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words
        assert r.one == (not base) and (r.one or not r.two)
    names = list(rule_ledger.RULES)
    failed = [{n for b, n in enumerate(names) if r.failed >> b & 1} for r in rows]
    for policy, rules in rule_ledger.POLICIES.items():
        want = {n: (sum(n in f for f in failed), sum(f & set(rules) == {n} for f in failed)) for n in rules}
        assert {r.rule: (r.failed, r.failed_alone) for r in rule_ledger.ablations(ledger, policy).collect()} == want
    assert rule_ledger.rule_ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def _path(levels, i):
    out = []
    for level in levels[:-1]:
        start = i - i % 16
        out.append(("".join(level[start:i]), "".join(level[i + 1 : start + 16])))
        i //= 16
    return out


def test_manifest_and_proofs_match_whole_trees(spark):
    """Groups whose trees have no level, one, two and three levels, a null group, null and repeated ids."""
    sizes = {None: 3, "a": 1, "b": 16, "c": 17, "d": 256, "e": 257, "ä": 700, **{f"s{i}": 2 for i in range(14)}}
    rows = [(i, g, f"text {g} {i}") for g, n in sizes.items() for i in range(n)] + [(None, "a", None), (5, "b", "again"), (5, "b", "again")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "id long, source string, text string").withColumn("node", manifest.row_digest(F.col("id"), F.col("text")))
    got = manifest.prove_rows(docs, "source", ["id"], ["id"]).withColumn("folded", manifest.fold(F.col("node"), F.col("path"))).collect()
    assert len(got) == len(rows)
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, g, text in rows:
        groups.setdefault(g, []).append((i is not None, i or 0, _hash(written(i) + written(text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([node for _, _, node in sorted(groups[g])]) for g in order}
    top = _tree([trees[g][-1][0] for g in order])
    want = Counter(
        (node, trees[g][-1][0], tuple(_path(trees[g], i) + _path(top, at))) for at, g in enumerate(order) for i, node in enumerate(trees[g][0])
    )
    assert Counter((r.node, r.subroot, tuple(map(tuple, r.path))) for r in got) == want
    assert {r.root for r in got} == {r.folded for r in got} == {top[-1][0]}


def test_manifest_of_few_rows(spark):
    kind = "id long, source string, node string"
    assert manifest.prove_rows(spark.createDataFrame([], kind), "source", ["id"], ["id"]).count() == 0
    (only,) = manifest.prove_rows(spark.createDataFrame([(1, None, "ab")], kind), "source", ["id"], ["id"]).collect()
    assert (only.node, only.subroot, only.root, only.path) == ("ab", "ab", "ab", [])


def _lloyd(x, centroids_, rounds):
    c = centroids_.copy()
    for at in range(rounds + 1):
        d = ((x[:, None] - c[None]) ** 2).sum(axis=2)
        nearest = d.argmin(axis=1)
        if at < rounds:
            for k in set(nearest):
                c[k] = x[nearest == k].sum(axis=0) // (nearest == k).sum()
    return nearest, d.min(axis=1), c


def test_clusters_match_plain_lloyd(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.standard_normal((20, 8))[rng.integers(0, 20, 900)] + 0.2 * rng.standard_normal((900, 8)), np.zeros((30, 8))])
    odd = [(5000, None), (5001, []), (5002, [1.0] * 7), (5003, [None] * 8), (5004, [float("nan")] * 8), (5005, [float("inf")] * 8), (5006, [1e30] * 8)]
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)] + [(i, v, 1) for i, v in odd], "vec_id long, embedding array<double>, x int")
    found = centroids.cluster_vectors(rows, k=12, size=8, rounds=6, seed=2)
    got = {r.vec_id: (r.cluster, r.distance) for r in found.rows.collect()}
    whole = np.floor(256 * x).astype(np.int64)
    first = sorted(range(len(x)), key=lambda i: _hash(f"2:{i}"))[:12]
    nearest, distance, last = _lloyd(whole, whole[first], 6)
    assert got == {i: (int(k), int(d)) for i, (k, d) in enumerate(zip(nearest, distance))}
    assert (found.history[-1] == last).all()


def test_bounds_are_exact_and_spare_work():
    rng = np.random.default_rng(4)
    x = (256 * (rng.standard_normal((30, 16))[rng.integers(0, 30, 3000)] + 0.1 * rng.standard_normal((3000, 16)))).astype(np.int64)
    history, n = [x[:25].copy()], len(x)
    state = {"cluster": np.zeros(n, int), "own": np.zeros(n, int), "second": np.zeros(n), "since": np.full(n, -1)}
    for at in range(10):
        centroids.assign(x, state, history, centroids._moves(history))
        assert (state["cluster"] == ((x[:, None] - history[-1][None]) ** 2).sum(axis=2).argmin(axis=1)).all()
        new = history[-1].copy()
        for k in set(state["cluster"]):
            new[k] = x[state["cluster"] == k].mean(axis=0)
        history.append(new)
    assert (state["since"] == 9).mean() < 0.5


def test_distances_of_large_components():
    x = np.array([[1 << 27, -(1 << 27)], [3, 4]])
    assert centroids.squared_distances(x, np.zeros((1, 2), int)).ravel().tolist() == [1 << 55, 25]


def test_few_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    assert centroids.cluster_vectors(spark.createDataFrame([], kind), 3, 2, 2).rows.count() == 0
    two = centroids.cluster_vectors(spark.createDataFrame([(1, [0.0, 1.0]), (2, [5.0, 5.0])], kind), 3, 2, 2).rows.collect()
    assert len({r.cluster for r in two}) == 2 and all(r.distance == 0 for r in two)
