"""Distributed operators checked against brute force on rows the test builds.
Many ranges and small collect limits force the paths that large tables take."""

import math
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from rarefit.operators import dependence, expand, histograms, neighbours, selection
from rarefit.operators.ranking import rank_rows
from rarefit.operators.sampling import sample_with_replacement, smallest_by_hash


def _rows(seed=3, n=600):
    rnd = random.Random(seed)
    out = []
    for g in ["a", "b"]:
        for i in range(n):
            s = rnd.choice([0.0, 1.0, 0.25]) if rnd.random() < 0.5 else round(rnd.random(), 2)
            out.append((g, i * 3 + (1 if g == "b" else 0), s, int(rnd.random() < 0.2)))
    return out


@pytest.mark.parametrize("ranges", [None, 1, 33, 400])
def test_rank_equals_sorting(spark, ranges):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, id long, s double, y int").repartition(7)
    got = {(r.g, r.id): (r["rank"], r.tp) for r in rank_rows(
        df, "s", id_col="id", group_col="g", running_col="y", ranges=ranges).collect()}
    exp = {}
    for g in ["a", "b"]:
        tp = 0
        for k, r in enumerate(sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1])), 1):
            tp += r[3]
            exp[(g, r[1])] = (k, tp)
    assert got == exp


def test_rank_does_not_depend_on_partitioning(spark):
    rows = _rows(5, 300)
    a = spark.createDataFrame(rows, "g string, id long, s double, y int").repartition(1)
    b = spark.createDataFrame(list(reversed(rows)), "g string, id long, s double, y int").repartition(11)
    ra = sorted(tuple(r) for r in rank_rows(a, "s", id_col="id", group_col="g", ranges=15).collect())
    rb = sorted(tuple(r) for r in rank_rows(b, "s", id_col="id", group_col="g", ranges=6).collect())
    assert ra == rb


def test_rank_of_many_groups_with_ties(spark):
    """Three thousand groups of three rows and one group that is a single tie."""
    small = spark.range(9000).selectExpr("id % 3000 AS g", "id", "CAST(id % 2 AS double) AS s", "1 AS y")
    df = small.union(spark.range(5000).selectExpr("-1L", "id", "0.5D", "1"))
    got = rank_rows(df, "s", id_col="id", group_col="g", running_col="y", group_totals=True, ranges=50).toPandas()
    want = got.sort_values(["g", "s", "id"], ascending=[True, False, True])
    assert len(got) == 14000
    assert (want["rank"] == want.groupby("g").cumcount() + 1).all() and (want["tp"] == want["rank"]).all()
    assert (want["group_rows"] == want.groupby("g")["id"].transform("size")).all() and (want["group_sum"] == want["group_rows"]).all()


def test_kth_smallest_of_uneven_values(spark):
    rnd = np.random.default_rng(0)
    vals = np.concatenate([rnd.standard_t(2, 3000), np.full(500, 1.5), rnd.normal(0, 1e-9, 200)])
    df = spark.createDataFrame([(float(v), float(v) * 2) for v in vals], "v double, w double")
    ks = [1, 2, 77, 1500, 1900, 2300, 3100, 3699, 3700]
    got = selection.kth_smallest(df, [F.col("v"), F.col("w")], [(0, k) for k in ks] + [(1, 9)])
    srt = np.sort(vals)
    assert got[:-1] == [float(srt[k - 1]) for k in ks]
    assert got[-1] == float(srt[8] * 2)


def test_exact_quantiles_match_numpy(spark):
    vals = [float(x) for x in np.random.default_rng(1).exponential(3.0, 1001)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = selection.exact_quantiles(df, F.col("v"), [0.025, 0.5, 0.975])
    assert got == pytest.approx(list(np.quantile(vals, [0.025, 0.5, 0.975])), rel=1e-12)


def _brute_knn(pts, k):
    ids = sorted(pts)
    out = {}
    for i in ids:
        d = sorted((float(np.sqrt(((np.array(pts[i]) - np.array(pts[j])) ** 2).sum())), j) for j in ids if j != i)
        out[i] = [j for _, j in d[:k]]
    return out


@pytest.mark.parametrize("cell_rows", [512, 16])
def test_exact_knn_matches_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(neighbours, "CELL_ROWS", cell_rows)
    rnd = np.random.default_rng(7)
    a = rnd.normal(0, 1, (240, 4)) * np.array([1000.0, 50.0, 1.0, 0.1])
    a[20:90] = a[20]  # many equal points
    a[140:150] = a[140:150] * 40  # far outliers
    pts = {100 + i: tuple(float(x) for x in row) for i, row in enumerate(a)}
    df = spark.createDataFrame([(i, *p) for i, p in pts.items()], "txn_id long, f0 double, f1 double, f2 double, f3 double")
    got = {}
    for r in neighbours.minority_knn(df, ["f0", "f1", "f2", "f3"], k=5).collect():
        got.setdefault(r.txn_id, []).append((r["rank"], r.neighbour_id))
    assert {i: [n for _, n in sorted(v)] for i, v in got.items()} == _brute_knn(pts, 5)


def test_knn_of_few_points(spark):
    points = spark.createDataFrame([(1, [0.0]), (2, [3.0]), (3, [3.0])], "id long, x array<double>")
    got = sorted(tuple(r) for r in neighbours.nearest_neighbours(points, 5).collect())
    assert got == [(1, 1, 2, 3.0), (1, 2, 3, 3.0), (2, 1, 3, 0.0), (2, 2, 1, 3.0), (3, 1, 2, 0.0), (3, 2, 1, 3.0)]
    assert neighbours.nearest_neighbours(points.limit(1), 5).count() == 0


def test_approximate_knn_gives_full_lists_of_near_points(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 64)
    x = np.random.default_rng(8).normal(0, 1, (1500, 3))
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, x array<double>")
    exact = {(r.id, r.neighbour_id) for r in neighbours.nearest_neighbours(points, 5).collect()}
    near = {(r.id, r.neighbour_id) for r in neighbours.nearest_neighbours(points, 5, approximate=True).collect()}
    assert len(near) == len(exact) == 5 * len(x) and len(near & exact) > 0.6 * len(exact)


def test_knn_sends_no_copy_of_a_point_for_every_ring(spark, monkeypatch, capsys):
    """Noise over twenty features rules out no ring, so points must not be shuffled once for each."""
    monkeypatch.setattr(neighbours, "CELL_ROWS", 32)
    x = np.random.default_rng(10).normal(0, 1, (400, 20))
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, x array<double>")
    found = neighbours.nearest_neighbours(points, 5)
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan and "SortMergeJoin" not in plan and "HashJoin" not in plan
    got = {}
    for r in found.collect():
        got.setdefault(r.id, []).append((r["rank"], r.neighbour_id))
    assert {i: [n for _, n in sorted(v)] for i, v in got.items()} == _brute_knn(dict(enumerate(x)), 5)


def test_knn_compares_as_many_points_at_any_size(spark):
    """Thirty features, made-up campaigns that grow in number: rows of the rings that a point has to visit."""
    compared = {}
    for n in (4_000, 40_000):
        rng = np.random.default_rng(9)
        centres = rng.normal(0, 5, (n // 400, 30))
        x = centres[rng.integers(0, len(centres), n)] + rng.normal(0, 0.3, (n, 30))
        points = spark.createDataFrame(pd.DataFrame({"id": range(n), "x": list(x)}))
        _, s = neighbours._in_cells(points, x[rng.choice(n, -(-n // neighbours.CELL_ROWS), replace=False)])
        some = x[:200]
        fifth = np.array([np.partition(np.sqrt(((v - x) ** 2).sum(axis=1)), 5)[5] for v in some])
        point, ring = neighbours.rings_within(some, fifth, s)
        compared[n] = len(ring) * neighbours.RING_ROWS / len(some)
    assert compared[40_000] < 2 * compared[4_000]


def test_long_runs_are_written_out_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(expand, "RANGE_ROWS", 100)
    runs = spark.createDataFrame([("a", 5, 2004), ("b", 7, 7), ("c", 3, 2)], "run string, first long, last long")
    rows = expand.expand_numbers(runs, F.col("first"), F.col("last"), "n").withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.run, r.n) for r in rows) == [("a", n) for n in range(5, 2005)] + [("b", 7)]
    assert len({r.task for r in rows}) > 3


def test_sampling_counts_are_exact_and_repeat(spark):
    df = spark.createDataFrame([(i * 5, float(i)) for i in range(97)], "txn_id long, x double")
    draws = sample_with_replacement(df, 1000, "over", "txn_id")
    got = draws.select("draw", "txn_id").collect()
    assert sorted(r.draw for r in got) == list(range(1000))
    again = sorted(tuple(r) for r in sample_with_replacement(df, 1000, "over", "txn_id").select("draw", "txn_id").collect())
    assert sorted(tuple(r) for r in got) == again
    low = smallest_by_hash(df, 13, "under", "txn_id").collect()
    assert len(low) == 13 and len({r.txn_id for r in low}) == 13
    all_h = sorted((r.draw_hash, r.txn_id) for r in smallest_by_hash(df, 97, "under", "txn_id").collect())
    assert sorted((r.draw_hash, r.txn_id) for r in low) == all_h[:13]


@pytest.mark.parametrize("kind", ["double", "long"])
def test_kth_smallest_needs_few_passes(spark, monkeypatch, kind):
    """Values whose gaps shrink by powers, extremes, both zeros and infinities, against sorting."""
    if kind == "double":
        vals = [s * (1 + 2.0**-e) for e in range(53) for s in (1, -1)] + [2.0**-e for e in range(1075)] + [0.0, -0.0, math.inf, -math.inf, 1.7e308, -1.7e308]
    else:
        vals = [(1 << 62) + (1 << e) for e in range(62)] + [-(1 << e) for e in range(63)] + [0, (1 << 63) - 1, -(1 << 63) + 1]
    rows = spark.createDataFrame([(7, v) for v in vals], f"key int, v {kind}").cache()
    passes, made = [], DataFrame.toArrow
    monkeypatch.setattr(DataFrame, "toArrow", lambda df: passes.append(1) or made(df))
    ks = range(1, len(vals) + 1, 1 if len(vals) < 200 else 9)
    assert selection.kth_smallest_by_key(rows, "key", "v", [(7, k) for k in ks]) == [sorted(vals)[k - 1] for k in ks]
    assert len(passes) <= 8


def test_kth_pair_inside_a_large_tie(spark):
    rows = [(i, 5.0 if i % 3 else float(i)) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, key double")
    expected = sorted((k, i) for i, k in rows)
    for k in [1, 150, 399, 400, 401, 600]:
        got = selection.kth_smallest_pair(df, F.col("key"), F.col("id"), k)
        assert got == expected[k - 1]


def test_keyed_selection_narrows_exactly(spark):
    rnd = np.random.default_rng(4)
    data = {0: rnd.standard_t(3, 2000), 1: np.round(rnd.normal(0, 1, 1500), 1), 2: np.full(700, -2.0)}
    rows = [(k, float(v)) for k, vs in data.items() for v in vs]
    long = spark.createDataFrame(rows, "key long, v double")
    targets = [(0, 1), (0, 50), (0, 1999), (1, 700), (1, 1500), (2, 350)]
    got = selection.kth_smallest_by_key(long, "key", "v", targets, {k: len(v) for k, v in data.items()})
    assert got == [float(np.sort(data[k])[i - 1]) for k, i in targets]


def test_partial_dependence_of_any_score(spark):
    """A score that is neither linear nor monotone, with ties and rows that have none, against NumPy."""
    rng = np.random.default_rng(5)
    data = pd.DataFrame({"a": rng.normal(size=3000), "b": rng.exponential(size=3000)})

    def predict(block):
        score = np.round(np.sin(3 * block["a"]) * block["b"], 2).to_numpy()
        return np.where(block["b"] > 4, np.nan, score)

    got = dependence.score_partial_dependence(spark.createDataFrame(data).repartition(5), predict, ["a", "b"], 4).toPandas()
    assert list(zip(got["var_name"], got["grid_index"])) == [(f, i) for f in "ab" for i in range(4)]
    for r in got.itertuples():
        scores = predict(data.assign(**{r.var_name: r.var_value}))
        scores = scores[~np.isnan(scores)]
        if len(scores):
            assert (r.mean_prob, r.lower, r.upper) == pytest.approx((scores.mean(), *np.quantile(scores, [0.025, 0.975])), abs=1e-12)
        else:
            assert np.isnan([r.mean_prob, r.lower, r.upper]).all()
    none = spark.createDataFrame([], "a double, b double")
    assert dependence.score_partial_dependence(none, predict, ["a", "b"]).isEmpty()


def test_score_counts_take_the_same_memory_however_many_rows():
    rng = np.random.default_rng(6)
    found, blocks = histograms.Buckets(2, selection.PARTS), [np.sort(rng.random(1000)) for _ in range(300)]
    tracemalloc.start()
    for v in blocks:
        found.add(1, v, np.floor(v * (selection.PARTS - 1)).astype(np.int64))
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 100_000  # lists of the blocks' buckets would take megabytes
    values, got = pd.Series(np.concatenate(blocks)), found.filled()
    expected = values.groupby(np.floor(values * (selection.PARTS - 1))).agg(["count", "min", "max", "sum"])
    assert (got["_of"] == 1).all() and got["_bucket"].tolist() == expected.index.tolist()
    assert got[["n", "low", "high"]].to_numpy().tolist() == expected[["count", "min", "max"]].to_numpy().tolist()
    assert got["total"].to_numpy() == pytest.approx(expected["sum"].to_numpy())
