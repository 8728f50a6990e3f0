"""Small hand-made inputs with known answers."""

import math

import pytest
from pyspark.sql import functions as F

from rarefit.functions.columns import cast_label, draw_hash, sigmoid
from rarefit.operators.curves import curve_summary, ranked_curve, with_rates
from rarefit.operators.dependence import linear_partial_dependence, pd_point
from rarefit.operators.logistic import FitDidNotConverge, fit_logistic
from rarefit.operators.prepare import lowercase_columns
from rarefit.operators.profile import column_report
from rarefit.operators.smote import TooFewPositives, smote_synthetic
from rarefit.operators.neighbours import minority_knn

TIE_PROBS = [0.9, 0.8, 0.8, 0.6, 0.4, 0.3, 0.2, 0.1]


def _summary(spark, labels, ranges=None):
    df = spark.createDataFrame(
        [("m", i + 1, p, y) for i, (p, y) in enumerate(zip(TIE_PROBS, labels))],
        "model_tag string, txn_id long, prob double, label int",
    )
    c = ranked_curve(df, "prob", "model_tag", ranges=ranges)
    return curve_summary(c, "model_tag").first()


@pytest.mark.parametrize("ranges", [1, 4])
def test_tie_rule_of_average_precision_and_auc(spark, ranges):
    s = _summary(spark, [1, 0, 1, 0, 1, 0, 0, 0], ranges)
    assert s["average_precision"] == pytest.approx(0.755556, abs=1e-6)
    assert s["auc"] == pytest.approx(0.8, abs=1e-6)
    swapped = _summary(spark, [1, 1, 0, 0, 1, 0, 0, 0], ranges)
    assert swapped["average_precision"] == pytest.approx(0.866667, abs=1e-6)
    assert swapped["auc"] == pytest.approx(0.866667, abs=1e-6)


def test_all_scores_tied_ranks_by_id(spark):
    df = spark.createDataFrame([("m", i, 0.5, y) for i, y in [(3, 1), (1, 0), (2, 1), (4, 0)]],
                               "model_tag string, txn_id long, prob double, label int")
    rows = with_rates(ranked_curve(df, "prob", "model_tag")).orderBy("rank").collect()
    assert [r.txn_id for r in rows] == [1, 2, 3, 4]
    assert [r.tp for r in rows] == [0, 1, 2, 2]
    assert rows[-1].recall == 1.0 and rows[-1].fpr == 1.0


def test_one_class_only_gives_null_metrics(spark):
    df = spark.createDataFrame([("m", i, 0.1 * i, 0) for i in range(1, 5)],
                               "model_tag string, txn_id long, prob double, label int")
    s = curve_summary(ranked_curve(df, "prob", "model_tag"), "model_tag").first()
    assert s["average_precision"] is None and s["auc"] is None


def _two_by_two(spark):
    rows = [(i, 0.0, 1 if i == 0 else 0) for i in range(10)] + [(10 + i, 1.0, 1 if i < 3 else 0) for i in range(6)]
    return spark.createDataFrame(rows, "id long, x double, label int")


def test_two_by_two_fit(spark):
    df = _two_by_two(spark)
    fit = fit_logistic(df, ["x"])
    assert fit.intercept == pytest.approx(-2.197225, abs=1e-6)
    assert fit.coefficients[0] == pytest.approx(2.197225, abs=1e-6)
    assert fit.std_errors[0] == pytest.approx(1.054093, abs=1e-6)
    assert fit.std_errors[1] == pytest.approx(1.333333, abs=1e-6)
    assert fit.deviance == pytest.approx(14.819426, abs=1e-6)
    assert fit.null_deviance == pytest.approx(17.994725, abs=1e-6)
    down = fit_logistic(df.withColumn("w", F.when(F.col("label") == 0, 1 / 3).otherwise(1.0)), ["x"], weight_col="w")
    assert down.intercept == pytest.approx(-1.098612, abs=1e-6)
    assert down.coefficients[0] == pytest.approx(2.197225, abs=1e-6)
    assert down.deviance == pytest.approx(8.997362, abs=1e-6)
    up = fit_logistic(df.withColumn("w", F.when(F.col("label") == 1, 3.0).otherwise(1.0)), ["x"], weight_col="w")
    assert up.std_errors[0] == pytest.approx(0.666667, abs=1e-6)
    assert up.deviance == pytest.approx(26.992087, abs=1e-6)


def test_mean_probability_equals_class_share(spark):
    df = _two_by_two(spark)
    fit = fit_logistic(df, ["x"])
    mean = df.select(F.avg(fit.prob())).first()[0]
    assert mean == pytest.approx(4 / 16, abs=1e-9)


def test_separable_classes_raise(spark):
    df = spark.createDataFrame([(i, float(i), int(i >= 5)) for i in range(10)], "id long, x double, label int")
    with pytest.raises(FitDidNotConverge):
        fit_logistic(df, ["x"])
    assert not fit_logistic(df, ["x"], require_convergence=False).converged


def test_collinear_features_raise(spark):
    rows = [(i, float(i % 7), 2.0 * (i % 7), int(i % 3 == 0)) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, a double, b double, label int")
    with pytest.raises(FitDidNotConverge):
        fit_logistic(df, ["a", "b"])


def test_partial_dependence_fixture(spark):
    rows = spark.createDataFrame([(1.0, 0.0), (2.0, 1.0), (3.0, 0.0), (4.0, 2.0)], "a double, b double")
    out = linear_partial_dependence(rows, -1.0, [("a", 0.5), ("b", -1.0)], ["a"], 3).orderBy("grid_index").collect()
    expected = [
        (-0.030349, 0.174075, 0.052061, 0.265968),
        (2.5, 0.398305, 0.161005, 0.562177),
        (5.030349, 0.661696, 0.399481, 0.819827),
    ]
    for r, e in zip(out, expected):
        assert (r.var_value, r.mean_prob, r.lower, r.upper) == pytest.approx(e, abs=1e-6)


def test_fast_partial_dependence_equals_rescoring(spark):
    rows = spark.createDataFrame([(float(i), float(i * i % 7), float(i % 3)) for i in range(40)], "a double, b double, c double")
    terms = [("a", 0.05), ("b", -0.4), ("c", 0.9)]
    fast = {(r.var_name, r.grid_index): r for r in linear_partial_dependence(rows, -0.5, terms, ["a", "b", "c"], 4).collect()}
    for (f, i), r in fast.items():
        score = sigmoid(F.lit(-0.5) + sum((F.lit(v) * F.col(n) for n, v in terms), F.lit(0.0)))
        slow = pd_point(rows, score, f, r.var_value).first()
        assert slow.mean_prob == pytest.approx(r.mean_prob, rel=1e-12)
        assert slow.lower == pytest.approx(r.lower, rel=1e-9)
        assert slow.upper == pytest.approx(r.upper, rel=1e-9)


def test_extreme_logits(spark):
    df = spark.createDataFrame([(-800.0,), (0.0,), (37.0,), (709.0,), (710.0,), (-37.0,)], "logit double")
    probs = [r[0] for r in df.select(sigmoid("logit")).collect()]
    assert probs[:5] == [0.0, 0.5, 1.0, 1.0, 1.0]
    assert all(not math.isnan(p) for p in probs)


def _geometry(spark, extra_negatives=12):
    pos = [(1, 0.0, 0.0, 1), (2, 1.0, 0.0, 1), (3, 0.0, 2.0, 1), (4, 5.0, 5.0, 1)]
    neg = [(100 + i, 10.0 + i, -3.0 * i, 0) for i in range(extra_negatives)]
    return spark.createDataFrame(pos + neg, "txn_id long, x double, y double, label int")


def test_neighbour_lists_with_two_neighbours(spark):
    pos = _geometry(spark).filter("label = 1")
    got = {}
    for r in minority_knn(pos, ["x", "y"], k=2).collect():
        got.setdefault(r.txn_id, []).append((r["rank"], r.neighbour_id))
    assert {k: [n for _, n in sorted(v)] for k, v in got.items()} == {1: [2, 3], 2: [1, 3], 3: [1, 2], 4: [3, 2]}


def test_smote_rows_lie_on_segments(spark):
    df = _geometry(spark)
    syn = smote_synthetic(df, ["x", "y"], k=2).collect()
    assert len(syn) == 4 * 2
    pts = {1: (0.0, 0.0), 2: (1.0, 0.0), 3: (0.0, 2.0), 4: (5.0, 5.0)}
    for r in syn:
        (x0, y0), (x1, y1) = pts[r.source_id], pts[r.neighbour_id]
        assert 0.0 <= r.gap < 1.0 and r.label == 1
        assert r.x == pytest.approx(x0 + r.gap * (x1 - x0)) and r.y == pytest.approx(y0 + r.gap * (y1 - y0))


def test_smote_needs_more_positives_than_neighbours(spark):
    df = _geometry(spark).filter("txn_id <> 4 or label = 0")
    with pytest.raises(TooFewPositives):
        smote_synthetic(df, ["x", "y"], k=3)


def test_dirty_input_profile(spark):
    # Made-up dirty rows: a null feature, a NaN feature and an unknown label.
    df = spark.createDataFrame(
        [(0.0, 1.0, "a", "0"), (1.0, None, "b", "1"), (2.0, float("nan"), None, "0"), (3.0, 4.0, "d", "2")],
        "Time double, V1 double, Note string, Class string",
    )
    report = {c["column"]: c for c in column_report(lowercase_columns(df))}
    assert [report[c]["missing"] for c in ["time", "v1", "note", "class"]] == [0, 2, 1, 0]
    assert report["time"]["mean"] == 1.5 and report["v1"]["mean"] is None
    labels = [r[0] for r in df.select(cast_label("Class")).collect()]
    assert labels == [0, 1, 0, None]


def test_label_text_variants(spark):
    # Made-up label spellings as they arrive in dirty deliveries.
    raw = [" 1", "0\t", "NA", "", "2", None, "1", "0", " 0 "]
    df = spark.createDataFrame([(v,) for v in raw], "c string")
    assert [r[0] for r in df.select(cast_label("c")).collect()] == [1, 0, None, None, None, None, 1, 0, 0]


def test_lowercase_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "Amount long, amount long")
    with pytest.raises(ValueError):
        lowercase_columns(df)


def test_hash_draw_matches_the_published_value(spark):
    assert spark.range(1).select(draw_hash("label", F.lit(0))).first()[0] == 196492243169697
