"""Fitted models against an independent NumPy Newton solve, and the laws
that tie the strategies together."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarefit import FEATURES
from rarefit.operators import logistic
from rarefit.operators.logistic import fit_logistic
from rarefit.operators.sampling import class_totals
from rarefit.plans import strategies
from rarefit.plans.common import load_complete


def _newton(x, y, w=None, iters=60):
    X = np.column_stack([np.ones(len(x)), x])
    w = np.ones(len(y)) if w is None else w
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(X @ b)))
        H = X.T @ (X * (w * p * (1 - p))[:, None])
        step = np.linalg.solve(H, X.T @ (w * (y - p)))
        b += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-(X @ b)))
    H = X.T @ (X * (w * p * (1 - p))[:, None])
    return b, np.sqrt(np.diag(np.linalg.inv(H)))


@pytest.fixture(scope="module")
def complete(spark, data_dir):
    return load_complete(spark, f"{data_dir}/sf0.01").persist()


def test_base_fit_matches_newton(spark, complete):
    rows = complete.select(*FEATURES, "label").toPandas()
    b, se = _newton(rows[FEATURES].to_numpy(), rows["label"].to_numpy().astype(float))
    fit = fit_logistic(complete, FEATURES)
    got = np.array([fit.intercept] + fit.coefficients)
    assert np.allclose(got, b, rtol=1e-6, atol=1e-9)
    assert np.allclose(np.array(fit.std_errors), se, rtol=1e-5)
    mean = complete.select(F.avg(fit.prob())).first()[0]
    p, n = class_totals(complete)
    assert mean == pytest.approx(p / (p + n), rel=1e-6)


def test_weighting_strategies_agree(spark, complete):
    totals = class_totals(complete)
    down = strategies.fit_strategy(strategies.training_set("weight_down", complete, totals))
    up = strategies.fit_strategy(strategies.training_set("weight_up", complete, totals))
    assert np.allclose([down.intercept] + down.coefficients, [up.intercept] + up.coefficients, rtol=1e-6, atol=1e-9)
    scaled = down.with_weights_times(totals[1] / totals[0])
    assert np.allclose(scaled.std_errors, up.std_errors, rtol=1e-8)
    assert (scaled.deviance, scaled.null_deviance) == pytest.approx((up.deviance, up.null_deviance))


def test_shared_passes_give_every_strategy_its_own_model(spark, data_dir):
    """Each model against a plain solve over that strategy's training table, at a scale where all six exist."""
    rows = load_complete(spark, f"{data_dir}/sf0.1").persist()
    totals = class_totals(rows)
    fits, left_out = strategies.strategy_fits(rows, totals)
    assert list(fits) == strategies.STRATEGIES and not left_out
    for s, fit in fits.items():
        ts = strategies.training_set(s, rows, totals)
        table = ts.rows.toPandas()
        y, w = table["label"].to_numpy(float), table[ts.weight_col].to_numpy() if ts.weight_col else np.ones(len(table))
        b, se = _newton(table[FEATURES].to_numpy(), y, w)
        assert np.allclose([fit.intercept, *fit.coefficients], b, rtol=1e-9, atol=1e-12)
        assert np.allclose(fit.std_errors, se, rtol=1e-7)
        logit = b[0] + table[FEATURES].to_numpy() @ b[1:]
        assert fit.deviance == pytest.approx(2 * np.sum(w * np.logaddexp(0, np.where(y > 0, -logit, logit))), rel=1e-9)
    rows.unpersist()


def test_fit_equals_mllib(spark, complete):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    data = VectorAssembler(inputCols=FEATURES, outputCol="x").transform(complete)
    theirs = GeneralizedLinearRegression(family="binomial", featuresCol="x", labelCol="label", tol=1e-10, maxIter=50).fit(data)
    ours = fit_logistic(complete, FEATURES)
    assert np.allclose(ours.coefficients, theirs.coefficients, rtol=1e-6, atol=1e-10)
    assert ours.deviance == pytest.approx(theirs.summary.deviance) and ours.null_deviance == pytest.approx(theirs.summary.nullDeviance)
    table = ours.summary_table(spark).toPandas()
    p = theirs.summary.pValues
    assert np.allclose(table["p_value"], [p[-1], *p[:-1]], rtol=1e-4, atol=1e-12)


def _rows(spark, x, y):
    return spark.createDataFrame([(*map(float, v), int(label)) for v, label in zip(x, y)], ", ".join(f"f{i} double" for i in range(x.shape[1])) + ", label int")


def test_data_without_a_finite_optimum(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(0, 1, (300, 2))
    clear = fit_logistic(_rows(spark, x, x[:, 0] + 2 * x[:, 1] > 0.3), ["f0", "f1"], require_convergence=False)
    assert clear.failure == "the classes are separable" and clear.iterations < 15
    # Overlapping but for one value of f1 at which only ones occur: its coefficient has no end.
    x[:, 1] = rng.random(300) < 0.2
    y = (x[:, 0] + rng.normal(0, 1, 300) > 0) | (x[:, 1] > 0)
    assert fit_logistic(_rows(spark, x, y), ["f0", "f1"], require_convergence=False).failure
    twice = np.column_stack([x[:, 0], 3 - 2 * x[:, 0]])
    assert fit_logistic(_rows(spark, twice, y), ["f0", "f1"], require_convergence=False).failure == "features are collinear"
    assert fit_logistic(_rows(spark, x, np.ones(300)), ["f0"], require_convergence=False).failure == "only one class"


def test_barely_overlapping_classes_are_no_failure(spark):
    """One row on the wrong side is enough for a finite optimum."""
    x = np.linspace(-3, 3, 200)[:, None]
    y = x[:, 0] > 0
    y[97] = True
    b, _ = _newton(x, y.astype(float))
    assert fit_logistic(_rows(spark, x, y), ["f0"]).coefficients == pytest.approx(b[1:])


def test_standard_errors_of_nearly_collinear_features(spark, monkeypatch):
    """Against a QR decomposition of all rows in one place, with partial results merged two by two."""
    monkeypatch.setattr(logistic, "MERGED", 2)
    rng = np.random.default_rng(6)
    a = rng.normal(0, 1, 2000)
    x = np.column_stack([a, a + 1e-6 * rng.normal(0, 1, 2000)])
    y = rng.random(2000) < 1 / (1 + np.exp(-a))
    fit = fit_logistic(_rows(spark, x, y).repartition(7), ["f0", "f1"])
    design = np.column_stack([np.ones(2000), x])
    p = 1 / (1 + np.exp(-design @ [fit.intercept, *fit.coefficients]))
    r = np.linalg.qr(design * np.sqrt(p * (1 - p))[:, None], mode="r")
    assert np.allclose(fit.std_errors, np.linalg.norm(np.linalg.inv(r), axis=1), rtol=1e-8)


def test_training_set_sizes(spark, complete):
    p, n = class_totals(complete)
    counts = {}
    for s in ["oversample", "undersample", "smote"]:
        rows = strategies.training_set(s, complete, (p, n)).rows
        counts[s] = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    assert counts["oversample"] == {0: n, 1: n}
    assert counts["undersample"] == {0: p, 1: p}
    assert counts["smote"] == {0: n, 1: p + p * ((n - p) // p)}


def test_scoring_all_models_equals_each_on_its_own(spark):
    """Bit for bit, with rows that miss a feature, and by an expression that is as long for many models as for one."""
    fit = lambda a, b, c: logistic.LogisticFit(["x", "y"], a, [b, c], None, 1, 0.0, 0.0)
    fits = {"one": fit(0.1, 0.7, -1.3), "it's \\ two": fit(-3.0, 1e-9, 0.3), "three": fit(800.0, 0.0, 5.0)}
    rows = spark.createDataFrame([(1, 0.3, 7.1), (2, -1e3, 2.2), (3, None, 1.0), (4, 0.5, float("nan"))], "id long, x double, y double")
    got = {(r.id, r.type): r.prob for r in logistic.score_models(rows, fits, ["id"]).collect()}
    expected = {(r.id, name): r.prob for name, f in fits.items() for r in rows.select("id", f.prob().alias("prob")).collect()}
    assert got == expected and len(got) == 12
    exponentials = lambda some: logistic.score_models(rows, some, ["id"])._jdf.queryExecution().optimizedPlan().toString().lower().count("exp(")
    assert exponentials(fits) == exponentials({"one": fits["one"]}) == 1
