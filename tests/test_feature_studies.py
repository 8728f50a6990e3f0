"""Models with other training rows or features than the base model, against plain NumPy calculations."""

import numpy as np
import pandas as pd
import pytest
from test_fits import _newton
from test_reports import _metrics, _transactions

from rarefit import FEATURES
from rarefit.operators.sampling import class_totals
from rarefit.plans import feature_studies, strategies
from rarefit.plans.common import load_complete


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def rows(folder):
    found = _transactions(folder).dropna(subset=["label", *FEATURES])
    return found[np.isfinite(found[FEATURES]).all(axis=1)]


def _ranked_metrics(rows, logit):
    order = rows.assign(logit=logit).sort_values(["logit", "txn_id"], ascending=[False, True])
    return _metrics(order["label"].to_numpy(int))


def test_card_history_model(spark, folder, rows):
    every = _transactions(folder)
    history = []
    for r in rows.itertuples():
        day = every[(every["card_id"] == r.card_id) & (every["time"] >= r.time - 86400) & (every["time"] < r.time)]
        amounts = day["amount"][np.isfinite(day["amount"])]
        history.append((len(day), amounts.mean() if len(amounts) else 0.0))
    x = np.column_stack([rows[FEATURES].to_numpy(), np.array(history)])
    got = {r.type: r for r in feature_studies.card_history_model(spark, folder).collect()}
    for name, columns in (("without_history", 30), ("with_history", 32)):
        b, _ = _newton(x[:, :columns], rows["label"].to_numpy(float))
        assert got[name].converged
        assert (got[name].average_precision, got[name].auc) == pytest.approx(_ranked_metrics(rows, b[0] + x[:, :columns] @ b[1:]))


def test_day_part_dependence(spark, folder, rows):
    part = (rows["time"] // 21600).astype(int) % 4
    others = [f for f in FEATURES if f != "time"]
    levels = np.column_stack([part == p for p in (1, 2, 3)]).astype(float)
    b, _ = _newton(np.column_stack([rows[others].to_numpy(), levels]), rows["label"].to_numpy(float))
    rest = b[0] + rows[others].to_numpy() @ b[1:30]
    got = {r.day_part: r for r in feature_studies.day_part_dependence(spark, folder).collect()}
    for p, name in enumerate(["night", "morning", "afternoon", "evening"]):
        prob = 1 / (1 + np.exp(-(rest + [0, *b[30:]][p])))
        want = (prob.mean(), *np.quantile(prob, [0.025, 0.975]))
        assert got[name].rows == (part == p).sum() and (got[name].mean_prob, got[name].lower, got[name].upper) == pytest.approx(want)


def test_studies_of_separable_classes(spark, data_dir):
    """Seven frauds and 30 features: every part and type is still reported."""
    folder = f"{data_dir}/sf0.001"
    assert [(r.converged, r.auc) for r in feature_studies.card_history_model(spark, folder).collect()] == [(False, None)] * 2
    parts = feature_studies.day_part_dependence(spark, folder).collect()
    assert len(parts) == 4 and all(r.rows and r.mean_prob is None for r in parts)


def test_strategy_jobs_match_plain_metrics(spark, data_dir):
    """The comparison and two single jobs, at a scale where every strategy has a model."""
    folder = f"{data_dir}/sf0.1"
    complete = load_complete(spark, folder).persist()
    fits, _ = strategies.strategy_fits(complete, class_totals(complete))
    rows = complete.toPandas()
    complete.unpersist()
    want = {}
    for s, fit in fits.items():
        prob = 1 / (1 + np.exp(-(fit.intercept + rows[FEATURES].to_numpy() @ np.array(fit.coefficients))))
        want[s] = _ranked_metrics(rows, prob)
    got = {r.type: (r.average_precision, r.auc) for r in strategies.fraud_strategy_comparison(spark, folder).collect()}
    assert got.keys() == want.keys()
    for s in got:
        assert got[s] == pytest.approx(want[s], rel=1e-6)
    for job in (strategies.strategy_undersample, strategies.strategy_weight_up):
        (r,) = job(spark, folder).collect()
        assert (r.average_precision, r.auc) == pytest.approx(want[r.type], rel=1e-6)
