"""Reports on scorers and strategies against plain NumPy calculations."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from rarefit import FEATURES
from rarefit.plans import strategy_reports
from rarefit.plans.common import write_modelling_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def _scorers(folder):
    terms = pd.read_parquet(f"{folder}/scorer_terms.parquet").drop_duplicates(["model_tag", "term"])
    return {tag: dict(zip(t["term"].str.lower(), t["value"])) for tag, t in terms.groupby("model_tag")}


def _logit(rows, coefficients):
    return coefficients.get("(intercept)", 0.0) + sum(v * rows[f] for f, v in coefficients.items() if f != "(intercept)")


def _transactions(folder):
    rows = pd.read_parquet(f"{folder}/card_txn.parquet").drop_duplicates("txn_id")
    rows.columns = rows.columns.str.lower()
    rows["label"] = rows["class"].str.strip().map({"1": 1, "0": 0})
    return rows


def _ranked(rows, coefficients):
    rows = rows.assign(logit=_logit(rows, coefficients)).dropna(subset=["logit", "label"])
    return rows.sort_values(["logit", "txn_id"], ascending=[False, True])


def _metrics(y):
    y = np.asarray(y)
    tp, k, p, n = np.cumsum(y), np.arange(1, len(y) + 1), y.sum(), (1 - y).sum()
    return (tp / k)[y == 1].sum() / p, tp[y == 0].sum() / p / n


def test_strategy_reports_without_any_model(spark, folder):
    """Seven frauds and 30 features are separable, so no strategy has a model."""
    held_out = strategy_reports.strategy_holdout_evaluation(spark, folder).collect()
    assert len(held_out) == 6 and all(not r.converged and r.auc is None for r in held_out)


def test_calibration_and_swapped_classes(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = write_modelling_rows(spark, folder)
    table = strategy_reports.calibration_table(spark, folder).toPandas()
    base = table[table["type"] == "base"]
    assert base["rows"].sum() == rows.count() and "undersample" not in set(table["type"])
    assert (base["rows"] * base["mean_prob"]).sum() == pytest.approx(base["positives"].sum(), rel=1e-6)
    swapped = rows.selectExpr("txn_id", *FEATURES, "1 - label AS label")
    plain = {r.type: r for r in strategy_reports.compare_for_positive_class(rows).collect()}
    for r in strategy_reports.compare_for_positive_class(swapped, positive=0).collect():
        assert r == plain[r.type] or (r.average_precision, r.auc) == pytest.approx((plain[r.type].average_precision, plain[r.type].auc))
