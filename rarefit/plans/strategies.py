"""The six class-imbalance strategies and the jobs that compare them.

Every strategy fits the same unpenalised logistic regression of the label on
an intercept and the 30 features; they differ only in the training set:

* ``base``: the complete rows as they are;
* ``weight_down``: class 0 weighs P/N;  ``weight_up``: class 1 weighs N/P;
* ``oversample``: the N negatives plus N positives drawn with replacement by
  ``H('over', k)`` (the draws replace the original positives);
* ``undersample``: the P positives plus the min(P, N) negatives with the
  smallest ``(H('under', txn_id), txn_id)``;
* ``smote``: the complete rows plus floor((N - P) / P) synthetic positives
  per positive (K = 5 nearest positives).

A comparison fits all of them in shared passes over one table
(``joint_training_rows``).  All six models are evaluated on the complete rows (in-sample), ranked by
probability descending, then txn_id.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit import FEATURES
from rarefit.operators.curves import curve_summary, ranked_curve, with_rates
from rarefit.operators.logistic import FitDidNotConverge, LogisticFit, fit_logistic, fit_models, score_models
from rarefit.operators.neighbours import minority_knn
from rarefit.operators.profile import class_balance, missing_counts
from rarefit.operators.sampling import among_smallest, class_totals, sample_with_replacement, smallest_by_hash
from rarefit.operators.smote import TooFewPositives, copies_per_positive, smote_synthetic, smote_table
from rarefit.operators.weights import with_class_weights
from rarefit.plans.common import load_complete, load_transactions, output_dir, write_table
from rarefit.sources.tables import read_card_txn

STRATEGIES = ["base", "weight_down", "weight_up", "oversample", "undersample", "smote"]
K_NEIGHBOURS = 5


@dataclass
class TrainingSet:
    strategy: str
    rows: DataFrame
    weight_col: str | None


def oversampled(complete: DataFrame, totals: tuple[int, int], features=FEATURES) -> DataFrame:
    """All negatives (draw null) plus N drawn positives (draw = k)."""
    p, n = totals
    negatives = complete.filter(F.col("label") == 0).select(
        "txn_id", F.lit(None).cast("bigint").alias("draw"), *features, "label"
    )
    positives = complete.filter(F.col("label") == 1)
    draws = sample_with_replacement(positives, n, "over", "txn_id", size=p)
    return negatives.unionByName(draws.select("txn_id", "draw", *features, "label"))


def undersampled(complete: DataFrame, totals: tuple[int, int], features=FEATURES) -> DataFrame:
    """All positives plus the min(P, N) negatives of smallest hash."""
    p, n = totals
    positives = complete.filter(F.col("label") == 1)
    negatives = smallest_by_hash(complete.filter(F.col("label") == 0), min(p, n), "under", "txn_id", size=n)
    return positives.select("txn_id", *features, "label").unionByName(
        negatives.select("txn_id", *features, "label")
    )


def training_set(strategy: str, complete: DataFrame, totals: tuple[int, int]) -> TrainingSet:
    if strategy == "base":
        return TrainingSet(strategy, complete, None)
    if strategy in ("weight_down", "weight_up"):
        return TrainingSet(strategy, with_class_weights(complete, totals=totals), strategy)
    if strategy == "oversample":
        return TrainingSet(strategy, oversampled(complete, totals), None)
    if strategy == "undersample":
        return TrainingSet(strategy, undersampled(complete, totals), None)
    if strategy == "smote":
        return TrainingSet(strategy, smote_table(complete, FEATURES, K_NEIGHBOURS, totals=totals), None)
    raise ValueError(f"unknown strategy {strategy!r}")


def fit_strategy(ts: TrainingSet, require_convergence: bool = True) -> LogisticFit:
    return fit_logistic(ts.rows, FEATURES, "label", ts.weight_col, require_convergence=require_convergence)


def _prepared(spark: SparkSession, folder: str) -> tuple[DataFrame, tuple[int, int]]:
    complete = load_complete(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    return complete, class_totals(complete)


def _train_counts(strategy: str, totals: tuple[int, int]) -> tuple[int, int]:
    """Rows and positives of a training set.  The draws are exact, so the
    sizes follow from P and N without counting the rows again."""
    p, n = totals
    if strategy == "oversample":
        return (2 * n, n) if p else (n, 0)
    if strategy == "undersample":
        return p + min(p, n), p
    if strategy == "smote":
        extra = p * copies_per_positive(p, n)
        return p + n + extra, p + extra
    return p + n, p


def strategy_job(spark: SparkSession, folder: str, strategy: str, out_dir: str | None = None) -> DataFrame:
    """Build one strategy's training set, fit, score every complete row, rank,
    write the curve (and the weighted training table for weights), and
    return ``type, train_rows, train_positives, average_precision, auc``."""
    out = output_dir(spark, out_dir, f"strategy_{strategy}")
    complete, totals = _prepared(spark, folder)
    ts = training_set(strategy, complete, totals)
    if ts.weight_col:
        write_table(ts.rows, f"{out}/training")
    fit = fit_strategy(ts)
    n_train, p_train = _train_counts(strategy, totals)
    scored = complete.select(F.lit(strategy).alias("type"), "txn_id", "label", fit.prob().alias("prob"))
    curve = ranked_curve(scored, "prob", "type")
    written = write_table(curve.select("type", "txn_id", "prob", "label", "rank", "tp", "_P", "_N"), f"{out}/curve")
    summary = curve_summary(written, "type").select("type", "average_precision", "auc")
    complete.unpersist()
    return summary.select(
        "type",
        F.lit(n_train).cast("bigint").alias("train_rows"),
        F.lit(p_train).cast("bigint").alias("train_positives"),
        "average_precision",
        "auc",
    )


def _job(strategy: str) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
        return strategy_job(spark, folder, strategy, out_dir)

    run.__name__ = f"strategy_{strategy}"
    run.__doc__ = f"Whole job for strategy {strategy}: fit, score, rank and report AP and AUC."
    return run


strategy_base = _job("base")
strategy_weight_down = _job("weight_down")
strategy_weight_up = _job("weight_up")
strategy_oversample = _job("oversample")
strategy_undersample = _job("undersample")
strategy_smote = _job("smote")


def joint_training_rows(rows: DataFrame, totals: tuple[int, int], features=FEATURES) -> tuple[DataFrame, dict[str, str]]:
    """One table that holds every strategy's training set: a strategy's weight
    says how often, or how strongly, it uses a row.  Returns the table and, for
    strategies that cannot be built, the reason.

    Drawn positives weigh as often as they were drawn, and negatives that the undersample leaves out weigh
    nothing.  Only synthetic positives are rows of their own."""
    p, n = totals
    if not (p and n):
        return rows.limit(0), {s: "one class is missing" for s in STRATEGIES}
    positive, one, none = F.col("label") == 1, F.lit(1.0), F.lit(0.0)
    draws = sample_with_replacement(rows.where(positive).select("txn_id"), n, "over", "txn_id", size=p)
    drawn = draws.groupBy(F.col("txn_id").alias("_drawn")).agg(F.count("*").cast("double").alias("_times"))
    kept = among_smallest(rows.where(~positive), min(p, n), "under", "txn_id", size=n)
    weighed = rows.join(drawn, rows["txn_id"] == drawn["_drawn"], "left").select(
        *features, "label", one.alias("base"), F.when(positive, one).otherwise(p / n).alias("weight_down"),
        F.when(positive, F.coalesce("_times", none)).otherwise(one).alias("oversample"),
        F.when(positive | kept, one).otherwise(none).alias("undersample"), one.alias("smote"),
    )
    if p <= K_NEIGHBOURS:
        return weighed, {"smote": f"{p} positives are too few for {K_NEIGHBOURS} neighbours"}
    synthetic = smote_synthetic(rows, features, K_NEIGHBOURS, totals=totals)
    others = [none.alias(s) for s in ("base", "weight_down", "oversample", "undersample")]
    return weighed.unionByName(synthetic.select(*features, "label", *others, one.alias("smote"))), {}


def strategy_fits(rows: DataFrame, totals: tuple[int, int]) -> tuple[dict[str, LogisticFit], dict[str, str]]:
    """The models of all strategies that can be built, fitted in shared passes, and why others cannot.

    Both weightings differ by a constant factor, so one fit serves both."""
    table, left_out = joint_training_rows(rows, totals)
    fitted = [s for s in STRATEGIES if s not in left_out and s != "weight_up"]
    if not fitted:
        return {}, left_out
    fits = fit_models(table, FEATURES, {s: s for s in fitted})
    p, n = totals
    fits["weight_up"] = fits["weight_down"].with_weights_times(n / p)
    return {s: fits[s] for s in STRATEGIES if s in fits}, left_out


def _all_fits(complete: DataFrame, totals: tuple[int, int]) -> dict[str, LogisticFit]:
    """Every strategy's model; fails if one cannot be built or does not converge."""
    fits, left_out = strategy_fits(complete, totals)
    for s, reason in left_out.items():
        raise (TooFewPositives if s == "smote" else FitDidNotConverge)(f"strategy {s}: {reason}")
    return {s: fit.require_convergence() for s, fit in fits.items()}


def stacked_curves(complete: DataFrame, fits: dict[str, LogisticFit]) -> DataFrame:
    """Every strategy's ranked curve with rates, one row per (type, txn_id)."""
    return with_rates(ranked_curve(score_models(complete, fits, ["txn_id", "label"]), "prob", "type"))


CURVE_COLUMNS = ["type", "txn_id", "prob", "label", "rank", "tp", "recall", "precision", "fpr", "ap_term", "auc_term"]


def compare_curves(spark: SparkSession, folder: str) -> DataFrame:
    """The six strategies' curves stacked and tagged."""
    complete, totals = _prepared(spark, folder)
    fits = _all_fits(complete, totals)
    return stacked_curves(complete, fits).select(*CURVE_COLUMNS)


def compare_strategies(spark: SparkSession, folder: str) -> DataFrame:
    """AUC and average precision per strategy from the stacked curves."""
    curves = compare_curves(spark, folder)
    return curves.groupBy("type").agg(F.sum("auc_term").alias("auc"), F.sum("ap_term").alias("average_precision"))


def fraud_strategy_comparison(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The full comparison: profile the input, fit all six strategies (each
    must converge), write the stacked curve table and the summary table,
    and return ``type, average_precision, auc``."""
    out = output_dir(spark, out_dir, "strategy_comparison")
    raw = read_card_txn(spark, folder)
    write_table(class_balance(load_transactions(spark, folder)), f"{out}/class_balance")
    write_table(missing_counts(raw), f"{out}/missing_counts")
    complete, totals = _prepared(spark, folder)
    fits = _all_fits(complete, totals)
    curves = write_table(stacked_curves(complete, fits).select(*CURVE_COLUMNS), f"{out}/curves")
    summary = curves.groupBy("type").agg(
        F.sum("ap_term").alias("average_precision"), F.sum("auc_term").alias("auc")
    )
    written = write_table(summary, f"{out}/summary")
    complete.unpersist()
    return written


def strategy_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of all six strategies' models in long form."""
    complete, totals = _prepared(spark, folder)
    rows = [(s, t, float(v)) for s, f in _all_fits(complete, totals).items() for t, v in f.terms()]
    complete.unpersist()
    return spark.createDataFrame(rows, "type string, term string, estimate double")


def fit_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Deviances, degrees of freedom, AIC and convergence of each strategy's fit.
    A fit that does not converge still reports, with ``converged`` false."""
    complete, totals = _prepared(spark, folder)
    fits, _ = strategy_fits(complete, totals)
    complete.unpersist()
    rows = []
    for s in STRATEGIES:
        fit, (n_train, _) = fits.get(s), _train_counts(s, totals)
        deviances = [None if fit is None or math.isnan(d) else d for d in (fit and fit.null_deviance, fit and fit.deviance)]
        aic = None if s.startswith("weight") or deviances[1] is None else deviances[1] + 2 * (len(FEATURES) + 1)
        rows.append((s, n_train, *deviances, n_train - 1, n_train - len(FEATURES) - 1, aic, fit is not None and fit.converged))
    return spark.createDataFrame(
        rows,
        "type string, rows bigint, null_deviance double, deviance double, df_null bigint, "
        "df_residual bigint, aic double, converged boolean",
    )


def resample_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and weight sums per label for every strategy's training set."""
    complete, totals = _prepared(spark, folder)
    parts = []
    for s in STRATEGIES:
        ts = training_set(s, complete, totals)
        w = F.col(ts.weight_col) if ts.weight_col else F.lit(1.0)
        parts.append(
            ts.rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.sum(w).alias("weight_sum")).withColumn("type", F.lit(s))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("type", F.col("label").cast("int"), "n", "weight_sum")


def logistic_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the unweighted fit on all complete rows."""
    complete = load_complete(spark, folder)
    return fit_logistic(complete, FEATURES).coefficient_table(spark)


def logistic_fit_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients under down-weighting and up-weighting."""
    weighed = with_class_weights(load_complete(spark, folder))
    fits = fit_models(weighed, FEATURES, {s: s for s in ("weight_down", "weight_up")})
    rows = [(s, t, float(v)) for s, fit in fits.items() for t, v in fit.require_convergence().terms()]
    return spark.createDataFrame(rows, "type string, term string, estimate double")


def coefficient_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates, standard errors, z and p values of the base fit."""
    return fit_logistic(load_complete(spark, folder), FEATURES).summary_table(spark)


def score_table(spark: SparkSession, folder: str) -> DataFrame:
    """The base model's logit, odds and probability on its training rows."""
    complete = load_complete(spark, folder)
    fit = fit_logistic(complete, FEATURES)
    logit = fit.logit()
    return complete.select(
        "txn_id", "label", logit.alias("logit"), F.exp(logit).alias("odds"), fit.prob().alias("prob")
    )


def score_new_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct transaction scored by the model fitted on the
    undersampled training set; incomplete rows get a null score."""
    complete, totals = _prepared(spark, folder)
    fit = fit_strategy(training_set("undersample", complete, totals))
    txns = load_transactions(spark, folder)
    return txns.select("txn_id", "label", fit.logit().alias("logit"), fit.prob().alias("prob"))


def base_model_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The flagship: fit the base model on all complete rows (it must
    converge), write the coefficient table, score in-sample and report
    rows, positives, mean probability, average precision and AUC."""
    out = output_dir(spark, out_dir, "base_model")
    complete, totals = _prepared(spark, folder)
    fit = fit_logistic(complete, FEATURES)
    write_table(fit.coefficient_table(spark), f"{out}/coefficients")
    scored = complete.select(F.lit("base").alias("type"), "txn_id", "label", fit.prob().alias("prob"))
    summary = curve_summary(ranked_curve(scored, "prob", "type"), "type", extra=[F.avg("prob").alias("mean_prob")])
    written = write_table(summary.select(F.col("rows").cast("bigint"), "positives", "mean_prob", "average_precision", "auc"), f"{out}/report")
    complete.unpersist()
    return written


def sample_with_replacement_job(spark: SparkSession, folder: str) -> DataFrame:
    """The oversampling draw: ``draw, txn_id`` for N draws of positives."""
    complete, (p, n) = _prepared(spark, folder)
    positives = complete.filter(F.col("label") == 1).select("txn_id")
    return sample_with_replacement(positives, n, "over", "txn_id", size=p).select("draw", "txn_id")


def sample_without_replacement_job(spark: SparkSession, folder: str) -> DataFrame:
    """The undersampling draw: the min(P, N) negatives of smallest hash."""
    complete, (p, n) = _prepared(spark, folder)
    negatives = complete.filter(F.col("label") == 0).select("txn_id")
    return smallest_by_hash(negatives, min(p, n), "under", "txn_id", size=n).select("txn_id", "draw_hash")


def oversample_job(spark: SparkSession, folder: str) -> DataFrame:
    """The oversampled training table."""
    complete, totals = _prepared(spark, folder)
    return oversampled(complete, totals)


def undersample_job(spark: SparkSession, folder: str) -> DataFrame:
    """The undersampled training table."""
    complete, totals = _prepared(spark, folder)
    return undersampled(complete, totals)


def _positives(spark: SparkSession, folder: str) -> DataFrame:
    return load_complete(spark, folder).filter(F.col("label") == 1).select("txn_id", *FEATURES)


def minority_knn_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each positive's five nearest other positives, exact."""
    return minority_knn(_positives(spark, folder), FEATURES, K_NEIGHBOURS)


def minority_knn_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each positive's five nearest positives among its grid neighbourhood only."""
    return minority_knn(_positives(spark, folder), FEATURES, K_NEIGHBOURS, approximate=True)


def smote_synthetic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic positives between each positive and its neighbours."""
    complete, totals = _prepared(spark, folder)
    return smote_synthetic(complete, FEATURES, K_NEIGHBOURS, totals=totals)


def smote_job(spark: SparkSession, folder: str) -> DataFrame:
    """The SMOTE training table: modelling rows plus flagged synthetic rows."""
    complete, totals = _prepared(spark, folder)
    return smote_table(complete, FEATURES, K_NEIGHBOURS, totals=totals)
