"""Partial dependence (Friedman 2001) of a logistic score on each feature.

For feature f and grid value g every row is scored with f set to g and the
other features kept; the point reports the mean and the 2.5% / 97.5%
quantiles of the probability across rows (the spread over rows, not a
confidence interval).  Quantiles interpolate linearly between the order
statistics around position (n - 1) * p.

Grid: mean m and sample standard deviation s of f; ``L`` evenly spaced
values from m - 1.96 s to m + 1.96 s, not clipped to the data.

Linear scores take a fast path.  With r = logit minus f's term, the
probability at g is sigma(r + b_f * g), which rises with r for every g, so
the order statistics of r give the quantiles at every grid value: pick the
two r values around the position, apply sigma to each, then interpolate.
All features' means come from one aggregate over the rows (one sigma per
feature and grid value), and all order statistics come from one exact
selection, instead of one pass over the data per grid point.

Any other score takes the general path: overwrite the column, rescore, and
select the quantiles exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.functions.columns import linear_logit, sigmoid
from rarefit.operators.histograms import Predict, count_scores
from rarefit.operators.selection import ACCURACY, Rank, exact_quantiles, kth_smallest_by_key, quantile_positions, settle

PD_SCHEMA = "var_name string, grid_index int, var_value double, mean_prob double, lower double, upper double"
GRID_SCHEMA = "var_name string, grid_index int, mean double, sd double, var_value double"
LOWER, UPPER = 0.025, 0.975


def _sig(z: float) -> float:
    if z >= 0:
        return 1.0 / (1.0 + math.exp(-z))
    e = math.exp(z)
    return 1.0 / (1.0 + 1.0 / e) if e > 0 else 0.0


def grid_values(mean: float, sd: float, length: int) -> list[float]:
    """``length`` evenly spaced values over mean +- 1.96 sd."""
    if length == 1:
        return [mean - 1.96 * sd]
    start = mean - 1.96 * sd
    step = 3.92 * sd / (length - 1)
    return [start + i * step for i in range(length)]


def feature_stats(rows: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and sample standard deviation of each feature: one grouped
    aggregate over the long form (feature, value), so the generated code
    stays small however many features there are."""
    features = list(features)
    long = rows.select(
        F.inline(F.array(*[F.struct(F.lit(j).alias("_j"), F.col(f).cast("double").alias("_x")) for j, f in enumerate(features)]))
    )
    got = {r["_j"]: r for r in long.groupBy("_j").agg(F.avg("_x").alias("m"), F.stddev_samp("_x").alias("s")).collect()}
    out = {}
    for j, f in enumerate(features):
        r = got.get(j)
        m = float(r["m"]) if r is not None and r["m"] is not None else math.nan
        sd = r["s"] if r is not None else None
        out[f] = (m, float(sd) if sd is not None and not math.isnan(sd) else 0.0)
    return out


def feature_grid(rows: DataFrame, features: Sequence[str], length: int = 10) -> DataFrame:
    """``var_name, grid_index, mean, sd, var_value`` for every feature."""
    spark = SparkSession.getActiveSession()
    stats = feature_stats(rows, features)
    data = [
        (f, i, m, s, g)
        for f in features
        for (m, s) in [stats[f]]
        for i, g in enumerate(grid_values(m, s, length))
    ]
    return spark.createDataFrame(data, GRID_SCHEMA)


def linear_partial_dependence(
    rows: DataFrame,
    intercept: float,
    terms: Sequence[tuple[str, float]],
    explain: Sequence[str],
    length: int = 10,
    approximate: bool = False,
    grid_rows: DataFrame | None = None,
) -> DataFrame:
    """PD of ``intercept + sum(value * feature)`` on every feature in ``explain``.

    ``rows`` hold complete features; ``grid_rows`` (default ``rows``) give the
    grid's mean and standard deviation.  ``approximate`` replaces the exact
    order statistics with ``percentile_approx`` (rank error about n/10000)."""
    spark = SparkSession.getActiveSession()
    coef = dict(terms)
    explain = list(explain)
    stats = feature_stats(grid_rows if grid_rows is not None else rows, explain)
    grids = {f: grid_values(*stats[f], length) for f in explain}
    # Long form (feature index, rest of the logit).  The full logit is
    # computed once and each feature's term subtracted from it; the Generate
    # node keeps those expressions out of the aggregates below.
    full = rows.select(*explain, linear_logit(intercept, list(terms)).alias("_z"))
    rest = F.inline(
        F.array(
            *[
                F.struct(F.lit(j).alias("_j"), (F.col("_z") - F.lit(coef.get(f, 0.0)) * F.col(f)).alias("_r"))
                for j, f in enumerate(explain)
            ]
        )
    )
    long = full.select(rest).withColumn("_j", F.col("_j").cast("bigint"))
    shifts = F.array(
        *[
            F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(coef.get(f, 0.0) * g).alias("_bg")) for i, g in enumerate(grids[f])])
            for f in explain
        ]
    )
    points = long.select("_j", "_r", F.inline(F.element_at(shifts, (F.col("_j") + 1).cast("int"))))
    mean_rows = points.groupBy("_j", "_i").agg(
        F.avg(sigmoid(F.col("_r") + F.col("_bg"))).alias("_mean"), F.count(F.lit(1)).alias("_n")
    ).collect()
    if not mean_rows:
        return spark.createDataFrame([], PD_SCHEMA)
    means = {(r["_j"], r["_i"]): float(r["_mean"]) for r in mean_rows}
    n = int(mean_rows[0]["_n"])

    bounds: dict[tuple[int, float], tuple[float, float, float]] = {}
    if approximate:
        qa = {
            r["_j"]: r["_q"]
            for r in long.groupBy("_j").agg(F.percentile_approx("_r", [LOWER, UPPER], ACCURACY).alias("_q")).collect()
        }
        for j in range(len(explain)):
            lo_v, hi_v = qa[j]
            bounds[(j, LOWER)] = (float(lo_v), float(lo_v), 0.0)
            bounds[(j, UPPER)] = (float(hi_v), float(hi_v), 0.0)
    else:
        targets, keys = [], []
        for j in range(len(explain)):
            for p in (LOWER, UPPER):
                a, b, w = quantile_positions(n, p)
                targets += [(j, a), (j, b)]
                keys.append((j, p, w))
        vals = kth_smallest_by_key(long, "_j", "_r", targets, {j: n for j in range(len(explain))})
        for idx, (j, p, w) in enumerate(keys):
            bounds[(j, p)] = (vals[2 * idx], vals[2 * idx + 1], w)

    out = []
    for j, f in enumerate(explain):
        b = coef.get(f, 0.0)
        for i, g in enumerate(grids[f]):
            q = []
            for p in (LOWER, UPPER):
                ra, rb, w = bounds[(j, p)]
                pa, pb = _sig(ra + b * g), _sig(rb + b * g)
                q.append(pa + w * (pb - pa))
            out.append((f, i, float(g), means[(j, i)], q[0], q[1]))
    return spark.createDataFrame(out, PD_SCHEMA)


def score_partial_dependence(rows: DataFrame, predict: Predict, explain: Sequence[str], length: int = 10) -> DataFrame:
    """PD of any score on every feature in ``explain``.

    ``predict`` gets a pandas DataFrame with the columns of ``rows`` and returns a
    score for each of its rows, NaN for none.  It runs inside the tasks, once per
    feature and grid value; only histograms of the scores leave them, and these are
    refined where the quantiles lie.  ``rows`` are read in several passes.  A grid
    value at which no row has a score gets nulls; a table without any gives no rows.
    """
    stats = feature_stats(rows, explain)
    grid = [(f, i, g) for f in explain for i, g in enumerate(grid_values(*stats[f], length))]
    changes = [(f, g) for f, _, g in grid]
    counts = count_scores(rows, predict, changes)
    sizes, totals = Counter(), Counter()
    for b in counts:
        sizes[b["_of"]] += b["n"]
        totals[b["_of"]] += b["total"]
    ranks, ends = [], {}
    for k, n in sizes.items():
        for p in (LOWER, UPPER):
            a, b, w = quantile_positions(n, p)
            ends[k, p] = (Rank(k, a), Rank(k, b), w)
            ranks += ends[k, p][:2]
    settle(ranks, counts, lambda spans: count_scores(rows, predict, changes, spans))
    between = {at: a.low + w * (b.low - a.low) for at, (a, b, w) in ends.items()}
    points = [(*point, totals[k] / sizes[k] if sizes[k] else None, between.get((k, LOWER)), between.get((k, UPPER))) for k, point in enumerate(grid)]
    return rows.sparkSession.createDataFrame(points if sizes else [], PD_SCHEMA)


def pd_point(
    rows: DataFrame,
    score: Column,
    feature: str,
    value: float,
    approximate: bool = False,
) -> DataFrame:
    """General path: set ``feature`` to ``value`` in every row, rescore with
    ``score`` (any probability Column over the rows) and summarise."""
    spark = SparkSession.getActiveSession()
    scored = rows.withColumn(feature, F.lit(float(value))).select(score.alias("_p"))
    agg = scored.agg(F.count("_p").alias("n"), F.avg("_p").alias("m")).first()
    n = int(agg["n"])
    if n == 0:
        return spark.createDataFrame([(0, None, None, None)], "rows bigint, mean_prob double, lower double, upper double")
    if approximate:
        lo, hi = scored.agg(F.percentile_approx("_p", [LOWER, UPPER], ACCURACY)).first()[0]
    else:
        lo, hi = exact_quantiles(scored, F.col("_p"), [LOWER, UPPER], n)
    return spark.createDataFrame(
        [(n, float(agg["m"]), float(lo), float(hi))], "rows bigint, mean_prob double, lower double, upper double"
    )
