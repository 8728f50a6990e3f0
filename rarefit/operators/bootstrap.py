"""Bootstrap replicates of ranking metrics over a table of any size.

A replicate holds each row w times, w drawn from a Poisson distribution of mean
1 by a hash of the row's id, so all replicates share one ranking: copies of a
row are neighbours in it.  The ranking is cut into chunks of fixed length.  A first
pass sums the weights of each chunk, running sums of these give each
chunk its start, and a second pass adds up the metrics' terms.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarefit.functions.columns import TWO_POW_52, draw_hash

CHUNK_ROWS = 50_000
#: Cumulative probabilities of 0, 1, 2, ... copies.
_UPTO = math.exp(-1) * np.cumsum([1 / math.factorial(i) for i in range(20)])


def bootstrap_weights(id_col: str, replicates: int = 100, seed: str = "boot") -> Column:
    """How often each replicate holds a row, one byte each, as a binary column."""
    draws = F.transform(F.sequence(F.lit(0), F.lit(replicates - 1)), lambda b: draw_hash(seed, F.col(id_col), b))

    @F.pandas_udf("binary")
    def weights(draws: pd.Series) -> pd.Series:
        each = np.stack(draws) / TWO_POW_52
        return pd.Series([w.tobytes() for w in np.searchsorted(_UPTO, each, side="right").astype(np.uint8)])

    return weights(draws)


def _matrix(weights: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(weights), np.uint8).reshape(len(weights), -1).astype(np.int64)


def replicate_metrics(curve: DataFrame, group_col: str) -> DataFrame:
    """``average_precision`` and ``auc`` per group and replicate.

    ``curve`` has the group, ``rank`` (1-based), ``label`` (0/1) and ``weights``;
    it is read twice, so it should be a written table.  A replicate that
    lacks a class has no row.
    """
    keys = [group_col, "chunk"]
    rows = curve.select(group_col, F.expr(f"(rank - 1) div {CHUNK_ROWS}").alias("chunk"), "rank", "label", "weights")
    group = f"{group_col} {dict(curve.dtypes)[group_col]}"

    def sizes(key: tuple, b: pd.DataFrame) -> pd.DataFrame:
        w, positive = _matrix(b["weights"]), b["label"].to_numpy() == 1
        return pd.DataFrame({group_col: key[0], "chunk": key[1], "replicate": np.arange(w.shape[1]), "n": w.sum(axis=0), "p": w[positive].sum(axis=0)})

    sized = rows.groupBy(*keys).applyInPandas(sizes, f"{group}, chunk bigint, replicate int, n bigint, p bigint")
    each = Window.partitionBy(group_col, "replicate")
    before = each.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sized.select(
        *keys, "replicate",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"), F.coalesce(F.sum("p").over(before), F.lit(0)).alias("tp_before"),
        F.sum("n").over(each).alias("all_rows"), F.sum("p").over(each).alias("positives"),
    )

    def terms(key: tuple, b: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        b, start = b.sort_values("rank"), start.sort_values("replicate")
        w, positive = _matrix(b["weights"]), b["label"].to_numpy() == 1
        rank = np.cumsum(w, axis=0) - w + start["rows_before"].to_numpy()
        hits = w * positive[:, None]
        tp = np.cumsum(hits, axis=0) - hits + start["tp_before"].to_numpy()
        area = (w[~positive] * tp[~positive].astype(float)).sum(axis=0)
        w, rank, tp, precision = w[positive], rank[positive], tp[positive], np.zeros(w.shape[1])
        for copy in range(1, int(w.max(initial=0)) + 1):
            precision += np.where(w >= copy, (tp + copy) / (rank + copy), 0.0).sum(axis=0)
        return pd.DataFrame({
            group_col: key[0], "replicate": start["replicate"].to_numpy(), "precision": precision, "area": area,
            "all_rows": start["all_rows"].to_numpy(), "positives": start["positives"].to_numpy(),
        })

    found = rows.groupBy(*keys).cogroup(starts.groupBy(*keys)).applyInPandas(
        terms, f"{group}, replicate int, precision double, area double, all_rows bigint, positives bigint"
    )
    p, n = F.col("positives").cast("double"), (F.col("all_rows") - F.col("positives")).cast("double")
    summed = found.groupBy(group_col, "replicate", "all_rows", "positives").agg(F.sum("precision").alias("precision"), F.sum("area").alias("area"))
    return summed.where((p > 0) & (n > 0)).select(
        group_col, "replicate", (F.col("precision") / p).alias("average_precision"), (F.col("area") / p / n).alias("auc")
    )
