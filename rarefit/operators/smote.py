"""SMOTE: synthetic positives on segments between neighbouring positives.

For each positive x and copy r = 0..s-1, with s = floor((N - P) / P):
neighbour q = entry ``H('nbr', id:r) mod K`` of x's K nearest positives
(ordered by distance, then id), gap g = ``H('gap', id:r) / 2^52`` in [0, 1),
and features x + g * (q - x), one g for all features.  The neighbour lists
(K rows per positive) are joined to the neighbours' features and gathered
into one array per positive, so the s copies are generated in place, in ranges
dealt out over the tasks, with no join on the expanded rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit.functions.columns import TWO_POW_52, draw_hash
from rarefit.operators.expand import expand_numbers
from rarefit.operators.neighbours import minority_knn
from rarefit.operators.sampling import class_totals


class TooFewPositives(ValueError):
    """SMOTE needs more positives than neighbours."""


def copies_per_positive(positives: int, negatives: int) -> int:
    return max(0, (negatives - positives) // positives) if positives else 0


def smote_synthetic(
    rows: DataFrame,
    features: Sequence[str],
    k: int = 5,
    id_col: str = "txn_id",
    label: str = "label",
    totals: tuple[int, int] | None = None,
    neighbours: DataFrame | None = None,
) -> DataFrame:
    """``source_id, copy, neighbour_id, gap, features..., label`` (label 1)."""
    features = list(features)
    p, n = totals or class_totals(rows, label)
    if p <= k:
        raise TooFewPositives(f"SMOTE with K={k} needs more than {k} positives, found {p}")
    s = copies_per_positive(p, n)
    pos = rows.filter(F.col(label) == 1).select(id_col, *features)
    knn = neighbours if neighbours is not None else minority_knn(pos, features, k, id_col)
    nb_feats = pos.select(F.col(id_col).alias("neighbour_id"), *[F.col(f).alias(f"_q_{f}") for f in features])
    lists = (
        knn.join(nb_feats, "neighbour_id")
        .groupBy(id_col)
        .agg(
            F.array_sort(
                F.collect_list(F.struct("rank", "neighbour_id", *[f"_q_{f}" for f in features]))
            ).alias("_nbrs")
        )
    )
    out_schema_cols = ["source_id", "copy", "neighbour_id", "gap", *features, label]
    if s == 0:
        return (
            pos.limit(0)
            .select(
                F.col(id_col).alias("source_id"), F.lit(0).alias("copy"), F.lit(0).cast("bigint").alias("neighbour_id"),
                F.lit(0.0).alias("gap"), *features, F.lit(1).alias(label),
            )
            .select(*out_schema_cols)
        )
    src = expand_numbers(pos.join(lists, id_col), F.lit(0), F.lit(s - 1), "copy")
    pick = F.pmod(draw_hash("nbr", F.col(id_col), F.col("copy")), F.lit(k)) + 1
    gap = draw_hash("gap", F.col(id_col), F.col("copy")).cast("double") / F.lit(TWO_POW_52)
    src = src.withColumn("_q", F.element_at(F.col("_nbrs"), pick.cast("int"))).withColumn("gap", gap)
    return src.select(
        F.col(id_col).alias("source_id"),
        F.col("copy").cast("int").alias("copy"),
        F.col("_q.neighbour_id").alias("neighbour_id"),
        "gap",
        *[(F.col(f) + F.col("gap") * (F.col(f"_q._q_{f}") - F.col(f))).alias(f) for f in features],
        F.lit(1).alias(label),
    )


def smote_table(
    rows: DataFrame,
    features: Sequence[str],
    k: int = 5,
    id_col: str = "txn_id",
    label: str = "label",
    totals: tuple[int, int] | None = None,
) -> DataFrame:
    """Original rows (``is_synthetic`` false, ``copy`` null) plus the synthetic
    positives (``txn_id`` = source id, ``copy`` = r)."""
    features = list(features)
    syn = smote_synthetic(rows, features, k, id_col, label, totals)
    original = rows.select(
        id_col, F.lit(None).cast("int").alias("copy"), F.lit(False).alias("is_synthetic"), *features, F.col(label).cast("int").alias(label)
    )
    synthetic = syn.select(
        F.col("source_id").alias(id_col), "copy", F.lit(True).alias("is_synthetic"), *features, F.col(label).cast("int").alias(label)
    )
    return original.unionByName(synthetic)
