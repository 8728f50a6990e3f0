"""Exact, repeatable class resampling with seeded hash draws.

``df.sample`` and ``sampleBy`` give only approximate counts, so draws here
come from ``H(seed, key)`` (see ``draw_hash``), which any engine with md5 can
repeat:

* With replacement: draw k = 0..m-1 takes the positive numbered
  ``H(seed, k) mod P`` in id order.  Positives are numbered by the bucketed
  global ranking; the m draws are generated by ``spark.range`` and joined on
  that number, so no task holds more than its share of draws.
* Without replacement: keep the m rows with the smallest ``(H(seed, id), id)``.
  The m-th smallest pair is found by exact selection, so the draw is a plain
  filter with no sort and no shuffle of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.functions.columns import draw_hash
from rarefit.operators.ranking import rank_rows
from rarefit.operators.selection import kth_smallest_pair


def class_totals(rows: DataFrame, label: str = "label") -> tuple[int, int]:
    """(P, N): positives and negatives among ``rows``."""
    r = rows.agg(
        F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")
    ).first()
    return int(r["p"]), int(r["n"])


def number_rows(rows: DataFrame, id_col: str = "txn_id", name: str = "row_index") -> DataFrame:
    """Add a dense 0-based number in ``id_col`` order."""
    ranked = rank_rows(rows, id_col, id_col=id_col, descending=False, rank_name="_num")
    return ranked.withColumn(name, F.col("_num") - 1).drop("_num")


def sample_with_replacement(
    rows: DataFrame, draws: int, seed: str = "over", id_col: str = "txn_id", size: int | None = None
) -> DataFrame:
    """Exactly ``draws`` rows (``draw``, then the row's columns) drawn uniformly
    with replacement: draw k is the row numbered ``H(seed, k) mod size``."""
    spark = SparkSession.getActiveSession()
    if size is None:
        size = rows.count()
    if size == 0 or draws <= 0:
        return rows.limit(0).withColumn("draw", F.lit(None).cast("bigint")).select("draw", *rows.columns)
    numbered = number_rows(rows, id_col, "_pick")
    picks = spark.range(draws).withColumnRenamed("id", "draw").withColumn(
        "_pick", F.pmod(draw_hash(seed, F.col("draw")), F.lit(size))
    )
    return picks.join(numbered, "_pick").select("draw", *rows.columns)


def among_smallest(rows: DataFrame, m: int, seed: str = "under", id_col: str = "txn_id", size: int | None = None) -> Column:
    """Whether a row is one of the ``m`` of ``rows`` with the smallest ``(H(seed, id), id)``:
    a condition on the id, for which exact selection finds the last such pair."""
    total = rows.count() if size is None else size
    if m <= 0 or m >= total:
        return F.lit(m > 0)
    draw = draw_hash(seed, F.col(id_col))
    cut_hash, cut_id = kth_smallest_pair(rows, draw, F.col(id_col), m)
    return (draw < F.lit(cut_hash)) | ((draw == F.lit(cut_hash)) & (F.col(id_col) <= F.lit(cut_id)))


def smallest_by_hash(
    rows: DataFrame, m: int, seed: str = "under", id_col: str = "txn_id", size: int | None = None
) -> DataFrame:
    """The ``m`` rows with the smallest ``(H(seed, id), id)``, with the hash as ``draw_hash``."""
    return rows.where(among_smallest(rows, m, seed, id_col, size)).withColumn("draw_hash", draw_hash(seed, F.col(id_col)))
