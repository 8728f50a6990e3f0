"""Exact k-means that remembers where the centroids have been.

A vector keeps the distances to its own and to the next nearest centroid from
the round in which it was last compared with all of them.  Since then each
centroid has moved by some net displacement, and a distance cannot have changed
by more than that: so the stored distances, loosened by the norm of
the displacement between then and now, are bounds.  The norm of a sum
never exceeds the sum of the norms of the single moves, so the bounds stay
tighter than ones loosened round by round.  Only vectors whose bounds overlap
are compared with all centroids again, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit.llm.common import keep_written

#: Components are scaled to whole numbers, x to floor(SCALE * x).
SCALE = 256
#: Larger components would give squared distances beyond 64 bits.
LARGEST = float(1 << 20)
#: Bounds closer than this share of a distance are not told apart.
SLACK = 1e-9

STATE = "vec_id long, x array<int>, cluster int, own long, second double, since int"


@dataclass
class Clusters:
    """``rows`` has vec_id, cluster and distance (squared); ``history`` the
    centroids of every round, the last ones being those of ``rows``."""

    rows: DataFrame
    history: list[np.ndarray]


def scaled_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """vec_id and ``x``, whole numbers, of the vectors of ``size`` finite components below ``LARGEST``."""
    values = F.col("embedding").cast("array<double>")
    fits = (F.size(values) == size) & F.forall(values, lambda v: v.isNotNull() & (F.abs(v) < LARGEST))
    whole = F.transform(values, lambda v: F.floor(v * SCALE).cast("int"))
    return vectors.where(F.coalesce(fits, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("x"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest hash of seed and id."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.x for r in vectors.orderBy(order, "x").limit(k).collect()], np.int64)


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row to every centroid."""
    widest = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0))
    if 4 * x.shape[1] * int(widest) ** 2 < 1 << 53:  # whole numbers of this size are exact as doubles
        a, b = x.astype(np.float64), centroids.astype(np.float64)
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((x - c) ** 2).sum(1) for c in centroids], axis=1)


def _moves(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """By round and centroid: how far it has moved since, and the farthest that any other one has."""
    own = np.array([np.sqrt(((history[-1] - then).astype(np.float64) ** 2).sum(1)) for then in history])
    others = np.repeat(own.max(axis=1, keepdims=True), own.shape[1], axis=1)
    farthest = own.argmax(axis=1)
    rest = own.copy()
    rest[np.arange(len(own)), farthest] = 0
    others[np.arange(len(own)), farthest] = rest.max(axis=1)
    return own, others


def assign(x: np.ndarray, state: dict[str, np.ndarray], history: list[np.ndarray], moves: tuple[np.ndarray, np.ndarray]) -> None:
    """Bring ``state`` (cluster, own, second, since) up to the last centroids of
    ``history``.  A negative ``since`` marks vectors never compared before."""
    own, others = moves
    cluster, since = state["cluster"], state["since"]
    upper = np.sqrt(state["own"]) + own[since, cluster]
    lower = state["second"] - others[since, cluster]
    again = np.flatnonzero((since < 0) | (upper * (1 + SLACK) >= lower))
    for at in range(0, len(again), 4096):
        rows = again[at : at + 4096]
        d = squared_distances(x[rows], history[-1])
        nearest = d.argmin(axis=1)  # the first of equal ones
        place = np.arange(len(rows))
        state["cluster"][rows], state["own"][rows] = nearest, d[place, nearest]
        d[place, nearest] = np.iinfo(np.int64).max
        state["second"][rows] = np.sqrt(d.min(axis=1)) * (1 - SLACK)
        state["since"][rows] = len(history) - 1


def _assigned(state: DataFrame, history: list[np.ndarray], measure: bool = False) -> DataFrame:
    """``state`` brought up to the last centroids; ``measure`` replaces ``own`` by the exact distance of today."""
    moves, size = _moves(history), history[0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)
            known = {c: b.column(c).to_numpy(zero_copy_only=False).copy() for c in ("cluster", "own", "second", "since")}
            assign(x, known, history, moves)
            if measure:
                known["own"] = ((x - history[-1][known["cluster"]]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), b.column("x"), *map(pa.array, known.values())], names=b.schema.names)

    return state.mapInArrow(run, STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each cluster; empty clusters keep their centroid."""
    each = ", ".join(f"sum(x[{i}])" for i in range(centroids.shape[1]))
    sums = state.groupBy("cluster").agg(F.count("*").alias("n"), F.expr(f"array({each})").alias("sums"))
    new = centroids.copy()
    for r in sums.collect():
        new[r.cluster] = [s // r.n for s in r.sums]
    return new


def cluster_vectors(vectors: DataFrame, k: int, size: int, rounds: int, seed: int = 0) -> Clusters:
    """Lloyd's algorithm from ``k`` drawn vectors, ``rounds`` times, then one more assignment.

    ``vectors`` has vec_id and embedding; other columns are ignored.  Vectors that
    are null, of another length than ``size``, or with null, non-finite or huge
    components (``LARGEST``) are left out.  Fewer vectors than ``k`` give as many clusters as
    there are vectors; none give an empty result.  Equal distances go to the
    smaller cluster number.  Repeated rows count as rows of their own.
    """
    scaled = keep_written(scaled_vectors(vectors, size), "scaled-vectors")
    history = [first_centroids(scaled, k, seed)]
    new = {"cluster": F.lit(0), "own": F.lit(0).cast("long"), "second": F.lit(0.0), "since": F.lit(-1)}
    state = scaled.select("vec_id", "x", *[c.alias(name) for name, c in new.items()])
    if not len(history[0]):
        return Clusters(state.select("vec_id", "cluster", F.col("own").alias("distance")), history)
    for _ in range(rounds):
        state = keep_written(_assigned(state, history), "cluster-state")
        history.append(_means(state, history[-1]))
    last = _assigned(state, history, measure=True).select("vec_id", "cluster", F.col("own").alias("distance"))
    return Clusters(keep_written(last, "clusters"), history)


def centroid_digest(centroid: np.ndarray) -> str:
    """Lower-case hex SHA-256 of the components, in decimal and joined by commas."""
    return hashlib.sha256(",".join(str(int(v)) for v in centroid).encode()).hexdigest()
