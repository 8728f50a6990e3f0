"""Histograms of a score for many changed versions of the same rows.

The score may be anything that Python can compute on a block of rows.  Each task
scores its blocks once per version and adds them to one table of counts, so the changed
rows never leave it and its memory does not grow with the rows it reads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit.operators.selection import PARTS

#: One score for each row of a block; NaN where a row has none.
Predict = Callable[[pd.DataFrame], np.ndarray]
#: Bucket number of infinite scores, the farthest from 0.
FARTHEST = 3000


class Buckets:
    """What one task has counted: ``width`` buckets for each of ``keys`` histograms, however many values are added."""

    def __init__(self, keys: int, width: int):
        self.width = width
        self.n = np.zeros(keys * width, np.int64)
        self.low, self.high, self.total = (np.zeros(keys * width) for _ in range(3))

    def add(self, of: int, v: np.ndarray, bucket: np.ndarray) -> None:
        """Add the sorted values ``v`` to histogram ``of``; ``bucket`` rises with them from 0."""
        start = np.flatnonzero(np.diff(bucket, prepend=-1))
        n = np.diff(start, append=len(v))
        low, high, at = v[start], v[start + n - 1], of * self.width + bucket[start]
        new = self.n[at] == 0
        self.low[at] = np.where(new, low, np.minimum(self.low[at], low))
        self.high[at] = np.where(new, high, np.maximum(self.high[at], high))
        self.n[at] += n
        self.total[at] += np.add.reduceat(v, start)

    def filled(self) -> pd.DataFrame:
        """One row for each bucket with values."""
        at = np.flatnonzero(self.n)
        columns = {"_of": at // self.width, "_bucket": at % self.width}
        return pd.DataFrame(columns | {name: getattr(self, name)[at] for name in ("n", "low", "high", "total")})


def _by_power_of_two(v: np.ndarray) -> np.ndarray:
    """Bucket numbers from 0 that rise with sign and power of two."""
    size = np.where(np.isinf(v), FARTHEST, np.frexp(v)[1] + 1100)
    return np.sign(v).astype(np.int64) * size + FARTHEST


def count_scores(
    rows: DataFrame, predict: Predict, changes: Sequence[tuple[str, float]], spans: Sequence[tuple[int, float, float]] | None = None
) -> list[dict]:
    """Buckets (_of, bucket, n, low, high, total) of the scores that rows get once a column is overwritten.

    ``changes[k]`` is the column and its new value.  Without ``spans`` every change
    is counted by powers of two and ``_of`` is k.  With them, ``_of`` numbers the
    spans (k, low, high), each cut into ``PARTS`` equal parts.
    """
    wanted: dict[int, list] = {k: [] for k in range(len(changes))} if spans is None else {}
    for i, (k, low, high) in enumerate(spans or ()):
        wanted.setdefault(k, []).append((i, low, high))

    def per_task(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Buckets(len(changes), 2 * FARTHEST + 1) if spans is None else Buckets(len(spans), PARTS)
        for block in blocks:
            for k, inside in wanted.items():
                column, value = changes[k]
                scores = np.asarray(predict(block.assign(**{column: value})), dtype=np.float64)
                scores = np.sort(scores[~np.isnan(scores)])
                if spans is None and len(scores):
                    found.add(k, scores, _by_power_of_two(scores))
                for i, low, high in inside:
                    v = scores[np.searchsorted(scores, low) : np.searchsorted(scores, high, side="right")]
                    if len(v):
                        found.add(i, v, np.floor((v - low) / (high - low) * (PARTS - 1)).astype(np.int64))
        yield found.filled()

    parts = rows.mapInPandas(per_task, "_of bigint, _bucket bigint, n bigint, low double, high double, total double")
    counts = parts.groupBy("_of", "_bucket").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("total").alias("total"))
    return counts.toArrow().to_pylist()
