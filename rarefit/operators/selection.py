"""Exact order statistics of large columns without a sort.

Values are counted by digits, most significant first.  The first pass counts
values by sign and power of two, and the counts say in which of these buckets the
wanted rank lies.  Each further pass cuts that bucket, from its least to
its greatest value, into ``PARTS`` equal parts and counts again, until the bucket holds a single value.  A double has
53 significant bits and a pass settles nine of them, so there are at most
seven passes whatever the data.  Large ties need nothing special.

Many ranks of many columns share their passes.  What reaches the driver
is ``PARTS`` counts for each of them, never rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Accuracy of the approximate quantiles that some reports offer.
ACCURACY = 10_000
PARTS = 512


@dataclass
class Rank:
    """A wanted rank: it is the ``k``-th of ``key``'s values between ``low`` and ``high``."""

    key: int
    k: int
    low: float | int | None = None
    high: float | int | None = None

    @property
    def found(self) -> bool:
        return self.low is not None and self.low == self.high


def _power_of_two(v: Column) -> Column:
    """A whole number that rises with the value's sign and power of two.  Only the order matters, so rounding in the logarithm does no harm."""
    size = F.floor(F.log2(F.abs(v.cast("double")))) + 1100  # 1 or more for every double but 0
    size = F.when(F.abs(v.cast("double")) == math.inf, 3000).otherwise(size)
    return F.when(v > 0, size).when(v < 0, -size).otherwise(0).cast("int")


def settle(ranks: list[Rank], counts: list[dict], recount: Callable[[list[tuple]], list[dict]]) -> None:
    """Narrow all ``ranks`` until each has found its value.  Afterwards ``k`` is the rank among equal values.

    ``counts`` has for each key (``_of``) its buckets: ``_bucket`` rises with the values, of which there are ``n`` from ``low`` to ``high``.
    ``recount`` gets spans (key, low, high) and returns their finer buckets, ``_of`` being the number of the span.
    """
    asked = {r.key: [s for s in ranks if s.key == r.key] for r in ranks}
    while asked:
        buckets: dict[int, list] = {}
        for b in counts:
            buckets.setdefault(b["_of"], []).append(b)
        for of, waiting in asked.items():
            inside = sorted(buckets.get(of, []), key=lambda b: b["_bucket"])
            for r in waiting:
                for b in inside:
                    if r.k <= b["n"]:
                        r.low, r.high = b["low"], b["high"]
                        break
                    r.k -= b["n"]
                else:
                    raise ValueError("a rank is beyond the number of values")
        spans = sorted({(r.key, r.low, r.high) for r in ranks if not r.found})
        asked = {i: [r for r in ranks if (r.key, r.low, r.high) == span] for i, span in enumerate(spans)}
        counts = recount(spans) if spans else []


def _settle(long: DataFrame, key: str, value: str, ranks: list[Rank]) -> None:
    """``settle`` for the values of a long table."""
    spark, v, kind = long.sparkSession, F.col(value), dict(long.dtypes)[value]
    # Generated rows keep a long expression behind the value from being copied into every use of it.
    pair = F.struct(F.col(key).cast("bigint").alias("_key"), v.alias("_v"))
    values = long.select(F.inline(F.array(pair))).where("_v IS NOT NULL")

    def counted(rows: DataFrame, of: str, bucket: Column) -> list[dict]:
        groups = rows.groupBy(F.col(of).alias("_of"), bucket.alias("_bucket"))
        return groups.agg(F.count("*").alias("n"), F.min("_v").alias("low"), F.max("_v").alias("high")).toArrow().to_pylist()

    def recount(spans: list[tuple]) -> list[dict]:
        table = spark.createDataFrame([(i, *span) for i, span in enumerate(spans)], f"_of bigint, _key bigint, _low {kind}, _high {kind}")
        part = F.floor((F.col("_v") - F.col("_low")) / (F.col("_high") - F.col("_low")) * (PARTS - 1)).cast("int")
        return counted(values.join(F.broadcast(table), "_key").where("_v BETWEEN _low AND _high"), "_of", part)

    if ranks:
        settle(ranks, counted(values, "_key", _power_of_two(F.col("_v"))), recount)


def kth_smallest_by_key(
    long: DataFrame, key_col: str, value_col: str, targets: Sequence[tuple[int, int]], counts: dict[int, int] | None = None
) -> list[float]:
    """Exact k-th smallest ``value_col`` (1-based k) among rows with ``key_col == key``
    for each ``(key, k)`` in ``targets``, over a long table (one value per row).
    Nulls are ignored; values must not be NaN.  ``counts``, if known, are checked first."""
    for key, k in targets:
        if k < 1 or (counts is not None and k > counts[key]):
            raise ValueError(f"rank {k} is outside 1..{'n' if counts is None else counts[key]}")
    ranks = [Rank(key, k) for key, k in targets]
    _settle(long, key_col, value_col, ranks)
    return [r.low for r in ranks]


def kth_smallest(df: DataFrame, columns: Sequence[Column], targets: Sequence[tuple[int, int]], counts: Sequence[int] | None = None) -> list[float]:
    """Exact k-th smallest value of ``columns[i]`` for each ``(i, k)`` in ``targets``."""
    values = [F.struct(F.lit(i).alias("_column"), c.cast("double").alias("_value")) for i, c in enumerate(columns)]
    long = df.select(F.inline(F.array(*values)))
    return kth_smallest_by_key(long, "_column", "_value", targets, None if counts is None else dict(enumerate(counts)))


def kth_smallest_pair(df: DataFrame, key: Column, ident: Column, k: int) -> tuple[float | int, int]:
    """The k-th smallest ``(key, id)`` pair (ids are unique whole numbers)."""
    pairs = df.select(F.lit(0).alias("_all"), key.alias("_value"), ident.cast("bigint").alias("_id"))
    first = Rank(0, k)
    _settle(pairs, "_all", "_value", [first])
    second = Rank(0, first.k)  # the rank among the ids that share the key
    _settle(pairs.where(F.col("_value") == F.lit(first.low)), "_all", "_id", [second])
    return first.low, second.low


def quantile_positions(n: int, p: float) -> tuple[int, int, float]:
    """1-based ranks of the order statistics around position (n-1)*p and the
    interpolation weight, as in linear interpolation between neighbours."""
    h = (n - 1) * p
    lo = math.floor(h)
    hi = math.ceil(h)
    return lo + 1, hi + 1, h - lo


def exact_quantiles(df: DataFrame, col: Column, probs: Sequence[float], n: int | None = None) -> list[float]:
    """Linearly interpolated quantiles (position (n-1)*p) of one column."""
    if n is None:
        n = int(df.agg(F.count(col)).first()[0])
    if n == 0:
        return [None] * len(probs)
    places = [quantile_positions(n, p) for p in probs]
    found = kth_smallest(df, [col], [(0, k) for a, b, _ in places for k in (a, b)], [n])
    return [a + w * (b - a) for a, b, (_, _, w) in zip(found[::2], found[1::2], places)]
