"""Nearest neighbours of every point among the others, exact and without comparing all pairs.

1. **Cells.**  Points drawn by hash serve as pivots, and every point goes to the
   pivot it is nearest to: about ``CELL_ROWS`` a cell.  The points of a cell are cut into rings of about
   ``RING_ROWS`` by their distance to its centre.  A summary of each ring (its least
   and greatest distance to the centre, and the range of every feature) is all
   that is sent to every task, and there are ``MOST_CELLS`` pivots at most.
2. **First look.**  Each point is compared with the cell around it.  Its k-th
   nearest neighbour there gives the distance beyond which nothing matters.
3. **Second look.**  By the triangle inequality a ring holds nothing nearer than the
   difference between the point's distance to the centre and the ring's, nor
   nearer than its feature ranges allow.  Only cells with a ring that may hold something nearer
   are compared with the point.  Cells are brought to the points by a nested-loop join, which copies no point to
   disk, and a task keeps only the best ``k`` it has seen, so disk use follows the number of points.

How many rings a point visits depends on how the points lie, not on how many
there are; only where all distances are much alike, as in noise over dozens of
equally wide features, does every exact search visit a large share.  Of points with equal features
only the k + 1 smallest ids can be neighbours, so any number of copies fills no
cell.  Points travel in packs that lie close together, and a pack meets a ring as
one matrix product; products only preselect, and distances are then summed feature by feature.

Ties in distance go to the smaller neighbour id; a point never lists itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarefit.session import keep_written

CELL_ROWS = 512
RING_ROWS = 128
MOST_CELLS = 65_536
#: Entries of one distance matrix.
MATRIX = 4_000_000
#: Relative error allowed for distances that come from a matrix product.
ROUNDING = 1e-12

#: Shares of the cells that separate tasks look through; each returns up to k finds a point.
SHARES = 4
#: Points packed into one row, with the cell they are to be compared with.
PACK = "cell int, ids array<long>, x array<double>"
FOUND = "id long, neighbour_id long, distance double"


@dataclass
class Summaries:
    """Cells by number, and of each ring its cell, number in it, distances to the centre and feature ranges."""

    centre: np.ndarray
    rows: np.ndarray
    cell: np.ndarray
    ring: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def of_cell(self, cell: int) -> Summaries:
        """The rings of one cell, as a table with only this cell."""
        at = slice(*np.searchsorted(self.cell, [cell, cell + 1]))
        one = slice(cell, cell + 1)
        return Summaries(self.centre[one], self.rows[one], self.cell[at] - cell, *(c[at] for c in (self.ring, self.inner, self.outer, self.low, self.high)))


def _products(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of the rows of ``a`` and ``b`` by a matrix product, and by how much each row's may be wrong."""
    a2, b2 = (a * a).sum(axis=1), (b * b).sum(axis=1)
    return a2[:, None] - 2 * (a @ b.T) + b2, ROUNDING * (a2 + b2.max(initial=0))


def _nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    step = max(1, MATRIX // len(centres))
    return np.concatenate([_products(x[i : i + step], centres)[0].argmin(axis=1) for i in range(0, len(x), step)])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of each row of ``a`` to the same row of ``b``, summed in the order of the features."""
    total = np.zeros(len(a))
    for p, q in zip(a.T, b.T):
        total += (p - q) ** 2
    return np.sqrt(total)


def nearest_among(
    ids: np.ndarray, x: np.ndarray, near_ids: np.ndarray, near: np.ndarray, k: int, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``k`` nearest others among the near ones for each point, none beyond its ``reach``:
    the point's row, the neighbour's id and the distance, in order."""
    centre, parts = near.mean(axis=0), []
    for at in range(0, len(x), max(1, MATRIX // len(near))):
        part = slice(at, at + max(1, MATRIX // len(near)))
        squared, error = _products(x[part] - centre, near - centre)
        limit = reach[part] ** 2
        inside = squared <= (limit * (1 + ROUNDING) + 2 * error)[:, None]
        if np.count_nonzero(inside) > 8 * k * len(inside):
            last = min(k, len(near) - 1)  # one more than k, as the point itself may be there
            limit = np.minimum(np.partition(squared, last, axis=1)[:, last], limit)
            inside = squared <= (limit * (1 + ROUNDING) + 2 * error)[:, None]
        i, j = np.nonzero(inside)
        parts.append((i + at, j))
    i, j = (np.concatenate(p) for p in zip(*parts))
    other = ids[i] != near_ids[j]
    i, j = i[other], j[other]
    distance = _distances(x[i], near[j])
    within = distance <= reach[i]
    return _nearest(i[within], near_ids[j[within]], distance[within], k)


def _nearest(i: np.ndarray, found: np.ndarray, distance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of each point's finds, in order."""
    order = np.lexsort((found, distance, i))
    i, found, distance = i[order], found[order], distance[order]
    rank = np.arange(len(i)) - np.searchsorted(i, i)
    return i[rank < k], found[rank < k], distance[rank < k]


class Search:
    """A pack of points that looks through one cell after another and keeps the ``k`` nearest finds of each point."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, reach: np.ndarray, k: int):
        self.ids, self.x, self.reach, self.k = ids, _matrix(x, ids), reach.copy(), k
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def look(self, near_ids: np.ndarray, near: np.ndarray, rings: Summaries) -> None:
        """Compare the points with a cell, except those that none of its rings can serve."""
        asking = np.unique(rings_within(self.x, self.reach, rings)[0])
        if len(asking):
            i, found, distance = nearest_among(self.ids[asking], self.x[asking], near_ids, near, self.k, self.reach[asking])
            self.parts.append((asking[i], found, distance))
            if sum(len(p[0]) for p in self.parts) > 3 * self.k * len(self.ids):
                self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The point's row, the neighbour's id and the distance of the finds so far; draws in the reach."""
        if not self.parts:
            return np.empty(0, int), np.empty(0, int), np.empty(0)
        i, found, distance = _nearest(*(np.concatenate(p) for p in zip(*self.parts)), self.k)
        self.parts = [(i, found, distance)]
        last = np.flatnonzero(np.arange(len(i)) - np.searchsorted(i, i) == self.k - 1)
        self.reach[i[last]] = np.minimum(self.reach[i[last]], distance[last])
        return i, found, distance


def rings_within(x: np.ndarray, reach: np.ndarray, s: Summaries) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a point and a ring that may hold something within the point's reach."""
    parts, step = [], max(1, MATRIX // len(s.cell))
    for at in range(0, len(x), step):
        squared, error = _products(x[at : at + step], s.centre)
        near = np.sqrt(np.maximum(0, squared - error[:, None]))[:, s.cell]
        far = np.sqrt(np.maximum(0, squared + error[:, None]))[:, s.cell]
        limit = reach[at : at + step, None]
        i, j = np.nonzero((near - s.outer <= limit) & (s.inner - far <= limit))
        parts.append((i + at, j))
    i, j = (np.concatenate(p) for p in zip(*parts))
    outside = np.zeros(len(i))
    for f in range(x.shape[1]):
        v = x[i, f]
        outside += np.maximum(0, np.maximum(s.low[j, f] - v, v - s.high[j, f])) ** 2
    inside = np.sqrt(outside) * (1 - ROUNDING) <= reach[i]
    return i[inside], j[inside]


def rings_of(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The centre of a cell, each point's distance to it, and the points of each ring from the inside out."""
    centre = x.mean(axis=0)
    distance = _distances(x, np.broadcast_to(centre, x.shape))
    return centre, distance, np.array_split(np.argsort(distance), -(-len(x) // RING_ROWS))


def _matrix(values: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return np.asarray(values, np.float64).reshape(len(ids), -1)


def _in_cells(candidates: DataFrame, drawn: np.ndarray) -> tuple[DataFrame, Summaries]:
    """The candidates packed by cell and by ring around the drawn pivots, and the rings' summaries."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield b.assign(pivot=_nearest_centre(np.stack(b["x"]), drawn))

    placed = keep_written(candidates.mapInPandas(assign, "id long, x array<double>, pivot int"), "neighbour-pivots")
    # A pivot with far more points than most gets several cells, which overlap.
    parts = [(r.pivot, -(-r["count"] // (8 * CELL_ROWS))) for r in placed.groupBy("pivot").count().collect()]
    first = np.cumsum([0] + [p for _, p in parts]).tolist()
    table = candidates.sparkSession.createDataFrame([(v, p, at) for (v, p), at in zip(parts, first)], "pivot int, parts long, first long")
    cell = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int")

    def pack(b: pd.DataFrame) -> pd.DataFrame:
        ids, x = b["id"].to_numpy(), np.stack(b["x"])
        centre, distance, rings = rings_of(x)
        every = [np.arange(len(x)), *rings]
        return pd.DataFrame({
            "cell": b["cell"].iloc[0], "ring": np.arange(-1, len(rings)), "ids": [ids[r] for r in every], "x": [x[r].ravel() for r in every],
            "centre": [centre] * len(every), "inner": [distance[r].min() * (1 - ROUNDING) for r in every],
            "outer": [distance[r].max() * (1 + ROUNDING) for r in every], "low": [x[r].min(axis=0) for r in every], "high": [x[r].max(axis=0) for r in every],
        })

    kind = "cell int, ring int, ids array<long>, x array<double>, centre array<double>, inner double, outer double, low array<double>, high array<double>"
    dealt = placed.join(F.broadcast(table), "pivot").select(cell.alias("cell"), "id", "x")
    packed = keep_written(dealt.groupBy("cell").applyInPandas(pack, kind), "neighbour-cells")
    whole = packed.where("ring < 0").select("cell", "centre", F.size("ids").alias("rows")).toPandas().sort_values("cell").set_index("cell")
    whole = whole.reindex(range(first[-1]), fill_value=0)  # a part of a cell may have no rows
    whole["centre"] = [c if np.ndim(c) else np.full(drawn.shape[1], np.inf) for c in whole["centre"]]
    s = packed.where("ring >= 0").select("cell", "ring", "inner", "outer", "low", "high").toPandas().sort_values(["cell", "ring"])
    columns = [s[c].to_numpy() for c in ("cell", "ring", "inner", "outer")] + [np.stack(s[c]) for c in ("low", "high")]
    summaries = Summaries(np.stack(whole["centre"]), whole["rows"].to_numpy(), *columns)
    return packed.where("ring < 0").select("cell", F.col("ids").alias("near_ids"), F.col("x").alias("near_x")), summaries


def nearest_neighbours(points: DataFrame, k: int, approximate: bool = False) -> DataFrame:
    """``id, rank, neighbour_id, distance`` for the ``k`` nearest other points (all others if there are fewer).

    ``points`` has ``id`` (unique) and ``x``, an array of finite numbers.
    ``approximate`` leaves out the second look: lists are as long, but may miss nearer points in other cells.
    """
    spark = points.sparkSession
    points = keep_written(points.select("id", "x"), "neighbour-points")
    copies = Window.partitionBy("x").orderBy("id")
    candidates = points.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "x")
    n = points.count()
    if n < 2:
        return spark.createDataFrame([], "id long, rank int, neighbour_id long, distance double")
    pivots = points.orderBy(F.xxhash64("id")).limit(min(MOST_CELLS, -(-n // CELL_ROWS)))
    cells, summaries = _in_cells(candidates, np.array([r.x for r in pivots.collect()]))
    shared = spark.sparkContext.broadcast(summaries)

    def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        s = shared.value
        full = np.flatnonzero(s.rows >= min(k + 1, s.rows.max()))
        for b in batches:
            if len(b):
                yield b.assign(cell=full[_nearest_centre(np.stack(b["x"]), s.centre[full])])

    def packs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for cell, part in b.groupby("cell"):
                yield pd.DataFrame({"cell": [cell], "ids": [part["id"].to_numpy()], "x": [np.concatenate(part["x"].to_numpy())]})

    def first_look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for r in (r for b in batches for r in b.itertuples()):
            x, reach = _matrix(r.x, r.ids), np.full(len(r.ids), np.inf)
            i, found, distance = nearest_among(r.ids, x, r.near_ids, _matrix(r.near_x, r.near_ids), k, reach)
            reach[np.bincount(i, minlength=len(x)) == k] = 0
            np.maximum.at(reach, i, distance)
            yield pd.DataFrame({"cell": [r.cell], "ids": [r.ids], "x": [r.x], "reach": [reach], "of": [r.ids[i]], "found": [found], "distance": [distance]})

    def requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        s = shared.value
        for r in (r for b in batches for r in b.itertuples()):
            visits = np.zeros(len(s.rows), bool)
            visits[s.cell[rings_within(_matrix(r.x, r.ids), r.reach, s)[1]]] = True
            visits[r.cell] = False
            yield pd.DataFrame({"ids": [r.ids], "x": [r.x], "reach": [r.reach], "visits": [visits]})

    def second_look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        s, search = shared.value, None
        for r in (r for b in batches for r in b.itertuples()):
            if search is None or not np.array_equal(search.ids, r.ids):
                if search:
                    yield found_by(search)
                search = Search(r.ids, r.x, r.reach, k)
            search.look(r.near_ids, _matrix(r.near_x, r.near_ids), s.of_cell(r.cell))
        if search:
            yield found_by(search)

    def found_by(search: Search) -> pd.DataFrame:
        i, found, distance = search.best()
        return pd.DataFrame({"id": search.ids[i], "neighbour_id": found, "distance": distance})

    placed = points.mapInPandas(around, "id long, x array<double>, cell int").repartitionByRange("cell", "id").sortWithinPartitions("cell")
    asked = placed.mapInPandas(packs, PACK).join(cells, "cell")
    kind = "cell int, ids array<long>, x array<double>, reach array<double>, of array<long>, found array<long>, distance array<double>"
    looked = keep_written(asked.mapInPandas(first_look, kind), "neighbour-first-look")
    near = looked.select(F.inline(F.arrays_zip("of", "found", "distance"))).toDF("id", "neighbour_id", "distance")
    if not approximate and len(summaries.rows) > 1:
        asking = looked.select("cell", "ids", "x", "reach").mapInPandas(requests, "ids array<long>, x array<double>, reach array<double>, visits array<boolean>")
        shares = cells.coalesce(SHARES).hint("shuffle_replicate_nl")
        more = asking.crossJoin(shares).where(F.col("visits")[F.col("cell")])
        near = near.unionByName(more.mapInPandas(second_look, FOUND))
    best = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("id", "rank", "neighbour_id", "distance")


def minority_knn(points: DataFrame, features: Sequence[str], k: int = 5, id_col: str = "txn_id", approximate: bool = False) -> DataFrame:
    """``txn_id, rank, neighbour_id, distance`` for the k nearest other points by the named features."""
    x = F.array(*[F.col(f).cast("double") for f in features])
    found = nearest_neighbours(points.select(F.col(id_col).alias("id"), x.alias("x")), k, approximate)
    return found.withColumnRenamed("id", id_col)
