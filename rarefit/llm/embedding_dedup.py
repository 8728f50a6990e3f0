"""Near-duplicate vectors by randomly rotated binary codes with correction factors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit.llm.common import keep_written
from rarefit.operators.components import connected_components

#: Vectors compared with each other at a time.
BLOCK = 1024
#: Standard errors by which an estimate may miss the true inner product.
CONFIDENCE = 4.0


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng([seed, size]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def table_count(bits: int, cosine: float, recall: float) -> int:
    """Hash tables of ``bits`` sign bits that bring a pair at ``cosine`` together at least once with probability ``recall``."""
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - same))) if same < 1 else 1


def encode(x: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Sign codes of rotated unit vectors and their correction factors, the
    inner product of each vector with its own scaled code."""
    rotated = x @ rotation(x.shape[1], seed)
    return rotated > 0, np.abs(rotated).sum(axis=1) / math.sqrt(x.shape[1])


def estimated_bounds(query: np.ndarray, codes: np.ndarray, factors: np.ndarray, seed: int = 0) -> np.ndarray:
    """The highest inner product that each query can have with each encoded vector, within the confidence.

    The estimate, query with scaled code divided by the correction factor, is unbiased over rotations.
    """
    size = query.shape[1]
    signs = np.where(codes, np.float32(1), np.float32(-1)) / np.float32(math.sqrt(size))
    estimate = (query @ rotation(size, seed)).astype(np.float32) @ signs.T / factors.astype(np.float32)
    error = CONFIDENCE * np.sqrt(np.maximum(0, 1 - factors**2) / factors**2 / max(1, size - 1))
    return estimate + error.astype(np.float32)


def _table_keys(x: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """Bucket numbers of every vector in every table."""
    size, columns = x.shape[1], []
    for seed in range(1, math.ceil(tables * bits / size) + 1):
        columns.append(x @ rotation(size, seed) > 0)
    signs = np.concatenate(columns, axis=1)[:, : tables * bits].reshape(len(x), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest label reachable through the links a-b of one block."""
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _compare(left: pd.DataFrame, right: pd.DataFrame | None, cosine: float) -> pd.DataFrame:
    """Links inside one block, or between two: for every row its
    partners (copies counted) and the smallest id it reaches."""
    both = left if right is None else pd.concat([left, right], ignore_index=True)
    n, x = len(left), np.array(both["x"].tolist(), np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y = slice(0, n) if right is None else slice(n, None)
    codes = np.unpackbits(np.frombuffer(b"".join(both["code"]), np.uint8).reshape(len(both), -1), axis=1)[:, : x.shape[1]].astype(bool)
    near = estimated_bounds(x[:n], codes[y], both["factor"].to_numpy()[y]) >= cosine
    a, b = np.nonzero(np.triu(near, 1) if right is None else near)
    b = b + (0 if right is None else n)
    keys = np.array(both["keys"].tolist(), np.int64)
    table, found = int(both["table"].iloc[0]), []
    for at in range(0, len(a), 1 << 16):
        i, j = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
        linked = np.einsum("ij,ij->i", x[i], x[j]) >= cosine  # in double precision
        i, j = i[linked], j[linked]
        # A pair counts in the first table that brings it together.
        new = ~(keys[i, :table] == keys[j, :table]).any(axis=1)
        found.append((i[new], j[new]))
    i, j = (np.concatenate(v) for v in zip(*found)) if found else (np.empty(0, int),) * 2
    copies, ids = both["copies"].to_numpy(), both["id"].to_numpy()
    partners = np.bincount(i, copies[j], len(both)) + np.bincount(j, copies[i], len(both))
    by_id = np.argsort(ids)
    place = np.argsort(by_id)
    root = by_id[_join_labels(np.arange(len(both)), place[i], place[j])[place]]
    return pd.DataFrame({"id": ids, "links": partners.astype(np.int64), "root": ids[root]})


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.9, recall: float = 0.96, bucket_rows: int = 400
) -> DataFrame:
    """Find all pairs of vectors whose cosine is ``cosine`` or more.

    ``vectors`` has vec_id and embedding.  Returns one row per row: vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id
    reachable, itself included) and kept (vec_id = component_id).

    Equal vectors are collapsed and counted.  Every vector is indexed in
    hash tables of sign bits, as many as find a pair right at the threshold with
    probability ``recall``; closer pairs are found more surely.  Within a bucket the binary codes
    bound each inner product, and only pairs that may reach the threshold are
    computed exactly, so no link lies below it.  A large bucket is dealt out in
    blocks that are compared two by two in separate tasks, and a block returns sums and a
    spanning forest, never its pairs.

    Vectors that are null, empty, zero, or hold null or non-finite
    components link with nothing; vectors of different lengths never link.
    """
    x = F.col("embedding").cast("array<double>")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(math.inf))) & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(fine, F.lit(False)).alias("fine"))
    distinct = keep_written(
        rows.where("fine").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).where("id is not null"), "distinct-vectors"
    )
    n = distinct.count()
    bits = max(1, round(math.log2(max(2, n / bucket_rows))))
    tables = table_count(bits, cosine, recall)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for size, part in b.groupby(b["embedding"].map(len)):
                unit = np.array(part["embedding"].tolist(), np.float64)
                unit /= np.abs(unit).max(axis=1, keepdims=True)  # first, so that squares stay finite
                x = unit / np.linalg.norm(unit, axis=1, keepdims=True)
                codes, factors = encode(x)
                keys = _table_keys(x, tables, bits)
                packed = [c.tobytes() for c in np.packbits(codes, axis=1)]
                yield pd.DataFrame({"id": part["id"], "copies": part["copies"], "x": list(unit), "code": packed, "factor": factors, "keys": list(keys), "size": size})

    kinds = "id long, copies long, x array<double>, code binary, factor double, keys array<long>, size int"
    indexed = keep_written(distinct.mapInPandas(index, kinds), "vector-codes")
    placed = indexed.select("*", F.posexplode("keys").alias("table", "bucket"))
    counts = placed.groupBy("size", "table", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    placed = placed.join(F.broadcast(counts) if n < 50_000_000 else counts, ["size", "table", "bucket"], "left").fillna(1, ["blocks"])
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = placed.withColumn("own", own).withColumn("other", F.explode(other))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(b: pd.DataFrame) -> pd.DataFrame:
        low, high = int(b["low"].iloc[0]), int(b["high"].iloc[0])
        if low == high:
            return _compare(b.reset_index(drop=True), None, cosine)
        left, right = b[b["own"] == low], b[b["own"] == high]
        if not len(left) or not len(right):
            return pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
        return _compare(left.reset_index(drop=True), right.reset_index(drop=True), cosine)

    found = dealt.groupBy("size", "table", "bucket", "low", "high").applyInPandas(compare, "id long, links long, root long")
    found = keep_written(found.where("links > 0"), "vector-links")
    groups = connected_components(found.where("id <> root").select("id", "root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = distinct.join(links, "id", "left").join(groups, distinct["id"] == groups["node"], "left")
    named = named.select(
        F.col("embedding").alias("e"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("c")
    )
    joined = rows.join(named, F.col("fine") & (rows["embedding"] == named["e"]), "left")
    component = F.coalesce("c", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
