"""Near-duplicate documents by SimHash fingerprints and one-wildcard segment variants."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit.llm.common import drop_rows, keep_written, pick_rows, text_key
from rarefit.operators.components import connected_components

SEED = 42
#: Shingles hashed at a time, so that a very long text needs no more memory.
BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text.

    A-Z become lower case; words are runs of characters other than ASCII white
    space; shingles of ``shingle_words`` words, repeats included, are hashed
    with XXH64.  A bit is 1 if more than half the hashes have it.  A text with
    fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    n, counts = len(words) - shingle_words + 1, np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        part = words[at : at + BLOCK + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, text_key and fp (the fingerprint as a signed 64-bit number) of every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fp = np.fromiter((simhash(t, shingle_words) for t in b["text"]), np.uint64, len(b))
            yield pd.DataFrame({"doc_id": b["doc_id"], "text_key": b["text_key"], "fp": fp.view(np.int64)})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"), "text")
    return rows.mapInPandas(run, "doc_id long, text_key long, fp long")


def _variants(prints: DataFrame, segments: int, set_bits: bool) -> DataFrame:
    """Index rows of each fingerprint: its segments as they are, and each with
    one bit left out.  Only variants whose left-out bit is ``set_bits`` are
    made, so that a pair that differs in one bit of a segment meets just once."""
    signed = lambda mask: F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")
    masks = []
    for s in range(segments):
        low, high = 64 * s // segments, 64 * (s + 1) // segments
        whole = (1 << high) - (1 << low)
        for out in (0, *(1 << i for i in range(low, high))):
            masks.append(F.struct(F.lit(len(masks)).alias("slot"), signed(whole & ~out).alias("rest"), signed(out).alias("out")))
    rows = prints.select("fp", "id", F.inline(F.array(*masks)))
    left_out = F.col("fp").bitwiseAND(F.col("out"))
    rows = rows.where((F.col("out") == 0) | (left_out != 0 if set_bits else left_out == 0))
    return rows.select("fp", "id", "slot", F.col("fp").bitwiseAND(F.col("rest")).alias("rest"))


def linked_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in 1 to ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint: fp and id.  The 64 bits are
    cut into so few segments that in a linked pair one segment differs by at
    most one bit (2 for 3 bits).  Equal variants are joined, then the whole
    distance is checked, so no link is lost.

    The variants are dozens of times as many as the fingerprints, which Spark's size
    estimates do not see; the merge hint keeps them from being broadcast.
    """
    segments = (max_bits + 1) // 2 if max_bits > 0 else 1
    left = _variants(prints, segments, True).withColumnsRenamed({"fp": "fa", "id": "a"})
    right = _variants(prints, segments, False).withColumnsRenamed({"fp": "fb", "id": "b"})
    distance = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb")))
    return left.join(right.hint("merge"), ["slot", "rest"]).where((distance <= max_bits) & (distance > 0)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: doc_id, text_key, fp and component_id, the smallest
    doc_id reachable (the document itself included).  Equal fingerprints are
    collapsed before the search, so copies cost one row each.  Null, empty and
    white-space texts share fingerprint 0 and are linked like any other; a row with
    a null id belongs to its group but never names it.  An empty table gives an
    empty result; other columns are ignored.
    """
    prints = keep_written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = keep_written(prints.groupBy("fp").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(linked_fingerprints(distinct.where("id is not null"), max_bits))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        F.col("fp").alias("f"), F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named.hint("merge"), prints["fp"] == named["f"]).select("doc_id", "text_key", "fp", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the
    smallest doc_id.  Of rows that share this id, the one with the smallest text
    key stays, once.  A group without any id keeps one row in the same way."""
    found = keep_written(near_duplicates(docs, shingle_words, max_bits), "near-duplicates")
    rows = found.groupBy("component_id", "fp", "doc_id", "text_key").agg(F.count("*").alias("n"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "n")
    kept = rows.groupBy(F.col("component_id").isNull(), F.coalesce("component_id", "fp")).agg(F.min(order).alias("k"))
    kept = keep_written(kept.select("k.doc_id", "k.text_key", "k.n"), "kept-rows")
    single = kept.where("n = 1").select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    same = found["doc_id"].eqNullSafe(single["__id"]) & (found["text_key"] == single["__key"])
    singles = drop_rows(docs, found.join(single.hint("merge"), same, "left_anti"))
    repeated = kept.where("n > 1")
    if repeated.isEmpty():
        return singles
    once = pick_rows(docs, repeated).withColumn("__key", text_key(F.col("text"))).dropDuplicates(["doc_id", "__key"])
    return singles.union(once.drop("__key"))
