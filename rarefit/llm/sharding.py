"""Cut an ordered corpus into contiguous shards whose largest is as small as
possible, keeping equal texts together."""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rarefit.llm.common import keep_written

#: Bits by which a stretch of the key order is cut in each pass: the first, the later ones.
FIRST_BITS, MORE_BITS = 12, 6
ROWS_PER_SLOT_RANGE = 500_000


class _Stretch:
    """A stretch of the order of groups: keys that share their upper ``bits``."""

    __slots__ = ("bits", "prefix", "size", "whole")

    def __init__(self, prefix: int, bits: int, size: int, whole: bool):
        self.prefix, self.bits, self.size, self.whole = prefix, bits, size, whole

    @property
    def start(self) -> int:
        return self.prefix << (64 - self.bits)


def _greedy(ends: list[int], capacity: int, shards: int, inside: list[bool] | None) -> list[int] | None:
    """Cut positions (in bytes) when every shard takes as much as it can, or
    None if ``shards`` shards do not hold everything.  ``inside``: stretches in
    which a cut may fall anywhere."""
    cuts, at = [], 0
    for _ in range(shards):
        if at >= ends[-1]:
            break
        k = bisect_right(ends, at + capacity)
        reach = ends[k - 1] if k else 0
        if k < len(ends) and inside and inside[k]:
            reach = at + capacity
        if reach <= at:
            return None
        at = reach
        cuts.append(at)
    return cuts if at >= ends[-1] else None


def _least_capacity(ends: list[int], shards: int, inside: list[bool] | None) -> int:
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        mid = (low + high) // 2
        if _greedy(ends, mid, shards, inside) is None:
            low = mid + 1
        else:
            high = mid
    return low


def _ends(stretches: list[_Stretch]) -> list[int]:
    ends, at = [], 0
    for s in stretches:
        at += s.size
        ends.append(at)
    return ends


def _prefix(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def _measure(groups: DataFrame, bits: int, within: list[tuple[int, int]]) -> list[_Stretch]:
    """Sizes of the stretches of ``bits`` bits, inside the given (prefix, bits) of one width."""
    if within:
        groups = groups.where(_prefix(F.col("key"), within[0][1]).isin([p for p, _ in within]))
    rows = groups.groupBy(_prefix(F.col("key"), bits).alias("p")).agg(
        F.sum("size").alias("size"), (F.min("key") == F.max("key")).alias("whole")
    )
    return [_Stretch(r.p % (1 << 64), bits, r.size, r.whole) for r in rows.collect()]


def minimax_cuts(groups: DataFrame, shards: int) -> tuple[int, list[int]]:
    """The smallest capacity with which ``shards`` contiguous shards hold all
    groups, and the first key of each shard after the first.

    ``groups`` has ``key`` (64-bit, ordered as unsigned) and ``size``; rows of
    one key form one atomic group.  The capacity is found by binary search with
    a greedy check.  The search runs over summed stretches of the key order; the
    few stretches in which an optimal cut can fall are measured again at a
    finer grain until they are single groups.  So the answer is exact, and
    what reaches the driver depends on the number of shards alone.
    """
    stretches = sorted(_measure(groups, FIRST_BITS, []), key=lambda s: s.start)
    if not stretches:
        return 0, []
    while True:
        ends = _ends(stretches)
        high = _least_capacity(ends, shards, None)
        cuts = _greedy(ends, high, shards, None)
        if all(s.whole for s in stretches):
            break
        loose = [not s.whole for s in stretches]
        low = _least_capacity(ends, shards, loose)
        # Any optimal greedy cut lies between the cuts of these two searches.
        first, last, at_first, at_last = [], [], 0, 0
        for _ in range(shards):
            k = bisect_right(ends, at_first + low)
            at_first = ends[k - 1] if k else 0
            at_last = min(at_last + high, ends[-1])
            first.append(at_first)
            last.append(at_last)
        split = set()
        for a, b in zip(first, last):
            i = bisect_right(ends, a)
            while i < len(ends) and (ends[i - 1] if i else 0) <= b:
                if loose[i]:
                    split.add(i)
                i += 1
        if not split:
            break
        finer: list[_Stretch] = []
        for bits in {stretches[i].bits for i in split}:
            within = [(stretches[i].prefix, bits) for i in split if stretches[i].bits == bits]
            finer += _measure(groups, min(64, bits + MORE_BITS), within)
        stretches = sorted([s for i, s in enumerate(stretches) if i not in split] + finer, key=lambda s: s.start)
    starts = {end: s.start for end, s in zip(ends, stretches[1:])}
    return high, [starts[c] for c in cuts if c in starts]


def _signed(key: int) -> int:
    return key - (1 << 64) if key >= 1 << 63 else key


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    Groups of equal texts are atomic and are ordered by a hash of the text.
    Returns one row per document: doc_id, size (UTF-8 bytes of the text plus 8
    for the id), text_crc32, shard (from 0) and slot (from 0 without gaps in
    each shard, in an order that depends on doc_id alone).  A null text counts
    as an empty one, of no bytes and checksum 0; repeated rows
    count as rows of their own.  Fewer groups than shards leave shards empty; an
    empty table gives an empty result.  Other columns are ignored.
    """
    text = F.col("text")
    narrow = keep_written(
        docs.select(
            F.col("doc_id").alias("doc_id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
            F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
            F.xxhash64(F.coalesce(text, F.lit(""))).alias("key"),
        ),
        "shard-sizes",
    )
    _, cuts = minimax_cuts(narrow.select("key", "size"), shards)
    # Flipping the top bit makes the signed order the unsigned one.
    flip = F.col("key").bitwiseXOR(F.lit(-(1 << 63)))
    shard = F.lit(0)
    for c in cuts:
        shard = shard + (flip >= F.lit(_signed(c ^ (1 << 63)))).cast("int")
    ranges = 64 + narrow.count() // (ROWS_PER_SLOT_RANGE * shards)
    placed = narrow.select(
        "doc_id", "size", "text_crc32", shard.alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(ranges)).alias("part")
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (
        placed.withColumn("row", F.row_number().over(within))
        .join(offsets, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("row") - 1).cast("long").alias("slot"))
    )
