"""A Merkle tree over a data set, stored in part.

The rows of each group are the leaves of a tree, in order; the roots of the
groups are the leaves of one more tree, whose root stands for the whole data
set.  Every node is the hash of up to ``FAN_OUT`` nodes below it.

Only every ``STEP``-th level is stored.  To prove that a row belongs to the
data set one needs its siblings on every level, so extraction takes the
stored nodes one aligned subtree at a time, computes the missing levels in between
again, hands out the siblings and forgets them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarefit.llm.common import keep_written

FAN_OUT = 16
#: Tree levels from one stored level to the next.
STEP = 2
SUBTREE = FAN_OUT**STEP

PATH = "array<struct<left: string, right: string>>"


def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes."""
    return F.sha2(text, 256)


def row_digest(*values: Column) -> Column:
    """The hash of a row's values, each written as its length in bytes, a colon and itself, or as "-" if null."""
    written = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in written]))


def _levels_above(nodes: Column) -> Column:
    """How many times ``nodes`` nodes are joined before one remains."""
    level, left = F.lit(0), nodes
    for _ in range(16):  # 16 levels of 16 hold every 64-bit count
        level = level + (left > 1).cast("int")
        left = F.ceil(left / FAN_OUT)
    return level


def number_rows(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Write ``rows`` with ``at``, their place from 0 in their group, and ``size``, the group's rows.

    The rows are range-partitioned, so one large group spreads over many tasks.
    """
    dealt = keep_written(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()), name)
    counts = dealt.groupBy(group, "part").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        F.col(group).alias("_group"), F.col("part").alias("_part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("size")
    )
    within = Window.partitionBy(group, "part").orderBy(*order)
    placed = dealt.withColumn("row", F.row_number().over(within))
    joined = placed.join(counts, placed[group].eqNullSafe(counts["_group"]) & (placed["part"] == counts["_part"]))
    return joined.select(*rows.columns, (F.col("before") + F.col("row") - 1).alias("at"), "size")


def _runs(nodes: Column) -> Column:
    """Hashes of the runs of ``FAN_OUT`` nodes; the last run may be shorter."""
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(FAN_OUT))
    return F.transform(starts, lambda at: digest(F.array_join(F.slice(nodes, at, F.lit(FAN_OUT)), "")))


def _subtrees(level: DataFrame, *keep: str) -> DataFrame:
    """The nodes of a stored level gathered by aligned subtree, in order: at most ``SUBTREE`` a row."""
    node = F.struct("at", "node", *keep)
    return level.groupBy("tree", F.floor(F.col("at") / SUBTREE).alias("above"), "levels").agg(F.sort_array(F.collect_list(node)).alias("nodes"))


@dataclass
class Manifest:
    """The stored levels of one or more trees, from the leaves up.  Each has
    tree, at (place from 0), node (its hash) and levels (from there to the root)."""

    stored: list[DataFrame]

    def roots(self) -> DataFrame:
        """``tree`` and ``node``, the hash at its top."""
        tops = self.stored[0].where("levels = 0")
        for level in self.stored[1:]:
            tops = tops.unionByName(level.where("levels = 0"), allowMissingColumns=True)
        return tops.select("tree", "node")


def build(leaves: DataFrame) -> Manifest:
    """Trees over ``leaves``: tree, at, size (leaves in the tree) and node; other columns stay with the leaves.

    A tree of one leaf has that leaf as its root.
    """
    stored = [keep_written(leaves.withColumn("levels", _levels_above(F.col("size"))).drop("size"), "manifest-0")]
    while not stored[-1].where("levels > 0").isEmpty():
        hashes = F.transform("nodes", lambda n: n["node"])
        for step in range(STEP):
            hashes = F.when(F.col("levels") > step, _runs(hashes)).otherwise(hashes)
        above = _subtrees(stored[-1].where("levels > 0")).select(
            "tree", F.col("above").alias("at"), F.element_at(hashes, 1).alias("node"), F.greatest(F.col("levels") - STEP, F.lit(0)).alias("levels")
        )
        stored.append(keep_written(above, f"manifest-{len(stored) * STEP}"))
    return Manifest(stored)


def _siblings(nodes: Column, at: Column) -> Column:
    """The other nodes of the run that holds place ``at``, joined on either side."""
    start = at - at % FAN_OUT
    left = F.array_join(F.slice(nodes, start + 1, at % FAN_OUT), "")
    right = F.array_join(F.slice(nodes, at + 2, F.lit(FAN_OUT - 1) - at % FAN_OUT), "")
    return F.struct(left.alias("left"), right.alias("right"))


def extract_proofs(manifest: Manifest, tops: DataFrame, keep: list[str]) -> DataFrame:
    """For every leaf: ``keep``, node, path and the other columns of ``tops``.

    ``tops`` has for each tree the path from its root up (empty if nothing is above).
    ``path`` lists the siblings on each level, from the leaf to the top.
    """
    more = [c for c in tops.columns if c not in ("tree", "path")]
    tops = tops.withColumnRenamed("tree", "_top")
    above = None
    for depth in reversed(range(len(manifest.stored))):
        level = manifest.stored[depth]
        carried = keep if depth == 0 else []
        ends = level.where("levels = 0").join(tops, F.col("tree").eqNullSafe(F.col("_top"))).select("tree", "at", "node", "path", *more, *carried)
        if above is None:
            above = ends
            continue
        over = above.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), "path", *more)
        trees = _subtrees(level.where("levels > 0"), *carried)
        trees = trees.join(over, trees["tree"].eqNullSafe(over["_tree"]) & (trees["above"] == over["_at"]))
        found = trees.select("tree", *more, F.inline(_proofs(carried)))
        above = ends.unionByName(found.select(*ends.columns))
    return above.select(*keep, "node", "path", *more)


def _proofs(keep: list[str]) -> Column:
    """Every node of a subtree with its path, from the columns nodes, levels and path."""

    def place(hashes: Column) -> Column:
        def proof(n: Column, i: Column) -> Column:
            own = F.array(_siblings(hashes[0], i))
            for step in range(1, STEP):
                up = _siblings(hashes[step], F.floor(i / FAN_OUT**step).cast("int"))
                own = F.when(F.col("levels") > step, F.concat(own, F.array(up))).otherwise(own)
            return F.struct(n["at"].alias("at"), n["node"].alias("node"), F.concat(own, F.col("path")).alias("path"), *[n[c].alias(c) for c in keep])

        return F.transform("nodes", proof)

    levels = F.array(F.transform("nodes", lambda n: n["node"]))
    for _ in range(1, STEP):  # the levels between the stored ones, computed again
        levels = F.element_at(F.transform(F.array(levels), lambda known: F.concat(known, F.array(_runs(F.element_at(known, -1))))), 1)
    return F.element_at(F.transform(F.array(levels), place), 1)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, s: digest(F.concat(s["left"], node, s["right"])))


def siblings_digest(path: Column) -> Column:
    """The hash of all siblings on a path, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""))


def prove_rows(rows: DataFrame, group: str, order: list[str], keep: list[str]) -> DataFrame:
    """A manifest over ``rows`` and each row's proof: ``keep``, node, path, subroot and root.

    ``rows`` has ``node``, the hash of each row.  Groups are ordered by
    ``group``, null first, and rows by ``order``, then by their hash; repeated rows
    are leaves of their own.  An empty table gives an empty result.
    """
    hashed = keep_written(rows, "manifest-hashes")  # so that ordering the rows does not read and hash them twice
    leaves = number_rows(hashed, group, [*order, "node"], "manifest-rows").withColumnRenamed(group, "tree")
    trees = build(leaves)
    subroots = trees.roots().select(F.col("tree").alias("group"), "node", F.lit(0).alias("tree"))
    top = build(number_rows(subroots, "tree", ["group"], "manifest-groups"))
    root = top.roots().select("tree", F.col("node").alias("root"), F.array().cast(PATH).alias("path"))
    tops = extract_proofs(top, root, ["group"]).select(F.col("group").alias("tree"), "path", F.col("node").alias("subroot"), "root")
    return extract_proofs(trees, keep_written(tops, "manifest-tops"), keep)
