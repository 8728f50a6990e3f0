"""Global ranking without a single-task window.

Curves need every row's rank in one total order per model (score descending,
then id) and the running count of positives up to it.  A window over a whole
model would pull it into one task, so ranking runs in three steps:

1. Range-partition the rows by (group, key, id), so that even a huge tie on the
   key is split by id, and write them once with the number of their range.
   Later passes and retried tasks all see the same ranges.
2. Rank and sum within each group of each range.
3. Add up rows and running sums per range and join what lies before each.

There are as many ranges as the session has shuffle partitions, so a larger
cluster ranks more in parallel.  The result does not depend on their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarefit.session import fresh_dir


def _order_key(df: DataFrame, order_col: str, descending: bool) -> Column:
    col = F.col(order_col)
    if dict(df.dtypes)[order_col] == "timestamp":
        col = F.unix_micros(col)
    key = -col.cast("double") if descending else col.cast("double")
    # Adding +0.0 turns -0.0 into +0.0, so both zeros share one key.
    return key + F.lit(0.0)


def rank_rows(
    df: DataFrame,
    order_col: str,
    *,
    id_col: str = "txn_id",
    group_col: str | None = None,
    descending: bool = True,
    running_col: str | None = None,
    rank_name: str = "rank",
    running_name: str = "tp",
    group_totals: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``rank`` (1-based, per group, by ``order_col`` then ``id_col``) and,
    when ``running_col`` is given, its running sum up to and including the
    row.  ``order_col`` must hold no null or NaN; ``id_col`` breaks ties and
    should be unique within a group.  Rows with a null group are left out.

    ``group_totals`` adds ``group_rows`` and ``group_sum``: the group's number
    of rows and its sum of ``running_col``."""
    g = group_col or "_group"
    work = df if group_col else df.withColumn(g, F.lit(0))
    work = work.withColumns({"_key": _order_key(df, order_col, descending), "_add": F.col(running_col) if running_col else F.lit(0)})
    order = [g, "_key", id_col]
    dealt = work.repartitionByRange(ranges, *order) if ranges else work.repartitionByRange(*order)
    dealt = dealt.withColumn("_range", F.spark_partition_id())
    path = fresh_dir(df.sparkSession, "ranges")
    dealt.write.parquet(path)
    rows = df.sparkSession.read.schema(dealt.schema).parquet(path)

    whole = Window.partitionBy(g)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(g, "_range").agg(F.count(F.lit(1)).alias("_n"), F.sum("_add").alias("_sum")).select(
        g,
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.sum("_n").over(whole).alias("group_rows"),
        F.sum("_sum").over(whole).alias("group_sum"),
    )
    within = Window.partitionBy(g, "_range").orderBy("_key", id_col)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumns({"_rank": F.row_number().over(within), "_upto": F.sum("_add").over(upto)})
    found = [(F.col("_rank") + F.col("_rows_before")).cast("bigint").alias(rank_name)]
    if running_col:
        found.append((F.col("_upto") + F.col("_sum_before")).alias(running_name))
    if group_totals:
        found += [F.col("group_rows"), F.col("group_sum")]
    return local.join(offsets, [g, "_range"]).select(*df.columns, *found)
