"""Writing out runs of whole numbers, however long a single run is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers that one task writes out from one row at a time.
RANGE_ROWS = 65_536


def expand_numbers(rows: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Each row once for every number from ``first`` to ``last``, which is added as ``name``
    (none if ``last`` is smaller).  Runs are cut into ranges that are dealt out over
    the tasks before they are written out, so one long run keeps all tasks busy."""
    spans = rows.withColumns({"_first": first.cast("bigint"), "_last": last.cast("bigint")}).where("_first <= _last")
    starts = spans.withColumn("_from", F.explode(F.sequence("_first", "_last", F.lit(RANGE_ROWS).cast("bigint"))))
    # With a number given, adaptive execution does not merge the few short rows into one task.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = starts.repartition(tasks, "_from", "_last", rows.columns[0])
    upto = F.least("_last", F.col("_from") + (RANGE_ROWS - 1))
    return dealt.withColumn(name, F.explode(F.sequence("_from", upto))).drop("_first", "_last", "_from")
