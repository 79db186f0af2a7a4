"""Row numbers within groups that may be arbitrarily large.

``row_number() OVER (PARTITION BY g ORDER BY k)`` sends each group to one
task. When one group can hold a large share of all rows, rows are range
partitioned by (g, k) instead, so that a large group spans several partitions;
they are numbered within each partition, and each group's rows in earlier
partitions are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint

_PID = "__pid"


def distributed_row_number(
    df: DataFrame, group: Sequence[str], order: Sequence, name: str = "row_number"
) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... within each group in ``order`` (Column expressions).

    The order must be total within a group (ties broken), as for any
    deterministic row numbering.
    """
    group = list(group)
    keys = [F.col(g) for g in group] + list(order)
    # Written out, so that a row keeps the number of its range partition.
    pinned = checkpoint(df.repartitionByRange(*keys).withColumn(_PID, F.spark_partition_id()))
    before = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pinned.groupBy(_PID, *group).agg(F.count("*").alias("__n")).select(
        _PID, *group, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    own = F.row_number().over(Window.partitionBy(_PID, *group).orderBy(*order))
    numbered = pinned.withColumn("__own", own).join(offsets, [_PID, *group])
    return numbered.withColumn(name, (F.col("__own") + F.col("__offset")).cast("int")).drop(_PID, "__own", "__offset")


def rows_since(df: DataFrame, group: Sequence[str], order: Sequence, event: Column, name: str) -> DataFrame:
    """``df`` with ``name`` = how many rows ago ``event`` was last true within the group: 0 where it is true itself.

    Rows before the group's first event count from the group's start. Like the row numbers above, this works for
    groups that no single task could hold: each range partition is measured by itself, then gets the distance that
    the partitions before it leave open.
    """
    group = list(group)
    pinned = checkpoint(df.repartitionByRange(*[F.col(g) for g in group], *order).withColumns(
        {_PID: F.spark_partition_id(), "__event": F.coalesce(event, F.lit(False))}))
    own = Window.partitionBy(_PID, *group).orderBy(*order)
    rows = pinned.withColumn("__n", F.row_number().over(own)).withColumn(
        "__last", F.max(F.when(F.col("__event"), F.col("__n"))).over(own))
    before = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(_PID, *group).agg(F.max("__n").alias("__rows"), F.max("__last").alias("__seen"))
    parts = parts.withColumn("__start", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
    parts = parts.withColumn("__open", F.col("__start") - F.coalesce(
        F.max(F.col("__start") + F.col("__seen")).over(before), F.lit(0)))
    return rows.join(parts.select(_PID, *group, "__open"), [_PID, *group]).withColumn(
        name, F.coalesce(F.col("__n") - F.col("__last"), F.col("__n") + F.col("__open")).cast("bigint")).drop(
        _PID, "__event", "__n", "__last", "__open")
