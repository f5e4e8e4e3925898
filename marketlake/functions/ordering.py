"""Exact 1..n positions in a total order, computed without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import workspace

_INDEX_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Attach ``name`` = 1..n following ``order``, which must be a total order.

    Rows are range-partitioned and sorted on the order, so partition k holds the
    k-th slice. Each row's rank inside its slice comes from its row id, and the
    slice offsets come from per-partition counts: a table with one row per
    partition, small enough to broadcast whatever the data size.

    The input is checkpointed first, so the upstream plan runs once for range
    sampling and the shuffle. The tagged rows are checkpointed too: the counts
    and the rows must see the same slice ids, and two reads of one shuffle may
    be coalesced differently at run time. An ``ORDER BY`` window without
    ``PARTITION BY`` would instead pull every row into one task.
    """
    spark = df.sparkSession
    workspace(spark)
    slices = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tagged = (
        df.checkpoint(eager=True)
        .repartitionByRange(slices, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_slice", F.shiftright(F.col("_row_id"), _INDEX_BITS))
        .withColumn("_in_slice", F.col("_row_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
        .checkpoint(eager=True)
    )
    offsets = (
        tagged.groupBy("_slice")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_slice", "_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_slice")
        .withColumn(name, F.col("_offset") + F.col("_in_slice") + F.lit(1))
        .drop("_row_id", "_slice", "_in_slice", "_offset")
    )


def with_group_position(
    df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "position"
) -> DataFrame:
    """Attach ``name`` = 1..n within each group, following ``order`` (a total order per group).

    Like ``with_position``, but numbering restarts for every group, and a very
    large group is spread over several range slices instead of one task. Within
    a slice, rows of a group are contiguous, so a row's rank in its group is its
    distance from the group's first row in the slice plus the group's rows in
    earlier slices. Both come from a per-(slice, group) summary. As in
    ``with_position``, the tagged rows are checkpointed so the summary and the
    rows agree on slice ids.
    """
    spark = df.sparkSession
    workspace(spark)
    slices = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [F.col(c) for c in [*group, *order]]
    tagged = (
        df.checkpoint(eager=True)
        .repartitionByRange(slices, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_slice", F.shiftright(F.col("_row_id"), _INDEX_BITS))
        .withColumn("_in_slice", F.col("_row_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
        .checkpoint(eager=True)
    )
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        tagged.groupBy("_slice", *group)
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_in_slice").alias("_first"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .select("_slice", *group, "_first", "_offset")
    )
    return (
        tagged.join(summary, ["_slice", *group])
        .withColumn(name, F.col("_offset") + F.col("_in_slice") - F.col("_first") + F.lit(1))
        .drop("_row_id", "_slice", "_in_slice", "_first", "_offset")
    )
