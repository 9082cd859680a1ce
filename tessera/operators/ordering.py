"""Order-dependent building blocks that stay distributed.

A global rank over a whole table must not run in one unpartitioned window,
and a running total over a skewed group (one book may hold a third of all
lines) must not pull that group into one task. These helpers split the work
into a distributed sort or block-level partial sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

# Lines per block for running totals along a book: a block-level window
# handles at most this many rows per task.
BLOCK_LINES = 65536


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in a total order over the whole table.

    The table is range-partitioned and sorted by ``order`` across all tasks,
    materialised once with its partition index and row number (written to the
    shared checkpoint folder), and each partition's offset comes from a
    table with one row per partition, which is broadcast. ``order`` must be a
    total order (add a unique tie-breaker) for positions to be repeatable.
    """
    spark_pid = F.spark_partition_id()
    sorted_rows = materialize(
        df.orderBy(*order)
        .withColumn("_pid", spark_pid)
        .withColumn("_row", F.monotonically_increasing_id() - F.shiftleft(spark_pid.cast("bigint"), 33)),
        "sorted_positions",
    )
    sizes = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        sorted_rows.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_row") + 1)
        .drop("_pid", "_row", "_offset")
    )


def running_offsets(
    lines: DataFrame,
    group: str,
    order: Sequence[str],
    size: str,
    block: Column,
    name: str = "offset",
) -> DataFrame:
    """Add, for each row, the sum of ``size`` over the rows before it in its group.

    ``block`` must be non-decreasing along ``order`` within a group (for book
    lines: ``(line_no - 1) div BLOCK_LINES``). Block totals are summed first
    (one small row per block), their running sum per group is taken over the
    block table, and the running sum inside each block runs in a window
    bounded by the block size, so no task holds a whole group.
    """
    with_block = lines.withColumn("_block", block)
    totals = with_block.groupBy(group, "_block").agg(F.sum(size).alias("_block_total"))
    before = totals.select(
        group,
        "_block",
        F.coalesce(
            F.sum("_block_total").over(
                Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_block_offset"),
    )
    inner = Window.partitionBy(group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_block.join(before, [group, "_block"])
        .withColumn(name, F.col("_block_offset") + F.coalesce(F.sum(size).over(inner), F.lit(0)))
        .drop("_block", "_block_offset")
    )
