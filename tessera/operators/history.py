"""Versions of keyed rows over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


def version_history(writes: DataFrame, key: str, values: Sequence[str], time: str, tie: str) -> DataFrame:
    """``key``, ``version``, the ``values``, ``valid_from`` and ``valid_to`` of every version of a key.

    Writes are full rows, ordered by ``time``, then ``tie``. One that changes
    nothing starts no version; nulls equal nulls. The last version has no end.

    A key may hold a large part of all writes, so writes are sorted over all
    tasks and compared within their part of a key. What goes on from one part
    to the next is a table with one row for each key and part.
    """
    ordered = writes.select(key, time, tie, F.struct(*values).alias("row")).repartitionByRange(key, time, tie)
    rows = stored(ordered.withColumn("part", F.spark_partition_id()), "sorted_writes")
    inside = Window.partitionBy(key, "part").orderBy(time, tie)
    parts = Window.partitionBy(key).orderBy("part")

    ends = rows.groupBy(key, "part").agg(F.max_by("row", F.struct(time, tie)).alias("last"))
    ends = ends.select(key, "part", F.lag("last").over(parts).alias("before_part"))
    compared = rows.withColumn("before", F.lag("row").over(inside)).join(ends, [key, "part"])
    before = F.coalesce("before", "before_part")
    starts = stored(compared.where(before.isNull() | ~before.eqNullSafe(F.col("row"))).select(key, "part", time, tie, "row"), "version_starts")

    sizes = starts.groupBy(key, "part").agg(F.count(F.lit(1)).alias("n"), F.min(time).alias("first"))
    sizes = sizes.select(
        key, "part", F.coalesce(F.sum("n").over(parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.lead("first").over(parts).alias("next_part"),
    )
    numbered = starts.withColumn("number", F.row_number().over(inside)).withColumn("next", F.lead(time).over(inside))
    return numbered.join(sizes, [key, "part"]).select(
        key, (F.col("earlier") + F.col("number")).alias("version"), "row.*", F.col(time).alias("valid_from"),
        F.coalesce("next", "next_part").alias("valid_to"),
    )
