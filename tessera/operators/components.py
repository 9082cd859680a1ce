"""Connected components of a link table, found with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def _hang_on_least(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the node's least neighbour (or to the node itself)."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where(F.col("other") > F.col("node"))
        .join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _join_roots(links: DataFrame) -> DataFrame:
    """Every node is linked to its least smaller neighbour, and so are its other smaller neighbours."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    return (
        links.join(least, "high")
        .select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        .where(F.col("high") != F.col("low"))
        .distinct()
    )


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has a link; ``component`` is the least node it can reach.

    Two steps take turns until nothing changes: hanging a node's larger
    neighbours on its least one, and joining its smaller neighbours. The
    number of turns grows with the logarithm of the longest chain. Each turn
    is written to the shared folder. Grouped minima are combined before the
    shuffle and joins of a node with very many links are split by adaptive
    execution, so no task or driver holds the links of a whole component.
    Links with a null end are ignored.
    """
    edges = stored(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            break
        before, edges = state, stored(_join_roots(_hang_on_least(edges)), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
