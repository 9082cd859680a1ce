"""How often to take each document, so that every source gets its share of the training mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordering import global_positions
from ..sources.tables import read_table
from ..session import stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
NEWTON_STEPS = 60
# Newton's method ends where a source's words differ from its target by this part at most.
NEAR_TARGET = 1e-6
# Rates are whole numbers of this part, so that sums over documents don't depend on their order.
RATE_BITS = 24
RATE_UNIT = 1 << RATE_BITS


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)``: words to take from each source; in sum as many as all documents have.

    Sources in the order of their names, null last, get the ``weights`` in
    turn. A target stops at ``most`` times the words of its source, and the
    rest goes to the others by weight. The sources are ordered by how soon
    they reach that limit; the level up to which the others are filled then
    follows from running sums. There is one row a source here, whatever
    number of documents it has.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    by_limit = Window.orderBy("limit", F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sources.withColumn("weight", turn.cast("double"))
        .withColumn("limit", most * F.col("source_size") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(after))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit"), F.col("level"))).over(everything))
        .select("source", "source_size", (F.col("weight") * F.least("limit", F.coalesce("level", "limit"))).alias("target"))
    )


def document_rates(groups: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``groups`` with the ``rate``, in parts of ``RATE_UNIT``, at which to take each document.

    ``groups`` has the number ``n`` of documents of each ``source`` and
    ``size``. Of all rates that meet the target of words, these have the least
    relative entropy to taking every document once: ``exp(t * size)`` with one
    ``t`` for each source, or ``most`` where that is more. ``t`` minimises the
    convex dual of that problem. Each Newton step adds up words and slopes
    over all groups; a step that leaves the bounds known so far halves them.
    The sums are of whole numbers, so their order doesn't matter.
    """
    ratio = F.col("target") / F.col("source_size")
    # exp(t * size) lies between exp(t) and the limit for every size from 1 on, so t lies between these bounds.
    tilts = targets.where("source_size > 0").select(
        "source",
        "target",
        F.least(F.lit(0.0), F.log(ratio)).alias("low"),
        F.when(ratio > 1, F.log(F.lit(float(most)))).otherwise(0.0).alias("high"),
        F.when(ratio >= most, F.log(F.lit(float(most)))).otherwise(0.0).alias("t"),
        (ratio >= most).alias("done"),
    )
    rate = F.round(RATE_UNIT * F.least(F.lit(float(most)), F.exp(F.col("t") * F.col("size")))).cast("long")
    words = F.col("n").cast("decimal(19,0)") * F.col("size") * F.col("rate")
    slope = F.when(F.col("rate") < most * RATE_UNIT, F.col("size")).otherwise(0)
    for _ in range(NEWTON_STEPS):
        tilts = stored(tilts, "mix_tilts")
        if not tilts.where("NOT done").head(1):
            break
        sums = (
            groups.where("size > 0")
            .join(tilts.where("NOT done").select(F.col("source").alias("of"), "t"), F.col("source").eqNullSafe(F.col("of")))
            .select("of", "size", "n", rate.alias("rate"))
            .groupBy("of")
            .agg(*((F.sum(total).cast("double") / RATE_UNIT).alias(name) for name, total in (("taken", words), ("slope", words * slope))))
        )
        # The logarithm of the words is nearly straight in t, so steps towards the logarithm of the target are long.
        step = F.col("t") + F.log(F.try_divide("target", "taken")) * F.try_divide("taken", "slope")
        low = F.when(F.col("taken") < F.col("target"), F.col("t")).otherwise(F.col("low"))
        high = F.when(F.col("taken") > F.col("target"), F.col("t")).otherwise(F.col("high"))
        near = F.abs(F.col("taken") - F.col("target")) <= F.greatest(F.lit(0.5), F.col("target") * NEAR_TARGET)
        tilts = (
            tilts.join(sums, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumns({"low": low, "high": high, "done": F.col("done") | near})
            .withColumn("next", F.when((step > F.col("low")) & (step < F.col("high")), step).otherwise((F.col("low") + F.col("high")) / 2))
            .select("source", "target", "low", "high", F.when(F.col("done"), F.col("t")).otherwise(F.col("next")).alias("t"), "done")
        )
    found = tilts.select(F.col("source").alias("of"), "t")
    return groups.join(found, F.col("source").eqNullSafe(F.col("of")), "left").select(*groups.columns, F.coalesce(rate, F.lit(RATE_UNIT)).alias("rate"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys``, ``size`` in words, ``source_size``, ``target`` and ``copies`` of every document.

    Where a source has more words than its target, its longest documents go
    first; where it has fewer, they are repeated first. That changes the fewest
    documents. Rates become whole copies by systematic rounding along each
    source's documents in the order of their sizes: the copies up to any place
    differ from the rates by half a copy at most, so a source's words differ
    from its target by half its longest document at most. Null and empty texts
    have no words. The result depends only on the rows; equal rows may change
    places.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")
    sizes = stored(docs.select(*keys, "source", words.alias("size")), "document_sizes")
    placed = global_positions(sizes, [F.col("source").asc_nulls_last(), F.desc("size"), F.col("doc_id").asc_nulls_last()], "place")
    # Different sizes add up fast: a source of n words has fewer than sqrt(2 n) + 1 groups.
    groups = stored(placed.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")), "size_groups")
    targets = stored(source_targets(groups.select("source", (F.col("n") * F.col("size")).alias("size")), weights, most), "source_targets")
    longer = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    rated = document_rates(groups, targets, most).withColumn("before", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(longer), F.lit(0)))
    rates = stored(
        rated.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
            "of", F.col("size").alias("of_size"), "first", "rate", "before", "source_size", "target"
        ),
        "document_rates",
    )
    upto = lambda n: F.shiftright(F.col("before") + n * F.col("rate") + RATE_UNIT // 2, RATE_BITS)
    rank = F.col("place") - F.col("first")
    return placed.join(rates, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size"))).select(
        *keys, "size", "source_size", "target", (upto(rank + 1) - upto(rank)).cast("long").alias("copies")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the training mix takes from every document, and the target of its source."""
    return taken_words(read_table(spark, sf_dir, "documents"))


def taken_words(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and the words ``taken`` of every document, repeats counted."""
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def training_mix(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with their text and the number of ``copies``.

    They keep all their columns, beside ``size``, ``source_size``, ``target``
    and the words ``taken``, which replace columns of the same names.
    Documents taken no time and those without words are left out.
    Each repeated row has copies of its own.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "mix_rows")
    mixed = mix_sources(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), keys=("row", "doc_id")).where("copies * size > 0")
    found = {c: F.col(c) for c in ("size", "source_size", "target", "copies")} | {"taken": F.col("copies") * F.col("size")}
    kept = [F.col("doc").getField(c).alias(c) for c in docs.columns if c not in found]
    return rows.join(mixed.drop("doc_id"), "row").select(*kept, *[column.alias(c) for c, column in found.items()])
