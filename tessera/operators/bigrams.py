"""Adjacent word pairs within lines, and the reports built on their counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as T

# Words with more than this share of a group's pairs are common; a group has at most 10,000 of them.
COMMON_SHARE = 1e-4


def line_bigrams(words: Column) -> Column:
    """``a-b`` for each two consecutive words of one line, unless ``a`` ends with a full stop."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    pairs = F.zip_with(
        F.slice(words, 1, n),
        F.slice(words, 2, n),
        lambda a, b: F.when(~a.endswith("."), F.concat(a, F.lit("-"), b)),
    )
    return F.filter(pairs, lambda p: p.isNotNull())


def bigrams(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per bigram occurrence: the ``keep`` columns and ``bigram``."""
    words = lines.select(*keep, T.sentence_words("text").alias("_words"))
    return words.select(*keep, F.explode(line_bigrams(F.col("_words"))).alias("bigram"))


def bigram_count(lines: DataFrame) -> DataFrame:
    """``(bigram, n)``: occurrences of each bigram over all lines."""
    return bigrams(lines).groupBy("bigram").agg(F.count(F.lit(1)).alias("n"))


def bigram_totals(counts: DataFrame) -> DataFrame:
    """One row: the number of distinct bigrams and of bigram occurrences (0 and 0 when none)."""
    return counts.agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_total"),
    )


def first_by_key(counts: DataFrame, k: int = 20, key: str = "bigram") -> DataFrame:
    """The first ``k`` rows in ascending binary order of ``key``, numbered from 1 (bounded top-k)."""
    first = counts.orderBy(key).limit(k)
    return first.select(F.row_number().over(Window.orderBy(key)).cast("int").alias("pos"), key, "n")


def search(counts: DataFrame, needle: str, key: str = "bigram") -> DataFrame:
    """Rows whose ``key`` contains ``needle`` anywhere (case-sensitive substring)."""
    return counts.where(F.col(key).contains(needle))


def write_text_lines(counts: DataFrame, path: str) -> None:
    """Write ``(bigram, n)`` rows as ``(bigram,n)`` text lines."""
    counts.select(F.format_string("(%s,%d)", "bigram", "n").alias("value")).write.mode("overwrite").text(path)


def spoken_pairs(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., first, second)`` for every two neighbouring words of a line without a full stop between, lower-cased.

    Words are runs of letters; a single apostrophe between letters belongs to the word.
    """
    parts = lines.select(*keep, F.explode(F.split(F.lower("text"), r"\.")).alias("part"))
    words = parts.select(*keep, T.extract_all("part", T.APOSTROPHE_WORD).alias("w")).where(F.size("w") > 1)
    pairs = F.zip_with(F.slice("w", F.lit(1), F.size("w") - 1), F.slice("w", F.lit(2), F.size("w") - 1), lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    return words.select(*keep, F.explode(pairs).alias("p")).select(*keep, "p.*")


def strongest_pairs(counts: DataFrame, by: str, k: int = 100) -> DataFrame:
    """``(by, rank, first, second, n, score)``: per group, the ``k`` pairs that stand together far more often than by chance.

    ``counts`` has ``(by, first, second, n)``; null is a group of its own. The
    score is the log-likelihood ratio of the pair's two-by-two table, rounded
    to four decimals; equal ones rank by first, then second word.

    Only pairs that can be among the best are joined with the counts of all
    words. The more often its words stand apart, the lower a pair scores, so
    the counts of common words alone rule out most pairs.
    """
    pairs = counts.withColumn("g", F.struct(by))
    starts = pairs.groupBy("g", "first").agg(F.sum("n").alias("r"))
    ends = pairs.groupBy("g", "second").agg(F.sum("n").alias("c"))
    sizes = F.broadcast(pairs.groupBy("g").agg(F.sum("n").cast("double").alias("all")))
    n, total = F.col("n"), F.col("all")
    part = lambda x, row, column: F.when(x > 0, x * F.log(x * total / (row * column))).otherwise(0.0)

    def score(r: Column, c: Column) -> Column:
        cells = ((r - n, r, total - c), (c - n, total - r, c), (total - r - c + n, total - r, total - c))
        return F.round(2 * sum((part(*cell) for cell in cells), part(n, r, c)), 4)

    def best(some: DataFrame) -> DataFrame:
        r, c = F.col("r"), F.col("c")
        joined = some.join(starts, ["g", "first"]).join(ends, ["g", "second"])
        scored = joined.where(n * total > r.cast("double") * c).withColumn("score", score(r, c))
        order = Window.partitionBy("g").orderBy(F.desc("score"), "first", "second")
        return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def common(words: DataFrame, word: str, count: str) -> DataFrame:
        return F.broadcast(words.join(sizes, "g").where(F.col(count) > total * COMMON_SHARE).select("g", word, F.col(count).alias(f"common_{count}")))

    known = pairs.join(sizes, "g").join(common(starts, "first", "r"), ["g", "first"], "left").join(common(ends, "second", "c"), ["g", "second"], "left")
    # The k-th best of some repeated pairs: at least k pairs score as high.
    least = best(known.where(F.col("common_r").isNull() & (n > 1))).where(F.col("rank") == k).select("g", F.col("score").alias("least"))
    highest = score(F.coalesce("common_r", n), F.coalesce("common_c", n))
    # One point is more than the logarithms are ever rounded by.
    able = known.join(F.broadcast(least), "g", "left").where(F.col("least").isNull() | (highest > F.col("least") - 1))
    return best(able).select(by, "rank", "first", "second", "n", "score")
