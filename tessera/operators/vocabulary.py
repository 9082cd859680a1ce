"""Set algebra on the word occurrences of two texts, and vocabulary size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vocabulary(tokens: DataFrame, column: str = "token") -> DataFrame:
    """Distinct values."""
    return tokens.select(column).distinct()


def union_tokens(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union: every occurrence of both, duplicates kept."""
    return a.select("token").unionByName(b.select("token"))


def subtract_tokens(a: DataFrame, b: DataFrame) -> DataFrame:
    """Occurrences of ``a`` whose value never occurs in ``b``; repeats within ``a`` stay.

    ``b`` is reduced to its distinct values before the anti-join, so the join
    side is a vocabulary, not a bag.
    """
    return a.select("token").join(vocabulary(b), "token", "left_anti")


def words_only_in(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct words of ``a`` absent from ``b``."""
    return vocabulary(a).join(vocabulary(b), "token", "left_anti")


def common_words(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct words present in both."""
    return vocabulary(a).join(vocabulary(b), "token", "left_semi")


def tagged_vocabularies(a: DataFrame, b: DataFrame) -> DataFrame:
    """``(token, in_a, in_b)`` over the union of both vocabularies, in one aggregation."""
    both = a.select("token", F.lit(True).alias("a"), F.lit(False).alias("b")).unionByName(
        b.select("token", F.lit(False).alias("a"), F.lit(True).alias("b"))
    )
    return both.groupBy("token").agg(F.bool_or("a").alias("in_a"), F.bool_or("b").alias("in_b"))


def exclusive_words(a: DataFrame, b: DataFrame) -> DataFrame:
    """Words present in exactly one of the two, with ``in_a`` telling which."""
    return tagged_vocabularies(a, b).where(F.col("in_a") != F.col("in_b")).select("token", "in_a")


def approx_distinct(tokens: DataFrame, group: str, rsd: float = 0.01) -> DataFrame:
    """Per group: exact occurrences and a HyperLogLog++ estimate of distinct tokens.

    The sketch is merged from per-partition partial sketches, so memory per
    group is fixed whatever the group's size. ``rsd`` 0.01 keeps the error well
    inside five percent.
    """
    return tokens.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_words"),
        F.approx_count_distinct("token", rsd).alias("approx_distinct"),
    )
