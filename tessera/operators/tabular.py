"""Filters, counts and group statistics on typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, predicate: Column | str, columns: Sequence[str]) -> DataFrame:
    """Rows meeting ``predicate``, projected to ``columns`` (pushed into the scan where possible)."""
    return df.where(predicate).select(*columns)


def record_count(df: DataFrame, column: str) -> DataFrame:
    """One row: number of rows and number of distinct values of ``column``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(column).alias("n_distinct"))


def group_count(df: DataFrame, by: str, name: str = "n") -> DataFrame:
    """Rows per group."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias(name))


def group_stats(df: DataFrame, by: str, value: str) -> DataFrame:
    """Rows, minimum, maximum and mean of ``value`` per group, in one aggregation."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.avg(value).alias("avg"),
    )


def group_size_stats(df: DataFrame, by: str) -> DataFrame:
    """Number of groups and the minimum, maximum, mean and sample deviation of group sizes."""
    sizes = group_count(df, by)
    return sizes.agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.min("n").alias("min"),
        F.max("n").alias("max"),
        F.avg("n").alias("avg"),
        F.stddev_samp("n").alias("stddev"),
    )


def approx_quantiles(df: DataFrame, by: str, value: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Per group: row count and approximate quantiles of ``value`` (each an actual value).

    Greenwald-Khanna sketches are built per partition and merged, so memory per
    group is bounded by ``accuracy`` whatever the group's size; the rank error
    is at most ``n / accuracy``.
    """
    q = F.percentile_approx(value, list(probs), accuracy)
    out = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(by, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])


def describe_groups(df: DataFrame, by: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of the group sizes, typed."""
    return group_size_stats(df, by).select(
        F.col("n_groups").alias("count"), F.col("avg").alias("mean"), F.col("stddev"), "min", "max"
    )
