"""Feature preparation, seeded splits, least-squares fits and error metrics.

Fits are solved from sufficient statistics: the data is reduced on the
executors to sums whose size depends only on the number of features (or of
category combinations), and only that small summary reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MISSING = "NaN"


def hash_bucket(key: Column, seed: int = 1234, buckets: int = 100) -> Column:
    """Bucket of a key: first eight hex digits of MD5('<seed>:<key>') as an unsigned integer, modulo ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def assign_split(df: DataFrame, key: str, seed: int = 1234, test_share: int = 10) -> DataFrame:
    """Adds ``bucket`` (0-99) and ``split``: 'test' when the bucket is at least ``100 - test_share``."""
    bucket = hash_bucket(F.col(key), seed)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") >= 100 - test_share, F.lit("test")).otherwise(F.lit("train"))
    )


def drop_missing(df: DataFrame, columns: Sequence[str], marker: str = MISSING) -> Column:
    """Boolean column: none of ``columns`` holds ``marker`` or is empty (checked on the text)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != marker) & (F.col(c) != "")
    return cond


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, category, idx, n_categories)``: distinct values numbered from 0 in code-point order.

    Only the distinct values (a small table) are ranked.
    """
    values = None
    for c in columns:
        part = df.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category")).distinct()
        values = part if values is None else values.unionByName(part)
    by_col = Window.partitionBy("column_name")
    return values.select(
        "column_name",
        "category",
        (F.row_number().over(by_col.orderBy("category")) - 1).cast("int").alias("idx"),
        F.count(F.lit(1)).over(by_col).cast("int").alias("n_categories"),
    )


def attach_indices(df: DataFrame, index: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Adds ``<column>_idx`` for each categorical column (categories unseen in ``index`` get null)."""
    out = df
    for c in columns:
        codes = index.where(F.col("column_name") == c).select(
            F.col("category").alias(c), F.col("idx").alias(f"{c}_idx")
        )
        out = out.join(codes, c, "left")
    return out


def one_hot_features(sizes: dict[str, int], columns: Sequence[str], numeric: Sequence[str]) -> Column:
    """Array of doubles: one indicator block per categorical column (no category dropped), then the numbers."""
    def indicators(c: str) -> Column:
        code = F.col(f"{c}_idx")
        return F.transform(F.sequence(F.lit(0), F.lit(sizes[c] - 1)),
                           lambda i: F.when(i == code, F.lit(1.0)).otherwise(F.lit(0.0)))

    blocks = [indicators(c) for c in columns]
    return F.concat(*blocks, F.array(*[F.col(n).cast("double") for n in numeric]))


def error_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                  by: str = "split", overall: str = "all") -> DataFrame:
    """Per ``by`` value and over all rows: n, MSE, MAE and R² = 1 - MSE / population variance of the label.

    One aggregation with grouping sets (per value and grand total).
    """
    err = F.col(prediction) - F.col(label)
    stats = scored.rollup(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(label).alias("_var"),
        F.grouping(by).alias("_total"),
    )
    return stats.select(
        F.when(F.col("_total") == 1, F.lit(overall)).otherwise(F.col(by)).alias(by),
        "n",
        "mse",
        "mae",
        (F.lit(1.0) - F.try_divide(F.col("mse"), F.nullif(F.col("_var"), F.lit(0.0)))).alias("r2"),
    )


def simple_fit(train: DataFrame, x: str, y: str) -> tuple[float | None, float | None]:
    """Ordinary least-squares slope and intercept of ``y`` on ``x`` (one aggregation, two numbers returned)."""
    row = train.agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept")).first()
    return row["slope"], row["intercept"]


def prediction_errors(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Adds squared, absolute, squared-log and relative errors of each prediction."""
    a, p = F.col(actual), F.col(predicted)
    return scored.withColumns({
        "squared_error": (p - a) * (p - a),
        "absolute_error": F.abs(p - a),
        "squared_log_error": F.when((a > -1) & (p > -1), F.pow(F.log1p(p) - F.log1p(a), 2)),
        "relative_error": F.abs(F.try_divide(p, a) - 1),
    })


def block_regression_statistics(train: DataFrame, blocks: Sequence[str], numeric: Sequence[str], label: str) -> DataFrame:
    """``(a, a_idx, b, b_idx, total)``: the sum of ``a * b`` for every two features, or feature and label, that meet in a row.

    These sums are all that least squares needs. A row has one feature for each
    category column (named by its index) and one for each number. So there are
    at most as many sums as the normal equations have cells, whatever the
    number of rows or of combinations of categories.
    """
    terms = [F.struct(F.lit(c).alias("name"), F.col(f"{c}_idx").alias("idx"), F.lit(1.0).alias("x")) for c in blocks]
    terms += [F.struct(F.lit(c).alias("name"), F.lit(0).alias("idx"), F.col(c).cast("double").alias("x")) for c in (*numeric, label)]
    pairs = F.array(*[F.struct(a.alias("a"), b.alias("b")) for i, a in enumerate(terms) for b in terms[i:]])
    return (
        train.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.a.name").alias("a"), F.col("p.a.idx").alias("a_idx"), F.col("p.b.name").alias("b"), F.col("p.b.idx").alias("b_idx"))
        .agg(F.sum(F.col("p.a.x") * F.col("p.b.x")).alias("total"))
    )


def solve_block_regression(stats: list, sizes: dict[str, int], blocks: Sequence[str],
                           numeric: Sequence[str], label: str) -> np.ndarray:
    """Least-squares coefficients without intercept from :func:`block_regression_statistics` rows.

    The normal equations are scaled to unit diagonal and solved through their
    eigenvectors. What a solution has in directions that no training row can
    tell apart is then taken out, which leaves the minimum-norm solution for
    the unscaled features. It matters for rows with a combination of
    categories that training lacks.
    """
    offsets, p = {}, 0
    for name in (*blocks, *numeric, label):
        offsets[name] = p
        p += sizes.get(name, 1)
    sums = np.zeros((p, p))
    for row in stats:
        i, j = offsets[row["a"]] + row["a_idx"], offsets[row["b"]] + row["b_idx"]
        sums[i, j] = sums[j, i] = row["total"]
    xtx, xty = sums[:-1, :-1], sums[:-1, -1]
    diag = np.sqrt(np.diag(xtx))
    diag[diag == 0] = 1.0
    scaled = xtx / np.outer(diag, diag)
    values, vectors = np.linalg.eigh(scaled)
    seen = values > 1e-12 * values.max(initial=0)
    beta = vectors[:, seen] @ ((vectors[:, seen].T @ (xty / diag)) / values[seen]) / diag
    unseen, _ = np.linalg.qr(vectors[:, ~seen] / diag[:, None])
    return beta - unseen @ (unseen.T @ beta)


def cross_validated_fits(rows: DataFrame, predictors: Sequence[str], label: str, fold: str) -> list[tuple[int, str, list[float]]]:
    """``(fold, names, weights)`` of least squares with intercept, for each set of ``predictors`` and each fold left out.

    ``weights`` has the intercept and then one weight for each of
    ``predictors``, zero for those not in the set. The rows are read once: one
    table of sums of products for each fold is all that the fits need.
    """
    terms = [F.lit(1.0), *[F.col(c) for c in (*predictors, label)]]
    size = len(terms)
    places = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.groupBy(fold).agg(*[F.sum(terms[i] * terms[j]).alias(f"s{i}_{j}") for i, j in places]).collect()
    tables = {row[fold]: np.zeros((size, size)) for row in sums}
    for row in sums:
        for i, j in places:
            tables[row[fold]][i, j] = tables[row[fold]][j, i] = row[f"s{i}_{j}"]
    total, fits = sum(tables.values(), np.zeros((size, size))), []
    for left_out, table in tables.items():
        learnt = total - table
        scale = np.sqrt(np.diag(learnt))
        scale[scale == 0] = 1
        for names in (c for n in range(1, size - 1) for c in combinations(predictors, n)):
            use = [0, *(1 + predictors.index(name) for name in names)]
            weights = np.zeros(size - 1)
            scaled = learnt[np.ix_(use, use)] / np.outer(scale[use], scale[use])
            weights[use] = np.linalg.lstsq(scaled, learnt[use, -1] / scale[use], rcond=None)[0] / scale[use]
            fits.append((left_out, "+".join(names), weights.tolist()))
    return fits


def dot_literal(features: str, coefficients: Sequence[float]) -> Column:
    """Dot product of an array column with a fixed coefficient vector."""
    coef = F.array(*[F.lit(float(c)) for c in coefficients])
    return F.aggregate(F.zip_with(F.col(features), coef, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def assemble_vector(df: DataFrame, array_col: str = "features", out: str = "vector") -> DataFrame:
    """The feature array as an ML vector column, for ``pyspark.ml`` estimators."""
    from pyspark.ml.functions import array_to_vector

    return df.withColumn(out, array_to_vector(F.col(array_col)))


def predict(model, df: DataFrame, actual: str, prediction: str = "prediction") -> DataFrame:
    """Each row's actual value next to a fitted ``pyspark.ml`` model's prediction."""
    return model.transform(df).select(F.col(actual).alias("actual"), F.col(prediction).alias("predicted"))
