"""Car-specification jobs: cleaning, category encoding, seeded splits and regression models."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import regression as RG
from ..session import stored, work_dir
from ..sources.tables import read_table

# Field positions of a car line.
CAR_FIELDS = {"mpg": 0, "accel": 1, "cyl": 2, "displacement": 3, "hspower": 4, "manuf": 5, "model": 6,
              "myear": 7, "body": 8, "origin": 9, "weight": 10}
USED = ("accel", "cyl", "displacement", "hspower", "manuf", "myear", "origin", "weight")
CATEGORIES = ("manuf", "myear", "origin")
NUMERIC = ("cyl", "displacement", "weight")


def car_rows(spark: SparkSession, root: str) -> DataFrame:
    """Non-header car lines with at least 11 fields, fields as raw text, and ``kept`` (no missing marker)."""
    lines = read_table(spark, root, "car_lines").select("line_id", F.split("line", ",", -1).alias("f"))
    rows = lines.where((F.get("f", 0) != "mpg") & (F.size("f") >= 11)).select(
        "line_id", *[F.get("f", i).alias(name) for name, i in CAR_FIELDS.items()]
    )
    return rows.withColumn("kept", RG.drop_missing(rows, USED))


def kept_cars(spark: SparkSession, root: str) -> DataFrame:
    """Kept car rows with numeric fields as doubles and categories as text."""
    return _typed_cars(car_rows(spark, root))


def _typed_cars(rows: DataFrame) -> DataFrame:
    return rows.where("kept").select(
        "line_id",
        *[F.col(c).try_cast("double").alias(c) for c in ("accel", "cyl", "displacement", "hspower", "weight")],
        *CATEGORIES,
    )


def car_cleaning_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows before and after dropping missing markers; the kept rows are written as a typed table.

    The rows are counted while they are written, so the file is read and parsed once.
    """
    out = out or work_dir(spark, "car_cleaning_report")
    counts = Observation("car_rows")
    rows = car_rows(spark, root).observe(counts, F.count(F.lit(1)).alias("n_before"), F.count_if("kept").alias("n_after"))
    _typed_cars(rows).write.mode("overwrite").parquet(f"{out}/cars")
    found = counts.get
    row = (found["n_before"], found["n_after"], found["n_before"] - found["n_after"])
    return spark.createDataFrame([row], "n_before long, n_after long, n_dropped long")


def car_category_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense alphabetical index of each maker, model year and origin."""
    return RG.category_index(kept_cars(spark, root), CATEGORIES)


def _featurized(spark: SparkSession, root: str):
    cars = kept_cars(spark, root)
    index = stored(RG.category_index(cars, CATEGORIES), "categories")
    sizes = {r["column_name"]: r["n_categories"] for r in index.select("column_name", "n_categories").distinct().collect()}
    with_idx = RG.attach_indices(cars, index, CATEGORIES)
    return with_idx, sizes, index


def car_features(spark: SparkSession, root: str) -> DataFrame:
    """Label (acceleration) and feature array: indicator blocks for maker, year, origin, then three numbers."""
    rows, sizes, _ = _featurized(spark, root)
    return rows.select("line_id", F.col("accel").alias("label"),
                       RG.one_hot_features(sizes, CATEGORIES, NUMERIC).alias("features"))


def car_split(spark: SparkSession, root: str, seed: int = 1234, test_share: int = 10) -> DataFrame:
    """Training or test assignment of each kept car by a seeded hash of its line id."""
    return RG.assign_split(kept_cars(spark, root).select("line_id"), "line_id", seed, test_share)


def _hp_scored(spark: SparkSession, root: str):
    cars = RG.assign_split(kept_cars(spark, root), "line_id")
    slope, intercept = RG.simple_fit(cars.where(F.col("split") == "train"), "displacement", "hspower")
    scored = cars.withColumn("prediction", F.lit(slope) * F.col("displacement") + F.lit(intercept))
    return scored, slope, intercept


def horsepower_regression(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Horsepower on displacement with intercept, fitted on training cars; errors per split."""
    out = out or work_dir(spark, "horsepower_regression")
    scored, slope, intercept = _hp_scored(spark, root)
    scored.where(F.col("split") == "test").select(
        F.concat_ws(",", F.col("hspower").cast("string"), F.col("prediction").cast("string"))
    ).write.mode("overwrite").text(f"{out}/test_predictions")
    metrics = RG.error_metrics(scored, "hspower", "prediction")
    return metrics.select("split", "n", F.lit(slope).cast("double").alias("slope"),
                          F.lit(intercept).cast("double").alias("intercept"), "mse", "mae", "r2")


def prediction_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per-row errors of the horsepower model's test predictions."""
    scored, _, _ = _hp_scored(spark, root)
    test = scored.where(F.col("split") == "test").select(
        "line_id", F.col("hspower").alias("actual"), F.col("prediction").alias("predicted")
    )
    return RG.prediction_errors(test)


def finite(text: Column) -> Column:
    """A text field as a number, or null if it isn't a finite one."""
    value = text.try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def fill_missing_horsepower(spark: SparkSession, root: str) -> DataFrame:
    """Horsepower of the cars that lack it, estimated from their displacement by the horsepower regression."""
    train = RG.assign_split(kept_cars(spark, root), "line_id").where(F.col("split") == "train")
    slope, intercept = RG.simple_fit(train, "displacement", "hspower")
    lacking = car_rows(spark, root).where(F.col("hspower").isin(RG.MISSING, ""))
    cars = lacking.select("line_id", finite(F.col("displacement")).alias("displacement")).where("displacement IS NOT NULL")
    predicted = F.lit(intercept).cast("double") + F.lit(slope).cast("double") * F.col("displacement")
    return cars.withColumn("predicted", predicted)


def horsepower_model_selection(spark: SparkSession, root: str, predictors: Sequence[str] = ("accel", "cyl", "displacement", "weight")) -> DataFrame:
    """Which measurements together predict horsepower best, by ten-fold cross-validation of every combination.

    Two passes over the cars: one for the sums that all fits are made from,
    one that predicts each car by the fits that haven't seen it.
    """
    numbers = [finite(F.col(c)).alias(c) for c in (*predictors, "hspower")]
    fold = F.floor(RG.hash_bucket(F.col("line_id")) / 10).cast("int")
    cars = car_rows(spark, root).select(fold.alias("fold"), *numbers).dropna()
    fits = spark.createDataFrame(RG.cross_validated_fits(cars, predictors, "hspower", "fold"), "fold int, predictors string, w array<double>")
    predicted = sum((F.col("w")[i + 1] * F.col(c) for i, c in enumerate(predictors)), F.col("w")[0])
    error = predicted - F.col("hspower")
    found = cars.join(F.broadcast(fits), "fold").groupBy("predictors").agg(
        F.count(F.lit(1)).alias("n"), F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae"), F.var_pop("hspower").alias("variance")
    )
    r2 = 1 - F.try_divide("mse", "variance")
    # One row for each combination of predictors, so the ranking is small.
    return found.select(F.row_number().over(Window.orderBy("mse", "predictors")).alias("rank"), "predictors", "n", "mse", "mae", r2.alias("r2"))


def acceleration_regression(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Acceleration on encoded maker, year, origin and three numbers, without intercept; errors per split.

    Also writes the category counts with the feature width, and the test
    predictions as text lines.
    """
    out = out or work_dir(spark, "acceleration_regression")
    rows, sizes, index = _featurized(spark, root)
    rows = RG.assign_split(rows, "line_id")
    width = sum(sizes.values()) + len(NUMERIC)
    index.groupBy("column_name").agg(F.max("n_categories").alias("n_categories")).withColumn(
        "feature_width", F.lit(width)
    ).coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/categories")
    stats = RG.block_regression_statistics(rows.where(F.col("split") == "train"), CATEGORIES, NUMERIC, "accel").collect()
    beta = RG.solve_block_regression(stats, sizes, CATEGORIES, NUMERIC, "accel")
    scored = rows.withColumn("features", RG.one_hot_features(sizes, CATEGORIES, NUMERIC)).withColumn(
        "prediction", RG.dot_literal("features", beta)
    )
    scored.where(F.col("split") == "test").select(
        F.concat_ws(",", F.col("accel").cast("string"), F.col("prediction").cast("string"))
    ).write.mode("overwrite").text(f"{out}/test_predictions")
    return RG.error_metrics(scored, "accel", "prediction")


def _tree(spark: SparkSession, root: str, max_depth: int = 5, max_bins: int = 32, test_share: int = 30):
    cars = car_rows(spark, root).select("line_id", *[finite(F.col(c)).alias(c) for c in ("displacement", "hspower")])
    cars = RG.assign_split(cars.dropna(), "line_id", 1234, test_share)
    cars = VectorAssembler(inputCols=["displacement"], outputCol="x", handleInvalid="skip").transform(cars)
    tree = DecisionTreeRegressor(featuresCol="x", labelCol="hspower", maxDepth=max_depth, maxBins=max_bins,
                                 impurity="variance", leafCol="leaf", seed=1234)
    model = tree.fit(cars.where(F.col("split") == "train"))
    return model, model.transform(cars)


def horsepower_tree(spark: SparkSession, root: str) -> DataFrame:
    """Depth-5 regression tree of horsepower on displacement, 70/30 split; errors per split and tree size."""
    model, scored = _tree(spark, root)
    metrics = RG.error_metrics(scored, "hspower", "prediction")
    return metrics.withColumn("depth", F.lit(model.depth)).withColumn("n_nodes", F.lit(model.numNodes))


def tree_leaf_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per leaf of the horsepower tree: rows by split, displacement range, prediction and errors."""
    _, scored = _tree(spark, root)
    err = F.col("prediction") - F.col("hspower")
    return scored.groupBy(F.col("leaf").cast("int").alias("leaf")).agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.min("displacement").alias("min_displacement"),
        F.max("displacement").alias("max_displacement"),
        F.first("prediction").alias("prediction"),
        F.avg(F.when(F.col("split") == "train", F.col("hspower"))).alias("train_mean"),
        F.avg(F.when(F.col("split") == "test", err * err)).alias("test_mse"),
    )


def leaf_paths(spark: SparkSession, root: str) -> DataFrame:
    """The displacement interval that leads to each leaf of the horsepower tree, with its training rows.

    The tree cuts a single feature, so its leaves are the intervals between
    neighbouring thresholds: above ``lower``, up to and including ``upper``.
    """
    model, scored = _tree(spark, root)
    cuts = sorted({float(cut) for cut in re.findall(r"If \(feature 0 <= (\S+)\)", model.toDebugString)})
    limits = F.array(*[F.lit(cut) for cut in cuts]).cast("array<double>")
    below = F.size(F.filter(limits, lambda cut: cut < F.col("displacement")))
    leaves = scored.where(F.col("split") == "train").groupBy(below.alias("below")).agg(
        F.count(F.lit(1)).alias("n_train"), F.avg("hspower").alias("prediction")
    )
    return leaves.select(
        (F.col("below") + 1).alias("leaf"), F.get(limits, F.col("below") - 1).alias("lower"),
        F.get(limits, F.col("below")).alias("upper"), "n_train", "prediction",
    )


_SPLIT = "f[1] <> 'mpg' AND len(f) >= 11"
_KEPT = " AND ".join(f"f[{i + 1}] <> 'NaN' AND f[{i + 1}] <> ''" for i in (1, 2, 3, 4, 5, 7, 9, 10))
_CARS = f"""
(SELECT line_id, f[2]::DOUBLE AS accel, f[3]::DOUBLE AS cyl, f[4]::DOUBLE AS displacement, f[5]::DOUBLE AS hspower,
        f[6] AS manuf, f[8] AS myear, f[10] AS origin, f[11]::DOUBLE AS weight,
        ('0x' || md5('1234:' || line_id::VARCHAR)[1:8])::BIGINT % 100 AS bucket
 FROM (SELECT line_id, string_split(line, ',') AS f FROM car_lines) WHERE {_SPLIT} AND {_KEPT})
"""

CAR_CLEANING_REPORT_SQL = f"""
SELECT count(*)::BIGINT AS n_before, count_if({_KEPT})::BIGINT AS n_after,
       (count(*) - count_if({_KEPT}))::BIGINT AS n_dropped
FROM (SELECT string_split(line, ',') AS f FROM car_lines) WHERE {_SPLIT}
"""

CAR_CATEGORY_INDEX_SQL = f"""
SELECT column_name, category, (row_number() OVER (PARTITION BY column_name ORDER BY category COLLATE "C") - 1)::INTEGER AS idx,
       (count(*) OVER (PARTITION BY column_name))::INTEGER AS n_categories
FROM (SELECT DISTINCT 'manuf' AS column_name, manuf AS category FROM {_CARS}
      UNION SELECT DISTINCT 'myear', myear FROM {_CARS}
      UNION SELECT DISTINCT 'origin', origin FROM {_CARS})
"""

CAR_SPLIT_SQL = f"""
SELECT line_id, bucket::INTEGER AS bucket, CASE WHEN bucket >= 90 THEN 'test' ELSE 'train' END AS split FROM {_CARS}
"""

HORSEPOWER_REGRESSION_SQL = f"""
WITH c AS (SELECT *, CASE WHEN bucket >= 90 THEN 'test' ELSE 'train' END AS split FROM {_CARS}),
fit AS (SELECT regr_slope(hspower, displacement) AS slope, regr_intercept(hspower, displacement) AS intercept
        FROM c WHERE split = 'train'),
s AS (SELECT c.*, fit.slope, fit.intercept, fit.slope * displacement + fit.intercept AS p FROM c, fit)
SELECT coalesce(split, 'all') AS split, count(*)::BIGINT AS n, any_value(slope) AS slope,
       any_value(intercept) AS intercept, avg((p - hspower) ^ 2) AS mse, avg(abs(p - hspower)) AS mae,
       1 - avg((p - hspower) ^ 2) / var_pop(hspower) AS r2
FROM s GROUP BY ROLLUP (split)
"""

PREDICTION_ERRORS_SQL = f"""
WITH c AS (SELECT *, CASE WHEN bucket >= 90 THEN 'test' ELSE 'train' END AS split FROM {_CARS}),
fit AS (SELECT regr_slope(hspower, displacement) AS slope, regr_intercept(hspower, displacement) AS intercept
        FROM c WHERE split = 'train'),
s AS (SELECT line_id, hspower AS actual, fit.slope * displacement + fit.intercept AS predicted
      FROM c, fit WHERE split = 'test')
SELECT line_id, actual, predicted, (predicted - actual) ^ 2 AS squared_error, abs(predicted - actual) AS absolute_error,
       CASE WHEN actual > -1 AND predicted > -1 THEN (ln(1 + predicted) - ln(1 + actual)) ^ 2 END AS squared_log_error,
       CASE WHEN actual <> 0 THEN abs(predicted / actual - 1) END AS relative_error
FROM s
"""

FILL_MISSING_HORSEPOWER_SQL = f"""
WITH fit AS (SELECT regr_slope(hspower, displacement) AS slope, regr_intercept(hspower, displacement) AS intercept
             FROM {_CARS} WHERE bucket < 90),
lacking AS (SELECT line_id, try_cast(f[4] AS DOUBLE) AS displacement FROM (SELECT line_id, string_split(line, ',') AS f FROM car_lines)
            WHERE {_SPLIT} AND f[5] IN ('NaN', ''))
SELECT line_id, displacement, intercept + slope * displacement AS predicted FROM lacking, fit WHERE isfinite(displacement)
"""
