"""Regression queries over ``<tables_dir>/lr_points.parquet`` and the whole CSV job.

``lr_points`` holds the two CSV fields of each line as text (x, then y).
The second field is the label and the first the feature.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import parse_number
from tessera.operators import regression as ops
from tessera.session import work_dir
from tessera.sources.csv import read_csv_inferred
from tessera.sources.tables import read_table, spread


def lr_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "lr_points", "point_id", "x", "y"))


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rename_fields(lr_points(spark, tables_dir))


def cast_float(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.feature_as_float(lr_points(spark, tables_dir))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.assemble(lr_points(spark, tables_dir))


def lr_points_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.validate_points(lr_points(spark, tables_dir))


def _fit(spark: SparkSession, tables_dir: str):
    # The solver passes over its input several times; keep the parsed points
    # (two doubles each) instead of parsing the text on every pass.
    assembled = assemble_features(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return ops.fit_ols(assembled), assembled


def ols_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = _fit(spark, tables_dir)
    return ops.fit_table(model)


def ols_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = _fit(spark, tables_dir)
    return ops.summary_table(model)


def ols_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, assembled = _fit(spark, tables_dir)
    return ops.residuals(model, assembled)


def regression_outlier_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a line that gross errors barely move, write the points it cannot explain, and return them."""
    path = f"{out_dir or work_dir(spark, 'regression-outliers')}/outliers"
    assembled = assemble_features(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    ops.outliers(ops.fit_robust(assembled), assembled).write.parquet(path)
    assembled.unpersist()
    return spark.read.parquet(path)


def regression_score_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the line on complete points, save it, load it, and predict the label of points that lack one."""
    path = f"{out_dir or work_dir(spark, 'regression-score')}/line"
    assembled = assemble_features(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    ops.fit_ols(assembled).save(path)
    assembled.unpersist()
    return ops.score_unlabelled(LinearRegressionModel.load(path), lr_points(spark, tables_dir))


def regression_job(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Read a headerless x,y CSV, quarantine bad points, fit OLS, write residuals.

    Writes ``<out_dir>/quarantine`` (x, y, problem) and
    ``<out_dir>/residuals`` (line, label, prediction, residual), and returns
    one row: intercept, coefficient, n, rmse. Fields are parsed with the
    strict number grammar whatever types inference chose, and each point is
    keyed by its position in the file.
    """
    raw = read_csv_inferred(spark, csv_path)
    points = raw.select(
        F.monotonically_increasing_id().alias("point_id"),
        F.col("_c0").cast("string").alias("x"),
        F.col("_c1").cast("string").alias("y"),
    )
    # Ids come straight off the file scan, so every action below (and any
    # recomputation) numbers the points the same way; keeping the rows saves
    # a second pass over the CSV text.
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    ops.validate_points(points).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    assembled = ops.assemble(points).persist(StorageLevel.MEMORY_AND_DISK)
    model = ops.fit_ols(assembled)
    ops.residuals(model, assembled).write.mode("errorifexists").parquet(f"{out_dir}/residuals")
    s = model.summary
    return spark.createDataFrame(
        [(float(model.intercept), float(model.coefficients[0]), int(s.numInstances),
          float(s.rootMeanSquaredError))],
        "intercept double, coefficient double, n bigint, rmse double",
    )


def parse_points(df: DataFrame) -> DataFrame:
    """Both fields of an x,y table parsed strictly as doubles."""
    return df.select(parse_number(F.col("x")).alias("x"), parse_number(F.col("y")).alias("y"))
