"""Least-squares regression on text points.

Points arrive as text fields (as read from a CSV file). They are parsed
strictly, points that are not finite numbers are quarantined with a reason,
and an unregularised least-squares line with intercept is fitted with
``pyspark.ml``'s ``LinearRegression``. With a handful of features its
solver aggregates the normal equations in one distributed pass and solves
them on the driver, so the fit is exact and costs one scan.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import is_finite, parse_number, parse_trimmed, trimmed
from tessera.operators.barrier import fix_columns


def rename_fields(points: DataFrame, feature_col: str = "x", label_col: str = "y") -> DataFrame:
    """point_id, label, feature: the second field is the label, the first the feature."""
    return points.select("point_id", F.col(label_col).alias("label"), F.col(feature_col).alias("feature"))


def feature_as_float(points: DataFrame, feature_col: str = "x") -> DataFrame:
    """point_id, x_float: the feature as a 32-bit float, null when it does not parse."""
    return points.select("point_id", parse_number(F.col(feature_col), "float").alias("x_float"))


def _parsed(points: DataFrame, feature_cols: list[str], label_col: str) -> DataFrame:
    """Input columns plus ``_label`` and ``_f_<feature>`` doubles, each text parsed once."""
    trimmed_cols = [label_col, *feature_cols]
    stage = points.select("*", *[trimmed(F.col(c)).alias(f"_t_{c}") for c in trimmed_cols])
    parsed = stage.select(
        *points.columns,
        parse_trimmed(F.col(f"_t_{label_col}")).alias("_label"),
        *[parse_trimmed(F.col(f"_t_{c}")).alias(f"_f_{c}") for c in feature_cols],
    )
    return fix_columns(parsed)


def validate_points(
    points: DataFrame, feature_cols: list[str] | None = None, label_col: str = "y", key: str = "point_id"
) -> DataFrame:
    """Points that cannot be used, with the first problem that applies.

    problem: '<feature>_unparsable' for the first feature that does not
    parse, '<label>_unparsable' when the label does not, else 'not_finite'.
    """
    feature_cols = feature_cols or ["x"]
    parsed = _parsed(points, feature_cols, label_col)
    problem = None
    for c in feature_cols:
        cond = F.col(f"_f_{c}").isNull()
        problem = F.when(cond, F.lit(f"{c}_unparsable")) if problem is None else problem.when(
            cond, F.lit(f"{c}_unparsable")
        )
    problem = problem.when(F.col("_label").isNull(), F.lit(f"{label_col}_unparsable"))
    finite = is_finite(F.col("_label"))
    for c in feature_cols:
        finite = finite & is_finite(F.col(f"_f_{c}"))
    problem = problem.when(~finite, F.lit("not_finite"))
    return parsed.select(key, *feature_cols, label_col, problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def assemble(
    points: DataFrame, feature_cols: list[str] | None = None, label_col: str = "y", key: str = "point_id"
) -> DataFrame:
    """key, label double, features array<double>: points whose fields are all finite numbers."""
    feature_cols = feature_cols or ["x"]
    parsed = _parsed(points, feature_cols, label_col)
    ok = F.col("_label").isNotNull() & is_finite(F.col("_label"))
    for c in feature_cols:
        ok = ok & F.col(f"_f_{c}").isNotNull() & is_finite(F.col(f"_f_{c}"))
    return parsed.where(ok).select(
        key,
        F.col("_label").alias("label"),
        F.array(*[F.col(f"_f_{c}") for c in feature_cols]).alias("features"),
    )


def _vectors(assembled: DataFrame) -> DataFrame:
    return assembled.withColumn("features", array_to_vector("features"))


def fit_ols(assembled: DataFrame) -> LinearRegressionModel:
    """Ordinary least squares with an intercept and no regularisation."""
    return LinearRegression(
        featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
        fitIntercept=True, solver="normal", standardization=False,
    ).fit(_vectors(assembled))


def fit_robust(assembled: DataFrame, epsilon: float = 1.35) -> LinearRegressionModel:
    """A fit that gross errors barely move: squared loss near the line, absolute loss far from it.

    Intercept, coefficients and the scale of the errors (``model.scale``) are found together. Points
    count as far from ``epsilon`` scales on.
    """
    return LinearRegression(
        featuresCol="features", labelCol="label", loss="huber", epsilon=epsilon, regParam=0.0, tol=1e-10, maxIter=500,
    ).fit(_vectors(assembled))


def outliers(model: LinearRegressionModel, assembled: DataFrame, scales: float = 10.0, key: str = "point_id") -> DataFrame:
    """key, label, prediction, residual, scale: points more than ``scales`` error scales off a robust fit."""
    scale = F.lit(float(model.scale))
    return residuals(model, assembled, key).where(F.abs("residual") > scales * scale).withColumn("scale", scale)


def fit_table(model: LinearRegressionModel) -> DataFrame:
    """intercept, coefficient, n: one row describing a one-feature fit."""
    spark = model.summary.predictions.sparkSession
    return spark.createDataFrame(
        [(float(model.intercept), float(model.coefficients[0]), int(model.summary.numInstances))],
        "intercept double, coefficient double, n bigint",
    )


def summary_table(model: LinearRegressionModel) -> DataFrame:
    """n, iterations, rmse on the training points (rmse divides by n)."""
    s = model.summary
    spark = s.predictions.sparkSession
    return spark.createDataFrame(
        [(int(s.numInstances), int(s.totalIterations), float(s.rootMeanSquaredError))],
        "n bigint, iterations int, rmse double",
    )


def residuals(model: LinearRegressionModel, assembled: DataFrame, key: str = "point_id") -> DataFrame:
    """key, label, prediction, residual = label - prediction, per point."""
    return (
        model.transform(_vectors(assembled))
        .select(key, "label", "prediction")
        .withColumn("residual", F.col("label") - F.col("prediction"))
    )


def score_unlabelled(model: LinearRegressionModel, points: DataFrame, feature_col: str = "x", label_col: str = "y", key: str = "point_id") -> DataFrame:
    """key, feature, prediction: points with a usable feature whose label is missing or unusable."""
    feature, label = F.col(f"_f_{feature_col}"), F.col("_label")
    wanted = _parsed(points, [feature_col], label_col).where(is_finite(feature) & ~F.coalesce(is_finite(label), F.lit(False)))
    rows = wanted.select(key, feature.alias("feature"), array_to_vector(F.array(feature)).alias("features"))
    return model.transform(rows).select(key, "feature", "prediction")
