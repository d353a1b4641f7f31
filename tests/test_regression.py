"""Strict number parsing, point validation and the least-squares fit."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.operators import regression as ops
from tessera.plans import regression as plans
from tessera.plans import regression_sql as sql
from tessera.sources.csv import write_csv
from tests.compare import assert_same

# Points made up for the test: x, then y.
DEMO_POINTS = [("1.5", "7.25"), ("-2", "0.5"), ("4", "11"), ("0.25", "4.75"), ("3", "10.5"), ("-1", "1.5")]


@pytest.fixture(scope="module")
def demo(spark):
    rows = [(i, x, y) for i, (x, y) in enumerate(DEMO_POINTS)]
    return spark.createDataFrame(rows, "point_id bigint, x string, y string")


def test_demo_fit_matches_closed_form(demo):
    model = ops.fit_ols(ops.assemble(demo))
    x, y = np.array(DEMO_POINTS, dtype=float).T
    slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
    intercept = y.mean() - slope * x.mean()
    assert model.coefficients[0] == pytest.approx(slope, abs=1e-6)
    assert model.intercept == pytest.approx(intercept, abs=1e-6)
    error = np.sqrt(((y - slope * x - intercept) ** 2).mean())
    assert model.summary.rootMeanSquaredError == pytest.approx(error, abs=1e-6)
    assert model.summary.totalIterations == 0
    res = {r.point_id: r.residual for r in ops.residuals(model, ops.assemble(demo)).collect()}
    assert sum(res.values()) == pytest.approx(0.0, abs=1e-9)


def test_strict_parsing(spark):
    texts = [" 1.5 ", "2.5E+02", "1e-3", ".5", "7.", "NaN", "Infinity", "-Infinity", "1,5", "n/a",
             "-", "null", "", None, "0x10", "1.5d", "inf", "1.0000000000000000000000000000000000000001"]
    df = spark.createDataFrame([(i, t, "1") for i, t in enumerate(texts)], "point_id bigint, x string, y string")
    got = {r.point_id: r.x_float for r in ops.feature_as_float(df).collect()}
    assert got[0] == 1.5 and got[1] == 250.0 and got[2] == pytest.approx(1e-3) and got[3] == 0.5
    assert got[4] == 7.0 and math.isnan(got[5]) and got[6] == math.inf and got[7] == -math.inf
    assert all(got[i] is None for i in range(8, 17))
    assert got[17] == 1.0
    problems = {r.point_id: r.problem for r in ops.validate_points(df).collect()}
    assert problems[5] == "not_finite" and problems[8] == "x_unparsable" and 0 not in problems
    assert len(problems) + ops.assemble(df).count() == len(texts)


REGRESSION_QUERIES = [
    ("project_rename", sql.PROJECT_RENAME_SQL),
    ("cast_float", sql.CAST_FLOAT_SQL),
    ("assemble_features", sql.ASSEMBLE_FEATURES_SQL),
    ("lr_points_validate", sql.LR_POINTS_VALIDATE_SQL),
    ("ols_fit", sql.OLS_FIT_SQL),
    ("ols_summary", sql.OLS_SUMMARY_SQL),
    ("ols_residuals", sql.OLS_RESIDUALS_SQL),
]


@pytest.mark.parametrize("name,statement", REGRESSION_QUERIES)
def test_regression_queries_match_sql(spark, sf001, odd, name, statement):
    for folder in (sf001, odd):
        assert_same(getattr(plans, name)(spark, folder), folder, statement, ["lr_points"], digits=6)


def test_regression_job_round_trip(spark, sf0001, scratch):
    pts = plans.lr_points(spark, sf0001)
    csv_dir = f"{scratch}/points"
    write_csv(pts.select("x", "y"), csv_dir)
    got = plans.regression_job(spark, csv_dir, f"{scratch}/out").toPandas()
    assert_same(plans.regression_job(spark, csv_dir, f"{scratch}/out2"), sf0001, sql.REGRESSION_JOB_SQL,
                ["lr_points"], digits=6)
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine").count()
    residual_rows = spark.read.parquet(f"{scratch}/out/residuals").count()
    assert quarantine + residual_rows == pts.count()
    assert int(got.n[0]) == residual_rows


def robust_line(x, y, epsilon=1.35):
    """Intercept, slope and scale of the robust fit, by reweighting until nothing changes."""
    a, b, scale = np.median(y), 0.0, np.median(np.abs(y - np.median(y)))
    for _ in range(10_000):
        r = np.abs(y - a - b * x)
        w = np.minimum(1, epsilon * scale / np.maximum(r, 1e-300))
        b = np.cov(x, y, aweights=w)[0, 1] / np.cov(x, aweights=w)
        a = np.average(y - b * x, weights=w)
        r = np.abs(y - a - b * x)
        near = r <= epsilon * scale
        before, scale = scale, np.sqrt((r[near] ** 2).sum() / (len(y) - epsilon**2 * (~near).sum()))
        if abs(before - scale) < 1e-14:
            return a, b, scale
    raise AssertionError("no fixed point")


def test_outliers_are_those_of_an_independent_robust_fit(spark, sf001, odd):
    for folder in (sf001, odd):
        points = plans.assemble_features(spark, folder).toPandas()
        x, y = np.array(points.features.tolist())[:, 0], points.label.to_numpy()
        a, b, scale = robust_line(x, y)
        off = np.abs(y - a - b * x) > 10 * scale
        got = plans.regression_outlier_job(spark, folder).toPandas().set_index("point_id").sort_index()
        want = points[off].set_index("point_id").sort_index()
        assert len(want) and list(got.index) == list(want.index)
        np.testing.assert_allclose(got.prediction, (a + b * x)[off][np.argsort(points.point_id[off])], rtol=1e-3)
        np.testing.assert_allclose(got.scale, scale, rtol=1e-3)
        np.testing.assert_allclose(got.residual, got.label - got.prediction)


def test_saved_line_scores_points_without_label(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(plans.regression_score_job(spark, folder), folder, sql.REGRESSION_SCORE_SQL, ["lr_points"], digits=6)
