"""Expected answers for the regression queries, as DuckDB SQL over ``lr_points``.

Parsing follows the same strict grammar with RE2: trim, then an optional
sign, digits with an optional point and exponent, or NaN / Infinity.
"""

from __future__ import annotations

_PARSED_POINTS = r"""
WITH p AS (
  SELECT point_id, x, y,
    CASE WHEN regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity')
         THEN CAST(trim(x) AS DOUBLE) END AS xd,
    CASE WHEN regexp_full_match(trim(y), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity')
         THEN CAST(trim(y) AS DOUBLE) END AS yd
  FROM lr_points
),
ok AS (
  SELECT * FROM p WHERE xd IS NOT NULL AND yd IS NOT NULL AND isfinite(xd) AND isfinite(yd)
)
"""

PROJECT_RENAME_SQL = "SELECT point_id, y AS label, x AS feature FROM lr_points"

CAST_FLOAT_SQL = r"""
SELECT point_id,
  CASE WHEN regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity')
       THEN CAST(trim(x) AS FLOAT) END AS x_float
FROM lr_points
"""

ASSEMBLE_FEATURES_SQL = _PARSED_POINTS + "SELECT point_id, yd AS label, [xd] AS features FROM ok"

LR_POINTS_VALIDATE_SQL = _PARSED_POINTS + """
SELECT point_id, x, y,
  CASE WHEN xd IS NULL THEN 'x_unparsable' WHEN yd IS NULL THEN 'y_unparsable' ELSE 'not_finite' END AS problem
FROM p
WHERE xd IS NULL OR yd IS NULL OR NOT isfinite(xd) OR NOT isfinite(yd)
"""

OLS_FIT_SQL = _PARSED_POINTS + """
SELECT regr_intercept(yd, xd) AS intercept, regr_slope(yd, xd) AS coefficient, count(*)::BIGINT AS n FROM ok
"""

OLS_RESIDUALS_SQL = _PARSED_POINTS + """
, fit AS (SELECT regr_intercept(yd, xd) AS a, regr_slope(yd, xd) AS b FROM ok)
SELECT point_id, yd AS label, a + b * xd AS prediction, yd - (a + b * xd) AS residual FROM ok, fit
"""

OLS_SUMMARY_SQL = _PARSED_POINTS + """
, fit AS (SELECT regr_intercept(yd, xd) AS a, regr_slope(yd, xd) AS b FROM ok)
SELECT count(*)::BIGINT AS n, 0 AS iterations, sqrt(avg(power(yd - (a + b * xd), 2))) AS rmse FROM ok, fit
"""

REGRESSION_JOB_SQL = _PARSED_POINTS + """
, fit AS (SELECT regr_intercept(yd, xd) AS a, regr_slope(yd, xd) AS b FROM ok)
SELECT any_value(a) AS intercept, any_value(b) AS coefficient, count(*)::BIGINT AS n,
       sqrt(avg(power(yd - (a + b * xd), 2))) AS rmse
FROM ok, fit
"""

REGRESSION_SCORE_SQL = _PARSED_POINTS + """
, fit AS (SELECT regr_intercept(yd, xd) AS a, regr_slope(yd, xd) AS b FROM ok)
SELECT point_id, xd AS feature, a + b * xd AS prediction FROM p, fit
WHERE isfinite(xd) AND (yd IS NULL OR NOT isfinite(yd))
"""
