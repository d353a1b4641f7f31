"""Expected answers for the recommender checks that SQL can state (DuckDB)."""

from __future__ import annotations

RATINGS_INGEST_VALIDATE_SQL = """
SELECT r.userId, r.movieId, r.rating, r.rated_at,
  CASE WHEN r.rating IS NULL THEN 'null_rating'
       WHEN r.rating < 0.5 OR r.rating > 5.0 OR isnan(r.rating) THEN 'rating_out_of_range'
       WHEN m.movieId IS NULL THEN 'unknown_movie' END AS problem
FROM ratings r LEFT JOIN (SELECT DISTINCT movieId FROM movies) m USING (movieId)
"""

_USABLE = """
WITH usable AS (
  SELECT r.* FROM ratings r JOIN (SELECT DISTINCT movieId FROM movies) m USING (movieId)
  WHERE r.rating IS NOT NULL AND r.rating >= 0.5 AND r.rating <= 5.0 AND NOT isnan(r.rating)
)
"""

ALS_COLD_START_PAIRS_SQL = _USABLE + """
SELECT q.request_id, q.userId, q.movieId,
  CASE WHEN q.userId IS NULL THEN 'null_user'
       WHEN q.userId NOT IN (SELECT userId FROM usable) THEN 'unknown_user'
       ELSE 'unknown_movie' END AS reason
FROM score_requests q
WHERE q.userId IS NULL
   OR q.userId NOT IN (SELECT userId FROM usable)
   OR q.movieId NOT IN (SELECT movieId FROM usable)
"""

RATINGS_LATEST_SQL = _USABLE + """
SELECT userId, movieId, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
FROM usable GROUP BY userId, movieId
"""
