"""Expected answers for the batch word queries (DuckDB over ``word_feed``)."""

from __future__ import annotations

TOKENIZE_LINES_SQL = """
SELECT "offset", ts, (generate_subscripts(string_split(line, ' '), 1) - 1)::INTEGER AS pos,
       unnest(string_split(line, ' ')) AS word
FROM word_feed
"""

WORD_COUNTS_TOTAL_SQL = """
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM word_feed)
GROUP BY word
"""

# Exact counts of the 20 most frequent words (ties by word).
APPROX_TOP_WORDS_SQL = WORD_COUNTS_TOTAL_SQL.replace("count(*)::BIGINT AS n", "count(*)::BIGINT AS n_est") + """
ORDER BY n_est DESC, word COLLATE "binary" LIMIT 20
"""
