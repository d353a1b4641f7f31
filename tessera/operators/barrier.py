"""Keep computed columns computed once.

Catalyst pushes filters below projections (and below repartitions) by
inlining the projected expressions, so a filter on a parsed column would
parse again, possibly before rows are spread over the cluster. A
one-element ``inline`` is a generator the optimizer does not look through:
columns computed below it are evaluated once per row, and filters on them
stay above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fix_columns(df: DataFrame) -> DataFrame:
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
