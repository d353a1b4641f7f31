"""Ranking and running counts that never funnel a whole table into one task.

A global ``row_number()`` over an unpartitioned window moves every row into
one partition. The helpers here split the work instead:

* ``position_by_count`` ranks groups by a count. The number of distinct
  count values among groups whose counts sum to N is at most sqrt(2N), so the
  per-value histogram is small by construction; only it is ranked globally,
  and the ties inside each count value are numbered in parallel.
* ``previous_value`` looks up the row before each row of its group. Groups are cut into ranges of
  the order, and each range hands its last value to the next one.
* ``running_count`` numbers rows inside a group in order. Rows are cut into
  order-key buckets of bounded width, so a hot group is spread over many
  tasks; bucket totals are prefix-summed per group and added back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def position_by_count(
    df: DataFrame, count_col: str, tie_col: str, position_col: str = "position"
) -> DataFrame:
    """Add a 1-based position: largest ``count_col`` first, ties by ``tie_col`` ascending.

    ``df`` holds one row per group (for example one row per city). Positions
    run 1..n without gaps or repeats.
    """
    histogram = df.groupBy(count_col).agg(F.count(F.lit(1)).alias("_groups"))
    # Groups ranked ahead of a count value: all groups with a larger count.
    ahead = histogram.select(
        count_col,
        (
            F.coalesce(
                F.sum("_groups").over(
                    Window.orderBy(F.col(count_col).desc()).rowsBetween(
                        Window.unboundedPreceding, -1
                    )
                ),
                F.lit(0),
            )
        ).alias("_ahead"),
    )
    within = F.row_number().over(Window.partitionBy(count_col).orderBy(F.col(tie_col)))
    ranked = df.withColumn("_within", within)
    # The histogram has at most sqrt(2 * total) rows, so broadcasting it is bounded.
    return (
        ranked.join(F.broadcast(ahead), count_col)
        .withColumn(position_col, (F.col("_ahead") + F.col("_within")).cast("int"))
        .drop("_ahead", "_within")
    )


def running_count(
    df: DataFrame,
    group_col: str,
    order_col: str,
    out_col: str = "running",
    bucket_width: int = 1 << 20,
) -> DataFrame:
    """Add ``out_col`` = number of rows of the same group with ``order_col`` <= this row's.

    ``order_col`` must be an integer key unique within the table (such as a
    log position). Each (group, order_col // bucket_width) bucket holds at
    most ``bucket_width`` rows, which bounds the largest sort task however
    skewed the groups are.
    """
    bucket: Column = F.floor(F.col(order_col) / F.lit(bucket_width))
    keyed = df.withColumn("_bucket", bucket)
    bucket_totals = keyed.groupBy(group_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = bucket_totals.select(
        group_col,
        "_bucket",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(group_col)
                .orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
    )
    within = F.row_number().over(Window.partitionBy(group_col, "_bucket").orderBy(order_col))
    return (
        keyed.withColumn("_within", within)
        .join(before, [group_col, "_bucket"])
        .withColumn(out_col, (F.col("_before") + F.col("_within")).cast("long"))
        .drop("_bucket", "_before", "_within")
    )


def running_max_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    bucket_width: int = 1 << 20,
) -> DataFrame:
    """Add ``out_col`` = largest ``value_col`` among rows with a smaller ``order_col``.

    Null for the first row. Rows are cut into ``order_col // bucket_width``
    buckets: each bucket's maximum is prefix-maximised over earlier buckets
    (one row per bucket), and rows inside a bucket take a running maximum
    over their own bucket only, so no task holds more than one bucket.
    Rows with equal ``order_col`` (copies) never count as earlier than each other.
    """
    keyed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    bucket_max = keyed.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    before_bucket = bucket_max.select(
        "_bucket",
        F.max("_bmax")
        .over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_bucket"),
    )
    within = F.max(value_col).over(
        Window.partitionBy("_bucket")
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        keyed.withColumn("_within", within)
        .join(before_bucket, "_bucket")
        .withColumn(out_col, F.greatest(F.col("_before_bucket"), F.col("_within")))
        .drop("_bucket", "_within", "_before_bucket")
    )


def previous_value(df: DataFrame, group_col: str, range_of: Column, order_cols: list[str], value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = ``value_col`` of the row before in the same group, null for its first row.

    Rows are ordered by ``order_cols``; ``range_of`` must never fall along that order (such as the
    hour of a row ordered by its time). Each range of a group is sorted by itself, so a group holding a
    large share of all rows is spread over many tasks. Only one row per range meets the rows of other
    ranges. ``value_col`` must not be null. ``df`` is read twice, so it should be a stored table.
    """
    keyed = df.withColumn("_range", range_of)
    lasts = keyed.groupBy(group_col, "_range").agg(F.max_by(value_col, F.struct(*order_cols)).alias("_last"))
    carried = lasts.select(
        group_col, "_range", F.lag("_last").over(Window.partitionBy(group_col).orderBy("_range")).alias("_carried")
    )
    within = F.lag(value_col).over(Window.partitionBy(group_col, "_range").orderBy(*order_cols))
    return (
        keyed.withColumn("_within", within)
        .join(carried, [group_col, "_range"])
        .withColumn(out_col, F.coalesce("_within", "_carried"))
        .drop("_range", "_within", "_carried")
    )
