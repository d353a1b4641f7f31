"""Mix sources to target weights by thresholds on a hash of the document id.

Each source gets a budget of words. Documents have a fixed pseudo-random point, and a source
contributes those below its threshold.
Thresholds come from histograms of words per source and point range: the range in which the
budget runs out is split again until it is narrower than the gap between documents. Nothing
is sorted, and no task sees more than sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stage
from tessera.llm.text import count_words

LEVELS = 3
LEVEL_BITS = 12  # 4096 ranges a level: points have 36 bits
MAX_REPEATS = 3
PASSES = 3


def point(doc_id: Column) -> Column:
    """A document's fixed place between 0 and 2^36."""
    return F.pmod(F.xxhash64(doc_id.cast("string"), F.lit("mix")), F.lit(1 << LEVELS * LEVEL_BITS))


def cycling_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weigh sources 1, 2, ..., ``cycle``, 1, 2, ... in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def targets(weighted: DataFrame, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: the words each source gives to the mix.

    ``weighted`` has one row per source with ``source_size`` and ``weight``. The mix has ``share``
    of all words, divided by weight. No source gives more than ``max_repeats`` times its size;
    what it cannot give goes to the others by weight. With sources in order of the level at
    which they fill up, that level is the largest of (words left) / (weight left).
    """
    cap = F.col("source_size") * float(max_repeats)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filling = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * float(share)
    level = (total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        weighted.withColumn("level", level)
        .withColumn("target", F.least(cap, F.max("level").over(everything) * F.col("weight")))
        .drop("level")
    )


def spend(rest: DataFrame, budgets: DataFrame, nearest: bool) -> DataFrame:
    """Find for each source the point up to which its documents use up its budget.

    ``rest``: source, size, point. ``budgets``: source, left. Returns source, threshold and what
    is then left. With ``nearest`` the last document goes in if that ends nearer to the budget.
    """
    found = budgets.withColumn("threshold", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        width = 1 << LEVEL_BITS * (LEVELS - level)  # points in a range of this level
        histogram = (
            rest.groupBy("source", F.floor(F.col("point") / width).cast("long").alias("part"))
            .agg(F.sum("size").alias("words"))
        )
        outer = F.floor(F.col("h.part") / (1 << LEVEL_BITS)).cast("long")
        inside = histogram.alias("h").join(
            found.alias("f"), F.col("h.source").eqNullSafe(F.col("f.source")) & (outer == F.col("f.threshold"))
        ).select("h.*", "f.left")
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("part"))
        margin = F.col("words") / 2 if nearest and level == LEVELS else F.lit(0)
        spent = (
            inside.withColumn("fits", upto - margin <= F.col("left"))
            .groupBy("source")
            .agg(
                F.sum(F.when(F.col("fits"), F.col("words")).otherwise(0)).alias("spent"),
                F.min(F.when(~F.col("fits"), F.col("part"))).alias("boundary"),
            )
        )
        end = (F.col("f.threshold") + 1) * (1 << LEVEL_BITS)  # where every range fits
        found = stage(
            found.alias("f").join(spent.alias("s"), F.col("f.source").eqNullSafe(F.col("s.source")), "left").select(
                "f.source",
                (F.col("f.left") - F.coalesce("s.spent", F.lit(0))).alias("left"),
                F.coalesce("s.boundary", end).alias("threshold"),
            ),
            "mix-thresholds",
        )
    return found


def extra_copy(size: Column, place: Column, passes: int = PASSES) -> Column:
    """Whether a source's rules take a document once more than its ``copies``."""
    taken = F.lit(False)
    for k in range(passes):
        taken = taken | ((size <= F.col(f"t.limit_{k}")) & (place < F.col(f"t.threshold_{k}")))
    return taken


def rules(sizes: DataFrame, planned: DataFrame) -> DataFrame:
    """Add to each source how often all its documents are taken (``copies``) and, for the rest of
    its budget, thresholds below which documents of a limited size are taken once more.

    The first pass stops at the first document too long for what is left; the following passes
    fill that gap with shorter documents.
    """
    whole = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1))).cast("long")
    found = planned.withColumns({"copies": whole, "left": F.col("target") - whole * F.col("source_size")})
    for k in range(PASSES):
        rest = (
            sizes.alias("d").join(found.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .filter((F.col("d.size") <= F.col("t.left")) & ~extra_copy(F.col("d.size"), F.col("d.point"), k))
            .select("d.source", "d.size", "d.point")
        )
        spent = spend(rest, found.select("source", "left"), nearest=k == PASSES - 1)
        found = stage(
            found.withColumnRenamed("left", f"limit_{k}").alias("t")
            .join(spent.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
            .select("t.*", F.col("s.threshold").alias(f"threshold_{k}"), "s.left"),
            "mix-rules",
        )
    return found.drop("left")


def plan_mix(docs: DataFrame, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> tuple[DataFrame, DataFrame]:
    """Document sizes (doc_id, source, size, point) and the rules of each source."""
    sizes = stage(
        docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), point(F.col("doc_id")).alias("point")),
        "mix-sizes",
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sizes, rules(sizes, targets(cycling_weights(sources), share, max_repeats))


def mix_report(docs: DataFrame, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document: its size in words, its source's size and target, and the words taken.

    Null text has size 0; null sources form one source; repeated rows share a point and are
    taken alike; an empty table gives no rows.
    """
    sizes, found = plan_mix(docs, share, max_repeats)
    times = F.col("t.copies") + extra_copy(F.col("d.size"), F.col("d.point")).cast("long")
    return (
        sizes.alias("d")
        .join(found.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.doc_id", "d.size", "t.source_size", "t.target", (F.col("d.size") * times).alias("taken"))
    )


def mix(docs: DataFrame, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    _, found = plan_mix(docs, share, max_repeats)
    extra = extra_copy(count_words(F.col("d.text")), point(F.col("d.doc_id")))
    times = F.col("t.copies") + extra.cast("long")
    return (
        docs.alias("d")
        .join(found.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select(F.explode(F.array_repeat(F.struct("d.*"), times.cast("int"))).alias("row"))
        .select("row.*")
    )
