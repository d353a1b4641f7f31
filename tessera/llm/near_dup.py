"""Groups of near-duplicate documents by circulant MinHash.

Texts with equal shingle sets are first folded into one representative. Representatives that
share a band of their signatures are candidates. A group of copies can be any size, so a band
never yields all its pairs: first each member is compared with the band's most central one, then
members that are still in different groups are compared a few at a time, until a turn joins no
groups, and last all pairs that are still in different groups. Every link is confirmed on the
full sets.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import shingles
from tessera.llm.components import components
from tessera.llm.tables import stage

SIMILARITY = 0.85
NEIGHBOURS = 3
BAND_CHUNK = 4096  # members of a band are put in order in chunks of about this size


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: n_shingles, two fingerprints of its shingle set, and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = shingles.Signer()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in shingles.chunks(texts):
                hashes, begins = shingles.shingle_sets(texts[a:b])
                size = np.diff(begins)
                padded, at = np.append(shingles.mix(hashes), np.uint64(0)), begins[:-1]
                prints = [np.where(size > 0, f.reduceat(padded, at), 0).astype(np.uint64).view(np.int64) for f in (np.add, np.bitwise_xor)]
                keys = signer.bands(hashes, begins)
                bands = pa.ListArray.from_arrays(
                    pa.array(np.arange(b - a + 1, dtype=np.int32) * shingles.BANDS), pa.array(keys.ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(size.astype(np.int64)), *map(pa.array, prints), bands],
                    names=["doc_id", "n_shingles", "print_a", "print_b", "bands"],
                )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {doc_id}, n_shingles long, print_a long, print_b long, bands array<long>"
    )


def shingle_tables(docs: DataFrame) -> DataFrame:
    """Per document its full shingle set, as sorted 32-bit numbers (``shingles``)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in shingles.chunks(texts):
                hashes, begins = shingles.shingle_sets(texts[a:b])
                # The leading 32 of 52 bits: still in order.
                short = (hashes >> np.uint64(20)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array([short[i:j].tobytes() for i, j in zip(begins, begins[1:])], pa.binary())],
                    names=["doc_id", "shingles"],
                )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sets, f"doc_id {doc_id}, shingles binary")


def confirm(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Keep the pairs (a, b) whose full sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = round(100 * similarity)
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint32) for s in (left, right))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= least * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    # Sizes alone rule out many pairs.
    size = lambda c: F.length(c)
    fits = F.least(size("left"), size("right")) >= F.lit(similarity - 1e-9) * F.greatest(size("left"), size("right"))
    joined = pairs.join(left, "a").join(right, "b").filter(fits).select("a", "b", "left", "right")
    return joined.mapInArrow(check, pairs.select("a", "b").schema)


def band_members(unique: DataFrame) -> DataFrame:
    """Members of the bands that several sets share: key, doc, size, next (the key of the next band),
    total (members of the band) and weight (how many sets a member meets in all its bands)."""
    following = F.get("bands", (F.col("i") + 1) % shingles.BANDS)
    rows = (
        unique.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("size"), "bands", F.posexplode("bands").alias("i", "key"))
        .select("doc", "size", "key", following.alias("next"))
    )
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("total")).filter("total > 1")
    members = stage(rows.join(shared, "key"), "band-members")
    weights = members.groupBy("doc").agg(F.sum("total").alias("weight"))
    return stage(members.join(weights, "doc"), "band-members")


def pivot_pairs(members: DataFrame) -> DataFrame:
    """Each member with the most central member of its band: the one that meets most sets."""
    pivots = members.groupBy("key").agg(F.max(F.struct("weight", "doc"))["doc"].alias("pivot"))
    return (
        members.join(pivots, "key").filter("doc <> pivot")
        .select(F.least("doc", "pivot").alias("a"), F.greatest("doc", "pivot").alias("b")).distinct()
    )


def neighbour_pairs(members: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """Pairs in different groups: members that stand side by side in a band, and each member with
    one of the band's most central ones. Every band and every turn brings other pairs; the first
    turn orders bands by the next band, which puts the most similar members side by side."""
    chunk = F.pmod(F.xxhash64("doc", F.lit(-1 - turn)), F.ceil(F.col("total") / BAND_CHUNK))
    order = Window.partitionBy("key", chunk).orderBy("next" if turn == 0 else F.xxhash64("doc", F.lit(turn)), "doc")
    grouped = (
        members.join(groups.withColumnRenamed("id", "doc"), "doc", "left")
        .withColumn("me", F.struct("doc", F.coalesce("component", "doc").alias("component")))
    )
    central = F.max(F.struct(F.round(4 * F.log2("weight")), F.xxhash64("doc", "key", F.lit(turn)), "me"))
    others = F.array(
        central.over(Window.partitionBy("key", chunk))["me"],
        *[F.lag("me", k).over(order) for k in range(1, NEIGHBOURS + 1)],
    )
    return (
        grouped.select("me", others.alias("others")).select("me", F.explode("others").alias("other"))
        .filter(F.col("me.component") != F.col("other.component"))
        .select(F.least("me.doc", "other.doc").alias("a"), F.greatest("me.doc", "other.doc").alias("b")).distinct()
    )


def remaining_pairs(members: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """All pairs that share a band, are still in different groups and have sets of fitting sizes."""
    grouped = (
        members.join(groups.withColumnRenamed("id", "doc"), "doc", "left")
        .select("key", "doc", "size", F.coalesce("component", "doc").alias("component"))
    )
    a, b = grouped.alias("a"), grouped.alias("b")
    fits = F.least("a.size", "b.size") >= F.lit(similarity - 1e-9) * F.greatest("a.size", "b.size")
    apart = (F.col("a.doc") < F.col("b.doc")) & (F.col("a.component") != F.col("b.component"))
    return a.join(b, (F.col("a.key") == F.col("b.key")) & apart & fits).select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b")).distinct()


def duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents whose sets of five-word shingles have a Jaccard similarity of ``similarity`` or
    more are linked; ``component_id`` is the smallest doc_id that links lead to, and that
    document is ``kept``. Null texts and texts without words are linked with nothing. Rows
    without a doc_id have no component and are kept. Repeated rows get equal results.
    """
    signed = stage(signatures(docs), "signatures")
    same = ["n_shingles", "print_a", "print_b"]
    first = signed.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    unique = signed.join(first, [*same]).filter("doc_id = first").select("doc_id", "n_shingles", "bands").dropDuplicates(["doc_id"])
    members = band_members(unique)
    involved = stage(members.select(F.col("doc").alias("doc_id")).distinct(), "candidates")
    sets = stage(shingle_tables(docs.join(involved, "doc_id", "left_semi")).dropDuplicates(["doc_id"]), "shingles")
    found = stage(confirm(pivot_pairs(members), sets, similarity), "links")
    groups, turn = components(found), 0
    while not (found := stage(confirm(neighbour_pairs(members, groups, turn), sets, similarity), "links")).isEmpty():
        groups, turn = components(groups.union(found)), turn + 1
    groups = components(groups.union(confirm(remaining_pairs(members, groups, similarity), sets, similarity)))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
    return (
        signed.join(first, same, "left")
        .join(groups.withColumnRenamed("id", "first"), "first", "left")
        .select(
            "doc_id", "n_shingles", component.alias("component_id"),
            F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )


def drop_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group, unchanged, and of equal rows one."""
    dropped = duplicate_groups(docs, similarity).filter(~F.col("kept")).select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    return kept


cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(shingles)
