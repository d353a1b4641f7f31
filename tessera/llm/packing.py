"""Best-fit packing of documents into fixed-length training sequences.

Documents become pieces of at most one sequence. Which lengths go together is planned on the
histogram of piece lengths, so planning costs the same for a thousand documents and for a
trillion. Each piece then takes the planned slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import tokens
from tessera.llm.tables import stage

SEQUENCE = 1024
END_OF_TEXT = 2
RANK_GROUPS = 4096  # pieces of one length are numbered in this many groups at once


def cut(docs: DataFrame, sequence: int = SEQUENCE, end_id: int = END_OF_TEXT, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and cut them into pieces: doc_id, piece, start, length, ids.

    ``ids`` holds little-endian unsigned 32-bit numbers; each document ends with ``end_id``, so
    null and empty texts have one id. Only documents longer than a sequence are cut, and only
    their first piece is shorter than a sequence.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = tokens.worker_coder(tokenizer_dir), end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for i, text in enumerate(part.column("text")):
                    ids = coder.encode(text.as_py()) + end
                    length = len(ids) // 4
                    first = (length - 1) % sequence + 1
                    cuts = [0, *range(first, length + 1, sequence)]
                    rows += [(i, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                index, piece, start, size, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(index)),
                        pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                        pa.array(size, pa.int32()), pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pieces, f"doc_id {doc_id}, piece int, start long, length int, ids binary")


def plan(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Fit piece lengths into sequences, longest first, each into the fullest sequences with room.

    ``counts``: pieces per length. Returns slots (length, rank from, rank to, first sequence,
    offset): the pieces of these ranks go to consecutive sequences at this offset. Sequences
    filled alike are handled together, so the work depends on ``sequence`` alone.
    """
    free: dict[int, list[tuple[int, int]]] = {sequence: []}  # room left: [(first sequence, how many)]
    opened, slots = 0, []
    for length in sorted(counts, reverse=True):
        rank, need = 0, counts[length]
        while need:
            room = min((r for r, same in free.items() if r >= length and same), default=None)
            if room is None:
                room, bins = sequence, -(-need // (sequence // length))
                free[room] = [(opened, bins)]
                opened += bins
            first, bins = free[room].pop()
            each = min(room // length, need)  # pieces that go into each of these sequences
            used = min(bins, need // each)
            if bins > used:
                free[room].append((first + used, bins - used))
            for k in range(each):
                slots.append((length, rank, rank + used, first, sequence - room + k * length))
                rank += used
            need -= each * used
            free.setdefault(room - each * length, []).append((first, used))
    return slots


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces with doc_id, piece and length.

    Every sequence is filled from offset 0 without gaps. Repeated rows get slots of their own.
    An empty table gives no rows. The pieces are read several times: stage costly ones.
    """
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int")
    grouped = pieces.withColumn("_group", group)
    counts = stage(grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n")), "piece-counts")
    # At most one row per length: the sequence length bounds it.
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = pieces.sparkSession.createDataFrame(
        plan(histogram, sequence), "length int, low long, high long, first long, offset int"
    )
    by_length = slots.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("low", "high", "first", "offset"))).alias("_slots"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.withColumn("_earlier", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    ranked = (
        grouped.withColumn("_within", within)
        .join(earlier, ["length", "_group"])
        .withColumn("_rank", F.col("_earlier") + F.col("_within"))
    )
    slot = F.filter("_slots", lambda s: (s["low"] <= F.col("_rank")) & (F.col("_rank") < s["high"]))[0]
    return (
        ranked.join(F.broadcast(by_length), "length")  # bounded by the sequence length
        .withColumn("_slot", slot)
        .select(
            *pieces.columns,
            (F.col("_slot.first") + F.col("_rank") - F.col("_slot.low")).alias("sequence_id"),
            F.col("_slot.offset").cast("long").alias("offset"),
        )
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(tokens)
