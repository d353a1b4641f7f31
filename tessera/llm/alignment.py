"""Alignment of two tokenizers: which tokens of one cover the same text as which of the other.

Both tokenizers encode the same text. It is cut wherever a token of each ends; the tokens between
two cuts are a group. The tokenizers' own spans give the cuts; where a character is split over
several tokens, spans are too coarse, and the bytes that the tokens stand for decide.

White space followed by a word is encoded the same way wherever it stands, so each such unit is
aligned once per run of documents, and common ones are kept by the Python process.
"""

from __future__ import annotations

import gc
import os
import re
import sys
import types
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.shingles import chunks
from tessera.llm.tables import stage

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
SHIFT = 20  # a link is one number: the first tokenizer's id, then 20 bits for the second's
KEPT_UNITS = 300_000  # about 130 MB
BROADCAST_LINKS = 1_000_000  # about 50 MB

UNIT = re.compile(r"\s+\S*")
# The piece vocabulary has pieces that join a carriage return to what precedes it, and Python counts
# the four information separators as white space, which the byte vocabulary's splitter does not.
WHOLE = re.compile("[\r\x1c-\x1f]")

SCHEMA = "n_a long, n_b long, n_groups long, groups string, links array<long>, times array<long>"


def byte_values() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1
    characters for themselves, all other bytes for the characters from U+0100 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Groups of tokens for texts that begin with white space."""

    def __init__(self, folder: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(os.path.join(folder, BYTE_VOCABULARY))
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
        values, special = byte_values(), self.first.get_added_tokens_decoder()
        vocabulary = sorted(self.first.get_vocab().items(), key=lambda entry: entry[1])
        self.first_bytes = [t.encode() if i in special else bytes(values[c] for c in t) for t, i in vocabulary]
        pieces = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        # The second tokenizer encodes a lone space, which ends some texts, like no text at all.
        space = self.first.encode(" ", add_special_tokens=False)
        self.kept = {" ": self.grouped(" ", space.ids, space.offsets, [self.second.piece_to_id("▁")], [1])}
        marks = self.first.encode_batch([".", ","], add_special_tokens=False)
        self.marks = {m: self.grouped(m, e.ids, e.offsets, [self.second.piece_to_id(m)], [1]) for m, e in zip(".,", marks)}

    def align(self, texts: list[str]) -> list[tuple | None]:
        """For each text: its groups, its links, and n_groups, n_b and n_a as one number of 40 bits each.

        None if the second tokenizer's tokens stand for other bytes than the text's; the first one's
        never do, as its vocabulary has all single bytes and its texts are not normalized.
        """
        # The second tokenizer puts a space before every text: a leading space is left to it, and
        # before other white space its token for that space is dropped.
        spaced = [t[0] == " " for t in texts]
        first = self.first.encode_batch(texts, add_special_tokens=False)
        second = self.second.encode([t[s:] for t, s in zip(texts, spaced)], return_type="offset_mapping", num_threads=1)
        found = []
        for text, own, a, b in zip(texts, spaced, first, second):
            drop = not own
            found.append(self.grouped(text, a.ids, a.offsets, b["ids"][drop:], [end + own for _, end in b["offsets"][drop:]]))
        return found

    def grouped(self, text: str, a: list[int], spans: list[tuple[int, int]], b: list[int], b_ends: list[int]) -> tuple | None:
        raw = text.encode()
        if b"".join([self.second_bytes[i] for i in b]) != raw:
            return None
        a_ends = [end for _, end in spans]
        # Where tokens share a character, spans of the first tokenizer overlap, and those of the
        # second end at the same place.
        if len(raw) > len(text) and (any(one[1] != two[0] for one, two in pairwise(spans)) or len(set(b_ends)) < len(b_ends)):
            a_ends = accumulate(len(self.first_bytes[i]) for i in a)
            b_ends = list(accumulate(len(self.second_bytes[i]) for i in b))
        names, links, begin, i, j = [], [], 0, 0, 0
        for n, end in enumerate(a_ends, 1):
            while b_ends[j] < end:
                j += 1
            if b_ends[j] == end:
                if i + 1 == n and begin == j:
                    names.append(f"{a[i]}|{b[j]}")
                    links.append(a[i] << SHIFT | b[j])
                else:
                    one, two = a[i:n], b[begin : j + 1]
                    names.append(",".join([str(x) for x in one]) + "|" + ",".join([str(y) for y in two]))
                    links += [x << SHIFT | y for x in one for y in two]
                i, j = n, j + 1
                begin = j
        return ";".join(names), array("q", links).tobytes(), (len(names) << 80) + (len(b) << 40) + len(a)

    def units(self, texts: Iterable[str | None]) -> Iterator[list[tuple | None]]:
        """The aligned units of each text."""
        cut = [[] if not t else [" " + t] if WHOLE.search(t) else UNIT.findall(" " + t) for t in texts]
        kept = self.kept
        new = {u for u in set().union(*cut) if u not in kept}
        # No token of either vocabulary joins a letter to a full stop or comma, so a word before one is aligned as it is alone.
        marked = [u for u in new if u[-1] in self.marks and u[-2].isalpha()]
        new.difference_update(marked)
        new.update([word for u in marked if (word := u[:-1]) not in kept])
        here = dict(zip(new, self.align(list(new))))
        for unit in marked:
            word, mark = kept.get(unit[:-1]) or here[unit[:-1]], self.marks[unit[-1]]
            here[unit] = word and (f"{word[0]};{mark[0]}", word[1] + mark[1], word[2] + mark[2])
        for own in cut:
            yield [found or here[u] for u, found in zip(own, map(kept.get, own))]
        for unit in islice(new, max(0, KEPT_UNITS - len(kept))):
            if here[unit] and len(unit) < 100:
                kept[unit] = here[unit]


def worker_aligner(folder: str | None) -> Aligner:
    """The process's own aligner: Python workers serve many tasks and keep the units they know."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    kept = sys.modules.setdefault("tessera_kept", types.ModuleType("tessera_kept"))
    name = f"aligner of {folder}"
    if not hasattr(kept, name):
        setattr(kept, name, Aligner(folder))
    return getattr(kept, name)


def described(units: list[tuple | None]) -> tuple:
    """The columns of ``SCHEMA`` for one text."""
    if not units or None in units:
        return 0, 0, 0, "", [], []
    names, links, sizes = zip(*units)
    total, part = sum(sizes), (1 << 40) - 1
    links, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
    return total & part, total >> 40 & part, total >> 80, ";".join(names), links, times


def align_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """All columns of ``docs`` but ``text``, and its alignment.

    ``groups`` lists the groups in order as ``a1,a2|b1;a3|b2,b3``, decimal ids of the first tokenizer
    before the bar and of the second behind it. ``links`` holds each distinct pair of ids that share a group,
    ``first << 20 | second``, and ``times`` how often they do. ``n_a`` and ``n_b`` count tokens.

    Texts that are null or empty, or whose tokens do not give back their bytes, have zeros, no groups
    and no links. Repeated rows are aligned each. ``folder`` holds the vocabularies, by default the
    one that the environment variable TOKENIZER_DIR names. Input columns named like a result give way to it.
    """
    types = [t.split() for t in SCHEMA.split(", ")]
    carried = [c for c in docs.columns if c not in ("text", *(name for name, _ in types))]
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(folder)
        kinds = [pa.int64()] * 3 + [pa.string()] + [pa.list_(pa.int64())] * 2
        gc.disable()  # millions of small tuples and no cycles among them
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for begin, end in chunks(texts):
                columns = zip(*map(described, aligner.units(texts[begin:end])))
                own = [batch.column(c).slice(begin, end - begin) for c in carried]
                yield pa.RecordBatch.from_arrays(
                    [*own, *(pa.array(c, k) for c, k in zip(columns, kinds))], names=[*carried, *(name for name, _ in types)]
                )
        gc.enable()

    return docs.select(*carried, "text").mapInArrow(align, f"{fields}, {SCHEMA}" if carried else SCHEMA)


def link_table(aligned: DataFrame) -> DataFrame:
    """link, docs (rows that hold it), best (no link of the same first id is in more rows)."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("docs"))
    most = F.max("docs").over(Window.partitionBy(F.shiftright("link", SHIFT)))
    return counts.select("link", "docs", (F.col("docs") == most).alias("best"))


def link_scores(aligned: DataFrame, key: str) -> DataFrame:
    """key, n_links, n_best, count_sum: how well the links of each row agree with those of all rows.

    ``aligned`` must be a stored table with a unique ``key``. Rows without links are left out. The
    table of all links is broadcast while it has at most ``BROADCAST_LINKS`` rows; a larger one is
    joined by shuffling.
    """
    table = stage(link_table(aligned), "token-links")
    if table.count() <= BROADCAST_LINKS:
        table = F.broadcast(table)
    own = aligned.select(key, F.inline(F.arrays_zip("links", "times"))).withColumnRenamed("links", "link")
    return own.join(table, "link").groupBy(key).agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"),
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
