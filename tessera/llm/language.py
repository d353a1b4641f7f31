"""Language identification by interpolated Kneser-Ney character models.

Spark counts four-character sequences per language over all training texts. Characters are 16-bit
units, so a sequence is one 64-bit number, and a model is a sorted array of such numbers with the
probabilities beside it. A text gets the language whose model needs the fewest bits per character.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stage

ORDER = 4
PAD = "\n" * (ORDER - 1)
SMALLEST_SHARE = 2.0**-22  # rarer sequences are left to shorter ones: bounds a language's table
UNIFORM = 1 / 65536
MAX_CALIBRATION = 5000


def sequences(text: str) -> np.ndarray:
    """The text's sequences of four characters, after a pad, as unsigned 64-bit numbers."""
    units = np.frombuffer((PAD + text.lower()).encode("utf-16-le", "surrogatepass"), "<u2").astype(np.uint64)
    return (units[:-3] << np.uint64(48)) | (units[1:-2] << np.uint64(32)) | (units[2:-1] << np.uint64(16)) | units[3:]


def count_sequences(docs: DataFrame) -> DataFrame:
    """lang, gram (the sequence as a signed long), n, over the whole texts of all rows with a lang."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(parts):
            grams, places = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            return grams, np.bincount(places, np.concatenate([n for _, n in parts])).astype(np.int64)

        found: dict[str, list] = {}
        for batch in batches:
            texts: dict[str, list] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                for i in range(0, len(own), 256):
                    grams = np.concatenate([sequences(t) for t in own[i : i + 256]])
                    found.setdefault(lang, []).append(np.unique(grams, return_counts=True))
                if len(found[lang]) > 8:
                    found[lang] = [table(found[lang])]
                if len(found[lang][0][0]) > 2_000_000:  # pass on what would fill the memory
                    yield rows(lang, *table(found.pop(lang)))
        for lang, parts in found.items():
            yield rows(lang, *table(parts))

    def rows(lang, grams, counts):
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)], names=["lang", "gram", "n"]
        )

    usable = docs.filter("lang is not null and text is not null").select("lang", "text")
    return usable.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    langs: list[str]
    # For each length from 1 to ORDER: sorted sequences and their own share of probability per
    # language; sorted contexts and the weight that each language leaves to shorter sequences.
    own: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    rest: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    whole: tuple[np.ndarray, np.ndarray] | None = None  # log probabilities of all known sequences
    slope: tuple[float, float] = (1.0, 0.0)
    limits: dict[str, float] = field(default_factory=dict)

    def probability(self, grams: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Interpolated probability of each sequence's last character, one column per language."""
        if length == 0:
            return np.full((len(grams), len(self.langs)), UNIFORM)
        grams = grams & np.uint64((1 << 16 * length) - 1)
        return _look_up(*self.own[length - 1], grams, 0.0) + _look_up(
            *self.rest[length - 1], grams >> np.uint64(16), 1.0
        ) * self.probability(grams, length - 1)

    def entropy(self, text: str) -> np.ndarray:
        """Nats per character under each language."""
        grams = sequences(text)
        keys, logs = self.whole
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        known = keys[at] == grams
        total = logs[at[known]].sum(axis=0, dtype=np.float64)
        if not known.all():
            total = total + np.log(self.probability(grams[~known])).sum(axis=0)
        return -total / len(grams)

    def predict(self, text: str | None) -> tuple[str, float, float, bool]:
        """Language, confidence, nats per character, and whether the text fits no language."""
        if not text or not self.langs or not any(map(str.isalpha, text)):
            return "und", 0.0, 0.0, True
        entropy = self.entropy(text)
        best = int(entropy.argmin())
        lead = np.partition(entropy, 1)[1] - entropy[best] if len(entropy) > 1 else 1.0
        score = 1 / (1 + np.exp(-(self.slope[0] * np.log1p(lead * len(text)) + self.slope[1])))
        lang = self.langs[best]
        return lang, float(score), float(entropy[best]), bool(score < 0.5 or entropy[best] > self.limits.get(lang, np.inf))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], missing)


def train(docs: DataFrame) -> LanguageModel:
    """Fit on the text and lang of all rows. Only tables of a bounded size come to the driver."""
    level = stage(count_sequences(docs), "sequences")
    langs = sorted(r.lang for r in level.select("lang").distinct().collect())
    model = LanguageModel(langs)
    if not langs:
        return model
    own, rest = [], []
    for length in range(ORDER, 0, -1):
        context = F.shiftrightunsigned("gram", 16)
        totals = level.groupBy("lang", context.alias("context")).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
        shape = level.groupBy("lang").agg(
            F.sum("n").alias("all"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")
        ).collect()
        discount = {r.lang: max(0.1, min(0.9, r.once / max(r.once + 2 * r.twice, 1))) for r in shape}
        least = F.element_at(F.create_map(*[x for r in shape for x in (F.lit(r.lang), F.lit(r["all"] * SMALLEST_SHARE))]), F.col("lang"))
        kept = level.filter(F.col("n") >= least).withColumn("context", context).join(totals, ["lang", "context"])
        table = kept.select("lang", "gram", "context", "n", "total").toArrow()
        cut = np.array([discount[x] for x in table["lang"].to_pylist()])
        column = np.searchsorted(langs, table["lang"].to_pylist())
        share = (table["n"].to_numpy() - cut) / table["total"].to_numpy()
        own.insert(0, _spread(table["gram"].to_numpy(), column, share, len(langs)))
        used = _spread(table["context"].to_numpy(), column, share, len(langs))
        rest.insert(0, (used[0], 1.0 - used[1]))
        # One character less: in how many places after different characters does a sequence stand?
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * (length - 1)) - 1))
        level = level.groupBy("lang", shorter.alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    model.own, model.rest = own, rest
    keys = own[-1][0]
    model.whole = keys, np.log(model.probability(keys)).astype(np.float32)
    return model


def _spread(keys: np.ndarray, column: np.ndarray, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and the sum of values per key and column."""
    unique, row = np.unique(keys.astype(np.int64).view(np.uint64), return_inverse=True)
    table = np.zeros((len(unique), width))
    np.add.at(table, (row, column), values)
    return unique, table


def calibrate(model: LanguageModel, labelled: DataFrame) -> LanguageModel:
    """Fit confidence and each language's entropy limit on labelled rows the model has not seen."""
    rows = [(r.lang, *model.predict(r.text)[:1], model.entropy(r.text), len(r.text)) for r in labelled.collect() if r.text and len(model.langs) > 1]
    if not rows:
        return model
    right = np.array([lang == best for lang, best, _, _ in rows])
    lead = np.log1p([(np.partition(e, 1)[1] - e.min()) * n for _, _, e, n in rows])
    target = np.where(right, (right.sum() + 1) / (right.sum() + 2), 1 / ((~right).sum() + 2))
    a, b = 1.0, 0.0
    for _ in range(2000):
        off = 1 / (1 + np.exp(-(a * lead + b))) - target
        a, b = a - 0.1 * (off * lead).mean(), b - 0.1 * off.mean()
    limits = {}
    for lang in model.langs:
        own = [e.min() for x, best, e, _ in rows if x == best == lang]
        if len(own) >= 20:
            limits[lang] = float(np.mean(own) + 6 * np.std(own) + 0.5)
    model.slope, model.limits = (max(float(a), 0.01), float(b)), limits
    return model


def identify(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Per document: doc_id, lang_pred, score, entropy and rejected.

    ``training`` has doc_id, text and lang; a fiftieth of it, at most ``MAX_CALIBRATION`` rows, is
    kept from the counts to calibrate the score. ``lang_pred`` is the best language even where the text
    is ``rejected`` for fitting none well; it is ``und`` for texts without a letter and null texts.
    """
    spare = F.pmod(F.xxhash64("doc_id"), F.lit(50)) == 0
    seen, unseen = training.filter(~spare | F.col("doc_id").isNull()), training.filter(spare & F.col("lang").isNotNull())
    model = calibrate(train(seen), unseen.select("doc_id", "lang", "text").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(MAX_CALIBRATION))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column("text")]
            columns = [pa.array([r[k] for r in found], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "lang_pred", "score", "entropy", "rejected"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(label, f"doc_id {doc_id}, lang_pred string, score double, entropy double, rejected boolean")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
