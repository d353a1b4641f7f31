import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import packing, tokens

ODD_TEXTS = [
    None, "", " ", "a", " a", "a ", "two  spaces", "tab\t x", "line\n next", "line\nnext\n", "it's 'it's' 12,5 $5",
    "café ÉÈ 日本語 😀 x y  z", "a <|endoftext|> b", "\x1c \x85", "word " * 4000 + "end", "x" * 3000,
]


def test_ids_equal_the_tokenizer():
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coder = tokens.TextCoder()
    for text in ODD_TEXTS:
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50), max_size=20))
def test_plan_places_every_rank_once_without_gaps(counts):
    slots = packing.plan(counts, 64)
    ranks, filled = {}, {}
    for length, low, high, first, offset in slots:
        for k in range(high - low):
            ranks.setdefault(length, []).append(low + k)
            filled.setdefault(first + k, []).append((offset, length))
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    # No two sequences are half empty: their contents would have been put together.
    assert sum(sum(n for _, n in p) <= 32 for p in filled.values()) <= 1


def test_pieces_are_whole_and_packed(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS)] + [(3, "a", "repeated"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    packed = packing.pack(packing.cut(docs)).toPandas()
    coder = tokens.TextCoder()
    for i, text in enumerate(ODD_TEXTS):
        own = packed[packed.doc_id == i].sort_values("piece")
        ids = b"".join(own.ids) if i != 3 else own.ids.iloc[0]
        assert ids == coder.encode(text) + (2).to_bytes(4, "little")
        if i != 3:
            assert (own.length.iloc[1:] == 1024).all() and own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    assert len(packed[packed.doc_id == 3]) == 2 and packed.doc_id.isna().sum() == 1
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 1024


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.cut(docs)).count() == 0
