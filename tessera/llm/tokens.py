"""Token ids of texts, for Python workers.

The ids are those of the ``tokenizers`` file. Between two words joined by a single space the
tokenizer never merges, so a space and the word after it always give the same ids; they are
looked up per word, which is several times faster than encoding whole texts. Texts with other
white space around spaces, or with special tokens, are encoded whole.
"""

from __future__ import annotations

import base64
import os
import struct
import sys
import types

import numpy as np

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NAME = "byte_bpe_50k"


class IrregularSpace(Exception):
    pass


class WordIds(dict):
    """Ids of a space and the word after it, as little-endian unsigned 32-bit numbers."""

    LIMIT = 1_000_000  # about 200 MB; common words come early and stay

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.coder = tiktoken.Encoding(NAME, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def first(self, word: str) -> bytes:
        """Ids of a text's first word, which no space precedes."""
        if not word or word[0].isspace() or word[-1].isspace():
            raise IrregularSpace
        return np.array(self.coder.encode_ordinary(word), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise IrregularSpace
        numbers = self.coder.encode_ordinary(" " + word)
        ids = struct.pack(f"<{len(numbers)}I", *numbers)
        if len(self) < self.LIMIT:
            self[word] = ids
        return ids


class TextCoder:
    """Encode whole texts; ``folder`` holds the vocabulary as ``.json`` and as ``.tiktoken`` ranks."""

    def __init__(self, folder: str | None = None):
        from tokenizers import Tokenizer

        base = os.path.join(folder or os.environ["TOKENIZER_DIR"], NAME)
        self.whole = Tokenizer.from_file(base + ".json")
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.words = WordIds(base + ".tiktoken")

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers; none for null or empty text."""
        if not text:
            return b""
        if not any(s in text for s in self.special):
            head, *rest = text.split(" ")
            try:
                return self.words.first(head) + b"".join(map(self.words.__getitem__, rest))
            except IrregularSpace:
                pass
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def worker_coder(folder: str | None = None) -> TextCoder:
    """The process's own coder: Python workers serve many tasks and keep the words they know."""
    kept = sys.modules.setdefault("tessera_kept", types.ModuleType("tessera_kept"))
    name = f"coder of {folder}"
    if not hasattr(kept, name):
        setattr(kept, name, TextCoder(folder))
    return getattr(kept, name)
