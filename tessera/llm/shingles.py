"""Word shingles and circulant MinHash signatures, for Python workers.

All texts of a chunk are hashed together as one byte array; a word's hash comes from differences
of one running polynomial sum, and a shingle's from those of its words.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
PLACES = 1 << 20  # size of the permuted universe
COORDINATES = 126
BANDS = 21  # of 6 coordinates: two sets with similarity 0.85 share a band in 99.995 % of cases

_random = np.random.default_rng(20_240_229)
_BYTES = _random.integers(0, 1 << 63, 256, dtype=np.uint64)
_ODD = _random.integers(0, 1 << 62, COORDINATES + WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, 1 << 21), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:n]


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts, and how many words each text has.

    A-Z are lower-cased and words are runs without ASCII white space.
    """
    raw = [(t or "").encode("utf-8", "replace").lower() for t in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    sums = np.cumsum(_BYTES[data] * _power("up", len(data)))
    words = mix((sums[end - 1] - sums[start - 1]) * _power("down", len(data))[start] + (end - start).astype(np.uint64))
    return words, np.diff(np.searchsorted(start, np.cumsum([1 + len(r) for r in raw])), prepend=0)


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of up to 4095 texts: sorted 52-bit hashes, and where each text's begin.

    Texts of fewer than five words have one shingle, their whole word sequence; texts without words
    have none.
    """
    words, counts = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    rest = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))  # words from here to the text's end
    wide = np.append(words, np.zeros(WORDS, np.uint64))
    hashes = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        hashes += np.where(rest > k, wide[k : k + len(words)], np.uint64(k)) * _ODD[k]
    first = rest == np.repeat(counts, counts)
    use = (rest >= WORDS) | first
    keys = np.unique((text[use].astype(np.uint64) << np.uint64(52)) | (mix(hashes[use]) >> np.uint64(12)))
    begins = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(52))
    return keys & np.uint64((1 << 52) - 1), begins


def _second_permutation() -> np.ndarray:
    """Row i holds the second permutation, shifted by 0, 1, ..., at place i."""
    order = np.random.default_rng(7).permutation(PLACES).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.append(order, order[:COORDINATES]), COORDINATES)


class Signer:
    """Circulant MinHash: the first permutation puts a shingle on one of ``PLACES`` places, the
    second one, shifted by k places, gives coordinate k."""

    def __init__(self):
        self.second = _second_permutation()

    def bands(self, hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Band keys of each set, as a (sets, ``BANDS``) array; rows of empty sets mean nothing."""
        places = (mix(hashes + np.uint64(1)) & np.uint64(PLACES - 1)).astype(np.int64)
        least = np.zeros((len(begins) - 1, COORDINATES), np.uint64)
        for i, (a, b) in enumerate(zip(begins, begins[1:])):
            parts = [self.second[places[k : min(k + 2048, b)]].min(axis=0) for k in range(a, b, 2048)]
            if parts:
                least[i] = np.min(parts, axis=0) if len(parts) > 1 else parts[0]
        per = COORDINATES // BANDS
        keys = (mix(least + np.uint64(1)) * _ODD[:COORDINATES]).reshape(-1, BANDS, per).sum(axis=2, dtype=np.uint64)
        return mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def chunks(texts, most: int = 512, size: int = 2_000_000):
    """Cut a list of texts into runs (from, to) of bounded length and total size."""
    begin = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= size or i + 1 - begin == most:
            yield begin, i + 1
            begin, total = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)
