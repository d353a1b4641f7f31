"""The best items of a block of users, for Python workers.

Kept in its own small module, which is pickled by value, so Python workers run it without
importing the rest of the package.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

USERS = 1024  # compared at once
ITEMS = 2048


class BestItems:
    """The ``k`` highest scores of each user among the items added so far, ties by smaller item id.

    Items come with the longest factors first. A score is at most the product of both lengths, so a user
    whose k scores are all above that needs no further comparison.
    """

    def __init__(self, users: np.ndarray, factors: np.ndarray, seen: np.ndarray, counts: np.ndarray, k: int, first: int):
        self.users, self.factors, self.step = users, factors, first
        self.lengths = np.linalg.norm(factors, axis=1)
        self.seen = np.sort(self._keys(np.repeat(np.arange(len(users)), counts), seen))
        self.scores = np.full((len(users), k), -np.inf, np.float32)
        self.items = np.zeros((len(users), k), np.int64)

    @staticmethod
    def _keys(row: np.ndarray, item: np.ndarray) -> np.ndarray:
        return (row.astype(np.int64) << 32) + item

    def add(self, items: np.ndarray, factors: np.ndarray) -> None:
        at = 0
        while at < len(items):
            part = slice(at, at + self.step)
            at += self.step
            self.step = min(4 * self.step, ITEMS)
            # The margin covers the rounding of scores.
            most = self.lengths * np.linalg.norm(factors[part], axis=1).max() * 1.0001
            rows = np.flatnonzero(most >= self.scores[:, -1])
            for k in range(0, len(rows), USERS):
                self._compare(rows[k : k + USERS], items[part], factors[part])

    def _compare(self, rows: np.ndarray, items: np.ndarray, factors: np.ndarray) -> None:
        scores = self.factors[rows] @ factors.T
        margin = 1e-5 * self.lengths[rows, None] * np.linalg.norm(factors, axis=1).max()
        row, column = np.nonzero(scores >= self.scores[rows, -1:] - margin)
        user, item = rows[row], items[column].astype(np.int64)
        # Matrix products round in an order of their own, so scores that count are summed one factor after the other.
        score = np.zeros(len(user), np.float32)
        for own, other in zip(self.factors.T, factors.T):
            score += own[user] * other[column]
        if len(self.seen) and len(user):
            keys = self._keys(user, item)
            new = self.seen[np.minimum(np.searchsorted(self.seen, keys), len(self.seen) - 1)] != keys
            user, item, score = user[new], item[new], score[new]
        changed, k = np.unique(user), self.scores.shape[1]
        user = np.append(user, np.repeat(changed, k))
        item, score = np.append(item, self.items[changed]), np.append(score, self.scores[changed])
        order = np.lexsort((item, -score, user))
        best = order[np.searchsorted(user[order], changed)[:, None] + np.arange(k)]
        self.items[changed], self.scores[changed] = item[best], score[best]

    def rows(self) -> pa.RecordBatch:
        user, place = np.nonzero(self.scores > -np.inf)
        columns = self.users[user].astype(np.int64), (place + 1).astype(np.int32), self.items[user, place], self.scores[user, place]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["userId", "rank", "movieId", "score"])


def pack(batches):
    """Pieces of up to ``ITEMS`` items in the order given: length (of the first one's factors), ids and factors."""
    for batch in batches:
        for at in range(0, batch.num_rows, ITEMS):
            part = batch.slice(at, ITEMS)
            lists = [pa.array([part.column("id").to_numpy()]), pa.array([part.column("features").flatten().to_numpy()])]
            yield pa.RecordBatch.from_arrays([part.column("length").slice(0, 1), *lists], names=["length", "ids", "factors"])


def search(k: int, first: int):
    """For rows of one block after the other, each with its users first and then all items, the users' best items."""

    def run(batches):
        best = current = None
        for batch in batches:
            for block, ids, factors, seen, counts in zip(*(batch.column(c) for c in ("block", "ids", "factors", "seen", "counts"))):
                ids, factors = ids.values.to_numpy(), factors.values.to_numpy().reshape(len(ids.values), -1)
                if not counts.is_valid:
                    if block == current:  # else the block has no users
                        best.add(ids, factors)
                    continue
                if best:
                    yield best.rows()
                current, best = block, BestItems(ids, factors, seen.values.to_numpy(), counts.values.to_numpy(), k, first)
        if best:
            yield best.rows()

    return run
