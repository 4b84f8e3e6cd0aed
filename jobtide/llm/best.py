"""The best few of many scored matches, with exact ties."""

from __future__ import annotations

import numpy as np


class Best:
    """For each of a number of owners, the `k` matches with the highest scores; equal scores go to the smaller id.

    Matches may come in any number of portions; only the best are held.
    """

    def __init__(self, owners: int, k: int):
        self.k = k
        #: The lowest score that each owner still has a use for.
        self.least = np.full(owners, -np.inf)
        self.owner, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, owner: np.ndarray, score: np.ndarray, id: np.ndarray) -> None:
        """Take in further matches; those below `least` may be left out before."""
        owner, score, id = np.append(self.owner, owner), np.append(self.score, score), np.append(self.id, id)
        order = np.lexsort((id, -score, owner))
        owner, score, id = owner[order], score[order], id[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        last = place == self.k - 1
        self.least[owner[last]] = np.maximum(self.least[owner[last]], score[last])
        self.owner, self.score, self.id = (x[place < self.k] for x in (owner, score, id))
