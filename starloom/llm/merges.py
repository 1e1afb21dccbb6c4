"""Byte-pair merges of many words at once.

All words lie end to end in one array of symbols.  Every round finds the
best-ranked pair of neighbours in each word and joins it wherever it stands,
leftmost first; words without a pair to join leave the array.

Some joins make a symbol that a better-ranked pair continues.  Of these only the
leftmost in a word is done in a round, so the result is that of one join at a time.
"""

from __future__ import annotations

import numpy as np

from starloom.llm.hashing import Table

_NONE = np.int32(np.iinfo(np.int32).max)


def pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right.astype(np.int64)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places ``start, start + 1, ...`` of each run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(int(ends[-1]) if len(ends) else 0)


class Merges:
    """Which pairs of symbols join, to what, and in which order (smaller ranks first)."""

    def __init__(self, left: np.ndarray, right: np.ndarray, made: np.ndarray, ranks: np.ndarray) -> None:
        self.table = Table(pair_key(left, right))
        self.made = made.astype(np.int32)
        self.ranks = np.append(ranks.astype(np.int32), _NONE)
        # The best rank among the pairs that each symbol is part of.
        best = np.full(int(max(left.max(), right.max(), made.max())) + 1, _NONE)
        np.minimum.at(best, left, ranks)
        np.minimum.at(best, right, ranks)
        same, counts = np.unique(ranks, return_counts=True)
        shared = np.isin(ranks, same[counts > 1]) if len(np.unique(made)) == len(made) else self._shared(made, ranks)
        self.single = (best[made] <= ranks) | shared

    @staticmethod
    def _shared(made: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Merges whose rank other symbols have too."""
        pairs = np.unique(np.stack([ranks, made]), axis=1)
        rank, counts = np.unique(pairs[0], return_counts=True)
        return np.isin(ranks, rank[counts > 1])

    def apply(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols left of each word after all joins, and how many each has; ``sizes`` are at least 1."""
        if not len(sizes):
            return symbols, sizes
        word = np.repeat(np.arange(len(sizes)), sizes)
        inner = word[1:] == word[:-1]
        joined = np.full(len(symbols), -1, np.int32)  # the merge that a symbol and the next one have
        joined[:-1][inner] = self.table.find(pair_key(symbols[:-1][inner], symbols[1:][inner]))
        done = []
        while len(symbols):
            rank = self.ranks[joined]
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            going = best < _NONE
            if not going.all():
                done.append((word[~going], symbols[~going]))
                word, symbols, joined, rank, best = word[going], symbols[going], joined[going], rank[going], best[going]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            order = np.arange(len(at))
            first = np.append(True, word[at[1:]] != word[at[:-1]])
            alone = np.append(True, np.diff(at) != 1) | first
            run = order - np.maximum.accumulate(np.where(alone, order, 0))
            at = at[(run % 2 == 0) & (first | ~self.single[joined[at]])]

            symbols[at] = self.made[joined[at]]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            now = at - np.arange(len(at))  # where the joined symbols lie once their right halves are gone
            word, symbols, joined = word[kept], symbols[kept], joined[kept]
            changed = np.concatenate([now, now[now > 0] - 1])
            joined[changed] = -1
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            joined[changed] = self.table.find(pair_key(symbols[changed], symbols[changed + 1]))
        word = np.concatenate([x[0] for x in done])
        order = np.argsort(word, kind="stable")
        return np.concatenate([x[1] for x in done])[order], np.bincount(word, minlength=len(sizes))
