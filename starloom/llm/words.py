"""Words of a text and their hashes.

A word is a run of bytes other than ASCII white space; A to Z are lower-cased
and nothing else is changed.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Most words whose hash one task remembers.
MEMORY = 1_000_000


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


class WordHashes(dict):
    """64-bit hash of each word, remembered for words met before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMORY:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
