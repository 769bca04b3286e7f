"""Words, word hashes and shingle sets of whole texts, for use inside Spark tasks.

A word is a run of characters other than ASCII white space.  Texts are handled as UTF-8 bytes,
since ``bytes.split`` and ``bytes.lower`` know exactly ASCII white space and A-Z.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

REMEMBERED_WORDS = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words; repeated words are looked up, up to a bound on memory.

    ``strip`` names characters that do not count at either end of a word.
    """

    def __init__(self, strip: bytes = b""):
        super().__init__()
        self.strip = strip

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word.strip(self.strip) if self.strip else word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = value
        return value

    def all(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))

    def of(self, text: bytes | None) -> np.ndarray:
        """Hashes of the text's words with A-Z lower-cased."""
        return self.all((text or b"").lower().split())


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is one run, an empty one has none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    runs = hashes[:count].copy()
    for i in range(1, size):
        runs *= _STEP
        runs ^= runs >> np.uint64(31)
        runs += hashes[i:i + count]
    return runs


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """The column's values as UTF-8 bytes, without decoding them."""
    return batch.column(column).cast(pa.binary()).to_pylist()
