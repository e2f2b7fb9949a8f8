"""The words of many texts at once, as places and hashes, for counting in tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes hashed at once; a longer word is hashed on its own.
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
# Bits of a key filter: 2 MB, however many keys it stands for.
FILTER_BITS = 1 << 24

_powers: list[np.ndarray] = []


def byte_class(members: bytes) -> np.ndarray:
    """Table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Texts in a row, A-Z lower-cased and each ended by a line break, and
    where their words start and end. ``limits`` holds the texts' ends."""

    data: np.ndarray
    limits: np.ndarray
    start: np.ndarray
    end: np.ndarray
    keys: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.searchsorted(self.limits, self.start, "right")

    def slice(self, first: int, last: int) -> bytes:
        """The bytes from one word's start to another's end."""
        return self.data[self.start[first]:self.end[last]].tobytes()


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ keys >> np.uint64(31)) * _MIX
    return keys ^ keys >> np.uint64(29)


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each word: its bytes as the digits of a number."""
    if not _powers:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            _powers.append(np.cumprod(np.append(np.uint64(1), np.full(_BLOCK, base, np.uint64))))
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        low = start[i]
        j = int(np.searchsorted(end, low + _BLOCK, "right"))
        if j == i:
            out[i] = xxhash.xxh3_64_intdigest(data[low:end[i]].tobytes())
            i += 1
            continue
        part = data[low:end[j - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.append(np.uint64(0), np.cumsum(part * _powers[0][:len(part)]))
        first = start[i:j] - low
        out[i:j] = (sums[end[i:j] - low] - sums[first]) * _powers[1][first]
        i = j
    return _mixed(out)


def find_words(texts: Sequence[str], word_bytes: np.ndarray) -> Words:
    """Words are runs of the bytes that ``word_bytes`` (a table of 256, not
    true for a line break) is true for."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = _LOWER[np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)]
    edges = np.flatnonzero(np.diff(word_bytes[data].view(np.int8), prepend=0, append=0))
    start, end = edges[::2], edges[1::2]
    return Words(data, np.cumsum([len(e) + 1 for e in encoded]), start, end, _hashes(data, start, end))


def run_keys(keys: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on, for places that have so many."""
    n = max(0, len(keys) - length + 1)
    out = np.full(n, np.uint64(length))
    for i in range(length):
        out = _mixed(out + keys[i:i + n])
    return out


def signed(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.int64)


def key_filter(keys: DataFrame) -> np.ndarray:
    """Bit table of the values in the long column ``key``.

    Its size is fixed. With very many keys more of its bits are set, and
    ``may_hold`` lets more other keys through, but never misses one.
    """
    bits = keys.select(F.pmod("key", F.lit(FILTER_BITS)).alias("bit"))
    rows = bits.groupBy(F.expr("int(bit div 64)").alias("place")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[rows["place"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key can be one of those the table was made of."""
    bit = keys % np.uint64(FILTER_BITS)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
