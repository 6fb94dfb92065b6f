"""Fuzzy hash keys from the binary Golay code, for fingerprints that differ in a few bits.

Every 23-bit word lies within 3 bits of exactly one of the code's 4,096 codewords. The codeword
of a word and those of its neighbours (one bit changed) are at most 6 different ones, and two
words that differ in 2 bits or fewer always have one of them in common.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

from scanledger.llm.arrays import mix

BITS = 23
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
# First bit and width of the three segments of a 64-bit fingerprint.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
MAX_DISTANCE = 4


@cache
def nearest() -> np.ndarray:
    """The number (0 to 4,095) of the codeword nearest to every 23-bit word."""
    words = np.zeros(1, np.int64)
    for i in range(12):
        words = np.concatenate((words, words ^ (GENERATOR << i)))
    out = np.empty(1 << BITS, np.uint16)
    for weight in range(4):
        for bits in combinations(range(BITS), weight):
            out[words ^ sum(1 << b for b in bits)] = np.arange(1 << 12)
    return out


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of the distinct values of each row."""
    keys = np.sort(keys, axis=1)
    new = np.ones(keys.shape, bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.nonzero(new)[0], keys[new].astype(np.uint64)


def _segment_keys(word: np.ndarray, width: int) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Keys that two words share if they are equal, differ in 1 bit at most, or in 2 at most."""
    table = nearest()
    around = table[np.concatenate([word[:, None], word[:, None] ^ (1 << np.arange(width))], axis=1)]
    # Words that differ in 1 bit differ in parity: it is enough if one of them has the other's codeword.
    odd = np.bitwise_count(word) % 2 == 1
    return {
        "equal": (np.arange(len(word)), word.astype(np.uint64)),
        "one": _distinct(np.where(odd[:, None], around, around[:, :1])),
        "two": _distinct(around),
    }


def _pairs(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Every key of ``a`` with every key of ``b`` of the same row."""
    count = np.bincount(b[0], minlength=n)
    first = np.cumsum(count) - count
    times = count[a[0]]
    base = np.cumsum(times) - times
    other = np.arange(times.sum()) - np.repeat(base - first[a[0]], times)
    return np.repeat(a[0], times), np.repeat(a[1], times) << np.uint64(BITS) | b[1][other]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and key: two fingerprints that differ in 4 bits or fewer have a key in common.

    At most 4 errors fall on three segments, so the two best segments have at most 2 errors
    together: none and up to 2, up to 2 and none, or 1 each.
    """
    parts = [_segment_keys(((fingerprints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64), width) for at, width in SEGMENTS]
    rows, keys = [], []
    for x, y in combinations(range(3), 2):
        for kind, (a, b) in enumerate((("equal", "two"), ("two", "equal"), ("one", "one"))):
            row, key = _pairs(parts[x][a], parts[y][b], len(fingerprints))
            rows.append(row)
            keys.append(mix(key | np.uint64((x + y) * 3 + kind) << np.uint64(2 * BITS)))
    return np.concatenate(rows), np.concatenate(keys)
