"""A wavelet matrix over token ids: one bit plane per bit of an id, highest first.

Each plane holds the bit of every token in the order of that level; tokens with bit 0 then move
to the front and keep their order. With counts of ones per block, single tokens, counts and
occurrences are found without unpacking the whole sequence.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
_BYTES = BLOCK // 8


class WaveletMatrix:
    def __init__(self, length: int, planes: list[np.ndarray]):
        """``planes`` has the packed bits of each level, padded with zeros to whole blocks."""
        self.length = length
        self.planes = planes
        ones = [np.bitwise_count(p).reshape(-1, _BYTES).sum(axis=1, dtype=np.int64) for p in planes]
        self.ones = [np.append(0, np.cumsum(n)) for n in ones]
        self.zeros = [length - int(n[-1]) for n in self.ones]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, length = [], len(ids)
        for level in reversed(range(bits)):
            one = (ids >> ids.dtype.type(level) & ids.dtype.type(1)).astype(bool)
            packed = np.zeros(-(-length // BLOCK) * _BYTES, np.uint8)
            packed[: -(-length // 8)] = np.packbits(one, bitorder="little")
            planes.append(packed)
            ids = np.concatenate((ids[~one], ids[one]))
        return cls(length, planes)

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        block, inside = np.divmod(at, BLOCK)
        plane = self.planes[level].reshape(-1, _BYTES)
        bits = np.unpackbits(plane[np.minimum(block, len(plane) - 1)], axis=1, bitorder="little")
        return self.ones[level][block] + (bits & (np.arange(BLOCK) < inside[:, None])).sum(axis=1, dtype=np.int64)

    def _select(self, level: int, one: bool, number: np.ndarray) -> np.ndarray:
        """Place of the n-th one (or zero), counted from 0."""
        before = self.ones[level] if one else np.arange(len(self.ones[level])) * BLOCK - self.ones[level]
        block = np.searchsorted(before, number, "right") - 1
        bits = np.unpackbits(self.planes[level].reshape(-1, _BYTES)[block], axis=1, bitorder="little") == one
        return block * BLOCK + np.argmax(np.cumsum(bits, axis=1) > (number - before[block])[:, None], axis=1)

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.length, np.uint32)
        for level in reversed(range(len(self.planes))):
            one = np.unpackbits(self.planes[level], count=self.length, bitorder="little").astype(bool)
            above = np.empty_like(values)
            above[~one] = values[: self.zeros[level]]
            above[one] = values[self.zeros[level] :] | np.uint32(1 << (len(self.planes) - 1 - level))
            values = above
        return values

    def access(self, at: np.ndarray) -> np.ndarray:
        """The tokens at some places."""
        at, values = np.asarray(at, np.int64), np.zeros(len(at), np.uint32)
        for level, plane in enumerate(self.planes):
            one = plane[at // 8] >> (at % 8).astype(np.uint8) & 1 == 1
            ones = self._rank(level, at)
            at = np.where(one, self.zeros[level] + ones, at - ones)
            values = values << np.uint32(1) | one
        return values

    def _range(self, token: int) -> np.ndarray:
        """Where the token's occurrences lie below the last level."""
        ends = np.array([0, self.length])
        if token >> len(self.planes) or not self.length:
            return np.zeros(2, np.int64)
        for level in range(len(self.planes)):
            ones = self._rank(level, ends)
            ends = self.zeros[level] + ones if token >> (len(self.planes) - 1 - level) & 1 else ends - ones
        return ends

    def count(self, token: int) -> int:
        begin, end = self._range(token)
        return int(end - begin)

    def occurrences(self, token: int) -> np.ndarray:
        """The places of a token, in order."""
        at = np.arange(*self._range(token))
        for level in reversed(range(len(self.planes)) if len(at) else ()):
            one = bool(token >> (len(self.planes) - 1 - level) & 1)
            at = self._select(level, one, at - self.zeros[level] if one else at)
        return at
