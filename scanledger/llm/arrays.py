"""Numpy helpers that work on the UTF-8 buffer of a whole Arrow batch at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 8 << 20
_CHUNK = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# White space that separates words: space, tab, newline, vertical tab, form feed, return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its rows; null is empty."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def strings(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()) -> pa.Array:
    """The opposite of :func:`utf8`."""
    data = np.ascontiguousarray(data)
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about ``limit`` bytes of text, one row at least."""
    _, offsets = utf8(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, ...]:
    """Start and end of every run of word bytes, and for each row the index of its first word."""
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A multiplier for each place in a word. Powers of one number would let some long words clash.
_LOW = np.random.default_rng(20240301).integers(1, 2**63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HIGH_BASE = np.uint64(pow(int(_BASE), 1 << 16, 1 << 64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, in pieces that stay in the processor's cache."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + (1 << 20))))
        s, n = starts[i:j], (ends[i:j] - starts[i:j])
        base = np.cumsum(n) - n
        inner = np.arange(int(n.sum())) - np.repeat(base, n)
        codes = _BYTE_CODES[data[inner + np.repeat(s, n)]] * _LOW[inner & 0xFFFF]
        if n.max() > 1 << 16:
            high = np.full((int(n.max()) >> 16) + 1, _HIGH_BASE)
            high[0] = 1
            codes *= np.cumprod(high)[inner >> 16]
        out[i:j] = np.add.reduceat(codes, base)
        i = j
    return mix(out)


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``width`` consecutive values (modulo 2**64).

    Windows of 1, 2, 4, ... values are joined pairwise, which needs a few array operations for
    each doubling instead of a step for each position.
    """
    n = len(values) - width + 1
    out = np.empty(max(n, 0), np.uint64)
    for at in range(0, n, _CHUNK):
        part = values[at : min(at + _CHUNK, n) + width - 1]
        power, step, size, done, total = _BASE, part, 1, 0, None
        rest = width
        while rest:
            if rest & 1:
                # What is hashed so far covers [0, done); this piece follows it.
                piece = step[done:]
                total = piece if total is None else total[: len(piece)] * power + piece
                done += size
            rest >>= 1
            if rest:
                step = step[:-size] * power + step[size:]
                power, size = np.uint64(int(power) ** 2 % (1 << 64)), size * 2
        m = min(_CHUNK, n - at)
        out[at : at + m] = total[:m]
    return mix(out)


def same_bytes(a: np.ndarray, a_at: np.ndarray, b: np.ndarray, b_at: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Whether ``a[a_at:a_at+n]`` equals ``b[b_at:b_at+n]``, for many pieces at once (n > 0)."""
    out = np.empty(len(n), bool)
    i, total = 0, np.concatenate(([0], np.cumsum(n)))
    while i < len(n):
        j = max(i + 1, int(np.searchsorted(total, total[i] + (1 << 20))) - 1)
        m, base = n[i:j], total[i:j] - total[i]
        inner = np.arange(int(m.sum())) - np.repeat(base, m)
        equal = a[inner + np.repeat(a_at[i:j], m)] == b[inner + np.repeat(b_at[i:j], m)]
        out[i:j] = np.logical_and.reduceat(equal, base)
        i = j
    return out


def pack(values: np.ndarray) -> bytes:
    """Integers with their lowest bytes first, then the next ones, and so on: small values
    then leave long runs of zeros, which the shuffle's compression removes."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    flat = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(flat.T).view(kind).ravel()


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the intervals [start, end)."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0
