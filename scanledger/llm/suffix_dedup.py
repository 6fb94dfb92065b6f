"""Remove byte strings that occur earlier in the corpus, one bucket of suffixes at a time.

A suffix only matters up to ``length`` bytes here, and two suffixes are compared by a hash of these
bytes. They can't all be compared at once at this scale, so two steps bound the work:

1. *Cover samples.* A difference cover D modulo v has, for any two positions i and j, a shift
   d < v for which i + d and j + d both fall on D. Strings of ``length - v + 1`` bytes are counted at
   the cover positions only. Two equal suffixes share such a string at a common shift, so a suffix
   whose samples all occur once is unique and needs no comparison.
2. *Buckets.* The other suffixes are compared a part at a time; within a part, every Spark task
   has one bucket. A suffix goes to the bucket of the smallest hash among its inner strings, so
   neighbouring suffixes mostly share a bucket and answers come back as runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.llm.arrays import byte_codes, covered, mix, rolling_hashes, slices, strings, utf8
from scanledger.llm.repeats import FindKeys, earlier_keys, identified, repeated_keys, with_spans
from scanledger.llm.storage import materialize
from scanledger.llm.substring_dedup import flat_runs, intervals

RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, kept binary, spans array<struct<start:int,end:int>>"

# A perfect difference cover: every number modulo 57 is the difference of two of these.
PERIOD = 57
# Every byte of a slice takes some 100 bytes of memory while its suffixes are hashed.
SLICE = 2 << 20
COVER = np.array([0, 1, 3, 13, 32, 36, 43, 52])


def _places(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, row offsets, and row and place of each byte."""
    data, offsets = utf8(batch.column("text"))
    row = np.repeat(np.arange(batch.num_rows, dtype=np.int32), np.diff(offsets))
    return data, offsets, row, (np.arange(len(data)) - offsets[row]).astype(np.uint32)


def _inside(row: np.ndarray, length: int) -> np.ndarray:
    """Whether ``length`` bytes from each byte on lie in its own row."""
    n = max(len(row) - length + 1, 0)
    return row[:n] == row[len(row) - n :]


def sample_keys(length: int) -> FindKeys:
    """Keys of the strings of ``length`` bytes that start at cover positions."""
    on_cover = np.isin(np.arange(PERIOD), COVER)

    def find(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        data, _, row, place = _places(batch)
        inside = _inside(row, length)
        at = np.flatnonzero(inside & on_cover[place[: len(inside)] % PERIOD])
        keys = rolling_hashes(byte_codes(data), length)[at]
        return keys, row[at], place[at], keys

    return find


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum over every window of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def suffix_keys(length: int, part: int, parts: int) -> FindKeys:
    """Keys of the suffixes that cover samples leave open, for one part of the buckets."""
    inner = length // 3

    def find(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        data, offsets, row, place = _places(batch)
        if len(data) < length:
            return (np.zeros(0, np.uint64),) * 4
        samples, start, count = flat_runs(batch)
        start = start + offsets[samples]
        open_ = covered(np.maximum(start - PERIOD + 1, offsets[samples]), start + count, len(data))
        codes = byte_codes(data)
        route = mix(_smallest(rolling_hashes(codes, inner), length - inner + 1))
        inside = _inside(row, length)
        at = np.flatnonzero(inside & open_[: len(inside)] & (route % np.uint64(parts) == part))
        return rolling_hashes(codes, length)[at], row[at], place[at], route[at]

    return find


def _remove(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE):
                data, offsets = utf8(part.column("text"))
                row, start, count = flat_runs(part)
                gone = covered(start + offsets[row], start + offsets[row] + count + length - 1, len(data))
                bounds = np.concatenate(([0], np.cumsum(~gone)))[offsets]
                n = np.diff(offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n), pa.array(n - np.diff(bounds)), strings(data[~gone], bounds, pa.binary()), intervals(gone, offsets)],
                    ["doc_id", "n_bytes", "n_removed", "kept", "spans"],
                )

    return run


def remove_repeated_bytes(documents: DataFrame, length: int = 100, parts: int = 3) -> DataFrame:
    """Per document: its UTF-8 size, the bytes removed, the bytes kept and the removed intervals.

    A byte is removed if a string of ``length`` bytes over it also starts earlier: in a document
    with a smaller doc_id, or earlier in the same one. Matches never cross documents, may overlap
    and are judged on the text as given. ``parts`` is the number of passes over the suffixes;
    more passes need less disk at a time. A null text is empty, a null doc_id counts as the
    largest, and other columns are ignored. Rows that share a doc_id count as one document: a
    string at an equal or smaller start in the other row is not later, so exact repeated rows
    keep the same bytes. Two different strings are taken for equal with a chance of 2**-64.
    """
    if length < PERIOD + 8:
        raise ValueError(f"length must be {PERIOD + 8} or more")
    docs = identified(documents.select("doc_id", "text"))
    samples = materialize(repeated_keys(docs, sample_keys(length - PERIOD + 1), SLICE), "cover_samples")
    open_docs = materialize(docs.join(samples, ["doc", "tag"]).select("doc", "tag", "text", "starts", "lengths"), "open_suffixes")
    found = [materialize(earlier_keys(open_docs, suffix_keys(length, i, parts), within=True, slice_bytes=SLICE), "repeated_suffixes") for i in range(parts)]
    spans = reduce(DataFrame.union, found).groupBy("doc", "tag")
    merged = spans.agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "lengths")))
    return with_spans(docs, merged).select("doc_id", "text", "starts", "lengths").mapInArrow(_remove(length), RESULT)


def suffix_digest(documents: DataFrame) -> DataFrame:
    """The result of :func:`remove_repeated_bytes` with the kept bytes as a SHA-256 digest."""
    found = remove_repeated_bytes(documents)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
