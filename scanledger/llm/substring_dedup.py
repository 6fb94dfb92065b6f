"""Remove passages that an earlier document already has.

Every window of a fixed number of words gets a Rabin-Karp hash. Spark gathers equal hashes,
keeps the first document of each and marks the window as repeated in all others; overlapping
marked windows merge into maximal intervals, whose words are removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.llm.arrays import covered, find_words, rolling_hashes, slices, strings, utf8, word_hashes
from scanledger.llm.repeats import earlier_keys, identified, with_spans
from scanledger.llm.storage import materialize

RESULT = "doc_id bigint, n_words bigint, n_removed bigint, kept string, spans array<struct<start:int,end:int>>"


def window_keys(width: int) -> Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]:
    """Keys of all windows of ``width`` words that lie within one document."""

    def find(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        data, offsets = utf8(batch.column("text"))
        starts, ends, first = find_words(data, offsets)
        row = np.repeat(np.arange(batch.num_rows), np.diff(first))
        place = np.arange(len(starts)) - first[row]
        n = max(len(starts) - width + 1, 0)
        whole = np.flatnonzero(row[:n] == row[len(row) - n :])
        keys = rolling_hashes(word_hashes(data, starts, ends), width)[whole]
        return keys, row[whole], place[whole].astype(np.uint32), keys

    return find


def flat_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and length of every run in the batch."""
    counts = batch.column("starts").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    starts, lengths = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("starts", "lengths"))
    return np.repeat(np.arange(batch.num_rows), counts), starts, lengths


def intervals(mask: np.ndarray, first: np.ndarray) -> pa.Array:
    """For each row, the maximal runs of set places, counted from the row's first place."""
    edge = np.diff(mask.astype(np.int8), prepend=0)
    begin, last = edge == 1, np.diff(mask.astype(np.int8), append=0) == -1
    cut = first[(first > 0) & (first < len(mask))]
    begin[cut] = mask[cut]
    last[cut - 1] = mask[cut - 1]
    at, end = np.flatnonzero(begin), np.flatnonzero(last) + 1
    offsets = np.searchsorted(at, first)
    base = np.repeat(first[:-1], np.diff(offsets))
    pairs = pa.StructArray.from_arrays([pa.array((x - base).astype(np.int32)) for x in (at, end)], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pairs)


def _remove(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = utf8(part.column("text"))
                starts, ends, first = find_words(data, offsets)
                row, at, length = flat_runs(part)
                gone = covered(at + first[row], at + first[row] + length + width - 1, len(starts))
                keep = np.flatnonzero(~gone)
                kept_words = np.searchsorted(keep, first)
                # A kept word takes one separator along, unless it is the last one kept of its document.
                last = np.zeros(len(keep), bool)
                last[kept_words[1:][np.diff(kept_words) > 0] - 1] = True
                stays = covered(starts[keep], ends[keep] + ~last, len(data))
                text = np.where(covered(starts, ends, len(data)), data, np.uint8(32))[stays]
                bounds = np.concatenate(([0], np.cumsum(stays)))[offsets]
                n = np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n), pa.array(n - np.diff(kept_words)), strings(text, bounds), intervals(gone, first)],
                    ["doc_id", "n_words", "n_removed", "kept", "spans"],
                )

    return run


def remove_repeated_passages(documents: DataFrame, width: int = 13) -> DataFrame:
    """Per document: its word count, the words removed, the kept text and the removed intervals.

    A word is removed if a window of ``width`` words over it also starts in a document with a
    smaller doc_id. Windows are judged on the text as given. ``kept`` joins the kept words by one
    space; ``spans`` counts words. A null text has no words, shorter texts than ``width`` stay
    whole, a null doc_id counts as the largest, rows that share a doc_id don't remove each
    other's words, and other columns are ignored. Two different windows are taken for equal with
    a chance of 2**-64.
    """
    docs = identified(documents.select("doc_id", "text"))
    spans = materialize(earlier_keys(docs, window_keys(width)), "repeated_passages")
    return with_spans(docs, spans).select("doc_id", "text", "starts", "lengths").mapInArrow(_remove(width), RESULT)


def passage_digest(documents: DataFrame) -> DataFrame:
    """The result of :func:`remove_repeated_passages` with the kept text as a SHA-256 digest."""
    found = remove_repeated_passages(documents)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), F.size("spans").cast("bigint").alias("n_spans"))
