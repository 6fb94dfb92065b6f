"""Find keys that occur earlier in the corpus, for many keys per document.

Documents send each key's 64-bit hash to a bucket as packed arrays, so a key costs little more
than its 8 bytes in the shuffle. Every slice of documents first settles repeats within itself
and sends only the first occurrence of a key: a passage that a third of all documents share
then reaches its bucket once per slice, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.llm.arrays import SLICE_BYTES, mix, pack, slices, unpack
from scanledger.llm.storage import shuffle_partitions

BLOBS = "bucket int, settled boolean, docs binary, tags binary, counts binary, places binary, keys binary"
RUNS = "bucket int, docs binary, tags binary, starts binary, lengths binary"
SPANS = "doc bigint, tag bigint, starts array<int>, lengths array<int>"
LAST = 2**63 - 1
_RUNS_SCHEMA = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("docs", "tags", "starts", "lengths"))])

# Gives the keys of a slice of documents, the row and place of each (in order of both), and a
# hash that picks the bucket; equal keys must have equal bucket hashes.
FindKeys = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def identified(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns that name a document in span tables: ``doc`` (its doc_id; null counts as
    the largest) and ``tag`` (a hash of the text, which keeps rows with a repeated doc_id apart)."""
    return documents.withColumns({"doc": F.coalesce("doc_id", F.lit(LAST)).cast("bigint"), "tag": F.xxhash64(text)})


def _by_document(row: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct rows, how many entries each has, and the columns in order of row."""
    cut = np.flatnonzero(np.diff(row, prepend=-1))
    return row[cut], np.diff(cut, append=len(row)), *columns


def _blob(bucket: int, settled: bool, doc: np.ndarray, tag: np.ndarray, row: np.ndarray, place: np.ndarray, key: np.ndarray) -> dict:
    rows, counts = _by_document(row)
    gaps = np.diff(place.astype(np.uint32), prepend=np.uint32(0))  # wraps at each new document
    return {
        "bucket": bucket, "settled": settled, "docs": pack(doc[rows]), "tags": pack(tag[rows]),
        "counts": pack(counts.astype(np.uint32)), "places": pack(gaps), "keys": key.tobytes(),
    }


def _after_first(key: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an equal key with a smaller rank, and which have an equal key at all."""
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    cut = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    size = np.diff(cut, append=len(key))
    least = np.minimum.reduceat(rank[order], cut)
    later, repeated = np.empty((2, len(key)), bool)
    later[order] = rank[order] > np.repeat(least, size)
    repeated[order] = np.repeat(size > 1, size)
    return later, repeated


def _rank(doc: np.ndarray, place: np.ndarray, within: bool) -> np.ndarray:
    """Order of occurrence: by document, and by place if repeats within one count too."""
    rank = np.unique(doc, return_inverse=True)[1].astype(np.uint64) << np.uint64(32)
    return rank | place.astype(np.uint64) if within else rank


def _send(find: FindKeys, buckets: int, within: bool, any_repeat: bool, slice_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), *((c, pa.binary()) for c in ("docs", "tags", "counts", "places", "keys"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=slice_bytes):
                key, row, place, route = find(part)
                if not len(key):
                    continue
                doc, tag = (part.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "tag"))
                later, repeated = _after_first(key, _rank(doc[row], place, within))
                settled = repeated if any_repeat else later
                out = []
                if settled.any():
                    out.append(_blob(int(key[0] % np.uint64(buckets)), True, doc, tag, row[settled], place[settled], key[:0]))
                bucket = ((route >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
                kept = np.flatnonzero(~later)
                kept = kept[np.argsort(bucket[kept].astype(np.uint16) if buckets < 1 << 16 else bucket[kept], kind="stable")]
                cut = np.flatnonzero(np.diff(bucket[kept], prepend=-1))
                for at, end in zip(cut, [*cut[1:], len(kept)]):
                    own = kept[at:end]
                    out.append(_blob(int(bucket[own[0]]), False, doc, tag, row[own], place[own], key[own]))
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    return run


def _runs(doc: np.ndarray, tag: np.ndarray, row: np.ndarray, place: np.ndarray, groups: int) -> pa.RecordBatch:
    """The runs of consecutive places, packed into one row for each group of documents."""
    first = np.concatenate(([True], (row[1:] != row[:-1]) | (place[1:] != place[:-1] + np.uint32(1))))
    cut = np.flatnonzero(first)
    start, length = place[cut], np.diff(cut, append=len(row)).astype(np.uint32)
    doc, tag = doc[row[cut]], tag[row[cut]]
    group = (mix(doc.view(np.uint64)) % np.uint64(groups)).astype(np.int32)
    order = np.argsort(group, kind="stable")
    cut = np.flatnonzero(np.diff(group[order], prepend=-1))
    out = []
    for own in np.split(order, cut[1:]):
        packed = {"docs": pack(doc[own]), "tags": pack(tag[own]), "starts": pack(start[own]), "lengths": pack(length[own])}
        out.append({"bucket": int(group[own[0]]), **packed})
    return pa.RecordBatch.from_pylist(out, schema=_RUNS_SCHEMA)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document from the packed runs of a group of documents."""
    kinds = {"docs": np.int64, "tags": np.int64, "starts": np.uint32, "lengths": np.uint32}
    parts = [[unpack(x.as_py(), kind) for x in batch.column(c)] for batch in batches for c, kind in kinds.items()]
    if not parts:
        return
    doc, tag, start, length = (np.concatenate([x for p in parts[i::4] for x in p]) for i in range(4))
    order = np.lexsort((start, tag, doc))
    doc, tag, start, length = doc[order], tag[order], start[order], length[order]
    cut = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1]))))
    offsets = pa.array(np.concatenate((cut, [len(doc)])).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (start, length)]
    yield pa.RecordBatch.from_arrays([pa.array(doc[cut]), pa.array(tag[cut]), *lists], ["doc", "tag", "starts", "lengths"])


def _settle(within: bool, any_repeat: bool, groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for settled, docs, tags, counts, places, keys in zip(*(batch.column(c) for c in ("settled", "docs", "tags", "counts", "places", "keys"))):
                n = unpack(counts.as_py(), np.uint32)
                doc, tag = unpack(docs.as_py(), np.int64), unpack(tags.as_py(), np.int64)
                row = np.repeat(np.arange(len(n)), n)
                place = np.cumsum(unpack(places.as_py(), np.uint32), dtype=np.uint32)
                if settled.as_py():
                    yield _runs(doc, tag, row, place, groups)
                else:
                    parts.append((np.frombuffer(keys.as_py(), np.uint64), place, doc[row], tag[row]))
        if not parts:
            return
        key, place, doc, tag = (np.concatenate([p[i] for p in parts]) for i in range(4))
        parts.clear()
        later, repeated = _after_first(key, _rank(doc, place, within))
        hit = np.flatnonzero(repeated if any_repeat else later)
        hit = hit[np.lexsort((place[hit], tag[hit], doc[hit]))]
        doc, tag, place = doc[hit], tag[hit], place[hit]
        new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1])))[: len(hit)]
        if len(hit):
            yield _runs(doc[new], tag[new], np.cumsum(new) - 1, place, groups)

    return run


def earlier_keys(documents: DataFrame, find: FindKeys, within: bool = False, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The places of each document whose key also occurs earlier, as runs (``SPANS``),
    one row for each document that has any.

    Earlier is a document with a smaller ``doc`` or, if ``within``, also a smaller place in the
    same document. ``documents`` has the columns of :func:`identified` and those that ``find``
    reads; ``slice_bytes`` of text are hashed at a time.
    """
    return _exchange(documents, find, within, False, slice_bytes)


def repeated_keys(documents: DataFrame, find: FindKeys, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The places of each document whose key occurs more than once, the first time included."""
    return _exchange(documents, find, True, True, slice_bytes)


def _exchange(documents: DataFrame, find: FindKeys, within: bool, any_repeat: bool, slice_bytes: int) -> DataFrame:
    buckets = shuffle_partitions(documents)
    sent = documents.mapInArrow(_send(find, buckets, within, any_repeat, slice_bytes), BLOBS)
    runs = sent.repartitionById(buckets, F.col("bucket")).mapInArrow(_settle(within, any_repeat, buckets), RUNS)
    return runs.repartitionById(buckets, F.col("bucket")).mapInArrow(_gather, SPANS)


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``documents`` with their runs in the array columns ``starts`` and ``lengths`` (null: none)."""
    return documents.join(spans, ["doc", "tag"], "left")
