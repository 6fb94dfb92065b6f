"""Group near-duplicate documents by SimHash fingerprints.

Equal fingerprints are merged first, so exact copies cost one row. The distinct ones get fuzzy
keys from the Golay code (:mod:`scanledger.llm.golay`), meet in the bucket of each key, and are
compared bit by bit. A bucket reports only enough links to connect what belongs together, never
all pairs, and connected components join the links of all buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.llm.arrays import NOT_SPACE, covered, find_words, slices, utf8
from scanledger.llm.golay import MAX_DISTANCE, fuzzy_keys
from scanledger.llm.repeats import LAST
from scanledger.llm.storage import materialize, shuffle_partitions
from scanledger.plans.components import node_components

SEED = 42
# Groups up to this size are compared pair by pair, larger ones by growing one component at a time.
SMALL_GROUP = 32
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each row's shingles of ``size`` words joined by one space, and their row offsets."""
    data = _LOWER[data]
    starts, ends, first = find_words(data, offsets)
    # Keep one separator after each word, so that every shingle is one piece of the buffer.
    data = np.append(np.where(NOT_SPACE[data], data, np.uint8(32)), np.uint8(32))
    # The last word of a row has no separator of its own there, but no shingle reaches beyond it.
    last = np.zeros(len(starts), bool)
    last[first[1:][np.diff(first) > 0] - 1] = True
    stays = covered(starts, ends + ~last, len(data))
    place = np.cumsum(stays) - stays
    joined = data[stays].tobytes()
    n = np.diff(first)
    row = np.repeat(np.arange(len(n)), n)
    index = np.arange(len(starts)) - first[row]
    begins = np.flatnonzero((index <= n[row] - size) | ((index == 0) & (n[row] < size)))
    stop = np.minimum(begins + size, first[row[begins] + 1]) - 1
    begin, end = place[starts[begins]].tolist(), (place[ends[stop] - 1] + 1).tolist()
    hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begin, end)]
    return np.array(hashes, np.uint64), np.searchsorted(row[begins], np.arange(len(n) + 1))


def majority(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each row, the bits that are set in more than half of its hashes."""
    out = np.zeros(len(offsets) - 1, np.uint64)
    filled = np.flatnonzero(np.diff(offsets))
    step = 1 << 17
    counts = np.zeros((len(out), 64), np.int64)
    for at in range(0, len(hashes), step):
        bits = np.unpackbits(hashes[at : at + step, None].view(np.uint8), axis=1, bitorder="little")
        rows = filled[(offsets[filled] < at + len(bits)) & (offsets[filled + 1] > at)]
        counts[rows] += np.add.reduceat(bits, np.maximum(offsets[rows] - at, 0), axis=0, dtype=np.int32)
    over = 2 * counts[filled] > np.diff(offsets)[filled, None]
    out[filled] = np.packbits(over, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def _fingerprints(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=4 << 20):
                prints = majority(*shingle_hashes(*utf8(part.column("text")), size))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("tag"), pa.array(prints.view(np.int64))], ["doc_id", "tag", "fingerprint"])

    return run


def fingerprints(documents: DataFrame, size: int = 4) -> DataFrame:
    """doc_id, tag (a hash of the text, which keeps rows with a repeated doc_id apart) and the 64-bit
    fingerprint as a bigint; a text without words has fingerprint zero."""
    return documents.select("doc_id", "text", F.hash("text").alias("tag")).mapInArrow(_fingerprints(size), "doc_id bigint, tag int, fingerprint bigint")


def _send(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                prints, first = (part.column(c).to_numpy() for c in ("fingerprint", "first"))
                row, key = fuzzy_keys(prints.view(np.uint64))
                bucket = ((key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                cut = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                rows = [
                    {"bucket": int(bucket[own[0]]), "keys": key[own].tobytes(), "prints": prints[row[own]].tobytes(), "docs": first[row[own]].tobytes()}
                    for own in np.split(order, cut[1:])
                ]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("prints", pa.binary()), ("docs", pa.binary())]))

    return run


def components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of the connected component of each of ``n`` nodes."""
    root = np.arange(n)
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
        root[b] = a
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def _grow(prints: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect the components of one large group, each member being reached once."""
    left = np.arange(len(prints))
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            near = np.bitwise_count(prints[left] ^ prints[frontier[-1]]) <= distance
            at = frontier.pop()
            if near.any():
                yield at, left[near]
                frontier.extend(left[near])
                left = left[~near]


def _link(distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [tuple(np.frombuffer(x.as_py(), np.int64) for x in row) for b in batches for row in zip(*(b.column(c) for c in ("keys", "prints", "docs")))]
        if not parts:
            return
        key, prints, docs = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        # Each fingerprint is a node, whatever doc_ids it has; only unsigned numbers count bits rightly.
        nodes, at, node = np.unique(prints, return_index=True, return_inverse=True)
        docs, prints = docs[at], prints.view(np.uint64)
        order = np.argsort(key, kind="stable")
        key, prints, node = key[order], prints[order], node[order]
        cut = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        size = np.diff(cut, append=len(key))
        small = np.repeat(size <= SMALL_GROUP, size)
        root = np.arange(len(nodes))
        for step in range(1, min(SMALL_GROUP, int(size.max()))):
            at = np.flatnonzero((key[step:] == key[:-step]) & small[step:])
            at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
            root = _joined(root, node[at], node[at + step])
        for begin, n in zip(cut[size > SMALL_GROUP], size[size > SMALL_GROUP]):
            links = list(_grow(prints[begin : begin + n], distance))
            if links:
                a = np.concatenate([np.full(len(to), at) for at, to in links])
                root = _joined(root, node[begin + a], node[begin + np.concatenate([to for _, to in links])])
        linked = np.flatnonzero(root != np.arange(len(root)))
        ends = [pa.StructArray.from_arrays([pa.array(docs[end]), pa.array(nodes[end])], ["first", "fingerprint"]) for end in (root[linked], linked)]
        yield pa.RecordBatch.from_arrays(ends, ["u", "v"])

    return run


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after linking a and b too."""
    return components(len(root), root[a], root[b])[root] if len(a) else root


def _grouped(documents: DataFrame, size: int, distance: int) -> DataFrame:
    """:func:`fingerprints` with component_id, in which the largest number stands for null."""
    if distance > MAX_DISTANCE:
        raise ValueError(f"distance must be {MAX_DISTANCE} or less")
    prints = materialize(fingerprints(documents, size), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.coalesce(F.min("doc_id"), F.lit(LAST)).alias("first")), "distinct_fingerprints")
    buckets = shuffle_partitions(documents)
    sent = distinct.repartition(buckets).mapInArrow(_send(buckets), "bucket int, keys binary, prints binary, docs binary")
    # A node starts with its smallest doc_id, so the smallest node of a component has that of the component.
    node = "struct<first:bigint,fingerprint:bigint>"
    links = materialize(sent.repartitionById(buckets, F.col("bucket")).mapInArrow(_link(distance), f"u {node}, v {node}"), "fingerprint_links")
    roots = node_components(links).select("node.fingerprint", F.col("root.first").alias("root"))
    groups = distinct.join(roots, "fingerprint", "left").select("fingerprint", F.coalesce("root", "first").alias("component_id"))
    return prints.join(groups, "fingerprint")


def near_duplicate_groups(documents: DataFrame, size: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of its group.

    Texts are lower-cased (A to Z); shingles have ``size`` words. Documents whose fingerprints
    differ in ``distance`` bits or fewer (4 at most) are linked, directly or through others.
    Texts without words share fingerprint zero. Rows with a repeated or null doc_id are linked
    like others; a null doc_id counts as the largest, and only a group of such rows has a null
    component_id. Other columns are ignored.
    """
    return _grouped(documents, size, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("component_id") != LAST, F.col("component_id")).alias("component_id"),
    )


def keep_one_of_each_group(documents: DataFrame, size: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest doc_id.

    Texts without words are a group of their own. Repeated rows with that doc_id all stay, as do
    rows without a doc_id.
    """
    others = _grouped(documents, size, distance).where("doc_id <> component_id").select(F.col("doc_id").alias("_doc"), F.col("tag").alias("_tag")).distinct()
    return documents.join(others, (F.col("doc_id") == F.col("_doc")) & (F.hash("text") == F.col("_tag")), "left_anti")
