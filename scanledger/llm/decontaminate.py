"""Find and remove benchmark text in training documents.

The benchmark's word windows go to every task as a sorted hash set, so the documents are read
once and never shuffled. A document window whose hash is in the set is compared word by word
before it counts. A benchmark of more than ``BLOCK_BYTES`` is taken in blocks, one pass over the
documents each, so what is sent to the tasks never exceeds that size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanledger.llm.arrays import covered, find_words, rolling_hashes, same_bytes, slices, utf8, word_hashes
from scanledger.llm.storage import materialize
from scanledger.llm.substring_dedup import flat_runs

BLOCK_BYTES = 4 << 20
HITS = "n_words bigint, n_hit bigint, starts array<int>, lengths array<int>, items array<string>"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Words are runs of digits, lower-case letters and everything beyond ASCII.
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True
_FILTER_BITS = 20


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = utf8(column)
    data = _LOWER[data]
    starts, ends, first = find_words(data, offsets, _WORD)
    return data, starts, ends, first, word_hashes(data, starts, ends)


@dataclass
class Windows:
    """The distinct windows of one length, sorted by hash, and the items that have each."""

    length: int
    hashes: np.ndarray
    at: np.ndarray  # first word of one occurrence
    item_offsets: np.ndarray
    items: np.ndarray
    seen: np.ndarray  # which leading bits of a hash occur at all


@dataclass
class Benchmark:
    """A block of benchmark items, ready to be looked up."""

    names: list[str]
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    windows: list[Windows]

    @classmethod
    def of(cls, rows: list[tuple[str, str]], width: int) -> Benchmark:
        names = sorted({name for name, _ in rows})
        number = {name: i for i, name in enumerate(names)}
        data, starts, ends, first, hashes = _words(pa.array([text for _, text in rows], pa.string()))
        lengths = np.minimum(np.diff(first), width)
        item = np.array([number[name] for name, _ in rows], np.int64)
        windows = []
        for length in np.unique(lengths[lengths > 0]):
            rolled = rolling_hashes(hashes, int(length))
            own = np.flatnonzero(lengths == length)
            at = np.concatenate([np.arange(first[i], first[i + 1] - length + 1) for i in own])
            owner = np.repeat(item[own], first[own + 1] - first[own] - length + 1)
            order = np.lexsort((owner, rolled[at]))
            at, owner, key = at[order], owner[order], rolled[at[order]]
            new = np.diff(key, prepend=~key[:1]) != 0
            fresh = new | (np.diff(owner, prepend=-1) != 0)
            at, owner, key, new = at[fresh], owner[fresh], key[fresh], new[fresh]
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[key >> np.uint64(64 - _FILTER_BITS)] = True
            cut = np.flatnonzero(new)
            windows.append(Windows(int(length), key[cut], at[cut], np.append(cut, len(key)), owner, seen))
        return cls(names, data, starts, ends, windows)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length, row and item of every verified occurrence of a window, by item."""
        found = [(np.zeros(0, np.int64),) * 4]
        for w in self.windows:
            rolled = rolling_hashes(hashes, w.length)
            at = np.flatnonzero(w.seen[rolled >> np.uint64(64 - _FILTER_BITS)] & (row[: len(rolled)] == row[len(row) - len(rolled) :]))
            which = np.minimum(np.searchsorted(w.hashes, rolled[at]), len(w.hashes) - 1)
            same = w.hashes[which] == rolled[at]
            at, which = at[same], which[same]
            for k in range(w.length):
                a, b = at + k, w.at[which] + k
                n = ends[a] - starts[a]
                same = n == self.ends[b] - self.starts[b]
                same[same] = same_bytes(data, starts[a[same]], self.data, self.starts[b[same]], n[same])
                at, which = at[same], which[same]
            count = w.item_offsets[which + 1] - w.item_offsets[which]
            item = np.arange(count.sum()) + np.repeat(w.item_offsets[which] - np.cumsum(count) + count, count)
            at = np.repeat(at, count)
            found.append((at, np.full(len(at), w.length), row[at], w.items[item]))
        return tuple(np.concatenate([f[i] for f in found]) for i in range(4))


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def _scan(benchmark: Benchmark, keep: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = pa.array(benchmark.names, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, starts, ends, first, hashes = _words(part.column("text"))
                row = np.repeat(np.arange(part.num_rows), np.diff(first))
                at, length, owner, item = benchmark.find(data, starts, ends, hashes, row)
                # What earlier blocks of the benchmark have hit stays hit.
                rows, begin, count = flat_runs(part)
                begin = begin + first[rows]
                hit = covered(np.append(at, begin), np.append(at + length, begin + count), len(starts))
                change = np.flatnonzero(hit & ~(np.append(False, hit[:-1]) & (np.diff(row, prepend=-1) == 0)))
                stop = np.flatnonzero(hit & ~(np.append(hit[1:], False) & (np.diff(row, append=-1) == 0))) + 1
                runs = np.searchsorted(change, first)
                pairs = np.unique(owner * max(len(names), 1) + item)
                owner, item = np.divmod(pairs, max(len(names), 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.StructArray.from_arrays([part.column("document").field(c) for c in keep], keep),
                        pa.array(np.diff(first)),
                        pa.array(np.diff(np.append(0, np.cumsum(hit))[first])),
                        _lists(runs, pa.array((change - first[row[change]]).astype(np.int32))),
                        _lists(runs, pa.array((stop - change).astype(np.int32))),
                        _lists(np.searchsorted(owner, np.arange(part.num_rows + 1)), names.take(pa.array(item))),
                    ],
                    ["document", "n_words", "n_hit", "starts", "lengths", "items"],
                )

    return run


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, width: int = 10, keep: list[str] | None = None) -> DataFrame:
    """Every document with the words that occur in a benchmark window.

    Texts are lower-cased (A to Z) and cut into words of digits, letters and characters beyond
    ASCII. A window is ``width`` consecutive words of a benchmark item, or the whole item if it
    is shorter. The result has the row as struct ``document`` (only the columns ``keep``, if
    given), ``n_words``, ``n_hit`` (words inside any occurrence), their runs ``starts`` and
    ``lengths`` (counted in words), and ``items``, the ids of the items found, sorted as text. A
    null text has no words; an item without an id is listed as an empty string; repeated items
    count once.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    keep = documents.columns if keep is None else keep
    found = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"))
    found = found.withColumns({"starts": F.lit(None).cast("array<int>"), "lengths": F.lit(None).cast("array<int>"), "earlier": F.array().cast("array<string>")})
    for block in range(blocks):
        last = block == blocks - 1
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).collect()
        columns = keep if last else documents.columns
        # The earlier items ride along in the document, as Python only adds those of its block.
        carried = found.select(F.struct("document.*", F.col("earlier").alias("_earlier")).alias("document"), F.col("document.text").alias("text"), "starts", "lengths")
        inner = T.StructType([carried.schema["document"].dataType[c] for c in [*columns, "_earlier"]])
        schema = T.StructType([T.StructField("document", inner), *T.StructType.fromDDL(HITS)])
        hits = carried.mapInArrow(_scan(Benchmark.of([tuple(r) for r in rows], width), [*columns, "_earlier"]), schema)
        found = hits.select(
            F.struct(*(F.col(f"document.`{c}`") for c in columns)).alias("document"), "n_words", "n_hit", "starts", "lengths",
            F.array_sort(F.array_union("document._earlier", "items")).alias("earlier"),
        )
        if not last:
            found = materialize(found, "benchmark_hits")
    return found.withColumnRenamed("earlier", "items")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents without any benchmark window, with their own columns."""
    return find_benchmark_text(documents, benchmark, width).where("n_hit = 0").select("document.*")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: how many words and items were hit, and a digest of the items' ids."""
    return find_benchmark_text(documents, benchmark, keep=["doc_id"]).select(
        "document.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
