"""Find the best documents for each of many texts by the terms they share.

The index holds a Bloom filter of each document's terms, turned on its side: one row of bits per
filter position, one column per document. The rows of a query's terms say for many documents at
once which may hold each term, and how often at most, which gives an upper bound of every score.
The documents with the highest bounds are scored first. The last score that still ranks among them
then excludes every document whose bound is lower, and all others are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanledger.llm.arrays import find_words, mix, slices, strings, utf8, word_hashes
from scanledger.llm.storage import materialize

# Queries are taken in blocks of so much text, which is what tasks get sent.
BLOCK_BYTES = 1 << 20
# A filter says if a term occurs at least so often; bits per entry and rows set by each.
LEVELS = np.array([1, 2, 3, 5, 9, 17])
ENTRY_BITS, ENTRY_ROWS = 12, 4
_CELLS = 4 << 20
_ROW_BITS = np.uint64(20)

INDEX = "height int, n_docs bigint, n_terms bigint, docs array<bigint>, sizes array<bigint>, bits binary"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TERM = np.zeros(256, bool)
_TERM[48:58] = _TERM[97:123] = _TERM[128:] = True


def find_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all terms without gaps, where each begins, and the first term of each text."""
    data, offsets = utf8(texts)
    data = _LOWER[data]
    starts, ends, first = find_words(data, offsets, _TERM)
    return data[_TERM[data]], np.append(0, np.cumsum(ends - starts)), first


def _positions(entries: np.ndarray, height: int) -> np.ndarray:
    """The filter rows of hashed entries."""
    return np.stack([(mix(entries + np.uint64(i)) & np.uint64(height - 1)).astype(np.int64) for i in range(ENTRY_ROWS)])


def _entries(terms: np.ndarray, level: int) -> np.ndarray:
    return mix(terms * np.uint64(2 * len(LEVELS) + 1) + np.uint64(level))


def _short(hashes: np.ndarray) -> np.ndarray:
    return hashes >> _ROW_BITS


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filters of the documents; those of one size share a matrix, so long ones get longer filters."""
    for batch in batches:
        for whole in slices(batch):
            for part in (whole.slice(i, 1 << int(_ROW_BITS)) for i in range(0, whole.num_rows, 1 << int(_ROW_BITS))):
                data, bounds, first = find_terms(part.column("text"))
                sizes = np.diff(first)
                row = np.repeat(np.arange(part.num_rows, dtype=np.uint64), sizes)
                # Terms that share the rest of their hash are counted together, which can only raise a bound.
                keys = np.sort(row << (np.uint64(64) - _ROW_BITS) | _short(word_hashes(data, bounds[:-1], bounds[1:])))
                cut = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
                times, keys = np.diff(cut, append=len(keys)), keys[cut]
                row, terms = (keys >> (np.uint64(64) - _ROW_BITS)).astype(np.int64), keys & np.uint64((1 << 44) - 1)
                found = [(row[times >= least], _entries(terms[times >= least], i)) for i, least in enumerate(LEVELS)]
                row, entry = (np.concatenate([f[i] for f in found]) for i in range(2))
                count = np.bincount(row, minlength=part.num_rows)
                exponent = np.ceil(np.log2(np.maximum(count * ENTRY_BITS, 64))).astype(np.int64)
                names, out = part.column("doc").to_numpy(), []
                for e in np.unique(exponent[count > 0]).tolist():
                    own = np.flatnonzero((exponent == e) & (count > 0))
                    column = np.full(part.num_rows, -1)
                    column[own] = np.arange(len(own))
                    held = column[row] >= 0
                    bits = np.zeros((1 << e, -(-len(own) // 8) * 8), bool)
                    for at in _positions(entry[held], 1 << e):
                        bits[at, column[row[held]]] = True
                    out.append({
                        "height": 1 << e, "n_docs": len(own), "n_terms": int(sizes[own].sum()), "docs": names[own], "sizes": sizes[own],
                        "bits": np.packbits(bits, axis=1, bitorder="little").tobytes(),
                    })
                yield pa.RecordBatch.from_pylist(out, pa.schema([
                    ("height", pa.int32()), ("n_docs", pa.int64()), ("n_terms", pa.int64()), ("docs", pa.list_(pa.int64())),
                    ("sizes", pa.list_(pa.int64())), ("bits", pa.binary()),
                ]))


def keyed(documents: DataFrame) -> DataFrame:
    """doc_id and text with the key that the index has for them: rows with equal keys are copies."""
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("doc"))


def build_index(documents: DataFrame) -> DataFrame:
    """The stored filters of all documents with a term (``INDEX``); any queries can use them."""
    return materialize(keyed(documents).select("doc", "text").mapInArrow(_sign, INDEX), "term_filters")


class QueryBlock:
    """Some queries and their terms; with weights once document frequencies are known."""

    def __init__(self, texts: list[str | None]):
        data, bounds, first = find_terms(pa.array(texts, pa.string()))
        words = strings(data, bounds, pa.binary()).dictionary_encode()
        self.terms = words.dictionary
        pairs = np.unique(np.repeat(np.arange(len(texts)), np.diff(first)) * max(len(self.terms), 1) + words.indices.to_numpy())
        self.query, self.term = np.divmod(pairs, max(len(self.terms), 1))
        self.size = len(texts)
        data, bounds = utf8(self.terms)
        self.hashes = _short(word_hashes(data, bounds[:-1], bounds[1:])) if len(self.terms) else np.zeros(0, np.uint64)

    def weigh(self, frequencies: dict[int, int], n_docs: int, n_terms: int) -> None:
        self.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequencies.get(i, 0) + 1))) for i in range(len(self.terms))], np.int64)
        self.n_docs, self.n_terms = n_docs, max(n_terms, 1)

    def part(self, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds to the score of documents with ``sizes`` terms."""
        return 1_000_000_000 * times // (1000 * times + 20 * (50 + 50 * sizes * self.n_docs // self.n_terms))

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, term and number of times for every query term in each text; terms of each text."""
        data, bounds, first = find_terms(texts)
        found = pc.index_in(strings(data, bounds, pa.binary()), value_set=self.terms).fill_null(-1).to_numpy()
        row = np.repeat(np.arange(len(texts)), np.diff(first))
        pairs, times = np.unique(row[found >= 0] * max(len(self.terms), 1) + found[found >= 0], return_counts=True)
        return *np.divmod(pairs, max(len(self.terms), 1)), times, np.diff(first)

    def bounds(self, height: int, sizes: np.ndarray, bits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Upper bounds of all scores, for a few documents at a time: the first one, and a row per query."""
        rows = [_positions(_entries(self.hashes, i), height) for i in range(len(LEVELS))]
        # The most a term can add that occurs up to just before the next level.
        most = [self.part(np.int64(nxt - 1), sizes) for nxt in LEVELS[1:]] + [np.full(len(sizes), 1_000_000)]
        steps = np.diff(np.array(most), axis=0, prepend=0)
        first = np.searchsorted(self.query, np.arange(self.size))
        asked = np.flatnonzero(np.diff(np.append(first, len(self.query))))
        width = max(1, _CELLS // max(len(self.query), 1) // 8)
        for at in range(0, bits.shape[1], width):
            some, own = bits[:, at : at + width], slice(8 * at, min(8 * (at + width), len(sizes)))
            parts = np.zeros((len(self.terms), own.stop - own.start), np.int64)
            held = np.uint8(255)
            for level, step in zip(rows, steps[:, own]):
                held = np.bitwise_and.reduce([some[r] for r in level]) & held
                parts += np.unpackbits(held, axis=1, count=own.stop - own.start, bitorder="little") * step
            parts *= self.weights[:, None]
            out = np.zeros((self.size, own.stop - own.start), np.int64)
            out[asked] = np.add.reduceat(parts[self.term], first[asked], axis=0)
            yield own.start, out


def _frequencies(block: QueryBlock) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(block.terms), np.int64)
        for batch in batches:
            for part in slices(batch):
                count += np.bincount(block.occurrences(part.column("text"))[1], minlength=len(count))
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(count[held])], ["term", "docs"])

    return run


def _bounded(block: QueryBlock, top: int, least: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents to score: the task's ``top`` bounds of each query, or all of ``least`` and more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                docs, sizes = (batch.column(c)[i].values.to_numpy() for c in ("docs", "sizes"))
                height = batch.column("height")[i].as_py()
                bits = np.frombuffer(batch.column("bits")[i].as_buffer(), np.uint8).reshape(height, -1)
                for first, bound in block.bounds(height, sizes, bits):
                    query, at = np.nonzero(bound >= (1 if least is None else least[:, None]))
                    found = np.stack([query, docs[first + at], bound[query, at]])
                    if least is not None:
                        yield _pairs(found)
                        continue
                    best = np.concatenate([best, found], axis=1)
                    best = best[:, np.lexsort((-best[2], best[0]))]
                    place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                    best = best[:, place < top]
        yield _pairs(best)

    return run


def _pairs(found: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query", "doc", "bound"])


def _score(block: QueryBlock) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    by_term = np.argsort(block.term, kind="stable")
    queries, first = block.query[by_term], np.searchsorted(block.term[by_term], np.arange(len(block.terms) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, _CELLS // block.size)
        for batch in batches:
            for whole in slices(batch):
                for part in (whole.slice(i, rows) for i in range(0, whole.num_rows, rows)):
                    row, term, times, sizes = block.occurrences(part.column("text"))
                    value = block.weights[term] * block.part(times, sizes[row])
                    count = first[term + 1] - first[term]
                    query = queries[np.arange(count.sum()) + np.repeat(first[term] - np.cumsum(count) + count, count)]
                    # Sums stay far below 2**53, so they are exact.
                    score = np.bincount(np.repeat(row, count) * block.size + query, np.repeat(value, count), part.num_rows * block.size)
                    asked = part.column("queries")
                    at = np.repeat(np.arange(part.num_rows), asked.value_lengths().to_numpy())
                    query = asked.flatten().to_numpy()
                    score = score[at * block.size + query].astype(np.int64)
                    kept = np.flatnonzero(score > 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query[kept]), part.column("doc_id").take(pa.array(at[kept])), pa.array(score[kept])], ["query", "doc_id", "score"]
                    )

    return run


def _scored(documents: DataFrame, pairs: DataFrame, block: QueryBlock) -> DataFrame:
    asked = pairs.groupBy("doc").agg(F.collect_set("query").alias("queries"))
    return keyed(documents).join(asked, "doc").select("doc_id", "text", "queries").mapInArrow(_score(block), "query bigint, doc_id bigint, score bigint")


def _best(scores: DataFrame, top: int, *order: object) -> DataFrame:
    return scores.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= top)


def _search_block(documents: DataFrame, index: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    block = QueryBlock(texts)
    counts = documents.select("text").mapInArrow(_frequencies(block), "term bigint, docs bigint").groupBy("term").agg(F.sum("docs")).collect()
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    block.weigh({r[0]: r[1] for r in counts}, n_docs or 0, n_terms or 0)
    pairs = "query bigint, doc bigint, bound bigint"
    # Bounds are not exact: some more documents than wanted give a last score that excludes far more.
    highest = _best(index.mapInArrow(_bounded(block, 4 * top, None), pairs), 4 * top, F.desc("bound"))
    last = _best(_scored(documents, highest, block), top, F.desc("score")).where(F.col("rank") == top).select("query", "score").collect()
    least = np.ones(len(texts), np.int64)
    for query, score in last:
        least[query] = score
    open_pairs = index.mapInArrow(_bounded(block, top, least), pairs)
    return _best(_scored(documents, open_pairs, block), top, F.desc("score"), F.asc_nulls_last("doc_id"))


def search(documents: DataFrame, items: DataFrame, top: int = 50, index: DataFrame | None = None) -> DataFrame:
    """The ``top`` documents for the text of each item: item_id, rank (from 1), doc_id and score.

    Terms are runs of digits, letters and characters beyond ASCII, with A to Z lower-cased. A term
    weighs the more the fewer documents hold it, and counts more the more often a document repeats it
    and the shorter the document is. Only scores above 0 count; equal scores rank by doc_id, null
    last. A null text has no terms. Repeated rows rank each for itself, among the items too; other
    columns are ignored. ``index`` is that of :func:`build_index` for the same documents.
    """
    index = build_index(documents) if index is None else index
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = []
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).select("item_id", "text").collect()
        names = items.sparkSession.createDataFrame([(n, r.item_id) for n, r in enumerate(rows)], f"query bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = _search_block(documents, index, [r.text for r in rows], top)
        found.append(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)
