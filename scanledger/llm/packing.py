"""Pack documents into token sequences of one length, in the order of the table.

The tokens of a task's documents form one stream, which is cut into sequences. A cut between two
documents is free, one behind a sentence costs little, one inside a sentence costs more, and so does
every token of padding. Dynamic programming over the places where a cut may fall finds the cheapest
cuts: as padding grows evenly with the distance to the cut before, a queue that keeps only the
best earlier cuts in order gives each step's best one at once.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.llm.arrays import NOT_SPACE, slices, utf8
from scanledger.llm.piece_encoder import SpacedEncoder
from scanledger.llm.storage import materialize

SENTENCE_CUT, INNER_CUT = 4, 64
# What a sequence costs besides, so that short ones that need no padding stay rare.
SEQUENCE = 256
PIECE = "doc_id: bigint, start: bigint, length: int, offset: int, doc_tokens: bigint"
SEQUENCES = f"sequence_id bigint, n_tokens int, ids binary, pieces array<struct<{PIECE}>>"
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int, last: bool) -> list[int]:
    """The cheapest places to end sequences of at most ``length`` tokens.

    ``places`` are the token counts at which a cut may fall, ascending and at most ``length`` apart;
    ``costs`` says what each cut costs. A sequence costs its padding up to ``length``, or none if it has
    a power of two. With ``last`` the last place ends a sequence; otherwise the cuts stop at the best
    place less than ``length`` before it.
    """
    at = np.append(0, places)
    index = np.full(int(at[-1]) + 1, -1)
    index[at] = np.arange(len(at))
    # Earlier places that are a power of two away: such a sequence needs no padding.
    exact: dict[int, list[int]] = {}
    power = 1
    while power <= length:
        later = np.flatnonzero(at >= power)
        before = index[at[later] - power]
        for j, i in zip(later[before >= 0].tolist(), before[before >= 0].tolist()):
            exact.setdefault(j, []).append(i)
        power *= 2
    at_, costs_ = at.tolist(), [0, *costs.tolist()]
    total, back = [0] * len(at_), [0] * len(at_)
    # Queue of (place, total - padding saved), the latter ascending.
    queue = deque([(0, 0, 0)])
    for j in range(1, len(at_)):
        here = at_[j]
        while queue[0][0] < here - length:
            queue.popleft()
        _, value, i = queue[0]
        best = value - here + length
        for k in exact.get(j, ()):
            if total[k] < best:
                best, i = total[k], k
        best += costs_[j] + SEQUENCE
        total[j], back[j] = best, i
        value = best + here
        while queue and queue[-1][1] >= value:
            queue.pop()
        queue.append((here, value, j))
    end = len(at_) - 1
    if not last:
        end = min(range(int(np.searchsorted(at, at[-1] - length, "right")), len(at_)), key=total.__getitem__)
    cuts = []
    while end:
        cuts.append(at_[end])
        end = back[end]
    return cuts[::-1]


def _places(encoder: SpacedEncoder, texts: pa.Array, end_id: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids with an end id behind each text, tokens per text, places for cuts and their costs."""
    data, offsets = utf8(texts)
    ids, size, begins = encoder.encode_pieces(data, offsets)
    after = np.append(0, np.cumsum(size))
    doc_ends = after[np.searchsorted(begins, offsets[1:])]
    ids = np.insert(ids, doc_ends, np.uint32(end_id))
    row = np.searchsorted(offsets, begins, "right") - 1
    # A sentence ends before a piece of white space that follows a full stop or breaks the line.
    stops = begins > offsets[row]
    stops[stops] = ~NOT_SPACE[data[begins[stops]]] & _ENDS_SENTENCE[data[begins[stops] - 1]] | (data[begins[stops]] == 10)
    sentences = after[:-1][stops] + row[stops]
    doc_ends = doc_ends + np.arange(1, len(texts) + 1)
    cost = np.full(len(ids) + 1, -1)
    cost[sentences], cost[doc_ends] = SENTENCE_CUT, 0
    places = np.flatnonzero(cost >= 0)
    costs = cost[places]
    # Long stretches without an end of a sentence can be cut anywhere; a few places do.
    gaps = np.diff(places, prepend=0)
    inner = [np.arange(p - g + most, p, most) for p, g in zip(places[gaps > most].tolist(), gaps[gaps > most].tolist())]
    if inner:
        more = np.concatenate(inner)
        order = np.argsort(joined := np.append(places, more), kind="stable")
        places, costs = joined[order], np.append(costs, np.full(len(more), INNER_CUT))[order]
    return ids, np.diff(doc_ends, prepend=0), places, costs


class _Packer:
    """The tokens of one task that no sequence holds yet."""

    def __init__(self, length: int, pad_id: int):
        self.length, self.pad_id = length, pad_id
        self.number = TaskContext.get().partitionId() << 32
        self.ids, self.places, self.costs = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Documents with tokens left: doc_id, tokens already in sequences, all tokens.
        self.docs: deque[list] = deque()

    def add(self, doc_ids: list, sizes: np.ndarray, ids: np.ndarray, places: np.ndarray, costs: np.ndarray) -> None:
        self.places, self.costs = np.append(self.places, places + len(self.ids)), np.append(self.costs, costs)
        self.ids = np.append(self.ids, ids)
        self.docs.extend([d, 0, n] for d, n in zip(doc_ids, sizes.tolist()))

    def take(self, last: bool) -> pa.RecordBatch:
        """The sequences that can be settled, all of them with ``last``."""
        cuts = best_cuts(self.places, self.costs, self.length, last) if len(self.places) else []
        out, begin = [], 0
        for end in cuts:
            out.append(self._sequence(self.ids[begin:end]))
            begin = end
        kept = self.places > begin
        self.ids, self.places, self.costs = self.ids[begin:], self.places[kept] - begin, self.costs[kept]
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("offset", pa.int32()), ("doc_tokens", pa.int64())]))]
        return pa.RecordBatch.from_pylist(out, pa.schema(list(zip(("sequence_id", "n_tokens", "ids", "pieces"), kinds))))

    def _sequence(self, ids: np.ndarray) -> dict:
        pieces, offset = [], 0
        while offset < len(ids):
            doc_id, done, size = self.docs[0]
            n = min(size - done, len(ids) - offset)
            pieces.append({"doc_id": doc_id, "start": done, "length": n, "offset": offset, "doc_tokens": size})
            offset += n
            if done + n == size:
                self.docs.popleft()
            else:
                self.docs[0][1] += n
        padding = 0 if len(ids) & (len(ids) - 1) == 0 else self.length - len(ids)
        self.number += 1
        padded = np.append(ids, np.full(padding, self.pad_id, np.uint32)).astype("<u4")
        return {"sequence_id": self.number - 1, "n_tokens": len(ids), "ids": padded.tobytes(), "pieces": pieces}


def _pack(tokenizer: str, length: int, end_id: int, pad_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = SpacedEncoder.shared(tokenizer), _Packer(length, pad_id)
        for batch in batches:
            for part in slices(batch, limit=4 << 20):
                ids, sizes, places, costs = _places(encoder, part.column("text"), end_id, max(length // 4, 1))
                packer.add(part.column("doc_id").to_pylist(), sizes, ids, places, costs)
                yield packer.take(False)
        yield packer.take(True)

    return run


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, pad_id: int = 1) -> DataFrame:
    """Encode all documents and pack them, one row per sequence of at most ``length`` tokens.

    ``tokenizer`` is the JSON text of a byte-level tokenizer file; ``end_id`` follows each document.
    ``ids`` holds little-endian 32-bit ids, padded with ``pad_id`` to ``length`` unless their number is a
    power of two; ``n_tokens`` counts those before the padding. ``pieces`` says which part of which
    document lies where: ``start`` counts the document's tokens before the piece. Documents keep the
    order of the table and no token is left out. A null text has only the end id; null and repeated
    doc_ids are kept as they are; other columns are ignored. The last sequence of each task may be
    short. The result is stored, so that its numbers stay the same.
    """
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return materialize(docs.mapInArrow(_pack(tokenizer, length, end_id, pad_id), SEQUENCES), "packed_sequences")


def packing_report(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """One row per piece of a document, with a checksum of its ids as stored. The tokenizer defaults
    to the byte-level one in the folder that TOKENIZER_DIR names."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        packed = pack_documents(documents, file.read())
    piece = packed.select("sequence_id", "ids", F.explode("pieces").alias("p"))
    ids = F.substring("ids", F.col("p.offset") * 4 + 1, F.col("p.length") * 4)
    return piece.select(
        "p.doc_id", "p.start", F.col("p.length").cast("bigint").alias("length"), F.crc32(ids).alias("ids_crc32"), "p.doc_tokens",
        "sequence_id", F.col("p.offset").cast("bigint").alias("offset"),
    )
