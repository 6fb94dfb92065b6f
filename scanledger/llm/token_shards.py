"""Encode documents as token ids and keep them in compact, searchable shard files.

Documents are dealt out by ranges of doc_id. Each task writes one compressed Parquet file whose
rows are shards: the ids of up to ``SHARD_TOKENS`` tokens as a wavelet matrix, with the doc_id
and token count of every document. Spark commits the files, so a lost executor leaves no half
written shard, and any store that Spark can write to will do.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanledger.llm.arrays import slices
from scanledger.llm.piece_encoder import WordEncoder
from scanledger.llm.storage import materialize, shuffle_partitions
from scanledger.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 24
SHARDS = "shard bigint, n_tokens bigint, docs array<bigint>, counts array<int>, planes array<binary>"


def _shard(number: int, docs: list[np.ndarray], counts: list[np.ndarray], ids: list[np.ndarray], bits: int) -> pa.RecordBatch:
    tokens = np.concatenate(ids)
    matrix = WaveletMatrix.build(tokens, bits)
    row = [[number], [len(tokens)], [np.concatenate(docs)], [np.concatenate(counts).astype(np.int32)], [[p.tobytes() for p in matrix.planes]]]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds)], ["shard", "n_tokens", "docs", "counts", "planes"])


def _write(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer)
        number = TaskContext.get().partitionId() << 32
        docs, counts, tokens, held = [], [], [], 0
        bits = max(encoder.bits, end_id.bit_length())
        kind = np.uint16 if bits <= 16 else np.uint32
        for batch in batches:
            for part in slices(batch, limit=2 << 20):
                ids, size = encoder.encode(part.column("text"))
                ids = np.insert(ids.astype(kind), np.cumsum(size), kind(end_id))
                docs.append(part.column("doc").to_numpy())
                counts.append(size + 1)
                tokens.append(ids)
                held += len(ids)
                if held >= SHARD_TOKENS:
                    yield _shard(number, docs, counts, tokens, bits)
                    number, docs, counts, tokens, held = number + 1, [], [], [], 0
        if docs:
            yield _shard(number, docs, counts, tokens, bits)

    return run


def write_shards(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode all documents in ascending doc_id order into shard files and return their table.

    ``tokenizer`` is the JSON text of a tokenizer file that drops white space; ``end_id`` follows
    each document. A null text has only the end id. A null doc_id comes last and is kept as the
    largest bigint. Repeated rows are all kept; other columns are ignored.
    """
    docs = documents.select(F.coalesce("doc_id", F.lit(2**63 - 1)).cast("bigint").alias("doc"), "text", F.xxhash64("text").alias("tie"))
    ranges = docs.repartitionByRange(shuffle_partitions(documents), "doc", "tie").sortWithinPartitions("doc", "tie")
    return materialize(ranges.select("doc", "text").mapInArrow(_write(tokenizer, end_id), SHARDS), "token_shards")


def open_shards(spark: SparkSession, path: str) -> Iterator[tuple[np.ndarray, np.ndarray, WaveletMatrix]]:
    """Doc_ids, token counts and token matrix of every shard of one file, for lookups."""
    for row in spark.read.parquet(path).orderBy("shard").toLocalIterator():
        yield np.array(row.docs), np.array(row.counts), WaveletMatrix(row.n_tokens, [np.frombuffer(p, np.uint8) for p in row.planes])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            docs, counts = (batch.column(c)[i].values.to_numpy() for c in ("docs", "counts"))
            planes = [np.frombuffer(p.as_buffer(), np.uint8) for p in batch.column("planes")[i].values]
            ids = WaveletMatrix(batch.column("n_tokens")[i].as_py(), planes).tokens().astype("<u4", copy=False)
            ends = np.cumsum(counts, dtype=np.int64)
            starts = ends - counts
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            columns = [np.full(len(docs), batch.column("shard")[i].as_py()), docs, starts, counts.astype(np.int64), np.array(sums, np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_summary(shards: DataFrame) -> DataFrame:
    """Read every token back: per document its first token's place in the whole corpus, its
    number of tokens and a checksum of its ids as little-endian 32-bit integers."""
    # One row per shard: a running total over them is small.
    before = shards.select("shard", (F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")).alias("before"))
    found = shards.mapInArrow(_read, "shard bigint, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(before, "shard").select(
        F.when(F.col("doc_id") < 2**63 - 1, F.col("doc_id")).alias("doc_id"), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def encode_and_verify(documents: DataFrame, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the shards and summarise what they hold. The tokenizer defaults to the lower-case
    word tokenizer in the folder that TOKENIZER_DIR names."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return read_summary(write_shards(documents, file.read(), end_id))
