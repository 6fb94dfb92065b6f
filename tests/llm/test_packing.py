import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from scanledger.llm import packing
from scanledger.llm.packing import best_cuts, pack_documents, packing_report


def cheapest(places, costs, length):
    """Lowest total over all ways to cut, tried one by one."""
    at, total = [0, *places], {0: 0}
    for j, end in enumerate(at[1:]):
        fits = [(total[i], end - i) for i in at if 0 < end - i <= length]
        total[end] = min(t + (0 if n & (n - 1) == 0 else length - n) for t, n in fits) + costs[j] + packing.SEQUENCE
    return total[at[-1]]


@pytest.mark.parametrize("seed", range(40))
def test_cuts_are_the_cheapest(monkeypatch, seed):
    monkeypatch.setattr(packing, "SEQUENCE", seed % 3 * 5)
    rng = random.Random(seed)
    length = rng.choice([8, 16, 30])
    places = np.cumsum([rng.randint(1, length // 2) for _ in range(60)])
    costs = np.array([rng.choice([0, 3, 9]) for _ in places])
    cuts = best_cuts(places, costs, length, True)
    sizes = np.diff(cuts, prepend=0)
    assert cuts[-1] == places[-1] and sizes.max() <= length
    spent = sum(0 if n & (n - 1) == 0 else length - n for n in sizes.tolist()) + costs[np.isin(places, cuts)].sum() + packing.SEQUENCE * len(cuts)
    assert spent == cheapest(places.tolist(), costs.tolist(), length)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def documents(spark):
    # Made-up texts: many short ones, one without any sentence, nulls, ties and repeated rows.
    rng = random.Random(3)
    rows = [(i, ". ".join("w" * rng.randrange(1, 30) + f" {i}" for _ in range(rng.randrange(80)))) for i in range(300)]
    rows += [(500, None), (501, ""), (None, "no id"), (None, None), (7, "again"), (7, "again"), (502, "ab " * 40_000), (503, "\n \n")]
    return rows, spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as start", "'x' as ids").repartition(3)


def test_every_token_lies_in_one_piece(spark, tokenizer):
    rows, frame = documents(spark)
    found = packing_report(frame).collect()
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    used = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end and length > 0
            end += length
        assert end <= 2048
        used += end if end & (end - 1) == 0 else 2048
    tokens = sum(r.length for r in found)
    assert used - tokens < 0.01 * tokens + 3 * 2048
    by_piece = defaultdict(int)
    for r in found:
        by_piece[r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens] += 1
    starts = defaultdict(set)
    for doc_id, start, length, _, size in by_piece:
        starts[doc_id, size].add((start, length))
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        while at < len(ids):
            length = next(n for s, n in starts[doc_id, len(ids)] if s == at and by_piece[doc_id, s, n, zlib.crc32(ids[s : s + n].tobytes()), len(ids)] > 0)
            by_piece[doc_id, at, length, zlib.crc32(ids[at : at + length].tobytes()), len(ids)] -= 1
            at += length
    assert not any(by_piece.values())


def test_padding_and_order(spark, tokenizer):
    rows = [(i, "One two three. " * (i % 5)) for i in range(50)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    found = pack_documents(frame, tokenizer.to_str(), length=24, end_id=9, pad_id=5).orderBy("sequence_id").collect()
    stream = []
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) in (1, 2, 4, 8, 16, 24) and ids[r.n_tokens :] == [5] * (len(ids) - r.n_tokens)
        stream += ids[: r.n_tokens]
    assert stream == [t for _, text in rows for t in (*tokenizer.encode(text).ids, 9)]


def test_empty_table(spark):
    assert packing_report(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
