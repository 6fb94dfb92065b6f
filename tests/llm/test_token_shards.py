import os
import zlib

import numpy as np
import pytest

from scanledger.llm import token_shards
from scanledger.llm.wavelet import WaveletMatrix


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("n", [0, 1, 511, 512, 5000])
def test_matrix_answers_like_the_sequence(n):
    ids = np.random.default_rng(n).choice([0, 1, 2, 77, 40000, 65535], n).astype(np.uint16)
    matrix = WaveletMatrix.build(ids, 16)
    assert matrix.tokens().tolist() == ids.tolist()
    at = np.arange(0, n, 7)
    assert matrix.access(at).tolist() == ids[at].tolist()
    for token in (0, 2, 77, 40000, 65535, 3, 1 << 20):
        assert matrix.count(token) == (ids == token).sum()
        assert matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()


# Made-up texts with the cases where splitting by words could go wrong.
ODD = [
    "Hello, World. it's we've 'tis rock'n'roll a.b,c...d ,x .y", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>.", "é É. ́x á,b", "a b c\x85d\x1ce",
    "ÀÉ ΣΑΣ İı ß ﬁ", "12,345.67 x2.y3", None, "", "  \n", "日本語。テスト, ok", "x" * 5000 + " end", "a\x00b \x7f", "same same", "same same",
]


@pytest.mark.parametrize("shard_tokens", [1 << 24, 10])
def test_files_hold_what_the_tokenizer_gives(spark, tokenizer, monkeypatch, shard_tokens):
    monkeypatch.setattr(token_shards, "SHARD_TOKENS", shard_tokens)
    rows = [(97 * i % 53, t) for i, t in enumerate(ODD)] + [(60, "same same"), (60, "same same"), (None, "last one")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'s' as shard", "1 as doc")
    got = sorted(map(tuple, token_shards.encode_and_verify(frame).collect()), key=lambda r: r[1])
    start, want = 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want


def test_empty_table(spark):
    assert token_shards.encode_and_verify(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
