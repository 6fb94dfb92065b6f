import os
import random

import pyarrow as pa
import pytest

from scanledger.llm import piece_encoder
from scanledger.llm.piece_encoder import SpacedEncoder, WordEncoder

FILES = {WordEncoder: "word_bpe_49k.json", SpacedEncoder: "byte_bpe_50k.json"}


def read(kind):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], FILES[kind]), encoding="utf-8") as file:
        return file.read()


def odd_texts():
    # Made-up texts: letters, marks and all kinds of white space in any order.
    rng = random.Random(5)
    parts = ["a", "Word", "it's", "don't", ".", ",", "12", "é", "ß", "’", "日本", "<|endoftext|>", " ", "  ", " ", "\n", "\n\n", "\t", "\r\n",
             "\x0b", "\x1c", "\x85", "\u00a0", "\u1680", "\u2003", "\u2028", "\u202f", "\u3000", "!?", "\x00", "\U0001f600"]
    return ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]


@pytest.mark.parametrize("kind", FILES)
@pytest.mark.parametrize("known", [1_000_000, 40])
def test_pieces_give_the_ids_of_whole_texts(monkeypatch, kind, known):
    monkeypatch.setattr(piece_encoder, "KNOWN_PIECES", known)
    encoder = kind(read(kind))
    texts = [None, "", *odd_texts(), "x" * 30_000, " y" * 5000]
    for part in (texts[:50], texts[50:]):
        ids, size = encoder.encode(pa.array(part, pa.string()))
        want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in part]
        wrong = [t for t, n, w in zip(part, size, want) if n != len(w)]
        assert not wrong, wrong[:5]
        assert ids.tolist() == [i for w in want for i in w]


def test_words_that_hash_functions_confuse(monkeypatch):
    # Polynomial hashes modulo powers of two can't tell these two words apart.
    bits = [bin(i).count("1") % 2 for i in range(1024)]
    words = ["".join("ab"[b ^ flip] for b in bits) for flip in (0, 1)]
    encoder = WordEncoder(read(WordEncoder))
    ids, size = encoder.encode(pa.array(words))
    assert ids[: size[0]].tolist() == encoder.tokenizer.encode(words[0], add_special_tokens=False).ids
    assert ids[size[0] :].tolist() == encoder.tokenizer.encode(words[1], add_special_tokens=False).ids
