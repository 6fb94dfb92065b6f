"""Token ids of many texts, found piece by piece with each distinct piece encoded once.

A subclass says where a text may be cut so that the ids of its pieces, one after another, are the
ids of the whole text. Pieces are told apart by their bytes, never by a hash of them.
"""

from __future__ import annotations

import os
import re
import zlib
from typing import TypeVar

import numpy as np
import pyarrow as pa

from scanledger.llm.arrays import find_words, strings, utf8

KNOWN_PIECES = 1_000_000
_KIND = TypeVar("_KIND", bound="PieceEncoder")
_ENCODERS: dict[tuple[type, int], PieceEncoder] = {}


def ranges(at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [at, at + size), one after another."""
    return np.arange(int(size.sum())) + np.repeat(at - np.cumsum(size) + size, size)


class PieceEncoder:
    """Remembers the ids of the pieces seen so far, ``KNOWN_PIECES`` at most."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.bits = max(self.tokenizer.get_vocab().values()).bit_length()
        self._forget()

    @classmethod
    def shared(cls: type[_KIND], tokenizer: str) -> _KIND:
        """One encoder per Python process, so that its pieces serve all of its tasks."""
        key = cls, zlib.crc32(tokenizer.encode())
        if key not in _ENCODERS:
            _ENCODERS[key] = cls(tokenizer)
        return _ENCODERS[key]

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.at, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    # Pieces that can be encoded many at a time, each followed by ``joint``, and told apart afterwards.
    plain: re.Pattern[str]
    joint: str

    def _split(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of joined pieces without those of the joints, and how many each piece has."""
        raise NotImplementedError

    def _learn(self, pieces: list[bytes]) -> None:
        texts = [p.decode() for p in pieces]
        plain = [i for i, t in enumerate(texts) if self.plain.fullmatch(t)]
        joined = ["".join([texts[i] + self.joint for i in plain[at : at + 1000]]) for at in range(0, len(plain), 1000)]
        parts = [np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, np.uint32) for t in joined]
        ids, size = self._split(np.concatenate(parts)) if parts else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        if len(size) != len(plain):
            plain, ids, size = [], ids[:0], size[:0]
        rest = sorted(set(range(len(pieces))).difference(plain))
        others = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch([texts[i] for i in rest], add_special_tokens=False)]
        size = np.append(size, [len(x) for x in others]).astype(np.int64)
        self.known.update(zip([pieces[i] for i in plain + rest], range(len(self.size), len(self.size) + len(pieces))))
        self.at = np.append(self.at, len(self.ids) + np.cumsum(size) - size)
        self.size = np.append(self.size, size)
        self.ids = np.concatenate([self.ids, ids, *others])

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin, in order; what stands before the first cut has no ids."""
        raise NotImplementedError

    def encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, how many each piece has, and where the pieces begin."""
        cuts = self._cuts(data, offsets)
        if not len(cuts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64), cuts
        pieces = strings(data[cuts[0] :], np.append(cuts, len(data)) - cuts[0], pa.binary()).dictionary_encode()
        names = pieces.dictionary.to_pylist()
        if self.dropped:
            names = [p.strip(self.dropped) for p in names]
        new = list({p for p in names if p not in self.known})
        if len(self.known) + len(new) > KNOWN_PIECES and self.known:
            self._forget()
            new = list(set(names))
        if new:
            self._learn(new)
        which = np.array([self.known[p] for p in names], np.int64)[pieces.indices.to_numpy()]
        size = self.size[which]
        return self.ids[ranges(self.at[which], size)], size, cuts

    # Bytes that the tokenizer drops at both ends of a piece.
    dropped = b""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and how many each has."""
        data, offsets = utf8(texts)
        ids, size, cuts = self.encode_pieces(data, offsets)
        return ids, np.diff(np.append(0, np.cumsum(size))[np.searchsorted(cuts, offsets)])


def _before_stops(data: np.ndarray) -> np.ndarray:
    """Where a full stop or comma follows an ASCII letter."""
    letter = np.append(False, (data | 32 >= 97) & (data | 32 <= 122) & (data < 128))[:-1]
    return ((data == 44) | (data == 46)) & letter


class WordEncoder(PieceEncoder):
    """For tokenizers that drop white space, whose tokens never depend on the words around.

    Words end at ASCII white space, and before a full stop or comma that follows an ASCII letter.
    """

    dropped = b" \t\n\v\f\r"
    plain, joint = re.compile(r"[^\W\d_]+"), " "

    def __init__(self, tokenizer: str):
        super().__init__(tokenizer)
        self.ends_word = np.zeros(1 << self.bits, bool)
        self.ends_word[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]] = True

    def _split(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]) + 1, prepend=0)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        begins = _before_stops(data)
        begins[find_words(data, offsets)[0]] = True
        return np.flatnonzero(begins)


class SpacedEncoder(PieceEncoder):
    """For byte-level tokenizers that keep white space and put one space before a word with it.

    A piece is white space and the text up to the next white space. It also ends before a full stop or
    comma that follows an ASCII letter, and around a line break that stands alone.
    """

    plain, joint = re.compile(r" ?\S+"), "\n"

    def __init__(self, tokenizer: str):
        super().__init__(tokenizer)
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]

    def _split(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        joint = ids == self.line_break
        return ids[~joint], np.diff(np.flatnonzero(joint), prepend=-1) - 1

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        if not len(data):
            return np.zeros(0, np.int64)
        starts, ends, _ = find_words(data, offsets)
        ends = ends[ends < len(data)]
        # Other white space (all of 2 or 3 bytes in UTF-8) joins the space behind it, so it stays in one piece with it.
        third = data[np.maximum(ends - 3, 0)]
        joins = ((third >= 0xE1) & (third <= 0xE3)) | ((data[np.maximum(ends - 2, 0)] == 0xC2) & (data[ends - 1] >= 0x80))
        begins = _before_stops(data)
        begins[ends[~joins]] = True
        alone = starts[starts > 1]
        alone = alone[(data[alone - 1] == 10) & begins[alone - 1] & (data[alone] < 128)]
        begins[alone] = True
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(begins)
