"""Recover the turns of plain-text chat transcripts and write them in one canonical form.

A hidden Markov model reads a transcript line by line. Its states are the role that speaks and
whether the line begins a turn; what it sees of a line is its speaker marker, if any, whether it
asks a question, and its length. Viterbi decoding then also places lines without a marker.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.llm.storage import materialize

ROLES = ["system", "user", "assistant"]
# Words that name a speaker.
SPEAKERS = {
    "system": "system instructions context",
    "user": "user human question q customer client me",
    "assistant": "assistant ai bot answer a agent model",
}
_CLASS = {word: i for i, role in enumerate(ROLES) for word in SPEAKERS[role].split()}
_MARKER = re.compile(r"\s*[\[<(*#|]*\s*(\w[\w-]{0,30})\s*[\])*|]*\s*[:>]\s*")
OTHER, NONE = 3, 4
SYMBOLS = 5 * 2 * 2


def observe(line: str) -> tuple[int, int]:
    """The symbol of a line, and where its text begins behind a known marker."""
    found = _MARKER.match(line)
    marker = NONE if found is None else _CLASS.get(found[1].lower(), OTHER)
    return marker * 4 + line.rstrip().endswith("?") * 2 + (len(line) > 80), found.end() if found and marker < OTHER else 0


class Model:
    """Log chances of the 6 states (role * 2, plus 1 inside a turn)."""

    def __init__(self) -> None:
        marker = np.full((6, 5), 0.002)
        for role in range(3):
            marker[2 * role, :OTHER] = 1e-4
            marker[2 * role, [role, OTHER, NONE]] = [0.87, 0.05, 0.08]
            marker[2 * role + 1, [OTHER, NONE]] = [0.01, 0.98]
        asks = np.array([0.1, 0.1, 0.4, 0.2, 0.1, 0.1])
        look = np.stack([1 - asks, asks], axis=1).repeat(2, axis=1) / 2
        move = np.full((6, 6), 1e-6)
        # Who speaks after each role: mostly the other side, but any role may begin a turn at any time.
        following = np.array([[0.15, 0.425, 0.425], [0.05, 0.15, 0.8], [0.05, 0.8, 0.15]])
        for role in range(3):
            for state, stay in ((2 * role, 0.5), (2 * role + 1, 0.7)):
                move[state, 2 * role + 1] = stay
                move[state, ::2] = (1 - stay) * following[role]
        self.first = [x / x.sum(axis=1, keepdims=True) for x in (marker, look, move)]
        self._set(*self.first)
        self.start = np.log([0.2, 1e-4, 0.6, 1e-4, 0.2, 1e-4])

    def _set(self, marker: np.ndarray, look: np.ndarray, move: np.ndarray) -> None:
        self.emit = np.log((marker[:, :, None] * look[:, None]).reshape(6, SYMBOLS))
        self.move = np.log(move)

    def adapt(self, emit: np.ndarray, move: np.ndarray) -> None:
        """Take the chances from counted symbols and moves of each state.

        A fifth of the first chances always stays, so that no corpus makes the model forget turns
        that it lacks, like two in a row by one speaker.
        """
        emit = emit.reshape(6, 5, 4)
        counts = [c + 20 * f for c, f in zip((emit.sum(axis=2), emit.sum(axis=1), move), self.first)]
        self._set(*(0.8 * c / c.sum(axis=1, keepdims=True) + 0.2 * f for c, f in zip(counts, self.first)))

    def decode(self, symbols: list[int]) -> list[int]:
        """The most likely state of every line."""
        score, back = self.start + self.emit[:, symbols[0]], []
        for symbol in symbols[1:]:
            ways = score[:, None] + self.move
            back.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + self.emit[:, symbol]
        path = [int(score.argmax())]
        for best in reversed(back):
            path.append(int(best[path[-1]]))
        return path[::-1]


def _lines(text: str | None) -> list[str]:
    return [line for line in (text or "").split("\n") if line.strip()]


def parse(model: Model, text: str | None) -> list[dict[str, str]]:
    """The turns of one transcript."""
    lines, turns = _lines(text), []
    seen = [observe(line) for line in lines]
    for state, line, (_, begin) in zip(model.decode([s for s, _ in seen]) if seen else [], lines, seen):
        role = ROLES[state // 2]
        if turns and state % 2 and turns[-1]["role"] == role:
            turns[-1]["text"] += "\n" + line.strip()
        else:
            turns.append({"role": role, "text": line[begin:].strip()})
    return turns


def render(turns: list[dict[str, str]]) -> str:
    return "".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in turns)


def _parse(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [parse(model, text) for text in batch.column("transcript").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(turns, kind), pa.array([render(t) for t in turns], pa.string())], ["id", "turns", "chat"])

    return run


def _symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = [bytes(observe(line)[0] for line in _lines(text)) for text in batch.column("transcript").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([s for s in seen if s], pa.binary())], ["symbols"])


def _count(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each state: how often it shows each symbol, then how often each state follows it.
        table = np.zeros((6, SYMBOLS + 6), np.int64)
        for batch in batches:
            for symbols, n in zip(batch.column("symbols").to_pylist(), batch.column("n").to_pylist()):
                path = np.array(model.decode(list(symbols)))
                np.add.at(table, (path, np.frombuffer(symbols, np.uint8)), n)
                np.add.at(table, (path[:-1], SYMBOLS + path[1:]), n)
        cells = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(table.ravel()[cells])], ["cell", "n"])

    return run


def learn(transcripts: DataFrame, rounds: int = 3) -> Model:
    """A model adapted to all transcripts, which have no labels, by decoding and counting in turns.

    Transcripts whose lines look alike are decoded once. Only the counts come to the driver.
    """
    model = Model()
    alike = transcripts.select("transcript").mapInArrow(_symbols, "symbols binary").groupBy("symbols").agg(F.count("*").alias("n"))
    alike = materialize(alike, "chat_lines")
    for _ in range(rounds):
        table = np.zeros(6 * (SYMBOLS + 6))
        for cell, n in alike.mapInArrow(_count(model), "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect():
            table[cell] = n
        emit, move = np.split(table.reshape(6, -1), [SYMBOLS], axis=1)
        model.adapt(emit, move)
    return model


def format_chats(transcripts: DataFrame) -> DataFrame:
    """id, turns (role and text) and chat, the canonical form, of every ``transcript``.

    A null or blank transcript has no turns. Repeated rows and ids are parsed one by one, and
    other columns are ignored.
    """
    return transcripts.selectExpr("CAST(id AS string) AS id", "transcript").mapInArrow(_parse(learn(transcripts)), "id string, turns array<struct<role:string,text:string>>, chat string")
