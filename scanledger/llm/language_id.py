"""Identify the language of texts by the nearest of several centroids per language.

A text is the vector of its byte trigrams, weighted by TF-IDF and scaled to length one. Each
language's labelled texts are clustered, as one language can have quite different kinds of text;
a new text gets the language of the centroid with the highest cosine. A text farther from it
than nearly all texts it was learned from is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanledger.llm.arrays import slices, utf8

DIMENSIONS = 4096
#: Labelled texts per language that the classifier learns from; the others are not needed.
TEXTS_PER_LANGUAGE = 400
CENTROIDS = 4
UNDETERMINED = "und"
_ROWS = 512

# Letters stay (A to Z in lower case), as does everything beyond ASCII; the rest becomes a space.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Logarithmic counts of hashed trigrams, one row per text."""
    data, offsets = utf8(texts)
    n = len(texts)
    # A space before and after each text marks the ends of its first and last word.
    padded = np.full(len(data) + 2 * n, 32, np.uint8)
    row = np.repeat(np.arange(n), np.diff(offsets))
    padded[np.arange(len(data)) + 2 * row + 1] = _FOLD[data]
    code = padded.astype(np.uint32)
    code = (code[:-2] << np.uint32(16) | code[1:-1] << np.uint32(8) | code[2:]) if len(code) > 2 else code[:0]
    owner = np.repeat(np.arange(n), np.diff(offsets) + 2)[: len(code)]
    inside = owner == np.repeat(np.arange(n), np.diff(offsets) + 2)[2:]
    inside &= (code & np.uint32(0xFFFF)) != 0x2020
    slot = (code * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.bincount(owner[inside] * DIMENSIONS + slot[inside], minlength=n * DIMENSIONS)
    return np.log1p(counts.reshape(n, DIMENSIONS).astype(np.float32))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(c.isalpha() for c in text)


@dataclass
class Centroids:
    languages: list[str]  # of each centroid
    vectors: np.ndarray
    idf: np.ndarray
    farthest: np.ndarray  # cosine that nearly all learned texts reach

    @classmethod
    def learn(cls, languages: list[str], counts: np.ndarray, centroids: int = CENTROIDS) -> Centroids:
        idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        vectors, names, found, farthest = _scaled(counts * idf), np.array(languages), [], []
        for name in sorted(set(languages)):
            own = vectors[names == name]
            # Start from texts that are far from each other, then move to the mean of each cluster.
            centres = own[:1]
            while len(centres) < min(centroids, len(own)):
                centres = np.vstack([centres, own[np.argmin((own @ centres.T).max(axis=1))]])
            for _ in range(10):
                nearest = (own @ centres.T).argmax(axis=1)
                centres = _scaled(np.stack([own[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i] for i in range(len(centres))]))
            reached = (own @ centres.T).max(axis=1)
            found += [(name, c) for c in centres]
            farthest += [np.quantile(reached, 0.01)] * len(centres)
        return cls([n for n, _ in found], np.array([c for _, c in found], np.float32).reshape(-1, DIMENSIONS), idf, np.array(farthest))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine to its nearest centroid, and whether that is too far."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        cosines = _scaled(trigram_counts(texts) * self.idf) @ self.vectors.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64)
        letters = np.array([_has_letter(t) for t in texts.to_pylist()], bool)
        names = [self.languages[i] if letter else UNDETERMINED for i, letter in zip(best, letters)]
        return names, np.where(letters, score, 0.0), ~letters | (score < self.farthest[best])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, limit=2 << 20):
            for at in range(0, part.num_rows, _ROWS):
                yield part.slice(at, _ROWS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        counts = [c.tobytes() for c in trigram_counts(part.column("text"))]
        yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(counts, pa.binary())], ["lang", "counts"])


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, centroids: int = CENTROIDS) -> Centroids:
    """Learn from up to ``texts_per_language`` texts of each ``lang``, chosen by a hash of doc_id.

    Rows without lang or text are left out, and repeated rows count once. The choice is made on
    hashes alone, so only the chosen texts are ever moved.
    """
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(
        F.col("lang").cast("string").alias("lang"), "text", F.struct(F.xxhash64("doc_id"), F.xxhash64("text")).alias("key")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    last = usable.select("lang", "key").withColumn("rank", rank).where(F.col("rank") <= texts_per_language)
    # One row per language, as the model itself has.
    last = F.broadcast(last.groupBy("lang").agg(F.max("key").alias("last")))
    chosen = usable.join(last, "lang").where("key <= last").dropDuplicates(["lang", "key"])
    rows = sorted(map(tuple, chosen.select("lang", "text").mapInArrow(_count, "lang string, counts binary").collect()))
    counts = np.array([np.frombuffer(c, np.float32) for _, c in rows], np.float32).reshape(-1, DIMENSIONS)
    return Centroids.learn([name for name, _ in rows], counts, centroids)


def _predict(model: Centroids) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            names, score, rejected = model.predict(part.column("text"))
            columns = [part.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "rejected"])

    return run


def identify_languages(documents: DataFrame, model: Centroids) -> DataFrame:
    """doc_id, lang_pred, score (cosine, 0 to 1) and rejected (farther than learned texts).

    Only the text is looked at. A text that is null or has no letter gets ``und`` and score 0, as
    does every text if nothing was learned.
    """
    return documents.select("doc_id", "text").mapInArrow(_predict(model), "doc_id bigint, lang_pred string, score double, rejected boolean")


def held_out_report(documents: DataFrame) -> DataFrame:
    """Learn from two thirds of the documents, picked by a checksum of doc_id, and predict all."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = learn_languages(documents.where(~held_out))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
