"""Group the spelling variants of words: each word with the near words that differ in one character.

Comparing all words is out of the question, so words meet by two-letter grams. Each word picks two
of its three rarest grams as pivots that don't overlap. One changed character spoils one pivot at
most, and the other then is among the three rarest grams of the near word too, or the other way
round. It also leaves one side of the intact pivot as it was, so the pivot's place is known from one
end of the word, and the far end is intact as well unless the change lies in it. Words that agree in
this are compared in full.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.llm.storage import materialize

LETTERS = "[A-Za-zÀ-ÿ]"
# Characters at a word's end that a key takes along.
END = 2
# Grams are counted in so many classes, whatever the alphabet.
GRAM_CLASSES = 1 << 16
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(documents: DataFrame, min_length: int = 7) -> DataFrame:
    """Every word of at least ``min_length`` letters and its number ``n`` in all texts.

    Words are whole runs of the letters A to Z and U+00C0 to U+00FF; only A to Z are lower-cased.
    A null text has none.
    """
    runs = documents.select(F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS}{{{min_length},}})"))).alias("run"))
    return runs.groupBy("run").count().groupBy(F.translate("run", _UPPER, _UPPER.lower()).alias("word")).agg(F.sum("count").alias("n"))


def _gram_class(gram: str) -> int:
    return (ord(gram[0]) * 31_337 + ord(gram[1])) % GRAM_CLASSES


class GramCounts(dict):
    """How often each gram occurs, or all grams of its class together."""

    def __init__(self, counts: list[int]):
        super().__init__()
        self.counts = counts

    def __missing__(self, gram: str) -> int:
        self[gram] = count = self.counts[_gram_class(gram)]
        return count


def rarest_grams(word: str, counts: GramCounts) -> list[tuple[int, str, int]]:
    """Count, text and place of the three rarest grams, and up to two more that are like the last of
    them: a changed character can put that many before a gram that both words have."""
    grams = sorted([(counts[a + b], a + b, i) for i, (a, b) in enumerate(zip(word, word[1:]))])
    return grams[:3] + [g for g in grams[3:5] if g[:2] == grams[2][:2]]


def pivots(grams: list[tuple[int, str, int]]) -> tuple[int, int]:
    """Places of the two grams that don't overlap and are rarest together, left one first."""
    none = math.inf, -1
    # The rarest gram so far, the same without the last one, and the best pair.
    one, one_before, pair, last = none, none, (math.inf, -1, -1), -2
    for place, count in sorted([(place, count) for count, _, place in grams]):
        apart = one_before if last == place - 1 else one
        pair = min(pair, (apart[0] + count, apart[1], place))
        one, one_before, last = min(one, (count, place)), one, place
    return pair[1:]


def keys(word: str, counts: GramCounts) -> tuple[set[str], set[str]]:
    """What a word is found by: as the one with the pivots, and as the other one."""
    grams, n = rarest_grams(word, counts), len(word)
    head, tail = word[:END], word[-END:]
    # The change lies behind a gram or before it, and the word's far end is intact, or the change
    # lies in an end of the word, and all the rest is intact.
    picked, others = {f"{word[:-END]} ", f" {word[END:]}"}, set()
    for size in (END - 1, END, END + 1):
        others.add(f"{word[: n - size]} ")
        others.add(f" {word[size:]}")
    for found, places in ((picked, pivots(grams)), (others, [g[2] for g in grams])):
        for place in places:
            found.add(f"{word[: place + 2]}  {tail}")
            found.add(f"{head}   {word[place:]}")
    return picked, others


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter[int] = Counter()
    for batch in batches:
        for word in batch.column("word").to_pylist():
            found.update(_gram_class(word[i : i + 2]) for i in range(len(word) - 1))
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.int64())], ["gram", "n"])


def _index(counts: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_gram = GramCounts(counts)
        for batch in batches:
            row, key, pivot = [], [], []
            for i, word in enumerate(batch.column("word").to_pylist()):
                for found, has_pivots in zip(keys(word, by_gram), (True, False)):
                    key += found
                    row += [i] * len(found)
                    pivot += [has_pivots] * len(found)
            row = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(key, pa.string()), pa.array(pivot, pa.bool_()), batch.column("word").take(row), batch.column("n").take(row)], ["key", "pivot", "word", "n"]
            )

    return run


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced character: ``word``,
    ``near`` and the latter's ``near_n``, in both directions.

    ``words`` has distinct words of at least 5 characters, and their ``n``.
    """
    found = words.mapInArrow(_count_grams, "gram int, n bigint").groupBy("gram").agg(F.sum("n")).collect()
    counts = [0] * GRAM_CLASSES
    for gram, n in found:
        counts[gram] = n
    entries = words.mapInArrow(_index(counts), "key string, pivot boolean, word string, n bigint")
    entries = materialize(entries.withColumn("key", F.xxhash64("key")), "word_grams")
    picked = entries.where("pivot").select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    others = entries.where("NOT pivot").select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    pairs = picked.join(others, (picked.key == others.key) & (F.levenshtein("a", "b", 1) == 1))
    both = F.explode(F.array(*(F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"{y}_n").alias("near_n")) for x, y in ("ab", "ba"))))
    return pairs.select(both.alias("p")).select("p.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the forms lead from each word that has one."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        # Every pass doubles the number of forms followed; each form is far more frequent than the
        # word before, so there are few.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")


def group_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """Each word with the more frequent word it is a variant of.

    ``words`` is as for :func:`near_words`. ``form`` is the near word of largest ``n`` (ties: the first
    in code-point order) if it is at least ``factor`` times as frequent, and null otherwise; ``form_n`` is
    its number. ``root`` follows forms to the last; it is the word itself if it has none. ``n_near``
    counts the near words.
    """
    words = materialize(words, "words")
    best = near_words(words).groupBy("word").agg(F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    is_form = -F.col("best.order") >= factor * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.order")).alias("form_n")
    )
    judged = materialize(judged, "word_forms")
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """:func:`group_variants` for the words of all texts that have ``min_length`` letters and occur
    ``min_count`` times or more. Only ``text`` is read; a null text has no words."""
    return group_variants(count_words(documents, min_length).where(F.col("n") >= min_count))
