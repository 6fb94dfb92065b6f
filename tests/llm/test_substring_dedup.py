import re

import numpy as np
import pytest

from scanledger.llm.arrays import word_hashes
from scanledger.llm.substring_dedup import remove_repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_force(rows, width):
    """Kept text per row, comparing the words of every window."""
    words = [(float("inf") if i is None else i, WORD.findall(t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - width + 1):
            g = tuple(w[k : k + width])
            first[g] = min(first.get(g, float("inf")), i)
    out = []
    for i, w in words:
        gone = {j for k in range(len(w) - width + 1) if first[tuple(w[k : k + width])] < i for j in range(k, k + width)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def rows_with_repeats():
    # Made-up texts: shared passages, copies, odd white space and empty rows.
    a = " ".join(f"w{i}" for i in range(40))
    shared = " ".join(f"s{i % 7}" for i in range(20))
    return [
        (5, a), (3, a), (9, a + " tail"), (1, "x y\tz\n" + shared), (2, shared + "\x0b end"), (7, "é " * 15), (8, "é  " * 16),
        (4, None), (6, ""), (10, " \n "), (None, shared), (11, a), (11, a), (12, "one"), (12, shared), (13, "v" * 200_000 + " " + shared),
    ]


@pytest.mark.parametrize("width", [1, 3, 13])
def test_equals_brute_force(spark, width):
    rows = rows_with_repeats()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'a' as kept", "1 as doc", "2 as starts")
    got = remove_repeated_passages(docs, width).collect()
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    want = sorted([(i, *b) for (i, _), b in zip(rows, brute_force(rows, width))], key=key)
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.kept) for r in got], key=key) == want
    for r in got:
        assert sum(s.end - s.start for s in r.spans) == r.n_removed
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_rows_without_id_stay_apart(spark):
    # Made-up texts whose 32-bit hashes clash now and then.
    shared = " ".join(f"s{i}" for i in range(13))
    rows = [(1, shared)] + [(None, f"{shared} {i}" if i % 2 else " ".join(f"{i}w{k}" for k in range(13))) for i in range(60_000)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).groupBy("n_removed").count().collect()
    assert sorted(map(tuple, got)) == [(0, 30_001), (13, 30_000)]


def test_words_with_alternating_letters_differ():
    # Two words of 1,024 letters that sums of powers can't tell apart.
    bits = np.array([bin(i).count("1") % 2 for i in range(1024)], np.uint8)
    hashes = word_hashes(np.concatenate([97 + bits, 98 - bits]), np.array([0, 1024]), np.array([1024, 2048]))
    assert hashes[0] != hashes[1]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
