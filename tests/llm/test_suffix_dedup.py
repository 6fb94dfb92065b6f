import random

import pytest

from scanledger.llm.suffix_dedup import remove_repeated_bytes


def brute_force(rows, length):
    data = [(float("inf") if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, b in data:
        for k in range(len(b) - length + 1):
            s = b[k : k + length]
            first[s] = min(first.get(s, (float("inf"), 0)), (i, k))
    out = []
    for i, b in data:
        gone = {j for k in range(len(b) - length + 1) if first[b[k : k + length]] < (i, k) for j in range(k, k + length)}
        out.append((len(b), len(gone), bytes(x for j, x in enumerate(b) if j not in gone)))
    return out


@pytest.mark.parametrize("length", [65, 100])
def test_equals_brute_force(spark, length):
    # Made-up texts: passages around the length, at all alignments, runs of one character, copies.
    rng = random.Random(length)
    word = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [word(n) for n in (length - 1, length, length + 1, 3 * length)] + ["x" * 300]
    rows = [(i, word(rng.randrange(80)) + rng.choice(passages) + word(rng.randrange(9)) + rng.choice(passages)[5:]) for i in rng.sample(range(500), 120)]
    rows += [(500, None), (501, ""), (None, passages[3]), (502, rows[0][1]), (503, rows[1][1]), (503, rows[1][1]), (504, "y" * 200), (504, passages[3])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'a' as kept", "1 as tag", "2 as starts")
    got = remove_repeated_bytes(docs, length).collect()
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    want = sorted([(i, *b) for (i, _), b in zip(rows, brute_force(rows, length))], key=key)
    assert sorted([(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got], key=key) == want
    for r in got:
        assert sum(s.end - s.start for s in r.spans) == r.n_removed
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
