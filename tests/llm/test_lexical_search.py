import math
import random
import re
from collections import Counter

import pytest

from scanledger.llm import lexical_search
from scanledger.llm.lexical_search import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, items, top):
    """Every document scored for every item."""
    terms = lambda t: TERM.findall((t or "").translate(LOWER))
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 50 + 50 * c.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out += [(item, rank, None if no_id else i, -score) for rank, (score, no_id, i) in enumerate(sorted(scores)[:top], 1)]
    return Counter(out)


def tables():
    # Made-up texts with common and rare words, copies, repeated rows, nulls and one long text.
    rng = random.Random(11)
    words = [f"W{int(rng.paretovariate(0.6))}" if i % 9 else "É" * rng.randrange(1, 9) for i in range(5000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300])))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(60)] + [(7, docs[7][1]), (None, docs[7][1]), (None, "w1 w2"), (2000, None), (2001, ""), (2002, "-- ?!")]
    docs.append((2003, " ".join(rng.choices(words, k=60_000)) + " w5" * 3000))
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(30)] + [(3, docs[7][1][:500]), (3, "w1"), (40, None), (None, "w2 w2 w3"), (41, "unheard of")]
    return docs, items


@pytest.mark.parametrize("top, block_bytes", [(5, 1 << 20), (50, 2000)])
def test_equals_brute_force(spark, monkeypatch, top, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    docs, items = tables()
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as doc", "2 as query").repartition(4)
    found = search(frame, spark.createDataFrame(items, "item_id bigint, text string"), top).collect()
    assert Counter(map(tuple, found)) == brute_force(docs, items, top)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{c} bigint, text string") for c in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert search(docs, some).count() == 0
    assert search(some.withColumnRenamed("item_id", "doc_id"), items).count() == 0
    assert search(docs, items).count() == 0
