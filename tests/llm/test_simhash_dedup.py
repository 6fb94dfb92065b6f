import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from scanledger.llm import simhash_dedup
from scanledger.llm.golay import fuzzy_keys

WORD = re.compile("[^\x20\x09-\x0d]+")


def fingerprint(text, size=4):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[k : k + size]) for k in range(max(len(w) - size + 1, 1))] if w else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(rows, distance=4):
    """Smallest doc_id reachable from every row, by comparing all pairs."""
    prints = [fingerprint(t) for _, t in rows]
    ids = [float("inf") if i is None else i for i, _ in rows]
    best, changed = list(ids), True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            least = min(best[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= distance)
            changed |= least < best[i]
            best[i] = least
    return [(i, f"{p:016x}", None if b == float("inf") else b) for (i, _), p, b in zip(rows, prints, best)]


def test_close_fingerprints_share_a_key():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            b[i] ^= np.uint64(1 << int(bit))
    keys = [set(zip(*(x.tolist() for x in fuzzy_keys(v)))) for v in (a, b)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(a)))


def made_up_rows():
    rng = random.Random(3)
    rows = []
    for g in range(25):
        base = [f"{g}w{rng.randrange(60)}" for _ in range(rng.choice([3, 5, 80, 300]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "Changed"
            rows.append((len(rows), rng.choice([" ", "\n", "  "]).join(copy)))
    n = len(rows)
    rows += [(n, None), (n + 1, ""), (n + 2, " \t"), (None, rows[0][1]), (None, "alone here"), (n + 3, "É é A a"), (n + 4, "É é a A"), (n + 4, "É é a A"), (n + 5, "long " * 200_000)]
    rng.shuffle(rows)
    return rows


def test_equals_all_pairs(spark, monkeypatch):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'f' as fingerprint", "0 as first")
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    want = sorted(groups(rows), key=key)
    assert sorted(map(tuple, simhash_dedup.near_duplicate_groups(frame).collect()), key=key) == want
    kept = simhash_dedup.keep_one_of_each_group(frame)
    assert kept.columns == frame.columns
    assert sorted({r.doc_id for r in kept.collect() if r.doc_id is not None}) == sorted({c for i, _, c in want if i is not None and i == c})


def test_shared_doc_ids_do_not_join_groups(spark):
    # Made-up texts: two unrelated ones, each with a near copy of its own fingerprint.
    rng = random.Random(4)
    pairs = []
    while len(pairs) < 2:
        words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
        a, b = " ".join(words), " ".join([*words[:-1], "changed"])
        if 0 < (fingerprint(a) ^ fingerprint(b)).bit_count() <= 4:
            pairs.append((a, b))
    (a, near_a), (b, near_b) = pairs
    for shared in (None, 9):
        frame = spark.createDataFrame([(0, a), (shared, near_a), (1, b), (shared, near_b), (9, "on its own")], "doc_id bigint, text string")
        got = simhash_dedup.near_duplicate_groups(frame).where("doc_id < 9").collect()
        assert {(r.doc_id, r.component_id) for r in got} == {(0, 0), (1, 1)}
        kept = {r.text for r in simhash_dedup.keep_one_of_each_group(frame).where("doc_id IS NOT NULL").collect()}
        assert kept == {a, b, "on its own"}


def test_the_highest_bit_counts_once():
    prints = np.array([0, 2**63 + 1], np.uint64)
    row = {"keys": bytes(16), "prints": prints.tobytes(), "docs": np.array([1, 2]).tobytes()}
    assert sum(b.num_rows for b in simhash_dedup._link(4)(iter([pa.RecordBatch.from_pylist([row])]))) == 1


def test_large_groups_are_connected():
    rng = np.random.default_rng(1)
    prints = np.array([0x123456789ABCDEF ^ (1 << int(rng.integers(60))) ^ (1 << int(rng.integers(60))) for _ in range(500)] + [7, 2**61 + 0xFF00])
    links = list(simhash_dedup._grow(prints, 4))
    a, b = np.concatenate([np.full(len(t), f) for f, t in links]), np.concatenate([t for _, t in links])
    assert len(np.unique(simhash_dedup.components(len(prints), a, b))) == 3
    assert len(b) == len(prints) - 3


def test_empty_table(spark):
    assert simhash_dedup.near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
