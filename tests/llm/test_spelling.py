import itertools
import random
from collections import Counter

import pytest

from scanledger.llm.spelling import GramCounts, count_words, group_variants, keys, pivots, rarest_grams, spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def brute_force(words):
    """Every pair of words compared."""
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    forms = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 10 * words[w] else None
    out = []
    for w, form in forms.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.append((w, form, root, words[w], len(near[w]), words[form] if form else None))
    return Counter(out)


def similar_words(seed):
    # Made-up words of few letters, so that many are near, with long runs of one letter.
    rng = random.Random(seed)
    words = {"".join(rng.choices("abé", k=rng.randrange(7, 10))) for _ in range(500)} | {"a" * i for i in range(7, 14)} | {"ab" * 200, "ab" * 200 + "a"}
    return {w: 10 ** rng.randrange(6) for w in sorted(words)}


@pytest.mark.parametrize("seed", range(2))
def test_groups_equal_brute_force(spark, seed):
    words = similar_words(seed)
    found = group_variants(spark.createDataFrame(list(words.items()), "word string, n bigint")).collect()
    assert Counter(map(tuple, found)) == brute_force(words)


def test_near_words_share_a_key():
    rng = random.Random(4)
    for alphabet in ("ab", "abcdefgh"):
        counts = GramCounts([rng.randrange(1, 9) for _ in range(1 << 16)])
        for _ in range(4000):
            a = "".join(rng.choices(alphabet, k=rng.randrange(7, 12)))
            i = rng.randrange(len(a) + 1)
            b = a[:i] + rng.choice([rng.choice(alphabet) + a[i:], a[i + 1 :], rng.choice(alphabet) + a[i + 1 :]])
            (picked, rest), (turned, other) = keys(a, counts), keys(b, counts)
            assert picked & other or turned & rest, (a, b)


def test_pivots_are_the_rarest_that_do_not_overlap():
    rng = random.Random(6)
    counts = GramCounts([rng.randrange(1, 50) for _ in range(1 << 16)])
    for _ in range(2000):
        grams = rarest_grams("".join(rng.choices("abcd", k=9)), counts)
        cost = {g[2]: g[0] for g in grams}
        a, b = pivots(grams)
        assert b - a >= 2
        assert cost[a] + cost[b] == min(cost[x] + cost[y] for x, y in itertools.combinations(sorted(cost), 2) if y - x >= 2)


def test_words_of_texts(spark):
    # Made-up texts with other letters, marks and digits between the words.
    rows = [("Warehouse warehouse, WAREHOUSE wareho1use", 1), ("ÉCOLEÉCOLE écoleécole Ñandúes", 2), (None, 3), ("", 4), ("shipping\nshippin shipping", 5)]
    frame = spark.createDataFrame(rows, "text string, n int").selectExpr("*", "'x' as word")
    assert {tuple(r) for r in count_words(frame).collect()} == {
        ("warehouse", 3), ("ÉcoleÉcole", 1), ("écoleécole", 1), ("Ñandúes", 1), ("shipping", 2), ("shippin", 1),
    }
    assert sorted(r.word for r in spelling_variants(frame).collect()) == ["shipping", "warehouse"]


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
