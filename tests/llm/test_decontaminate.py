import re

import pytest

from scanledger.llm import decontaminate

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, width):
    windows = {}
    for name, text in items:
        w = words(text)
        n = min(width, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add("" if name is None else str(name))
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if names := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= names
        out.append((i, len(w), len(hit), sorted(found)))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_equals_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    # Made-up benchmark items and documents around them.
    item = "One, two; THREE four-five six seven eight nine ten eleven Été"
    items = [(10, item), (9, item), (9, item), (2, "Short Item"), (None, "alpha beta gamma"), (3, None), (4, " ?! "), (7, "a b c d e f g h i j k l")]
    docs = [
        (1, "x " + item.upper().replace("É", "é") + " y"), (2, "two three four five six seven eight nine ten"), (3, "a short-item. short item short"),
        (4, None), (5, ""), (6, "short"), (7, "item"), (None, "alpha  beta\tgamma"), (8, "b c d e f g h i j k l m"), (8, "b c d e f g h i j k l m"),
        (9, "word " * 100_000 + "short item"),
    ]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "'z' as items", "1 as starts", "2 as document")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontaminate.find_benchmark_text(frame, bench).select("document.*", "n_words", "n_hit", "lengths", "items").toDF("doc_id", "text", "a", "b", "c", "n_words", "n_hit", "lengths", "found").collect()
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r.found) for r in got], key=key) == sorted(brute_force(docs, items, 10), key=key)
    assert all(sum(r.lengths) == r.n_hit for r in got)
    clean = decontaminate.remove_contaminated(frame, bench)
    assert clean.columns == frame.columns
    assert sorted(r.doc_id for r in clean.collect()) == [2, 4, 5, 6, 7]


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([], "item_id bigint, text string")
    assert [r.contaminated for r in decontaminate.contamination_report(docs, bench).collect()] == [False]
    assert decontaminate.contamination_report(docs.limit(0), bench).count() == 0
