import math
import random
import re
from collections import Counter

from scanledger.llm import quality_rules

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_force(text):
    w = WORD.findall(text or "")
    windows = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
    repeated = {j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(k, k + 3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_brute_force(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "a b", "a a a", "a a a a", "x\ny\nx\n\n \nx ", "é# 😀*$ \x0bé# z", "a b c a b c", "a b c d a b c", "w " * 30_000, "#" * 100_000]
    texts += [" ".join(rng.choice("abcd") for _ in range(rng.randrange(60))) + "\nz" * rng.randrange(4) for _ in range(200)]
    frame = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string").selectExpr("*", "'q' as words", "1 as windows", "2 as kept")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    got = {r.doc_id: r for r in quality_rules.quality_report(frame, labels).collect()}
    for i, text in enumerate(texts):
        n = brute_force(text)
        assert tuple(got[i][c] for c in quality_rules.MEASURES) == n, text
        assert got[i].base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert got[i].kept != got[i].base_failed
    kept = quality_rules.keep_good_documents(frame, labels)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, r in got.items() if r.kept)


def test_cutoffs_respect_the_risk(spark):
    # Made-up measures: in "a" symbols tell bad from good; in "b" there are too few labels; in "c" they don't tell.
    rows, labels = [], []
    for stratum, n, good_symbols in (("a", 20_000, 4), ("b", 100, 4), ("c", 20_000, 60)):
        for i in range(n):
            good = i % 4 > 0
            rows.append((len(rows), len(rows), 0, stratum, 100, 600, good_symbols if good else 60, 10, 0, 0))
            labels.append((len(labels), int(good)))
    measures = spark.createDataFrame(rows, "doc_id bigint, doc bigint, tag int, stratum string, n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, n_repeat_words bigint")
    found = quality_rules.set_cutoffs(measures, spark.createDataFrame(labels, "doc_id bigint, quality int")).collect()
    assert [(r.stratum, r.rule, r.cutoff) for r in found] == [("a", "symbols", 0.5)]


def test_a_few_thousand_labels_set_cutoffs(spark):
    # Made-up measures: four strata of 1,000 labels each, in which symbols tell bad from good.
    rows = [(i, i, 0, "abcd"[i % 4], 100, 600, 0 if i % 5 else 60, 10, 0, 0) for i in range(4000)]
    measures = spark.createDataFrame(rows, "doc_id bigint, doc bigint, tag int, stratum string, n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, n_repeat_words bigint")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(4000)], "doc_id bigint, quality int")
    found = quality_rules.set_cutoffs(measures, labels)
    assert sorted((r.stratum, r.rule) for r in found.collect()) == [(s, "symbols") for s in "abcd"]
    assert quality_rules.judge(measures, found).where("kept").count() == 3200


def test_rules_share_the_risk(spark):
    # Made-up measures: five rules catch the bad documents, and each rejects other good ones, 0.6% of them.
    rows, labels = [], []
    for i in range(40_000):
        bad, odd = i % 4 == 0, (i // 4) % 1000
        high = [bad or 6 * k <= odd < 6 * k + 6 for k in range(5)]
        words = 1000
        chars = 60_000 if high[0] else 900 if high[1] else 5000
        rows.append((i, i, 0, "a", words, chars, 900 if high[2] else 0, 10, 9 if high[3] else 0, 480 if high[4] else 0))
        labels.append((i, int(not bad)))
    measures = spark.createDataFrame(rows, "doc_id bigint, doc bigint, tag int, stratum string, n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, n_repeat_words bigint")
    found = quality_rules.set_cutoffs(measures, spark.createDataFrame(labels, "doc_id bigint, quality int"))
    kept = quality_rules.judge(measures, found).where("kept").select("doc_id").collect()
    good = sum(r.doc_id % 4 > 0 for r in kept)
    assert 30_000 * (1 - quality_rules.RISK) <= good < 30_000
    assert len(kept) == good


def test_binomial_chance_is_exact(spark):
    for good, wrong, risk in ((100, 0, 0.01), (5000, 3, 0.001), (200_000, 150, 0.001)):
        got = spark.createDataFrame([(good, wrong)], "good bigint, wrong bigint").select(quality_rules._chance_of_fewer(risk)).first()[0]
        want = sum(math.exp(math.lgamma(good + 1) - math.lgamma(j + 1) - math.lgamma(good - j + 1) + j * math.log(risk) + (good - j) * math.log1p(-risk)) for j in range(wrong + 1))
        assert math.isclose(got, want, rel_tol=1e-6)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert quality_rules.quality_report(docs, spark.createDataFrame([], "doc_id bigint, quality int")).count() == 0
