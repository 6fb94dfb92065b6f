import os

from scanledger.llm import language_id


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = language_id.held_out_report(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL AND lang_pred <> 'und'").collect()
    right = sum(r.lang == r.lang_pred for r in found)
    assert len(found) > 250 and right >= 0.97 * len(found), (right, len(found))


def test_odd_rows(spark):
    # Made-up texts in two languages with different letters.
    rows = [(i, ("the cat and the hat " if i % 2 else "мама мыла раму ") * (1 + i % 3), "en" if i % 2 else "ru") for i in range(60)]
    rows += [(60, None, "en"), (61, "", None), (62, "123 !?", "en"), (63, "THE", None), (None, "раму", None), (64, "the " * 200_000, None), (64, "the", "en"), (65, "漢字", None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").selectExpr("*", "1 as score", "'x' as lang_pred")
    got = [(r.doc_id, r.lang_pred, r.rejected) for r in language_id.held_out_report(frame).collect()]
    assert len(got) == len(rows)
    by_id = dict((i, (p, r)) for i, p, r in got)
    assert [by_id[i][0] for i in (60, 61, 62, 63, None, 64)] == ["und", "und", "und", "en", "ru", "en"]
    assert by_id[65][1] and all(p == ("en" if i % 2 else "ru") for i, p, _ in got if i is not None and i < 60)


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    assert [r.lang_pred for r in language_id.held_out_report(frame).collect()] == ["und"]
    assert language_id.held_out_report(frame.limit(0)).count() == 0
