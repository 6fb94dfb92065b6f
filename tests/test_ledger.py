import pytest
from pyspark.sql import functions as F

from scanledger import jobs
from scanledger.operators import ledger as led
from scanledger.sources import Tables
from tests.oracle import assert_same_rows

CASES = [
    (jobs.append_scans, led.APPEND_SCANS_SQL),
    (jobs.delete_latest_scan, led.DELETE_LATEST_SCAN_SQL),
    (jobs.purge_notes, led.PURGE_NOTES_SQL),
    (jobs.scan_receipts, led.SCAN_RECEIPTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_append_then_delete_restores_ledger(spark, request, which):
    root = request.getfixturevalue(which)
    t = Tables(spark, root)
    update = led.append_scans(t.commands, t.ledger, t.label_master, t.note_lines, t.products, t.product_ext)
    merged = led.merge_ledger_changes(t.ledger, update.changes)
    again = led.merge_ledger_changes(merged, update.changes)
    assert merged.exceptAll(update.ledger).count() == 0 and update.ledger.exceptAll(merged).count() == 0
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
    undone = led.merge_ledger_changes(merged, update.changes.withColumn("delta", F.lit(-1)))
    assert undone.exceptAll(t.ledger).count() == 0 and t.ledger.exceptAll(undone).count() == 0


def test_merge_leaves_the_ledger_rows_where_they_are(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(led, "MOST_SENT", 5)
    base = Tables(spark, small).ledger
    for removed, sent in ((5, True), (6, False)):
        led.removals(base.orderBy("seq").limit(removed)).write.parquet(f"{tmp_path}/{removed}")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        try:
            merged = led.merge_ledger_changes(base, spark.read.parquet(f"{tmp_path}/{removed}"))
            plan = merged._jdf.queryExecution().executedPlan().toString()
            assert ("BroadcastHashJoin" in plan) == sent and merged.count() == base.count() - removed
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rows_for_a_join_keep_all_matches_and_few_others(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id").cast("string")).alias("label"), "id")
    keys = rows.filter("id % 10 = 0").select("label").unionByName(rows.filter("id = 10").select("label"))
    found = [r["id"] for r in led.likely_among(rows, keys, "label").collect()]
    assert len(found) == len(set(found)) and set(range(0, 20_000, 10)) <= set(found)
    assert len(found) - 2_000 < 18_000 / 5
    assert led.likely_among(rows, keys.limit(0), "label").isEmpty()
