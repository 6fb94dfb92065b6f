import collections
import datetime as dt
import decimal

import pytest

from scanledger import jobs
from scanledger.operators import repair
from scanledger.operators.reconcile import orphan_counts
from scanledger.sources import Tables
from scanledger.sources.tables import SCHEMAS
from tests.oracle import assert_same_rows, spark_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(jobs.place_orphans(spark, root), root, repair.PLACE_ORPHANS_SQL)


def test_orphans_fill_lines_in_order(spark):
    at = dt.datetime(2025, 9, 1)
    # Note lines: A has room for 2, B is hidden (no product), C is already above its quantity.
    lines = [("LA", "N", "A", decimal.Decimal(3), 1), ("LA2", "N", "A", decimal.Decimal(9), 2),
             ("LB", "N", "B", decimal.Decimal(1), 3), ("LC", "N", "C", decimal.Decimal(1), 4)]
    scans = [("A", "LA", True), ("C", "LC", True), ("C", "LC", True), ("A", None, True), ("A", None, True), ("A", None, True),
             ("A", None, False), ("B", None, True), ("B", None, True), ("C", None, True), ("Z", None, True), (None, None, True), ("A", None, None)]
    ledger = spark.createDataFrame(
        [(f"s{i}", d, "N", "", f"{i}", line, product, product, at, False, i) for i, (product, line, d) in enumerate(scans)],
        "scan_id string, is_dispatch boolean, note_id string, note_no string, label string, line_id string, "
        "product_id string, product_name string, scanned_at timestamp_ntz, migrated boolean, seq bigint",
    ).select(*[f.split(" ", 1)[0] for f in SCHEMAS["ledger"].split(", ")])
    note_lines = spark.createDataFrame(lines, "line_id string, note_id string, product_id string, quantity decimal(18,4), line_pos int")
    products = spark.createDataFrame([("A", "a"), ("C", "c")], "product_id string, ext_id string")
    ext = spark.createDataFrame([("a", "Alpha"), ("c", "Gamma")], "ext_id string, description string")
    placed = repair.place_orphans(ledger, note_lines, products, ext)
    assert {r["seq"]: r["line_id"] for r in placed.collect()} == {
        3: "LA", 4: "LA", 5: None, 6: "LA", 7: "LB", 8: "LB", 9: "LC", 10: None, 11: None, 12: None,
    }
    after = repair.repaired_ledger(ledger, placed)
    assert after.count() == len(scans) and after.schema == ledger.schema
    assert orphan_counts(after).filter("is_dispatch").agg({"scanned": "sum"}).first()[0] == 4


def test_repair_changes_only_lines(spark, small):
    t = Tables(spark, small)
    placed = jobs.place_orphans(spark, small)
    after = repair.repaired_ledger(t.ledger, placed)
    same = [c for c in t.ledger.columns if c != "line_id"]
    assert collections.Counter(spark_rows(after.select(*same))) == collections.Counter(spark_rows(t.ledger.select(*same)))
