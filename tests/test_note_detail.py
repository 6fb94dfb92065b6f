import collections

import pytest

from scanledger import jobs
from scanledger.operators import reconcile as rec
from tests.oracle import duckdb_rows

ITEMS_SQL = f"""
WITH r AS ({rec.RECONCILE_SQL}), o AS ({rec.ORDER_RECONCILIATION_SQL})
SELECT r.note_id, r.is_dispatch, o.position, r.line_id, r.product_id, r.product_name, r.scanned, r.expected, r.remaining
FROM r JOIN o ON o.note_id = r.note_id AND o.is_dispatch = r.is_dispatch
  AND o.line_id IS NOT DISTINCT FROM r.line_id AND o.product_name IS NOT DISTINCT FROM r.product_name
WHERE r.note_id IN (SELECT note_id FROM note_items)
"""


@pytest.mark.parametrize("which", ["small", "odd"])
def test_note_detail_flattens_to_ordered_reconcile(spark, request, which):
    root = request.getfixturevalue(which)
    detail = jobs.note_detail(spark, root).collect()
    notes = {r[0] for r in duckdb_rows(root, "SELECT DISTINCT note_id FROM note_items")}
    assert {(r["note_id"], r["is_dispatch"]) for r in detail} == {(n, d) for n in notes for d in (True, False)}
    assert len(detail) == 2 * len(notes)
    flat = collections.Counter()
    for r in detail:
        positions = [it["position"] for it in r["items"]]
        assert positions == list(range(1, len(positions) + 1))
        for it in r["items"]:
            flat[(r["note_id"], r["is_dispatch"], it["position"], it["line_id"], it["product_id"], it["product_name"],
                  it["scanned"], it["expected"], it["remaining"])] += 1
        assert r["total"] == sum(it["scanned"] for it in r["items"])
    assert flat == collections.Counter(duckdb_rows(root, ITEMS_SQL))
    lines = collections.defaultdict(list)
    for note_id, line_pos, line_id, product_id in duckdb_rows(root, "SELECT note_id, line_pos, line_id, product_id FROM note_lines"):
        lines[note_id].append((line_pos, line_id, product_id))
    for r in detail:
        if not r["is_dispatch"]:
            assert r["valid_products"] is None
        else:
            want = [(lid, pid) for _, lid, pid in sorted(lines.get(r["note_id"], []))]
            assert [(v["line_id"], v["product_id"]) for v in r["valid_products"]] == want
