import pytest

from scanledger import jobs
from scanledger.operators import reconcile as rec
from tests.oracle import assert_same_rows

CASES = [
    (jobs.line_counts, rec.LINE_COUNTS_SQL),
    (jobs.orphan_counts, rec.ORPHAN_COUNTS_SQL),
    (jobs.reconcile, rec.RECONCILE_SQL),
    (jobs.order_reconciliation, rec.ORDER_RECONCILIATION_SQL),
    (jobs.note_totals, rec.NOTE_TOTALS_SQL),
    (jobs.valid_products, rec.VALID_PRODUCTS_SQL),
    (jobs.confirm_dispatch, rec.CONFIRM_DISPATCH_SQL),
    (jobs.confirm_return, rec.CONFIRM_RETURN_SQL),
    (jobs.note_completion, rec.NOTE_COMPLETION_SQL),
    (jobs.overfilled_lines, rec.OVERFILLED_LINES_SQL),
    (jobs.hidden_lines, rec.HIDDEN_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql)
