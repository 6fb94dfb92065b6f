import pytest

from scanledger import jobs
from scanledger.operators import validate
from tests.oracle import assert_same_rows

CASES = [
    (jobs.validate_dispatch, validate.VALIDATE_DISPATCH_SQL),
    (jobs.validate_return, validate.VALIDATE_RETURN_SQL),
    (jobs.check_movement, validate.CHECK_MOVEMENT_SQL),
    (jobs.check_final_control, validate.CHECK_FINAL_CONTROL_SQL),
    (jobs.flag_duplicates, validate.FLAG_DUPLICATES_SQL),
    (jobs.candidates_on_note, validate.CANDIDATES_ON_NOTE_SQL),
    (jobs.allocate_lines, validate.ALLOCATE_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_label_candidates_rows(spark, request, which):
    root = request.getfixturevalue(which)
    df = jobs.label_candidates(spark, root)
    assert_same_rows(df.drop("rank"), root, validate.LABEL_CANDIDATES_KEYS_SQL)
    ranks = df.filter("found").groupBy("seq").agg({"rank": "max", "*": "count"}).collect()
    assert all(r["max(rank)"] == r["count(1)"] for r in ranks)
