import collections
import datetime as dt
import math
import random

import pytest

from scanledger import jobs
from scanledger.operators import sessions, trips
from scanledger.sources.tables import SCHEMAS
from tests.oracle import assert_same_rows, spark_rows

CASES = [
    (jobs.return_curve, trips.RETURN_CURVE_SQL),
    (jobs.stream_loading_sessions, sessions.LOADING_SESSIONS_SQL),
    (jobs.loading_peaks, sessions.LOADING_PEAKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql)


def _ledger(spark, rows):
    """Made-up scans: label, product, dispatch or not, time."""
    full = [(f"s{i}", d, f"n{i % 3}", None, label, None, product, None, at, False, i) for i, (label, product, d, at) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["ledger"])


def _brute_shifts(trips_of_product):
    """Split at every day in turn, with the likelihoods written out."""
    def fit(part):
        n, k = len(part), sum(b for _, b in part)
        return sum(x * math.log(x / n) for x in (k, n - k) if x), k / n

    best = (6.63, None)
    for day in sorted({d for d, _ in trips_of_product})[1:]:
        a, b = [t for t in trips_of_product if t[0] < day], [t for t in trips_of_product if t[0] >= day]
        gain = 2 * (fit(a)[0] + fit(b)[0] - fit(trips_of_product)[0])
        if gain >= best[0] and (best[1] is None or gain > best[0] + 1e-9):
            best = gain, day
    if best[1] is None:
        return [(min(d for d, _ in trips_of_product), fit(trips_of_product)[1])]
    return _brute_shifts([t for t in trips_of_product if t[0] < best[1]]) + _brute_shifts([t for t in trips_of_product if t[0] >= best[1]])


def test_shifts_equal_brute_force(spark):
    rng, start, rows, known = random.Random(2), dt.datetime(2025, 1, 1), [], collections.defaultdict(list)
    for i in range(3000):
        product, day = rng.choice(["a", "b", None]), rng.randrange(200)
        rate = {"a": 0.1 if day < 80 else 0.6 if day < 140 else 0.2, "b": 0.3, None: 0.5 if day < 100 else 0.05}[product]
        at = start + dt.timedelta(days=day, minutes=rng.randrange(1440))
        rows.append((f"l{i}", product, True, at))
        lasted = rng.choice([dt.timedelta(days=90), dt.timedelta(days=90, microseconds=1), dt.timedelta(days=3)])
        back = rng.random() < rate
        if back:
            rows.append((f"l{i}", product, False, at + lasted))
        known[product].append((at.date(), back and lasted <= dt.timedelta(days=90)))
    rows.append(("end", "z", False, start + dt.timedelta(days=400)))
    want = []
    for product, own in known.items():
        periods = _brute_shifts(own)
        want += [(product, day, round(before, 6), round(after, 6)) for (_, before), (day, after) in zip(periods, periods[1:])]
    assert len(want) >= 3
    assert collections.Counter(spark_rows(trips.return_rate_shifts(_ledger(spark, rows)))) == collections.Counter(want)
