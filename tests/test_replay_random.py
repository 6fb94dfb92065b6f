"""Random small worlds: the replay against the sequential model.

Labels, notes and times are made up; the generator mixes in the odd cases on purpose.
"""

import collections
import datetime as dt
import decimal
import os
import random
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scanledger import jobs
from scanledger.sources.tables import SCHEMAS
from tests.oracle import _norm, spark_rows
from tests.sequential_model import Model

T0 = dt.datetime(2025, 9, 1)
COLUMNS = ["seq", "op", "is_dispatch", "note_id", "label", "outcome", "line_id", "product_id",
           "product_name", "scanned", "remaining", "total"]


def world(seed):
    rnd = random.Random(seed)
    notes = ["NA", "NB", "NC"]
    labels = ["L1", "L2", "L3", "L4", "L5", "001"]
    products = ["P1", "P2", "P3"]
    t = {name: [] for name in SCHEMAS}
    t["products"] = [dict(product_id=p, ext_id=f"E{p}") for p in products]
    t["product_ext"] = [dict(ext_id=f"E{p}", description=f"Name {p}") for p in products if p != "P3"]
    lines = []
    for n in notes:
        for pos in range(1, rnd.randint(1, 3) + 1):
            q = rnd.choice([None, "0", "1", "2", "2.5", "3"])
            lines.append(dict(line_id=f"{n}-{pos}", note_id=n, product_id=rnd.choice(products + ["PH", None]),
                              quantity=None if q is None else decimal.Decimal(q), note_no=f"NO-{n}",
                              customer_name="C", line_pos=pos))
    t["note_lines"] = lines
    for lab in labels:
        for pos in range(1, rnd.choice([0, 1, 1, 2]) + 1):
            t["label_master"].append(dict(label=lab, family="COCINA", product_id=rnd.choice(products + ["PH"]),
                                          product_name=f"COCINA {lab}-{pos}", final_control=rnd.choice([True, True, False, None]),
                                          candidate_pos=pos))
    for seq in range(1, rnd.randint(0, 12) + 1):
        note = rnd.choice(notes)
        line = rnd.choice([None] + [ln["line_id"] for ln in lines])
        t["ledger"].append(dict(scan_id=f"S{seq}", is_dispatch=rnd.choice([True, True, False, None]), note_id=note,
                                note_no=f"NO-{note}", label=rnd.choice(labels), line_id=line, product_id="P1",
                                product_name="COCINA X", scanned_at=rnd.choice([None, T0, T0 + dt.timedelta(hours=seq % 3)]),
                                migrated=rnd.choice([True, False, None]), seq=seq))
    for i in range(rnd.randint(5, 40)):
        op = rnd.choice(["scan"] * 6 + ["undo"] * 2 + ["purge", "confirm", "other"])
        t["commands"].append(dict(seq=1000 + i, ts=T0 + dt.timedelta(minutes=rnd.randint(0, 600)), op=op,
                                  is_dispatch=rnd.choice([True, False]), note_id=rnd.choice(notes),
                                  note_no="", label=rnd.choice(labels + ["", None]), family=rnd.choice(["COCINA"] * 5 + ["cocina"])))
    return t


def many_worlds(seeds):
    """Worlds side by side in one set of tables: ids carry the world's number and the worlds'
    commands take turns, so none can affect another."""
    merged = {name: [] for name in SCHEMAS}
    seeds = list(seeds)
    for i, seed in enumerate(seeds):
        for name, rows in world(seed).items():
            for row in rows:
                row = dict(row)
                for key in ("note_id", "line_id", "label", "product_id", "ext_id", "scan_id"):
                    if row.get(key):
                        row[key] = f"{row[key]}/{i}"
                if "seq" in row:
                    row["seq"] = row["seq"] * len(seeds) + i
                merged[name].append(row)
    return merged


def assert_replay_matches_model(spark, t, blocks):
    folder = os.path.join(tempfile.mkdtemp(prefix="world-"), "tables")
    for name, rows in t.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    model = Model(tables=t)
    want = collections.Counter(tuple(_norm(r[c]) for c in COLUMNS) for r in model.run())
    result = jobs.run_replay(spark, folder, blocks=blocks)
    got = collections.Counter(spark_rows(result.outcomes.select(*COLUMNS)))
    assert got == want, (sorted((got - want), key=str)[:4], sorted((want - got), key=str)[:4])
    ledger_cols = ["scan_id", "is_dispatch", "note_id", "label", "line_id", "scanned_at", "migrated", "seq"]
    assert collections.Counter(spark_rows(result.ledger.select(*ledger_cols))) == collections.Counter(
        tuple(_norm(r[c]) for c in ledger_cols) for r in model.ledger
    )


@pytest.mark.parametrize("blocks", [None, 4])
def test_replay_matches_model_on_300_random_worlds(spark, blocks):
    assert_replay_matches_model(spark, many_worlds(range(300)), blocks)


@pytest.mark.parametrize("seed,blocks", [(7, 5), (11, None), (23, 3)])
def test_replay_matches_model_on_a_single_world(spark, seed, blocks):
    assert_replay_matches_model(spark, world(seed), blocks)


@settings(max_examples=2, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=300, max_value=2**31))
def test_replay_matches_model_for_any_worlds(spark, seed):
    assert_replay_matches_model(spark, many_worlds(range(seed, seed + 100)), None)
