import random

import pytest

from scanledger.operators import running
from scanledger.operators.running import blocks_needed, running_aggregate


def _rows(seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(2000):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        rows.append((key, i * 7 + rnd.randint(0, 3) * 0, rnd.choice([None, 1, 2, 5, -3])))
    return rows


def _brute(rows, how, inclusive):
    out = {}
    for key, seq, v in rows:
        prior = [x for k, s, x in rows if k == key and (s < seq or (inclusive and s == seq)) and x is not None]
        if how == "sum":
            out[seq] = sum(prior)
        else:
            out[seq] = max(prior) if prior else None
    return out


@pytest.mark.parametrize("how,inclusive,blocks", [("sum", True, 16), ("max", False, 16), ("sum", False, 1), ("max", True, 64)])
def test_running_aggregate_matches_brute_force(spark, how, inclusive, blocks):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    got = running_aggregate(df, "seq", "v", "r", how=how, keys=["k"], inclusive=inclusive, blocks=blocks)
    result = {r["seq"]: r["r"] for r in got.collect()}
    assert result == _brute(rows, how, inclusive)


def test_global_running_max_is_spread_over_blocks(spark):
    df = spark.range(0, 5000).selectExpr("id AS seq", "(id * 7919) % 1000 AS v")
    got = running_aggregate(df, "seq", "v", "r", how="max", blocks=32)
    plan = got._jdf.queryExecution().executedPlan().toString()
    # Rows are windowed per block; only the per-block totals (at most 32 rows) meet in one task.
    assert "hashpartitioning(_block" in plan
    result = {r["seq"]: r["r"] for r in got.collect()}
    best = None
    for seq in range(5000):
        v = (seq * 7919) % 1000
        best = v if best is None else max(best, v)
        assert result[seq] == best


def test_more_rows_give_more_blocks(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_BLOCK", 100)
    assert [running.with_blocks(spark.range(n), "id")[1] for n in (50, 1_000, 5_000)] == [1, 10, 50]


def test_block_totals_are_split_when_there_are_many(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_BLOCK", 4)
    rows = [(i % 3 and "hot", i, i % 5) for i in range(120)]
    df = spark.createDataFrame([(str(k), i, v) for k, i, v in rows], "k string, seq long, v long")
    got = {r["seq"]: r["r"] for r in running_aggregate(df, "seq", "v", "r", keys=["k"]).collect()}
    assert got == {i: sum(v2 for k2, j, v2 in rows if k2 == k and j <= i) for k, i, _ in rows}


def test_only_a_key_larger_than_a_block_needs_several(spark, monkeypatch):
    rows = spark.createDataFrame([("hot" if i % 2 else f"k{i}", i) for i in range(40)], "key string, seq bigint")
    assert blocks_needed(rows, 4, ["key"]) == 1
    monkeypatch.setattr(running, "ROWS_PER_BLOCK", 10)
    assert blocks_needed(rows, 4, ["key"]) == 4
    assert blocks_needed(rows.filter("key <> 'hot'"), 4, ["key"]) == 1


def test_keys_are_counted_by_groups(spark, monkeypatch):
    """So what moves for the count does not grow with the number of keys."""
    rows = spark.createDataFrame([(f"k{i}",) for i in range(40)], "key string")
    monkeypatch.setattr(running, "ROWS_PER_BLOCK", 10)
    assert blocks_needed(rows, 4, ["key"]) == 1
    monkeypatch.setattr(running, "KEY_GROUPS", 1)
    assert blocks_needed(rows, 4, ["key"]) == 4
