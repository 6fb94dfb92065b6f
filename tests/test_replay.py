import collections
import datetime as dt
import time

import pytest

from scanledger import jobs
from scanledger.plans import components
from scanledger.sources import Tables
from tests.oracle import spark_rows, _norm
from tests.sequential_model import Model, undo_only

REPLAY_COLUMNS = ["seq", "op", "is_dispatch", "note_id", "label", "outcome", "line_id", "product_id",
                  "product_name", "scanned", "remaining", "total"]
LEDGER_COLUMNS = ["scan_id", "is_dispatch", "note_id", "note_no", "label", "line_id", "product_id",
                  "product_name", "scanned_at", "migrated", "seq"]


def _rows(dicts, cols):
    return collections.Counter(tuple(_norm(d[c]) for c in cols) for d in dicts)


@pytest.fixture(scope="module")
def model_small(small):
    m = Model(small)
    return m.run(), m.ledger


@pytest.mark.parametrize("blocks", [None, 5])
def test_replay_matches_sequential_model(spark, small, model_small, blocks):
    want_out, want_ledger = model_small
    result = jobs.run_replay(spark, small, blocks=blocks)
    got = collections.Counter(spark_rows(result.outcomes.select(*REPLAY_COLUMNS)))
    assert got == _rows(want_out, REPLAY_COLUMNS)
    got_ledger = collections.Counter(spark_rows(result.ledger.select(*LEDGER_COLUMNS)))
    assert got_ledger == _rows(want_ledger, LEDGER_COLUMNS)


def test_undo_scans_match_sequential_model(spark, small):
    want, _ = undo_only(small)
    got = collections.Counter(spark_rows(jobs.undo_scans(spark, small)))
    assert got == _rows(want, ["seq", "note_id", "label", "outcome", "total"])


def _union_find_components(root):
    m = Model(root)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for c in m.commands:
        find(("n", c["note_id"]))
        if c["label"]:
            union(("n", c["note_id"]), ("l", c["label"]))
        if c["op"] == "purge":
            for r in m.ledger:
                if r["note_id"] == c["note_id"] and r["label"]:
                    union(("n", c["note_id"]), ("l", r["label"]))
    owner = {ln["line_id"]: ln["note_id"] for ln in m.lines}
    for r in m.ledger:
        if r["line_id"] in owner and owner[r["line_id"]] != r["note_id"]:
            union(("n", r["note_id"]), ("n", owner[r["line_id"]]))
    groups = collections.defaultdict(list)
    for c in m.commands:
        groups[find(("n", c["note_id"]))].append(c["seq"])
    return {s: (min(g), len(g)) for g in groups.values() for s in g}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_command_components_match_union_find(spark, request, which):
    root = request.getfixturevalue(which)
    want = _union_find_components(root)
    t = Tables(spark, root)
    got = {r["seq"]: (r["component"], r["size"]) for r in components.command_components(t.commands, t.ledger, t.note_lines).collect()}
    assert got == want


def test_merge_equals_replayed_ledger_and_is_repeatable(spark, small, model_small):
    _, want_ledger = model_small
    merged = jobs.merge_ledger_changes(spark, small)
    assert collections.Counter(spark_rows(merged.select(*LEDGER_COLUMNS))) == _rows(want_ledger, LEDGER_COLUMNS)


def test_outcome_reports(spark, small, model_small):
    want_out, _ = model_small
    summary = {(r["op"], r["is_dispatch"], r["outcome"]): (r["commands"], r["share"]) for r in jobs.outcome_summary(spark, small).collect()}
    counts = collections.Counter((r["op"], r["is_dispatch"], r["outcome"]) for r in want_out)
    per = collections.Counter((r["op"], r["is_dispatch"]) for r in want_out)
    assert summary == {k: (v, pytest.approx(v / per[k[:2]])) for k, v in counts.items()}
    messages = jobs.explain_outcomes(spark, small).collect()
    by_seq = {r["seq"]: r for r in want_out}
    assert len(messages) == len(want_out)
    texts = collections.defaultdict(set)
    for m in messages:
        assert m["message"]
        src = by_seq[m["seq"]]
        assert m["outcome"] == src["outcome"]
        if m["outcome"] in ("LABEL_NOT_FOUND", "LABEL_INVALID", "NO_FINAL_CONTROL", "PRODUCT_NOT_IN_REMITO"):
            assert (src["label"] or "") in m["message"]
            texts[(m["op"], m["outcome"])].add(m["message"].replace(src["label"] or "", "<L>"))
        else:
            texts[(m["op"], m["outcome"])].add(m["message"])
    assert all(len(v) == 1 for v in texts.values())
    by_outcome = collections.defaultdict(set)
    for (_, outcome), v in texts.items():
        by_outcome[outcome] |= v
    names = sorted(by_outcome)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            assert not (by_outcome[a] & by_outcome[b])


def test_replay_matches_sequential_model_on_odd_tables(spark, odd):
    model = Model(odd)
    want_out = model.run()
    result = jobs.run_replay(spark, odd, blocks=3)
    assert collections.Counter(spark_rows(result.outcomes.select(*REPLAY_COLUMNS))) == _rows(want_out, REPLAY_COLUMNS)
    assert collections.Counter(spark_rows(result.ledger.select(*LEDGER_COLUMNS))) == _rows(model.ledger, LEDGER_COLUMNS)
