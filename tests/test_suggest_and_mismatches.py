import collections
import itertools
import random

import pytest
from pyspark.sql import functions as F

from scanledger import jobs
from tests.sequential_model import Model, _half_up


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


class Explained(Model):
    """The sequential model, noting what was off at each refused confirmation."""

    def refusals(self):
        commands, off, answers = self.commands, [], []
        for c in commands:
            self.commands = [c]
            held = list(self.ledger)
            answers += [(c, a["outcome"]) for a in self.run()]
            if answers[-1][1] != "QUANTITY_MISMATCH":
                continue
            for ln in self.lines:
                if ln["note_id"] == c["note_id"] and ln["line_id"] in self.visible:
                    off.append((c["seq"], c["note_id"], ln["line_id"], ln["product_id"], self.count(ln["line_id"], True), _half_up(ln["quantity"])))
            loose = collections.Counter(r["product_name"] for r in held if r["note_id"] == c["note_id"] and r["line_id"] is None)
            off += [(c["seq"], c["note_id"], None, None, n, 0) for n in loose.values()]
        later = lambda seq, note: min((c["seq"] for c, o in answers if c["op"] == "confirm" and c["is_dispatch"] and c["note_id"] == note and o == "OK" and c["seq"] > seq), default=None)
        return [(*r, later(*r[:2])) for r in off if r[4] != r[5]]


def test_every_refusal_is_explained(spark, odd):
    rows = jobs.explain_mismatches(spark, odd)
    refused = jobs.run_replay(spark, odd).outcomes.filter(F.col("outcome") == "QUANTITY_MISMATCH").select("seq")
    assert {r.seq for r in rows.select("seq").collect()} == {r.seq for r in refused.collect()}
