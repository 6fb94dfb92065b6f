"""A slow, direct model of the command semantics, used only to check the Spark plans.

It keeps the whole ledger as a Python list and answers every question by scanning it, in
seq order, one command at a time.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def _load(root: str) -> dict[str, list[dict]]:
    con = duckdb.connect()
    out = {}
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        cur = con.execute(f"SELECT * FROM read_parquet('{path}')")
        cols = [d[0] for d in cur.description]
        out[name] = [dict(zip(cols, r)) for r in cur.fetchall()]
    return out


def _half_up(q):
    if q is None:
        return 0
    return int(q.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))


def _newest(rows):
    return max(rows, key=lambda r: (r["scanned_at"] is None, r["scanned_at"] or dt.datetime.min, r["seq"]))


class Model:
    def __init__(self, root: str | None = None, tables: dict[str, list[dict]] | None = None):
        t = tables if tables is not None else _load(root)
        self.ledger = [dict(r) for r in t["ledger"]]
        prods = {p["product_id"]: p["ext_id"] for p in t["products"]}
        exts = {e["ext_id"] for e in t["product_ext"]}
        self.lines = t["note_lines"]
        self.visible = {
            ln["line_id"] for ln in self.lines if ln["product_id"] in prods and prods[ln["product_id"]] in exts
        }
        self.master = t["label_master"]
        cmds = {}
        for c in t["commands"]:
            cmds[c["seq"]] = c
        self.commands = [cmds[k] for k in sorted(cmds)]
        floor = max((r["scanned_at"] for r in self.ledger if r["scanned_at"] is not None), default=None)
        self.stamp = {}
        run = floor
        for c in self.commands:
            run = c["ts"] if run is None else max(run, c["ts"])
            self.stamp[c["seq"]] = run

    def count(self, line_id, d):
        return sum(1 for r in self.ledger if r["line_id"] == line_id and r["is_dispatch"] is d)

    def total(self, note, d):
        lines = sum(self.count(ln["line_id"], d) for ln in self.lines if ln["note_id"] == note and ln["line_id"] in self.visible)
        return lines + sum(1 for r in self.ledger if r["note_id"] == note and r["line_id"] is None)

    def candidates(self, label, family):
        cs = [m for m in self.master if m["label"] == label and m["family"] == family]
        return sorted(cs, key=lambda c: (c["candidate_pos"], c["product_id"] is None, c["product_id"] or "",
                                         c["product_name"] is None, c["product_name"] or "",
                                         c["final_control"] is not None, bool(c["final_control"])))

    def first_line(self, note, product):
        ls = [ln for ln in self.lines if ln["note_id"] == note and ln["product_id"] == product and product is not None]
        return min(ls, key=lambda x: (x["line_pos"], x["line_id"])) if ls else None

    def scan(self, c, res):
        d, label, note = c["is_dispatch"], c["label"], c["note_id"]
        if not label:
            return res.update(outcome="EMPTY_CODE")
        rows = [r for r in self.ledger if r["label"] == label]
        out = bool(rows) and _newest(rows)["is_dispatch"] is True
        if d and out:
            return res.update(outcome="LABEL_ALREADY_DISPATCHED")
        if not d and not out:
            return res.update(outcome="LABEL_NOT_ENABLED_FOR_RETURN")
        cands = self.candidates(label, c["family"])
        if not cands:
            return res.update(outcome="LABEL_NOT_FOUND" if d else "LABEL_INVALID")
        if any(r["note_id"] == note for r in rows):
            return res.update(outcome="DUPLICATE")
        if d and cands[0]["final_control"] is False:
            return res.update(outcome="NO_FINAL_CONTROL")
        placed = [(cd, self.first_line(note, cd["product_id"])) for cd in cands]
        placed = [(cd, ln) for cd, ln in placed if ln is not None]
        if not placed:
            return res.update(outcome="PRODUCT_NOT_IN_REMITO")
        for cd, ln in placed:
            vis = ln["line_id"] in self.visible
            if not vis or self.count(ln["line_id"], d) != _half_up(ln["quantity"]):
                break
        else:
            return res.update(outcome="ITEM_QUOTA_REACHED")
        row = dict(scan_id=f"cmd-{c['seq']}", is_dispatch=d, note_id=note, note_no=c["note_no"], label=label,
                   line_id=ln["line_id"], product_id=cd["product_id"], product_name=cd["product_name"],
                   scanned_at=self.stamp[c["seq"]], migrated=False, seq=c["seq"])
        self.ledger.append(row)
        scanned = self.count(ln["line_id"], d) if vis else 0
        remaining = _half_up(ln["quantity"]) - scanned if vis and ln["quantity"] is not None else 0
        res.update(outcome="ACCEPTED", line_id=ln["line_id"], product_id=cd["product_id"],
                   product_name=cd["product_name"], scanned=scanned, remaining=remaining, total=self.total(note, d))

    def undo(self, c, res):
        if not c["label"]:
            return res.update(outcome="EMPTY_CODE")
        if not self.candidates(c["label"], c["family"]):
            return res.update(outcome="LABEL_INVALID")
        rows = [r for r in self.ledger if r["note_id"] == c["note_id"] and r["label"] == c["label"]]
        if rows:
            self.ledger.remove(_newest(rows))
        res.update(outcome="OK", total=self.total(c["note_id"], c["is_dispatch"]))

    def run(self):
        results = []
        for c in self.commands:
            res = dict(seq=c["seq"], op=c["op"], is_dispatch=c["is_dispatch"], note_id=c["note_id"], label=c["label"],
                       outcome=None, line_id=None, product_id=None, product_name=None, scanned=None,
                       remaining=None, total=None)
            if c["op"] == "scan":
                self.scan(c, res)
            elif c["op"] == "undo":
                self.undo(c, res)
            elif c["op"] == "purge":
                self.ledger = [r for r in self.ledger if not (r["note_id"] == c["note_id"] and r["is_dispatch"] is c["is_dispatch"] and r["migrated"] is False)]
                res["outcome"] = "OK"
            elif c["op"] == "confirm":
                bad = c["is_dispatch"] and (
                    any(r["note_id"] == c["note_id"] and r["line_id"] is None for r in self.ledger)
                    or any(self.count(ln["line_id"], True) != _half_up(ln["quantity"])
                           for ln in self.lines if ln["note_id"] == c["note_id"] and ln["line_id"] in self.visible)
                )
                res["outcome"] = "QUANTITY_MISMATCH" if bad else "OK"
            else:
                res["outcome"] = "INVALID_REQUEST"
            results.append(res)
        return results


def undo_only(root: str):
    """Undo outcomes when only the undo commands are applied, in seq order."""
    m = Model(root)
    m.commands = [c for c in m.commands if c["op"] == "undo"]
    out = []
    for c in m.commands:
        res = dict(seq=c["seq"], note_id=c["note_id"], label=c["label"], outcome=None, total=None)
        m.undo(c, res)
        out.append(res)
    return out, m.ledger
