"""Ledger mutations: append accepted scans, undo, purge, and merge replayed changes.

Plain Parquet has no in-place DELETE, so every mutation is a function from the old ledger to
a new one plus a change log (+1 with the full row for an insert, -1 with the scan_id for a
delete). Callers write the new ledger to a fresh location and never over the one being read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanledger.functions import distinct_commands, is_blank, newest_first
from scanledger.operators.reconcile import _line_rows, reconcile, visible_lines
from scanledger.operators.running import running_aggregate
from scanledger.operators.reconcile import LINE_COUNTS_SQL, RECONCILE_SQL
from scanledger.operators.validate import JUDGED_SCANS_SQL, judge_scans, scan_commands
from scanledger.session import shared_dir
from scanledger.sources.tables import LEDGER_COLUMNS

CHANGE_COLUMNS = ["delta", *LEDGER_COLUMNS]
LONG_MIN = -(2**63)
# Ids sent to every task at most, some 100 MB.
MOST_SENT = 1_000_000


@dataclass
class LedgerUpdate:
    """A new ledger and the changes that lead to it from the old one."""

    ledger: DataFrame
    changes: DataFrame


def sent_if_few(keys: DataFrame) -> DataFrame:
    """Stored ``keys``, sent to every task unless there are very many, so that rows joined with them
    stay where they are."""
    return F.broadcast(keys) if keys.count() <= MOST_SENT else keys


def likely_among(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in the stored ``keys``, for a join with them to follow.

    Every task gets eight bits per key, in which the key sets one. So however many keys there are, only the
    rows that match, and about one in eight of the others, have to move for that join. It should not be a
    semi or anti join of these rows: Spark runs such a join first, on all of them.
    """
    words = keys.count() // 8 + 1
    hashed = F.xxhash64(column)
    place = {"_word": F.pmod(hashed, F.lit(words)), "_bit": F.shiftrightunsigned(hashed, 58).cast("int")}
    held = keys.select(column).withColumns(place).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_held"))
    found = rows.withColumns(place).join(F.broadcast(held), "_word").filter(F.getbit("_held", F.col("_bit")) == 1)
    return found.select(*rows.columns)


def removals(rows: DataFrame) -> DataFrame:
    """Change rows (-1) for removed ledger rows; the full row is kept for auditing."""
    return rows.select(F.lit(-1).alias("delta"), *LEDGER_COLUMNS)


def insertions(rows: DataFrame) -> DataFrame:
    """Change rows (+1) for added ledger rows."""
    return rows.select(F.lit(1).alias("delta"), *LEDGER_COLUMNS)


def command_scan_id(seq: F.Column) -> F.Column:
    """Deterministic id of the ledger row a command adds, so a rerun gives the same id."""
    return F.concat(F.lit("cmd-"), seq.cast("string"))


def arrival_times(commands: DataFrame, ledger: DataFrame) -> DataFrame:
    """(seq, stamp) per distinct command: the latest device time seen up to and including it,
    never earlier than the newest ledger time. Used as the time of rows that commands add, so
    the newest-row order agrees with the order in which commands were applied."""
    cmds = distinct_commands(commands).select("seq", "ts")
    floor = ledger.agg(F.max("scanned_at").alias("ts")).select(F.lit(LONG_MIN).cast("long").alias("seq"), "ts")
    stamped = running_aggregate(cmds.unionByName(floor), "seq", "ts", "stamp", how="max")
    return stamped.filter(F.col("seq") != F.lit(LONG_MIN)).select("seq", "stamp")


def accepted_scans(
    commands: DataFrame,
    ledger: DataFrame,
    label_master: DataFrame,
    note_lines: DataFrame,
    products: DataFrame,
    product_ext: DataFrame,
) -> DataFrame:
    """ACCEPTED scans of both directions, each judged alone against ``ledger``."""
    shared_dir(commands.sparkSession)
    scans = scan_commands(commands).checkpoint()  # judging reads them several times
    judged = judge_scans(scans, ledger, label_master, note_lines, products, product_ext)
    return judged.filter(F.col("outcome") == "ACCEPTED")


def append_scans(
    commands: DataFrame,
    ledger: DataFrame,
    label_master: DataFrame,
    note_lines: DataFrame,
    products: DataFrame,
    product_ext: DataFrame,
) -> LedgerUpdate:
    """Ledger plus one row per accepted scan, with the winner's line, product and name."""
    accepted = accepted_scans(commands, ledger, label_master, note_lines, products, product_ext)
    added = accepted.join(arrival_times(commands, ledger), "seq").select(
        command_scan_id(F.col("seq")).alias("scan_id"),
        "is_dispatch",
        "note_id",
        "note_no",
        "label",
        "line_id",
        "product_id",
        "product_name",
        F.col("stamp").alias("scanned_at"),
        F.lit(False).alias("migrated"),
        "seq",
    )
    return LedgerUpdate(ledger.select(*LEDGER_COLUMNS).unionByName(added), insertions(added))


def delete_latest_scan(commands: DataFrame, ledger: DataFrame) -> LedgerUpdate:
    """Remove, per (note_id, label), as many newest rows as there are undo requests for it."""
    undos = distinct_commands(commands, "undo").filter(~is_blank("label"))
    wanted = undos.groupBy("note_id", "label").agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy("note_id", "label").orderBy(*newest_first())
    removed = (
        ledger.join(wanted, ["note_id", "label"])
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= F.col("_k"))
        .select(*LEDGER_COLUMNS)
    )
    remaining = ledger.join(removed.select("scan_id"), "scan_id", "left_anti").select(*LEDGER_COLUMNS)
    return LedgerUpdate(remaining, removals(removed))


def purge_outcomes(commands: DataFrame) -> DataFrame:
    """Every purge command succeeds."""
    return distinct_commands(commands, "purge").select("seq", "note_id", "is_dispatch", F.lit("OK").alias("outcome"))


def purge_notes(commands: DataFrame, ledger: DataFrame) -> LedgerUpdate:
    """Drop the rows of each purged (note, direction) whose migrated flag is false."""
    purged = distinct_commands(commands, "purge").select("note_id", "is_dispatch").distinct().withColumn("_purged", F.lit(True))
    flagged = ledger.join(purged, ["note_id", "is_dispatch"], "left").withColumn(
        "_gone", F.coalesce(F.col("_purged") & (F.col("migrated") == F.lit(False)), F.lit(False))
    )
    return LedgerUpdate(
        flagged.filter(~F.col("_gone")).select(*LEDGER_COLUMNS),
        removals(flagged.filter(F.col("_gone"))),
    )


def _opening_totals(note_lines: DataFrame, products: DataFrame, product_ext: DataFrame, ledger: DataFrame) -> DataFrame:
    return (
        reconcile(note_lines, products, product_ext, ledger)
        .groupBy("note_id", "is_dispatch")
        .agg(F.sum("scanned").cast("long").alias("_opening"))
    )


def undo_scans(
    commands: DataFrame,
    ledger: DataFrame,
    label_master: DataFrame,
    note_lines: DataFrame,
    products: DataFrame,
    product_ext: DataFrame,
) -> tuple[DataFrame, LedgerUpdate]:
    """Outcome and new note total of every undo, and the ledger without the removed rows.

    The k-th accepted undo of a (note, label), in seq order, removes that pair's k-th newest
    row. A removed row lowers the total of the note that owns its line (in the row's
    direction) or, for an orphan, of its own note in both directions. The total after each
    undo is the opening total minus a running count of such effects, which is computed with
    the skew-safe running aggregate so one busy note is not a single task.
    """
    undos = distinct_commands(commands, "undo").select("seq", "note_id", "is_dispatch", "label", "family")
    master = label_master.select("label", "family").distinct().withColumn("_known", F.lit(True))
    judged = undos.join(master, ["label", "family"], "left").withColumn(
        "outcome",
        F.when(is_blank("label"), "EMPTY_CODE").when(F.col("_known").isNull(), "LABEL_INVALID").otherwise("OK"),
    )
    ok = judged.filter(F.col("outcome") == "OK").withColumn(
        "_r", F.row_number().over(Window.partitionBy("note_id", "label").orderBy("seq"))
    )
    pairs = ok.select("note_id", "label").distinct()
    ranked = ledger.join(pairs, ["note_id", "label"]).withColumn(
        "_r", F.row_number().over(Window.partitionBy("note_id", "label").orderBy(*newest_first()))
    )
    removed = ok.select("seq", "note_id", "label", "_r").join(
        ranked.select(*[F.col(c).alias(f"row_{c}") if c != "note_id" and c != "label" else F.col(c) for c in LEDGER_COLUMNS], "_r"),
        ["note_id", "label", "_r"],
    )
    owners = visible_lines(note_lines, products, product_ext).select(
        F.col("line_id").alias("row_line_id"), F.col("note_id").alias("_line_note")
    )
    effect_targets = F.when(
        F.col("row_line_id").isNull(),
        F.array(
            F.struct(F.col("note_id").alias("t_note"), F.lit(True).alias("t_dir")),
            F.struct(F.col("note_id").alias("t_note"), F.lit(False).alias("t_dir")),
        ),
    ).when(
        F.col("_line_note").isNotNull() & F.col("row_is_dispatch").isNotNull(),
        F.array(F.struct(F.col("_line_note").alias("t_note"), F.col("row_is_dispatch").alias("t_dir"))),
    )
    effects = (
        removed.join(owners, "row_line_id", "left")
        .select("seq", F.explode(effect_targets).alias("t"))
        .select("seq", F.col("t.t_note").alias("note_id"), F.col("t.t_dir").alias("is_dispatch"), F.lit(1).alias("_v"), F.lit(0).alias("_kind"))
    )
    queries = ok.select("seq", "note_id", "is_dispatch", F.lit(0).alias("_v"), F.lit(1).alias("_kind"))
    counted = running_aggregate(
        effects.unionByName(queries), "seq", "_v", "_gone", how="sum", keys=["note_id", "is_dispatch"], tie_col="_kind"
    ).filter(F.col("_kind") == 1)
    totals = counted.join(_opening_totals(note_lines, products, product_ext, ledger), ["note_id", "is_dispatch"], "left").select(
        "seq", (F.coalesce("_opening", F.lit(0)) - F.col("_gone")).cast("long").alias("total")
    )
    outcomes = judged.join(totals, "seq", "left").select(
        "seq", "note_id", "label", "outcome", F.when(F.col("outcome") == "OK", F.col("total")).alias("total")
    )
    gone = removed.select(*[F.col(f"row_{c}").alias(c) if c not in ("note_id", "label") else F.col(c) for c in LEDGER_COLUMNS])
    remaining = ledger.join(gone.select("scan_id"), "scan_id", "left_anti").select(*LEDGER_COLUMNS)
    return outcomes, LedgerUpdate(remaining, removals(gone))


def scan_receipts(
    commands: DataFrame,
    ledger: DataFrame,
    label_master: DataFrame,
    note_lines: DataFrame,
    products: DataFrame,
    product_ext: DataFrame,
) -> DataFrame:
    """Line scanned, line remaining and note total right after each accepted scan, the
    accepted scans being added one by one in seq order."""
    accepted = accepted_scans(commands, ledger, label_master, note_lines, products, product_ext).select(
        "seq", "note_id", "is_dispatch", "line_id", "product_name"
    )
    lines = _line_rows(note_lines, products, product_ext, ledger).select(
        "line_id", "is_dispatch", F.col("scanned").alias("_open"), "expected", F.col("quantity").isNull().alias("_qnull"), F.lit(True).alias("_visible")
    )
    # Judged once and materialised in the shared folder: the running counts below read it
    # several times (range probes and the windows themselves).
    shared_dir(accepted.sparkSession)
    staged = (
        accepted.join(lines, ["line_id", "is_dispatch"], "left")
        .withColumn("_one", F.lit(1))
        .withColumn("_vis", F.when(F.col("_visible"), 1).otherwise(0))
        .checkpoint()
    )
    per_line = running_aggregate(staged, "seq", "_one", "_line_n", keys=["line_id", "is_dispatch"])
    per_note = running_aggregate(per_line, "seq", "_vis", "_note_n", keys=["note_id", "is_dispatch"])
    scanned = F.when(F.col("_visible"), F.col("_open") + F.col("_line_n")).otherwise(F.lit(0))
    return (
        per_note.join(_opening_totals(note_lines, products, product_ext, ledger), ["note_id", "is_dispatch"], "left")
        .withColumn("scanned", scanned.cast("long"))
        .select(
            "seq",
            "note_id",
            "line_id",
            "product_name",
            "scanned",
            F.when(F.col("_visible") & ~F.col("_qnull"), F.col("expected") - F.col("scanned")).otherwise(F.lit(0)).cast("long").alias("remaining"),
            (F.coalesce("_opening", F.lit(0)) + F.col("_note_n")).cast("long").alias("total"),
        )
    )


def merge_ledger_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply +1/-1 changes by scan_id. Idempotent: a row added and removed leaves no trace,
    an insert whose scan_id is already stored is not added twice, a delete of a missing id
    does nothing.

    ``changes`` are stored rows: they are counted first. Unless very many rows are deleted, their ids go
    to the ledger, whose rows then stay where they are.
    """
    counted = {r["delta"]: r["count"] for r in changes.groupBy("delta").count().collect()}
    if not counted:
        return ledger.select(*LEDGER_COLUMNS)
    deleted = changes.filter(F.col("delta") < 0).select("scan_id").distinct()
    if counted.get(-1, 0) <= MOST_SENT:
        deleted = F.broadcast(deleted)
    kept = ledger.select(*LEDGER_COLUMNS).join(deleted, "scan_id", "left_anti")
    if max(counted) < 0:
        return kept
    added = changes.filter(F.col("delta") > 0)
    # Inserts already stored (a repeated application): only ids that may be among the inserted ones move.
    stored = likely_among(ledger.select("scan_id"), added, "scan_id")
    fresh = added.select(*LEDGER_COLUMNS).dropDuplicates(["scan_id"]).join(deleted, "scan_id", "left_anti").join(stored, "scan_id", "left_anti")
    return kept.unionByName(fresh)


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Write a ledger snapshot to a new location (fails if it exists rather than overwrite)."""
    ledger.write.mode("errorifexists").parquet(path)


# DuckDB SQL stating what the operators above return; the tests compare both.

_LEDGER_COLS_SQL = "scan_id, is_dispatch, note_id, note_no, label, line_id, product_id, product_name, scanned_at, migrated, seq"


def _append_scans_sql(judged_sql: str) -> str:
    return f"""
WITH j AS ({judged_sql}),
stamp AS (
  SELECT seq, greatest(max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                       (SELECT max(scanned_at) FROM ledger)) AS stamp
  FROM (SELECT DISTINCT seq, ts FROM commands)
)
SELECT {_LEDGER_COLS_SQL} FROM ledger
UNION ALL
SELECT 'cmd-' || CAST(j.seq AS VARCHAR), j.is_dispatch, j.note_id, j.note_no, j.label, j.line_id, j.product_id,
       j.product_name, stamp.stamp, false, j.seq
FROM j JOIN stamp USING (seq) WHERE j.outcome = 'ACCEPTED'
"""


DELETE_LATEST_SCAN_SQL = f"""
WITH k AS (SELECT note_id, label, count(*) AS k FROM (SELECT DISTINCT seq, note_id, label FROM commands
           WHERE op = 'undo' AND coalesce(label, '') <> '') GROUP BY 1, 2),
r AS (SELECT l.scan_id, row_number() OVER (PARTITION BY l.note_id, l.label ORDER BY l.scanned_at DESC NULLS FIRST, l.seq DESC) AS rn, k.k
      FROM ledger l JOIN k ON k.note_id = l.note_id AND k.label = l.label)
SELECT {_LEDGER_COLS_SQL} FROM ledger WHERE scan_id NOT IN (SELECT scan_id FROM r WHERE rn <= k)
"""

PURGE_NOTES_SQL = f"""
SELECT {_LEDGER_COLS_SQL} FROM ledger l
WHERE NOT (coalesce(l.migrated = false, false) AND EXISTS (
  SELECT 1 FROM commands c WHERE c.op = 'purge' AND c.note_id = l.note_id AND c.is_dispatch = l.is_dispatch))
"""

APPEND_SCANS_SQL = _append_scans_sql(JUDGED_SCANS_SQL)

SCAN_RECEIPTS_SQL = f"""
WITH a AS (SELECT * FROM ({JUDGED_SCANS_SQL}) WHERE outcome = 'ACCEPTED'),
lc AS ({LINE_COUNTS_SQL}),
q AS (SELECT line_id, quantity FROM note_lines),
tot AS (SELECT note_id, is_dispatch, sum(scanned) AS total FROM ({RECONCILE_SQL}) GROUP BY 1, 2),
r AS (
  SELECT a.seq, a.note_id, a.is_dispatch, a.line_id, a.product_name, lc.line_id IS NOT NULL AS vis,
         lc.scanned AS open, lc.expected, q.quantity IS NULL AS qnull,
         count(*) OVER (PARTITION BY a.line_id, a.is_dispatch ORDER BY a.seq) AS n_line,
         sum(CASE WHEN lc.line_id IS NOT NULL THEN 1 ELSE 0 END)
             OVER (PARTITION BY a.note_id, a.is_dispatch ORDER BY a.seq) AS n_note
  FROM a LEFT JOIN lc ON lc.line_id = a.line_id AND lc.is_dispatch = a.is_dispatch
  LEFT JOIN q ON q.line_id = a.line_id
)
SELECT r.seq, r.note_id, r.line_id, r.product_name,
       CAST(CASE WHEN vis THEN open + n_line ELSE 0 END AS BIGINT) AS scanned,
       CAST(CASE WHEN vis AND NOT qnull THEN expected - (open + n_line) ELSE 0 END AS BIGINT) AS remaining,
       CAST(coalesce(tot.total, 0) + n_note AS BIGINT) AS total
FROM r LEFT JOIN tot ON tot.note_id = r.note_id AND tot.is_dispatch = r.is_dispatch
"""
