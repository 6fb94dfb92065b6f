"""Judge label scans: may the unit leave (or come back) on this note, and on which line?

Each scan is judged on its own against one ledger snapshot, in this order (first match wins):

1. blank label                        EMPTY_CODE
2. wrong state                        LABEL_ALREADY_DISPATCHED / LABEL_NOT_ENABLED_FOR_RETURN
3. no master row for (label, family)  LABEL_NOT_FOUND / LABEL_INVALID
4. (note, label) already in ledger    DUPLICATE (either direction)
5. first candidate failed quality     NO_FINAL_CONTROL (dispatch only; null passes)
6. no candidate product on the note   PRODUCT_NOT_IN_REMITO
7. every such candidate's line full   ITEM_QUOTA_REACHED
8. otherwise                          ACCEPTED, on the first candidate whose line has room

The plan joins the scans with per-label state, master candidates, each note's first line per
product and the line counts, then reduces to one row per scan with a single aggregate whose
inputs are a scan's few candidates. Direction is a column, so both directions share the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanledger.functions import distinct_commands, is_blank, top_one
from scanledger.operators.reconcile import line_counts
from scanledger.operators.trace import label_state

SCAN_COLUMNS = ["seq", "ts", "is_dispatch", "note_id", "note_no", "label", "family"]
RESULT_COLUMNS = ["seq", "note_id", "label", "outcome", "line_id", "product_id", "product_name"]


def scan_commands(commands: DataFrame, is_dispatch: bool | None = None) -> DataFrame:
    """Scan commands, one per seq, optionally of one direction."""
    return distinct_commands(commands, "scan", is_dispatch).select(*SCAN_COLUMNS)


def _candidate_order() -> Column:
    """Candidate rank key: candidate_pos, product_id, product_name (nulls last), then final_control."""
    return F.struct(
        F.col("candidate_pos").alias("candidate_pos"),
        F.col("product_id").isNull().alias("_pid_null"),
        F.col("product_id").alias("product_id"),
        F.col("product_name").isNull().alias("_name_null"),
        F.col("product_name").alias("product_name"),
        F.col("final_control").alias("final_control"),
    )


def first_lines(note_lines: DataFrame) -> DataFrame:
    """The first line (lowest line_pos, then line_id) of each product on each note."""
    return top_one(
        note_lines.filter(F.col("product_id").isNotNull()).select("note_id", "product_id", "line_id", "line_pos"),
        ["note_id", "product_id"],
        [F.col("line_pos").asc(), F.col("line_id").asc()],
    ).drop("line_pos")


def label_candidates(scans: DataFrame, label_master: DataFrame) -> DataFrame:
    """All master rows of each scan's (label, family); unknown labels give one unmatched row."""
    master = label_master.select("label", "family", "candidate_pos", "product_id", "product_name", "final_control")
    joined = scans.select("seq", "label", "family").join(master, ["label", "family"], "left")
    found = F.col("candidate_pos").isNotNull()
    ranked = joined.withColumn(
        "rank",
        F.when(
            found,
            F.row_number().over(
                Window.partitionBy("seq").orderBy(
                    F.col("candidate_pos").asc(), F.col("product_id").asc_nulls_last(), F.col("product_name").asc_nulls_last()
                )
            ),
        ),
    )
    return ranked.select("seq", found.alias("found"), "rank", "candidate_pos", "product_id", "product_name", "final_control")


def candidates_on_note(scans: DataFrame, label_master: DataFrame, note_lines: DataFrame) -> DataFrame:
    """Candidates whose product is on the scan's note, tied to that product's first line."""
    master = label_master.select("label", "family", "candidate_pos", "product_id")
    return (
        scans.select("seq", "note_id", "label", "family")
        .join(master, ["label", "family"])
        .join(first_lines(note_lines), ["note_id", "product_id"])
        .select("seq", "candidate_pos", "product_id", "line_id")
    )


def flag_duplicates(scans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Whether each scan's (note_id, label) already has a ledger row in either direction."""
    labels = scans.select("label").filter(F.col("label").isNotNull()).distinct()
    pairs = ledger.join(labels, "label", "left_semi").select("note_id", "label").distinct().withColumn("_dup", F.lit(True))
    return scans.select("seq", "note_id", "label").join(pairs, ["note_id", "label"], "left").select(
        "seq", F.coalesce("_dup", F.lit(False)).alias("duplicate")
    )


def scan_facts(
    scans: DataFrame,
    ledger: DataFrame,
    label_master: DataFrame,
    note_lines: DataFrame,
    products: DataFrame,
    product_ext: DataFrame,
) -> DataFrame:
    """Per scan: state, candidate, quality, duplicate, on-note and winner facts.

    Columns added to ``scans``: dispatched, found, first (struct of the first candidate),
    on_note, winner (struct of the allocated candidate, or null), duplicate.
    """
    # Only the scanned labels' history and the scanned notes' lines matter: cut the ledger,
    # master and lines down with semi joins before any window or aggregation runs on them.
    labels = scans.select("label").filter(F.col("label").isNotNull()).distinct()
    notes = scans.select("note_id").distinct()
    their_rows = ledger.join(labels, "label", "left_semi")
    their_lines = note_lines.join(notes, "note_id", "left_semi")
    line_rows = ledger.join(their_lines.select("line_id"), "line_id", "left_semi")
    state = label_state(their_rows).select("label", "dispatched")
    counts = line_counts(their_lines, products, product_ext, line_rows).select("line_id", "is_dispatch", "scanned", "expected")
    master = label_master.join(labels, "label", "left_semi").select(
        "label", "family", "candidate_pos", "product_id", "product_name", "final_control"
    )
    cands = (
        scans.select("seq", "note_id", "is_dispatch", "label", "family")
        .join(master, ["label", "family"])
        .join(first_lines(their_lines), ["note_id", "product_id"], "left")
        .join(counts, ["line_id", "is_dispatch"], "left")
        .withColumn("_full", F.coalesce(F.col("scanned") == F.col("expected"), F.lit(False)))
    )
    order = _candidate_order()
    room = F.col("line_id").isNotNull() & ~F.col("_full")
    per_scan = cands.groupBy("seq").agg(
        F.min(order).alias("first"),
        F.bool_or(F.col("line_id").isNotNull()).alias("on_note"),
        F.min(F.when(room, F.struct(order.alias("k"), F.col("line_id").alias("line_id")))).alias("_win"),
    )
    pairs = their_rows.select("note_id", "label").distinct().withColumn("duplicate", F.lit(True))
    return (
        scans.join(state, "label", "left")
        .join(per_scan, "seq", "left")
        .join(pairs, ["note_id", "label"], "left")
        .select(
            *scans.columns,
            F.coalesce("dispatched", F.lit(False)).alias("dispatched"),
            F.col("first").isNotNull().alias("found"),
            "first",
            F.coalesce("on_note", F.lit(False)).alias("on_note"),
            F.when(
                F.col("_win").isNotNull(),
                F.struct(
                    F.col("_win.k.candidate_pos").alias("candidate_pos"),
                    F.col("_win.k.product_id").alias("product_id"),
                    F.col("_win.k.product_name").alias("product_name"),
                    F.col("_win.line_id").alias("line_id"),
                ),
            ).alias("winner"),
            F.coalesce("duplicate", F.lit(False)).alias("duplicate"),
        )
    )


def scan_outcome() -> Column:
    """The decision table as one ordered ``when`` chain over ``scan_facts`` columns."""
    d = F.col("is_dispatch")
    return (
        F.when(is_blank("label"), "EMPTY_CODE")
        .when(d & F.col("dispatched"), "LABEL_ALREADY_DISPATCHED")
        .when(~d & ~F.col("dispatched"), "LABEL_NOT_ENABLED_FOR_RETURN")
        .when(d & ~F.col("found"), "LABEL_NOT_FOUND")
        .when(~F.col("found"), "LABEL_INVALID")
        .when(F.col("duplicate"), "DUPLICATE")
        .when(d & (F.col("first.final_control") == F.lit(False)), "NO_FINAL_CONTROL")
        .when(~F.col("on_note"), "PRODUCT_NOT_IN_REMITO")
        .when(F.col("winner").isNull(), "ITEM_QUOTA_REACHED")
        .otherwise("ACCEPTED")
    )


def judge_scans(
    scans: DataFrame,
    ledger: DataFrame,
    label_master: DataFrame,
    note_lines: DataFrame,
    products: DataFrame,
    product_ext: DataFrame,
) -> DataFrame:
    """Outcome and allocated line of every scan, judged alone against ``ledger``.

    Keeps the scan's own columns (seq, ts, is_dispatch, note_id, note_no, label, family) and
    adds outcome, line_id, product_id and product_name (the latter three only when accepted).
    """
    facts = scan_facts(scans, ledger, label_master, note_lines, products, product_ext).withColumn("outcome", scan_outcome())
    accepted = F.col("outcome") == "ACCEPTED"
    return facts.select(
        *scans.columns,
        "outcome",
        F.when(accepted, F.col("winner.line_id")).alias("line_id"),
        F.when(accepted, F.col("winner.product_id")).alias("product_id"),
        F.when(accepted, F.col("winner.product_name")).alias("product_name"),
    )


def validate_scans(
    commands: DataFrame,
    is_dispatch: bool,
    ledger: DataFrame,
    label_master: DataFrame,
    note_lines: DataFrame,
    products: DataFrame,
    product_ext: DataFrame,
) -> DataFrame:
    """Outcome rows for the scan commands of one direction."""
    scans = scan_commands(commands, is_dispatch)
    return judge_scans(scans, ledger, label_master, note_lines, products, product_ext).select(*RESULT_COLUMNS)


def check_movement(commands: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each scan's label state and whether its direction is allowed from it."""
    scans = scan_commands(commands)
    labels = scans.select("label").filter(F.col("label").isNotNull()).distinct()
    state = label_state(ledger.join(labels, "label", "left_semi")).select("label", "dispatched")
    return (
        scans
        .join(state, "label", "left")
        .select(
            "seq",
            "is_dispatch",
            F.coalesce("dispatched", F.lit(False)).alias("dispatched"),
        )
        .withColumn("allowed", F.col("is_dispatch") != F.col("dispatched"))
    )


def check_final_control(commands: DataFrame, label_master: DataFrame) -> DataFrame:
    """Each dispatch scan's first candidate and whether its failed quality check blocks it."""
    scans = scan_commands(commands, True)
    master = label_master.select("label", "family", "candidate_pos", "product_id", "product_name", "final_control")
    first = (
        scans.select("seq", "label", "family")
        .join(master, ["label", "family"])
        .groupBy("seq")
        .agg(F.min(_candidate_order()).alias("first"))
    )
    return scans.select("seq").join(first, "seq", "left").select(
        "seq",
        F.col("first.product_id").alias("first_product_id"),
        F.col("first.final_control").alias("final_control"),
        F.coalesce(F.col("first.final_control") == F.lit(False), F.lit(False)).alias("blocked"),
    )


def allocate_lines(
    commands: DataFrame,
    ledger: DataFrame,
    label_master: DataFrame,
    note_lines: DataFrame,
    products: DataFrame,
    product_ext: DataFrame,
) -> DataFrame:
    """Winner among the on-note candidates of each scan, or quota_reached when every line is full."""
    facts = scan_facts(scan_commands(commands), ledger, label_master, note_lines, products, product_ext)
    return facts.filter(F.col("on_note")).select(
        "seq",
        F.col("winner").isNull().alias("quota_reached"),
        F.col("winner.candidate_pos").alias("candidate_pos"),
        F.col("winner.product_id").alias("product_id"),
        F.col("winner.line_id").alias("line_id"),
    )


# DuckDB SQL stating what the operators above return; the tests compare both.

_SCANS_SQL = "SELECT DISTINCT seq, ts, is_dispatch, note_id, note_no, label, family FROM commands WHERE op = 'scan'"

_FIRST_LINES_SQL = """
SELECT note_id, product_id, line_id FROM (
  SELECT note_id, product_id, line_id,
         row_number() OVER (PARTITION BY note_id, product_id ORDER BY line_pos, line_id) AS rn
  FROM note_lines WHERE product_id IS NOT NULL) WHERE rn = 1
"""

_STATE_SQL = """
SELECT label, coalesce(is_dispatch, false) AS dispatched FROM (
  SELECT label, is_dispatch, row_number() OVER (PARTITION BY label ORDER BY scanned_at DESC NULLS FIRST, seq DESC) AS rn
  FROM ledger) WHERE rn = 1
"""

_COUNTS_SQL = """
SELECT l.line_id, d.is_dispatch,
       (SELECT count(*) FROM ledger g WHERE g.line_id = l.line_id AND g.is_dispatch = d.is_dispatch) AS scanned,
       coalesce(CAST(round(l.quantity, 0) AS BIGINT), 0) AS expected
FROM note_lines l JOIN products p ON p.product_id = l.product_id JOIN product_ext x ON x.ext_id = p.ext_id
CROSS JOIN (VALUES (true), (false)) d(is_dispatch)
"""

_CANDIDATE_CTES = f"""
WITH s AS ({_SCANS_SQL}),
st AS ({_STATE_SQL}),
fl AS ({_FIRST_LINES_SQL}),
lc AS ({_COUNTS_SQL}),
c AS (
  SELECT s.seq, m.candidate_pos, m.product_id, m.product_name, m.final_control, fl.line_id,
         coalesce(lc.scanned = lc.expected, false) AS is_full,
         row_number() OVER (PARTITION BY s.seq ORDER BY m.candidate_pos, m.product_id NULLS LAST,
                            m.product_name NULLS LAST, m.final_control NULLS FIRST) AS rk
  FROM s JOIN label_master m ON m.label = s.label AND m.family = s.family
  LEFT JOIN fl ON fl.note_id = s.note_id AND fl.product_id = m.product_id
  LEFT JOIN lc ON lc.line_id = fl.line_id AND lc.is_dispatch = s.is_dispatch
),
w AS (
  SELECT seq, candidate_pos, line_id, product_id, product_name FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY rk) AS wr FROM c WHERE line_id IS NOT NULL AND NOT is_full)
  WHERE wr = 1
)
"""

JUDGED_SCANS_SQL = f"""
{_CANDIDATE_CTES},
f AS (
  SELECT s.*, coalesce(st.dispatched, false) AS dispatched,
         EXISTS (SELECT 1 FROM c WHERE c.seq = s.seq) AS found,
         (SELECT final_control FROM c WHERE c.seq = s.seq AND rk = 1) AS first_fc,
         EXISTS (SELECT 1 FROM c WHERE c.seq = s.seq AND c.line_id IS NOT NULL) AS on_note,
         EXISTS (SELECT 1 FROM ledger g WHERE g.note_id = s.note_id AND g.label = s.label) AS duplicate,
         w.line_id AS w_line, w.product_id AS w_product, w.product_name AS w_name
  FROM s LEFT JOIN st ON st.label = s.label LEFT JOIN w ON w.seq = s.seq
),
o AS (
  SELECT *, CASE
    WHEN coalesce(label, '') = '' THEN 'EMPTY_CODE'
    WHEN is_dispatch AND dispatched THEN 'LABEL_ALREADY_DISPATCHED'
    WHEN NOT is_dispatch AND NOT dispatched THEN 'LABEL_NOT_ENABLED_FOR_RETURN'
    WHEN is_dispatch AND NOT found THEN 'LABEL_NOT_FOUND'
    WHEN NOT found THEN 'LABEL_INVALID'
    WHEN duplicate THEN 'DUPLICATE'
    WHEN is_dispatch AND first_fc = false THEN 'NO_FINAL_CONTROL'
    WHEN NOT on_note THEN 'PRODUCT_NOT_IN_REMITO'
    WHEN w_line IS NULL THEN 'ITEM_QUOTA_REACHED'
    ELSE 'ACCEPTED' END AS outcome
  FROM f
)
SELECT seq, ts, is_dispatch, note_id, note_no, label, family, outcome,
       CASE WHEN outcome = 'ACCEPTED' THEN w_line END AS line_id,
       CASE WHEN outcome = 'ACCEPTED' THEN w_product END AS product_id,
       CASE WHEN outcome = 'ACCEPTED' THEN w_name END AS product_name
FROM o
"""

VALIDATE_DISPATCH_SQL = f"""
SELECT seq, note_id, label, outcome, line_id, product_id, product_name FROM ({JUDGED_SCANS_SQL}) WHERE is_dispatch
"""

VALIDATE_RETURN_SQL = f"""
SELECT seq, note_id, label, outcome, line_id, product_id, product_name FROM ({JUDGED_SCANS_SQL}) WHERE NOT is_dispatch
"""

CHECK_MOVEMENT_SQL = f"""
SELECT s.seq, s.is_dispatch, coalesce(st.dispatched, false) AS dispatched,
       s.is_dispatch <> coalesce(st.dispatched, false) AS allowed
FROM (SELECT DISTINCT seq, is_dispatch, label FROM commands WHERE op = 'scan') s
LEFT JOIN ({_STATE_SQL}) st ON st.label = s.label
"""

CHECK_FINAL_CONTROL_SQL = """
WITH s AS (SELECT DISTINCT seq, label, family FROM commands WHERE op = 'scan' AND is_dispatch),
c AS (SELECT s.seq, m.product_id, m.final_control,
             row_number() OVER (PARTITION BY s.seq ORDER BY m.candidate_pos, m.product_id NULLS LAST,
                                m.product_name NULLS LAST, m.final_control NULLS FIRST) AS rk
      FROM s JOIN label_master m ON m.label = s.label AND m.family = s.family)
SELECT s.seq, c.product_id AS first_product_id, c.final_control, coalesce(c.final_control = false, false) AS blocked
FROM s LEFT JOIN c ON c.seq = s.seq AND c.rk = 1
"""

FLAG_DUPLICATES_SQL = """
SELECT s.seq, EXISTS (SELECT 1 FROM ledger g WHERE g.note_id = s.note_id AND g.label = s.label) AS duplicate
FROM (SELECT DISTINCT seq, note_id, label FROM commands WHERE op = 'scan') s
"""

CANDIDATES_ON_NOTE_SQL = f"""
SELECT s.seq, m.candidate_pos, m.product_id, fl.line_id
FROM (SELECT DISTINCT seq, note_id, label, family FROM commands WHERE op = 'scan') s
JOIN label_master m ON m.label = s.label AND m.family = s.family
JOIN ({_FIRST_LINES_SQL}) fl ON fl.note_id = s.note_id AND fl.product_id = m.product_id
"""

LABEL_CANDIDATES_KEYS_SQL = """
SELECT s.seq, m.label IS NOT NULL AS found, m.candidate_pos, m.product_id, m.product_name, m.final_control
FROM (SELECT DISTINCT seq, label, family FROM commands WHERE op = 'scan') s
LEFT JOIN label_master m ON m.label = s.label AND m.family = s.family
"""

ALLOCATE_LINES_SQL = f"""
{_CANDIDATE_CTES}
SELECT q.seq, w.line_id IS NULL AS quota_reached, w.candidate_pos, w.product_id, w.line_id
FROM (SELECT DISTINCT seq FROM c WHERE line_id IS NOT NULL) q LEFT JOIN w ON w.seq = q.seq
"""
