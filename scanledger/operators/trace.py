"""Where is each unit now? Label state, movement history and status answers.

Two different questions are kept apart on purpose. The *scan state* of a label (used when a
scan is judged) comes from its newest ledger row across all notes and families, and a row
with no direction counts as "not dispatched". The *status* of a label and family (used when a
worker asks) looks only at ledger rows whose family, read off the product name, matches; and
there a row with no direction counts as dispatched. The two can disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanledger.functions import derived_family, is_blank, newest_first, oldest_first, top_one

MOVEMENT_COLUMNS = ["scan_id", "is_dispatch", "scanned_at", "seq", "note_id", "note_no", "customer_name"]


def newest_rows(ledger: DataFrame) -> DataFrame:
    """Each label's newest ledger row (latest time, undated counting newest, then highest seq)."""
    return top_one(ledger, ["label"], newest_first())


def label_state(ledger: DataFrame) -> DataFrame:
    """Scan state of every ledger label: dispatched when its newest row is a dispatch."""
    return newest_rows(ledger).select(
        "label",
        F.coalesce(F.col("is_dispatch"), F.lit(False)).alias("dispatched"),
        F.col("seq").alias("last_seq"),
        F.col("note_id").alias("last_note_id"),
        F.col("scanned_at").alias("last_scanned_at"),
    )


def catalog_pairs(label_catalog: DataFrame) -> DataFrame:
    """One row per catalog (label, family) with the name of its first candidate."""
    order = [F.col("candidate_pos").asc_nulls_last(), F.col("product_id").asc_nulls_last(), F.col("product_name").asc_nulls_last()]
    return top_one(label_catalog.select("label", "family", "candidate_pos", "product_id", "product_name"), ["label", "family"], order).select(
        "label", "family", "product_name"
    )


def _movements(ledger: DataFrame) -> DataFrame:
    """Ledger rows as movements of a (label, family), the family read off the product name."""
    return ledger.select(
        "label", derived_family("product_name").alias("family"), "scan_id", "is_dispatch", "scanned_at", "seq", "line_id"
    )


def _with_line_details(moves: DataFrame, note_lines: DataFrame) -> DataFrame:
    """Add the note, number and customer of each movement's line; orphans carry nulls.

    Orphans stay out of the join: their null line_id would otherwise be one hot join key.
    """
    lines = note_lines.select("line_id", "note_id", "note_no", "customer_name")
    placed = moves.filter(F.col("line_id").isNotNull()).join(lines, "line_id", "left")
    return placed.unionByName(moves.filter(F.col("line_id").isNull()), allowMissingColumns=True)


def _per_catalog_pair(label_catalog: DataFrame, moves: DataFrame) -> DataFrame:
    return (
        catalog_pairs(label_catalog)
        .join(moves, ["label", "family"], "left")
        .select("label", "family", "product_name", *MOVEMENT_COLUMNS)
    )


def label_history(label_catalog: DataFrame, ledger: DataFrame, note_lines: DataFrame) -> DataFrame:
    """Every catalog label and family with each of its movements and that movement's line."""
    return _per_catalog_pair(label_catalog, _with_line_details(_movements(ledger), note_lines))


def last_movement(label_catalog: DataFrame, ledger: DataFrame, note_lines: DataFrame) -> DataFrame:
    """Newest movement per catalog label and family; unmoved pairs keep null movement columns.

    The ledger is cut to one row per label and family before it meets another table.
    """
    newest = top_one(_movements(ledger), ["label", "family"], newest_first())
    return _per_catalog_pair(label_catalog, _with_line_details(newest, note_lines))


def answer_status(
    requests: DataFrame, label_catalog: DataFrame, ledger: DataFrame, note_lines: DataFrame, narrow: bool = True
) -> DataFrame:
    """Status answer for each distinct (label, family) request.

    Rules in order: blank family ABORTED, blank label EMPTY_CODE, no catalog pair
    LABEL_NOT_FOUND, never moved or last returned AVAILABLE, else DISPATCHED. With
    ``narrow``, catalog and ledger are first cut to the requested labels (semi joins), so a
    batch of lookups never ranks the history of every unit.
    """
    req = requests.select("label", "family").dropDuplicates()
    if narrow:
        labels = req.select("label").filter(F.col("label").isNotNull()).distinct()
        label_catalog = label_catalog.join(labels, "label", "left_semi")
        ledger = ledger.join(labels, "label", "left_semi")
    last = last_movement(label_catalog, ledger, note_lines).withColumn("_known", F.lit(True))
    joined = req.join(last, ["label", "family"], "left")
    outcome = (
        F.when(is_blank("family"), "ABORTED")
        .when(is_blank("label"), "EMPTY_CODE")
        .when(F.col("_known").isNull(), "LABEL_NOT_FOUND")
        .when(F.col("scan_id").isNull() | (F.col("is_dispatch") == F.lit(False)), "AVAILABLE")
        .otherwise("DISPATCHED")
    )
    dispatched = F.col("outcome") == "DISPATCHED"
    return joined.withColumn("outcome", outcome).select(
        "label",
        "family",
        "outcome",
        F.when(F.col("outcome").isin("AVAILABLE", "DISPATCHED"), F.col("product_name")).alias("product_name"),
        F.when(dispatched, F.coalesce("customer_name", F.lit(""))).alias("customer_name"),
        F.when(dispatched, F.coalesce("note_no", F.lit(""))).alias("note_no"),
        F.when(dispatched, F.col("scanned_at")).alias("scanned_at"),
    )


def label_status(lookups: DataFrame, label_catalog: DataFrame, ledger: DataFrame, note_lines: DataFrame) -> DataFrame:
    """Answer every status request of ``lookups``."""
    return answer_status(lookups, label_catalog, ledger, note_lines)


def status_snapshot(label_catalog: DataFrame, ledger: DataFrame, note_lines: DataFrame) -> DataFrame:
    """Status of every catalog label and family at once: the warehouse's daily inventory."""
    return answer_status(label_catalog.select("label", "family"), label_catalog, ledger, note_lines, narrow=False)


def units_in_field(label_catalog: DataFrame, ledger: DataFrame, note_lines: DataFrame) -> DataFrame:
    """Per customer and family, catalog units whose status is dispatched."""
    return (
        status_snapshot(label_catalog, ledger, note_lines)
        .filter(F.col("outcome") == "DISPATCHED")
        .groupBy("customer_name", "family")
        .agg(F.count(F.lit(1)).alias("units"))
    )


def consignment_stock(ledger: DataFrame, note_items: DataFrame) -> DataFrame:
    """Units whose newest row is a dispatch on a consignment note, per customer."""
    consignment = (
        note_items.filter(F.col("consignment") == F.lit(True)).groupBy("note_id").agg(F.min("customer_id").alias("customer_id"))
    )
    out = newest_rows(ledger).filter(F.col("is_dispatch") == F.lit(True)).select("note_id", "scanned_at")
    return (
        out.join(consignment, "note_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("units"), F.min("scanned_at").alias("oldest"))
    )


def _days_between(start: str, end: str) -> F.Column:
    """``end`` minus ``start`` in days, as a fraction; null if either is null."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(86_400_000_000.0)


def return_origins(ledger: DataFrame) -> DataFrame:
    """For each return, the latest earlier dispatch of the same unit and the days it was out.

    The window is one unit's own history, ordered oldest first.
    """
    before = Window.partitionBy("label").orderBy(*oldest_first()).rowsBetween(Window.unboundedPreceding, -1)
    origin = F.when(F.col("is_dispatch") == F.lit(True), F.struct("scan_id", "note_id", "scanned_at"))
    return (
        ledger.select("scan_id", "label", "note_id", "is_dispatch", "scanned_at", "seq")
        .withColumn("_origin", F.last(origin, ignorenulls=True).over(before))
        .filter(F.col("is_dispatch") == F.lit(False))
        .select(
            "scan_id",
            "label",
            "note_id",
            F.col("_origin.scan_id").alias("origin_scan_id"),
            F.col("_origin.note_id").alias("origin_note_id"),
            (
                F.timestamp_diff("MICROSECOND", F.col("_origin.scanned_at"), F.col("scanned_at")) / F.lit(86_400_000_000.0)
            ).alias("days_out"),
        )
    )


def state_conflicts(label_catalog: DataFrame, ledger: DataFrame, note_lines: DataFrame) -> DataFrame:
    """Catalog pairs whose scan state and status answer disagree on being dispatched."""
    state = label_state(ledger).select("label", "dispatched")
    return (
        status_snapshot(label_catalog, ledger, note_lines)
        .filter(~is_blank("label") & ~is_blank("family"))
        .join(state, "label", "left")
        .select(
            "label",
            "family",
            F.coalesce("dispatched", F.lit(False)).alias("scan_dispatched"),
            (F.col("outcome") == "DISPATCHED").alias("status_dispatched"),
        )
        .filter(F.col("scan_dispatched") != F.col("status_dispatched"))
    )


def label_cycles(ledger: DataFrame) -> DataFrame:
    """Per unit: dispatches, returns, first dispatch time, notes touched, and whether it is out."""
    counts = ledger.groupBy("label").agg(
        F.count(F.when(F.col("is_dispatch") == F.lit(True), 1)).alias("dispatches"),
        F.count(F.when(F.col("is_dispatch") == F.lit(False), 1)).alias("returns"),
        F.min(F.when(F.col("is_dispatch") == F.lit(True), F.col("scanned_at"))).alias("first_dispatch"),
        F.count_distinct("note_id").alias("notes"),
    )
    state = label_state(ledger).select("label", F.col("dispatched").alias("out_now"))
    return counts.join(state, "label").select("label", "dispatches", "returns", "first_dispatch", "notes", "out_now")


# DuckDB SQL stating what the operators above return; the tests compare both.

_NEWEST_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY scanned_at DESC NULLS FIRST, seq DESC) AS rn
  FROM ledger) WHERE rn = 1
"""

LABEL_STATE_SQL = f"""
SELECT label, coalesce(is_dispatch, false) AS dispatched, seq AS last_seq, note_id AS last_note_id,
       scanned_at AS last_scanned_at
FROM ({_NEWEST_SQL})
"""

LABEL_HISTORY_SQL = """
WITH pairs AS (
  SELECT label, family, product_name FROM (
    SELECT *, row_number() OVER (PARTITION BY label, family
                                 ORDER BY candidate_pos NULLS LAST, product_id NULLS LAST, product_name NULLS LAST) AS rn
    FROM label_catalog) WHERE rn = 1
), moves AS (
  SELECT label, CASE WHEN starts_with(product_name, 'COCINA') THEN 'COCINA' ELSE 'TERMOTANQUE' END AS family,
         scan_id, is_dispatch, scanned_at, seq, line_id
  FROM ledger
)
SELECT p.label, p.family, p.product_name, m.scan_id, m.is_dispatch, m.scanned_at, m.seq,
       l.note_id, l.note_no, l.customer_name
FROM pairs p LEFT JOIN moves m ON m.label = p.label AND m.family = p.family
LEFT JOIN note_lines l ON l.line_id = m.line_id
"""

LAST_MOVEMENT_SQL = f"""
SELECT label, family, product_name, scan_id, is_dispatch, scanned_at, seq, note_id, note_no, customer_name
FROM (SELECT *, row_number() OVER (PARTITION BY label, family ORDER BY scanned_at DESC NULLS FIRST, seq DESC) AS rn
      FROM ({LABEL_HISTORY_SQL})) WHERE rn = 1
"""


def _status_sql(requests: str) -> str:
    return f"""
WITH req AS ({requests}), lm AS ({LAST_MOVEMENT_SQL}),
j AS (
  SELECT r.label, r.family, lm.label IS NOT NULL AS known, lm.scan_id, lm.is_dispatch, lm.product_name,
         lm.customer_name, lm.note_no, lm.scanned_at
  FROM req r LEFT JOIN lm ON lm.label = r.label AND lm.family = r.family
), o AS (
  SELECT *, CASE WHEN coalesce(family, '') = '' THEN 'ABORTED'
                 WHEN coalesce(label, '') = '' THEN 'EMPTY_CODE'
                 WHEN NOT known THEN 'LABEL_NOT_FOUND'
                 WHEN scan_id IS NULL OR is_dispatch = false THEN 'AVAILABLE'
                 ELSE 'DISPATCHED' END AS outcome
  FROM j
)
SELECT label, family, outcome,
       CASE WHEN outcome IN ('AVAILABLE', 'DISPATCHED') THEN product_name END AS product_name,
       CASE WHEN outcome = 'DISPATCHED' THEN coalesce(customer_name, '') END AS customer_name,
       CASE WHEN outcome = 'DISPATCHED' THEN coalesce(note_no, '') END AS note_no,
       CASE WHEN outcome = 'DISPATCHED' THEN scanned_at END AS scanned_at
FROM o
"""


LABEL_STATUS_SQL = _status_sql("SELECT DISTINCT label, family FROM lookups")
STATUS_SNAPSHOT_SQL = _status_sql("SELECT DISTINCT label, family FROM label_catalog")

UNITS_IN_FIELD_SQL = f"""
SELECT customer_name, family, count(*) AS units FROM ({STATUS_SNAPSHOT_SQL})
WHERE outcome = 'DISPATCHED' GROUP BY 1, 2
"""

CONSIGNMENT_STOCK_SQL = f"""
WITH c AS (SELECT note_id, min(customer_id) AS customer_id FROM note_items WHERE consignment GROUP BY 1)
SELECT c.customer_id, count(*) AS units, min(n.scanned_at) AS oldest
FROM ({_NEWEST_SQL}) n JOIN c ON c.note_id = n.note_id
WHERE n.is_dispatch GROUP BY 1
"""

RETURN_ORIGINS_SQL = """
WITH o AS (
  SELECT r.scan_id, r.label, r.note_id, r.scanned_at,
         (SELECT d FROM (
            SELECT struct_pack(scan_id := d.scan_id, note_id := d.note_id, scanned_at := d.scanned_at) AS d,
                   row_number() OVER (ORDER BY d.scanned_at DESC NULLS FIRST, d.seq DESC) AS rn
            FROM ledger d
            WHERE d.label = r.label AND d.is_dispatch
              AND (CASE WHEN r.scanned_at IS NULL THEN d.scanned_at IS NOT NULL OR d.seq < r.seq
                        WHEN d.scanned_at IS NULL THEN false
                        ELSE d.scanned_at < r.scanned_at OR (d.scanned_at = r.scanned_at AND d.seq < r.seq) END)
          ) WHERE rn = 1) AS origin
  FROM ledger r WHERE r.is_dispatch = false
)
SELECT scan_id, label, note_id, origin.scan_id AS origin_scan_id, origin.note_id AS origin_note_id,
       epoch_us(scanned_at - origin.scanned_at) / 86400000000.0 AS days_out
FROM o
"""

STATE_CONFLICTS_SQL = f"""
WITH s AS ({STATUS_SNAPSHOT_SQL}), st AS ({LABEL_STATE_SQL})
SELECT * FROM (
  SELECT s.label, s.family, coalesce(st.dispatched, false) AS scan_dispatched,
         s.outcome = 'DISPATCHED' AS status_dispatched
  FROM s LEFT JOIN st ON st.label = s.label
  WHERE coalesce(s.label, '') <> '' AND coalesce(s.family, '') <> '')
WHERE scan_dispatched <> status_dispatched
"""

LABEL_CYCLES_SQL = f"""
SELECT l.label, count(*) FILTER (WHERE is_dispatch) AS dispatches,
       count(*) FILTER (WHERE is_dispatch = false) AS returns,
       min(scanned_at) FILTER (WHERE is_dispatch) AS first_dispatch,
       count(DISTINCT note_id) AS notes, any_value(st.dispatched) AS out_now
FROM ledger l JOIN ({LABEL_STATE_SQL}) st ON st.label = l.label
GROUP BY l.label
"""


def label_round_trips(ledger: DataFrame) -> DataFrame:
    """Each dispatch with the return that closes it: the unit's next directed row, when that
    row is a return. Dispatches not followed by a return are still open (null return)."""
    w = Window.partitionBy("label").orderBy(*oldest_first())
    directed = ledger.filter(F.col("is_dispatch").isNotNull()).select(
        "scan_id", "label", "note_id", "is_dispatch", "scanned_at", "seq"
    )
    nxt = directed.withColumn("_next", F.lead(F.struct("is_dispatch", "scan_id", "note_id", "scanned_at")).over(w))
    closes = F.col("_next.is_dispatch") == F.lit(False)
    return nxt.filter(F.col("is_dispatch")).select(
        "scan_id",
        "label",
        "note_id",
        F.col("scanned_at").alias("dispatched_at"),
        F.when(closes, F.col("_next.scan_id")).alias("return_scan_id"),
        F.when(closes, F.col("_next.note_id")).alias("return_note_id"),
        F.when(closes, F.col("_next.scanned_at")).alias("returned_at"),
        F.when(closes, _days_between("scanned_at", "_next.scanned_at")).alias("days_out"),
        F.coalesce(closes, F.lit(False)).alias("closed"),
    )


LABEL_ROUND_TRIPS_SQL = """
WITH d AS (
  SELECT scan_id, label, note_id, is_dispatch, scanned_at,
         lead(is_dispatch) OVER w AS n_dir, lead(scan_id) OVER w AS n_scan, lead(note_id) OVER w AS n_note,
         lead(scanned_at) OVER w AS n_at
  FROM ledger WHERE is_dispatch IS NOT NULL
  WINDOW w AS (PARTITION BY label ORDER BY scanned_at ASC NULLS LAST, seq ASC)
)
SELECT scan_id, label, note_id, scanned_at AS dispatched_at,
       CASE WHEN n_dir = false THEN n_scan END AS return_scan_id,
       CASE WHEN n_dir = false THEN n_note END AS return_note_id,
       CASE WHEN n_dir = false THEN n_at END AS returned_at,
       CASE WHEN n_dir = false THEN epoch_us(n_at - scanned_at) / 86400000000.0 END AS days_out,
       coalesce(n_dir = false, false) AS closed
FROM d WHERE is_dispatch
"""
