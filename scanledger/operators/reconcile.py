"""Ordered against scanned: per-line counts, orphan scans, totals and confirmation.

A note line is *visible* when its product has a products row whose extension has a
product_ext row; other lines are hidden from reconciliation (but a scanner still accepts
their product). Ledger rows with no line are *orphans*: they show in both directions' views,
whatever their own direction, and they block a dispatch confirmation.

Every count is aggregated from the ledger before it meets another table, so the largest
relation is reduced to one row per line and direction (with map-side partial aggregation,
which also absorbs a line or note that holds a large share of all scans) before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanledger.functions import both_directions, distinct_commands, whole_units

ITEM_FIELDS = ["position", "line_id", "product_id", "product_name", "scanned", "expected", "remaining"]


def visible_lines(note_lines: DataFrame, products: DataFrame, product_ext: DataFrame) -> DataFrame:
    """Lines whose product and extension both exist, with the extension description as name."""
    return (
        note_lines.select("line_id", "note_id", "product_id", "quantity")
        .join(products.select("product_id", "ext_id"), "product_id")
        .join(product_ext.select("ext_id", F.col("description").alias("product_name")), "ext_id")
        .drop("ext_id")
    )


def ledger_line_counts(ledger: DataFrame) -> DataFrame:
    """Ledger rows per (line_id, is_dispatch); undirected and lineless rows count nowhere."""
    return (
        ledger.filter(F.col("line_id").isNotNull() & F.col("is_dispatch").isNotNull())
        .groupBy("line_id", "is_dispatch")
        .agg(F.count(F.lit(1)).alias("scanned"))
    )


def _line_rows(note_lines: DataFrame, products: DataFrame, product_ext: DataFrame, ledger: DataFrame) -> DataFrame:
    """Visible lines in both directions with scanned, expected and the raw quantity."""
    lines = visible_lines(note_lines, products, product_ext).select("*", both_directions())
    return (
        lines.join(ledger_line_counts(ledger), ["line_id", "is_dispatch"], "left")
        .withColumn("scanned", F.coalesce("scanned", F.lit(0)).cast("long"))
        .withColumn("expected", F.coalesce(whole_units("quantity"), F.lit(0)).cast("long"))
    )


def line_counts(note_lines: DataFrame, products: DataFrame, product_ext: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per visible line and direction: ledger rows counted on it and the ordered whole units."""
    return _line_rows(note_lines, products, product_ext, ledger).select(
        "note_id", "line_id", "is_dispatch", "product_id", "product_name", "scanned", "expected"
    )


def orphan_counts(ledger: DataFrame) -> DataFrame:
    """Per note and ledger product name: scans on no line, shown identically in both directions."""
    return (
        ledger.filter(F.col("line_id").isNull())
        .groupBy("note_id", "product_name")
        .agg(F.count(F.lit(1)).alias("scanned"))
        .select("note_id", both_directions(), "product_name", "scanned")
    )


def _reconcile_rows(note_lines: DataFrame, products: DataFrame, product_ext: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile rows plus ``raw_remaining`` (null where the line has no quantity), for ordering."""
    lines = _line_rows(note_lines, products, product_ext, ledger).select(
        "note_id",
        "is_dispatch",
        "line_id",
        "product_id",
        "product_name",
        "scanned",
        "expected",
        F.when(F.col("quantity").isNull(), F.lit(0)).otherwise(F.col("expected") - F.col("scanned")).alias("remaining"),
        (whole_units("quantity") - F.col("scanned")).alias("raw_remaining"),
    )
    orphans = orphan_counts(ledger).select(
        "note_id",
        "is_dispatch",
        F.lit(None).cast("string").alias("line_id"),
        F.lit(None).cast("string").alias("product_id"),
        "product_name",
        "scanned",
        F.lit(0).cast("long").alias("expected"),
        (-F.col("scanned")).alias("remaining"),
        (-F.col("scanned")).alias("raw_remaining"),
    )
    return lines.unionByName(orphans)


def reconcile(note_lines: DataFrame, products: DataFrame, product_ext: DataFrame, ledger: DataFrame) -> DataFrame:
    """Line rows and orphan rows of every note in both directions, with remaining units."""
    return _reconcile_rows(note_lines, products, product_ext, ledger).drop("raw_remaining")


def _display_order() -> list[Column]:
    return [
        F.col("line_id").isNull().asc(),
        F.col("product_name").asc_nulls_last(),
        F.col("raw_remaining").desc_nulls_first(),
        F.col("line_id").asc(),
    ]


def positioned_reconcile(note_lines: DataFrame, products: DataFrame, product_ext: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile rows with their display ``position`` within note and direction.

    The window holds one note's reconcile rows (its lines plus one row per orphan product
    name), never its raw scans, so a busy note stays a small partition.
    """
    w = Window.partitionBy("note_id", "is_dispatch").orderBy(*_display_order())
    return (
        _reconcile_rows(note_lines, products, product_ext, ledger)
        .withColumn("position", F.row_number().over(w))
        .drop("raw_remaining")
    )


def order_reconciliation(note_lines: DataFrame, products: DataFrame, product_ext: DataFrame, ledger: DataFrame) -> DataFrame:
    """Display position of every reconcile row."""
    return positioned_reconcile(note_lines, products, product_ext, ledger).select(
        "note_id", "is_dispatch", "line_id", "product_name", "position"
    )


def _totals_by_note(recon: DataFrame) -> DataFrame:
    return recon.groupBy("note_id", "is_dispatch").agg(F.sum("scanned").cast("long").alias("total"))


def note_totals(
    note_items: DataFrame, note_lines: DataFrame, products: DataFrame, product_ext: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Units scanned per note and direction (orphans included) for every known note; 0 if none."""
    notes = (
        note_items.select("note_id")
        .unionByName(note_lines.select("note_id"))
        .unionByName(ledger.select("note_id"))
        .filter(F.col("note_id").isNotNull())
        .distinct()
        .select("note_id", both_directions())
    )
    totals = _totals_by_note(reconcile(note_lines, products, product_ext, ledger))
    return notes.join(totals, ["note_id", "is_dispatch"], "left").select(
        "note_id", "is_dispatch", F.coalesce("total", F.lit(0)).cast("long").alias("total")
    )


def valid_products(note_lines: DataFrame) -> DataFrame:
    """Every line of every note with its product, hidden lines and repeats included."""
    return note_lines.select("note_id", "line_id", "product_id")


def _listed_notes(note_items: DataFrame) -> DataFrame:
    return note_items.select("note_id").filter(F.col("note_id").isNotNull()).distinct().select("note_id", both_directions())


def note_detail(
    note_items: DataFrame, note_lines: DataFrame, products: DataFrame, product_ext: DataFrame, ledger: DataFrame
) -> DataFrame:
    """One record per listed note and direction: ordered rows, their total and valid products."""
    item = F.struct(*[F.col(c) for c in ITEM_FIELDS])
    items = (
        positioned_reconcile(note_lines, products, product_ext, ledger)
        .groupBy("note_id", "is_dispatch")
        .agg(F.sort_array(F.collect_list(item)).alias("items"), F.sum("scanned").cast("long").alias("total"))
    )
    accepted = (
        note_lines.groupBy("note_id")
        .agg(F.sort_array(F.collect_list(F.struct("line_pos", "line_id", "product_id"))).alias("_vp"))
        .select(
            "note_id",
            F.transform("_vp", lambda s: F.struct(s["line_id"].alias("line_id"), s["product_id"].alias("product_id"))).alias(
                "valid_products"
            ),
        )
    )
    empty_items = F.array().cast(
        "array<struct<position:int,line_id:string,product_id:string,product_name:string,"
        "scanned:bigint,expected:bigint,remaining:bigint>>"
    )
    empty_products = F.array().cast("array<struct<line_id:string,product_id:string>>")
    return (
        _listed_notes(note_items)
        .join(items, ["note_id", "is_dispatch"], "left")
        .join(accepted, "note_id", "left")
        .select(
            "note_id",
            "is_dispatch",
            F.coalesce("items", empty_items).alias("items"),
            F.coalesce("total", F.lit(0)).cast("long").alias("total"),
            F.when(F.col("is_dispatch"), F.coalesce("valid_products", empty_products)).alias("valid_products"),
        )
    )


def mismatched_notes(note_lines: DataFrame, products: DataFrame, product_ext: DataFrame, ledger: DataFrame) -> DataFrame:
    """Notes with a dispatch reconcile row whose scanned differs from expected."""
    return (
        reconcile(note_lines, products, product_ext, ledger)
        .filter(F.col("is_dispatch") & (F.col("scanned") != F.col("expected")))
        .select("note_id")
        .distinct()
        .withColumn("mismatch", F.lit(True))
    )


def confirm_dispatch(
    commands: DataFrame, note_lines: DataFrame, products: DataFrame, product_ext: DataFrame, ledger: DataFrame
) -> DataFrame:
    """QUANTITY_MISMATCH for a dispatch confirmation whose note is short or over anywhere, else OK."""
    confirms = distinct_commands(commands, "confirm", True).select("seq", "note_id")
    return confirms.join(mismatched_notes(note_lines, products, product_ext, ledger), "note_id", "left").select(
        "seq",
        "note_id",
        F.when(F.coalesce("mismatch", F.lit(False)), F.lit("QUANTITY_MISMATCH")).otherwise(F.lit("OK")).alias("outcome"),
    )


def confirm_return(commands: DataFrame) -> DataFrame:
    """Return confirmations always succeed and read no ledger."""
    return distinct_commands(commands, "confirm", False).select("seq", "note_id", F.lit("OK").alias("outcome"))


def note_completion(
    note_items: DataFrame, note_lines: DataFrame, products: DataFrame, product_ext: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Short, exact and over line counts per listed note and direction, and whether it confirms."""
    is_line = F.col("line_id").isNotNull()
    stats = (
        reconcile(note_lines, products, product_ext, ledger)
        .groupBy("note_id", "is_dispatch")
        .agg(
            F.count(F.when(is_line, 1)).alias("lines"),
            F.count(F.when(is_line & (F.col("scanned") < F.col("expected")), 1)).alias("short"),
            F.count(F.when(is_line & (F.col("scanned") == F.col("expected")), 1)).alias("exact"),
            F.count(F.when(is_line & (F.col("scanned") > F.col("expected")), 1)).alias("over"),
            F.sum(F.when(~is_line, F.col("scanned")).otherwise(0)).alias("orphans"),
            F.sum(F.when(is_line, F.col("expected")).otherwise(0)).alias("expected"),
            F.sum("scanned").alias("total"),
            F.bool_or(F.col("scanned") != F.col("expected")).alias("_mismatch"),
        )
    )
    zero = F.lit(0).cast("long")
    return _listed_notes(note_items).join(stats, ["note_id", "is_dispatch"], "left").select(
        "note_id",
        "is_dispatch",
        *[F.coalesce(c, zero).cast("long").alias(c) for c in ["lines", "short", "exact", "over", "orphans", "expected", "total"]],
        (~F.coalesce("_mismatch", F.lit(False))).alias("complete"),
    )


def overfilled_lines(note_lines: DataFrame, products: DataFrame, product_ext: DataFrame, ledger: DataFrame) -> DataFrame:
    """Visible lines that received more units than ordered, with the excess."""
    return (
        line_counts(note_lines, products, product_ext, ledger)
        .filter(F.col("scanned") > F.col("expected"))
        .select(
            "note_id",
            "line_id",
            "is_dispatch",
            "product_id",
            "scanned",
            "expected",
            (F.col("scanned") - F.col("expected")).alias("excess"),
        )
    )


def hidden_lines(note_lines: DataFrame, products: DataFrame, product_ext: DataFrame, ledger: DataFrame) -> DataFrame:
    """Lines missing from reconciliation, why, and the scans counted on them anyway."""
    ext = product_ext.select("ext_id", F.lit(True).alias("_has_ext"))
    prod = products.select("product_id", "ext_id", F.lit(True).alias("_has_product")).join(ext, "ext_id", "left")
    counts = (
        ledger_line_counts(ledger)
        .groupBy("line_id")
        .agg(
            F.sum(F.when(F.col("is_dispatch"), F.col("scanned")).otherwise(0)).alias("dispatch_scans"),
            F.sum(F.when(~F.col("is_dispatch"), F.col("scanned")).otherwise(0)).alias("return_scans"),
        )
    )
    return (
        note_lines.select("line_id", "note_id", "product_id")
        .join(prod, "product_id", "left")
        .filter(~F.coalesce("_has_ext", F.lit(False)))
        .join(counts, "line_id", "left")
        .select(
            "line_id",
            "note_id",
            "product_id",
            F.when(F.col("_has_product").isNull(), F.lit("NO_PRODUCT")).otherwise(F.lit("NO_EXTENSION")).alias("reason"),
            F.coalesce("dispatch_scans", F.lit(0)).cast("long").alias("dispatch_scans"),
            F.coalesce("return_scans", F.lit(0)).cast("long").alias("return_scans"),
        )
    )


# DuckDB SQL stating what the operators above return; the tests compare both.

LINE_COUNTS_SQL = """
WITH visible AS (
  SELECT l.line_id, l.note_id, l.product_id, x.description AS product_name, l.quantity
  FROM note_lines l JOIN products p ON p.product_id = l.product_id
  JOIN product_ext x ON x.ext_id = p.ext_id
), counts AS (
  SELECT line_id, is_dispatch, count(*) AS n FROM ledger
  WHERE line_id IS NOT NULL AND is_dispatch IS NOT NULL GROUP BY 1, 2
)
SELECT v.note_id, v.line_id, d.is_dispatch, v.product_id, v.product_name,
       CAST(coalesce(c.n, 0) AS BIGINT) AS scanned,
       CAST(coalesce(CAST(round(v.quantity, 0) AS BIGINT), 0) AS BIGINT) AS expected
FROM visible v CROSS JOIN (VALUES (true), (false)) d(is_dispatch)
LEFT JOIN counts c ON c.line_id = v.line_id AND c.is_dispatch = d.is_dispatch
"""

ORPHAN_COUNTS_SQL = """
SELECT o.note_id, d.is_dispatch, o.product_name, CAST(o.n AS BIGINT) AS scanned
FROM (SELECT note_id, product_name, count(*) AS n FROM ledger WHERE line_id IS NULL GROUP BY 1, 2) o
CROSS JOIN (VALUES (true), (false)) d(is_dispatch)
"""

RECONCILE_SQL = f"""
WITH lc AS ({LINE_COUNTS_SQL}), q AS (SELECT line_id, quantity FROM note_lines)
SELECT lc.note_id, lc.is_dispatch, lc.line_id, lc.product_id, lc.product_name, lc.scanned, lc.expected,
       CAST(CASE WHEN q.quantity IS NULL THEN 0 ELSE lc.expected - lc.scanned END AS BIGINT) AS remaining
FROM lc JOIN q USING (line_id)
UNION ALL
SELECT note_id, is_dispatch, NULL, NULL, product_name, scanned, CAST(0 AS BIGINT), -scanned
FROM ({ORPHAN_COUNTS_SQL})
"""

ORDER_RECONCILIATION_SQL = f"""
WITH r AS ({RECONCILE_SQL}), q AS (SELECT line_id, quantity FROM note_lines)
SELECT r.note_id, r.is_dispatch, r.line_id, r.product_name,
       CAST(row_number() OVER (PARTITION BY r.note_id, r.is_dispatch ORDER BY
            (r.line_id IS NULL), r.product_name ASC NULLS LAST,
            CASE WHEN r.line_id IS NOT NULL AND q.quantity IS NULL THEN NULL
                 ELSE r.expected - r.scanned END DESC NULLS FIRST,
            r.line_id ASC) AS INTEGER) AS position
FROM r LEFT JOIN q ON q.line_id = r.line_id
"""

NOTE_TOTALS_SQL = f"""
WITH notes AS (
  SELECT note_id FROM note_items UNION SELECT note_id FROM note_lines UNION SELECT note_id FROM ledger
), t AS (SELECT note_id, is_dispatch, sum(scanned) AS total FROM ({RECONCILE_SQL}) GROUP BY 1, 2)
SELECT n.note_id, d.is_dispatch, CAST(coalesce(t.total, 0) AS BIGINT) AS total
FROM notes n CROSS JOIN (VALUES (true), (false)) d(is_dispatch)
LEFT JOIN t ON t.note_id = n.note_id AND t.is_dispatch = d.is_dispatch
WHERE n.note_id IS NOT NULL
"""

VALID_PRODUCTS_SQL = "SELECT note_id, line_id, product_id FROM note_lines"

CONFIRM_DISPATCH_SQL = f"""
WITH c AS (SELECT DISTINCT seq, note_id FROM commands WHERE op = 'confirm' AND is_dispatch),
bad AS (SELECT DISTINCT note_id FROM ({RECONCILE_SQL}) WHERE is_dispatch AND scanned <> expected)
SELECT c.seq, c.note_id,
       CASE WHEN c.note_id IN (SELECT note_id FROM bad) THEN 'QUANTITY_MISMATCH' ELSE 'OK' END AS outcome
FROM c
"""

CONFIRM_RETURN_SQL = """
SELECT DISTINCT seq, note_id, 'OK' AS outcome FROM commands WHERE op = 'confirm' AND NOT is_dispatch
"""

NOTE_COMPLETION_SQL = f"""
WITH r AS ({RECONCILE_SQL}),
s AS (
  SELECT note_id, is_dispatch,
         count(line_id) AS lines,
         count(*) FILTER (WHERE line_id IS NOT NULL AND scanned < expected) AS short,
         count(*) FILTER (WHERE line_id IS NOT NULL AND scanned = expected) AS exact,
         count(*) FILTER (WHERE line_id IS NOT NULL AND scanned > expected) AS over,
         coalesce(sum(scanned) FILTER (WHERE line_id IS NULL), 0) AS orphans,
         coalesce(sum(expected) FILTER (WHERE line_id IS NOT NULL), 0) AS expected,
         sum(scanned) AS total,
         bool_or(scanned <> expected) AS mismatch
  FROM r GROUP BY 1, 2
), n AS (SELECT DISTINCT note_id FROM note_items)
SELECT n.note_id, d.is_dispatch,
       CAST(coalesce(s.lines, 0) AS BIGINT) AS lines, CAST(coalesce(s.short, 0) AS BIGINT) AS short,
       CAST(coalesce(s.exact, 0) AS BIGINT) AS exact, CAST(coalesce(s.over, 0) AS BIGINT) AS over,
       CAST(coalesce(s.orphans, 0) AS BIGINT) AS orphans, CAST(coalesce(s.expected, 0) AS BIGINT) AS expected,
       CAST(coalesce(s.total, 0) AS BIGINT) AS total, NOT coalesce(s.mismatch, false) AS complete
FROM n CROSS JOIN (VALUES (true), (false)) d(is_dispatch)
LEFT JOIN s ON s.note_id = n.note_id AND s.is_dispatch = d.is_dispatch
"""

OVERFILLED_LINES_SQL = f"""
SELECT note_id, line_id, is_dispatch, product_id, scanned, expected, scanned - expected AS excess
FROM ({LINE_COUNTS_SQL}) WHERE scanned > expected
"""

HIDDEN_LINES_SQL = """
WITH c AS (
  SELECT line_id, count(*) FILTER (WHERE is_dispatch) AS d, count(*) FILTER (WHERE NOT is_dispatch) AS r
  FROM ledger WHERE line_id IS NOT NULL GROUP BY 1
)
SELECT l.line_id, l.note_id, l.product_id,
       CASE WHEN p.product_id IS NULL THEN 'NO_PRODUCT' ELSE 'NO_EXTENSION' END AS reason,
       CAST(coalesce(c.d, 0) AS BIGINT) AS dispatch_scans, CAST(coalesce(c.r, 0) AS BIGINT) AS return_scans
FROM note_lines l
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN product_ext x ON x.ext_id = p.ext_id
LEFT JOIN c ON c.line_id = l.line_id
WHERE x.ext_id IS NULL
"""
