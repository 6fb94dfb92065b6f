"""Repairs of the ledger: orphan scans put on the note line they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.operators.reconcile import LINE_COUNTS_SQL, line_counts
from scanledger.operators.running import running_aggregate
from scanledger.operators.validate import _FIRST_LINES_SQL, first_lines

PLACED_COLUMNS = ["scan_id", "seq", "note_id", "is_dispatch", "label", "product_id", "line_id"]


def place_orphans(ledger: DataFrame, note_lines: DataFrame, products: DataFrame, product_ext: DataFrame) -> DataFrame:
    """Every orphan scan with the line it belongs on, or null where it has none or no room is left.

    Orphans are placed in seq order on the first line of their note with their product. A line
    with room for k more units takes the first k of them. Hidden lines, and lines already above
    their quantity, take all, as they do when units are scanned.
    """
    orphans = ledger.filter(F.col("line_id").isNull()).select(*PLACED_COLUMNS[:-1])
    # Rows without a product or direction can have no line; kept out of the join, where they would share a key.
    complete = F.col("product_id").isNotNull() & F.col("is_dispatch").isNotNull()
    room = line_counts(note_lines, products, product_ext, ledger).select(
        "line_id", "is_dispatch", (F.col("expected") - F.col("scanned")).alias("_room")
    )
    wanted = (
        orphans.filter(complete)
        .join(first_lines(note_lines), ["note_id", "product_id"])
        .join(room, ["line_id", "is_dispatch"], "left")
        .withColumn("_one", F.lit(1))
    )
    nth = running_aggregate(wanted, "seq", "_one", "_nth", keys=["line_id", "is_dispatch"])
    fits = F.col("_room").isNull() | (F.col("_room") < 0) | (F.col("_nth") <= F.col("_room"))
    placed = nth.filter(fits).select("scan_id", "line_id")
    return orphans.join(placed, "scan_id", "left").select(*PLACED_COLUMNS)


def repaired_ledger(ledger: DataFrame, placed: DataFrame) -> DataFrame:
    """The ledger with the placed orphans on their lines; all else is unchanged."""
    found = placed.filter(F.col("line_id").isNotNull()).select("scan_id", F.col("line_id").alias("_found"))
    return ledger.join(found, "scan_id", "left").withColumn("line_id", F.coalesce("line_id", "_found")).select(*ledger.columns)


PLACE_ORPHANS_SQL = f"""
WITH o AS (
  SELECT g.scan_id, g.seq, g.note_id, g.is_dispatch, g.label, g.product_id, f.line_id AS target
  FROM ledger g LEFT JOIN ({_FIRST_LINES_SQL}) f
    ON f.note_id = g.note_id AND f.product_id = g.product_id AND g.is_dispatch IS NOT NULL
  WHERE g.line_id IS NULL
), r AS (
  SELECT o.*, c.expected - c.scanned AS room, row_number() OVER (PARTITION BY o.target, o.is_dispatch ORDER BY o.seq) AS nth
  FROM o LEFT JOIN ({LINE_COUNTS_SQL}) c ON c.line_id = o.target AND c.is_dispatch = o.is_dispatch
)
SELECT scan_id, seq, note_id, is_dispatch, label, product_id,
       CASE WHEN room IS NULL OR room < 0 OR nth <= room THEN target END AS line_id
FROM r
"""
