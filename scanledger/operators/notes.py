"""Note lists shown to workers, and resolution of the note numbers they type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.functions import both_directions

DISPATCH_LIST_COLUMNS = ["note_no", "customer_name", "note_id", "customer_id", "family", "consignment"]
RETURN_LIST_COLUMNS = ["note_no", "customer_name", "note_id", "customer_id", "family"]


def dispatch_notes(note_items: DataFrame) -> DataFrame:
    """Distinct note, customer, family and consignment rows of notes that allow dispatch.

    A null flag lists the note nowhere; a note with two families is listed twice.
    """
    return note_items.filter(F.col("allows_dispatch") == F.lit(True)).select(*DISPATCH_LIST_COLUMNS).distinct()


def return_notes(note_items: DataFrame) -> DataFrame:
    """Distinct note, customer and family rows of return notes (allows_dispatch false)."""
    return note_items.filter(F.col("allows_dispatch") == F.lit(False)).select(*RETURN_LIST_COLUMNS).distinct()


def match_notes(commands: DataFrame, note_items: DataFrame) -> DataFrame:
    """First listed note whose number equals each typed search text, in both lists.

    Exact text comparison. Ties go to the lowest note_id, family, customer_id and
    customer_name (nulls last), then consignment false before true before null.
    """
    listed = (
        dispatch_notes(note_items)
        .withColumn("is_dispatch", F.lit(True))
        .unionByName(return_notes(note_items).withColumn("consignment", F.lit(None).cast("boolean")).withColumn("is_dispatch", F.lit(False)))
        .withColumnRenamed("note_no", "search")
        .withColumn("_hit", F.lit(True))
    )
    searches = (
        commands.filter((F.col("op") == "scan") & F.col("note_no").isNotNull())
        .select(F.col("note_no").alias("search"))
        .distinct()
        .select("search", both_directions())
    )
    # Ordering key as a struct so the first match is a plain min aggregate (partial per task).
    rank = F.struct(
        F.col("note_id").isNull(), F.col("note_id"),
        F.col("family").isNull(), F.col("family"),
        F.col("customer_id").isNull(), F.col("customer_id"),
        F.col("customer_name").isNull(), F.col("customer_name"),
        F.col("consignment").isNull(), F.col("consignment"),
    )
    first = (
        listed.groupBy("search", "is_dispatch")
        .agg(F.min(F.struct(rank.alias("k"), F.struct("note_id", "customer_id", "customer_name", "family", "consignment").alias("v"))).alias("m"))
        .select("search", "is_dispatch", F.lit(True).alias("_hit"), "m.v.*")
    )
    return searches.join(first, ["search", "is_dispatch"], "left").select(
        "search",
        "is_dispatch",
        F.coalesce("_hit", F.lit(False)).alias("matched"),
        "note_id",
        "customer_id",
        "customer_name",
        "family",
        "consignment",
    )


DISPATCH_NOTES_SQL = """
SELECT DISTINCT note_no, customer_name, note_id, customer_id, family, consignment
FROM note_items WHERE allows_dispatch
"""

RETURN_NOTES_SQL = """
SELECT DISTINCT note_no, customer_name, note_id, customer_id, family
FROM note_items WHERE allows_dispatch = false
"""

MATCH_NOTES_SQL = f"""
WITH lists AS (
  SELECT *, true AS is_dispatch FROM ({DISPATCH_NOTES_SQL})
  UNION ALL
  SELECT *, NULL::BOOLEAN AS consignment, false AS is_dispatch FROM ({RETURN_NOTES_SQL})
), s AS (
  SELECT DISTINCT note_no AS search FROM commands WHERE op = 'scan' AND note_no IS NOT NULL
), ranked AS (
  SELECT s.search, d.is_dispatch, l.note_id, l.customer_id, l.customer_name, l.family, l.consignment,
         l.note_no IS NOT NULL AS hit,
         row_number() OVER (PARTITION BY s.search, d.is_dispatch ORDER BY l.note_id NULLS LAST,
             l.family NULLS LAST, l.customer_id NULLS LAST, l.customer_name NULLS LAST,
             l.consignment NULLS LAST) AS rn
  FROM s CROSS JOIN (VALUES (true), (false)) d(is_dispatch)
  LEFT JOIN lists l ON l.note_no = s.search AND l.is_dispatch = d.is_dispatch
)
SELECT search, is_dispatch, hit AS matched, note_id, customer_id, customer_name, family, consignment
FROM ranked WHERE rn = 1
"""
