"""When notes are being loaded: sessions of scans without a long pause, and how many run at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanledger.operators.running import running_aggregate

PAUSE = "30 minutes"
PART_KEYS = ["note_id", "is_dispatch", "part"]


def session_parts(ledger: DataFrame) -> DataFrame:
    """Scans by note, direction, label and ``part``, the half hour they fall in.

    Scans of one part are never further apart than a pause, so they share a session. A note has as many
    parts as half hours, however many scans it has. Parts of several tables can be added up.
    """
    timed = ledger.filter(F.col("scanned_at").isNotNull() & F.col("is_dispatch").isNotNull())
    return timed.groupBy("note_id", "is_dispatch", F.window("scanned_at", PAUSE)["start"].alias("part"), "label").agg(
        F.min("scanned_at").alias("first_at"), F.max("scanned_at").alias("last_at"), F.count("*").alias("scans")
    )


def sessions_of(parts: DataFrame) -> DataFrame:
    """The sessions that scans in :func:`session_parts` make up."""
    whole = parts.groupBy(*PART_KEYS).agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("scans").alias("scans"))
    note = Window.partitionBy("note_id", "is_dispatch").orderBy("part")
    before = F.lag("last_at").over(note)
    begins = before.isNull() | (F.col("first_at") - before > F.expr(f"INTERVAL {PAUSE}"))
    marked = whole.withColumn("_begins", F.when(begins, F.col("first_at")))
    placed = marked.withColumn("started_at", F.last("_begins", ignorenulls=True).over(note))
    session = ["note_id", "is_dispatch", "started_at"]
    spans = placed.groupBy(*session).agg(F.max("last_at").alias("ended_at"), F.sum("scans").alias("scans"))
    units = parts.join(placed.select(*PART_KEYS, "started_at"), PART_KEYS).groupBy(*session).agg(F.count_distinct("label").alias("units"))
    return spans.join(units, session).select(*session, "ended_at", "scans", "units")


def loading_sessions(ledger: DataFrame) -> DataFrame:
    """Per note and direction, its runs of scans with no pause of more than 30 minutes."""
    return sessions_of(session_parts(ledger))


def loading_peaks(ledger: DataFrame) -> DataFrame:
    """Per day: how many notes were loaded, the most at one moment, and when that was first so.

    A note open for dispatch and return at once counts once; a session past midnight counts on
    each of its days.
    """
    note = Window.partitionBy("note_id").orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(note.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (F.col("started_at") > reached)
    runs = loading_sessions(ledger).withColumn("_begins", F.when(begins, F.col("started_at")))
    runs = runs.withColumn("_run", F.last("_begins", ignorenulls=True).over(note)).groupBy("note_id", "_run").agg(F.max("ended_at").alias("end"))
    days = runs.select("note_id", "_run", "end", F.explode(F.sequence(F.to_date("_run"), F.to_date("end"))).alias("day"))
    opened = F.greatest(F.col("_run"), F.col("day").cast("timestamp_ntz"))
    closed = F.when(F.to_date("end") == F.col("day"), F.col("end"))
    # Notes close after all that open at the same instant have opened.
    steps = F.explode(F.array(F.struct(opened.alias("at"), F.lit(0).alias("closes")), F.struct(closed.alias("at"), F.lit(1).alias("closes"))))
    moves = days.select("day", steps.alias("when")).filter("when.at IS NOT NULL").groupBy("day", "when").agg(F.sum(F.lit(1)).alias("n"))
    moves = moves.withColumn("change", F.when(F.col("when.closes") == 1, -F.col("n")).otherwise(F.col("n")))
    open_notes = running_aggregate(moves, "when", "change", "open", keys=["day"])
    peaks = open_notes.filter("when.closes = 0").groupBy("day").agg(F.min(F.struct((-F.col("open")).alias("order"), "when.at")).alias("top"))
    notes = days.groupBy("day").agg(F.count_distinct("note_id").alias("notes"))
    return notes.join(peaks, "day").select("day", "notes", (-F.col("top.order")).alias("peak"), F.col("top.at").alias("peak_at"))


LOADING_SESSIONS_SQL = """
WITH g AS (
  SELECT note_id, is_dispatch, scanned_at, seq, label,
         coalesce(scanned_at - lag(scanned_at) OVER w > INTERVAL 30 MINUTE, true)::int AS fresh
  FROM ledger WHERE scanned_at IS NOT NULL AND is_dispatch IS NOT NULL
  WINDOW w AS (PARTITION BY note_id, is_dispatch ORDER BY scanned_at, seq)
),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY note_id, is_dispatch ORDER BY scanned_at, seq) AS n FROM g)
SELECT note_id, is_dispatch, min(scanned_at) AS started_at, max(scanned_at) AS ended_at, count(*) AS scans, count(DISTINCT label) AS units
FROM s GROUP BY note_id, is_dispatch, n
"""

LOADING_PEAKS_SQL = f"""
WITH s AS ({LOADING_SESSIONS_SQL}),
d AS (SELECT note_id, started_at, ended_at, unnest(generate_series(date_trunc('day', started_at), ended_at, INTERVAL 1 DAY))::date AS day FROM s),
i AS (SELECT DISTINCT day, greatest(started_at, day::timestamp) AS moment FROM d),
c AS (
  SELECT i.day, i.moment, count(DISTINCT note_id) AS n
  FROM i JOIN d ON d.day = i.day AND d.started_at <= i.moment AND d.ended_at >= i.moment GROUP BY ALL
)
SELECT day, (SELECT count(DISTINCT note_id) FROM d WHERE d.day = c.day) AS notes, max(n) AS peak, arg_min(moment, (-n, moment)) AS peak_at
FROM c GROUP BY day
"""
