"""Small column rules that several operators must apply identically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Family names of the two product lines, and the name prefix that marks a cooker when the
# family has to be read off a ledger row's product name.
COOKER = "COCINA"
WATER_HEATER = "TERMOTANQUE"


def is_blank(c: Column | str) -> Column:
    """True for null or the empty string; no trimming, so ' ' is not blank."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit("")) == ""


def derived_family(
    name: Column | str, prefix: str = COOKER, matched: str = COOKER, fallback: str = WATER_HEATER
) -> Column:
    """Family guessed from a product name: case-sensitive prefix test, null names fall back."""
    name = F.col(name) if isinstance(name, str) else name
    return F.when(name.startswith(prefix), F.lit(matched)).otherwise(F.lit(fallback))


def whole_units(quantity: Column | str) -> Column:
    """Ordered quantity as a whole number: decimals round half away from zero (2.5 -> 3)."""
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.round(quantity, 0).cast("long")


def text_flag(c: Column | str) -> Column:
    """A textual boolean: true only for 'true' or '1' exactly; anything else, null included, is false."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.isin("true", "1"), F.lit(False))


def newest_first(time_col: str = "scanned_at", seq_col: str = "seq") -> list[Column]:
    """Ledger recency: latest time first, an undated row counting as newest, then highest seq."""
    return [F.col(time_col).desc_nulls_first(), F.col(seq_col).desc()]


def oldest_first(time_col: str = "scanned_at", seq_col: str = "seq") -> list[Column]:
    """Chronological order of a unit's rows: time ascending with undated rows last, then seq."""
    return [F.col(time_col).asc_nulls_last(), F.col(seq_col).asc()]


def both_directions(name: str = "is_dispatch") -> Column:
    """Generator giving each row once per direction (dispatch true, return false)."""
    return F.explode(F.array(F.lit(True), F.lit(False))).alias(name)


def top_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """First row per key under ``order``.

    Planned as a ranking window with a row-number filter, which Spark turns into a partial
    per-partition group limit before the shuffle, so a key with many rows sends at most one
    row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def distinct_commands(commands: DataFrame, op: str | None = None, is_dispatch: bool | None = None) -> DataFrame:
    """Commands of one kind, one row per seq (redelivered copies share their seq)."""
    df = commands
    if op is not None:
        df = df.filter(F.col("op") == op)
    if is_dispatch is not None:
        df = df.filter(F.col("is_dispatch") == F.lit(is_dispatch))
    return df.dropDuplicates(["seq"])
