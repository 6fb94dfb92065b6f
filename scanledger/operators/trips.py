"""How long units stay out: return curves per product, and days on which return rates changed."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A split must gain this much likelihood: chance alone does so once in a hundred times.
LEAST_GAIN = 6.63


def trips(ledger: DataFrame) -> DataFrame:
    """Every dispatch with the time until its end: product_id, scanned_at, ``returned`` and ``lasted``.

    A trip ends at the unit's next row, as returned if that is a return. One that is still going on has
    lasted until the latest row of all. Rows without a time or direction are left out.
    """
    rows = ledger.filter(F.col("scanned_at").isNotNull() & F.col("is_dispatch").isNotNull())
    latest = rows.agg(F.max("scanned_at")).first()[0]
    unit = Window.partitionBy("label").orderBy("scanned_at", "seq")
    following = rows.select(
        "product_id", "is_dispatch", "scanned_at", F.lead("is_dispatch").over(unit).alias("_next"), F.lead("scanned_at").over(unit).alias("_until")
    )
    until = F.coalesce("_until", F.lit(latest).cast("timestamp_ntz"))
    return following.filter("is_dispatch").select(
        "product_id", "scanned_at", F.coalesce(~F.col("_next"), F.lit(False)).alias("returned"), (until - F.col("scanned_at")).alias("lasted")
    )


def return_curve(ledger: DataFrame) -> DataFrame:
    """Per product and number of days: the share of units back by then.

    Units still out count only for as long as they have been out (the product-limit estimate), so
    recent dispatches don't make returns look rarer.
    """
    days = F.extract(F.lit("DAY"), F.col("lasted")).cast("bigint")
    by_days = trips(ledger).groupBy("product_id", days.alias("days")).agg(F.count("*").alias("ended"), F.count_if("returned").alias("returned"))
    product = Window.partitionBy("product_id").orderBy("days")
    as_long = F.sum("ended").over(product.rowsBetween(0, Window.unboundedFollowing))
    back = by_days.withColumn("at_risk", as_long).filter("returned > 0")
    share = 1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(product)
    return back.select("product_id", "days", "at_risk", "returned", share.alias("share_back"))


def _loss(n: int, k: int) -> float:
    return sum(x * math.log(x / n) for x in (k, n - k) if x)


def _periods(daily: pd.DataFrame) -> Iterator[tuple[int, int, int]]:
    """First row, trips and returns of each final period of a product's days."""
    n, k = ([0, *daily[c].cumsum().tolist()] for c in ("trips", "back"))
    open_ = [(0, len(daily))]
    while open_:
        a, b = open_.pop()
        whole, best, at = _loss(n[b] - n[a], k[b] - k[a]), 0.0, None
        for i in range(a + 1, b):
            gain = 2 * (_loss(n[i] - n[a], k[i] - k[a]) + _loss(n[b] - n[i], k[b] - k[i]) - whole)
            if gain > best + 1e-9:
                best, at = gain, i
        if at is not None and best >= LEAST_GAIN:
            open_ += [(at, b), (a, at)]
        else:
            yield a, n[b] - n[a], k[b] - k[a]


def _shifts(daily: pd.DataFrame) -> pd.DataFrame:
    """The days that split one product's trips; it has a row per day, however many its trips are."""
    daily = daily.sort_values("day", ignore_index=True)
    found = list(_periods(daily))
    rows = [(daily.product_id[0], daily.day[a], k0 / n0, k / n) for (_, n0, k0), (a, n, k) in zip(found, found[1:])]
    return pd.DataFrame(rows, columns=["product_id", "shift_day", "rate_before", "rate_after"])


def return_rate_shifts(ledger: DataFrame, within_days: int = 90) -> DataFrame:
    """Per product, the dispatch days from which its units came back more or less often.

    Only trips that began at least ``within_days`` ago count; one came back if it was returned within
    that time. A product's days are split where the two rates differ most clearly, again and again
    until no split is clear enough.
    """
    latest = ledger.filter("is_dispatch IS NOT NULL").agg(F.max("scanned_at")).first()[0]
    within = F.make_dt_interval(F.lit(within_days))
    known = trips(ledger).filter(F.col("scanned_at") <= F.lit(latest).cast("timestamp_ntz") - within)
    daily = known.groupBy("product_id", F.to_date("scanned_at").alias("day")).agg(
        F.count("*").alias("trips"), F.count_if(F.col("returned") & (F.col("lasted") <= within)).alias("back")
    )
    return daily.groupBy("product_id").applyInPandas(_shifts, "product_id string, shift_day date, rate_before double, rate_after double")


RETURN_CURVE_SQL = """
WITH d AS (SELECT * FROM ledger WHERE scanned_at IS NOT NULL AND is_dispatch IS NOT NULL),
t AS (
  SELECT product_id, is_dispatch, scanned_at, lead(is_dispatch) OVER w AS n_dir, lead(scanned_at) OVER w AS n_at
  FROM d WINDOW w AS (PARTITION BY label ORDER BY scanned_at, seq)
),
e AS (
  SELECT product_id, coalesce(NOT n_dir, false) AS returned,
         epoch_us(coalesce(n_at, (SELECT max(scanned_at) FROM d)) - scanned_at) // 86400000000 AS days
  FROM t WHERE is_dispatch
),
c AS (
  SELECT r.product_id, r.days, count(*) AS at_risk, count(*) FILTER (o.returned AND o.days = r.days) AS returned
  FROM (SELECT DISTINCT product_id, days FROM e WHERE returned) r
  JOIN e o ON o.product_id IS NOT DISTINCT FROM r.product_id AND o.days >= r.days GROUP BY ALL
)
SELECT product_id, days, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY product_id ORDER BY days) AS share_back FROM c
"""
