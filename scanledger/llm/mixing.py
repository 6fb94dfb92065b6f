"""Choose how often to take each document so that every source reaches its share of the words.

Sources get targets by weight. A source's documents are all taken a whole number of times; what
is still missing is filled with one more copy of some of them. Which ones is a subset-sum problem
over the number of documents of each exact length: most are chosen in proportion, and a bounded
knapsack settles the last words. A seeded hash then picks the documents of each length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanledger.llm.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
#: Words of each source that are left to the knapsack.
LAST_WORDS = 4096
#: Documents of one length and source that are ranked together.
RANKED = 10_000


def targets(sizes: list[tuple[str | None, int]], weights: tuple[int, ...] = (1, 2, 3), most: int = MAX_COPIES) -> dict[str | None, float]:
    """Share the sum of all sizes among the sources, by repeating weights in order of name.

    No target exceeds ``most`` times the source's size; what is above goes to the others.
    """
    order = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {source: weights[i % len(weights)] for i, (source, _) in enumerate(order)}
    size, found = dict(order), {}
    left, open_ = float(sum(size.values())), set(size)
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > most * size[s]]
        if not full:
            return found | {s: left * weight[s] / total for s in open_}
        for s in full:
            found[s] = float(most * size[s])
            open_.remove(s)
        left = max(0.0, sum(size.values()) - sum(found.values()))
    return found


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take for a sum close to ``budget``, never above it."""
    total = int((lengths * counts).sum())
    if not total or budget <= 0:
        return np.zeros(len(lengths), np.int64)
    taken = np.array([int(c) * max(budget - LAST_WORDS, 0) // total for c in counts], np.int64)
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths):
        if lengths[i]:
            more = max(0, min(int(counts[i] - taken[i]), (left - LAST_WORDS) // int(lengths[i])))
            taken[i] += more
            left -= more * int(lengths[i])
    # Bit v of ``reach`` says that some choice so far has v words.
    reach, steps, wanted = 1, [], (1 << (left + 1)) - 1
    for i in np.argsort(lengths):
        if not 0 < lengths[i] <= left or reach >> left & 1:
            continue
        rest, piece = min(int(counts[i] - taken[i]), left // int(lengths[i])), 1
        while rest:
            piece = min(piece, rest)
            steps.append((reach, i, piece))
            reach |= (reach << piece * int(lengths[i])) & wanted
            rest, piece = rest - piece, piece * 2
    at = reach.bit_length() - 1
    for before, i, piece in reversed(steps):
        if not before >> at & 1:
            taken[i] += piece
            at -= piece * int(lengths[i])
    return taken


def _plan(rows: pd.DataFrame) -> pd.DataFrame:
    budget = int(round(rows["target"].iloc[0])) - int(rows["whole"].iloc[0] * rows["source_size"].iloc[0])
    return rows.assign(extra=fill(rows["size"].to_numpy(), rows["n"].to_numpy(), budget))


def _with_keys(documents: DataFrame) -> DataFrame:
    """Give each row a hash of all its columns."""
    return documents.withColumn("_row", F.xxhash64(*(F.struct(F.col(f"`{c}`")) for c in documents.columns)))


def mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """Per document: size (words), source_size, target (of its source), copies and taken (words).

    Reruns give the same mix for the same ``seed``. A null text has size 0. A null source is one
    more source, the last in order. Documents without words are taken as often as all of their
    source are. Repeated rows count and are chosen one by one; ``row`` is a hash of all columns.
    """
    spark = documents.sparkSession
    named = _with_keys(documents).select(
        "doc_id", F.col("_row").alias("row"), F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    )
    sizes = materialize(named.withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "row")), "document_sizes")
    lengths = materialize(sizes.groupBy("key", "size").agg(F.count("*").alias("n")), "document_lengths")
    found = lengths.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("s")).collect()
    goal = targets([(r.key[1:] if r.key else None, r.s) for r in found], weights)
    sources = []
    for r in found:
        target = goal[r.key[1:] if r.key else None]
        sources.append((r.key, r.s, target, min(MAX_COPIES, int(target // r.s)) if r.s else 0))
    table = spark.createDataFrame(sources, "key string, source_size bigint, target double, whole bigint")
    plan = lengths.join(table, "key").groupBy("key").applyInPandas(
        _plan, "key string, size bigint, n bigint, source_size bigint, target double, whole bigint, extra bigint"
    )
    # Many documents can have one source and length: they are ranked in bins of bounded size.
    bins = -(-(lengths.agg(F.max("n")).first()[0] or 1) // RANKED)
    binned = sizes.withColumn("bin", F.pmod("order", F.lit(bins)))
    earlier = Window.partitionBy("key", "size").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    filled = binned.groupBy("key", "size", "bin").agg(F.count("*").alias("here")).withColumn("before", F.coalesce(F.sum("here").over(earlier), F.lit(0)))
    shares = filled.join(plan, ["key", "size"]).select("key", "size", "bin", "source_size", "target", "whole", (F.col("extra") - F.col("before")).alias("open"))
    rank = F.row_number().over(Window.partitionBy("key", "size", "bin").orderBy("order"))
    chosen = binned.withColumn("rank", rank).join(shares, ["key", "size", "bin"])
    copies = chosen.withColumn("copies", F.col("whole") + (F.col("rank") <= F.col("open")).cast("bigint"))
    return copies.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "row")


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    copies = mix(documents, weights, seed).groupBy("row").agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    # Equal rows are first merged, as their copies are summed.
    whole = F.first(F.struct(*(F.col(f"`{c}`") for c in documents.columns))).alias("document")
    merged = _with_keys(documents).groupBy(F.col("_row").alias("row")).agg(whole)
    repeated = merged.join(copies, "row").select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document"))
    return repeated.select("document.*")


def mix_report(documents: DataFrame) -> DataFrame:
    return mix(documents).select("doc_id", "size", "source_size", "target", "taken", "copies")
