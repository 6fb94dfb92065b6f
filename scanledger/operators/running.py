"""Running (prefix) aggregates that stay parallel when one key, or no key, holds most rows.

A plain ``Window.partitionBy(key).orderBy(seq)`` frame puts all rows of a key into one task,
and an unpartitioned window puts the whole table there. Here the rows are cut into blocks,
consecutive ranges of the ordering column with about ``ROWS_PER_BLOCK`` rows each, so there
are more blocks the more rows there are. Each (key, block) is aggregated on its own, a block's
offset is the aggregate of all earlier blocks of its key, and each row combines its block's
offset with a window inside its block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanledger.session import shared_dir

ROWS_PER_BLOCK = 1_000_000
KEY_GROUPS = 4096

_AGGREGATES = {"sum": F.sum, "max": F.max}


def with_blocks(df: DataFrame, order_col: str, blocks: int | None = None) -> tuple[DataFrame, int]:
    """``df`` with ``_block``, numbered along ``order_col``, and the number of blocks.

    Rows with equal ``order_col`` share a block. The result is checkpointed: ranges come from a
    sample, so a recomputed row could otherwise land in another block than its neighbours.
    """
    shared_dir(df.sparkSession)
    if blocks is None:
        df = df.checkpoint()
        blocks = max(1, -(-df.count() // ROWS_PER_BLOCK))
        if blocks == 1:
            return df.withColumn("_block", F.lit(0)), 1
    ranged = df.repartitionByRange(blocks, order_col).withColumn("_block", F.spark_partition_id())
    return ranged.checkpoint(), blocks


def blocks_needed(df: DataFrame, blocks: int, keys: Sequence[str]) -> int:
    """``blocks`` if some key of ``df`` may have more rows than a block should, else 1: plain windows then do.

    Keys are counted by groups of their hashes, so that a few numbers move instead of all keys."""
    if blocks == 1:
        return 1
    group = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)).alias("_group")
    most = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0
    return blocks if most > ROWS_PER_BLOCK else 1


def running_in_blocks(
    df: DataFrame,
    blocks: int,
    order: Sequence[str],
    value_col: str,
    out_col: str,
    how: str = "sum",
    keys: Sequence[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """The running aggregate of ``running_aggregate`` over rows that already have a ``_block``.

    With several blocks ``df`` is read twice, so store it first if it is itself a running aggregate.
    """
    agg, keys = _AGGREGATES[how], list(keys)
    block_keys = [*keys, "_block"]
    inside = Window.partitionBy(*block_keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    out = df.withColumn("_inside", agg(value_col).over(inside))
    if blocks == 1:
        combined = F.coalesce("_inside", F.lit(0)) if how == "sum" else F.col("_inside")
        return out.withColumn(out_col, combined).drop("_inside")
    totals = df.groupBy(*block_keys).agg(agg(value_col).alias("_total"))
    if blocks > ROWS_PER_BLOCK:
        # So many blocks that a key's totals are themselves too many for one task.
        outer, n = with_blocks(totals.withColumnRenamed("_block", "_inner"), "_inner", -(-blocks // ROWS_PER_BLOCK))
        offsets = running_in_blocks(outer, n, ["_inner"], "_total", "_earlier", how, keys, inclusive=False)
        offsets = offsets.drop("_block").withColumnsRenamed({"_inner": "_block", "_earlier": "_offset"})
    else:
        earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.withColumn("_offset", agg("_total").over(earlier))
    # Null-safe on the keys: rows whose key is null form one group of their own.
    offsets = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in block_keys], "_offset")
    joined = out.join(offsets, [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in block_keys], "left")
    if how == "sum":
        combined = F.coalesce("_offset", F.lit(0)) + F.coalesce("_inside", F.lit(0))
    else:
        combined = F.greatest("_offset", "_inside")
    return joined.withColumn(out_col, combined).drop("_inside", "_offset", *[f"_o_{k}" for k in block_keys])


def running_aggregate(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    how: str = "sum",
    keys: Sequence[str] = (),
    inclusive: bool = True,
    blocks: int | None = None,
    tie_col: str | None = None,
) -> DataFrame:
    """Add ``out_col``: ``how`` ('sum' or 'max') of ``value_col`` over the rows of the same
    ``keys`` whose ``order_col`` is lower (and, if ``inclusive``, the row itself).

    ``order_col`` (with ``tie_col`` when given) must be unique within a key for the frame to
    be well defined. Without rows before it, a row gets 0 for a sum and null for a max.
    ``blocks`` fixes the number of blocks instead of deriving it from the row count.
    """
    staged, blocks = with_blocks(df, order_col, blocks)
    order = [order_col] if tie_col is None else [order_col, tie_col]
    return running_in_blocks(staged, blocks, order, value_col, out_col, how, keys, inclusive).drop("_block")


def row_positions(df: DataFrame, order_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: 1, 2, ... over all rows by ``order_col``, whose values are unique."""
    return running_aggregate(df.withColumn("_one", F.lit(1)), order_col, "_one", out_col).drop("_one")
