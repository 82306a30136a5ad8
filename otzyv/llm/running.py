"""Running totals within groups that stay parallel when one group holds much of the data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one window task sorts, on average.
ROWS_PER_BLOCK = 200_000


def hash_order(seed: int, *keys: Column) -> Column:
    """A random-looking but repeatable position 0 .. 2**31 - 1 for a row's keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 33)


def running_total(
    df: DataFrame, group: str, position: str, ties: list[str], value: str, name: str, rows: int,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by ``position`` (from ``hash_order``), then by ``ties``.
    Ranges of positions form blocks that each sort in their own task, and a
    small table of block sums gives every block its start. Positions are
    uniform, so ``rows``, the number of all rows, fixes the number of blocks.
    A null group is a group like any other.
    """
    blocks = max(1, math.ceil(rows / rows_per_block))
    blocked = df.withColumn("_block", F.floor(F.col(position) * F.lit(blocks / 2**31)).cast("int"))
    sums = blocked.groupBy(F.col(group).alias("_group"), F.col("_block").alias("_at")).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_group", "_at", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = (
        Window.partitionBy(group, "_block").orderBy(position, *ties).rowsBetween(Window.unboundedPreceding, -1)
    )
    summed = blocked.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = summed.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_at")))
    return joined.withColumn(name, F.col("_start") + F.col("_inside")).drop(
        "_block", "_group", "_at", "_start", "_inside"
    )


def join_skewed(rows: DataFrame, table: DataFrame, key: str, copies: str, most: int = 1_000) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row per ``key``; rows without a match get nulls.

    ``copies`` says how many of ``rows`` have the key. Keys with more than one in
    ``most`` of them, so fewer than ``most`` keys, are broadcast: they would fill single tasks.
    """
    total = table.agg(F.sum(copies)).first()[0] or 0
    frequent = F.broadcast(table.where(F.col(copies) * most > total))
    with_frequent = rows.join(frequent, key)
    others = rows.join(frequent.select(key), key, "left_anti").join(table, key, "left")
    return with_frequent.unionByName(others)
