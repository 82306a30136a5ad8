"""Gap-free row numbers within groups that stay parallel for hot groups.

A plain ``row_number()`` window over ``partitionBy(group)`` sorts a whole
group inside one task; one export file may hold a large share of all lines.
Here rows are first cut into blocks of consecutive positions. Each block is
numbered in its own task, and a small table of per-block counts supplies the
offset of every block inside its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Positions per block: bounds the rows one window task has to sort.
DEFAULT_BLOCK_SIZE = 1 << 18


def with_ordinal(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    name: str,
    tie_cols: Sequence[str] = (),
    dedupe_on: Sequence[str] | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add ``name``: the 0-based, gap-free rank of ``position_col`` within its group.

    ``position_col`` must be integral; ``tie_cols`` order rows with equal
    positions. With ``dedupe_on``, rows equal on those columns are collapsed
    first, inside the same shuffle (the columns must determine the group and
    the position, as a line id does).
    """
    group_cols = list(group_cols)
    blk = "_ordinal_block"
    keyed = df.withColumn(blk, F.floor(F.col(position_col) / F.lit(block_size)))
    keyed = keyed.repartition(*group_cols, blk)
    if dedupe_on:
        keyed = keyed.dropDuplicates([*group_cols, blk, *dedupe_on])

    counts = keyed.groupBy(*group_cols, blk).agg(F.count(F.lit(1)).alias("_block_rows"))
    before = Window.partitionBy(*group_cols).orderBy(blk).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *group_cols,
        blk,
        F.coalesce(F.sum("_block_rows").over(before), F.lit(0)).alias("_block_offset"),
    )

    inside = Window.partitionBy(*group_cols, blk).orderBy(position_col, *tie_cols)
    numbered = keyed.join(offsets, [*group_cols, blk], "inner")
    return numbered.withColumn(
        name,
        (F.row_number().over(inside) - 1 + F.col("_block_offset")).cast("long"),
    ).drop(blk, "_block_offset")


def number_pieces(
    rows: DataFrame, group_cols: Sequence[str], piece_cols: Sequence[str], id_col: str, name: str
) -> DataFrame:
    """Add ``name``: the 0-based, gap-free number of each row within its group.

    Rows come in pieces, such as the splits of a file or the partitions of a
    sorted table. ``piece_cols`` order the pieces of a group, and ``id_col`` must
    be consecutive within each piece, as ``monotonically_increasing_id`` is. Only
    one count per piece is shuffled. ``rows`` is read twice, so it must be stored.
    """
    keys = [*group_cols, *piece_cols]
    pieces = rows.groupBy(*keys).agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group_cols).orderBy(*piece_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        *keys, (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    numbered = rows.join(offsets, keys, "inner")
    return numbered.withColumn(name, F.col(id_col) + F.col("_shift")).drop("_shift")
