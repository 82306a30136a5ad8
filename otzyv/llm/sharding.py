"""K-d tree sharding: documents near in their metadata share a shard of a given size.

The table is split again and again at the weighted median of the dimension in
which the part spreads widest, until parts reach the target size. Medians are
exact and found by digits: the weights of the rows are summed per leading digit,
then per next digit inside the one that holds the median. So the driver sees one
row per part and step, and no task sorts a part.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from otzyv.llm.running import hash_order, running_total
from otzyv.plans.storage import materialize

# A coordinate has 30 bits of value and 30 bits of hashed id, which parts rows of equal value.
VALUE_BITS = 30
DIGIT_BITS = 15
SEED = 11


def _position(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Replace each dimension by its position 0 .. 2**30 - 1; null stands at 0.

    Numbers keep their order and relative distance. Strings stand at a hashed
    position, so that equal ones are neighbours.
    """
    top = (1 << VALUE_BITS) - 1
    numeric = {n for n in values if isinstance(df.schema[n].dataType, T.NumericType)}
    ends = df.agg(F.lit(0), *(f(F.col(n)).alias(f"{f.__name__}_{n}") for n in numeric for f in (F.min, F.max))).first()
    for name in values:
        if name in numeric:
            low, high = ends[f"min_{name}"] or 0, ends[f"max_{name}"] or 0
            place = (F.col(name) - F.lit(low)) * F.lit(top / float(high - low) if high > low else 0.0)
        else:
            place = F.shiftrightunsigned(F.xxhash64(name), 64 - VALUE_BITS)
        df = df.withColumn(name, F.when(F.col(name).isNull(), 0).otherwise(place).cast("long"))
    return df


def _cuts(points: DataFrame, parts: list[dict], names: list[str]) -> list[dict]:
    """Where to split each of ``parts``; each gains ``cut``, the first coordinate of its upper half."""
    spark, bits = points.sparkSession, 2 * VALUE_BITS
    searching = [dict(part, prefix=0, below=0) for part in parts]
    done = []
    while searching:
        bits -= DIGIT_BITS
        state = spark.createDataFrame(
            pa.Table.from_pylist([{k: p[k] for k in ("shard", "dimension", "prefix", "below", "goal")} for p in searching])
        )
        here = F.element_at(F.array(*names), F.col("dimension").cast("int") + 1)
        sums = (
            points.join(F.broadcast(state), "shard")  # one row per part
            .withColumn("digit", F.shiftright(here, bits))
            .where(F.shiftright("digit", DIGIT_BITS) == F.col("prefix"))
            .groupBy("shard", "below", "goal", "digit")
            .agg(F.sum("weight").alias("weight"))
        )
        upto = F.col("below") + F.sum("weight").over(Window.partitionBy("shard").orderBy("digit"))
        crossing = sums.withColumn("upto", upto).where("upto >= goal and upto - weight < goal").collect()
        found = {row["shard"]: row for row in crossing}
        still = []
        for part in searching:
            row = found.get(part["shard"])
            if row is None:
                continue
            part |= {"prefix": row["digit"], "below": row["upto"] - row["weight"]}
            if bits:
                still.append(part)
            else:
                upper = row["upto"] - part["goal"] < part["goal"] - part["below"]  # the nearer edge
                done.append(part | {"cut": (row["digit"] + upper) << bits})
        searching = still
    return done


def kd_shards(
    docs: DataFrame,
    dimensions: Mapping[str, Column],
    weight: Column,
    shards: int | None = None,
    target: int | None = None,
    keep: Mapping[str, Column] | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``weight``, ``shard``, ``slot`` and the columns in ``keep``.

    Give the number of ``shards`` or the ``target`` weight of one. Parts are
    split in proportion to the shards that they will hold, so shards weigh
    nearly the same unless one document outweighs a shard. ``slot`` counts from
    0 without gaps in each shard. Null metadata sort first; repeated rows are
    separate documents; an empty table gives no rows. Weights must be whole and
    not null. Columns are renamed on reading, so names cannot clash.
    """
    names = [f"_d{i}" for i in range(len(dimensions))]
    keep = keep or {}
    values = dict(zip(names, dimensions.values()))
    read = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            weight.cast("long").alias("weight"),
            *(column.alias(name) for name, column in keep.items()),
            *(column.alias(name) for name, column in values.items()),
            hash_order(SEED, F.col(id_col)).alias("_position"),
        )
    )
    total, rows = read.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.count("*")).first()
    count = shards or max(1, round(total / target))
    points = _position(read, values).withColumn("shard", F.lit(0).cast("long"))
    for name in names:
        points = points.withColumn(name, F.shiftleft(F.col(name), VALUE_BITS) + F.shiftright("_position", 1))
    open_parts = {0: count}
    while open_parts:
        spread = [(F.max(n) - F.min(n)).alias(n) for n in names]
        parts = []
        inside = points.where(F.col("shard").isin(list(open_parts))) if len(open_parts) <= 1000 else points
        for row in inside.groupBy("shard").agg(F.sum("weight").alias("weight"), *spread).collect():
            size = open_parts.get(row["shard"], 1)
            if size > 1:
                widest = max(range(len(names)), key=lambda i: row[names[i]])
                goal = row["weight"] * ((size + 1) // 2) / size
                parts.append({"shard": row["shard"], "dimension": widest, "weight": row["weight"], "goal": goal})
        cuts = _cuts(points, parts, names)
        if not cuts:
            break
        halves = [
            {"shard": c["shard"], "_dimension": c["dimension"], "_cut": c["cut"], "_upper": c["shard"] + (open_parts[c["shard"]] + 1) // 2}
            for c in cuts
        ]
        upper = points.sparkSession.createDataFrame(pa.Table.from_pylist(halves))
        moves = F.element_at(F.array(*names), F.col("_dimension").cast("int") + 1) >= F.col("_cut")
        points = (
            points.join(F.broadcast(upper), "shard", "left")  # one row per part
            .withColumn("shard", F.when(moves, F.col("_upper")).otherwise(F.col("shard")))
            .drop("_dimension", "_cut", "_upper")
        )
        sizes = [(h["shard"], h["_upper"], open_parts[h["shard"]]) for h in halves]
        open_parts = {s: u - s for s, u, _ in sizes} | {u: n - (u - s) for s, u, n in sizes}
        open_parts = {s: n for s, n in open_parts.items() if n > 1}
    numbered = running_total(
        points.withColumn("_one", F.lit(1)).withColumn("shard", F.col("shard").cast("int")), "shard", "_position", ["doc_id", "weight"], "_one", "slot", rows=rows
    )
    return numbered.select("doc_id", "weight", *keep, "shard", F.col("slot").cast("long").alias("slot"))
