"""Mixing sources to target weights with exact word budgets.

Only DataFrame functions run here. Each source's documents are put in a
repeatable random order, prefix sums of their sizes are computed in parallel
blocks, and the order is cut exactly where the source's budget ends. A budget
above the source's size repeats whole epochs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from otzyv.llm.running import hash_order, running_total
from otzyv.plans.storage import materialize

# Weights of the sources in their sorted order, repeating.
WEIGHTS = (3, 1, 2)
# Size of the mix as a share of all sizes, and the most epochs any source may take.
SHARE = 1.5
MAX_EPOCHS = 2
SEED = 20


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Per source its ``source_size`` and ``target``, from rows of (source, size).

    Targets are in proportion to the weights, but none exceeds ``max_epochs``
    times its source; what is cut off goes to the others by weight. That is
    ``min(cap, level * weight)`` for one common level. With the sources sorted
    by cap per weight, the level is the highest that any prefix of capped
    sources leaves for the rest, so one window finds it. The windows hold one
    row per source, never documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1
    )
    weighted = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    everything = Window.partitionBy()
    capped_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = capped_first.rowsBetween(Window.unboundedPreceding, -1)
    rest = capped_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levelled = weighted.withColumn("level", left / F.sum("weight").over(rest))
    level = F.max("level").over(everything)
    return levelled.select(
        "source", "source_size", F.least(F.col("cap"), level * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size, source_size, target and ``taken``.

    ``taken`` is how many words of the document the mix uses, repeats counted;
    per source they add up to its rounded target. The one document at a cut
    gives only the words that still fit. Null and empty texts have size 0 and
    give nothing; null sources form a source of their own, sorted last; repeated
    rows are separate documents of equal rank; an empty table gives no rows.
    Other columns are not read. The result depends on ids and sizes only, never
    on partitioning.
    """
    sized = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            count_words(F.col(text_col)).alias("size"),
            hash_order(seed, F.col(id_col)).alias("_position"),
        )
    )
    placed = running_total(sized, "source", "_position", ["doc_id", "size"], "size", "_before", rows=sized.count())
    targets = source_targets(sized, weights, share, max_epochs).withColumnRenamed("source", "_source")
    joined = placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    last = budget - epochs * F.col("source_size") - F.col("_before")
    return joined.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), last))).cast("long").alias("taken"),
    )


def repeat_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with each row as often as the mix takes it, whole; all columns stay.

    A document at a cut is kept whole if at least half of it fits. Rows with
    equal ids, or with none, count as one document.
    """
    copies = (
        mixed.where("size > 0")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_copies"))
        .where("_copies > 0")
    )
    joined = docs.join(copies, F.col(id_col).eqNullSafe(F.col("_id"))).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))
    )
    return joined.select(*(docs[c] for c in docs.columns))
