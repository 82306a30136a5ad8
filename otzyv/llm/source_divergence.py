"""How far the word use of every source is from the other sources of its language.

The comparison of all sources over all terms is cut like a cube: a task owns one
cell of (block of sources, block of sources, block of terms). It gets the counts of
its sources for its terms, adds up their differences for each pair of sources, and
the sums of all term blocks are then added up.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from otzyv.llm.terms import LETTERS, term_splitter
from otzyv.plans.storage import materialize

# A term is kept in a language if so many of its documents have it.
LEAST_DOCUMENTS = 30
TOP_TERMS = 50
# Shares are counted in parts of this scale; every term is taken to occur so many times more.
SCALE = 1_000_000_000
ADDED = 5
# Sources and terms of a block, on average: they bound the size of a cell.
BLOCK_SOURCES = 256
BLOCK_TERMS = 8_192
# Different terms that a task counts before it passes them on.
HELD_TERMS = 500_000

split = term_splitter(LETTERS)


def count_terms(batches):
    """(lang, source, term, n, documents) of a task's documents, and a row without a term for each (lang, source)."""

    def rows():
        groups = [(*group, None, 0, 0) for group in occurrences]
        counts = ((*group, t, n, holding[group][t]) for group, terms in occurrences.items() for t, n in terms.items())
        columns = list(zip(*groups, *counts)) or [()] * 5
        types = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
        arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
        arrays[2] = arrays[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "n", "documents"])

    occurrences, holding = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = split(text)
            occurrences[lang, source].update(terms)
            holding[lang, source].update(set(terms))
        if sum(map(len, occurrences.values())) > HELD_TERMS:
            yield rows()
            occurrences.clear()
            holding.clear()
    yield rows()


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences among ``terms`` terms, in exact whole numbers."""
    n, total, terms = (column.cast("decimal(20,0)") for column in (n, total, terms))
    return F.call_function("div", SCALE * (n + ADDED), total + ADDED * terms) + 1


def _blocks(count: Column, size: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(count / size)).cast("int")


def _one_of(key: str, blocks: str) -> Column:
    return F.pmod(F.xxhash64(key), F.col(blocks)).cast("int")


def _compare_cell(key, table):
    """Sums of differences between the sources of two blocks over the terms of one block."""
    lang, low, high, _ = (k.as_py() for k in key)
    is_head = table["source"].is_valid().to_numpy()
    number, share_of, block = (table[c].to_numpy() for c in ("source_no", "share", "block"))
    order = np.flatnonzero(is_head)[np.argsort(number[is_head])]
    names, absent, block = table["source"].take(pa.array(order)).to_pylist(), share_of[order], block[order]
    cells = np.flatnonzero(~is_head)
    terms, term = np.unique(table["term_no"].take(pa.array(cells)).to_numpy(), return_inverse=True)
    shares = np.repeat(absent[:, None], len(terms), axis=1)
    shares[np.searchsorted(number[order], number[cells]), term] = share_of[cells]
    in_none = table["kept_terms"][int(order[0])].as_py() - len(terms)
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    out = []
    for i in left:
        value = np.abs(shares[right] - shares[i]).sum(axis=1) + in_none * np.abs(absent[right] - absent[i])
        out += [(names[i], names[j], v) for j, v in zip(right, value.tolist()) if i != j]
    if low != high:
        out += [(item, source, v) for source, item, v in out]
    source, item, value = zip(*out) if out else ((), (), ())
    return pa.table([pa.array([lang] * len(out), pa.string()), pa.array(source, pa.string()), pa.array(item, pa.string()), pa.array(value, pa.int64())], CELL)


CELL = ["lang", "source", "item", "value"]


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every language and source in ``docs``.

    Part 'pair' compares a source with each other source of its language: ``value`` sums the
    differences of their shares over all kept terms. Part 'term' lists the ``top_terms`` terms
    that the source uses more than its language does, by how much. Rank 1 is the largest value;
    equal values go by item. Terms are runs of ASCII letters and characters beyond ASCII,
    only A-Z lower-cased. Nulls in text, lang and source count as empty. Sources without
    terms are compared too; a language without kept terms has values of 0. Repeated rows
    count each. An empty table gives no rows. Other columns are not read.
    """
    read = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), F.col("text").cast("binary"))
    counts = materialize(
        read.mapInArrow(count_terms, "lang string, source string, term string, n long, documents long")
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    )
    kept = materialize(
        counts.where("term is not null")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= least_documents)
        .select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("term_no"))
    )
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    known = materialize(counts.join(kept, ["lang", "term"]).drop("documents"))
    totals = known.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source")
    sizes = groups.groupBy("lang").agg(_blocks(F.count("*"), BLOCK_SOURCES).alias("source_blocks"))
    described = materialize(
        groups.join(totals, ["lang", "source"], "left")
        .join(sizes, "lang")
        .join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("term_blocks", _blocks(F.col("terms"), BLOCK_TERMS))
        .withColumn("block", _one_of("source", "source_blocks"))
        .withColumn("source_no", F.monotonically_increasing_id())
    )
    shares = known.join(described, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("terms")))
    pairs = _pair_values(kept, described, shares)
    more = F.col("share") - share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    top = terms.where("value > 0").withColumn("rank", place).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", place).unionByName(top)


def _pair_values(kept: DataFrame, described: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, part, item, value): differences of all pairs of sources, cell by cell."""
    blocks = described.groupBy("lang").agg(F.first("term_blocks").alias("term_blocks"))
    per_block = (
        kept.join(blocks, "lang")
        .groupBy("lang", _one_of("term", "term_blocks").alias("term_block"))
        .agg(F.count("*").alias("kept_terms"))
    )
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.greatest(F.lit(1), "terms"))).otherwise(0)
    # One head row for each source and term block: the share of terms that the source lacks.
    heads = (
        described.withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
        .join(per_block, ["lang", "term_block"], "left")
        .select(
            "lang", "source", "source_no", "block", "source_blocks", "term_block",
            F.coalesce("kept_terms", F.lit(0)).alias("kept_terms"), F.lit(None).cast("long").alias("term_no"), absent.alias("share"),
        )
    )
    slices = shares.select(
        "lang", F.lit(None).cast("string").alias("source"), "source_no", "block", "source_blocks",
        _one_of("term", "term_blocks").alias("term_block"), F.lit(None).cast("long").alias("kept_terms"), "term_no", "share",
    )
    other = F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1))
    cells = heads.unionByName(slices).withColumn("other", other).select(
        "lang", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "term_block",
        "source", "source_no", "block", "kept_terms", "term_no", "share",
    )
    found = cells.groupBy("lang", "low", "high", "term_block").applyInArrow(
        _compare_cell, "lang string, source string, item string, value long"
    )
    return found.groupBy("lang", "source", F.lit("pair").alias("part"), "item").agg(F.sum("value").alias("value"))
