"""Corpus vocabulary statistics: counts, coverage, sketches and dictionary merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def token_occurrences(docs: DataFrame, id_col: str = "line_id", tokens_col: str = "tokens") -> DataFrame:
    """One row per document and distinct token with its count in that document.

    Exploded rows of a document stay in its partition, so the partial
    aggregate already collapses repeats before the shuffle.
    """
    return (
        docs.select(id_col, F.explode(tokens_col).alias("token"))
        .groupBy(id_col, "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def review_vocabulary(docs: DataFrame, id_col: str = "line_id", tokens_col: str = "tokens") -> DataFrame:
    """Per distinct token: total occurrences and the number of documents holding it."""
    return (
        token_occurrences(docs, id_col, tokens_col)
        .groupBy("token")
        .agg(F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("documents"))
    )


def _token_counts_by_shop(docs: DataFrame, tokens_col: str) -> DataFrame:
    """Occurrences ``_n`` per shop and token; a shop without tokens has one null token, 0 times.

    Counting before a join on the token keeps frequent words from piling up in one task.
    """
    exploded = docs.select("shop_id", F.explode_outer(tokens_col).alias("_tok"))
    return exploded.groupBy("shop_id", "_tok").agg(F.count("_tok").alias("_n"))


def lexicon_coverage_by_shop(docs: DataFrame, lexicon: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Per shop: token occurrences and how many equal a lexicon form."""
    forms = lexicon.select(F.col("form").alias("_tok"), F.lit(True).alias("_known")).distinct()
    joined = _token_counts_by_shop(docs, tokens_col).join(forms, "_tok", "left")
    return joined.groupBy("shop_id").agg(
        F.sum("_n").alias("tokens"),
        F.sum(F.when(F.col("_known"), F.col("_n")).otherwise(0)).alias("covered"),
    )


def correction_counts_by_shop(docs: DataFrame, corrections: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Per shop: tokens that are known words, corrected misspellings or unresolved.

    ``corrections`` has one row per unknown token with a nullable
    ``correction``; every other token is a dictionary word.
    """
    status = corrections.select(
        F.col("token").alias("_tok"), F.col("correction").isNotNull().alias("_fixed")
    )
    joined = _token_counts_by_shop(docs, tokens_col).join(status, "_tok", "left")
    return joined.groupBy("shop_id").agg(
        F.sum("_n").alias("n_tokens"),
        F.sum(F.when(F.col("_fixed").isNull(), F.col("_n")).otherwise(0)).alias("n_known"),
        F.sum(F.when(F.col("_fixed"), F.col("_n")).otherwise(0)).alias("n_corrected"),
        F.sum(F.when(~F.col("_fixed"), F.col("_n")).otherwise(0)).alias("n_unresolved"),
    )


def approx_vocabulary_size_by_shop(docs: DataFrame, tokens_col: str = "tokens", rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens per shop (mergeable, skew-safe)."""
    exploded = docs.select("shop_id", F.explode_outer(tokens_col).alias("_tok"))
    return exploded.groupBy("shop_id").agg(
        F.approx_count_distinct("_tok", rsd).cast("long").alias("distinct_tokens")
    )


def top_tokens(docs: DataFrame, k: int = 100, tokens_col: str = "tokens") -> DataFrame:
    """The ``k`` most frequent tokens with their counts.

    Counting is exact and map-side combined; the top-k is a distributed
    ``takeOrdered``, so the error bound of any sketch is met with margin.
    """
    counts = (
        docs.select(F.explode(tokens_col).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("estimate"))
    )
    return counts.orderBy(F.desc("estimate"), "token").limit(k)


def approx_length_quantiles(
    docs: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    names: Sequence[str] = ("p50", "p90", "p99"),
    tokens_col: str = "tokens",
    accuracy: int = 10_000,
) -> DataFrame:
    """Per shop: approximate quantiles of document length in tokens.

    ``percentile_approx`` returns lengths that occur in the data, with a rank
    error of about 1/accuracy of the shop's document count.
    """
    lengths = docs.select("shop_id", F.size(tokens_col).alias("_len"))
    q = F.percentile_approx("_len", list(quantiles), accuracy)
    agg = lengths.groupBy("shop_id").agg(q.alias("_q"))
    return agg.select("shop_id", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)])


def merge_dictionaries(sources: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Keyed union of ``word, freq`` tables: a later source overwrites, nothing is summed.

    ``sources`` are ``(origin, table)`` in priority order; the result names
    the origin that supplied each word's frequency.
    """
    stacked = None
    for priority, (origin, table) in enumerate(sources):
        part = table.select(
            "word", "freq", F.lit(origin).alias("origin"), F.lit(priority).alias("_priority")
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    best = stacked.groupBy("word").agg(F.max_by(F.struct("freq", "origin"), "_priority").alias("_b"))
    return best.select("word", F.col("_b.freq").alias("freq"), F.col("_b.origin").alias("origin"))


def extend_lexicon(lexicon: DataFrame, pairs: DataFrame) -> DataFrame:
    """The lexicon and, for forms it lacks, the lemmas that dictionary pages name.

    ``pairs`` has ``form, lemma, pages``. Its words are put in lower case, empty ones
    dropped, and a form's lemmas ranked by falling pages, then by lemma. Lexicon rows
    stay as they are; ``origin`` tells 'lexicon' from 'pages'. Extending the result
    again with the same pairs adds nothing.
    """
    known = lexicon.select("form", "lemma", "rank").distinct()
    lowered = (
        pairs.select(F.lower("form").alias("form"), F.lower("lemma").alias("lemma"), "pages")
        .where((F.col("form") != "") & (F.col("lemma") != ""))
        .groupBy("form", "lemma")
        .agg(F.sum("pages").alias("pages"))
    )
    order = Window.partitionBy("form").orderBy(F.desc("pages"), "lemma")
    added = lowered.join(known.select("form"), "form", "left_anti").select(
        "form", "lemma", (F.row_number().over(order) - 1).alias("rank"), F.lit("pages").alias("origin")
    )
    return known.withColumn("origin", F.lit("lexicon")).unionByName(added)
