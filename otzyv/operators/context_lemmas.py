"""Lemmas chosen by context, where a word form has several.

Forms with one lemma teach which words stand near that lemma. For a form with several,
every word around it says how often it was seen near each of them, compared with
what their overall frequencies let expect. The lemma with the highest product of
these ratios and its own frequency is taken (naive Bayes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from otzyv.plans.storage import store

# Words on each side that count as context.
REACH = 5
# Sightings, spread by overall frequency, that are added to those of every neighbour.
ADDED = 1.0


def lemma_options(lexicon: DataFrame, pairs: DataFrame) -> DataFrame:
    """(form, lemmas): all lemmas that ``lexicon`` or the dictionary pages name, preferred ones first.

    The lexicon's lemmas go by rank, further ones from ``pairs`` (``form, lemma, pages``, put in
    lower case) by falling pages; equal ones by lemma. Null and empty words are left out.
    """
    named = lexicon.select("form", "lemma", F.lit(0).alias("_from"), F.col("rank").cast("long").alias("_place")).unionByName(
        pairs.select(F.lower("form").alias("form"), F.lower("lemma").alias("lemma"), F.lit(1).alias("_from"), (-F.col("pages")).alias("_place"))
    )
    best = (
        named.where("form != '' and lemma != ''")
        .groupBy("form", "lemma")
        .agg(F.min(F.struct("_from", "_place")).alias("_order"))
    )
    ordered = F.array_sort(F.collect_list(F.struct("_order", "lemma")))
    return best.groupBy("form").agg(F.transform(ordered, lambda o: o["lemma"]).alias("lemmas"))


def _useful_forms(options: DataFrame) -> DataFrame:
    """``options`` with ``useful``: whether the form has several lemmas or shows how one of those is used."""
    contested = options.where(F.size("lemmas") > 1).select(F.explode("lemmas").alias("_lemma")).distinct()
    # A lemma that is no form of the lexicon stands for itself.
    itself = contested.join(options, F.col("_lemma") == F.col("form"), "left_anti").select(
        F.col("_lemma").alias("form"), F.array("_lemma").alias("lemmas")
    )
    known = options.unionByName(itself)
    return known.join(contested, F.col("lemmas")[0] == F.col("_lemma"), "left").select(
        "form", "lemmas", F.col("_lemma").isNotNull().alias("useful")
    )


def _around(words: Column, at: Column, reach: int) -> Column:
    """The different words within ``reach`` of position ``at``, without the word itself."""
    before = F.slice(words, F.greatest(at - reach, F.lit(0)) + 1, F.least(at, F.lit(reach)))
    return F.array_distinct(F.concat(before, F.slice(words, at + 2, reach)))


def lemmatize_in_context(
    docs: DataFrame,
    options: DataFrame,
    id_col: str = "line_id",
    tokens_col: str = "tokens",
    reach: int = REACH,
    added: float = ADDED,
) -> DataFrame:
    """``id_col``, ``tokens_col`` as lemmas, and ``choices`` (position, form, lemma) where a form had several.

    ``options`` comes from ``lemma_options``. Ids are unique. Tokens without options stay as they
    are. Where the context decides nothing, the preferred lemma stands. Documents
    without tokens have empty lists.
    """
    lookup = _useful_forms(options)
    exploded = docs.select(F.col(id_col).alias("_id"), F.posexplode_outer(tokens_col).alias("_pos", "form"))
    entry = F.when(
        F.col("_pos").isNotNull(),
        F.struct("_pos", "form", F.coalesce("lemmas", F.array("form")).alias("lemmas"), F.coalesce("useful", F.lit(False)).alias("useful")),
    )
    tagged = store(
        exploded.repartition("_id").join(lookup, "form", "left").groupBy("_id").agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    )
    seen = (
        tagged.withColumn("_words", F.transform("_entries", lambda e: e["lemmas"][0]))
        .select(
            "_id",
            F.explode(
                F.transform(
                    F.filter("_entries", lambda e: e["useful"]),
                    lambda e: F.struct(e["_pos"], e["form"], e["lemmas"], _around(F.col("_words"), e["_pos"], reach).alias("around")),
                )
            ).alias("_seen"),
        )
        .select("_id", "_seen.*")
    )
    sightings = store(
        seen.where(F.size("lemmas") == 1)
        .select(F.col("lemmas")[0].alias("lemma"), F.explode("around").alias("word"))
        .groupBy("lemma", "word")
        .agg(F.count("*").alias("n"))
    )
    best = _best_lemmas(seen.where(F.size("lemmas") > 1), sightings, added)
    settled = F.transform(
        F.filter("_entries", lambda e: F.size(e["lemmas"]) == 1),
        lambda e: F.struct(e["_pos"].alias("position"), e["form"].alias("form"), e["lemmas"][0].alias("lemma")),
    )
    joined = tagged.join(best, "_id", "left").withColumn(
        "choices", F.coalesce("choices", F.array().cast("array<struct<position:int,form:string,lemma:string>>"))
    )
    return joined.select(
        F.col("_id").alias(id_col),
        F.transform(F.array_sort(F.concat(settled, "choices")), lambda e: e["lemma"]).alias(tokens_col),
        "choices",
    )


def _best_lemmas(asked: DataFrame, sightings: DataFrame, added: float) -> DataFrame:
    """(_id, choices): the likeliest lemma of each form with several, by position."""
    near = sightings.groupBy("lemma").agg(F.sum("n").alias("near"))
    forms = asked.select("form", "lemmas").distinct().select("form", F.posexplode("lemmas").alias("place", "lemma"))
    of_form = Window.partitionBy("form")
    known = F.coalesce("near", F.lit(0)) + 1
    described = store(
        forms.join(near, "lemma", "left").select("form", "place", "lemma", (known / F.sum(known).over(of_form)).alias("share"))
    )
    # Every word seen near one lemma of a form also speaks against the others.
    words = described.join(sightings, "lemma").groupBy("form", "word").agg(F.sum("n").alias("all"))
    ratio = (F.coalesce("n", F.lit(0)) + added * F.col("share")) / ((F.col("all") + added) * F.col("share"))
    gains = (
        words.join(described, "form")
        .join(sightings, ["lemma", "word"], "left")
        .select("form", "place", "lemma", "word", F.log(ratio).alias("score"))
    )
    starts = asked.join(described, "form").select("_id", "_pos", "form", "place", "lemma", F.log("share").alias("score"))
    gained = asked.select("_id", "_pos", "form", F.explode("around").alias("word")).join(gains, ["form", "word"])
    # With all rows of a document together, no later step moves them again.
    scored = (
        starts.unionByName(gained.drop("word"))
        .repartition("_id")
        .groupBy("_id", "_pos", "form", "place", "lemma")
        .agg(F.round(F.sum("score"), 9).alias("score"))
    )
    chosen = scored.groupBy("_id", "_pos", "form").agg(F.max_by("lemma", F.struct("score", -F.col("place"))).alias("lemma"))
    choice = F.struct(F.col("_pos").alias("position"), "form", "lemma")
    return chosen.groupBy("_id").agg(F.array_sort(F.collect_list(choice)).alias("choices"))
