"""Shared derivations from a folder of raw tables, used by many jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otzyv.operators import spelling, tokens
from otzyv.operators.labels import align_reviews_labels, aspect_examples
from otzyv.sources import ingest
from otzyv.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of the review exports."""
    return ingest.ingest_review_lines(read_table(spark, data_dir, "review_lines"))


def labels(spark: SparkSession, data_dir: str, carry: Sequence[str] = ()) -> DataFrame:
    """Valid label vectors by (batch, doc_no), with the columns ``carry`` of their lines."""
    valid, _ = ingest.ingest_label_matrix(read_table(spark, data_dir, "label_lines"), carry)
    return valid


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def spelling_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    dictionary, _ = ingest.ingest_spelling_dictionary(read_table(spark, data_dir, "spell_lines"))
    return dictionary


def frequency_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return ingest.ingest_frequency_table(read_table(spark, data_dir, "freq_lines"))


def dictionary_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_dictionary_pages(read_table(spark, data_dir, "dict_pages"))


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned Cyrillic tokens per document, with its shop."""
    docs = documents(spark, data_dir).select("line_id", "shop_id", "text")
    return tokens.tokenize(docs)


def classifier_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatised tokens without stop words, per document, with its shop."""
    docs = documents(spark, data_dir).select("line_id", "shop_id", "text")
    return tokens.prepare_tokens(docs, lexicon(spark, data_dir))


def correction_inputs(spark: SparkSession, data_dir: str, dictionary: DataFrame | None = None):
    """Dictionary, its alphabet and the alphabet-filtered tokens of every document.

    Without a ``dictionary`` of ``word, freq`` the stored spelling dictionary is taken.
    """
    dictionary = spelling_dictionary(spark, data_dir) if dictionary is None else dictionary
    alphabet = spelling.collect_alphabet(dictionary)
    docs = documents(spark, data_dir).select("line_id", "batch", "doc_no", "shop_id", "text")
    return dictionary, alphabet, tokens.alphabet_tokens(docs, alphabet)


def unknown(spark: SparkSession, data_dir: str, dictionary: DataFrame | None = None):
    dictionary, alphabet, token_docs = correction_inputs(spark, data_dir, dictionary)
    return dictionary, alphabet, token_docs, spelling.unknown_tokens(token_docs, dictionary)


def scored_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled examples scored by (text length in code points mod 11) / 10."""
    length = F.pmod(F.length("text"), F.lit(11)) / 10.0
    docs = documents(spark, data_dir).withColumn("score", length)
    aligned = align_reviews_labels(docs, labels(spark, data_dir), ["score"])
    return aspect_examples(aligned, carry=["score"]).select("aspect", "score", "label")
