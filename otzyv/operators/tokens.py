"""Token-list operators over documents: cleaning, stop words, lemmatisation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from otzyv.functions.stopwords import russian_stop_words
from otzyv.functions.text import (
    CYRILLIC_LOWER,
    REVIEW_DELIMITERS,
    clean_tokens,
    drop_empty,
    remove_words,
    space_tokens,
    word_number_symbol_tokens,
)
from otzyv.operators.joins import replace_tokens
from otzyv.plans.storage import store


def tokenize(
    docs: DataFrame,
    text_col: str = "text",
    out_col: str = "tokens",
    delimiters: str = REVIEW_DELIMITERS,
    letters: str = CYRILLIC_LOWER,
) -> DataFrame:
    """Replace ``text_col`` by cleaned lower-case tokens; every document stays."""
    return docs.withColumn(out_col, clean_tokens(F.col(text_col), delimiters, letters)).drop(
        *([text_col] if text_col != out_col else [])
    )


def remove_stop_words(
    df: DataFrame, tokens_col: str = "tokens", words: Iterable[str] | None = None
) -> DataFrame:
    """Drop stop words (the Russian list by default), keeping order and repeats."""
    words = russian_stop_words() if words is None else list(words)
    return df.withColumn(tokens_col, remove_words(F.col(tokens_col), words))


def preferred_lemmas(lexicon: DataFrame) -> DataFrame:
    """One lemma per form: smallest rank, then smallest lemma; copies change nothing."""
    return lexicon.groupBy("form").agg(
        F.min_by("lemma", F.struct("rank", "lemma")).alias("lemma")
    )


def lemmatize_tokens(
    docs: DataFrame,
    lexicon: DataFrame,
    id_col: str = "line_id",
    tokens_col: str = "tokens",
) -> DataFrame:
    """Replace each token that is a lexicon form by its preferred lemma; the tokens are stored first."""
    return replace_tokens(
        store(docs),
        preferred_lemmas(lexicon),
        id_col=id_col,
        tokens_col=tokens_col,
        key_col="form",
        value_col="lemma",
    )


def prepare_tokens(docs: DataFrame, lexicon: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Classifier tokens: clean, lemmatise, then drop stop words and empties.

    Stop words go after lemmatising, so inflected forms of stop words go too.
    """
    tokens = tokenize(docs)
    lemmas = lemmatize_tokens(tokens, lexicon, id_col=id_col)
    cleaned = remove_stop_words(lemmas)
    return cleaned.withColumn("tokens", drop_empty("tokens"))


def lemmatize_documents(
    docs: DataFrame, lexicon: DataFrame, text_col: str = "text", id_col: str = "line_id"
) -> DataFrame:
    """Raw text to one lower-cased lemma per word, number or symbol; nothing removed."""
    tokens = docs.withColumn("lemmas", word_number_symbol_tokens(F.col(text_col))).drop(text_col)
    return lemmatize_tokens(tokens, lexicon, id_col=id_col, tokens_col="lemmas")


def alphabet_tokens(
    docs: DataFrame,
    alphabet: Iterable[str],
    text_col: str = "text",
    out_col: str = "tokens",
) -> DataFrame:
    """Tokens for spelling correction: split on spaces, lower-case, keep the
    dictionary's characters, then drop stop words and empty tokens."""
    out = docs.withColumn(out_col, space_tokens(F.col(text_col), alphabet))
    if text_col != out_col:
        out = out.drop(text_col)
    out = remove_stop_words(out, out_col)
    return out.withColumn(out_col, drop_empty(out_col))
