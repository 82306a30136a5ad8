"""Tokenising, stop words and lemmatisation on small hand-made documents."""

from __future__ import annotations

from otzyv.functions.text import char_class, space_tokens
from otzyv.operators import tokens


def _tokens(df, col="tokens"):
    return {r["line_id"]: list(r[col]) for r in df.collect()}


def test_tokenize_keeps_every_document_and_fuses_other_punctuation(spark):
    docs = spark.createDataFrame(
        [
            (0, "Быстрая доставка, спасибо!"),
            (1, "Всё пришло, ещё закажу"),
            (2, ""),
            (3, "цена?качество"),
            (4, "OK 5+"),
            (5, None),
            (6, "ДА\tда  да"),
        ],
        "line_id long, text string",
    )
    got = _tokens(tokens.tokenize(docs))
    assert got[0] == ["быстрая", "доставка", "спасибо"]
    assert got[1] == ["вс", "пришло", "ещ", "закажу"]
    assert got[2] == []
    assert got[3] == ["ценакачество"]
    assert got[4] == []
    assert got[5] == []
    assert got[6] == ["да", "да", "да"]


def test_stop_words_keep_order_and_repeats(spark):
    docs = spark.createDataFrame(
        [(0, ["я", "быть", "очень", "очень", "довольный"]), (1, [])],
        "line_id long, tokens array<string>",
    )
    got = _tokens(tokens.remove_stop_words(docs))
    assert got[0] == ["очень", "очень", "довольный"]
    assert got[1] == []


def _lexicon(spark):
    return spark.createDataFrame(
        [
            ("стали", "стать", 0),
            ("стали", "сталь", 1),
            ("цены", "цена", 0),
            ("будем", "быть", 0),
            ("будем", "быть", 0),
        ],
        "form string, lemma string, rank int",
    )


def test_lemmatize_tokens_uses_preferred_lemma_and_keeps_empty_documents(spark):
    docs = spark.createDataFrame(
        [(0, ["цены", "стали", "ниже", "цены"]), (1, []), (2, ["будем", "рады"])],
        "line_id long, tokens array<string>",
    )
    got = _tokens(tokens.lemmatize_tokens(docs, _lexicon(spark)))
    assert got == {0: ["цена", "стать", "ниже", "цена"], 1: [], 2: ["быть", "рады"]}


def test_prepare_tokens_removes_stop_words_after_lemmatising(spark):
    docs = spark.createDataFrame([(0, "Будем рады"), (1, "")], "line_id long, text string")
    got = _tokens(tokens.prepare_tokens(docs, _lexicon(spark)))
    assert got == {0: ["рады"], 1: []}


def test_lemmatize_documents_keeps_punctuation(spark):
    docs = spark.createDataFrame([(0, "цены стали ниже!")], "line_id long, text string")
    got = _tokens(tokens.lemmatize_documents(docs, _lexicon(spark)), "lemmas")
    assert got[0] == ["цена", "стать", "ниже", "!"]


def test_space_tokens_keep_the_letters_of_an_alphabet_and_split_at_spaces_only(spark):
    texts = spark.createDataFrame([("Дом\tКОД!  к-от\u00a0ёж ",), ("",), (None,)], "text string")
    got = [r[0] for r in texts.select(space_tokens("text", "кодтм-")).collect()]
    assert got == [["домкод", "", "к-от", ""], [""], [""]]


def test_neighbouring_letters_are_matched_as_ranges():
    assert char_class("вбаё -") == r"\x{20}\x{2D}\x{430}-\x{432}\x{451}"
