"""Lemmas chosen by the words around a form."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from otzyv.operators import context_lemmas

LEXICON = [
    ("стали", "стать", 0), ("стали", "сталь", 1), ("стал", "стать", 0), ("сталью", "сталь", 0),
    ("пила", "пить", 0), ("пил", "пить", 0), ("дома", "дом", 0), ("дома", "дом", 0),
]
PAGES = [("Пила", "пила", 3), ("пилой", "пила", 1), ("", "пила", 1), ("дома", None, 1)]


@pytest.fixture(scope="module")
def options(spark):
    lexicon = spark.createDataFrame(LEXICON, "form string, lemma string, rank int")
    return context_lemmas.lemma_options(lexicon, spark.createDataFrame(PAGES, "form string, lemma string, pages long"))


def test_options_join_lexicon_and_pages(options):
    found = {r.form: r.lemmas for r in options.collect()}
    assert found["стали"] == ["стать", "сталь"] and found["пила"] == ["пить", "пила"]
    assert found["дома"] == ["дом"] and found["пилой"] == ["пила"] and "" not in found


def test_neighbours_decide(spark, options):
    texts = [
        "нож из сталью крепкий металл", "металл сталью нож", "он стал намного лучше очень быстро", "сервис стал лучше",
        "нож стали металл", "они стали лучше", "стали", "", "пила неведомо дома",
    ]
    docs = spark.createDataFrame([(i, t.split()) for i, t in enumerate(texts)] + [(99, None)], "line_id long, tokens array<string>")
    rows = {r.line_id: r for r in context_lemmas.lemmatize_in_context(docs, options).collect()}
    assert len(rows) == 10
    assert rows[4].tokens == ["нож", "сталь", "металл"] and rows[5].tokens == ["они", "стать", "лучше"]
    assert [tuple(c) for c in rows[4].choices] == [(1, "стали", "сталь")]
    # Without known neighbours the more frequent lemma wins, then the preferred one.
    assert rows[6].tokens == ["стать"] and rows[8].tokens == ["пить", "неведомо", "дом"]
    assert rows[7].tokens == rows[99].tokens == rows[7].choices == []
    assert context_lemmas.lemmatize_in_context(docs.limit(0), options).count() == 0


def _plain(docs, options, reach, added):
    """The same choices by multiplying every lemma's ratios for every word."""
    first = [[options.get(t, [t])[0] for t in tokens] for tokens in docs]
    near = Counter()
    around = lambda d, i: set(first[d][max(0, i - reach) : i] + first[d][i + 1 : i + 1 + reach])
    for d, tokens in enumerate(docs):
        for i, token in enumerate(tokens):
            if len(options.get(token, [token])) == 1:
                near.update((first[d][i], word) for word in around(d, i))
    sizes = Counter()
    for (lemma, _), n in near.items():
        sizes[lemma] += n

    def score(lemma, lemmas, context):
        share = (sizes[lemma] + 1) / sum(sizes[other] + 1 for other in lemmas)
        likelihood = share
        for word in context:
            likelihood *= (near[lemma, word] + added * share) / (sum(near[other, word] for other in lemmas) + added) / share
        return round(math.log(likelihood), 7)

    def best(lemmas, context):
        return max(lemmas, key=lambda lemma: score(lemma, lemmas, context))

    return [[best(options.get(t, [t]), around(d, i)) for i, t in enumerate(tokens)] for d, tokens in enumerate(docs)]


def test_choices_equal_plain_scoring(spark):
    draw = random.Random(5)
    options = {"а": ["а", "б"], "в": ["г", "б", "д"], "е": ["б"], "ж": ["а"], "з": ["г"], "и": ["и"]}
    docs = [draw.choices("авежзиклд", k=draw.randint(0, 30)) for _ in range(60)]
    table = spark.createDataFrame(list(options.items()), "form string, lemmas array<string>")
    left = spark.createDataFrame(list(enumerate(docs)), "line_id long, tokens array<string>")
    got = {r.line_id: r.tokens for r in context_lemmas.lemmatize_in_context(left, table, reach=2, added=3.0).collect()}
    expected = _plain(docs, options, 2, 3.0)
    assert [got[i] for i in range(60)] == expected
    assert len({lemma for tokens, lemmas in zip(docs, expected) for t, lemma in zip(tokens, lemmas) if t == "в"}) > 1
