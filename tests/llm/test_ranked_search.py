"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from otzyv.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_ranking(docs, items, k):
    docs = [(doc, terms(text)) for doc, text in docs]
    n, length = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    asked: dict[int, set] = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = set()
    for item, wanted in asked.items():
        scores = []
        for doc, c in docs:
            m = 10 + 90 * c.total() * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in wanted & c.keys()
            )
            if score and doc is not None and item is not None:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_ranking_equals_full_scoring(spark, monkeypatch):
    for name, value in [("BLOCK_TERMS", 60), ("TILE_TERMS", 30), ("TILE_ITEMS", 3), ("PRODUCT_TERMS", 7)]:
        monkeypatch.setattr(ranked_search, name, value)
    draw = random.Random(5)
    words = [*(f"w{i}" for i in range(50)), "Zoë", "ZOË", "it's", "x_y", "9"]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(1, 40)))) for i in range(-300, 300)]
    docs += [(900 + i, docs[5][1]) for i in range(15)]  # equal scores
    docs += [(1000, None), (1001, ""), (1002, "?! ."), (1003, "w1 " * 200_000), (None, "w1 w2 w3"), (2**60, "w4, W5")]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(1, 9)))) for i in range(12)]
    items += [(20, docs[5][1]), (21, None), (22, "--"), (23, "nowhere"), (0, "w7 w8"), (None, "w1"), (24, " ".join(words))]
    left = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, item_id string").repartition(5)
    right = spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, doc_id string")
    got = ranked_search.rank_documents(left, right, k=6).collect()
    assert {tuple(r) for r in got} == plain_ranking(docs, items, 6) and len(got) == len({tuple(r) for r in got})
    assert ranked_search.rank_documents(left.limit(0), right).count() == 0
    assert ranked_search.rank_documents(left, right.limit(0)).count() == 0


def test_best_keeps_the_smaller_of_equal_documents():
    best = ranked_search.Best(1, 2)
    for docs in ([9, 4, 7], [8, 3], [1]):
        best.add(np.array(docs), np.full((1, len(docs)), 5))
    assert best.doc.tolist() == [1, 3]
