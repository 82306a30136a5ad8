"""Differences between sources against sums over all terms in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from otzyv.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(docs, least, top):
    groups, langs, holding = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        counts = Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        groups[lang or "", source or ""] += counts
        langs[lang or ""] += counts
        holding[lang or ""].update(counts.keys())
    kept = {lang: [t for t, n in holding[lang].items() if n >= least] for lang in langs}

    def shares(counts, terms):
        total = sum(counts[t] for t in terms)
        return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(terms)) for t in terms}

    own = {group: shares(counts, kept[group[0]]) for group, counts in groups.items()}
    out = set()
    for (lang, source), p in own.items():
        q = shares(langs[lang], kept[lang])
        pairs = [
            (-sum(abs(p[t] - p2[t]) for t in p), other.encode())
            for (lang2, other), p2 in own.items()
            if lang2 == lang and other != source
        ]
        terms = [(q[t] - p[t], t.encode()) for t in p if groups[lang, source][t] and p[t] > q[t]]
        for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(rows, 1)}
    return out


@pytest.mark.parametrize("blocks", [(1, 3), (256, 8192)])
def test_divergence_equals_plain_sums(spark, monkeypatch, blocks):
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", blocks[0])
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", blocks[1])
    draw = random.Random(8)
    words = [*(f"w{c}" for c in "abcdefghijklmnopqrstuvwxyz"), "Été", "w2w", "𝔘", "～"]
    docs = []
    for i in range(500):
        lang = draw.choice(["en", "en", "de", None, ""])
        chosen = words[i % 7 :] if i % 3 else words[:4]
        docs.append((" ".join(draw.choices(chosen, k=draw.randint(0, 30))), lang, draw.choice(["hot"] * 4 + ["a", "b", "ж", None, "c"])))
    docs += [(None, "en", "silent"), ("", "en", "mute"), ("rare words", "xx", "one"), (None, "xx", "two"), (None, "yy", "alone")]
    docs += [("wa " * 300_000, "en", "long"), docs[0], docs[0]]
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "text string, lang string, source string, term string, n int")
    got = source_divergence.source_divergence(table.repartition(4), least_documents=20, top_terms=5).collect()
    rows = [tuple(r) for r in got]
    assert set(rows) == plain_audit(docs, 20, 5) and len(rows) == len(set(rows))
    assert source_divergence.source_divergence(table.limit(0)).count() == 0


def test_shares_are_exact_for_huge_counts(spark):
    n, total, terms = 9 * 10**15, 10**17 + 3, 10**9
    row = spark.range(1).select(source_divergence.share(F.lit(n), F.lit(total), F.lit(terms)).alias("share")).first()
    assert row.share == 1 + 10**9 * (n + 5) // (total + 5 * terms)
