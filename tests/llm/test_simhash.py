"""SimHash fingerprints, their index and the groups they form, against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from otzyv.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64(gram.encode(), seed=42).intdigest() for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(codes: dict[int, int], distance: int = 2) -> dict[int, int]:
    root = {i: i for i in codes}
    for a in codes:
        for b in codes:
            if a < b and root[a] != root[b] and (codes[a] ^ codes[b]).bit_count() <= distance:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return root


@pytest.mark.parametrize("size", [1, 7, 8, 9, 600])
def test_index_finds_every_close_pair(size):
    draw = random.Random(size)
    centres = [draw.getrandbits(64) for _ in range(5)]
    codes = [draw.choice(centres) ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(4))) & (2**64 - 1) for _ in range(size)]
    index = simhash.GrayIndex(np.array(codes, np.uint64))
    found = {(int(q), int(i)) for query, item in index.search(np.array(codes, np.uint64)) for q, i in zip(query, item)}
    assert found == {(a, b) for a in range(size) for b in range(size) if (codes[a] ^ codes[b]).bit_count() <= 2}


def test_large_buckets_are_cut_until_they_are_small(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 64)
    draw = random.Random(4)
    codes = sorted({0x00F0_0000_0000_0000 | draw.getrandbits(14) for _ in range(3000)} | {draw.getrandbits(64) for _ in range(200)})
    rows = [(simhash._signed(code), i) for i, code in enumerate(codes)]
    placed = simhash.meeting_places(spark.createDataFrame(rows, "fingerprint long, first_id long"), 2).collect()
    buckets = {}
    for r in placed:
        assert r.shared == r.fingerprint & r.fixed
        buckets.setdefault((r.fixed, r.shared), set()).add(r.first_id)
    assert max(map(len, buckets.values())) <= 64
    met = {(a, b) for held in buckets.values() for a in held for b in held if a < b}
    near = {(a, b) for b in range(len(codes)) for a in range(b) if (codes[a] ^ codes[b]).bit_count() <= 2}
    assert near <= met


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "INDEXED", 12)
    monkeypatch.setattr(simhash, "BUCKET", 20)
    draw = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    base = draw.choices(words, k=400)
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(30)]
    for _ in range(60):  # edited copies, whose fingerprints lie close together
        copy = list(base)
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(400)] = draw.choice(words)
        texts.append(" ".join(copy))
    texts += [texts[0].upper(), "a b", "A  b", "", " \n", None, None, "Ünï Çode À", " ".join(draw.choices(words, k=70_000))]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[40], (None, "a b", "clash")], "doc_id long, text string, fingerprint string").repartition(4)
    got = simhash.near_duplicates(docs).collect()
    codes = {i: plain_fingerprint(text) for i, text, _ in rows}
    root = plain_components(codes)
    assert len(set(root.values())) < len(set(codes.values()))  # links join different fingerprints
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        *((i, f"{codes[i]:016x}", root[i]) for i in codes),
        (None, f"{plain_fingerprint('a b'):016x}", None),
    }
    assert len(got) == len(rows) + 2
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
