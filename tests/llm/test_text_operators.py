"""Quality rules, secret scanning, byte-level BPE and packing on small made-up texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from otzyv.llm import byte_bpe, packing, quality, secrets

# Made up for the tests: no real credentials.
KEY = "AKIA" + "Q7" * 8
ODD_TEXTS = [None, "", " \n\t", "a", "word " * 30_000, "é漢字🙂 ½\x85 \x1f x", f"token = 'abcdefghijkl' {KEY}", KEY + "\n" + KEY]


@pytest.fixture
def docs(spark):
    """Odd rows, a repeated one, a null id, and columns named like results."""
    rows = [(i, text, "x", 1) for i, text in enumerate(ODD_TEXTS)] + [(1, "", "x", 1), (None, "no id", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int")


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_measures_by_hand():
    m = quality.TextMeasures("a b c x a b c\na b\n\na b\n#$ ")
    assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines) == (12, 13, 2, 1)
    # Only the window "a b c" occurs twice.
    assert m.n_repeat_words == 6
    assert quality.TextMeasures("a a a a").n_repeat_words == 4


def test_verdict_does_not_depend_on_rule_order(spark, docs):
    good = " ".join(f"word{i:04d}" for i in range(60))
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(50, good), (51, good + " #*%" * 9)], "doc_id long, text string"))
    for rules in (quality.RULES, quality.RULES[::-1]):
        kept = [r.doc_id for r in quality.judge(table, ["n_words"], rules).where("rejected_by is null").collect()]
        assert kept == [50]
        assert [r.doc_id for r in quality.keep_good(table, rules).collect()] == [50]
    assert quality.judge(docs).count() == docs.count()
    assert quality.judge(docs.limit(0)).count() == 0


@pytest.mark.parametrize("pattern", [rule.pattern for rule in secrets.RULES] + [r"ab?cde|xyz{2,}w", r"(foo|ba)r\d+", "[a-z]+"])
def test_trigram_query_holds_in_every_match(pattern):
    def holds(query, text):
        if query is secrets.ANY or isinstance(query, str):
            return query is secrets.ANY or query in text
        return (all if query[0] == "all" else any)(holds(part, text) for part in query[1])

    draw = random.Random(4)
    pieces = ["password", "Api_Key", "apikey", ": ", "=", "AKIA", "acde", "abcde", "xyzz", "w", "foor12", "bar7", "ghp_", "a1b2" * 10]
    for _ in range(3000):
        for match in re.finditer(pattern, "".join(draw.choices(pieces, k=6)), re.ASCII):
            assert holds(secrets.trigram_query(pattern), match[0].lower())


def test_index_finds_what_a_full_scan_finds(monkeypatch):
    monkeypatch.setattr(secrets, "SEGMENT_BYTES", 40)
    texts = [*ODD_TEXTS, "PASSWORD:x secret=short", 'api_key": "0123456789abcdef"', "tok", "en=aaaaaaaaaaaaaaaaaa"]
    plain = [
        sorted(
            ((*m.span(), k) for k, r in enumerate(secrets.RULES) for m in re.finditer(r.pattern, t or "", re.ASCII) if len(m[r.group]) >= r.least),
            key=lambda s: (s[0], s[2]),
        )
        for t in texts
    ]
    assert secrets.SecretScanner().scan(texts) == plain
    assert sum(map(len, plain)) == 7


def test_masking_keeps_rows_and_columns(docs):
    masked = secrets.mask_secrets(docs)
    assert masked.schema == docs.schema
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[6] == "[SECRET]' [SECRET]" and texts[7] == "[SECRET]\n[SECRET]" and texts[0] is None
    assert secrets.find_secrets(docs).count() == docs.count()
    assert secrets.mask_spans("0123456789", [(1, 4, 0), (3, 6, 1), (8, 9, 0)], "*") == "0*67*9"


def test_bpe_equals_plain_merging(ranks):
    ours = byte_bpe.ByteBpe(ranks)
    theirs = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    texts = [t or "" for t in ODD_TEXTS] + ["<|endoftext|>", "a" * 4000, "ab" * 999]
    texts += ["".join(draw.choices("abcehilnorst' \n1é漢🙂", k=50)) for _ in range(2000)]
    for text in texts:
        ids = ours.encode(text)
        assert ids.tolist() == theirs.encode_ordinary(text)
        assert ours.decode(ids) == text.encode()


def test_encoded_table_decodes_to_the_texts(docs, ranks):
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect()
    assert sorted(bytes(r.decoded) for r in decoded) == sorted((r.text or "").encode() for r in docs.collect())


def test_packed_files_hold_every_token(spark, docs, ranks, scratch_dir, monkeypatch):
    monkeypatch.setattr(packing, "WINDOW_TOKENS", 5000)
    packed = packing.pack_tokens(docs, ranks, row_tokens=64, folder=scratch_dir).collect()
    plain = byte_bpe.ByteBpe(ranks)
    found: dict[tuple, np.ndarray] = {}
    for file in {r.file for r in packed}:
        matrix = list(packing.read_rows(scratch_dir, file, packing.id_type(ranks), 64))
        for r in (r for r in packed if r.file == file):
            for doc, part, start, end in zip(r.doc_ids, r.parts, r.cu_seqlens, r.cu_seqlens[1:]):
                found[doc, part] = matrix[r.row][start:end]
            assert not matrix[r.row][r.cu_seqlens[-1] :].any()
    for doc_id, text in [*enumerate(ODD_TEXTS), (None, "no id")]:
        parts = [found[k] for k in sorted((k for k in found if k[0] == doc_id), key=lambda k: k[1])]
        assert np.concatenate([[], *parts]).tolist() == plain.encode(text).tolist()
    assert packing.pack_tokens(docs.limit(0), ranks).count() == 0


def test_best_fit_uses_the_fullest_row_that_fits():
    assert [sorted(r) for r in packing.best_fit([6, 5, 4, 3, 2], 10)] == [[0, 2], [1, 3, 4]]
    assert packing.best_fit([], 10) == []


def test_costly_rules_run_last(docs):
    import time

    def slow(measures):
        time.sleep(0.002)
        return False

    rules = [quality.Rule("slow", slow), quality.Rule("short", lambda m: len(m.text) < 50)]
    assert [r.name for r in quality.order_rules(docs.where(F.length("text") < 100), rules)] == ["short", "slow"]
