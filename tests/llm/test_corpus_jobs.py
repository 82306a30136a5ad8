"""Every corpus job against a plain version written from its description, on a table of odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken

from otzyv.llm import byte_bpe, jobs

# Made up for the tests: no real credentials, people or addresses.
ODD = [
    None, "", " \n\t ", "a", "é漢字🙂 ½\x85 \x1f x y",
    "PassWord: 'abc/def=12345' token=short, AKIA" + "Q7" * 8 + " and AKIAQ7 é " + "0a" * 8 + " " + "ab" * 7,
    'api_key"="' + "z" * 12 + "secret:secret=" + "9f" * 20, "ſecret = abcdefghijklmn",
    "ann@site.org wrote to bob@site.org", "one line\none line\n\n \none line #|<",
]
WORDS = r"[^\x20\x09-\x0D]+"
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, lang, source, n_chars): odd texts, plain ones, very long ones, a repeated row."""
    draw = random.Random(11)
    words = [f"w{i}" for i in range(300)] + ["wort,", "Слово", "the"]
    texts = ODD + [" ".join(draw.choices(words, k=draw.randint(1, 200))) for _ in range(80)]
    texts += ["again and " * 20_000, " ".join(draw.choices(words, k=30_000)), "x" * 100_000, *texts[20:24]]
    sources = ["hot", "hot", "hot", "b", "ä", None]
    out = [(i, t, draw.choice(["en", "de", None]), sources[i % 6], None if t is None else len(t)) for i, t in enumerate(texts)]
    return out + [out[12]]


@pytest.fixture(scope="module")
def data_dir(spark, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_dir(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{data_dir}/documents.parquet").limit(0).write.parquet(f"{folder}/documents.parquet")
    return folder


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


def _base_spans(text):
    named = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?((?-i:[A-Za-z0-9+/_.=-]+))"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(f"(?ai:{named})", text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_secrets(spark, rows, data_dir):
    expected = []
    for doc_id, text, *_ in rows:
        spans = _base_spans(text or "")
        kinds = Counter(kind for _, kind, _ in spans)
        written = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in spans)
        expected.append((doc_id, kinds[0], kinds[1], kinds[2], hashlib.sha256(written.encode()).hexdigest()))
    got = [tuple(r)[:5] for r in jobs.scan_secrets(spark, data_dir).collect()]
    assert _sorted(got) == _sorted(expected) and sum(r[1] for r in got) == 3


def test_shards(spark, rows, data_dir):
    got = jobs.shard_documents(spark, data_dir).collect()
    sizes = [(i, len((t or "").encode()) + 1, None if t is None else zlib.crc32(t.encode())) for i, t, *_ in rows]
    assert _sorted((r.doc_id, r.size, r.text_crc32) for r in got) == _sorted(sizes)
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    assert set(shards) <= set(range(16))
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in shards.values())


def test_mix(spark, rows, data_dir):
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(re.findall(WORDS, text or ""))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [3, 1, 2, 3]))
    left, targets, open_sources = 1.5 * sum(sizes.values()), {}, set(sizes)
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if share * weights[s] > 2 * sizes[s]}
        for s in above or open_sources:
            targets[s] = 2 * sizes[s] if above else share * weights[s]
        left -= sum(targets[s] for s in above)
        open_sources -= above or open_sources
    source_of, taken = {i: s for i, _, _, s, _ in rows}, Counter()
    got = jobs.mix_documents(spark, data_dir).collect()
    for r in got:
        source = source_of[r.doc_id]
        taken[source] += r.taken
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source]) and r.taken <= 2 * r.size
    assert len(got) == len(rows) and all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


def test_quality(spark, rows, data_dir):
    expected = {}
    for doc_id, text, *_ in rows:
        words = re.findall(WORDS, text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(WORDS, line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[doc_id] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed)
    got = jobs.judge_documents(spark, data_dir).collect()
    assert len(got) == len(rows) and {r.doc_id: tuple(r)[1:7] for r in got} == expected
    assert not any(r.kept and r.base_failed for r in got) and any(r.kept for r in got)


def test_token_ids(spark, rows, data_dir):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    ids = {i: plain.encode_ordinary(text or "") for i, text, *_ in rows}
    expected = [
        (i, len(ids[i]), *(hashlib.sha256(b).hexdigest() for b in (struct.pack(f"<{len(ids[i])}I", *ids[i]), (text or "").encode())))
        for i, text, *_ in rows
    ]
    assert _sorted(jobs.encode_documents(spark, data_dir).collect()) == _sorted(expected)
    packed = Counter()
    for row in jobs.pack_documents(spark, data_dir).collect():
        for doc_id, start, end in zip(row.doc_ids, row.cu_seqlens, row.cu_seqlens[1:]):
            packed[doc_id] += end - start
    wanted = Counter()
    for i, *_ in rows:
        wanted[i] += len(ids[i])
    assert packed == +wanted


def test_personal_data(spark, rows, data_dir):
    got = jobs.replace_personal_data(spark, data_dir).collect()
    before = {i: text for i, text, *_ in rows}
    changed = {r.doc_id for r in got if r.text != before[r.doc_id]}
    assert len(got) == len(rows) and changed == {8}
    text = next(r.text for r in got if r.doc_id == 8)
    first, second = re.fullmatch(r"([a-z]+@\w+\.example\.com) wrote to ([a-z]+@\w+\.example\.com)", text).groups()
    assert first != second


def test_archives(spark, scratch_dir):
    long = "<p>é" + "x" * 100
    pages = [(5, "u", long), (3, "u", long), (9, None, long), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", ""), (7, "u", "y" * 3_000_000)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    expected = []
    for page_id, _, html in pages:
        body = (html or "").encode()
        first = min(i for i, _, other in pages if (other or "") == (html or "")) if len(body) >= 100 else page_id
        kind = ("response", None) if first == page_id else ("revisit", first)
        expected.append((page_id, len(body), hashlib.sha256(body).hexdigest(), *kind))
    assert _sorted(jobs.archive_pages(spark, scratch_dir).collect()) == _sorted(expected)


@pytest.mark.parametrize(
    "job",
    [
        jobs.scan_secrets, jobs.shard_documents, jobs.mix_documents, jobs.judge_documents, jobs.encode_documents, jobs.group_near_copies,
        jobs.pack_documents, jobs.search_documents, jobs.replace_personal_data, jobs.group_by_fingerprint, jobs.audit_sources,
    ],
)
def test_empty_tables_give_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
