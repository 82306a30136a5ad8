"""Secret scanning through a trigram inverted index.

Each rule's regular expression yields a Boolean query of trigrams that every
match must contain. Texts are indexed in segments (trigram -> postings), the
query intersects and unites postings, and the expression itself runs only on
the texts that remain. A rule without mandatory trigrams scans every text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants, _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from otzyv.llm.batches import edit_batches, map_columns, with_texts


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# Values with a secret's name, access key ids and long hexadecimal strings, then formats of well-known issuers.
RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_api", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

MASK = "[SECRET]"

# UTF-8 bytes of text indexed at once: bounds a task's memory whatever the batch holds.
SEGMENT_BYTES = 4 << 20
# Alternatives followed through a concatenation before it is cut into separate conditions.
MAX_ALTERNATIVES = 32

# A query is ANY (every text may match), a trigram, or ("all" | "any", parts).
ANY = None


def _combine(how: str, parts: list):
    """Join queries, dropping what ANY makes void and repeated parts."""
    if how == "any" and ANY in parts:
        return ANY
    kept = list(dict.fromkeys(p for p in parts if p is not ANY))
    return (how, tuple(kept)) if len(kept) > 1 else kept[0] if kept else ANY


def _literal_query(strings: set[str]):
    """At least one of ``strings`` occurs."""
    each = [_combine("all", [s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)]
    return _combine("any", each)


def _analyse(tree) -> tuple[set[str] | None, object]:
    """(all strings the expression can match, or None if they are too many; its query)."""
    conditions, strings, exact = [], {""}, True

    def cut():
        nonlocal strings, exact
        conditions.append(_literal_query(strings))
        strings, exact = {""}, False

    for kind, value in tree:
        options, query = None, ANY
        if kind is _constants.LITERAL:
            options = {chr(value).lower()}
        elif kind is _constants.IN and all(k is _constants.LITERAL for k, _ in value):
            options = {chr(v).lower() for _, v in value}
        elif kind is _constants.SUBPATTERN:
            options, query = _analyse(value[-1])
        elif kind is _constants.BRANCH:
            each = [_analyse(branch) for branch in value[1]]
            if all(found is not None for found, _ in each):
                options = set().union(*(found for found, _ in each))
            query = _combine("any", [q for _, q in each])
        elif kind in (_constants.MAX_REPEAT, _constants.MIN_REPEAT) and value[0] > 0:
            query = _analyse(value[2])[1]
        if options is not None and len(options) * len(strings) <= MAX_ALTERNATIVES:
            strings = {a + b for a in strings for b in options}
        else:
            cut()
            conditions.append(query)
    query = _combine("all", [*conditions, _literal_query(strings)])
    return (strings if exact else None), query


def trigram_query(pattern: str):
    """The trigrams, lower-cased, that every match of ``pattern`` must contain."""
    return _analyse(_parser.parse(pattern))[1]


def _trigrams(query) -> set[str]:
    if query is ANY:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


def _code(trigram: str) -> int:
    return int.from_bytes(trigram.encode("latin-1"), "big")


_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32


class TrigramIndex:
    """Postings of one segment of texts, kept for the trigrams that some rule asks for."""

    def __init__(self, encoded: list[bytes], wanted: np.ndarray):
        self.size = len(encoded)
        data = _FOLD[np.frombuffer(b"".join(encoded), np.uint8)].astype(np.int32)
        codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        at = np.flatnonzero(wanted[codes])
        ends = np.cumsum([len(e) for e in encoded])
        text = np.searchsorted(ends, at, side="right")
        inside = at + 3 <= ends[text]
        pairs = np.unique((codes[at[inside]].astype(np.int64) << 32) | text[inside])
        keys, starts = np.unique(pairs >> 32, return_index=True)
        self.postings = dict(zip(keys.tolist(), np.split(pairs & 0xFFFFFFFF, starts[1:]))) if len(keys) else {}

    def candidates(self, query) -> np.ndarray:
        """Positions of the texts that satisfy ``query``."""
        if query is ANY:
            return np.arange(self.size)
        if isinstance(query, str):
            return self.postings.get(_code(query), np.empty(0, np.int64))
        how, parts = query
        return reduce(np.intersect1d if how == "all" else np.union1d, map(self.candidates, parts))


class SecretScanner:
    """Finds the spans of all rules in lists of texts."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self.rules = [(r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern)) for r in rules]
        self.wanted = np.zeros(1 << 24, bool)
        for _, _, query in self.rules:
            self.wanted[[_code(t) for t in _trigrams(query)]] = True

    def scan(self, texts: Sequence[str | None]) -> list[list[tuple[int, int, int]]]:
        """Per text its (start, end, rule number), sorted; code points, end exclusive."""
        found: list[list] = [[] for _ in texts]
        first, segment, size = 0, [], 0
        for at, text in enumerate(texts):
            segment.append((text or "").encode())
            size += len(segment[-1])
            if size >= SEGMENT_BYTES or at == len(texts) - 1:
                self._scan_segment(texts, first, TrigramIndex(segment, self.wanted), found)
                first, segment, size = at + 1, [], 0
        return [sorted(spans, key=lambda s: (s[0], s[2])) for spans in found]

    def _scan_segment(self, texts, first, index, found) -> None:
        for number, (rule, pattern, query) in enumerate(self.rules):
            for at in (index.candidates(query) + first).tolist():
                for match in pattern.finditer(texts[at] or ""):
                    if len(match[rule.group]) >= rule.least:
                        found[at].append((*match.span(), number))


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id and ``secrets``, an array of (kind, start, end).

    Matches are leftmost and do not overlap within a kind; spans are sorted by
    start, then by the order of ``rules``. Null and empty texts have an empty
    array; repeated rows each get their own. Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def factory():
        scanner = SecretScanner(rules)
        return lambda ids, texts: (
            ids,
            [[{"kind": rules[k].kind, "start": a, "end": b} for a, b, k in spans] for spans in scanner.scan(texts)],
        )

    schema = f"{id_col} {id_type}, secrets array<struct<kind: string, start: int, end: int>>"
    return map_columns(docs.select(id_col, text_col), factory, schema)


def mask_spans(text: str | None, spans: Sequence[tuple[int, int, int]], mask: str = MASK) -> str | None:
    """``text`` with every span replaced; overlapping spans share one mask."""
    if not spans:
        return text
    out, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            out += text[done:start], mask
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in its texts masked; rows and columns stay."""

    def factory():
        scanner = SecretScanner(rules)

        def run(batch: pa.RecordBatch):
            texts = batch.column(batch.schema.names.index(text_col)).to_pylist()
            return with_texts(batch, [mask_spans(t, s) for t, s in zip(texts, scanner.scan(texts))], text_col)

        return run

    return edit_batches(docs, factory)
